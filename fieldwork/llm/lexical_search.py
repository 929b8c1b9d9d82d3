"""Exact ranked search by words, in ball trees of sparse document vectors.

A document's score for a query is the inner product of the document's word
weights with the query's set of words.  Tasks put their documents into trees
of balls, each with a centre and a radius.  No document in a ball scores more
than the centre plus the radius times the query's length, so the best balls
are searched first and those that cannot reach a query's best scores so far
are passed over.  Scores are whole numbers, added up exactly.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldwork.llm.flat import ALPHANUMERIC, Texts, map_texts
from fieldwork.llm.stored import stored

MOST = 50
#: Words of the queries that are answered together, each counted once a query.
BLOCK_WORDS = 1 << 14
TREE_ROWS, LEAF_ROWS = 8192, 128
#: Bounds are raised by this share, far more than rounding can take from them.
SAFETY = 1e-9
NO_KEY = 2 ** 63 - 1  # stands for a null key and sorts last


@dataclass(frozen=True)
class Rows:
    """Sparse vectors, flat: row ``i`` has entries ``first[i]`` to ``first[i + 1]``."""

    words: np.ndarray
    values: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1

    def take(self, rows: np.ndarray) -> Rows:
        sizes = np.diff(self.first)[rows]
        first = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(first[-1]) + np.repeat(self.first[rows] - first[:-1], sizes)
        return Rows(self.words[at], self.values[at], first)

    def dot(self, dense: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0.0], np.cumsum(dense[self.words] * self.values)])
        return total[self.first[1:]] - total[self.first[:-1]]

    def dense(self, width: int) -> np.ndarray:
        out = np.zeros((len(self), width), self.values.dtype)
        out[np.repeat(np.arange(len(self)), np.diff(self.first)), self.words] = self.values
        return out


@dataclass(frozen=True)
class Ball:
    """Rows of a tree, and where its two halves stand in the list of balls."""

    rows: np.ndarray
    halves: tuple[int, ...]


class BallTree:
    """Balls around vectors, split at the median between far members."""

    def __init__(self, rows: Rows, width: int):
        self.rows, self.balls, self.centres, self.radii = rows, [], [], []
        floats = Rows(rows.words, rows.values.astype(np.float64), rows.first)
        squares = np.concatenate([[0.0], np.cumsum(floats.values ** 2)])
        norms = np.maximum(np.diff(squares[rows.first]), 0) + SAFETY * squares[-1]
        waiting = [(np.arange(len(rows)), None)]
        while waiting:
            at, parent = waiting.pop()
            inside = floats.take(at)
            centre = np.bincount(inside.words, inside.values, width) / len(at)
            apart = norms[at] - 2 * inside.dot(centre) + centre @ centre
            number = len(self.balls)
            self.centres.append(centre)
            self.radii.append(np.sqrt(max(apart.max(), 0.0) + SAFETY * (norms[at].max() + centre @ centre)))
            self.balls.append(Ball(at, ()))
            if parent is not None:
                self.balls[parent] = Ball(self.balls[parent].rows, (*self.balls[parent].halves, number))
            if len(at) > LEAF_ROWS:
                far = floats.take(at[[np.argmax(apart)]]).dense(width)[0]
                order = np.argpartition(inside.dot(far - centre), len(at) // 2)
                waiting += [(at[order[: len(at) // 2]], number), (at[order[len(at) // 2:]], number)]
        self.centres, self.radii = np.array(self.centres), np.array(self.radii)

    def search(self, queries: np.ndarray, best: BestScores, keys: np.ndarray) -> None:
        """Offer every row that could be among the best of a column of ``queries`` (words by queries, 0 or 1)."""
        bounds = self.centres @ queries + self.radii[:, None] * np.sqrt(queries.sum(axis=0))
        bounds += SAFETY * np.abs(bounds) + 1
        heap = [(0.0, 0)]
        while heap:
            _, number = heapq.heappop(heap)
            ball = self.balls[number]
            alive = np.flatnonzero(bounds[number] >= np.maximum(best.least, 1))
            if not len(alive):
                continue
            if ball.halves:
                for half in ball.halves:
                    heapq.heappush(heap, (-float((bounds[half] - best.least).max()), half))
            else:
                scores = self.rows.take(ball.rows).dense(len(queries)) @ queries[:, alive].astype(self.rows.values.dtype)
                best.offer(alive, keys[ball.rows], scores)


class BestScores:
    """The best ``most`` rows for each query; of equal scores those with the smallest keys."""

    def __init__(self, queries: int, most: int):
        self.most, self.top = most, np.zeros((queries, most))
        self.found = [np.zeros((3, 0), np.int64)]  # query, key, score

    @property
    def least(self) -> np.ndarray:
        """A score that each query's rows must reach; 0 until there are enough of them."""
        return self.top[:, 0]

    def offer(self, queries: np.ndarray, keys: np.ndarray, scores: np.ndarray) -> None:
        row, column = np.nonzero(scores >= np.maximum(self.least[queries], 1))
        if len(row):
            self.found.append(np.array([queries[column], keys[row], scores[row, column]], np.int64))
            joined = np.concatenate([self.top[queries], scores.T], axis=1)
            self.top[queries] = np.partition(joined, -self.most, axis=1)[:, -self.most:]

    def ranked(self) -> np.ndarray:
        """Queries, keys and scores of the best rows; lower ones are forgotten."""
        query, key, score = np.concatenate(self.found, axis=1)
        order = np.lexsort((key, -score, query))
        first = np.searchsorted(query[order], np.arange(len(self.top)))
        order = order[np.arange(len(order)) - first[query[order]] < self.most]
        self.found = [np.array([query[order], key[order], score[order]])]
        return self.found[0]


def _query_words(queries: DataFrame, key: str, text: str) -> DataFrame:
    """``of`` (row and key) and the distinct hashed ``words`` of each query."""
    def kernel(column: pa.Array) -> dict:
        texts = Texts(column)
        runs = texts.runs(ALPHANUMERIC)
        hashes, first = texts.hashes(runs, fold=True).view(np.int64), runs.first
        return {"words": pa.array([np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])], pa.list_(pa.int64()))}

    rows = queries.select(F.struct(F.monotonically_increasing_id().alias("row"), queries[key].alias("key")).alias("of"), queries[text].alias("text"))
    return map_texts(rows, "of", "text", "words array<long>", kernel)


def _document_words(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``id``, ``n`` (all words) and how often each word of the sorted ``vocabulary`` occurs."""
    def kernel(column: pa.Array) -> dict:
        texts = Texts(column)
        runs = texts.runs(ALPHANUMERIC)
        hashes = texts.hashes(runs, fold=True).view(np.int64)
        at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        known = vocabulary[at] == hashes
        found, times = np.unique(runs.text[known] * len(vocabulary) + at[known], return_counts=True)
        first = pa.array(np.searchsorted(found, np.arange(len(texts) + 1) * len(vocabulary)), pa.int32())
        return {"n": runs.counts, "words": pa.ListArray.from_arrays(first, pa.array(found % len(vocabulary), pa.int32())),
                "times": pa.ListArray.from_arrays(first, pa.array(times, pa.int32()))}

    return map_texts(docs, "id", "text", "n long, words array<int>, times array<int>", kernel)


def _holders(documents: DataFrame, width: int) -> np.ndarray:
    """How many documents hold each word of the vocabulary."""
    def run(batches):
        total = np.zeros(width, np.int64)
        for batch in batches:
            total += np.bincount(batch["words"].flatten().to_numpy(), minlength=width)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "n"])

    found = documents.select("words").mapInArrow(run, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(width, np.int64)
    out[found["at"].to_numpy()] = found["n"].to_numpy()
    return out


def _search_block(docs: DataFrame, asked: pa.Table, kind_of_query: str, most: int) -> DataFrame:
    """Best documents of a block of queries in each task; the same document is offered by one task only."""
    lists = asked["words"].combine_chunks()
    vocabulary, at = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    keys, owner = asked["of"].combine_chunks(), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    queries = np.zeros((len(vocabulary), len(lists)))
    queries[at, owner] = 1
    documents = stored(_document_words(docs, vocabulary), "document-words")
    filled, total = documents.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.floor(1000 * np.log((2 * filled + 2) / (2 * _holders(documents, len(vocabulary)) + 1))).astype(np.int64)
    largest = float(weights.max(initial=0)) * 1e6 * queries.sum(axis=0).max(initial=0)
    kind = np.float64 if largest < 2 ** 53 else np.int64  # both are exact

    def run(batches):
        best = BestScores(queries.shape[1], most)
        for batch in batches:
            for start in range(0, batch.num_rows, TREE_ROWS):
                part = batch.slice(start, TREE_ROWS)
                sizes = part["words"].value_lengths().to_numpy()
                words, times = part["words"].flatten().to_numpy(), part["times"].flatten().to_numpy().astype(np.int64)
                length = 50 + 50 * part["n"].to_numpy() * filled // max(total, 1)
                values = weights[words] * (1_000_000_000 * times // (1000 * times + 20 * np.repeat(length, sizes)))
                rows = Rows(words, values.astype(kind), np.concatenate([[0], np.cumsum(sizes)]))
                BallTree(rows, len(vocabulary)).search(queries, best, part["id"].to_numpy())
                best.ranked()
        query, key, score = best.ranked()
        yield pa.RecordBatch.from_arrays([keys.take(pa.array(query)), pa.array(key), pa.array(score)], ["of", "id", "score"])

    return documents.mapInArrow(run, f"of {kind_of_query}, id long, score long")


def ranked_documents(docs: DataFrame, queries: DataFrame, most: int = MOST, key: str = "doc_id", text: str = "text",
                     query_key: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``most`` best documents with a score above 0 for each row of ``queries``.

    Words are runs of ASCII letters and digits and of all characters beyond
    ASCII; the case of A-Z does not matter.  With N documents that have a
    word, df of them holding a word, tf its occurrences in a document, and m
    50 plus 50 times the document's number of words over the mean, the score
    sums ``floor(1000 ln((2N + 2) / (2df + 1))) * (10^9 tf div (1000 tf + 20 m))``
    over the query's distinct words.

    Returns ``query_key``, ``rank`` from 1, ``key`` and ``score``; equal scores
    rank by key.  Null and empty texts have no words.  Each row of ``queries``
    is answered, repeated ones too, and repeated documents rank each.  Document
    keys are 64-bit integers; documents without one come after those with equal scores.

    Queries are taken in blocks of about ``BLOCK_WORDS`` words, so that memory
    does not grow with their number; each block reads all documents.
    """
    asked = stored(_query_words(queries, query_key, query_text), "queries")
    size = asked.agg(F.sum(F.size("words"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_WORDS))
    docs = docs.select(F.coalesce(docs[key].cast("long"), F.lit(NO_KEY)).alias("id"), docs[text].alias("text"))
    found = None
    for block in range(blocks):
        part = asked.filter((F.size("words") > 0) & (F.pmod(F.xxhash64("of.row"), F.lit(blocks)) == block)).toArrow()
        if part.num_rows:
            answers = _search_block(docs, part, asked.schema["of"].dataType.simpleString(), most)
            found = answers if found is None else found.unionByName(answers)
    if found is None:
        kind = queries.schema[query_key].dataType.simpleString()
        return docs.sparkSession.createDataFrame([], f"`{query_key}` {kind}, rank int, `{key}` long, score long")
    order = Window.partitionBy("of").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
            .select(F.col("of.key").alias(query_key), "rank", F.nullif("id", F.lit(NO_KEY)).alias(key), "score"))
