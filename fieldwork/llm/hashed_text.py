"""Hashed word and character n-gram features, and linear models over them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.flat import NOT_SPACE, Texts, map_texts, mix
from fieldwork.llm.stored import broadcast_if_small, stored

BUCKETS = 1 << 17  # for words, and as many again for character n-grams
SCALE = 4.0  # of all feature values; it suits the step size of :func:`descend`
CHARACTERS = 4  # UTF-8 bytes in a character n-gram
#: Labelled rows that a model learns from; of more, those whose keys hash lowest.
SAMPLE_ROWS = 8192


def _word_buckets(texts: Texts, fold: bool) -> tuple[np.ndarray, np.ndarray]:
    runs = texts.runs(NOT_SPACE)
    return (texts.hashes(runs, fold) % np.uint64(BUCKETS)).astype(np.int64), runs.first


def _character_buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the byte windows that begin in each text and end in it."""
    data, n = texts.data.astype(np.uint32), max(0, len(texts.data) - CHARACTERS + 1)
    codes = np.zeros(n, np.uint32)
    for k in range(CHARACTERS):
        codes = codes << np.uint32(8) | data[k: n + k]
    codes = codes * np.uint32(0x9E3779B1)
    codes ^= codes >> np.uint32(15)
    codes = codes * np.uint32(0x85EBCA77)
    inside = np.ones(n, bool)
    for k in range(1, CHARACTERS):
        cut = texts.offsets[1:-1] - k
        inside[cut[(cut >= 0) & (cut < n)]] = False
    first = np.concatenate([[0], np.cumsum(inside)])[np.minimum(texts.offsets, n)]
    return (codes[inside] >> np.uint32(15)).astype(np.int64) + BUCKETS, first


def linear_scores(texts: Texts, weights: np.ndarray, fold: bool = False) -> np.ndarray:
    """Each text's features times ``weights``.

    A feature's value is its count over the square root of the number of words
    (or n-grams), so that chance sums have the same spread in short and long
    texts and a few telling words still stand out in a long one.
    """
    scores = np.zeros(len(texts))
    for buckets, first in (_word_buckets(texts, fold), _character_buckets(texts)):
        total = np.concatenate([[0.0], np.cumsum(weights[buckets], dtype=np.float64)])
        scores += (total[first[1:]] - total[first[:-1]]) / np.sqrt(np.maximum(np.diff(first), 1))
    return SCALE * scores


@dataclass
class Design:
    """Sparse feature rows, flat: row ``i`` has entries ``first[i]`` to ``first[i + 1]``."""

    buckets: np.ndarray
    values: np.ndarray
    first: np.ndarray
    grades: np.ndarray

    def _blocks(self):
        """Slices of rows and of their entries, small enough for the processor's caches."""
        cuts = np.unique(np.searchsorted(self.first, np.arange(0, len(self.buckets) + (1 << 18), 1 << 18)))
        cuts = np.unique(np.concatenate([[0], np.minimum(cuts, len(self.first) - 1), [len(self.first) - 1]]))
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield slice(a, b), slice(self.first[a], self.first[b]), np.diff(self.first[a: b + 1])

    def dot(self, weights: np.ndarray) -> np.ndarray:
        out, weights = np.zeros(len(self.first) - 1), weights.astype(np.float32)
        for rows, part, sizes in self._blocks():
            total = np.concatenate([[0.0], np.cumsum(weights[self.buckets[part]] * self.values[part], dtype=np.float64)])
            out[rows] = np.diff(total[np.concatenate([[0], np.cumsum(sizes)])])
        return out

    def gradient(self, by_row: np.ndarray) -> np.ndarray:
        out = np.zeros(2 * BUCKETS)
        for rows, part, sizes in self._blocks():
            out += np.bincount(self.buckets[part], np.repeat(by_row[rows], sizes) * self.values[part], 2 * BUCKETS)
        return out

    def common(self, least: int) -> Design:
        """Without features that fewer than ``least`` rows have."""
        kept = (np.bincount(self.buckets, minlength=2 * BUCKETS) >= least)[self.buckets]
        return Design(self.buckets[kept], self.values[kept], np.concatenate([[0], np.cumsum(kept)])[self.first], self.grades)

    def rows(self, chosen: np.ndarray) -> Design:
        """The design of a boolean selection of rows."""
        entries = np.repeat(chosen, np.diff(self.first))
        return Design(self.buckets[entries], self.values[entries],
                      np.concatenate([[0], np.cumsum(np.diff(self.first)[chosen])]), self.grades[chosen])


def _flat(table: pa.Table) -> Design:
    """Rows of ``grade`` and the lists ``buckets`` and ``shares``."""
    if not table.num_rows:
        return Design(np.zeros(0, np.int32), np.zeros(0, np.float32), np.zeros(1, np.int64), np.zeros(0, np.int64))
    buckets, values = (np.concatenate([p.flatten().to_numpy() for p in table.column(c).chunks]) for c in ("buckets", "shares"))
    sizes = np.concatenate([p.value_lengths().to_numpy() for p in table.column("buckets").chunks])
    return Design(buckets, values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), table.column("grade").to_numpy())


def labelled_design(docs: DataFrame, grades: DataFrame, fold: bool = False, rows: int = SAMPLE_ROWS,
                    key: str = "doc_id", text: str = "text") -> Design:
    """Features of whole labelled texts; ``grades`` has ``key`` and an integer ``grade``.

    At most ``rows`` labels are used, whatever the table's size: those whose
    keys hash lowest.  Null keys and grades are left out, and so are features
    that only a few of the rows have.
    """
    chosen = (grades.select(grades[key].alias("_of"), F.col("grade").cast("int").alias("_grade")).dropna()
              .groupBy("_of").agg(F.min("_grade").alias("_grade")).orderBy(F.xxhash64("_of"), "_of").limit(rows))
    chosen = broadcast_if_small(stored(chosen, "labels"), rows)
    sample = docs.join(chosen, docs[key] == F.col("_of")).select(
        F.struct(F.xxhash64("_of").alias("at"), F.col("_grade").alias("grade")).alias("of"), docs[text].alias("text"))

    def kernel(column: pa.Array) -> dict:
        texts = Texts(column)
        sides = []
        for buckets, first in (_word_buckets(texts, fold), _character_buckets(texts)):
            owner = np.repeat(np.arange(len(texts)), np.diff(first))
            found, n = np.unique(owner << 32 | buckets, return_counts=True)
            sides.append((found, SCALE * n / np.sqrt(np.diff(first)[found >> 32])))
        found, values = (np.concatenate(x) for x in zip(*sides))
        order = np.argsort(found, kind="stable")
        first = pa.array(np.searchsorted(found[order] >> 32, np.arange(len(texts) + 1)).astype(np.int32))
        return {"buckets": pa.ListArray.from_arrays(first, pa.array((found[order] & 0xFFFFFFFF).astype(np.int32))),
                "shares": pa.ListArray.from_arrays(first, pa.array(values[order].astype(np.float32)))}

    # In one order however the files are laid out.
    design = _flat(map_texts(sample, "of", "text", "buckets array<int>, shares array<float>", kernel)
                   .repartition(32, "of.at").sortWithinPartitions("of").select("of.grade", "buckets", "shares").toArrow())
    return design.common(max(2, len(design.grades) // 400))


def descend(loss_slope: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int = 100,
            rate: float = 0.1) -> np.ndarray:
    """Minimise by gradient steps scaled for each parameter (Adam)."""
    x, mean, square = start.astype(np.float64), np.zeros(len(start)), np.zeros(len(start))
    for step in range(1, steps + 1):
        slope = loss_slope(x)
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope * slope - square)
        x -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return x


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))
