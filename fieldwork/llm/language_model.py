"""Scoring documents with a small causal self-attention model over subwords.

The model reads subwords, each with a vector of its own, and predicts the next
one in two steps: first its symbol, which is one of the most frequent subwords,
the end of the text or "another subword"; then, among the others, the subword
itself, from counts after the symbol before it.  It adds self-attention over a
window of subwords to a table of which symbol follows which.  Counts come from
all training documents; the attention is trained on windows of every training
document, in parallel, with the tasks' parameters averaged after each round.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.flat import NOT_SPACE, Texts, map_texts, slices, small_batches
from fieldwork.llm.stored import stored
from fieldwork.llm.subwords import subwords

SYMBOLS = 128  # 0: start and end of a text; the last: all rarer subwords
WINDOW, SCORED = 64, 32  # subwords that a window holds, and those it predicts after
#: A subword's vector is the sum of its symbol's, its group's and its place's in the group,
#: so that every subword has its own, from small tables.
GROUPS, GROUP = 1024, 256
WIDTH = 16
ROUNDS, BATCH, RATE = 2, 128, 0.01
#: Words whose counts every task holds; the rest are looked up by a join.
COMMON_WORDS = 1 << 18

_SHAPES = {"follow": (SYMBOLS, SYMBOLS), "subword": (SYMBOLS + 1 + GROUPS + GROUP, WIDTH), "place": (WINDOW, WIDTH), "query": (WIDTH, WIDTH),
           "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH), "out": (WIDTH, SYMBOLS)}
_CAUSAL = np.where(np.arange(WINDOW) <= np.arange(WINDOW - SCORED, WINDOW)[:, None], 0, -1e9).astype(np.float32)


def vector_rows(symbol: np.ndarray) -> np.ndarray:
    """Three rows of the table ``subword`` for each subword, and last for the start of a text."""
    number = np.arange(len(symbol))
    rows = np.stack([symbol, SYMBOLS + 1 + number // GROUP % GROUPS, SYMBOLS + 1 + GROUPS + number % GROUP], axis=1)
    return np.append(rows, [[0, SYMBOLS, SYMBOLS]], axis=0)


def _vectors(p: dict[str, np.ndarray], seen: np.ndarray) -> np.ndarray:
    x = p["subword"].take(seen[..., 0], axis=0)
    for n in (1, 2):
        x += p["subword"].take(seen[..., n], axis=0)
    x += p["place"]
    return x


def _row_sums(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum of the ``values`` of each of ``size`` rows."""
    rows = rows.astype(np.uint16)  # short integers sort in linear time
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
    out = np.zeros((size, values.shape[1]), np.float32)
    out[rows[first]] = np.add.reduceat(values.take(order, axis=0), first, axis=0)
    return out


def unpack(flat: np.ndarray) -> dict[str, np.ndarray]:
    """Named views of a flat array of parameters."""
    sizes = np.cumsum([np.prod(s) for s in _SHAPES.values()])
    return {n: x.reshape(s) for (n, s), x in zip(_SHAPES.items(), np.split(flat, sizes[:-1]))}


def start_parameters(follows: np.ndarray) -> np.ndarray:
    """The table of counted successors, and attention that does not count yet."""
    flat = np.random.default_rng(0).normal(0, 0.3, sum(int(np.prod(s)) for s in _SHAPES.values())).astype(np.float32)
    p = unpack(flat)
    p["follow"][:] = np.log((follows + 0.1) / (follows + 0.1).sum(axis=1, keepdims=True))
    p["out"][:] = 0
    return flat


def _attended(p: dict[str, np.ndarray], seen: np.ndarray) -> tuple[np.ndarray, ...]:
    """What the last subwords of each window gather from those up to them, and what led to it.

    Returns vectors, queries, keys, values with a column of ones, weights that
    are not yet divided by their sums, these sums, and the weighted means.
    """
    x = _vectors(p, seen)
    flat, sizes = x.reshape(-1, WIDTH), x.shape[:2]
    q = x[:, -SCORED:].reshape(-1, WIDTH) @ (p["query"] * np.float32(WIDTH ** -0.5))
    q, k = q.reshape(-1, SCORED, WIDTH), (flat @ p["key"]).reshape(x.shape)
    v = np.ones((*sizes, WIDTH + 1), np.float32)
    v[..., :-1] = (flat @ p["value"]).reshape(x.shape)
    attend = q @ k.transpose(0, 2, 1)
    attend += _CAUSAL
    np.exp(attend, out=attend)  # scores are small: no need to shift them first
    mixed = attend @ v  # the last column sums the weights
    return x, q, k, v, attend, mixed[..., -1:], (mixed[..., :-1] / mixed[..., -1:]).reshape(-1, WIDTH)


def _log_chances(p: dict[str, np.ndarray], seen: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Log probabilities of the symbols ``after`` the last ones of each window."""
    logits = (_attended(p, seen)[-1].reshape(*after.shape, WIDTH) @ p["out"]).reshape(-1, SYMBOLS)
    logits += p["follow"].take(seen[:, -SCORED:, 0].ravel(), axis=0)
    own = logits[np.arange(len(logits)), after.ravel()]
    return (own - np.log(np.exp(logits, out=logits) @ np.ones(SYMBOLS, np.float32))).reshape(after.shape)


def gradient(p: dict[str, np.ndarray], seen: np.ndarray, after: np.ndarray, counted: np.ndarray) -> dict[str, np.ndarray]:
    """Slope of the mean negative log probability of the ``counted`` symbols of ``after``.

    The large arrays, of chances and of attention, are never divided by their
    sums: the narrow ones that they are multiplied with are.
    """
    x, q, k, v, attend, weights, mixed = _attended(p, seen)
    # Predictions after the same symbol stand together, so that their slopes add up in one product.
    before = seen[:, -SCORED:, 0].ravel().astype(np.uint16)
    order = np.argsort(before, kind="stable")
    before, sorted_mixed = before[order], mixed.take(order, axis=0)
    wrong = (sorted_mixed.reshape(*after.shape, WIDTH) @ p["out"]).reshape(-1, SYMBOLS)
    wrong += p["follow"].take(before, axis=0)
    np.exp(wrong, out=wrong)
    total = wrong @ np.ones(SYMBOLS, np.float32)
    wrong[np.arange(len(order)), after.ravel()[order]] -= total
    share = (counted.ravel()[order] / max(counted.sum(), 1)).astype(np.float32) / total
    follow = np.zeros_like(p["follow"])
    ends = np.searchsorted(before, np.arange(SYMBOLS + 1))
    for symbol in np.flatnonzero(np.diff(ends)):
        part = slice(ends[symbol], ends[symbol + 1])
        follow[symbol] = share[part] @ wrong[part]
    # One small product for each window is faster than one over all of them.
    out = ((sorted_mixed * share[:, None]).reshape(*after.shape, WIDTH).transpose(0, 2, 1) @ wrong.reshape(*after.shape, SYMBOLS)).sum(axis=0)
    d_mixed = np.empty_like(mixed)
    d_mixed[order] = (wrong @ p["out"].T) * share[:, None]
    d_values = np.concatenate([d_mixed, -(d_mixed * mixed).sum(axis=1, keepdims=True)], axis=1).reshape(*after.shape, -1) / weights
    d_score = d_values @ v.transpose(0, 2, 1)
    d_score *= attend
    d_q = (d_score @ k).reshape(-1, WIDTH) * np.float32(WIDTH ** -0.5)
    d_k = (d_score.transpose(0, 2, 1) @ q).reshape(-1, WIDTH)
    d_v = (attend.transpose(0, 2, 1) @ d_values[..., :-1]).reshape(-1, WIDTH)
    d_x = (d_k @ p["key"].T + d_v @ p["value"].T).reshape(x.shape)
    d_x[:, -SCORED:] += (d_q @ p["query"].T).reshape(*after.shape, -1)
    flat = x.reshape(-1, WIDTH)
    return {"follow": follow,
            "subword": sum(_row_sums(seen[..., n].ravel(), d_x.reshape(-1, WIDTH), len(p["subword"])) for n in range(3)),
            "place": d_x.sum(axis=0), "query": x[:, -SCORED:].reshape(-1, WIDTH).T @ d_q, "key": flat.T @ d_k,
            "value": flat.T @ d_v, "out": out}


def _windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows that predict every subword of every text, and its end, once.

    Returns the text of each window, and where in it the predictions begin.
    """
    number = -(-(np.diff(first) + 1) // SCORED)
    text = np.repeat(np.arange(len(number)), number)
    return text, (np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)) * SCORED


def _cut(framed: np.ndarray, first: np.ndarray, text: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, ...]:
    """The subwords of some windows, those to predict, and which of these are real.

    The last of the ``framed`` subwords stands before every text and after it.
    """
    start, size = first[text][:, None], (first[text + 1] - first[text])[:, None]
    at = begin[:, None] + np.arange(SCORED - WINDOW - 1, SCORED)
    found = framed[np.where((at >= 0) & (at < size), start + at, len(framed) - 1)]
    return found[:, :-1], found[:, -SCORED:], at[:, -SCORED:] <= size


@dataclass(frozen=True)
class SubwordModel:
    """Parameters, each token's symbol, and the log of its share among the tokens of
    its symbol, by the symbol before it (rows)."""

    parameters: np.ndarray
    symbol: np.ndarray
    share: np.ndarray

    def score(self, ids: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Natural log of the probability of each text, its end included."""
        rows = vector_rows(self.symbol)
        framed, (text, begin) = np.append(ids, len(self.symbol)), _windows(first)
        p, out = unpack(self.parameters), np.zeros(len(first) - 1)
        for k in range(0, len(text), BATCH):
            own = text[k: k + BATCH]
            seen, after, counted = _cut(framed, first, own, begin[k: k + BATCH])
            chances = (_log_chances(p, rows[seen], rows[after, 0]) * counted).sum(axis=1)
            out[own[0]: own[-1] + 1] += np.bincount(own - own[0], chances)
        symbol = self.symbol[ids]
        before = np.append(0, symbol[:-1])
        before[first[:-1][first[:-1] < len(ids)]] = 0
        shares = np.concatenate([[0.0], np.cumsum(self.share[before, ids], dtype=np.float64)])
        return out + shares[first[1:]] - shares[first[:-1]]


def shares(pairs: np.ndarray, symbol: np.ndarray) -> np.ndarray:
    """Log share of each token among those of its symbol, from counts by the symbol before it.

    Counts after one symbol are mixed with those after any, the more so the
    fewer there are; every token counts once more than it was seen.
    """
    rare = symbol == SYMBOLS - 1
    overall = np.where(rare, pairs.sum(axis=0) + 1.0, 0.0)
    overall /= overall.sum()
    after = pairs * rare
    seen, kinds = after.sum(axis=1, keepdims=True), (after > 0).sum(axis=1, keepdims=True)
    mixed = (after + kinds * overall) / np.maximum(seen + kinds, 1)
    return np.where(rare, np.log(np.maximum(np.where(kinds > 0, mixed, overall), 1e-30)), 0.0).astype(np.float32)


def _packed(ids: np.ndarray, first: np.ndarray) -> pa.Array:
    """Each text's ids as the bytes of 32-bit integers, which Spark passes on whole, not one by one."""
    return pa.Array.from_buffers(pa.binary(), len(first) - 1, [None, pa.py_buffer((first * 4).astype(np.int32)), pa.py_buffer(ids.astype(np.int32))])


def _unpacked(batches):
    """The batches with their packed ``ids`` as lists, not copied."""
    subwords.cache_clear()  # an earlier task's encoder may still hold this process's memory
    for batch in batches:
        if batch.num_rows:
            packed = batch["ids"]
            _, offsets, data = packed.buffers()
            first = np.frombuffer(offsets, np.int32)[packed.offset: packed.offset + len(packed) + 1] // 4
            numbers = pa.Array.from_buffers(pa.int32(), int(first[-1]), [None, data or pa.py_buffer(b"")])
            yield batch.set_column(batch.schema.get_field_index("ids"), "ids", pa.ListArray.from_arrays(pa.array(first), numbers))


def _total(df: DataFrame, size: int, task) -> np.ndarray:
    """Sum over all tasks of the array of ``size`` numbers that ``task`` makes from its batches."""
    def run(batches):
        yield pa.RecordBatch.from_arrays([pa.array([np.asarray(task(_unpacked(batches)), np.float64)])], ["part"])

    rows = (df.mapInArrow(run, "part array<double>").select(F.posexplode("part").alias("at", "value"))
            .groupBy("at").agg(F.sum("value").alias("value")).toArrow())
    total = np.zeros(size)
    total[rows["at"].to_numpy()] = rows["value"].to_numpy()
    return total


def _flat_ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    first = np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
    return column.flatten().to_numpy(zero_copy_only=False), first


def _id_slices(batches, most: int = 1 << 19):
    """The batches' rows in parts of fewer than ``most`` subwords, or one longer text, however Spark cut the batches."""
    held, size = [], 0
    for batch in batches:
        ends, at = np.append(0, np.cumsum(batch["ids"].value_lengths().to_numpy(zero_copy_only=False))), 0
        while at < batch.num_rows:
            to = max(at + (not held), int(np.searchsorted(ends[1:], ends[at] + most - size)))
            if to > at:
                held.append(batch.slice(at, to - at))
                size += ends[to] - ends[at]
            if to < batch.num_rows:
                yield pa.concat_batches(held)
                held, size = [], 0
            at = to
    if held:
        yield pa.concat_batches(held)


def descended(start: np.ndarray, batches, symbol: np.ndarray, seed: int) -> np.ndarray:
    """Parameters after one pass over all windows of the batches' texts, times the number of windows, and that number."""
    now, mean, square, steps, used = start.copy(), np.zeros_like(start), np.zeros_like(start), 0, 0
    rows = vector_rows(symbol)
    for batch in _id_slices(batches):
        flat, first = _flat_ids(batch["ids"])
        framed, (text, begin) = np.append(flat, len(symbol)), _windows(first)
        order = np.random.default_rng(seed).permutation(len(text))
        for k in range(0, len(order), BATCH):
            at, steps = order[k: k + BATCH], steps + 1
            seen, after, counted = _cut(framed, first, text[at], begin[at])
            slopes = gradient(unpack(now), rows[seen], rows[after, 0], counted)
            slope = np.concatenate([slopes[name].ravel() for name in _SHAPES])
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            now -= RATE * mean / (1 - 0.9 ** steps) / (np.sqrt(square / (1 - 0.99 ** steps)) + 1e-8)
            used += len(at)
    return np.append(now * used, used)


def train(encoded: DataFrame, tokens: int) -> SubwordModel:
    """A model of the packed ``ids`` of a stored table; ``tokens`` is the size of the vocabulary.

    The driver gets at most one number for each symbol and token, whatever the input.
    """
    ids = encoded.select("ids")
    counts = _total(ids, tokens, lambda batches: sum((np.bincount(_flat_ids(b["ids"])[0], minlength=tokens) for b in batches), np.zeros(tokens)))
    symbol = np.full(tokens, SYMBOLS - 1)
    symbol[np.argsort(-counts, kind="stable")[: SYMBOLS - 2]] = np.arange(1, SYMBOLS - 1)

    def pairs(batches):
        seen = np.zeros(SYMBOLS * (tokens + 1), np.int64)
        for batch in _id_slices(_unpacked(batches)):
            flat, first = _flat_ids(batch["ids"])
            framed = np.append(np.insert(flat, first[1:], tokens), tokens)  # a text's end stands before the next one
            before = np.append(0, np.append(symbol, 0)[framed[:-1]])
            np.add.at(seen, (before * (tokens + 1) + framed)[:-1], 1)
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at])], ["at", "n"])

    found = ids.mapInArrow(pairs, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(SYMBOLS * (tokens + 1))
    table[found["at"].to_numpy()] = found["n"].to_numpy()
    table = table.reshape(SYMBOLS, tokens + 1)
    share = shares(table[:, :-1], symbol)
    follows = np.stack([np.bincount(np.append(symbol, 0), row, SYMBOLS) for row in table])
    parameters = start_parameters(follows)
    for number in range(ROUNDS):
        def descend(batches, start=parameters, number=number):
            return descended(start, batches, symbol, number)

        total = _total(ids, len(parameters) + 1, descend)
        if total[-1]:
            parameters = (total[:-1] / total[-1]).astype(np.float32)
    return SubwordModel(parameters, symbol, share)


def _word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (its hash) and ``count`` over the texts of ``docs``."""
    def run(batches):
        held, size = [], 0

        def merged():
            words, n = (np.concatenate(x) for x in zip(*held))
            words, at = np.unique(words, return_inverse=True)
            return words, np.bincount(at, n).astype(np.int64)

        for part in slices(batches, "text"):
            texts = Texts(part["text"])
            held.append(np.unique(texts.hashes(texts.runs(NOT_SPACE), fold=True), return_counts=True))
            size += len(held[-1][0])
            if size > 1_000_000:
                held = [merged()]
                yield pa.RecordBatch.from_arrays([pa.array(held[0][0].view(np.int64)), pa.array(held[0][1])], ["word", "count"])
                held, size = [], 0
        if held:
            words, n = merged()
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "count"])

    return docs.select("text").mapInArrow(run, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


def _unigram_scores(docs: DataFrame) -> DataFrame:
    """Add-one unigram scores of all rows from the counts of those not held out.

    The most frequent words are looked up in each task; the others' counts
    are joined.
    """
    counts = stored(_word_counts(docs.filter("not of.held_out")), "word-counts")
    ends = docs.filter("not of.held_out").count()
    total, types = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    total, types = total + ends, types + (ends > 0)
    common = counts.orderBy(F.desc("count"), "word").limit(COMMON_WORDS).toArrow()
    words = common["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    words, logs = np.append(words[order], np.uint64(2 ** 64 - 1)), np.append(np.log10(common["count"].to_numpy()[order] + 1.0), 0)

    def kernel(column: pa.Array) -> dict:
        texts = Texts(column)
        runs = texts.runs(NOT_SPACE)
        hashes = texts.hashes(runs, fold=True)
        at = np.searchsorted(words[:-1], hashes)
        known = (words[at] == hashes) & (at < len(words) - 1)
        first = lambda x: np.concatenate([[0], np.cumsum(x)])[runs.first]
        rest = pa.ListArray.from_arrays(pa.array(first(~known), pa.int32()), pa.array(hashes[~known].view(np.int64)))
        return {"words": runs.counts, "known": np.diff(first(known)), "logs": np.diff(first(np.where(known, logs[at], 0.0))), "rest": rest}

    looked_up = stored(map_texts(docs, "of", "text", "words long, known long, logs double, rest array<long>", kernel), "words")
    joined = (looked_up.select("of.row", F.explode("rest").alias("word")).join(counts, "word").groupBy("row")
              .agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("count") + 1.0)).alias("more_logs")))
    size = F.col("words") + 1
    return (looked_up.withColumn("row", F.col("of.row")).join(joined, "row", "left").select(
        "row", size.alias("n_tokens"), (F.col("known") + F.coalesce("more", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) + float(np.log10(ends + 1.0)) -
         size * float(np.log10(total + types + 1.0))).alias("base_score")))


def score_documents(docs: DataFrame, vocabulary: str, held_out: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of every whole document under two models.

    Both learn from the rows for which ``held_out`` is false.  ``base_score``
    is that of the words between white space and one end, each with its count
    plus one; ``n_tokens`` counts them, ``n_known`` those that training texts
    have, and ``train_tokens`` all of those texts.  ``score`` is that of the
    text's subwords and its end under the attention model.  A null or empty
    text is just an end.  Repeated rows are scored each.
    """
    def encode(column: pa.Array) -> dict:
        ids, first = subwords(vocabulary).encode(column.fill_null("").to_pylist())
        return {"ids": _packed(ids, first)}

    with small_batches(docs.sparkSession):
        rows = stored(docs.select(F.struct(F.monotonically_increasing_id().alias("row"), docs[key].alias("key"),
                                           F.coalesce(held_out, F.lit(False)).alias("held_out")).alias("of"), docs[text].alias("text")), "texts")
        encoded = stored(map_texts(rows, "of", "text", "ids binary", encode), "subwords")
        model = train(encoded.filter("not of.held_out"), len(subwords(vocabulary).tokens))

        def score(batches):
            for batch in _id_slices(_unpacked(batches)):
                yield pa.RecordBatch.from_arrays([batch["of"], pa.array(model.score(*_flat_ids(batch["ids"])) / np.log(10))], ["of", "score"])

        # Stored before the words are joined: sorting and scoring at once would share an executor's memory.
        scored = stored(encoded.mapInArrow(score, f"of {encoded.schema['of'].dataType.simpleString()}, score double"), "scores").select("of.*", "score")
        base = _unigram_scores(rows)
    return scored.join(base, "row").select(
        F.col("key").alias(key), "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
