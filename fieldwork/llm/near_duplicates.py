"""Near-duplicate documents by consistent weighted sampling over TF-IDF word shingles.

Texts are compared as weighted sets of five-word shingles.  Improved
consistent weighted sampling draws from each set samples that agree between
two sets with a probability near their weighted Jaccard similarity; bands of
samples that agree make two texts candidates, and candidates are verified by
their exact weighted similarity.  The likeliest pairs are compared first, which
joins most groups of copies; the texts of a band that are still apart are then
compared all with all where they meet, and only the links that this finds leave
the task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.components import components, reached
from fieldwork.llm.flat import ALPHANUMERIC, SLICE_BYTES, SLICE_ROWS, Texts, map_texts, mix, slices, windows, within_text
from fieldwork.llm.stored import broadcast_if_small, stored

WIDTH = 5
LEAST_SIMILARITY = 0.8
BANDS, ROWS = 20, 5  # 0.9998 of the pairs of similarity 0.8 share a band
SAMPLES = BANDS * ROWS
FREQUENCY_BUCKETS = 1 << 18
#: Evens out the weights: the rarest shingles weigh about an eighth more than common
#: ones, so that a large group of near copies does not look dissimilar to itself.
SMOOTHING = 400.0
_FREE_ROUNDS = 16
#: Four standard deviations of the share of equal samples about the similarity.
MARGIN = 0.16
#: Texts and words of a band that meet in one task, besides as many others.
PART, PART_WORDS = 1024, 1 << 19
#: Partners with which each text is compared one by one; whatever these leave apart is compared in bulk.
CLOSEST = 3


@dataclass(frozen=True)
class ShingleWeights:
    """Inverse document frequency of each bucket of hashed shingles."""

    by_bucket: np.ndarray

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        return self.by_bucket[(hashes % np.uint64(FREQUENCY_BUCKETS)).astype(np.int64)]


def shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, 52-bit hash and count of the distinct shingles of each text, in order.

    Words are runs of ASCII letters and digits and of all characters beyond
    ASCII; the case of A-Z does not matter.  A text of one to four words has
    one shingle, all its words; a text without words has none.
    """
    words = texts.runs(ALPHANUMERIC)
    hashes, n = texts.hashes(words, fold=True), words.counts
    found, at = windows(hashes, words.first, WIDTH)
    owner = words.text[at]
    short = np.flatnonzero((n > 0) & (n < WIDTH))
    for width in range(1, WIDTH):
        these = short[n[short] == width]
        whole = mix(sum((hashes[words.first[these] + k] * np.uint64(2 * k + 3) for k in range(width)),
                        np.zeros(len(these), np.uint64)))
        found, owner = np.concatenate([found, whole]), np.concatenate([owner, these])
    keys, counts = np.unique(within_text(owner, found), return_counts=True)
    return (keys >> np.uint64(52)).astype(np.int64), keys & np.uint64((1 << 52) - 1), counts


def document_frequencies(docs: DataFrame, text: str = "text") -> ShingleWeights:
    """Weights from how many of all documents hold a shingle of each bucket.

    A task sends at most one row for each bucket, and the driver gets one row
    for each bucket of the whole table.
    """
    def count(batches):
        total, rows = np.zeros(FREQUENCY_BUCKETS, np.int64), 0
        for part in slices(batches, "text"):
            _, hashes, _ = shingles(Texts(part.column("text")))
            total += np.bincount((hashes % np.uint64(FREQUENCY_BUCKETS)).astype(np.int64), minlength=FREQUENCY_BUCKETS)
            rows += part.num_rows
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(seen, -1)), pa.array(np.append(total[seen], rows))], ["bucket", "n"])

    counts = (docs.select(docs[text].alias("text")).mapInArrow(count, "bucket long, n long")
              .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    buckets, n = counts["bucket"].to_numpy(), counts["n"].to_numpy()
    held = np.ones(FREQUENCY_BUCKETS)
    held[buckets[buckets >= 0]] = n[buckets >= 0]
    return ShingleWeights(np.log(SMOOTHING + max(n[buckets < 0].sum(), 1) / held).astype(np.float32))


def _draw(hashes: np.ndarray, weights: np.ndarray, salt: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """Improved consistent weighted sampling: the value to minimise, and what identifies a sample.

    With r, c ~ Gamma(2, 1) and b ~ U(0, 1) hashed from the element:
    t = floor(ln w / r + b), ln y = r (t - b), value = ln c - ln y - r.
    """
    bits = [mix(hashes * np.uint64(2 * k + 1) + np.uint64(0x51ED27) * np.asarray(salt + 1, np.uint64) + np.uint64(k)) for k in range(3)]
    u = [((x >> np.uint64(s)) & np.uint64(0xFFFFFF)).astype(np.float32) / np.float32(1 << 24) + np.float32(2 ** -25)
         for x in bits for s in (0, 32)]
    r, c = -np.log(u[0] * u[1]), -np.log(u[2] * u[3])
    t = np.floor(np.log(weights) / r + u[4])
    return np.log(c) - r * (t - u[4]) - r, mix(hashes + t.astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def signatures(texts: Texts, weigh: ShingleWeights) -> np.ndarray:
    """Samples (columns) of each text (row); 0 for texts without shingles.

    A round deals a text's shingles into the sample slots by hash, and each
    slot keeps its least value.  Slots that stay empty are filled in further
    rounds, at last one by one from all shingles.  So the cost is that of one
    draw for each shingle of a long text, not one for each shingle and slot.
    """
    owner, hashes, counts = shingles(texts)
    weights = counts * weigh(hashes)
    out, empty = np.zeros(len(texts) * SAMPLES, np.uint64), np.ones(len(texts) * SAMPLES, bool)

    def fill(slot, at, salt):
        value, sample = _draw(hashes[at], weights[at], salt)
        order = np.lexsort((-value, slot))
        last = order[np.append(slot[order][1:] != slot[order][:-1], True)] if len(order) else order
        out[slot[last]], empty[slot[last]] = sample[last], False

    at = np.arange(len(owner))
    for salt in range(_FREE_ROUNDS):
        slot = owner[at] * SAMPLES + (mix(hashes[at] + np.uint64(salt << 54)) % np.uint64(SAMPLES)).astype(np.int64)
        free = empty[slot]
        fill(slot[free], at[free], salt)
        at = at[empty.reshape(-1, SAMPLES).any(axis=1)[owner[at]]]
        if not len(at):
            break
    first = np.searchsorted(owner, np.arange(len(texts) + 1))
    sizes = np.diff(first)
    slot = np.flatnonzero(empty & np.repeat(sizes > 0, SAMPLES))
    n = sizes[slot // SAMPLES]
    inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    fill(np.repeat(slot, n), np.repeat(first[slot // SAMPLES], n) + inner, _FREE_ROUNDS + np.repeat(slot % SAMPLES, n))
    return out.reshape(-1, SAMPLES)


def text_bands(column: pa.Array, weigh: ShingleWeights) -> dict:
    """``same``: equal for texts with the same words; ``words``: how many; ``bands``:
    equal entries make candidates; ``samples``: a byte of each sample."""
    texts = Texts(column)
    words = texts.runs(ALPHANUMERIC)
    hashes = texts.hashes(words, fold=True)
    place = np.arange(len(hashes)) - np.repeat(words.first[:-1], words.counts)
    prints = []
    for salt in (1, 2):
        total = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes + np.uint64(salt) * mix(place.astype(np.uint64) + np.uint64(salt))))])
        prints.append((total[words.first[1:]] - total[words.first[:-1]]).astype(np.uint64).view(np.int64))
    samples, bands = signatures(texts, weigh), np.zeros((len(texts), BANDS), np.uint64)
    for row in range(ROWS):
        bands = mix(bands * np.uint64(3) + samples[:, row::ROWS] + np.arange(BANDS, dtype=np.uint64))
    return {"same": pa.StructArray.from_arrays([pa.array(x) for x in prints], ["x", "y"]),
            "words": words.counts, "bands": pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())),
            "samples": pa.array([x.tobytes() for x in samples.astype(np.uint8)], pa.binary())}


def weighted_jaccard(left: pa.Array, right: pa.Array, weigh: ShingleWeights) -> np.ndarray:
    """Similarity of the TF-IDF shingle sets of each pair of texts."""
    sides = []
    for column in (left, right):
        owner, hashes, counts = shingles(Texts(column))
        sides.append((within_text(owner, hashes << np.uint64(12)), counts * weigh(hashes).astype(np.float64)))
    keys, weights = (np.concatenate(x) for x in zip(*sides))
    order = np.argsort(keys, kind="stable")
    keys, weights = keys[order], weights[order]
    both = np.flatnonzero(keys[1:] == keys[:-1])
    owner = (keys >> np.uint64(52)).astype(np.int64)
    shared = np.bincount(owner[both], np.minimum(weights[both], weights[both + 1]), len(left))
    return shared / np.maximum(np.bincount(owner, weights, len(left)) - shared, 1e-300)


def _likely_links(agree: np.ndarray, least: float) -> np.ndarray:
    """Pairs of positions to compare one by one, all with an agreement of ``least`` or more.

    These are the links of a maximum spanning tree and each text's ``CLOSEST``
    partners: so their number grows with that of the texts.
    """
    n = len(agree)
    np.fill_diagonal(agree, -1)
    near = agree >= least
    if CLOSEST < n - 1:
        chosen = np.zeros((n, n), bool)
        np.put_along_axis(chosen, np.argpartition(-agree, CLOSEST, axis=1)[:, :CLOSEST], True, axis=1)
        best, source, free = agree[0].copy(), np.zeros(n, np.int64), np.ones(n, bool)
        free[0] = False
        for _ in range(n - 1):
            at = int(np.argmax(np.where(free, best, -2)))
            chosen[source[at], at], free[at] = True, False
            nearer = agree[at] > best
            best[nearer], source[nearer] = agree[at][nearer], at
        near &= chosen
    return np.argwhere(near)


def _agreement(samples: np.ndarray) -> np.ndarray:
    out = np.empty((len(samples), len(samples)), np.float32)
    for k in range(0, len(samples), 32):
        out[k: k + 32] = (samples[k: k + 32, None] == samples[None]).sum(axis=2, dtype=np.uint8)
    return out / SAMPLES


def _by_bucket(kernel):
    """Apply ``kernel`` to the rows of each bucket, from batches sorted by bucket."""
    def run(batches):
        rest = None
        for batch in batches:
            rest = batch if rest is None or not rest.num_rows else pa.concat_batches([rest, batch])
            key = rest["bucket"].to_numpy()
            cuts = np.flatnonzero(key[1:] != key[:-1]) + 1
            if len(cuts):
                yield from made(rest.slice(0, cuts[-1]), np.concatenate([[0], cuts]))
                rest = rest.slice(cuts[-1])
        if rest is not None and rest.num_rows:
            yield from made(rest, np.array([0, rest.num_rows]))

    def made(batch, cuts):
        samples = np.frombuffer(b"".join(batch["samples"].to_pylist()), np.uint8).reshape(-1, SAMPLES)
        yield kernel(batch, samples, [(a, b) for a, b in zip(cuts[:-1], cuts[1:]) if b - a > 1])

    return run


def _likely_pairs(least: float):
    def kernel(batch, samples, buckets):
        ids, out = batch["row"].to_numpy(), [np.zeros((0, 2), np.int64)]
        for a, b in buckets:
            out.append(ids[a + _likely_links(_agreement(samples[a:b]), least)])
        pairs = np.unique(np.sort(np.concatenate(out), axis=1), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return _by_bucket(kernel)


def _still_apart(least: float):
    """Rows of texts that have a likely partner in another group."""
    def kernel(batch, samples, buckets):
        group, keep = batch["group"].to_numpy(), np.zeros(batch.num_rows, bool)
        for a, b in buckets:
            keep[a:b] = ((_agreement(samples[a:b]) >= least) & (group[a:b, None] != group[a:b])).any(axis=1)
        return batch.select(["bucket", "row", "group"]).filter(pa.array(keep))

    return _by_bucket(kernel)


def _buckets(texts: DataFrame) -> DataFrame:
    """``bucket`` and ``row`` of texts that share a band with another one.

    A large band's texts are dealt into parts, and each pair of parts is a
    bucket: every pair of texts meets, and no bucket is large.
    """
    members = stored(texts.select("row", "words", F.explode("bands").alias("band")), "bands")
    shared = members.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.sum("words").alias("all")).filter("n > 1")
    parts = F.least("n", F.greatest(F.ceil(F.col("n") / PART), F.ceil(F.col("all") / PART_WORDS)))
    dealt = members.join(shared, "band").withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("row", "band"), "parts"))
    others = F.when(F.col("parts") == 1, F.array(F.lit(0).cast("long"))).otherwise(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    return (dealt.withColumn("other", F.explode(others))
            .select("row", F.xxhash64("band", F.least("part", "other"), F.greatest("part", "other")).alias("bucket")))


def _verified(pairs: DataFrame, docs: DataFrame, weigh: ShingleWeights, least: float) -> DataFrame:
    """Those of the stored ``pairs`` whose texts have a similarity of ``least`` or more."""
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct(), "wanted")
    whole = stored(docs.select("row", "text").join(broadcast_if_small(wanted), "row", "left_semi"), "candidate-texts")

    def verify(batches):
        for batch in batches:
            sizes = np.cumsum(pc.add(pc.binary_length(batch["left"]), pc.binary_length(batch["right"])).to_numpy())
            at = 0
            while at < batch.num_rows:
                to = max(at + 1, min(at + SLICE_ROWS, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + SLICE_BYTES))))
                part = batch.slice(at, to - at)
                yield part.select(["a", "b"]).filter(pa.array(weighted_jaccard(part["left"], part["right"], weigh) >= least))
                at = to

    return stored(pairs.join(whole.select(F.col("row").alias("a"), F.col("text").alias("left")), "a")
                  .join(whole.select(F.col("row").alias("b"), F.col("text").alias("right")), "b")
                  .select("a", "b", "left", "right").mapInArrow(verify, "a long, b long"), "near-duplicates")


def similar_texts(column: pa.Array, weigh: ShingleWeights, least: float) -> np.ndarray:
    """Which texts have a similarity of ``least`` or more, as a square boolean matrix.

    A shingle that a text holds n times is n things, each held or not, so the
    weight that two texts share is an inner product.
    """
    parts = [shingles(Texts(part)) for part in (column.slice(k, SLICE_ROWS) for k in range(0, len(column), SLICE_ROWS))]
    owner = np.concatenate([p[0] + k * SLICE_ROWS for k, p in enumerate(parts)])
    hashes, counts = (np.concatenate([p[k] for p in parts]) for k in (1, 2))
    weights = weigh(hashes).astype(np.float64)
    total = np.bincount(owner, counts * weights, len(column))
    inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    owner, weights = np.repeat(owner, counts), np.repeat(weights, counts)
    _, thing, holders = np.unique(mix(np.repeat(hashes, counts) + inner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)),
                                  return_inverse=True, return_counts=True)
    common = np.flatnonzero(holders[thing] > 1)
    common = common[np.argsort(thing[common], kind="stable")]
    thing = np.unique(thing[common], return_inverse=True)[1]
    shared = np.zeros((len(column), len(column)))
    for k in range(0, int(thing.max(initial=-1)) + 1, 1024):
        at = slice(*np.searchsorted(thing, [k, k + 1024]))
        held = np.zeros((len(column), 1024))
        held[owner[common[at]], thing[at] - k] = np.sqrt(weights[common[at]])
        shared += held @ held.T
    similar = shared >= (least - 1e-12) * np.maximum(total[:, None] + total - shared, 1e-300)
    np.fill_diagonal(similar, True)
    return similar


def _bucket_links(weigh: ShingleWeights, least: float):
    """Links that join the groups of a bucket: at most one for each text."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        group, rows = table["group"].to_numpy(), table["row"].to_numpy()
        first = reached(similar_texts(table["text"].combine_chunks(), weigh, least) | (group[:, None] == group))
        apart = group[first] != group
        return pa.table({"a": rows[apart], "b": rows[first[apart]]})

    return compare


def _groups(texts: DataFrame, docs: DataFrame, weigh: ShingleWeights, least: float) -> DataFrame:
    """``node`` and ``component`` of the texts that links of ``least`` or more connect."""
    buckets = stored(_buckets(texts), "buckets")
    sampled = lambda rows: (rows.join(texts.select("row", "samples"), "row").repartition("bucket").sortWithinPartitions("bucket"))
    pairs = stored(sampled(buckets).select("bucket", "row", "samples").mapInArrow(_likely_pairs(least - MARGIN), "a long, b long").distinct(), "candidates")
    links = _verified(pairs, docs, weigh, least)
    groups = stored(components(links), "groups")
    placed = (buckets.join(groups.withColumnRenamed("node", "row"), "row", "left")
              .select("bucket", "row", F.coalesce("component", "row").alias("group")))
    several = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("group").alias("x"), F.max("group").alias("y"))
    rest = placed.join(several.filter((F.col("n") > CLOSEST + 1) & (F.col("x") < F.col("y"))), "bucket", "left_semi")
    apart = stored(sampled(rest).select("bucket", "row", "group", "samples")
                   .mapInArrow(_still_apart(least - MARGIN), "bucket long, row long, group long"), "apart")
    if apart.isEmpty():
        return groups
    wanted = stored(apart.select("row").distinct(), "wanted")
    whole = stored(docs.select("row", "text").join(broadcast_if_small(wanted), "row", "left_semi"), "texts-apart")
    more = stored(apart.join(whole, "row").groupBy("bucket").applyInArrow(_bucket_links(weigh, least), "a long, b long"), "further-links")
    return stored(components(links.unionByName(more)), "groups")


def _classes(docs: DataFrame, least: float) -> DataFrame:
    """``row``, ``id`` and the ``first`` row of its class (an id and a row) for every numbered document."""
    weigh = document_frequencies(docs)
    rank = F.struct(F.col("id").isNull().alias("none"), "id", "row")
    marked = stored(map_texts(docs.withColumn("of", rank), "of", "text", "same struct<x: long, y: long>, words long, bands array<long>, samples binary",
                              lambda column: text_bands(column, weigh)), "signatures")
    texts = stored(marked.filter("words > 0").groupBy("same").agg(
        F.min("of").alias("of"), F.min_by(F.struct("words", "bands", "samples"), "of").alias("has"))
        .select("same", "of", "of.row", "has.*"), "distinct-texts")
    groups = _groups(texts, docs, weigh, least)
    placed = (texts.select("same", "of", "row").join(groups, F.col("row") == F.col("node"), "left")
              .select("same", "of", F.coalesce("component", "row").alias("class")))
    firsts = placed.groupBy("class").agg(F.min("of").alias("first"))
    classes = placed.join(firsts, "class").select("same", "first")
    return (marked.select("of", F.when(F.col("words") > 0, F.col("same")).alias("same")).join(classes, "same", "left")
            .select("of.row", "of.id", F.coalesce("first", "of").alias("first")))


def near_duplicate_classes(docs: DataFrame, least: float = LEAST_SIMILARITY, key: str = "doc_id",
                           text: str = "text") -> DataFrame:
    """``key``, ``class_id`` and ``kept`` for every document.

    Documents are linked if their weighted shingle sets have a similarity of
    at least ``least``; a class holds all that links connect.  Its row with the
    smallest key names it and is the one kept.  Texts with the same words count
    as one from the start, so a text copied a million times costs no more than
    one.  Texts without a word (null and empty ones too) stand alone.  ``key``
    is a 64-bit integer; rows that repeat a key are documents of their own, and
    a row without a key is kept only in a class where none has one.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), docs[key].cast("long").alias("id"), docs[text].alias("text"))
    return _classes(stored(rows, "documents"), least).select(
        F.col("id").alias(key), F.col("first.id").alias("class_id"), (F.col("first.row") == F.col("row")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, least: float = LEAST_SIMILARITY, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each class, with all its columns; see :func:`near_duplicate_classes`."""
    whole = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("of")), "documents")
    rows = whole.select("row", F.col("of")[key].cast("long").alias("id"), F.col("of")[text].alias("text"))
    dropped = stored(_classes(rows, least).filter("row != first.row").select("row"), "dropped")
    return whole.join(broadcast_if_small(dropped), "row", "left_anti").select("of.*")
