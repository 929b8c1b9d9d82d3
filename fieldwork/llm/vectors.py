"""All pairs of similar vectors by an epsilon grid order join.

Distinct vectors are sorted by their grid cells on the leading principal
directions, with cells as wide as the largest distance of a similar pair.
The sequence is cut into blocks, and blocks into ever larger intervals.
Starting from the largest, pairs of intervals are split and dropped as soon as
their bounding boxes are provably too far apart; what remains is compared
block by block in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.components import components
from fieldwork.llm.stored import stored
from fieldwork.operators.numbering import number_rows

BLOCK = 4096  # vectors compared at once with as many others
FAN = 8  # intervals that make up the next larger one
DIRECTIONS = 8  # principal directions of the grid


def _usable(vector: str) -> Column:
    """Whether a vector has a direction: finite numbers, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # keeps squares of tiny and huge numbers in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_directions(vectors: DataFrame, length: int, most: int = DIRECTIONS) -> np.ndarray:
    """Columns that span the directions in which unit vectors of one length vary most."""
    def moments(batches):
        total = np.zeros((length + 1, length + 1))
        for batch in batches:
            rows = _matrix(batch.column(0))
            rows = np.hstack([rows, np.ones((len(rows), 1))])
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["part"])

    parts = (vectors.filter(F.size("vector") == length).select("vector").mapInArrow(moments, "part array<double>")
             .select(F.posexplode("part").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value")))
    total = np.zeros((length + 1) ** 2)
    for at, value in parts.collect():  # one number for each pair of dimensions
        total[at] = value
    total = total.reshape(length + 1, length + 1) / max(total[-1], 1)
    spread, directions = np.linalg.eigh(total[:-1, :-1] - np.outer(total[-1, :-1], total[-1, :-1]))
    return directions[:, np.argsort(-spread)[:most]]


def _blocks(vectors: DataFrame, length: int, widest: float) -> DataFrame:
    """``vectors`` with ``place`` (coordinates on the grid's directions) and ``block``."""
    directions = principal_directions(vectors, length)

    @F.arrow_udf("array<double>")
    def place(column: pa.Array) -> pa.Array:
        out = np.zeros((len(column), directions.shape[1]))
        mine = column.value_lengths().to_numpy(zero_copy_only=False) == length
        if mine.any():
            out[mine] = _matrix(column.filter(pa.array(mine))) @ directions
        return pa.array(list(out), pa.list_(pa.float64()))

    cells = F.transform("place", lambda x: F.floor(x / widest))
    placed = vectors.withColumn("place", place("vector")).withColumn("order", F.struct(cells, "place", "id"))
    return number_rows(placed, "order").withColumn("block", F.floor((F.col("idx") - 1) / BLOCK)).drop("order", "idx")


def _near_blocks(blocks: DataFrame, widest: float) -> DataFrame:
    """Pairs of blocks, ``a`` <= ``b``, whose boxes do not rule out a similar pair."""
    ends = [f(F.get("place", F.lit(k))).alias(f"{n}{k}") for k in range(DIRECTIONS) for n, f in (("low", F.min), ("high", F.max))]
    leaves = stored(blocks.groupBy("block").agg(*ends), "boxes")
    last = leaves.agg(F.max("block")).first()[0]
    levels = [leaves]
    while last >= FAN:
        last //= FAN
        ends = [getattr(F, n)(f"{c}{k}").alias(f"{c}{k}") for k in range(DIRECTIONS) for c, n in (("low", "min"), ("high", "max"))]
        levels.append(levels[-1].groupBy(F.floor(F.col("block") / FAN).alias("block")).agg(*ends))
    pairs = leaves.sparkSession.range(1).select(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    gap = sum(F.pow(F.greatest(F.lit(0.0), F.coalesce(F.col(f"x.low{k}") - F.col(f"y.high{k}"), F.lit(0.0)),
                               F.coalesce(F.col(f"y.low{k}") - F.col(f"x.high{k}"), F.lit(0.0))), F.lit(2)) for k in range(DIRECTIONS))
    for boxes in reversed(levels):
        inner = F.sequence(F.lit(0), F.lit(FAN - 1))
        split = (pairs.withColumn("i", F.explode(inner)).withColumn("j", F.explode(inner))
                 .select((F.col("a") * FAN + F.col("i")).alias("a"), (F.col("b") * FAN + F.col("j")).alias("b")).filter("a <= b"))
        pairs = stored(split.join(boxes.alias("x"), F.col("a") == F.col("x.block"))
                       .join(boxes.alias("y"), F.col("b") == F.col("y.block"))
                       .filter(gap <= widest * widest + 1e-9).select("a", "b"), "near-blocks")
    return pairs


def _groups(similar: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows and columns of a boolean matrix, the first row of their component; -1 without any."""
    rows, columns = np.full(similar.shape[0], -1), np.full(similar.shape[1], -1)
    for first in np.flatnonzero(similar.any(axis=1)):
        new = np.array([first]) if rows[first] < 0 else ()
        while len(new):
            rows[new] = first
            reached = np.flatnonzero(similar[new].any(axis=0) & (columns < 0))
            columns[reached] = first
            new = np.flatnonzero(similar[:, reached].any(axis=1) & (rows < 0))
    return rows, columns


def _compare(least: float):
    """Links between the two sides of a pair of blocks: counts, and one link to each member of a group."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        side, size = table["side"].to_numpy(), table["vector"].combine_chunks().value_lengths().to_numpy()
        same = table["a"][0].as_py() == table["b"][0].as_py()
        found = [], [], []
        for length in np.unique(size):
            parts = [table.filter(pa.array((side == s) & (size == length))) for s in ((0,) if same else (0, 1))]
            if not all(p.num_rows for p in parts):
                continue
            units = [_matrix(p["vector"].combine_chunks()) for p in parts]
            ids, copies = ([p[c].to_numpy() for p in parts] for c in ("id", "copies"))
            similar = np.empty((len(ids[0]), len(ids[-1])), bool)
            for k in range(0, len(similar), 512):
                np.greater_equal(units[0][k: k + 512] @ units[-1].T, least, out=similar[k: k + 512])
            if same:
                np.fill_diagonal(similar, False)
            links = similar @ copies[-1], copies[0] @ similar
            if same:  # a vector's row and column are one node
                np.fill_diagonal(similar, True)
            for own, group, n in list(zip((ids[0], ids[-1]), _groups(similar), links))[: 1 if same else 2]:
                linked = np.flatnonzero(n)
                for out, values in zip(found, (own[linked], n[linked], ids[0][group[linked]])):
                    out.append(values)
        return pa.table({n: pa.array(np.concatenate(x) if x else np.zeros(0), pa.int64())
                         for n, x in zip(("id", "links", "mate"), found)})

    return compare


def similar_vectors(df: DataFrame, least: float = 0.9, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Number of similar vectors and component of every vector.

    Two rows are linked if their vectors have the same length and a cosine of
    at least ``least``, computed in double precision.  Returns ``key``,
    ``n_links`` (other rows linked directly), ``component_id`` (smallest key
    reachable by links) and ``kept`` (whether that is the row's own).  Vectors
    that are null, empty, zero or hold null or non-finite numbers have no links.
    Vectors may have any length, and of several lengths each is compared with its own.

    Equal vectors are compared once, however many there are.  ``key`` is a
    64-bit integer without nulls, unique in the table.
    """
    rows = df.select(df[key].cast("long").alias("id"), df[vector].alias("vector"))
    print_of = F.struct(F.xxhash64(F.lit(1), "vector"), F.xxhash64(F.lit(2), "vector"))
    marked = stored(rows.select("id", F.when(_usable("vector"), print_of).alias("print"), "vector"), "vectors")
    distinct = stored(marked.filter("print is not null").groupBy("print")
                      .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.any_value("vector").alias("vector")),
                      "distinct-vectors")
    lengths = distinct.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return marked.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"),
                             F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    widest = float(np.sqrt(max(0.0, 2 - 2 * least)))
    blocks = stored(_blocks(distinct.select("id", "copies", "vector"), lengths["n"], widest), "blocks")
    pairs = _near_blocks(blocks, widest)
    sides = pairs.select("a", "b", F.explode(F.when(F.col("a") == F.col("b"), F.array(F.struct(F.lit(0).alias("side"), F.col("a").alias("block"))))
                                             .otherwise(F.array(F.struct(F.lit(0).alias("side"), F.col("a").alias("block")),
                                                                F.struct(F.lit(1).alias("side"), F.col("b").alias("block"))))).alias("of"))
    found = stored(sides.select("a", "b", "of.side", "of.block").join(blocks.select("block", "id", "copies", "vector"), "block")
                   .groupBy("a", "b").applyInArrow(_compare(least), "id long, links long, mate long"), "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("id").alias("a"), F.col("mate").alias("b")))
    merged = (distinct.select("print", "id", "copies").join(links, "id", "left")
              .join(groups.withColumnRenamed("node", "id"), "id", "left")
              .select("print", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n"),
                      F.coalesce("component", "id").alias("component")))
    component = F.coalesce("component", "id")
    return (marked.select("id", "print").join(merged, "print", "left")
            .select(F.col("id").alias(key), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), (component == F.col("id")).alias("kept")))
