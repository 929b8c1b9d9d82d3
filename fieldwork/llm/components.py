"""Connected components of a graph given by its links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for all nodes of ``links``.

    ``links`` has the columns ``a`` and ``b``, 64-bit integers without nulls;
    direction, repeats and loops do not matter.  Each round every node moves
    to the least of itself and its neighbours, and links between moved nodes
    are all that is left, so the graph shrinks by a constant factor: nodes are
    compared by hashes, which are distinct for distinct integers, and so are
    in random order along any chain.  Nothing is collected; each task holds a
    share of nodes or links.
    """
    links = links.filter("a != b")
    edges = stored(links.select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b")).distinct(), "links")
    moves = []
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        to = stored(both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("to")), "moves")
        moves.append(to)
        edges = stored(edges.join(to.withColumnRenamed("to", "x"), "a")
                       .join(to.select(F.col("a").alias("b"), F.col("to").alias("y")), "b")
                       .filter("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
                       .distinct(), "links")
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    placed = nodes.withColumn("at", F.xxhash64("node"))
    for to in moves:
        placed = placed.join(to.withColumnRenamed("a", "at"), "at", "left").select("node", F.coalesce("to", "at").alias("at"))
    placed = stored(placed, "placed")
    least = placed.groupBy("at").agg(F.min("node").alias("component"))
    return placed.join(least, "at").select("node", "component")


def reached(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric boolean matrix, the first row that links lead to."""
    first = np.full(len(linked), -1)
    for start in range(len(linked)):
        new = np.array([start]) if first[start] < 0 else ()
        while len(new):
            first[new] = start
            new = np.flatnonzero(linked[new].any(axis=0) & (first < 0))
    return first
