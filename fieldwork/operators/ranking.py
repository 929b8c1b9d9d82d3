"""Ranks by descending count, with ties, computed without a global sort.

rank = 1 + the number of rows with a larger value.  It only depends on
the value, so it is computed on the histogram of values (one row per
distinct value, a small table: k distinct counts need at least
k(k+1)/2 occurrences) and joined back.  When only ranks up to k are
wanted, the histogram is cut first, so at most k rows are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_rank(df: DataFrame, value: str = "n", k: int | None = None) -> DataFrame:
    """Add ``rank`` (int); with ``k`` keep only rows ranked k or better.

    Every row tied at the cut-off is kept, so more than k rows can remain.
    """
    hist = df.groupBy(value).agg(F.count(F.lit(1)).alias("_rows"))
    above = Window.orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(
        value,
        (F.coalesce(F.sum("_rows").over(above), F.lit(0)) + 1).cast("int").alias("rank"))
    if k is None:
        return df.join(ranks, value).select(*df.columns, "rank")
    ranks = ranks.filter(F.col("rank") <= k)
    # At most k rows remain, since ranks of distinct values are distinct.
    return df.join(F.broadcast(ranks), value).select(*df.columns, "rank")
