"""Approximate answers in bounded memory.

* Distinct counts use Spark's HyperLogLog++ aggregate.
* Frequent items use Spark's ``approx_top_k`` sketch; only one summary of
  bounded size per task is shuffled.
* Percentiles use Spark's Greenwald-Khanna based ``percentile_approx``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CAPACITY = 4096
# Relative standard deviation asked from HyperLogLog++.
DISTINCT_RSD = 0.01


def approx_distinct(items: DataFrame, col: str, by: tuple[str, ...] = (),
                    alias: str = "n_distinct_est", rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct ``col`` values, overall or per group."""
    agg = F.approx_count_distinct(col, rsd).cast("long").alias(alias)
    return items.groupBy(*by).agg(agg) if by else items.agg(agg)


def frequent_items(items: DataFrame, col: str, k: int,
                   capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Up to k most frequent values of ``col`` with estimated counts.

    ``capacity`` is the number of values that each task's summary tracks.
    """
    top = items.agg(F.expr(f"approx_top_k(`{col}`, {int(k)}, {int(capacity)})").alias("_top"))
    return (top.select(F.explode("_top").alias("_top"))
            .select(F.col("_top.item").alias(col), F.col("_top.count").cast("long").alias("n_est")))


def approx_percentiles(values: DataFrame, col: str, by: tuple[str, ...],
                       quantiles: dict[str, float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``col`` per group; rank error <= n / accuracy."""
    probs = list(quantiles.values())
    grouped = values.groupBy(*by).agg(
        F.percentile_approx(col, probs, accuracy).alias("_q"))
    return grouped.select(*by, *[F.col("_q")[i].alias(name)
                                for i, name in enumerate(quantiles)])
