"""Mixing sources to target weights by drawing how often each document appears."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.stored import broadcast_if_small, stored

#: A Poisson variable of a larger mean is drawn as the sum of several.
LARGEST_MEAN = 32.0
#: Terms of the distribution for one draw; beyond them lies less than 1e-30.
_TERMS = 192


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, power: float = 0.5,
                     source: str = "source", text: str = "text") -> DataFrame:
    """``of`` (a source) and ``rate``: how often its documents should appear on average.

    A source's target is its weight (1 unless given) times its size in bytes
    to ``power``: 1 keeps the present shares, 0 makes shares follow the
    weights alone.  Rates are scaled so that the mixture stays as large as the
    input.  Null is a source of its own.
    """
    sizes = docs.groupBy(docs[source].alias("of")).agg(
        F.sum(F.coalesce(F.octet_length(docs[text]), F.lit(0)) + 1).cast("double").alias("bytes"))
    weight = F.lit(1.0)
    for name, value in (weights or {}).items():
        weight = F.when(F.col("of") == name, float(value)).otherwise(weight)
    sizes = stored(sizes.withColumn("target", weight * F.pow("bytes", F.lit(power))), "source-sizes")
    total = sizes.agg(F.sum("bytes").alias("all_bytes"), F.sum("target").alias("all_targets"))
    return (sizes.crossJoin(F.broadcast(total))  # one row
            .select("of", (F.col("target") / F.col("all_targets") * F.col("all_bytes") / F.col("bytes")).alias("rate")))


def _cumulative(mean: Column) -> Column:
    """Array of P(X <= k) for k = 0, 1, ... of a Poisson variable."""
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_TERMS)), start,
        lambda s, k: F.struct((s["p"] * mean / k).alias("p"),
                              F.concat(s["sums"], F.array(F.element_at(s["sums"], -1) + s["p"] * mean / k)).alias("sums")),
        lambda s: s["sums"])


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, power: float = 0.5, seed: int = 0,
                key: str = "doc_id", source: str = "source", text: str = "text", copy: str = "copy") -> DataFrame:
    """Every document as often as a Poisson draw says, in a random global order.

    The draw inverts the distribution function at a number hashed from
    ``seed`` and ``key``, so a rerun gives the same mixture, and its mean is
    the rate of the document's source (see :func:`repetition_rates`).  The
    result has the columns of ``docs`` and ``copy``, numbered from 0 for each
    document; a column of that name is replaced.  Rows that repeat a key are
    drawn alike.  Documents with null texts count one byte.  An empty table
    gives no rows.
    """
    rates = repetition_rates(docs, weights, power, source, text)
    rates = stored(rates.withColumn("draws", F.greatest(F.lit(1), F.ceil(F.col("rate") / LARGEST_MEAN)).cast("int"))
                   .withColumn("below", _cumulative(F.col("rate") / F.col("draws")))
                   .select(F.struct("of", "draws", "below").alias("_rate")), "source-rates")
    uniform = lambda i: (F.shiftrightunsigned(F.xxhash64(F.lit(seed), i, docs[key]), 11).cast("double") + 0.5) / float(1 << 53)
    times = F.aggregate(F.sequence(F.lit(1), F.col("_rate.draws")), F.lit(0),
                        lambda n, i: n + F.size(F.filter("_rate.below", lambda p: p < uniform(i))))
    rows = (docs.join(broadcast_if_small(rates), docs[source].eqNullSafe(F.col("_rate.of")))
            .withColumn("_times", times).filter("_times > 0")
            .withColumn(copy, F.explode(F.sequence(F.lit(0), F.col("_times") - 1))).drop("_times", "_rate"))
    place = F.xxhash64(F.lit(seed + 1), F.col(key), F.col(copy))
    return rows.repartition(place).sortWithinPartitions(F.xxhash64(F.lit(seed + 2), F.col(key), F.col(copy)))
