"""Incidents that follow others close by within days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.functions.geo import DEFAULT_RADIUS_M, METRES_PER_FOOT, distance_m


def near_repeats(reports: DataFrame, most_days: int = 28, radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """(days_apart, n_pairs) for 0 to ``most_days``: pairs of reports closer than ``radius_m``.

    ``reports`` has x, y (feet) and ``day`` (a date).  Reports of one place
    and day are counted first and pairs follow from the counts, so a busy
    address costs one row a day.  Places meet in an equi-join on cells of the
    grid and spans of days: the earlier one looks in the cells around its own
    and in its own span and the next.
    """
    cell, span = radius_m / METRES_PER_FOOT * 1.001, most_days + 1
    places = (reports.groupBy("x", "y", F.unix_date("day").alias("day")).agg(F.count(F.lit(1)).alias("n"))
              .select("*", F.floor(F.col("x") / cell).alias("cx"), F.floor(F.col("y") / cell).alias("cy"), F.floor(F.col("day") / span).alias("span")))
    around = F.array(*[F.struct(F.lit(i).alias("x"), F.lit(j).alias("y"), F.lit(k).alias("span"))
                       for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (0, 1)])
    first = places.withColumn("to", F.explode(around)).select(
        F.struct("day", "x", "y").alias("a"), F.col("n").alias("a_n"), (F.col("cx") + F.col("to.x")).alias("cx"),
        (F.col("cy") + F.col("to.y")).alias("cy"), (F.col("span") + F.col("to.span")).alias("span"))
    later = places.select(F.struct("day", "x", "y").alias("b"), F.col("n").alias("b_n"), "cx", "cy", "span")
    near = distance_m("a.x", "a.y", F.col("b.x"), F.col("b.y")) < radius_m
    between = first.join(later, ["cx", "cy", "span"]).filter((F.col("a") < F.col("b")) & near)
    pairs = (between.select((F.col("b.day") - F.col("a.day")).alias("days_apart"), (F.col("a_n") * F.col("b_n")).alias("n"))
             .unionByName(places.select(F.lit(0).alias("days_apart"), (F.col("n") * (F.col("n") - 1) / 2).cast("long").alias("n"))))
    counts = pairs.filter(F.col("days_apart") <= most_days).groupBy("days_apart").agg(F.sum("n").alias("n_pairs"))
    days = reports.sparkSession.range(span).select(F.col("id").cast("int").alias("days_apart"))
    return days.join(counts, "days_apart", "left").select("days_apart", F.coalesce("n_pairs", F.lit(0)).cast("long").alias("n_pairs"))
