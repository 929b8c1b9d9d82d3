"""Places of reports: estimates for those without coordinates, and sites that cover the most of them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.functions.geo import DEFAULT_RADIUS_M, METRES_PER_FOOT, distance_m
from fieldwork.streaming.storage import new_location


def located_by_address(reports: DataFrame) -> DataFrame:
    """(row_id, address, n_placed, x_est, y_est) for every report without a place.

    ``reports`` has row_id, address, x and y.  A report is placed when both
    coordinates are there and not both 0.  The estimate is the median of each
    coordinate over the placed reports of the address; without any, or
    without an address, n_placed is 0 and the estimates are NULL.

    Equal coordinates of an address are counted first, and medians are taken
    over the counts: what an address gathers grows with its different
    coordinates, not with its reports.
    """
    is_placed = F.coalesce((F.col("x") != 0) | (F.col("y") != 0), F.lit(False)) & F.col("x").isNotNull() & F.col("y").isNotNull()
    axes = F.inline(F.array(*[F.struct(F.lit(axis).alias("axis"), F.col(axis).alias("at")) for axis in ("x", "y")]))
    counts = (reports.filter(is_placed & (F.col("address") != "")).select("address", axes)
              .groupBy("address", "axis", "at").agg(F.count(F.lit(1)).alias("n")))
    medians = counts.groupBy("address", "axis").agg(F.percentile("at", 0.5, F.col("n")).alias("median"), F.sum("n").alias("n"))
    known = medians.groupBy("address").agg(F.max("n").alias("n"), *[
        F.max(F.when(F.col("axis") == axis, F.col("median"))).alias(f"{axis}_est") for axis in ("x", "y")])
    return (reports.filter(~is_placed).select("row_id", "address").join(known, "address", "left")
            .select("row_id", "address", F.coalesce("n", F.lit(0)).cast("long").alias("n_placed"), "x_est", "y_est"))


def watch_sites(points: DataFrame, most: int = 10, radius_m: float = DEFAULT_RADIUS_M, step: int = 100) -> DataFrame:
    """(site_rank, sx, sy, n_new, n_all): sites that cover the most points, chosen one after another.

    ``points`` has x and y in feet.  Sites lie on multiples of ``step`` feet
    and cover what is closer than ``radius_m``.  Each is the one covering the
    most points (n_new) that no earlier site covers, ties going to the
    smaller sx, then sy; n_all counts all it covers.  There are fewer than
    ``most`` once everything is covered, or where no site is near a point.

    Points and the counts of all sites are stored once.  A choice then only
    takes from these counts the points that chosen sites cover.
    """
    spark, folder = points.sparkSession, new_location(points.sparkSession, "watch-sites")
    points.groupBy("x", "y").agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{folder}/points")
    stored = spark.read.parquet(f"{folder}/points")
    _covered_by_site(stored, radius_m, step).write.parquet(f"{folder}/sites")
    sites = spark.read.parquet(f"{folder}/sites")
    chosen = []
    while len(chosen) < most:
        left = sites.withColumn("n_new", F.col("n"))
        if chosen:
            covered = reduce(Column.__or__, [distance_m("x", "y", s.sx, s.sy) < radius_m for s in chosen])
            taken = _covered_by_site(stored.filter(covered), radius_m, step).withColumnRenamed("n", "taken")
            left = sites.join(taken, ["sx", "sy"], "left").withColumn("n_new", F.col("n") - F.coalesce("taken", F.lit(0)))
        best = left.filter(F.col("n_new") > 0).orderBy(F.desc("n_new"), "sx", "sy").first()
        if best is None:
            break
        chosen.append(best)
    return spark.createDataFrame([(rank, s.sx, s.sy, s.n_new, s.n) for rank, s in enumerate(chosen, 1)],
                                 "site_rank int, sx long, sy long, n_new long, n_all long")


def _covered_by_site(points: DataFrame, radius_m: float, step: int) -> DataFrame:
    """(sx, sy, n): how many of the counted points each site covers."""
    reach = int(radius_m / METRES_PER_FOOT / step) + 1
    near = lambda c: F.explode(F.transform(F.sequence(F.lit(-reach), F.lit(reach + 1)),
                                           lambda k: ((F.floor(F.col(c) / step) + k) * step).cast("long")))
    pairs = points.select("*", near("x").alias("sx")).select("*", near("y").alias("sy"))
    return (pairs.filter(distance_m("x", "y", F.col("sx"), F.col("sy")) < radius_m)
            .groupBy("sx", "sy").agg(F.sum("n").alias("n")))
