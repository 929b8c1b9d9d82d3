"""Temperature statistics over parsed weather readings.

Inputs come from :mod:`fieldwork.sources.weather`.  Every aggregate here
is algebraic (max, min, count, sums of flags), so Spark combines it
partially in each task and shuffles one row per group and task; a station
holding a large share of all records does not overload any task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldwork.sources.weather import GOOD_QUALITY, MISSING_TENTHS


def extremes(valid: DataFrame, by: Sequence[str] = ("year",)) -> DataFrame:
    """(by..., max_temp_tenths, min_temp_tenths, n_valid)."""
    return valid.groupBy(*by).agg(
        F.max("temp_tenths").alias("max_temp_tenths"),
        F.min("temp_tenths").alias("min_temp_tenths"),
        F.count(F.lit(1)).alias("n_valid"))


def extreme_records(valid: DataFrame, by: str = "year") -> DataFrame:
    """Every reading equal to its group's maximum ('max') or minimum ('min').

    The per-group extremes are a small aggregate joined back on the group
    key (broadcast when the runtime size allows), so the readings are
    never shuffled; a reading that is both gives two rows.
    """
    ext = valid.groupBy(by).agg(F.max("temp_tenths").alias("_hi"),
                                F.min("temp_tenths").alias("_lo"))
    hits = valid.join(ext, by).filter(
        (F.col("temp_tenths") == F.col("_hi")) | (F.col("temp_tenths") == F.col("_lo")))
    kinds = F.filter(F.array(
        F.when(F.col("temp_tenths") == F.col("_hi"), F.lit("max")),
        F.when(F.col("temp_tenths") == F.col("_lo"), F.lit("min"))),
        lambda k: k.isNotNull())
    return hits.select(by, F.explode(kinds).alias("kind"), "record_id",
                       "station", "temp_tenths")


def quality_profile(readings: DataFrame, by: Sequence[str] = ("year",)) -> DataFrame:
    """(by..., n_records, n_missing, n_bad_quality, n_valid)."""
    missing = F.col("temp_tenths") == MISSING_TENTHS
    good = F.col("quality").isin(*GOOD_QUALITY)
    return readings.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(missing).cast("long").alias("n_missing"),
        F.count_if(~missing & ~good).cast("long").alias("n_bad_quality"),
        F.count_if(~missing & good).cast("long").alias("n_valid"))


def quality_code_counts(readings: DataFrame) -> DataFrame:
    """(quality, n_records, n_missing) over well-formed records."""
    return readings.groupBy("quality").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("temp_tenths") == MISSING_TENTHS).cast("long").alias("n_missing"))


def station_coverage(valid: DataFrame) -> DataFrame:
    """(station, n_valid, first_year, last_year, n_years).

    Readings are first reduced to one row per station and year (a partial
    aggregate), then summarised per station.
    """
    per_year = valid.groupBy("station", "year").agg(F.count(F.lit(1)).alias("_n"))
    return per_year.groupBy("station").agg(
        F.sum("_n").cast("long").alias("n_valid"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("n_years"))


def daily_range(valid: DataFrame) -> DataFrame:
    """(station, year, n_days, mean_range_tenths, max_range_tenths).

    A station-day with at least two valid readings has a range, its highest
    minus its lowest reading; days are then summarised per station and
    year.  Both steps are partial aggregates.
    """
    days = (valid.filter(F.col("month").isNotNull() & F.col("day").isNotNull())
            .groupBy("station", "year", "month", "day")
            .agg(F.max("temp_tenths").alias("_hi"), F.min("temp_tenths").alias("_lo"),
                 F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") >= 2)
            .withColumn("_range", F.col("_hi") - F.col("_lo")))
    return days.groupBy("station", "year").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("_range").alias("mean_range_tenths"),
        F.max("_range").alias("max_range_tenths"))


def year_gaps(valid: DataFrame) -> DataFrame:
    """(station, year): years inside a station's first-to-last span of
    numeric years with no valid reading.

    Spans are built per station from its own (station, year) aggregate, so
    the generated calendar is at most the span of years per station; the
    present years are removed with an anti-join on (station, year).
    """
    present = (valid.select("station", F.col("year").try_cast("int").alias("y"))
               .filter(F.col("y").isNotNull()).distinct())
    spans = present.groupBy("station").agg(F.min("y").alias("_first"), F.max("y").alias("_last"))
    calendar = spans.select("station", F.explode(F.sequence("_first", "_last")).alias("y"))
    return (calendar.join(present, ["station", "y"], "left_anti")
            .select("station", F.lpad(F.col("y").cast("string"), 4, "0").alias("year")))


def monthly_anomalies(valid: DataFrame) -> DataFrame:
    """(station, year, month, n_valid, mean_tenths, normal_tenths, anomaly_tenths).

    mean_tenths is the station-month's mean valid reading in that year;
    normal_tenths the station's mean valid reading for that calendar month
    over all years; the anomaly is their difference.  Both means are exact
    integer sums divided once, so the result does not depend on the order
    in which partial sums meet.  The normals come from the monthly sums
    (no second scan) and are joined back as a small aggregate.
    """
    monthly = (valid.filter(F.col("month").isNotNull())
               .groupBy("station", "year", "month")
               .agg(F.count(F.lit(1)).alias("n_valid"),
                    F.sum("temp_tenths").alias("_sum")))
    normals = (monthly.groupBy("station", "month")
               .agg((F.sum("_sum") / F.sum("n_valid")).alias("normal_tenths")))
    mean = (F.col("_sum") / F.col("n_valid")).alias("mean_tenths")
    return (monthly.join(normals, ["station", "month"])
            .select("station", "year", "month", "n_valid", mean, "normal_tenths",
                    ((F.col("_sum") / F.col("n_valid")) - F.col("normal_tenths"))
                    .alias("anomaly_tenths")))


def outliers(valid: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Valid readings more than ``threshold`` standard deviations from the
    mean of their station and calendar month (over all years).

    (record_id, station, year, month, temp_tenths, mean_tenths, std_tenths,
    z).  Groups need at least two readings and a positive deviation; the
    mean and deviation come from exact integer sums.  The
    per-(station, month) statistics are an aggregate joined back to the
    readings; adaptive execution broadcasts it when small and splits skewed
    keys otherwise.
    """
    monthly = valid.filter(F.col("month").isNotNull())
    x = F.col("temp_tenths").cast("long")
    sums = (monthly.groupBy("station", "month")
            .agg(F.count(F.lit(1)).alias("_n"), F.sum(x).alias("_s"), F.sum(x * x).alias("_q")))
    # Sample variance from exact sums: (n*q - s*s) / (n*(n-1)), the
    # numerator in 38-digit decimals, so no rounding before the division.
    exact = "decimal(38,0)"
    numerator = (F.col("_n").cast(exact) * F.col("_q").cast(exact)
                 - F.col("_s").cast(exact) * F.col("_s").cast(exact))
    stats = (sums.filter((F.col("_n") >= 2) & (numerator > 0))
             .select("station", "month",
                     (F.col("_s") / F.col("_n")).alias("mean_tenths"),
                     F.sqrt(numerator.cast("double")
                            / (F.col("_n") * (F.col("_n") - 1)).cast("double"))
                     .alias("std_tenths")))
    z = (F.col("temp_tenths") - F.col("mean_tenths")) / F.col("std_tenths")
    return (monthly.join(stats, ["station", "month"])
            .withColumn("z", z)
            .filter(F.abs(F.col("z")) > F.lit(float(threshold)))
            .select("record_id", "station", "year", "month", "temp_tenths",
                    "mean_tenths", "std_tenths", "z"))


def frost_spells(daily: DataFrame) -> DataFrame:
    """(station, first_day, n_days, min_temp_tenths): runs of consecutive frost days.

    ``daily`` has one row per station and ``day`` (a date) with the day's
    lowest ``min_temp_tenths``.  Days of one run have the same difference
    between their date and their place among the station's frost days, across
    the ends of months and years.  A station has at most one row a day, so
    its window stays small.
    """
    order = Window.partitionBy("station").orderBy("day")
    run = F.date_sub("day", F.row_number().over(order))
    return (daily.filter(F.col("min_temp_tenths") < 0).withColumn("_run", run)
            .groupBy("station", "_run")
            .agg(F.min("day").alias("first_day"), F.count(F.lit(1)).cast("int").alias("n_days"),
                 F.min("min_temp_tenths").alias("min_temp_tenths"))
            .drop("_run"))


def temperature_trend(valid: DataFrame) -> DataFrame:
    """(station, n_years, trend_tenths_per_decade) for stations with readings in two or more years.

    The slope of the least-squares line through the yearly means, each year
    weighing the same.
    """
    yearly = (valid.filter(F.col("year").rlike(r"^[0-9]{4}\z"))
              .groupBy("station", F.col("year").cast("int").alias("year"))
              .agg((F.sum("temp_tenths") / F.count(F.lit(1))).alias("mean")))
    return (yearly.groupBy("station")
            .agg(F.count(F.lit(1)).alias("n_years"),
                 (10 * F.regr_slope("mean", "year")).alias("trend_tenths_per_decade"))
            .filter(F.col("n_years") >= 2))


def late_arrivals(records: DataFrame, late_days: int) -> DataFrame:
    """(station, year, n_records, n_late): records that arrived more than ``late_days`` after their observation.

    ``records`` has ``line``, ``observed`` and ``loaded_at``.  A record sent
    again arrived when its first copy did; copies meet in one partial
    aggregate with a fixed-width value, so nothing is sorted.
    """
    once = records.groupBy("line", "station", "year", "observed").agg(F.min("loaded_at").alias("arrived"))
    late = F.col("arrived") > F.col("observed") + F.make_dt_interval(F.lit(late_days))
    return once.groupBy("station", "year").agg(F.count(F.lit(1)).alias("n_records"), F.count_if(late).alias("n_late"))


def missing_estimates(timed: DataFrame, block_minutes: int = 60 * 24 * 366) -> DataFrame:
    """(record_id, station, est_tenths, gap_minutes): a value for every missing reading.

    ``timed`` has record_id, station, ``minute`` (counted from any fixed
    time), ``is_missing`` and ``tenths``, the reading where it is valid, else
    NULL.  Valid readings of one minute act as their mean.  The estimate lies
    on the straight line between the valid readings just before and after,
    ``gap_minutes`` apart; it is NULL where either is lacking.

    A station's series is cut into blocks of ``block_minutes``.  Windows
    look for the nearest readings inside a block, which has at most one row a
    minute; blocks take what lies beyond their ends from a table with one row
    per block.
    """
    series = (timed.filter(F.col("is_missing") | F.col("tenths").isNotNull())
              .groupBy("station", "minute")
              .agg(F.avg("tenths").alias("mean"), F.max("is_missing").alias("is_missing"))
              .withColumn("block", F.floor(F.col("minute") / block_minutes))
              .withColumn("reading", F.when(F.col("mean").isNotNull(), F.struct("minute", "mean"))))
    blocks = series.groupBy("station", "block").agg(F.min("reading").alias("first"), F.max("reading").alias("last"))
    earlier = Window.partitionBy("station").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("station").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    beyond = blocks.select("station", "block", F.last("last", True).over(earlier).alias("earlier"),
                           F.last("first", True).over(later).alias("later"))
    so_far = lambda order: Window.partitionBy("station", "block").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    nearest = (series.withColumn("before", F.last("reading", True).over(so_far(F.col("minute"))))
               .withColumn("after", F.last("reading", True).over(so_far(F.desc("minute"))))
               .filter("is_missing").join(beyond, ["station", "block"])
               .select("station", "minute", F.coalesce("before", "earlier").alias("a"), F.coalesce("after", "later").alias("b")))
    gap = F.col("b.minute") - F.col("a.minute")
    slope = (F.col("b.mean") - F.col("a.mean")) / gap
    estimates = nearest.select("station", "minute", gap.alias("gap_minutes"), F.when(gap == 0, F.col("a.mean")).otherwise(
        F.col("a.mean") + slope * (F.col("minute") - F.col("a.minute"))).alias("est_tenths"))
    return (timed.filter("is_missing").join(estimates, ["station", "minute"])
            .select("record_id", "station", "est_tenths", "gap_minutes"))
