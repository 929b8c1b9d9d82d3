"""Jobs over the fixed-width weather archive (``weather_lines``).

Malformed records are left out of every statistic and listed by
:func:`weather_quarantine`; the exports can instead fail on the first one
(``strict=True``).  Re-sent records count like any other record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.operators import sketches
from fieldwork.operators import weather as W
from fieldwork.sinks.text import write_key_value
from fieldwork.sources import weather as src
from fieldwork.sources.tables import read_lines_table
from fieldwork.sources.text_files import read_lines


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_lines_table(spark, folder, "weather_lines")


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return src.valid_readings(_records(spark, folder))


def max_temperature_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """(year, max_temp_tenths): each year's highest valid reading."""
    return _valid(spark, folder).groupBy("year").agg(
        F.max("temp_tenths").alias("max_temp_tenths"))


def min_temperature_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """(year, min_temp_tenths): each year's lowest valid reading."""
    return _valid(spark, folder).groupBy("year").agg(
        F.min("temp_tenths").alias("min_temp_tenths"))


def ingest_weather_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings of every well-formed record, valid or not."""
    return src.readings(_records(spark, folder))


def weather_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """(record_id, reason, line) of malformed records."""
    return src.quarantine(_records(spark, folder))


def valid_weather_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings that are present and carry a good quality code."""
    return _valid(spark, folder)


def temperature_extremes_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """(year, max_temp_tenths, min_temp_tenths, n_valid) in one aggregate."""
    return W.extremes(_valid(spark, folder), ["year"])


def temperature_extremes_by_station_year(spark: SparkSession, folder: str) -> DataFrame:
    """(station, year, max_temp_tenths, min_temp_tenths, n_valid)."""
    return W.extremes(_valid(spark, folder), ["station", "year"])


def extreme_readings_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """(year, kind, record_id, station, temp_tenths) of the records holding
    each year's extremes, ties and re-sent copies included."""
    return W.extreme_records(_valid(spark, folder), "year")


def reading_quality_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """(year, n_records, n_missing, n_bad_quality, n_valid)."""
    return W.quality_profile(src.readings(_records(spark, folder)), ["year"])


def monthly_temperature_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """(year, month, max_temp_tenths, min_temp_tenths, n_valid)."""
    return W.extremes(_valid(spark, folder), ["year", "month"])


def station_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """(station, n_valid, first_year, last_year, n_years)."""
    return W.station_coverage(_valid(spark, folder))


def reading_counts_by_quality_code(spark: SparkSession, folder: str) -> DataFrame:
    """(quality, n_records, n_missing) over well-formed records."""
    return W.quality_code_counts(src.readings(_records(spark, folder)))


def daily_temperature_range(spark: SparkSession, folder: str) -> DataFrame:
    """(station, year, n_days, mean_range_tenths, max_range_tenths): how much
    the temperature swings within a day, per station and year."""
    return W.daily_range(src.valid_readings(_records(spark, folder), with_day=True))


def station_year_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """(station, year): years between a station's first and last year with
    valid readings that have none, to find holes in coverage."""
    return W.year_gaps(_valid(spark, folder))


def seasonal_temperature_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """(station, year, month, n_valid, mean_tenths, normal_tenths,
    anomaly_tenths): each station-month against that station's normal for
    the same calendar month, to spot unusual months."""
    return W.monthly_anomalies(_valid(spark, folder))


def weather_station_outliers(spark: SparkSession, folder: str,
                             threshold: float = 3.0) -> DataFrame:
    """Valid readings more than ``threshold`` standard deviations from their
    station-month mean: values that pass the quality code but look wrong."""
    return W.outliers(_valid(spark, folder), threshold)


def approx_temperature_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """(year, p50, p90): approximate median and 90th percentile per year."""
    return sketches.approx_percentiles(_valid(spark, folder), "temp_tenths", ("year",),
                                       {"p50": 0.5, "p90": 0.9})


def frost_spells(spark: SparkSession, folder: str) -> DataFrame:
    """(station, first_day, n_days, min_temp_tenths): each station's runs of
    consecutive days with a valid reading below zero."""
    valid = src.valid_records(_records(spark, folder)).withColumn("day", src.observed_day())
    daily = valid.filter(F.col("day").isNotNull()).groupBy("station", "day").agg(F.min("temp_tenths").alias("min_temp_tenths"))
    return W.frost_spells(daily)


def station_temperature_trend(spark: SparkSession, folder: str) -> DataFrame:
    """(station, n_years, trend_tenths_per_decade): how fast each station has
    warmed or cooled, from its yearly mean readings."""
    return W.temperature_trend(_valid(spark, folder))


def weather_late_arrivals(spark: SparkSession, folder: str, late_days: int = 90) -> DataFrame:
    """(station, year, n_records, n_late): how many records of the feed came
    more than ``late_days`` after their observation, to judge how complete
    recent years are.  Missing and suspect readings count too."""
    parsed = src.parse_records(read_lines_table(spark, folder, "weather_feed_lines")).filter(F.col("reason").isNull())
    timed = parsed.select("line", "station", "year", src.observed_time().alias("observed"), F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"))
    return W.late_arrivals(timed.filter(F.col("observed").isNotNull()), late_days)


def missing_temperature_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """(record_id, station, est_tenths, gap_minutes): fill the gaps of each
    station's series from the valid readings just before and after them.

    One row per record without a reading; records without a real date and
    time are left out.
    """
    parsed = src.parse_records(_records(spark, folder)).filter(F.col("reason").isNull())
    timed = parsed.select("record_id", "station", src.minute_of(src.observed_time()).alias("minute"),
                          (F.col("temp_tenths") == src.MISSING_TENTHS).alias("is_missing"),
                          F.when(src.is_valid(), F.col("temp_tenths")).alias("tenths"))
    return W.missing_estimates(timed.filter(F.col("minute").isNotNull()))


# --- exports taking input and output paths ---------------------------------


def _write_yearly_extreme(spark: SparkSession, records_path: str, output_path: str, fn,
                          quarantine_path: str | None, strict: bool, text: bool) -> None:
    records = read_lines(spark, records_path, text, "record_id" if strict else None)
    readings = src.readings(records, on_malformed="fail" if strict else "skip")
    extremes = readings.filter(src.is_valid()).groupBy("year").agg(fn("temp_tenths").alias("t"))
    write_key_value(extremes, output_path, "year", "t", order_by=["year"], single_file=True)
    if quarantine_path and not strict:
        src.quarantine(read_lines(spark, records_path, text, "record_id")).write.parquet(quarantine_path)


def write_max_temperature(spark: SparkSession, records_path: str, output_path: str,
                          quarantine_path: str | None = None, strict: bool = False,
                          text: bool = False) -> None:
    """Write 'year TAB max' lines ordered by year; optionally the quarantine.

    With ``text``, ``records_path`` is a folder of text files.
    """
    _write_yearly_extreme(spark, records_path, output_path, F.max, quarantine_path, strict, text)


def write_min_temperature(spark: SparkSession, records_path: str, output_path: str,
                          quarantine_path: str | None = None, strict: bool = False,
                          text: bool = False) -> None:
    """Write 'year TAB min' lines ordered by year; optionally the quarantine.

    With ``text``, ``records_path`` is a folder of text files.
    """
    _write_yearly_extreme(spark, records_path, output_path, F.min, quarantine_path, strict, text)


def write_temperature_report(spark: SparkSession, text_folder: str, output_path: str, quarantine_path: str) -> None:
    """Yearly temperature report of a folder of archive files, read once.

    ``output_path`` gets ``years`` (Parquet: year, max_temp_tenths,
    min_temp_tenths, n_valid) and the text files ``maximum`` and ``minimum``
    with 'year TAB value' lines ordered by year.  Malformed lines are stored
    at ``quarantine_path`` with their file and line number.
    """
    readings = src.readings(read_lines(spark, text_folder, text=True)).filter(src.is_valid())
    W.extremes(readings, ["year"]).write.mode("errorifexists").parquet(f"{output_path}/years")
    years = spark.read.parquet(f"{output_path}/years")
    for name, column in (("maximum", "max_temp_tenths"), ("minimum", "min_temp_tenths")):
        write_key_value(years, f"{output_path}/{name}", "year", column, order_by=["year"], single_file=True)
    malformed = src.quarantine(read_lines(spark, text_folder, text=True, row_id="record_id"))
    malformed.select("record_id.*", "reason", "line").write.mode("errorifexists").parquet(quarantine_path)


def write_readings(spark: SparkSession, records_path: str, output_path: str,
                   quarantine_path: str) -> None:
    """Store the readings table and the quarantine of malformed records."""
    records = spark.read.parquet(records_path)
    src.readings(records).write.mode("errorifexists").parquet(output_path)
    src.quarantine(records).write.mode("errorifexists").parquet(quarantine_path)
