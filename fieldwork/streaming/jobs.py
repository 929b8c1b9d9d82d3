"""Structured Streaming jobs over arriving Parquet files.

Every job takes the folder where files arrive, an output location and a
checkpoint location, and returns the started ``StreamingQuery``.  With
``available_now=True`` the query processes what has arrived, in
micro-batches of at most ``files_per_batch`` files, and stops; started
again with the same checkpoint it continues where it stopped.

Aggregating jobs keep running totals in the state store and publish
changed rows through a per-micro-batch :class:`BatchTable` changelog; the
published table is, for every key, the row of the latest micro-batch.
Spark re-runs an interrupted micro-batch with the same id, which rewrites
the same changelog partition, so nothing is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldwork.functions.geo import DEFAULT_CENTER, DEFAULT_RADIUS_M, distance_m
from fieldwork.operators import text as T
from fieldwork.operators.recent import with_recent_count
from fieldwork.plans.incidents.jobs import (ASSAULT, NEAR_LABEL, ROBBERY,
                                            TOTAL_LABEL)
from fieldwork.sources import incidents as isrc
from fieldwork.sources import weather as wsrc
from fieldwork.sources.tables import corpus_text
from fieldwork.streaming.storage import BATCH_COLUMN, BatchTable

CORPUS_SCHEMA = "line_id BIGINT, file_name STRING, line_no INT, line STRING, loaded_at TIMESTAMP_NTZ"
WEATHER_SCHEMA = "record_id BIGINT, file_name STRING, line STRING, loaded_at TIMESTAMP_NTZ"
INCIDENT_SCHEMA = "row_id BIGINT, file_name STRING, line STRING, received_at TIMESTAMP_NTZ"


def arriving(spark: SparkSession, folder: str, schema: str,
             files_per_batch: int = 32) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder``, oldest first."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def _start(stream: DataFrame, name: str, checkpoint: str, available_now: bool,
           output_mode: str, sink: Callable[[DataFrame, int], None]) -> StreamingQuery:
    writer = (stream.writeStream.queryName(name).outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _changelog_sink(table: BatchTable) -> Callable[[DataFrame, int], None]:
    return lambda rows, batch_id: table.write(rows, batch_id)


def _changes(table: BatchTable, snapshot: BatchTable | None, schema: str | None = None) -> DataFrame:
    """Published rows with their micro-batch ``_b``.

    With a ``snapshot`` (see :func:`snapshot_changelog`) only the changelog
    partitions newer than the snapshot are read besides it; partition
    pruning skips the older ones.
    """
    log = table.read(schema).withColumn("_b", F.col(BATCH_COLUMN).cast("long"))
    if snapshot is None:
        return log
    snap = snapshot.read().withColumn("_b", F.col(BATCH_COLUMN).cast("long"))
    since = snap.agg(F.max("_b")).first()[0]
    return snap.unionByName(log.filter(F.col("_b") > F.lit(since)))


def latest_rows(table: BatchTable, keys: list[str], snapshot: BatchTable | None = None,
                schema: str | None = None) -> DataFrame:
    """For each key, the values published by the latest micro-batch.

    ``schema`` names the columns for a table that has no micro-batch yet.
    """
    log = _changes(table, snapshot, schema)
    values = [c for c in log.columns if c not in (*keys, BATCH_COLUMN, "_b")]
    latest = F.max_by(F.struct(*values), "_b").alias("_v")
    grouped = log.groupBy(*keys).agg(latest) if keys else log.agg(latest)
    return grouped.select(*keys, "_v.*")


def snapshot_changelog(table: BatchTable, keys: list[str], path: str) -> BatchTable:
    """Write the current latest row per key to a new table at ``path``.

    Its one partition is named by the newest micro-batch it includes, so
    readers add only newer changelog partitions.  The stream keeps writing
    to its changelog meanwhile; nothing is removed.
    """
    newest = table.read().agg(F.max(F.col(BATCH_COLUMN).cast("long"))).first()[0]
    snap = BatchTable(table.spark, path)
    current = latest_rows(table, keys)
    log_cols = [c for c in table.read().columns if c != BATCH_COLUMN]
    snap.write(current.select(*log_cols), newest)
    return snap


# --- token counts ------------------------------------------------------------


def start_word_count(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                     available_now: bool = True, files_per_batch: int = 32) -> StreamingQuery:
    """Running token counts of arriving corpus files."""
    lines = corpus_text(arriving(spark, source, CORPUS_SCHEMA, files_per_batch))
    counts = T.tokens(lines).groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    return _start(counts, "word_count", checkpoint, available_now, "update",
                  _changelog_sink(BatchTable(spark, table_path)))


def word_count_table(spark: SparkSession, table_path: str,
                     snapshot_path: str | None = None) -> DataFrame:
    """(token, n) as published by :func:`start_word_count`.

    A running count only grows, so the largest one is the latest.
    """
    snap = BatchTable(spark, snapshot_path) if snapshot_path else None
    changes = _changes(BatchTable(spark, table_path), snap, "token string, n long")
    return changes.groupBy("token").agg(F.max("n").alias("n"))


# --- line alerts ---------------------------------------------------------------


def start_line_alerts(spark: SparkSession, source: str, output: str, checkpoint: str,
                      needle: str = "The", available_now: bool = True,
                      files_per_batch: int = 32) -> StreamingQuery:
    """Append every arriving line containing ``needle`` to a Parquet table.

    The file sink records committed micro-batches in its own log, so each
    alert is written exactly once across restarts.
    """
    lines = corpus_text(arriving(spark, source, CORPUS_SCHEMA, files_per_batch))
    alerts = (T.lines_containing(lines, needle)
              .select("line_id", "file_name", "line_no", "line", "loaded_at"))
    writer = (alerts.writeStream.queryName("line_alerts").outputMode("append")
              .format("parquet").option("path", output)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# --- weather -------------------------------------------------------------------


def start_temperature_extremes(spark: SparkSession, source: str, table_path: str,
                               checkpoint: str, available_now: bool = True,
                               files_per_batch: int = 32) -> StreamingQuery:
    """Running yearly (max, min, count) of valid readings from arriving records."""
    records = arriving(spark, source, WEATHER_SCHEMA, files_per_batch)
    valid = wsrc.valid_readings(records)
    extremes = valid.groupBy("year").agg(
        F.max("temp_tenths").alias("max_temp_tenths"),
        F.min("temp_tenths").alias("min_temp_tenths"),
        F.count(F.lit(1)).alias("n_valid"))
    return _start(extremes, "temperature_extremes", checkpoint, available_now, "update",
                  _changelog_sink(BatchTable(spark, table_path)))


def start_weather_quarantine(spark: SparkSession, source: str, output: str, checkpoint: str,
                             available_now: bool = True,
                             files_per_batch: int = 32) -> StreamingQuery:
    """Append the malformed arriving records, with their reason, to a Parquet table."""
    rejected = wsrc.quarantine(arriving(spark, source, WEATHER_SCHEMA, files_per_batch))
    writer = (rejected.writeStream.queryName("weather_quarantine").outputMode("append")
              .format("parquet").option("path", output)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def temperature_extremes_table(spark: SparkSession, table_path: str,
                               snapshot_path: str | None = None) -> DataFrame:
    """(year, max_temp_tenths, min_temp_tenths, n_valid) as published."""
    snap = BatchTable(spark, snapshot_path) if snapshot_path else None
    return latest_rows(BatchTable(spark, table_path), ["year"], snap,
                       "year string, max_temp_tenths int, min_temp_tenths int, n_valid long")


# --- incidents -----------------------------------------------------------------


def start_offense_totals(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                         available_now: bool = True, files_per_batch: int = 32) -> StreamingQuery:
    """Running assault-plus-robbery total and near-point assault count."""
    view = isrc.analysis_view(arriving(spark, source, INCIDENT_SCHEMA, files_per_batch))
    near = F.coalesce(
        distance_m("x", "y", DEFAULT_CENTER[0], DEFAULT_CENTER[1]) < F.lit(DEFAULT_RADIUS_M),
        F.lit(False))
    totals = view.agg(
        F.count_if(F.col("offense").isin(ASSAULT, ROBBERY)).cast("long").alias("total"),
        F.count_if((F.col("offense") == ASSAULT) & near).cast("long").alias("near"))
    return _start(totals, "offense_totals", checkpoint, available_now, "update",
                  _changelog_sink(BatchTable(spark, table_path)))


def offense_totals_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Two rows (label, n): the combined total and the near-point count, 0 at first."""
    latest = latest_rows(BatchTable(spark, table_path), [], schema="total long, near long").fillna(0)
    return latest.select(F.explode(F.array(
        F.struct(F.lit(TOTAL_LABEL).alias("label"), F.col("total").alias("n")),
        F.struct(F.lit(NEAR_LABEL).alias("label"), F.col("near").alias("n")))).alias("r")) \
        .select("r.*")


def start_incident_ingest(spark: SparkSession, source: str, table_path: str,
                          quarantine_path: str, checkpoint: str, available_now: bool = True,
                          files_per_batch: int = 32) -> StreamingQuery:
    """Parse arriving incident lines into the incidents table and a quarantine.

    Both outputs are written per micro-batch with the batch id as their
    partition, so a re-run micro-batch replaces its own rows.
    """
    incidents, rejected = BatchTable(spark, table_path), BatchTable(spark, quarantine_path)

    def sink(lines: DataFrame, batch_id: int) -> None:
        incidents.write(isrc.ingest(lines), batch_id)
        rejected.write(isrc.short_lines(lines), batch_id)

    lines = arriving(spark, source, INCIDENT_SCHEMA, files_per_batch)
    return _start(lines, "incident_ingest", checkpoint, available_now, "append", sink)


def incident_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The typed incidents written by :func:`start_incident_ingest`."""
    return BatchTable(spark, table_path).read(
        "row_id long, x double, y double, time string, street string, offense string, date string, "
        "tract string").drop(BATCH_COLUMN)


# --- assault surges --------------------------------------------------------------

REPORT_COLUMNS = "row_id long, tract string, received_at timestamp_ntz"


def _first_copies(reports: DataFrame) -> DataFrame:
    """Of the reports with the same ``digest``, the one that arrived first; unknown times and ids come last."""
    order = [F.col("received_at").isNull(), F.col("received_at"), F.col("row_id").isNull(), F.col("row_id")]
    first = F.min_by(F.struct("row_id", "tract", "received_at"), F.struct(*order))
    return reports.groupBy("digest").agg(first.alias("first")).select("digest", "first.*")


def start_assault_surges(spark: SparkSession, source: str, table_path: str, reports_path: str,
                         checkpoint: str, days: int = 28, available_now: bool = True,
                         files_per_batch: int = 32) -> StreamingQuery:
    """With each arriving aggravated assault, how many its census tract had in the last ``days``.

    Lines sent again count once, when the first copy arrives.  Reports are kept
    at ``reports_path`` with a digest of their line, by which each micro-batch
    leaves out the lines that came before it, and where it looks up the last
    ``days`` before its own.  Micro-batches follow each other in order of
    arrival; the rows of one may have any order.
    """
    reports, counts = BatchTable(spark, reports_path), BatchTable(spark, table_path)

    def sink(arrived: DataFrame, batch_id: int) -> None:
        batch, columns = F.col(BATCH_COLUMN).cast("long"), f"digest binary, {REPORT_COLUMNS}"
        known = reports.read(columns).filter(batch < batch_id).select("digest")
        reports.write(_first_copies(arrived).join(known, "digest", "left_anti"), batch_id)
        stored = reports.read(columns).filter(batch <= batch_id).drop("digest")
        since = stored.filter(batch == batch_id).agg(F.min("received_at")).first()[0]
        if since is not None:
            recent = stored.filter(F.col("received_at") >= F.lit(since) - F.make_dt_interval(F.lit(days)))
            counted = with_recent_count(recent, "tract", "received_at", "row_id", days)
            counts.write(counted.filter(batch == batch_id).drop(BATCH_COLUMN), batch_id)

    lines = isrc.parse_reports(arriving(spark, source, INCIDENT_SCHEMA, files_per_batch),
                               keep=("row_id", "line", "received_at"), fields=["offense", "tract"])
    assaults = isrc.with_offense(lines, ASSAULT).filter(F.col("tract").isNotNull())
    arrived = assaults.select(F.unhex(F.sha2("line", 256)).alias("digest"), "row_id", "tract", "received_at")
    return _start(arrived, "assault_surges", checkpoint, available_now, "append", sink)


def assault_surges_table(spark: SparkSession, table_path: str) -> DataFrame:
    """(row_id, tract, received_at, n_recent) as written by :func:`start_assault_surges`."""
    return BatchTable(spark, table_path).read(f"{REPORT_COLUMNS}, n_recent long").drop(BATCH_COLUMN)
