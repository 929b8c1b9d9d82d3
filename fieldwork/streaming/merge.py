"""Tables maintained by merging arriving batches.

Each merge stores the batch's contribution (already aggregated by key) in
its own partition of a :class:`~fieldwork.streaming.storage.BatchTable`;
the published table combines all contributions with an algebraic
aggregate.  A merge therefore costs time in proportion to the batch, not
to the table; merging the same batch again rewrites the same partition
and changes nothing; and a job stopped between merges simply continues
with the next batch.

Tables that have collected many batches can be compacted into a new table
holding one folded partition; the new table remembers which batches it
folded, so they cannot be merged twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.operators import text as T
from fieldwork.sources import weather as wsrc
from fieldwork.sources.tables import corpus_text
from fieldwork.streaming.storage import BATCH_COLUMN, BatchTable


# --- token counts merged per arriving file ---------------------------------


#: Rows of a token-count table: a token's counts, or (without a token) a merged file.
TOKEN_COUNTS = "token string, n long, files long, file_name string"


def merge_token_counts(table: BatchTable, lines: DataFrame, batch_id) -> None:
    """Merge the token counts of the files in ``lines`` as batch ``batch_id``.

    Files already stored under another batch are skipped, so a file that
    arrives twice is counted once and every file belongs to exactly one
    batch.  A batch therefore stores (token, n, files): its occurrences and
    the number of its files holding the token, and both add up over
    batches.  The names of its files are part of the same write, so a job
    stopped at any point has stored both or neither.  They lie in Parquet files
    of their own, without tokens; looking them up passes over the files of
    counts by their statistics.
    """
    if table.is_folded(batch_id):
        return
    known = _merged_files(table.read(TOKEN_COUNTS).filter(F.col(BATCH_COLUMN) != str(batch_id)))
    lines = lines.join(known, "file_name", "left_anti")
    per_file = T.token_counts(corpus_text(lines), by=["file_name"])
    counts = per_file.groupBy("token").agg(F.sum("n").cast("long").alias("n"),
                                           F.count(F.lit(1)).alias("files"))
    table.write(counts.unionByName(lines.select("file_name").distinct(), allowMissingColumns=True), batch_id)


def _merged_files(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("token").isNull()).select("file_name").distinct()


def _combine_token_counts(rows: DataFrame) -> DataFrame:
    return (rows.filter(F.col("token").isNotNull()).groupBy("token")
            .agg(F.sum("n").cast("long").alias("n"),
                 F.sum("files").cast("long").alias("files")))


def token_count_table(table: BatchTable) -> DataFrame:
    """(token, n, files) over every merged file."""
    return _combine_token_counts(table.read(TOKEN_COUNTS))


def compact_token_counts(table: BatchTable, path: str) -> BatchTable:
    """Fold a token-count table into one partition of a new table at ``path``.

    The names of merged files are carried over, so these stay known.
    """
    return table.compact_to(path, lambda rows: _combine_token_counts(rows).unionByName(
        _merged_files(rows), allowMissingColumns=True))


# --- deduplication of re-sent lines ----------------------------------------


def _first_copy(rows: DataFrame, text: str, row_id: str, arrived: str) -> DataFrame:
    """Per text: the earliest arrival, smallest id at it, copies.

    Rows are grouped by a hash first, so that sorting them rarely compares texts.
    """
    first = F.min(F.struct(F.col(arrived).alias("t"), F.col(row_id).alias("id")))
    return (rows.groupBy(F.xxhash64(text).alias("_hash"), text)
            .agg(first.alias("_first"), F.sum("copies").cast("long").alias("copies"))
            .select(text, "_first.*", "copies"))


def merge_incident_lines(table: BatchTable, lines: DataFrame, batch_id) -> None:
    """Merge a batch of incident lines, keyed by their exact text."""
    if table.is_folded(batch_id):
        return
    rows = lines.select("line", "row_id", "received_at", F.lit(1).alias("copies"))
    table.write(_first_copy(rows, "line", "row_id", "received_at")
                .withColumnRenamed("t", "received_at").withColumnRenamed("id", "row_id"),
                batch_id)


def _combine_incident_lines(rows: DataFrame) -> DataFrame:
    return (_first_copy(rows, "line", "row_id", "received_at")
            .withColumnRenamed("t", "received_at").withColumnRenamed("id", "row_id"))


def compact_incident_lines(table: BatchTable, path: str) -> BatchTable:
    """Fold an incident table into one partition of a new table at ``path``."""
    return table.compact_to(path, _combine_incident_lines)


def incident_table(table: BatchTable) -> DataFrame:
    """(row_id, line, first_received_at, copies): one row per distinct line."""
    rows = table.read("line string, received_at timestamp_ntz, row_id long, copies long")
    merged = _first_copy(rows, "line", "row_id", "received_at")
    return merged.select(F.col("id").alias("row_id"), "line",
                         F.col("t").alias("first_received_at"), "copies")


def _first_records(rows: DataFrame) -> DataFrame:
    """The first copy of each well-formed record with its fields.

    Copies have the same fields, so these are read from the text afterwards
    and needn't be sorted and shuffled with it.
    """
    fields = [value.alias(name) for name, value in wsrc.record_fields("line").items()]
    return (_first_copy(rows, "line", "record_id", "loaded_at")
            .select("line", F.col("t").alias("loaded_at"), F.col("id").alias("record_id"), *fields, "copies"))


def merge_weather_records(table: BatchTable, records: DataFrame, batch_id) -> None:
    """Merge a batch of weather records, keyed by their exact text.

    Malformed records are left out.
    """
    if table.is_folded(batch_id):
        return
    parsed = (wsrc.parse_records(records).filter(F.col("reason").isNull())
              .select("line", "record_id", "loaded_at", F.lit(1).alias("copies")))
    table.write(_first_records(parsed), batch_id)


def compact_weather_records(table: BatchTable, path: str) -> BatchTable:
    """Fold a weather-record table into one partition of a new table at ``path``."""
    return table.compact_to(path, _first_records)


def weather_table(table: BatchTable) -> DataFrame:
    """(record_id, station, year, temp_tenths, quality, copies) per distinct record."""
    rows = table.read("line string, loaded_at timestamp_ntz, record_id long, station string, year string, "
                      "temp_tenths int, quality string, copies long")
    return _first_records(rows).drop("line", "loaded_at")


def open_table(spark: SparkSession, path: str) -> BatchTable:
    """The merge table stored at ``path`` (created by the first merge)."""
    return BatchTable(spark, path)
