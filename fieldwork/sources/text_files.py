"""Reading folders of UTF-8 text files into a lines table.

Each line becomes a row carrying its file (relative to the folder) and its
1-based position in that file.  Files are read in parallel splits; the
position is rebuilt without moving any line:

1. every row gets its file, the start offset of its split and a
   monotonically increasing id, which is contiguous inside one split;
2. a small per-split table (file, split start, first id, line count) is
   aggregated and turned into running line offsets per file;
3. the rows join that small table back, and
   ``line_no = offset + (id - first id) + 1``.

Only LF ends a line; one carriage return before it is removed, so CR LF
files read the same as LF files.  Blank lines are rows; nothing is trimmed.
The removal runs once per line, however often later filters use the line.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.functions.text import strip_trailing_cr
from fieldwork.operators.rows import project_once


def _root_fragment(folder: str) -> str:
    """The folder as it appears inside a qualified file URI, with a slash."""
    path = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]*", "", folder)
    path = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:", "", path)
    return "/" + path.strip("/") + "/"


def read_lines(spark: SparkSession, path: str, text: bool = False,
               row_id: str | None = None) -> DataFrame:
    """Raw lines for the file exports: a Parquet table, or ``text`` files.

    The lines of text files have no ids of their own.  A job that needs one
    names it in ``row_id`` and gets the file name and line number; the others
    read the files once, without numbering.
    """
    if not text:
        return spark.read.parquet(path)
    if row_id:
        return read_text_folder(spark, path).withColumn(row_id, F.struct("file_name", "line_no"))
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    return project_once(raw, strip_trailing_cr("value").alias("line"))


def read_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every file under ``folder``: (file_name, line_no, line)."""
    raw = (spark.read.option("lineSep", "\n")
           .option("recursiveFileLookup", "true")
           .text(folder)
           .select(F.col("_metadata.file_path").alias("path"),
                   F.col("_metadata.file_block_start").alias("split_start"),
                   F.monotonically_increasing_id().alias("row_seq"),
                   F.col("value").alias("line")))
    splits = (raw.groupBy("path", "split_start")
              .agg(F.min("row_seq").alias("first_seq"),
                   F.count(F.lit(1)).alias("n_lines")))
    in_file = Window.partitionBy("path").orderBy("split_start").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = splits.withColumn(
        "lines_before", F.coalesce(F.sum("n_lines").over(in_file), F.lit(0)))
    root = _root_fragment(folder)
    # File paths come as URIs: decode %XX escapes, keeping '+' literal.
    path = F.try_url_decode(F.replace(F.col("path"), F.lit("+"), F.lit("%2B")))
    rel = F.substring(path, F.instr(path, root) + F.lit(len(root)), F.lit(1 << 30))
    lines = project_once(raw, "path", "split_start", "row_seq", strip_trailing_cr("line").alias("line"))
    return (lines.join(offsets.select("path", "split_start", "first_seq",
                                      "lines_before"),
                       ["path", "split_start"])
            .select(rel.alias("file_name"),
                    (F.col("lines_before") + F.col("row_seq")
                     - F.col("first_seq") + 1).cast("int").alias("line_no"),
                    "line"))
