"""Loading the stored line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.functions.text import strip_trailing_cr


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_lines_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table of raw lines as it is stored.

    The scan's own splits are the tasks that parse the lines; nothing is
    shuffled first, whatever the size of the table or the cluster.
    """
    return read_table(spark, folder, name)


def corpus_text(lines: DataFrame, line: str = "line") -> DataFrame:
    """Corpus lines ready for analysis.

    NULL lines are not lines at all and are dropped (the filter reaches
    the Parquet scan); one trailing carriage return is removed.  Repeated
    lines are kept, since every occurrence counts.
    """
    return (lines.filter(F.col(line).isNotNull())
            .withColumn(line, strip_trailing_cr(line)))


def read_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """``corpus_lines`` from ``folder``, cleaned by :func:`corpus_text`."""
    return corpus_text(read_lines_table(spark, folder, "corpus_lines"))
