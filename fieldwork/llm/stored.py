"""Intermediate results kept where the whole cluster can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.streaming.storage import new_location

#: Tables of up to this many narrow rows may be sent whole to every executor.
BROADCAST_ROWS = 100_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the session's shared checkpoint folder and read back.

    What follows starts from the files: it survives lost executors without
    repeating the work, and Spark knows the table's size when it plans joins.
    """
    path = new_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """A stored table marked for broadcasting if its counted rows are few; else as it is."""
    return F.broadcast(df) if df.count() <= most else df
