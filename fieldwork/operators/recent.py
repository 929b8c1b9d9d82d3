"""How many rows of a group came in the time before each row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_recent_count(rows: DataFrame, group: str, time: str, row_id: str, days: int) -> DataFrame:
    """Add n_recent: rows of the same ``group`` at most ``days`` before, the row itself included.

    Rows of equal ``time`` follow each other by ``row_id``; exactly ``days``
    still counts.  Every row adds one to its group's running count when it
    comes and takes it back when it expires, so the work is linear in the
    rows however many are recent.  Running counts are kept per group and day
    and joined with the total of the days before, so a busy group is shared
    by several tasks.
    """
    expires = F.col(time) + F.make_dt_interval(F.lit(days))
    changes = rows.select("*", F.inline(F.array(
        F.struct(F.col(time).alias("_at"), F.lit(0).alias("_expires"), F.lit(1).alias("_change")),
        F.struct(expires.alias("_at"), F.lit(1).alias("_expires"), F.lit(-1).alias("_change"))))).withColumn("_day", F.to_date("_at"))
    so_far = Window.partitionBy(group, "_day").orderBy("_at", "_expires", row_id).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(group).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days_before = (changes.groupBy(group, "_day").agg(F.sum("_change").alias("_total"))
                   .select(group, "_day", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before")))
    return (changes.withColumn("_running", F.sum("_change").over(so_far)).filter(F.col("_expires") == 0)
            .join(days_before, [group, "_day"])
            .select(*rows.columns, (F.col("_before") + F.col("_running")).alias("n_recent")))
