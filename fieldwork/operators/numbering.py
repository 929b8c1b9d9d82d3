"""Numbering rows 1..n in key order without gathering them in one task.

1. Rows are range-partitioned and sorted by the key, so every partition
   holds a contiguous key range and partition order is key order.
2. That layout is checkpointed to the session's shared checkpoint folder:
   a retried or lost task can no longer change which rows a partition
   holds, so the numbers stay stable.
3. Row counts per partition (one row per partition) become running
   offsets, broadcast back to the rows; a row's number is its partition's
   offset plus its position in the partition, read from
   ``monotonically_increasing_id``.

No step moves rows again after the range partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldwork.streaming.storage import shared_root


def number_rows(df: DataFrame, key: str, partitions: int | None = None,
                name: str = "idx", within: Sequence[str] = ()) -> DataFrame:
    """Add ``name`` = 1..n in ascending ``key`` order (ties in any order).

    ``within`` names columns without nulls; each combination of their values
    is then numbered from 1, and one with very many rows still spans several tasks.
    """
    spark = df.sparkSession
    root = shared_root(spark)
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        n = partitions or spark.sparkContext.defaultParallelism
    except Exception:
        # Sessions without a SparkContext handle (Spark Connect) use the
        # server's checkpoint folder and the shuffle partition count.
        n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = (df.repartitionByRange(n, *within, key).sortWithinPartitions(*within, key)
                .withColumn("_part", F.spark_partition_id())
                .checkpoint(eager=True))
    with_seq = laid_out.withColumn("_seq", F.monotonically_increasing_id())
    earlier = (Window.partitionBy(*within).orderBy("_part")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (with_seq.groupBy(*within, "_part")
               .agg(F.count(F.lit(1)).alias("_rows"), F.min("_seq").alias("_first"))
               .withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
               .select(*within, "_part", "_first", "_before"))
    if not within:  # One row per partition: a table bounded by the partition count.
        offsets = F.broadcast(offsets)
    return (with_seq.join(offsets, [*within, "_part"])
            .withColumn(name, (F.col("_before") + F.col("_seq") - F.col("_first") + 1).cast("long"))
            .drop("_part", "_seq", "_first", "_before"))
