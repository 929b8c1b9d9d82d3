"""Shared storage locations and batch-keyed Parquet tables."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

BATCH_COLUMN = "batch"


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder named by the session.

    Read from ``spark.checkpoint.dir`` (or the SparkContext checkpoint
    folder).  Where neither is set, a session whose tasks all run inside this
    process gets a fresh temporary folder; on a cluster that is an error, since
    machines do not see each other's folders.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root and re.match(r"local(\[[^,]*\])?$", spark.conf.get("spark.master", "")):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fieldwork-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of job ``name``."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


class BatchTable:
    """A Parquet table written one batch at a time.

    Every batch lands in its own partition ``batch=<id>`` through dynamic
    partition overwrite, so writing the same batch again replaces it with
    the same rows: retries and re-runs cannot duplicate anything.  A batch
    becomes visible only when its write job commits.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def write(self, rows: DataFrame, batch_id) -> None:
        (rows.withColumn(BATCH_COLUMN, F.lit(str(batch_id)))
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH_COLUMN)
         .parquet(self.path))

    def read(self, schema: str | None = None) -> DataFrame | None:
        """All committed rows with their ``batch`` column.

        While nothing has been stored, the result is an empty table with the
        columns of ``schema``, or None without one.
        """
        try:
            inferred = self.spark.read.parquet(self.path).schema
        except AnalysisException as e:
            if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return schema and self.spark.createDataFrame([], f"{schema}, {BATCH_COLUMN} string")
        # Batch ids are text: keep partition discovery from reading them as numbers.
        schema = T.StructType([T.StructField(f.name, T.StringType()) if f.name == BATCH_COLUMN
                               else f for f in inferred.fields])
        return self.spark.read.schema(schema).parquet(self.path)

    def folded(self) -> DataFrame | None:
        """Ids of batches folded into this table by a compaction, if any."""
        try:
            return self.spark.read.schema("batch_id STRING").parquet(f"{self.path}/_folded")
        except AnalysisException:
            return None

    def is_folded(self, batch_id) -> bool:
        """Whether batch ``batch_id`` is already part of a compacted partition."""
        ids = self.folded()
        return ids is not None and not ids.filter(F.col("batch_id") == str(batch_id)).isEmpty()

    def compact_to(self, path: str, combine) -> "BatchTable":
        """Fold every batch into one partition of a new table at ``path``.

        ``combine`` turns the stored rows (with their ``batch`` column) into
        rows of the same schema, one per key.  The new table lists the folded
        batch ids, so merging one of them again is a no-op; this table is
        left as it is for the caller to drop.
        """
        target = BatchTable(self.spark, path)
        rows = self.read()
        folded = rows.select(F.col(BATCH_COLUMN).alias("batch_id")).distinct()
        earlier = self.folded()
        if earlier is not None:
            folded = folded.unionByName(earlier).distinct()
        folded.write.mode("errorifexists").parquet(f"{target.path}/_folded")
        target.write(combine(rows.drop(BATCH_COLUMN)), f"compacted-{uuid.uuid4().hex[:8]}")
        return target
