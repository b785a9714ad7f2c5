"""A table kept as numbered snapshots plus a commit log, for idempotent batch upserts.

A streaming sink writes the table's new state for batch ``b`` to its own
folder and then appends ``b`` to the log; readers take the newest logged
snapshot. A batch that is replayed after a failure writes the same folder
again from the same base snapshot, so no row is counted twice and none is
lost. All reads and writes go through Spark, so the folders can live on any
file system the cluster shares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("path", T.StringType())])


def _log_path(root: str) -> str:
    return f"{root.rstrip('/')}/_log"


def snapshot_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/snapshot={batch_id:012d}"


def committed(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    """Path of the newest committed snapshot, optionally only among batches before ``before``."""
    try:
        log = spark.read.schema(LOG_SCHEMA).json(_log_path(root))
    except Exception as exc:  # the log does not exist before the first commit
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    row = log.orderBy(F.col("batch_id").desc()).limit(1).collect()
    return row[0]["path"] if row else None


def commit(spark: SparkSession, root: str, batch_id: int, path: str) -> None:
    """Record ``path`` as the snapshot of ``batch_id``."""
    spark.createDataFrame([(batch_id, path)], LOG_SCHEMA).coalesce(1).write.mode("append").json(_log_path(root))


def read_snapshot(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The newest committed snapshot, or an empty table of ``schema``."""
    path = committed(spark, root)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
