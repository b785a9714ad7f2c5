"""Where jobs write their tables and cut lineage.

A cluster names a shared folder in ``spark.checkpoint.dir``; written tables and
checkpoints go below it so that any executor can read them after another one is
lost. Only a local-mode session without that setting gets a fresh folder of its
own, because a machine-local folder is only safe when driver and executors are
one process.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, setting one up only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that every executor can reach"
        )
    key = id(sc)
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="panelcast-")
    sc.setCheckpointDir(_LOCAL_ROOTS[key])
    return sc.getCheckpointDir()


def output_table(spark: SparkSession, name: str, source: str | None = None) -> str:
    """Default location of the written table ``name`` below the checkpoint folder.

    With ``source``, the folder it is built from, every source has a table of its own.
    """
    if source is not None:
        name = f"{name}-{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"
    root = checkpoint_root(spark)
    base = os.path.dirname(root.rstrip("/")) if os.path.basename(root.rstrip("/")) else root
    return f"{base.rstrip('/')}/panelcast-tables/{name}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint folder, unique to this call."""
    return f"{output_table(spark, 'scratch')}/{name}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, *, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing what was there, and read it back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by else (
        df.sparkSession.read.parquet(path).select(*df.columns)
    )


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, cutting its lineage.

    Use it before a result is read by several later jobs that must see the very
    same rows, for example a numbering of rows.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)

