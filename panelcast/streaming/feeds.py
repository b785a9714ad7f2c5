"""Streaming reads of the contract feed and the two streaming jobs over it.

``stream_panel_totals`` keeps running totals per category and month in the
state store; its state and output are bounded by categories × months, so each
trigger rewrites the whole (small) totals table. ``stream_latest_versions``
upserts each micro-batch into the current-contracts table: the batch is
reduced to one row per contract, merged with the previous snapshot by
``max_by`` on the load time, and written as the next snapshot. Both sinks are
idempotent per batch id, so a restart from the checkpoint neither loses nor
repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.panel import aggregate_panel
from panelcast.operators.quality import latest_versions
from panelcast.sources.facts import CONTRACT_COLUMNS, CONTRACT_SCHEMA, nan_to_null
from panelcast.streaming import snapshots


def read_contract_stream(
    spark: SparkSession, source_dir: str, *, pattern: str = "credit_contracts*", files_per_trigger: int | None = None
) -> DataFrame:
    """The contract files arriving in ``source_dir`` as a stream, NaN amounts as NULL.

    ``pattern`` names files, or folders of part files, in ``source_dir``.
    """
    reader = spark.readStream.schema(CONTRACT_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(f"{source_dir}/{pattern}")
    return stream.select(*[nan_to_null(c) if c == "amount" else F.col(c) for c in CONTRACT_COLUMNS])


def start_panel_totals(
    stream: DataFrame, totals_path: str, checkpoint: str, *, key: str = "issuer_category", available_now: bool = True
):
    """Start the running-totals query; returns the ``StreamingQuery``."""
    totals = aggregate_panel(stream, key, row_count="rows")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(totals_path)

    writer = totals.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def upsert_latest(batch: DataFrame, batch_id: int, table_root: str, key: str = "contract_id", version: str = "loaded_at") -> None:
    """Merge one micro-batch into the current-contracts snapshots (idempotent per batch id)."""
    spark = batch.sparkSession
    base_path = snapshots.committed(spark, table_root, before=batch_id)
    fresh = latest_versions(batch, key, version)
    if base_path is not None:
        fresh = latest_versions(spark.read.schema(CONTRACT_SCHEMA).parquet(base_path).unionByName(fresh), key, version)
    path = snapshots.snapshot_path(table_root, batch_id)
    fresh.select(*CONTRACT_COLUMNS).write.mode("overwrite").parquet(path)
    snapshots.commit(spark, table_root, batch_id, path)


def start_latest_versions(stream: DataFrame, table_root: str, checkpoint: str, *, available_now: bool = True):
    """Start the upsert query; returns the ``StreamingQuery``."""
    writer = stream.writeStream.foreachBatch(lambda b, i: upsert_latest(b, i, table_root)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
