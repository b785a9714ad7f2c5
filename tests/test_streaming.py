"""Streaming totals and upserts: many batches, arrivals out of order, and restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from panelcast.operators.panel import aggregate_panel
from panelcast.operators.quality import latest_versions
from panelcast.sources.facts import CONTRACT_COLUMNS, CONTRACT_SCHEMA, read_contracts, table_path
from panelcast.streaming import feeds, snapshots
from tests.compare import assert_same_rows


def _arrival_files(spark, facts_path: str, folder: str, chunks: int = 4, reverse: bool = True) -> list[str]:
    """Split the feed into files by load time; with ``reverse`` the newest rows arrive first."""
    raw = spark.read.schema(CONTRACT_SCHEMA).parquet(facts_path)
    ranked = raw.withColumn("_chunk", F.ntile(chunks).over(Window.orderBy("loaded_at", "contract_id")))
    order = list(range(chunks, 0, -1)) if reverse else list(range(1, chunks + 1))
    paths = []
    for i, c in enumerate(order):
        path = os.path.join(folder, f"credit_contracts_{i:03d}.parquet")
        ranked.where(F.col("_chunk") == c).drop("_chunk").coalesce(1).write.parquet(path + "_dir")
        part = [f for f in os.listdir(path + "_dir") if f.endswith(".parquet")][0]
        os.rename(os.path.join(path + "_dir", part), path)
        paths.append(path)
    return paths


@pytest.fixture()
def arrivals(spark, sf0001):
    staging = tempfile.mkdtemp(prefix="panelcast-arrivals-")
    files = _arrival_files(spark, table_path(sf0001, "credit_contracts"), staging)
    return staging, files


def _run(query):
    query.awaitTermination()


def test_totals_over_many_batches_equal_batch_totals(spark, sf0001, arrivals):
    staging, _ = arrivals
    root = tempfile.mkdtemp(prefix="panelcast-totals-")
    stream = feeds.read_contract_stream(spark, staging, files_per_trigger=1)
    _run(feeds.start_panel_totals(stream, f"{root}/totals", f"{root}/ckpt"))
    got = spark.read.parquet(f"{root}/totals").select("issuer_category", "month", "total", "rows")
    facts = read_contracts(spark, table_path(sf0001, "credit_contracts"))
    expected = aggregate_panel(facts, "issuer_category", row_count="rows").toPandas()
    assert_same_rows(got, expected)


def test_totals_resume_after_restart(spark, sf0001):
    src = tempfile.mkdtemp(prefix="panelcast-src-")
    staging = tempfile.mkdtemp(prefix="panelcast-stage-")
    files = _arrival_files(spark, table_path(sf0001, "credit_contracts"), staging, chunks=4, reverse=False)
    root = tempfile.mkdtemp(prefix="panelcast-totals-")
    for f in files[:2]:
        os.link(f, os.path.join(src, os.path.basename(f)))
    _run(feeds.start_panel_totals(feeds.read_contract_stream(spark, src, files_per_trigger=1), f"{root}/t", f"{root}/c"))
    for f in files[2:]:
        os.link(f, os.path.join(src, os.path.basename(f)))
    _run(feeds.start_panel_totals(feeds.read_contract_stream(spark, src, files_per_trigger=1), f"{root}/t", f"{root}/c"))
    got = spark.read.parquet(f"{root}/t").select("issuer_category", "month", "total", "rows")
    facts = read_contracts(spark, table_path(sf0001, "credit_contracts"))
    assert_same_rows(got, aggregate_panel(facts, "issuer_category", row_count="rows").toPandas())
    assert got.agg(F.sum("rows")).first()[0] == facts.where("issuer_category is not null and period is not null").count()


def test_latest_versions_ignore_late_older_versions(spark, sf0001, arrivals):
    staging, _ = arrivals
    root = tempfile.mkdtemp(prefix="panelcast-current-")
    stream = feeds.read_contract_stream(spark, staging, files_per_trigger=1)
    _run(feeds.start_latest_versions(stream, f"{root}/table", f"{root}/ckpt"))
    got = snapshots.read_snapshot(spark, f"{root}/table", CONTRACT_SCHEMA).select(*CONTRACT_COLUMNS)
    facts = read_contracts(spark, table_path(sf0001, "credit_contracts"))
    expected = latest_versions(facts).select(*CONTRACT_COLUMNS).toPandas()
    assert_same_rows(got, expected)
    assert got.count() == got.select("contract_id").distinct().count()


def test_replayed_batch_is_not_counted_twice(spark, sf0001):
    facts = read_contracts(spark, table_path(sf0001, "credit_contracts"))
    root = tempfile.mkdtemp(prefix="panelcast-replay-")
    first, second = facts.randomSplit([0.5, 0.5], seed=1)
    feeds.upsert_latest(first, 0, root)
    feeds.upsert_latest(second, 1, root)
    feeds.upsert_latest(second, 1, root)
    got = snapshots.read_snapshot(spark, root, CONTRACT_SCHEMA).select(*CONTRACT_COLUMNS)
    assert_same_rows(got, latest_versions(facts).select(*CONTRACT_COLUMNS).toPandas())
