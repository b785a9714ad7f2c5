"""Incremental refresh of the feature table as new contract rows are loaded.

A store folder holds the sparse monthly totals (one row per category and
month), the feature table, and a log of committed runs with the load time
each has applied up to. A run reads only the rows loaded after the last
committed watermark (a filter pushed down to the Parquet scan), adds their
totals to the stored ones, recomputes the features of the categories whose
series changed (all categories when the calendar grew), and keeps the stored
rows of the others. The run commits by appending its log entry last; a run
that stops before that leaves folders that the next attempt of the same run
overwrites, so no row is counted twice and none is skipped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.operators.features import temporal_features
from panelcast.operators.panel import aggregate_panel, densify_panel, panel_grid

RUN_LOG = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("loaded_through", T.TimestampType()),
        T.StructField("cells", T.StringType()),
        T.StructField("features", T.StringType()),
    ]
)


class FeatureStore:
    """Stored totals and features of one series key, refreshed run by run."""

    def __init__(self, spark: SparkSession, root: str, key: str = "issuer_category"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key

    @property
    def log_path(self) -> str:
        return f"{self.root}/_runs"

    def last_run(self) -> dict | None:
        """The newest committed run, or None before the first."""
        try:
            log = self.spark.read.schema(RUN_LOG).parquet(self.log_path)
        except Exception as exc:  # no run has been committed yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        rows = log.orderBy(F.col("run_id").desc()).limit(1).collect()
        return rows[0].asDict() if rows else None

    def features(self) -> DataFrame:
        run = self.last_run()
        if run is None:
            raise ValueError("the store has no committed run")
        return self.spark.read.parquet(run["features"])

    def refresh(self, facts: DataFrame, through: dt.datetime, *, stop_before_commit: bool = False) -> dict:
        """Apply the rows loaded after the last watermark and up to ``through``; returns the run entry.

        ``stop_before_commit`` writes the run's tables but not its log entry, as
        a run that stops part-way would.
        """
        key = self.key
        last = self.last_run()
        run_id = 0 if last is None else last["run_id"] + 1
        if last is not None:  # an earlier date than the last one must not apply rows again
            through = max(through, last["loaded_through"])
        loaded = F.col("loaded_at") <= F.lit(through)
        if last is not None:
            loaded = loaded & (F.col("loaded_at") > F.lit(last["loaded_through"]))
        delta = aggregate_panel(facts.where(loaded), key)
        cells_path = f"{self.root}/cells/run={run_id:08d}"
        feats_path = f"{self.root}/features/run={run_id:08d}"
        if last is None:
            cells = delta
        else:
            old = self.spark.read.parquet(last["cells"])
            cells = (
                old.unionByName(delta)
                .groupBy(key, "month")
                .agg(F.sum("total").alias("total"))
            )
        cells.write.mode("overwrite").parquet(cells_path)
        cells = self.spark.read.parquet(cells_path)
        grid = panel_grid(cells, cells, key)
        fresh = temporal_features(densify_panel(grid, cells, key), key)
        table = fresh
        if last is not None:
            old_cells = self.spark.read.parquet(last["cells"])
            old_bounds = tuple(old_cells.agg(F.min("month"), F.max("month")).first())
            new_bounds = tuple(cells.agg(F.min("month"), F.max("month")).first())
            if old_bounds == new_bounds:
                # Same calendar: only the categories with new rows change.
                changed = delta.select(F.col(key).alias("_changed")).distinct()
                old_feats = self.spark.read.parquet(last["features"])
                kept = old_feats.join(changed, old_feats[key] == changed["_changed"], "left_anti")
                redone = fresh.join(changed, fresh[key] == changed["_changed"], "left_semi")
                table = kept.unionByName(redone)
        table.write.mode("overwrite").parquet(feats_path)
        entry = {"run_id": run_id, "loaded_through": through, "cells": cells_path, "features": feats_path}
        if not stop_before_commit:
            self.spark.createDataFrame([entry], RUN_LOG).coalesce(1).write.mode("append").parquet(self.log_path)
        return entry


def load_cutoffs(facts: DataFrame, *, runs_per_year: int = 1) -> list[dt.datetime]:
    """Watermarks of a run sequence covering the whole feed: year ends of the load times, then the last load."""
    bounds = facts.agg(F.min("loaded_at").alias("lo"), F.max("loaded_at").alias("hi")).first()
    if bounds["lo"] is None:
        return []
    cuts = []
    step = 12 // max(1, runs_per_year)
    year, month = bounds["lo"].year, 1
    while True:
        month += step
        if month > 12:
            year, month = year + 1, month - 12
        cut = dt.datetime(year, month, 1) - dt.timedelta(microseconds=1)
        if cut >= bounds["hi"]:
            break
        cuts.append(cut)
    cuts.append(bounds["hi"])
    return cuts
