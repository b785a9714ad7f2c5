"""Temporal features of a gap-free panel, and their attachment to the fact rows.

For a series ordered by month, shift ``s`` and length ``r`` the frame of a row is
the ``r`` totals ending ``s`` rows earlier. All lag and rolling columns are
built in one ``select`` over one window specification, so Spark plans a single
shuffle by key, a single sort and one ``Window`` operator for all of them. Each
window partition is one series; its length is the number of calendar months,
which does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.columns import cyclic_month, month_start, safe_divide
from panelcast.operators.joining import broadcast_if_small

DEFAULT_SHIFTS = (1, 12)
DEFAULT_WINDOWS = (3, 6, 12)
EPSILON = 0.01
ROLLING_STATS = ("mean", "volatility", "ratio", "variation", "frequency", "active")


def feature_names(
    shifts: Sequence[int] = DEFAULT_SHIFTS, windows: Sequence[int] = DEFAULT_WINDOWS
) -> list[str]:
    """Names of the feature columns, in output order."""
    names = ["sin_month", "cos_month"] + [f"lag_{s}" for s in shifts]
    for s in shifts:
        for r in windows:
            names += [f"{stat}_{s}_{r}" for stat in ROLLING_STATS]
    return names


FEATURE_COLUMNS = feature_names()


def lag_columns(total: str, w: Window, shifts: Sequence[int]) -> list[Column]:
    """``lag_s``: the total ``s`` rows earlier in the series."""
    return [F.lag(total, s).over(w).alias(f"lag_{s}") for s in shifts]


def rolling_columns(
    total: str,
    w: Window,
    s: int,
    r: int,
    *,
    eps: float = EPSILON,
    stats: Sequence[str] = ROLLING_STATS,
) -> list[Column]:
    """Rolling statistics of the frame of ``r`` totals ending ``s`` rows earlier.

    mean and volatility (sample deviation) need a full frame; ratio and
    variation add ``eps`` to their denominators and are NULL on a zero
    denominator. frequency counts positive totals with rows before the series
    start as inactive, from the ``r``-th row on; active is the same count from
    the ``(s + r)``-th row on, once the whole frame lies inside the series.
    """
    frame = w.rowsBetween(-(s + r - 1), -s)
    position = F.row_number().over(w)
    full = F.count(total).over(frame) == F.lit(r)
    mean = F.when(full, F.avg(total).over(frame))
    vol = F.when(full, F.stddev_samp(total).over(frame))
    lag = F.lag(total, s).over(w)
    positives = F.count_if(F.col(total) > 0).over(frame)
    built = {
        "mean": mean,
        "volatility": vol,
        "ratio": safe_divide(mean, lag + F.lit(eps)),
        "variation": safe_divide(vol, mean + F.lit(eps)),
        "frequency": F.when(position >= F.lit(r), F.coalesce(positives, F.lit(0))),
        "active": F.when(position >= F.lit(s + r), positives),
    }
    out = []
    for stat in stats:
        col = built[stat]
        if stat in ("frequency", "active"):
            col = col.cast("long")
        out.append(col.alias(f"{stat}_{s}_{r}"))
    return out


def temporal_features(
    panel: DataFrame,
    keys: str | Sequence[str] = "issuer_category",
    month: str = "month",
    total: str = "total",
    *,
    shifts: Sequence[int] = DEFAULT_SHIFTS,
    windows: Sequence[int] = DEFAULT_WINDOWS,
    eps: float = EPSILON,
) -> DataFrame:
    """The panel with seasonal, lag and rolling features of ``total``.

    ``panel`` must be gap-free with one row per key and month, so that row shifts
    are calendar months. Adds ``2 + S + 6·S·R`` columns in ``feature_names`` order.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(month)
    sin_m, cos_m = cyclic_month(month)
    cols = [F.col(k) for k in keys] + [F.col(month), F.col(total)]
    cols += [sin_m.alias("sin_month"), cos_m.alias("cos_month")]
    cols += lag_columns(total, w, shifts)
    for s in shifts:
        for r in windows:
            cols += rolling_columns(total, w, s, r, eps=eps)
    return panel.select(*cols)


def select_features(
    features: DataFrame,
    keys: str | Sequence[str],
    month: str,
    wanted: Sequence[str],
) -> DataFrame:
    """Keys, month and the named feature columns."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return features.select(*keys, month, *wanted)


def attach_features(
    facts: DataFrame,
    features: DataFrame,
    keys: str | Sequence[str] = "issuer_category",
    period: str = "period",
    month: str = "month",
    total: str = "total",
) -> DataFrame:
    """Left-join every fact row to the features of its key and month.

    The period becomes its month start; the panel's own ``total`` is dropped so
    that the target cannot leak. No fact row is added or lost. A feature table
    that is small when measured goes to the fact rows; a larger one meets them in
    a shuffle join, where adaptive execution splits a hot key's partitions.
    ``features`` should be checkpointed or written, as it is read twice.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    feats = broadcast_if_small(features.drop(total)).withColumnRenamed(month, "_feature_month")
    for k in keys:
        feats = feats.withColumnRenamed(k, f"_feature_{k}")
    left = facts.withColumn(period, month_start(period))
    cond = F.col(period) == F.col("_feature_month")
    for k in keys:
        cond = cond & (F.col(k) == F.col(f"_feature_{k}"))
    joined = left.join(feats, cond, "left")
    feature_cols = [c for c in feats.columns if not c.startswith("_feature_")]
    return joined.select(*left.columns, *feature_cols)


def exclude_period(df: DataFrame, column: str, start: str, end: str) -> DataFrame:
    """Rows outside the closed range ``[start, end]``; NULL periods are kept.

    Bounds are dates, so an end date means midnight of that day for timestamps.
    """
    c = F.col(column)
    inside = (c >= F.lit(start).cast("date")) & (c <= F.lit(end).cast("date"))
    return df.where(c.isNull() | ~inside)


def exclusion_counts(df: DataFrame, column: str, start: str, end: str) -> DataFrame:
    """One row: all rows, rows ``exclude_period`` removes, and their share."""
    c = F.col(column)
    inside = c.isNotNull() & (c >= F.lit(start).cast("date")) & (c <= F.lit(end).cast("date"))
    counted = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(inside).alias("removed"))
    return counted.select("rows", "removed", safe_divide(F.col("removed").cast("double"), F.col("rows").cast("double")).alias("share"))
