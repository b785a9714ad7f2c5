"""Profiles of a table: null counts, correlations, top groups and their trends.

Every profile is one aggregation pass. Correlations come from sums, extremes and
cross-products per pattern of NULL columns, which each task adds up over all of its
rows before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.columns import month_start, utc_date


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name`` and its NULL count ``nulls``."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return counts.unpivot([], df.columns, "column_name", "nulls").select(
        "column_name", F.col("nulls").cast("long").alias("nulls")
    )


def nulls_by_period(df: DataFrame, period: str, column: str, *, null_name: str | None = None) -> DataFrame:
    """Per month of non-null ``period``: row count and rows where ``column`` is NULL."""
    null_name = null_name or f"null_{column}"
    return (
        df.where(F.col(period).isNotNull())
        .groupBy(month_start(period).alias("month"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(column).isNull()).alias(null_name))
    )


def _clamped_corr(sxy, sxx, syy):
    # greatest/least skip NULLs and order NaN last, so constant columns and NaN
    # values (an undefined correlation) are turned into NULL before clamping.
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    return F.when((sxx > 0) & (syy > 0) & ~F.isnan(r), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def pair_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Pearson correlation per (col_a, col_b) over rows where both are non-null.

    ``corr`` is NULL when fewer than two pairs exist, either side is constant or
    a value is NaN. Rows are grouped by their pattern of NULL columns; per pattern one pass sums
    the values, squares and cross-products, shifted by each column's mean so the
    sums do not cancel. A pair's pairwise-complete moments are the sums over the
    patterns where both of its columns are present. The pattern table has one row
    per distinct NULL pattern, so the work after the scan is small.
    """
    cols = sorted({c for pair in pairs for c in pair})
    if len(cols) > 62:
        raise ValueError("at most 62 columns per call")
    index = {c: i for i, c in enumerate(cols)}
    values = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    means = values.agg(*[F.avg(F.when(~F.isnan(c), F.col(c))).alias(c) for c in cols]).first()
    shifted = {c: F.col(c) - F.lit(means[c] if means[c] is not None else 0.0) for c in cols}
    pattern = F.lit(0).cast("long")
    for c in cols:
        pattern = pattern + F.when(F.col(c).isNull(), F.lit(1 << index[c])).otherwise(F.lit(0)).cast("long")
    p = len(cols)
    shift = np.array([means[c] if means[c] is not None else 0.0 for c in cols])
    masked = values.select(pattern.alias("_pattern"), *cols)

    def moments(batches):
        sums: dict[int, list] = {}
        for pdf in batches:
            pat = pdf["_pattern"].to_numpy()
            X = pdf[cols].to_numpy(dtype=np.float64) - shift
            nulls = ((pat[:, None] >> np.arange(p)[None, :]) & 1).astype(bool)
            X[nulls] = 0.0
            # NaN values are counted and zeroed: Arrow would turn them into NULLs.
            bad = np.isnan(X)
            X[bad] = 0.0
            for key in np.unique(pat):
                rows, nans = X[pat == key], bad[pat == key].sum(axis=0)
                new = np.concatenate([rows.sum(axis=0), (rows.T @ rows).ravel(), nans])
                n, total, low, high = sums.get(int(key), (0, 0.0, np.inf, -np.inf))
                sums[int(key)] = (
                    n + len(rows), total + new, np.minimum(low, rows.min(axis=0)), np.maximum(high, rows.max(axis=0))
                )
        yield pd.DataFrame(
            [(key, *parts) for key, parts in sums.items()], columns=["_pattern", "_n", "_sums", "_low", "_high"]
        )

    partial = masked.mapInPandas(
        moments, "_pattern long, _n long, _sums array<double>, _low array<double>, _high array<double>"
    )

    long = partial.select("_pattern", F.posexplode("_sums").alias("pos", "v"), "_low", "_high")
    # The first entries are the columns' own sums; there the extremes stand beside them.
    cells = long.groupBy("_pattern", "pos").agg(
        F.sum("v").alias("v"), F.min(F.get("_low", F.col("pos"))).alias("low"), F.max(F.get("_high", F.col("pos"))).alias("high")
    )
    counts = partial.groupBy("_pattern").agg(F.sum("_n").alias("_n"))
    spark = df.sparkSession
    needs = []
    for k, (a, b) in enumerate(pairs):
        ia, ib = index[a], index[b]
        mask = (1 << ia) | (1 << ib)
        nan_at = p + p * p
        for role, pos in (
            ("sa", ia), ("sb", ib), ("qa", p + ia * p + ia), ("qb", p + ib * p + ib), ("x", p + ia * p + ib),
            ("ba", nan_at + ia), ("bb", nan_at + ib),
        ):
            needs.append((k, a, b, mask, role, pos))
    need_df = spark.createDataFrame(needs, "pair int, col_a string, col_b string, mask long, role string, pos int")
    picked = (
        need_df.join(cells, "pos")
        .join(counts, "_pattern")
        .where(F.col("_pattern").bitwiseAND(F.col("mask")) == 0)
    )

    def part(role: str):
        return F.sum(F.when(F.col("role") == role, F.col("v")))

    def varies(role: str):
        own = F.col("role") == role
        return F.max(F.when(own, F.col("high"))) > F.min(F.when(own, F.col("low")))

    sums = picked.groupBy("pair", "col_a", "col_b").agg(
        F.sum(F.when(F.col("role") == "sa", F.col("_n"))).alias("n"),
        part("sa").alias("sa"), part("sb").alias("sb"), part("qa").alias("qa"), part("qb").alias("qb"), part("x").alias("x"),
        (F.coalesce(part("ba"), F.lit(0.0)) + F.coalesce(part("bb"), F.lit(0.0))).alias("nans"),
        (varies("sa") & varies("sb")).alias("vary"),
    )
    all_pairs = df.sparkSession.createDataFrame(
        [(k, a, b) for k, (a, b) in enumerate(pairs)], "pair int, col_a string, col_b string"
    )
    full = all_pairs.join(sums, ["pair", "col_a", "col_b"], "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    sxx = F.col("qa") - F.col("sa") * F.col("sa") / F.col("n")
    syy = F.col("qb") - F.col("sb") * F.col("sb") / F.col("n")
    sxy = F.col("x") - F.col("sa") * F.col("sb") / F.col("n")
    corr = F.when((n >= 2) & F.col("vary") & (F.coalesce(F.col("nans"), F.lit(0.0)) == 0), _clamped_corr(sxy, sxx, syy))
    return full.select("col_a", "col_b", n.alias("pairs"), corr.alias("corr"))


def correlation_matrix(df: DataFrame, columns: Sequence[str], *, lower_only: bool = True) -> DataFrame:
    """Pairwise correlations of ``columns``; with ``lower_only`` only pairs where col_a comes after col_b."""
    cols = list(columns)
    if lower_only:
        pairs = [(cols[i], cols[j]) for i in range(len(cols)) for j in range(i)]
    else:
        pairs = [(a, b) for a in cols for b in cols if a != b]
    return pair_correlations(df, pairs)


def target_correlation(df: DataFrame, target: str, columns: Sequence[str]) -> DataFrame:
    """Correlation of each column with ``target``: ``column_name``, ``pairs``, ``corr``."""
    corr = pair_correlations(df, [(c, target) for c in columns])
    return corr.select(F.col("col_a").alias("column_name"), "pairs", "corr")


def top_correlated(df: DataFrame, target: str, columns: Sequence[str], k: int = 10) -> DataFrame:
    """Rank ``target`` and ``columns`` by signed correlation with the target, the first ``k``.

    The target's correlation with itself is 1. Ties go to the smaller name.
    """
    others = target_correlation(df, target, [c for c in columns if c != target]).select("column_name", "corr")
    own = df.sparkSession.range(1).select(F.lit(target).alias("column_name"), F.lit(1.0).alias("corr"))
    ranked = own.unionByName(others).orderBy(F.col("corr").desc_nulls_last(), F.col("column_name")).limit(k)
    order = F.row_number().over(Window.orderBy(F.col("corr").desc_nulls_last(), F.col("column_name")))
    return ranked.select(order.cast("int").alias("rank"), "column_name", "corr")


def group_totals(df: DataFrame, key: str, value: str) -> DataFrame:
    """Sum of non-null ``value`` per non-null ``key``."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.sum(value).alias("total"))


def top_groups(df: DataFrame, key: str, value: str, k: int = 3) -> DataFrame:
    """The ``k`` keys with the largest totals, ties to the smaller key: ``rank``, key, ``total``."""
    top = group_totals(df, key, value).orderBy(F.col("total").desc_nulls_last(), F.col(key)).limit(k)
    order = F.row_number().over(Window.orderBy(F.col("total").desc_nulls_last(), F.col(key)))
    return top.select(order.cast("int").alias("rank"), key, "total")


def keep_top_groups(df: DataFrame, top: DataFrame, key: str) -> DataFrame:
    """Rows whose key is one of ``top`` (a semi join against at most ``k`` keys)."""
    return df.join(F.broadcast(top.select(key)), key, "left_semi")


def group_trend(df: DataFrame, key: str, period: str, value: str) -> DataFrame:
    """Per key and month: mean, count and sample deviation of non-null ``value``."""
    return (
        df.where(F.col(period).isNotNull())
        .groupBy(key, month_start(period).alias("month"))
        .agg(
            F.avg(value).alias("mean_amount"),
            F.count(value).alias("rows"),
            F.stddev_samp(value).alias("stddev_amount"),
        )
    )


def load_delay_profile(df: DataFrame, period: str = "period", loaded: str = "loaded_at") -> DataFrame:
    """Rows per period month and number of calendar months until loading (read in UTC)."""
    month = month_start(period)
    load_day = utc_date(loaded)
    late = (F.year(load_day) * 12 + F.month(load_day)) - (F.year(month) * 12 + F.month(month))
    return (
        df.where(F.col(period).isNotNull())
        .groupBy(month.alias("month"), late.cast("int").alias("months_late"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def preview(df: DataFrame, order_by: Sequence[str], n: int = 3) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order."""
    return df.orderBy(*order_by).limit(n)
