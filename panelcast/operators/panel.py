"""Monthly panels: sparse totals, the month calendar, the key grid and densification.

A panel holds one row per series key and month. The sparse panel is a
partial-then-final hash aggregation, so a key that holds a third of all facts is
combined map-side and the shuffle carries one row per key and month per task.
The calendar and the grid are generated from two scalar subqueries (the first
and last month), never collected to the driver and never built by a cross join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.columns import month_start
from panelcast.sources.storage import materialize


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def with_month(df: DataFrame, period: str = "period", month: str = "month") -> DataFrame:
    """Add ``month``, the first day of the period's month."""
    return df.withColumn(month, month_start(period))


def keyed_rows(
    df: DataFrame, keys: str | Sequence[str], period: str = "period", month: str = "month"
) -> DataFrame:
    """Rows whose keys and period are all non-null, with their month start."""
    keys = _keys(keys)
    cond = F.col(period).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond).withColumn(month, month_start(period))


def aggregate_panel(
    df: DataFrame,
    keys: str | Sequence[str] = "issuer_category",
    period: str = "period",
    value: str = "amount",
    *,
    month: str = "month",
    total: str = "total",
    row_count: str | None = None,
) -> DataFrame:
    """Sum ``value`` per key and month over rows with non-null keys and period.

    A cell whose values are all NULL sums to 0. ``row_count`` adds the number of
    rows per cell.
    """
    keys = _keys(keys)
    aggs = [F.coalesce(F.sum(value), F.lit(0.0)).cast("double").alias(total)]
    if row_count:
        aggs.append(F.count(F.lit(1)).alias(row_count))
    return keyed_rows(df, keys, period, month).groupBy(*keys, month).agg(*aggs)


def totals_with_all_keys(
    df: DataFrame,
    keys: str | Sequence[str] = "issuer_category",
    period: str = "period",
    value: str = "amount",
    *,
    month: str = "month",
    total: str = "total",
) -> DataFrame:
    """``aggregate_panel`` with one more row, its month NULL, for each key that has rows without a period.

    The result is checkpointed, so that a calendar, a grid and totals can be
    derived from it without reading the facts again.
    """
    keys = _keys(keys)
    kept = reduce(and_, (F.col(k).isNotNull() for k in keys))
    summed = F.coalesce(F.sum(value), F.lit(0.0)).cast("double").alias(total)
    return materialize(df.where(kept).withColumn(month, month_start(period)).groupBy(*keys, month).agg(summed))


def month_bounds(panel: DataFrame, month: str = "month") -> tuple[Column, Column]:
    """Scalar subqueries for the first and last month of a panel."""
    first = panel.select(F.min(month)).scalar()
    last = panel.select(F.max(month)).scalar()
    return first, last


def month_sequence(first: Column, last: Column) -> Column:
    """Array of month starts from ``first`` to ``last`` inclusive."""
    return F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))


def month_calendar(panel: DataFrame, month: str = "month") -> DataFrame:
    """One row per month start from the panel's first to its last month, gaps included."""
    first, last = month_bounds(panel, month)
    spark = panel.sparkSession
    return spark.range(1).select(F.explode(month_sequence(first, last)).alias(month))


def panel_grid(keys_df: DataFrame, panel: DataFrame, keys: str | Sequence[str], month: str = "month") -> DataFrame:
    """Every distinct key of ``keys_df`` paired with every calendar month of ``panel``.

    Each key row is expanded by the month sequence, so the output is generated
    key by key; its size is keys × months, linear in what it returns.
    """
    keys = _keys(keys)
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    distinct_keys = keys_df.select(*keys).where(cond).distinct()
    first, last = month_bounds(panel, month)
    return distinct_keys.select(*keys, F.explode(month_sequence(first, last)).alias(month))


def densify_panel(
    grid: DataFrame,
    panel: DataFrame,
    keys: str | Sequence[str],
    month: str = "month",
    total: str = "total",
    fill: float = 0.0,
) -> DataFrame:
    """Spread the sparse panel over the grid; cells without rows get ``fill``."""
    keys = _keys(keys)
    joined = grid.join(panel, [*keys, month], "left")
    return joined.select(*keys, month, F.coalesce(F.col(total), F.lit(fill)).alias(total))


def dense_panel(
    df: DataFrame,
    keys: str | Sequence[str] = "issuer_category",
    period: str = "period",
    value: str = "amount",
    *,
    keys_from_all_rows: bool = False,
    month: str = "month",
    total: str = "total",
) -> DataFrame:
    """Gap-free monthly totals per key over the global month range.

    The calendar runs over rows with non-null keys and period. With
    ``keys_from_all_rows`` a key seen only on rows without a period still gets
    its (all-zero) series; otherwise the keys are those of the kept rows.
    """
    keys = _keys(keys)
    every = totals_with_all_keys(df, keys, period, value, month=month, total=total)
    sparse = every.where(F.col(month).isNotNull())
    grid = panel_grid(every if keys_from_all_rows else sparse, sparse, keys, month)
    return densify_panel(grid, sparse, keys, month, total)


def separate_panels(
    df: DataFrame, columns: Sequence[str], period: str = "period", value: str = "amount"
) -> DataFrame:
    """Gap-free monthly totals of several separate series keys from one pass over the rows.

    Returns key_name, key_value, month and total. Each named column has its own
    keys and its own calendar; rows without that column's value or without a
    period are left out for that column alone.
    """
    keys = F.explode(F.array(*(F.struct(F.lit(c).alias("key_name"), F.col(c).cast("string").alias("key_value")) for c in columns)))
    keyed = df.where(F.col(period).isNotNull()).select(period, value, keys.alias("key")).select(period, value, "key.*")
    by = ["key_name", "key_value"]
    sparse = materialize(aggregate_panel(keyed, by, period, value))
    calendar = sparse.groupBy("key_name").agg(F.min("month").alias("first"), F.max("month").alias("last"))
    grid = sparse.select(*by).distinct().join(F.broadcast(calendar), "key_name")  # one row per named column
    return densify_panel(grid.select(*by, F.explode(month_sequence(F.col("first"), F.col("last"))).alias("month")), sparse, by)


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: ``extra_rows``, the number of rows beyond the first per key."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("extra_rows"))
    )


def assert_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``ValueError`` when some key combination occurs more than once."""
    repeated = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise ValueError(f"keys {list(keys)} repeat, for example {repeated[0].asDict()}")
