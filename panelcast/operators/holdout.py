"""All accuracy reports of a fitted model from one pass over its scored rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.columns import value_band
from panelcast.operators.audit import WMAPE_EPSILON, value_segments

PARTS = ("segment", "band", "month", "agreement")


def half_decade(value: Column) -> Column:
    """Lower bound of the value's half power of ten, as text."""
    return (F.floor(F.log10(value) * 2) / 2).cast("string")


def holdout_audit(results: DataFrame, importances: DataFrame, top: int = 10, alarm_above: float = 0.98) -> DataFrame:
    """Errors over all rows and per segment, value band, month and agreement cell, and the leading features.

    ``results`` holds month, actual and predicted; ``importances`` term and effect.
    The row of part ``all`` has the leakage alarm: an R² above ``alarm_above`` is
    too good to be true. An agreement cell counts the positive pairs whose actual
    and predicted values share their half powers of ten, named ``actual/predicted``;
    pairs off the diagonal are those the model misjudges by far. ``gap`` compares
    sums, as month-end figures do. Rows of part ``importance`` have only ``effect``.
    Rows without an actual value are left out.
    """
    y, p = F.col("actual"), F.col("predicted")
    cell = F.when((y > 0) & (p > 0), F.concat_ws("/", half_decade(y), half_decade(p)))
    grouped = value_segments(results.where(y.isNotNull())).select(
        y, p, "segment", value_band(y).alias("band"), F.col("month").cast("string").alias("month"), cell.alias("agreement")
    )
    error, gap = F.abs(y - p), F.abs(F.sum(y) - F.sum(p))
    squares = F.sum((y - p) * (y - p))
    spread = F.var_pop(y) * F.count(y)
    reports = grouped.groupingSets([[], *([F.col(part)] for part in PARTS)], *PARTS).agg(
        *(F.grouping(part).alias(f"without_{part}") for part in PARTS),
        F.count(F.lit(1)).alias("rows"),
        F.sum(y).alias("actual"),
        F.sum(p).alias("predicted"),
        (F.sum(error) / (F.sum(F.abs(y)) + F.lit(WMAPE_EPSILON))).alias("wmape"),
        F.avg(F.try_divide(F.lit(100.0) * error, y)).alias("mape"),
        F.avg(error).alias("mae"),
        F.sqrt(F.avg((y - p) * (y - p))).alias("rmse"),
        F.avg(p - y).alias("bias"),
        gap.alias("gap"),
        F.try_divide(gap, F.sum(y)).alias("rel_gap"),
        F.when(spread > 0, 1 - squares / spread).alias("r2"),
    )
    part = F.coalesce(*(F.when(F.col(f"without_{name}") == 0, F.lit(name)) for name in PARTS), F.lit("all"))
    measured = reports.select(
        part.alias("part"), F.coalesce(*PARTS).alias("item"), "rows", "actual", "predicted", "wmape", "mape", "mae", "rmse",
        "bias", "gap", "rel_gap", "r2",
    ).where("item is not null or part in ('all', 'month')")
    alarm = F.when(F.col("part") == "all", F.coalesce(F.col("r2") > alarm_above, F.lit(False)))
    leading = importances.orderBy(F.desc(F.abs("effect")), "term").limit(top)
    return measured.withColumn("alarm", alarm).unionByName(
        leading.select(F.lit("importance").alias("part"), F.col("term").alias("item"), "effect"), allowMissingColumns=True
    )
