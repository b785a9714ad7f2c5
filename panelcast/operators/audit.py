"""Accuracy reports over a results table of actuals ``y`` and predictions ``p``.

Every report is a projection or one aggregation over the results, so it runs
as a single distributed pass. Divisions use ``try_divide``: a zero denominator
gives NULL rather than failing the query under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.columns import value_band
from panelcast.operators.quantiles import approx_quantiles, exact_quantiles, weighted_lower_median

WMAPE_EPSILON = 0.0001
SPLIT_CUT = 100_000.0


def row_errors(results: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Adds residual ``y − p``, ``abs_error`` and ``pct_error = 100·|y − p| / y`` (NULL when y = 0)."""
    y, p = F.col(actual), F.col(predicted)
    return results.select(
        "*",
        (y - p).alias("residual"),
        F.abs(y - p).alias("abs_error"),
        F.try_divide(F.lit(100.0) * F.abs(y - p), y).alias("pct_error"),
    )


def wmape(results: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """One row: ``rows`` and ``Σ|y − p| / (Σ|y| + 0.0001)``."""
    y, p = F.col(actual), F.col(predicted)
    return results.agg(
        F.count(F.lit(1)).alias("rows"),
        (F.sum(F.abs(y - p)) / (F.sum(F.abs(y)) + F.lit(WMAPE_EPSILON))).alias("wmape"),
    )


def holdout_metrics(results: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """One row: wmape, mae, rmse, bias = mean(p − y) and its direction."""
    y, p = F.col(actual), F.col(predicted)
    agg = results.agg(
        (F.sum(F.abs(y - p)) / (F.sum(F.abs(y)) + F.lit(WMAPE_EPSILON))).alias("wmape"),
        F.avg(F.abs(y - p)).alias("mae"),
        F.sqrt(F.avg((y - p) * (y - p))).alias("rmse"),
        F.avg(p - y).alias("bias"),
    )
    direction = F.when(F.col("bias") > 0, F.lit("overestimate")).otherwise(F.lit("underestimate"))
    return agg.select("wmape", "mae", "rmse", "bias", direction.alias("direction"))


def _segment(y, q50, q90):
    return (
        F.when(y <= 0, F.lit("inactive"))
        .when(y <= q50, F.lit("small"))
        .when(y > q90, F.lit("whale"))
        .otherwise(F.lit("medium"))
    )


def value_segments(
    results: DataFrame, actual: str = "actual", *, approximate: bool = False, accuracy: int = 10_000
) -> DataFrame:
    """Adds ``segment``: inactive (y ≤ 0), small (≤ median), whale (> 90th percentile) or medium.

    Quantiles are over all actuals, zeros and negatives included; they are one
    row, joined to every result row as scalar subqueries.
    """
    if approximate:
        q = approx_quantiles(results, actual, [0.5, 0.9], accuracy=accuracy)
    else:
        q = exact_quantiles(results, actual, [0.5, 0.9])
    q50 = q.select("p50").scalar()
    q90 = q.select("p90").scalar()
    return results.withColumn("segment", _segment(F.col(actual), q50, q90))


def error_by_band(results: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Per right-closed band of y with rows: mean percentage error, mean absolute error, count."""
    y, p = F.col(actual), F.col(predicted)
    banded = results.select(value_band(y).alias("band"), y.alias("_y"), p.alias("_p")).where(
        F.col("band").isNotNull()
    )
    err = F.abs(F.col("_y") - F.col("_p"))
    return banded.groupBy("band").agg(
        F.avg(F.lit(100.0) * err / F.col("_y")).alias("mape"),
        F.avg(err).alias("mae"),
        F.count(F.lit(1)).alias("rows"),
    )


def band_mean_mape(bands: DataFrame) -> DataFrame:
    """One row: number of bands and the unweighted mean of their MAPEs."""
    return bands.agg(F.count(F.lit(1)).alias("bands"), F.avg("mape").alias("mean_mape"))


def monthly_closing(
    results: DataFrame, month: str = "month", actual: str = "actual", predicted: str = "predicted"
) -> DataFrame:
    """Per month: Σy, Σp, their absolute gap and the gap relative to Σy."""
    agg = results.groupBy(month).agg(F.sum(actual).alias("actual"), F.sum(predicted).alias("predicted"))
    gap = F.abs(F.col("actual") - F.col("predicted"))
    return agg.select(
        month, "actual", "predicted", gap.alias("abs_error"), F.try_divide(gap, F.col("actual")).alias("rel_error")
    )


def closing_wmape(monthly: DataFrame) -> DataFrame:
    """One row: months and Σ abs_error / Σ actual over the monthly totals."""
    return monthly.agg(
        F.count(F.lit(1)).alias("months"),
        F.try_divide(F.sum("abs_error"), F.sum("actual")).alias("closing_wmape"),
    )


def last_periods(monthly: DataFrame, month: str = "month", n: int = 5) -> DataFrame:
    """The ``n`` latest months of a monthly table."""
    return monthly.orderBy(F.col(month).desc()).limit(n)


def calibrated_monthly(
    results: DataFrame, factor: float, month: str = "month", actual: str = "actual", predicted: str = "predicted"
) -> DataFrame:
    """Per month: Σy, Σp and Σ factor·p."""
    return results.groupBy(month).agg(
        F.sum(actual).alias("actual"),
        F.sum(predicted).alias("predicted"),
        F.sum(F.lit(factor) * F.col(predicted)).alias("calibrated"),
    )


def agreement_points(
    results: DataFrame, actual: str = "actual", predicted: str = "predicted", keys: tuple[str, ...] = ("contract_id", "loaded_at")
) -> DataFrame:
    """log10 of positive pairs, with the identity line's bounds over all rows."""
    y, p = F.col(actual), F.col(predicted)
    low = results.select(F.min(y)).scalar()
    high = results.select(F.greatest(F.max(y), F.max(p))).scalar()
    return results.where((y > 0) & (p > 0)).select(
        *keys, F.log10(y).alias("log_actual"), F.log10(p).alias("log_predicted"),
        low.alias("line_low"), high.alias("line_high"),
    )


def last_predictions(
    results: DataFrame, position: str = "position", actual: str = "actual", predicted: str = "predicted", n: int = 100
) -> DataFrame:
    """The ``n`` rows with the greatest position, with values in thousands (half-even)."""
    top = results.orderBy(F.col(position).desc()).limit(n)
    return top.select(
        position, actual, predicted,
        F.bround(F.col(actual) / 1000.0, 0).cast("long").alias("actual_k"),
        F.bround(F.col(predicted) / 1000.0, 0).cast("long").alias("predicted_k"),
    )


def split_at_value(results: DataFrame, actual: str = "actual", cut: float = SPLIT_CUT) -> DataFrame:
    """Adds ``side``: 'below' for y < cut, 'above' for y > cut; rows at the cut leave."""
    y = F.col(actual)
    side = F.when(y < F.lit(cut), F.lit("below")).when(y > F.lit(cut), F.lit("above"))
    return results.withColumn("side", side).where(F.col("side").isNotNull())


def oot_metrics(results: DataFrame, factor: float, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """One row: rows, r2, mse, rmse, wmape (Σ|y−p|/Σy), bias, relative bias, calibrated wmape."""
    y, p = F.col(actual), F.col(predicted)
    mean_y = results.select(F.avg(y)).scalar()
    agg = results.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((y - p) * (y - p)).alias("_sse"),
        F.sum((y - mean_y) * (y - mean_y)).alias("_sst"),
        F.avg((y - p) * (y - p)).alias("mse"),
        F.sum(F.abs(y - p)).alias("_sae"),
        F.sum(y).alias("_sy"),
        F.avg(p - y).alias("bias"),
        F.avg(y).alias("_mean_y"),
        F.sum(F.abs(y - F.lit(factor) * p)).alias("_sae_cal"),
    )
    return agg.select(
        "rows",
        (F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_sst"))).alias("r2"),
        "mse",
        F.sqrt("mse").alias("rmse"),
        F.try_divide(F.col("_sae"), F.col("_sy")).alias("wmape"),
        "bias",
        F.try_divide(F.col("bias"), F.col("_mean_y")).alias("relative_bias"),
        F.try_divide(F.col("_sae_cal"), F.col("_sy")).alias("calibrated_wmape"),
    )


def fit_calibration(results: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """The factor f ≥ 0 minimising Σ|y − f·p| (the smallest if several), with WMAPE before and after.

    Σ|y − f·p| = Σ|p|·|y/p − f| plus a constant, so the minimiser is the lower
    weighted median of y/p with weights |p|, clamped at 0.
    """
    y, p = F.col(actual), F.col(predicted)
    ratios = results.where(p != 0).select((y / p).alias("_ratio"), F.abs(p).alias("_w"))
    median = weighted_lower_median(ratios, "_ratio", "_w").select("median").scalar()
    factor = F.greatest(F.lit(0.0), F.coalesce(median, F.lit(0.0)))
    with_factor = results.select(y.alias("_y"), p.alias("_p"), factor.alias("factor"))
    agg = with_factor.agg(
        F.first("factor").alias("factor"),
        F.sum(F.abs(F.col("_y") - F.col("_p"))).alias("_before"),
        F.sum(F.abs(F.col("_y") - F.col("factor") * F.col("_p"))).alias("_after"),
        F.sum("_y").alias("_sy"),
    )
    return agg.select(
        F.coalesce(F.col("factor"), factor).alias("factor"),
        F.try_divide(F.col("_before"), F.col("_sy")).alias("wmape_before"),
        F.try_divide(F.col("_after"), F.col("_sy")).alias("wmape_after"),
    )
