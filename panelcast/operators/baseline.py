"""The category-mean baseline forecaster and its rolling-origin backtest.

The baseline predicts each row as the mean target of the training rows of its
category (NULL is a category of its own), falling back to the mean of all
training rows. Fitting is one aggregation to a table of one row per category;
scoring joins that table back with a null-safe key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.joining import broadcast_if_small
from panelcast.sources.storage import materialize


def fit_category_means(train: DataFrame, key: str = "issuer_category", target: str = "amount") -> DataFrame:
    """One row per category of the training rows with the mean of its non-null targets."""
    return train.groupBy(key).agg(F.avg(target).alias("_category_mean"))


def predict_category_means(
    rows: DataFrame,
    train: DataFrame,
    key: str = "issuer_category",
    target: str = "amount",
    *,
    decimals: int | None = 2,
    predicted: str = "predicted",
) -> DataFrame:
    """``rows`` plus ``predicted``, the category mean rounded half away from zero."""
    means = broadcast_if_small(materialize(fit_category_means(train, key, target)).withColumnRenamed(key, "_mean_key"))
    overall = train.select(F.avg(target)).scalar()
    joined = rows.join(means, rows[key].eqNullSafe(F.col("_mean_key")), "left")
    pred = F.coalesce(F.col("_category_mean"), overall)
    if decimals is not None:
        pred = F.round(pred, decimals)
    return joined.withColumn(predicted, pred).drop("_mean_key", "_category_mean")


def baseline_results(
    rows: DataFrame, train: DataFrame, key: str = "issuer_category", target: str = "amount", month: str = "period"
) -> DataFrame:
    """Results table of rows with a non-null target: keys, category, month, actual, predicted."""
    scored = predict_category_means(rows.where(F.col(target).isNotNull()), train, key, target)
    return scored.select(
        "contract_id", "loaded_at", key, F.col(month).alias("month"),
        F.col(target).alias("actual"), "predicted",
    )


def expanding_window_backtest(
    df: DataFrame, key: str = "issuer_category", month: str = "period", target: str = "amount", horizons: int = 6
) -> DataFrame:
    """Backtest of the category-mean baseline over the latest ``horizons`` months.

    For each cut month ``c`` the model is refitted on all rows before ``c`` and
    predicts the rows of ``c``. The refits are running sums over the cell table
    (one row per category and month), so the fact rows are read twice: once to
    build the cells and once to score the scored months.
    """
    rows = df.where(F.col(month).isNotNull() & F.col(target).isNotNull())
    cells = rows.groupBy(key, month).agg(F.sum(target).alias("_s"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy(month).rowsBetween(Window.unboundedPreceding, -1)
    cell_prior = cells.select(
        key, month, F.sum("_s").over(before).alias("_ks"), F.sum("_n").over(before).alias("_kn")
    )
    months = cells.groupBy(month).agg(F.sum("_s").alias("_ms"), F.sum("_n").alias("_mn"))
    all_before = Window.orderBy(month).rowsBetween(Window.unboundedPreceding, -1)
    month_prior = months.select(
        month, F.sum("_ms").over(all_before).alias("_gs"), F.sum("_mn").over(all_before).alias("_gn")
    )
    cuts = months.select(month).orderBy(F.col(month).desc()).limit(horizons)
    pred = F.coalesce(
        F.when(F.col("_kn") > 0, F.col("_ks") / F.col("_kn")),
        F.when(F.col("_gn") > 0, F.col("_gs") / F.col("_gn")),
    )
    cell_pred = (
        cell_prior.join(F.broadcast(cuts), month)
        .join(F.broadcast(month_prior), month)
        .select(F.col(key).alias("_cell_key"), F.col(month).alias("_cell_month"), pred.alias("_p"))
    )
    scored = rows.join(F.broadcast(cuts), month).join(
        cell_pred,
        rows[key].eqNullSafe(F.col("_cell_key")) & (F.col(month) == F.col("_cell_month")),
    )
    y, p = F.col(target), F.col("_p")
    agg = scored.groupBy(F.col(month).alias("cut_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(y).alias("actual"),
        F.sum(p).alias("predicted"),
        F.sum(F.abs(y - p)).alias("_sae"),
    )
    return agg.select(
        "cut_month", "rows", "actual", "predicted",
        F.try_divide(F.col("_sae"), F.col("actual")).alias("wmape"),
        F.try_divide(F.abs(F.col("actual") - F.col("predicted")), F.col("actual")).alias("closing_error"),
    )
