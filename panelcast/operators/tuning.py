"""Expanding-window grid search of ridge penalties, refitting every transform per fold.

The folds are expanded as (row, fold) pairs (each row at most ``k`` times);
per-fold medians, scales and moments are grouped aggregations over them, so
each fit statistic is one job for all folds together. Only ``k`` rows of
moments reach the driver, where each penalty is a small linear solve.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.linear import moment_columns, solve_ridge
from panelcast.operators.splits import assign_folds, expanding_fold_bounds

NEG_MAE = "neg_mean_absolute_error"


def grid_search_ridge(
    train: DataFrame,
    features: Sequence[str],
    target: str = "amount",
    alphas: Sequence[float] = (0.1, 1.0, 10.0),
    k: int = 3,
    position: str = "position",
) -> DataFrame:
    """One row per (alpha, fold): validation ``rows`` and ``mae``.

    In each fold the medians and population scales of ``features`` come from
    the fold's training positions; ridge is fitted on those rows with a target
    and scored on the validation rows with a target.
    """
    spark = train.sparkSession
    feats = list(features)
    assigned = assign_folds(train, expanding_fold_bounds(train, k, position=position), position)
    fitting = assigned.where(F.col("fold_role") == "train")
    med = fitting.groupBy("fold").agg(*[F.median(F.col(c).cast("double")).alias(f"_med_{c}") for c in feats])
    imputed = assigned.join(F.broadcast(med), "fold").select(
        "fold", "fold_role", F.col(target),
        *[F.coalesce(F.col(c).cast("double"), F.col(f"_med_{c}")).alias(c) for c in feats],
    )
    fit_rows = imputed.where(F.col("fold_role") == "train")
    scales = fit_rows.groupBy("fold").agg(
        *[F.avg(c).alias(f"_mu_{c}") for c in feats], *[F.stddev_pop(c).alias(f"_sd_{c}") for c in feats]
    )
    scaled = imputed.join(F.broadcast(scales), "fold").select(
        "fold", "fold_role", F.col(target),
        *[
            ((F.col(c) - F.col(f"_mu_{c}")) / F.when(F.col(f"_sd_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"_sd_{c}"))).alias(c)
            for c in feats
        ],
    ).where(F.col(target).isNotNull())
    moments = (
        scaled.where(F.col("fold_role") == "train").groupBy("fold").agg(*moment_columns(feats, target)).collect()
    )
    coef_rows = []
    for m in moments:
        for alpha in alphas:
            coefs = solve_ridge(m.asDict(), feats, target, float(alpha))
            coef_rows.append((int(m["fold"]), float(alpha), coefs["intercept"], *[coefs[c] for c in feats]))
    schema = "fold int, alpha double, _b0 double, " + ", ".join(f"_b_{c} double" for c in feats)
    coef_df = spark.createDataFrame(coef_rows, schema)
    pred = F.col("_b0")
    for c in feats:
        pred = pred + F.col(f"_b_{c}") * F.col(c)
    valid = scaled.where(F.col("fold_role") == "validate").join(F.broadcast(coef_df), "fold")
    return valid.groupBy("alpha", "fold").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.abs(F.col(target) - pred)).alias("mae")
    )


def best_candidate(scores: DataFrame, param: str = "alpha", metric: str = NEG_MAE) -> DataFrame:
    """The candidate with the smallest mean fold error, ties to the smaller parameter.

    ``score`` is the negated error, reported under the metric's own name.
    """
    means = scores.groupBy(param).agg(F.avg("mae").alias("mean_mae"))
    best = means.orderBy(F.col("mean_mae").asc_nulls_last(), F.col(param).asc()).limit(1)
    return best.select(param, "mean_mae", (-F.col("mean_mae")).alias("score"), F.lit(metric).alias("metric"))


def r2_alarm(results: DataFrame, threshold: float = 0.98, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """One row: metric 'r2', its value and whether it exceeds ``threshold`` (false when NULL)."""
    y, p = F.col(actual), F.col(predicted)
    mean_y = results.select(F.avg(y)).scalar()
    agg = results.agg(F.sum((y - p) * (y - p)).alias("_sse"), F.sum((y - mean_y) * (y - mean_y)).alias("_sst"))
    r2 = F.when(F.col("_sst") > 0, F.lit(1.0) - F.col("_sse") / F.col("_sst"))
    return agg.select(F.lit("r2").alias("metric"), r2.alias("r2")).select(
        "metric", "r2", F.coalesce(F.col("r2") > F.lit(threshold), F.lit(False)).alias("flagged")
    )
