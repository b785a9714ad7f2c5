"""Ridge regression solved from distributed moments.

The penalised least-squares problem with an unpenalised intercept depends on
the data only through means, variances and covariances of the features and
the target. One aggregation computes them (with Spark's numerically stable
central-moment aggregates); the driver solves a p×p system for p features,
so the cost is one pass over the rows whatever their number.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def moment_columns(features: Sequence[str], target: str) -> list[Column]:
    cols = [F.count(F.lit(1)).alias("n"), F.avg(target).alias(f"mean_{target}")]
    for i, a in enumerate(features):
        cols.append(F.avg(a).alias(f"mean_{a}"))
        cols.append(F.covar_pop(a, target).alias(f"cov_{a}_{target}"))
        for b in features[i:]:
            cols.append(F.covar_pop(a, b).alias(f"cov_{a}_{b}"))
    return cols


def solve_ridge(moments: dict, features: Sequence[str], target: str, alpha: float) -> dict[str, float]:
    """Coefficients minimising Σ(y − b0 − Σ b_j x_j)² + alpha·Σ b_j² from population moments."""
    n = moments["n"]
    p = len(features)
    sxx = np.zeros((p, p))
    sxy = np.zeros(p)
    for i, a in enumerate(features):
        sxy[i] = n * moments[f"cov_{a}_{target}"]
        for j in range(i, p):
            v = n * moments[f"cov_{a}_{features[j]}"]
            sxx[i, j] = sxx[j, i] = v
    beta = np.linalg.solve(sxx + alpha * np.eye(p), sxy)
    intercept = moments[f"mean_{target}"] - float(np.dot(beta, [moments[f"mean_{a}"] for a in features]))
    out = {"intercept": float(intercept)}
    out.update({a: float(b) for a, b in zip(features, beta)})
    return out


def fit_ridge(df: DataFrame, features: Sequence[str], target: str, alpha: float = 1.0) -> dict[str, float]:
    """Fit ridge on rows with a non-null target; returns intercept and one coefficient per feature."""
    rows = df.where(F.col(target).isNotNull())
    moments = rows.agg(*moment_columns(features, target)).first().asDict()
    if not moments["n"]:
        raise ValueError("no rows to fit")
    return solve_ridge(moments, features, target, alpha)


def ridge_prediction(coefs: dict[str, float], features: Sequence[str]) -> Column:
    """The linear predictor as a column expression."""
    expr = F.lit(coefs["intercept"])
    for a in features:
        expr = expr + F.lit(coefs[a]) * F.col(a)
    return expr


def coefficient_table(spark, coefs: dict[str, float]) -> DataFrame:
    """One row per term: term, coefficient."""
    return spark.createDataFrame([(k, float(v)) for k, v in coefs.items()], "term string, coefficient double")


def fit_wide_ridge(
    df: DataFrame, vector: str, names: Sequence[str], target: str, alpha: float = 1.0, block_rows: int = 4_096
) -> DataFrame:
    """Ridge over an array column of many features: term, coefficient and effect.

    Every task adds up one cross-product matrix for its rows, block by block, and
    only sums of these matrices' cells reach the driver. The penalty applies to
    features scaled to unit deviation; ``effect`` is the change of the target with
    one deviation of the feature, ``coefficient`` that with one unit. Constant
    features get 0. Rows without a target, or with a null feature, are left out.
    """
    size = len(names) + 2

    def cross_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                block = batch.slice(start, block_rows)
                x = block["x"].flatten().to_numpy(zero_copy_only=False).reshape(len(block), -1)
                rows = np.column_stack([np.ones(len(block)), x, block["y"].to_numpy(zero_copy_only=False)])
                total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"cell": np.arange(size * size, dtype=np.int32), "value": total.ravel()})

    usable = df.select(F.col(vector).alias("x"), F.col(target).alias("y")).where("y is not null and forall(x, v -> v is not null)")
    sums = usable.mapInArrow(cross_products, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    moments = np.zeros(size * size)
    for row in sums.collect():
        moments[row["cell"]] = row["value"]
    moments = moments.reshape(size, size)
    n = moments[0, 0]
    if not n:
        raise ValueError("no rows to fit")
    means = moments[0, 1:] / n
    centred = moments[1:, 1:] - n * np.outer(means, means)
    deviation = np.sqrt(np.maximum(np.diag(centred)[:-1], 0) / n)
    varies = deviation > 1e-9 * (1 + np.abs(means[:-1]))
    scale = np.where(varies, deviation, 1.0)
    x = np.where(np.outer(varies, varies), centred[:-1, :-1] / np.outer(scale, scale), 0.0)
    y = np.where(varies, centred[:-1, -1] / scale, 0.0)
    effects = np.linalg.solve(x + alpha * np.eye(len(names)), y)
    rows = [(name, float(e / s), float(e)) for name, e, s in zip(names, effects, scale, strict=True)]
    return df.sparkSession.createDataFrame(rows, "term string, coefficient double, effect double")


def predict_wide(df: DataFrame, train: DataFrame, vector: str, names: Sequence[str], target: str, coefficients: DataFrame) -> DataFrame:
    """``df`` with the column predicted, by the coefficients that ``fit_wide_ridge`` found on ``train``.

    The intercept makes the mean prediction on the training rows equal their mean
    target. A row with a null feature gets no prediction.
    """
    found = {row["term"]: row["coefficient"] for row in coefficients.collect()}
    linear = sum((F.col(vector)[i] * F.lit(found[name]) for i, name in enumerate(names)), F.lit(0.0))
    intercept = train.agg(F.avg(F.col(target) - linear)).first()[0]
    return df.withColumn("predicted", linear + F.lit(intercept))
