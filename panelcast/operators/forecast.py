"""Forecast of the month after a panel's last, by a Tweedie model with a log link.

Amounts are zero-heavy with a long tail, which a Tweedie distribution between
Poisson and gamma describes. The model is a generalised linear one, fitted by
reweighted least squares: a few passes over the panel, which has one row per key
and month and so stays small however many facts stand behind it.
"""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.operators.features import temporal_features
from panelcast.operators.panel import densify_panel, month_bounds, month_sequence
from panelcast.sources.storage import materialize

TWEEDIE_POWER = 1.5
# Features that a series has from its thirteenth month on.
MODEL_FEATURES = ("lag_1", "lag_12", "mean_1_3", "mean_1_6", "mean_1_12")
SMALLEST = 0.01


def features_with_next_month(sparse: DataFrame, key: str) -> DataFrame:
    """The gap-free feature panel of a sparse panel, with one more month whose total is NULL."""
    first, last = month_bounds(sparse)
    grid = sparse.select(key).distinct().select(key, F.explode(month_sequence(first, F.add_months(last, 1))).alias("month"))
    dense = densify_panel(grid, sparse, key).withColumn("total", F.when(F.col("month") <= last, F.col("total")))
    return temporal_features(dense, key, "month", "total")


def signed_log(column: str) -> Column:
    """Logarithm of one plus the absolute value, with the value's sign; NULL counts as 0."""
    value = F.coalesce(F.col(column), F.lit(0.0))
    return F.signum(value) * F.log1p(F.abs(value))


def forecast_totals(panel: DataFrame, key: str, since: str) -> DataFrame:
    """key, month, actual and predicted for every month of a feature panel from ``since`` on.

    The model learns from rows with a total of 0 or more, and predicts each row
    from its key, its calendar month and its logged lag and mean features, which
    hold earlier months only. Predictions are in whole cents and at least one. If
    no total is above 0, that one cent is all that is predicted.
    """
    inputs = [f"log_{c}" for c in MODEL_FEATURES]
    rows = materialize(
        panel.filter(F.col("month") >= F.lit(since).cast("date"))
        .select(key, "month", F.col("total").alias("actual"), "sin_month", "cos_month",
                *(signed_log(c).alias(name) for c, name in zip(MODEL_FEATURES, inputs, strict=True)))
        .repartition(1).sortWithinPartitions(key, "month")
    )
    known = rows.filter("actual >= 0")
    # The fit starts near the amounts and finds its way only if they are of moderate size.
    unit = known.select(F.avg("actual")).first()[0]
    if not unit:
        return rows.select(key, "month", "actual", F.lit(SMALLEST).alias("predicted"))
    indexer = StringIndexer(inputCol=key, outputCol="_key", handleInvalid="keep", stringOrderType="alphabetAsc").fit(known)
    indexed = indexer.transform(rows)
    encoded = OneHotEncoder(inputCols=["_key"], outputCols=["_keys"], handleInvalid="keep").fit(indexed).transform(indexed)
    design = VectorAssembler(inputCols=["_keys", "sin_month", "cos_month", *inputs], outputCol="_design").transform(
        encoded.withColumn("_scaled", F.col("actual") / unit)
    )
    model = GeneralizedLinearRegression(
        family="tweedie", variancePower=TWEEDIE_POWER, linkPower=0.0, regParam=0.01, maxIter=50,
        featuresCol="_design", labelCol="_scaled", predictionCol="_mean",
    ).fit(design.filter("actual >= 0"))
    return model.transform(design).select(
        key, "month", "actual", F.greatest(F.round(F.col("_mean") * unit, 2), F.lit(SMALLEST)).alias("predicted")
    )


def mean_deviance(results: DataFrame) -> DataFrame:
    """One row: mean Tweedie deviance (power 1.5) of ``predicted`` and of the mean, over rows with actual >= 0."""
    known = results.filter("actual >= 0")
    mean = known.select(F.avg("actual")).scalar()

    def deviance(mu: Column) -> Column:
        return F.avg(4 * (F.col("actual") / F.sqrt(mu) + F.sqrt(mu) - 2 * F.sqrt("actual")))

    return known.withColumn("_mean", mean).agg(
        deviance(F.col("predicted")).alias("model"), deviance(F.col("_mean")).alias("baseline")
    )
