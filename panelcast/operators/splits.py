"""Dataset splits by time and by ordered position.

The out-of-time cut is a scalar subquery (latest month minus ``months``), so
the split is one pass with no driver round trip. The ordered holdout and the
expanding folds cut on a global position (see ``ordering.with_position``) and
compare it with scalars derived from the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.columns import months_before
from panelcast.operators.ordering import with_position
from panelcast.sources.storage import materialize


def out_of_time_split(
    df: DataFrame, month: str = "period", months: int = 3, split: str = "split"
) -> DataFrame:
    """Label rows 'oot' from the cut on and 'development' before it.

    The cut is the latest non-null month minus ``months`` calendar months and is
    inclusive, so ``months=3`` selects four monthly periods. Rows with a NULL
    month get a NULL label. Adds ``cut_month``.
    """
    cut = months_before(df.select(F.max(month)).scalar(), months)
    labelled = df.withColumn("cut_month", cut)
    label = F.when(F.col(month) >= F.col("cut_month"), F.lit("oot")).when(
        F.col(month) < F.col("cut_month"), F.lit("development")
    )
    return labelled.withColumn(split, label)


def split_summary(labelled: DataFrame, month: str = "period", split: str = "split") -> DataFrame:
    """One row per split: rows, first and last month, and the cut month."""
    return (
        labelled.where(F.col(split).isNotNull())
        .groupBy(split)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min(month).alias("first_month"),
            F.max(month).alias("last_month"),
            F.first("cut_month").alias("cut_month"),
        )
    )


def holdout_order(category: str = "issuer_category", month: str = "period") -> list[Column]:
    """The holdout's order: category (nulls last), month, contract number, load time."""
    return [
        F.col(category).asc_nulls_last(),
        F.col(month).asc_nulls_last(),
        F.col("contract_id").asc_nulls_last(),
        F.col("loaded_at").asc_nulls_last(),
    ]


def ordered_holdout(
    df: DataFrame,
    order_by: Sequence[Column],
    test_size: float = 0.2,
    *,
    position: str = "position",
    role: str = "role",
) -> DataFrame:
    """Number the rows in ``order_by`` order; the last ``ceil(test_size·n)`` are 'test'.

    There is no shuffling of rows: the split follows the order given, which is
    category first in the forecasting job, so the test part holds whole
    categories rather than the latest months.
    """
    numbered = with_position(df, order_by, position)
    n = materialize(numbered.select(F.count(F.lit(1)))).scalar()  # counted once for all later jobs
    n_test = F.ceil(n.cast("double") * F.lit(float(test_size)))
    is_test = F.col(position) >= (n - n_test)
    return numbered.withColumn(role, F.when(is_test, F.lit("test")).otherwise(F.lit("train")))


def expanding_fold_bounds(train: DataFrame, k: int = 3, gap: int = 0, position: str = "position") -> DataFrame:
    """Boundaries of ``k`` expanding-window folds over positions 0..m-1 of ``train``.

    With ``t = m // (k+1)`` and ``a = m − (k−i)·t``, fold ``i`` validates on
    ``[a, a+t)`` and trains on ``[0, a − gap)``. One row per fold with
    ``train_end``, ``valid_start`` and ``valid_end`` (exclusive ends).
    """
    spark = train.sparkSession
    m = train.select(F.count(F.lit(1))).scalar()
    t = F.floor(m / F.lit(k + 1)).cast("long")
    folds = spark.range(k).select(F.col("id").cast("int").alias("fold"))
    start = m - (F.lit(k) - F.col("fold")) * t
    return folds.select(
        "fold",
        (start - F.lit(gap)).alias("train_end"),
        start.alias("valid_start"),
        (start + t).alias("valid_end"),
    )


def assign_folds(train: DataFrame, bounds: DataFrame, position: str = "position") -> DataFrame:
    """One row per (row, fold) where the row trains or validates: adds ``fold`` and ``fold_role``.

    ``bounds`` has ``k`` rows, so it is broadcast; every training row appears at
    most ``k`` times.
    """
    b = F.broadcast(bounds)
    pos = F.col(position)
    joined = train.join(b, pos < F.col("valid_end"))
    role = F.when(pos < F.col("train_end"), F.lit("train")).when(
        (pos >= F.col("valid_start")) & (pos < F.col("valid_end")), F.lit("validate")
    )
    return joined.withColumn("fold_role", role).where(F.col("fold_role").isNotNull()).drop(
        "train_end", "valid_start", "valid_end"
    )


def fold_summary(assigned: DataFrame, position: str = "position") -> DataFrame:
    """One row per fold and role: rows, first and last position."""
    return assigned.groupBy("fold", F.col("fold_role").alias("role")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(position).alias("first_position"),
        F.max(position).alias("last_position"),
    )


def split_target_means(holdout: DataFrame, target: str = "amount", role: str = "role") -> DataFrame:
    """Mean target of the development rows and of their 'train' and 'test' parts."""
    rolled = holdout.rollup(role).agg(F.count(target).alias("rows"), F.avg(target).alias("mean_amount"))
    return rolled.select(
        F.coalesce(F.col(role), F.lit("development")).alias("split"), "rows", "mean_amount"
    )
