"""Exact and approximate quantiles, and the weighted median, without one task per group.

Equal values are first reduced to one row with their count or summed weight,
combined before the shuffle, so a value that a third of all rows share (often
zero) is one row from then on. The reduced rows are range-partitioned on group
and value and get the count or weight of all rows before them, which tells the
ranks that each value covers. The approximate form is Spark's
``percentile_approx`` sketch, one partial aggregate per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.operators.joining import broadcast_if_small
from panelcast.operators.ordering import with_sum_before
from panelcast.sources.storage import materialize


def _prob_name(q: float) -> str:
    return f"p{round(q * 100):d}"


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    group: str | None = None,
    *,
    rows: str = "rows",
) -> DataFrame:
    """Linearly interpolated quantiles at position ``q·(n−1)`` of the ascending values.

    NULL values are skipped. With ``group`` there is one row per group value
    (NULL forming one group) that has a value; columns are the group, ``rows``
    and one ``pNN`` column per probability.
    """
    gcols = [group] if group else []
    order = ([F.col(group).asc_nulls_last()] if group else []) + [F.col(value).asc()]
    values = df.where(F.col(value).isNotNull()).groupBy(*gcols, value).agg(F.count(F.lit(1)).alias("_n"))
    ranked = with_sum_before(values, order, "_n", "_before")
    if group:
        sizes = materialize(ranked.groupBy(F.col(group).alias("_group")).agg(F.min("_before").alias("_start"), F.sum("_n").alias(rows)))
        ranked = ranked.join(broadcast_if_small(sizes), F.col(group).eqNullSafe(F.col("_group")))
    else:
        ranked = ranked.select("*", F.lit(0).alias("_start"), ranked.select(F.sum("_n")).scalar().alias(rows))
    first = F.col("_before") - F.col("_start")

    def value_at(rank: Column) -> Column:
        return F.max(F.when((rank >= first) & (rank < first + F.col("_n")), F.col(value)))

    picks, results = [], []
    for q in probs:
        name = _prob_name(q)
        at = (F.col(rows) - 1).cast("double") * F.lit(float(q))
        low = F.floor(at).cast("long")
        picks += [value_at(low).alias(f"_low_{name}"), value_at(F.least(low + 1, F.col(rows) - 1)).alias(f"_high_{name}")]
        below, above = F.col(f"_low_{name}"), F.col(f"_high_{name}")
        results.append(F.when(at == low, below).otherwise(below + (above - below) * (at - low)).alias(name))
    return ranked.groupBy(*gcols, rows).agg(*picks).select(*gcols, rows, *results)


def approx_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    group: str | None = None,
    *,
    accuracy: int = 10_000,
    rows: str = "rows",
) -> DataFrame:
    """Quantiles from Spark's sketch: each is a value of the group within ``1/accuracy`` of its rank."""
    vals = df.where(F.col(value).isNotNull())
    gcols = [group] if group else []
    grouped = vals.groupBy(*gcols) if gcols else vals.groupBy()
    agg = grouped.agg(
        F.count(F.lit(1)).alias(rows),
        F.percentile_approx(value, [float(q) for q in probs], accuracy).alias("_q"),
    )
    return agg.select(
        *gcols, rows, *[F.col("_q")[i].alias(_prob_name(q)) for i, q in enumerate(probs)]
    )


def weighted_lower_median(df: DataFrame, value: str, weight: str) -> DataFrame:
    """One row, ``median``: the smallest value whose cumulative weight reaches half the total.

    Rows with a NULL value or a non-positive weight are ignored; NULL when no
    weight is left.
    """
    kept = df.where(F.col(value).isNotNull() & (F.col(weight) > 0))
    weights = kept.groupBy(value).agg(F.sum(weight).alias("_weight"))
    summed = with_sum_before(weights, [F.col(value).asc()], "_weight", "_before")
    reached = F.col("_before") + F.col("_weight")
    total = summed.select(F.max(reached)).scalar()
    return summed.where(reached >= total / F.lit(2.0)).agg(F.min(value).alias("median"))
