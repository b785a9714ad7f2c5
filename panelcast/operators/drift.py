"""How differently columns are distributed in two sets of rows.

All columns go through one pass: their values are counted per side before anything is
shuffled, and the ordered ones share one running sum over range-partitioned values,
so that no column is sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.operators.ordering import with_sum_before
from panelcast.sources.storage import materialize

DECIMALS = 6
EXACT = "decimal(38,0)"


def value_counts(rows: DataFrame, side: Column, columns: Sequence[str], cast: str) -> DataFrame:
    """column_name, value, and how often each value occurs on the first and on the second side."""

    def shown(name: str) -> Column:
        value = F.col(name).cast(cast)
        return F.round(value, DECIMALS) if cast == "double" else value

    cells = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), shown(c).alias("value")) for c in columns)))
    return rows.select(side.alias("_first"), cells.alias("cell")).groupBy("cell.column_name", "cell.value").agg(
        F.count_if("_first").alias("first_rows"), F.count_if(~F.col("_first")).alias("second_rows")
    )


def column_drift(first: DataFrame, second: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """column_name, first_nulls, second_nulls and distance of every column.

    The distance of a numeric column is the largest gap between the two shares of
    values up to a point, that of a categorical one half the summed difference of
    the shares of its values. It is 0 for equal distributions, 1 for separate
    ones, and NULL if a side has no value. Nulls are given as shares of the rows.
    """
    columns = [*numeric, *categorical]
    both = materialize(
        first.select(F.lit(True).alias("_first"), *columns).unionByName(second.select(F.lit(False).alias("_first"), *columns))
    )
    side = F.col("_first")
    ordered, named = (
        materialize(value_counts(both, side, some, cast)) for some, cast in ((numeric, "double"), (categorical, "string"))
    )
    known = F.col("value").isNotNull().cast("long")
    totals = ordered.select("column_name", "first_rows", "second_rows", known.alias("known")).union(
        named.select("column_name", "first_rows", "second_rows", known.alias("known"))
    ).groupBy("column_name").agg(
        *(F.sum(f"{s}_rows").alias(f"{s}_all") for s in ("first", "second")),
        *(F.sum(F.col(f"{s}_rows") * F.col("known")).alias(f"{s}_known") for s in ("first", "second")),
    )
    totals = F.broadcast(materialize(totals))  # one row per column
    # The difference of the shares over a common denominator. It sums to 0 over a column, so one running sum serves all.
    gap = F.col("first_rows").cast(EXACT) * F.col("second_known") - F.col("second_rows").cast(EXACT) * F.col("first_known")
    weighed = [
        counts.filter("value is not null").join(totals, "column_name").select("column_name", "value", gap.cast(EXACT).alias("gap"))
        for counts in (ordered, named)
    ]
    summed = with_sum_before(weighed[0], [F.col("column_name"), F.col("value")], "gap", "before")
    distances = summed.groupBy("column_name").agg(F.max(F.abs(F.col("before") + F.col("gap"))).cast("double").alias("gap")).union(
        weighed[1].groupBy("column_name").agg((F.sum(F.abs("gap")).cast("double") / 2).alias("gap"))
    )
    scale = F.col("first_known").cast("double") * F.col("second_known")
    return totals.join(distances, "column_name", "left").select(
        "column_name", *(F.try_divide(F.col(f"{s}_all") - F.col(f"{s}_known"), f"{s}_all").alias(f"{s}_nulls") for s in ("first", "second")),
        F.when(scale > 0, F.col("gap") / scale).alias("distance"),
    )
