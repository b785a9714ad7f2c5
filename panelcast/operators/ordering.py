"""A global, gap-free row position under a total order, computed without one task.

An unpartitioned ``row_number()`` would pull every row into a single task. Here
the rows are range-partitioned and sorted by the full sort key (so a hot
leading key is still split over many partitions), each row is tagged with its
partition and its index inside it, and the tagged rows are written so that
every later job sees the same numbering and reads only the columns it needs. The position is the number of rows in
earlier partitions plus the index; the per-partition counts are one row per
partition, a table whose size is bounded by the partition count, so it is
broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.sources.storage import materialize, scratch_path, write_table

_INDEX_BITS = 33


def _tagged(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """``df`` sorted and written, with partition and index of every row in ``_row_tag``."""
    ordered = df.orderBy(*order_by).withColumn("_row_tag", F.monotonically_increasing_id())
    return write_table(ordered, scratch_path(df.sparkSession, "ordered"))


def with_position(df: DataFrame, order_by: Sequence[Column], position: str = "position") -> DataFrame:
    """``df`` plus ``position``, 0-based, in the order of ``order_by``.

    The order should end in a unique key; rows that tie on every sort column get
    consecutive positions in an arbitrary order. The sorted rows are written once.
    """
    tagged = _tagged(df, order_by)
    part = F.shiftright(F.col("_row_tag"), _INDEX_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    index = F.col("_row_tag").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    numbered = tagged.withColumn("_part", part).join(F.broadcast(materialize(offsets)), "_part")
    return numbered.select(
        *[F.col(c) for c in df.columns], (F.col("_offset") + index).cast("long").alias(position)
    )


def with_sum_before(df: DataFrame, order_by: Sequence[Column], amount: str, before: str) -> DataFrame:
    """``df`` plus ``before``: the sum of ``amount`` over all earlier rows, 0 for the first. The result is checkpointed."""
    tagged = _tagged(df, order_by).withColumn("_part", F.shiftright(F.col("_row_tag"), _INDEX_BITS))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("_part").orderBy("_row_tag").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast(df.schema[amount].dataType)
    sums = tagged.groupBy("_part").agg(F.sum(amount).alias("_sum"))
    offsets = sums.select("_part", F.coalesce(F.sum("_sum").over(earlier), zero).alias("_offset"))
    summed = tagged.join(F.broadcast(offsets), "_part").withColumn(
        before, F.col("_offset") + F.coalesce(F.sum(amount).over(within), zero)
    )
    return materialize(summed.select(*df.columns, before))
