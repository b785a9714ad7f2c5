"""Merkle fixity audit of archive replicas.

Every record of an archive file is hashed together with its offset. Records of one
byte range make a leaf, and every further level hashes the ordered nodes of the
level below, up to one or a few top nodes a file. Two replicas agree if their top
nodes do. Where they differ, only the mismatching branches are followed down, which
leads to the damaged byte ranges and, in those alone, to the damaged records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.sources import materialize

RANGE_BYTES = 64 * 1024
FANOUT = 16
LEVELS = 4


def record_digests(records: DataFrame, archive: str, offset: str, content: str) -> DataFrame:
    """archive, offset and digest of every record; a null differs from every value."""
    marked = F.when(F.col(content).isNull(), F.lit("null:")).otherwise(F.concat(F.lit("is:"), F.col(content).cast("string")))
    return records.select(
        F.coalesce(F.col(archive).cast("string"), F.lit("")).alias("archive"),
        F.coalesce(F.col(offset).cast("long"), F.lit(-1)).alias("offset"),
        F.sha2(F.concat(F.coalesce(F.col(offset).cast("string"), F.lit("")), F.lit("|"), marked).cast("binary"), 256).alias("digest"),
    )


def combined(digest: str) -> Column:
    """Hash of a set of digests with repeats, whatever their order and number.

    Sums of digest parts can be added up in any grouping, so no group is ever
    gathered in one place.
    """
    parts = [F.sum(F.conv(F.substring(digest, 1 + 15 * k, 15), 16, 10).cast("decimal(20,0)")) for k in range(4)]
    return F.sha2(F.concat_ws("|", F.count(digest).cast("string"), *(p.cast("string") for p in parts)).cast("binary"), 256)


def build_tree(digests: DataFrame, range_bytes: int = RANGE_BYTES) -> list[DataFrame]:
    """Levels of archive, node and hash, from byte ranges at the bottom to the top nodes.

    A node above the bottom has at most ``FANOUT`` children, hashed in order.
    """
    node = F.floor(F.col("offset") / range_bytes).cast("long")
    levels = [materialize(digests.groupBy("archive", node.alias("node")).agg(combined("digest").alias("hash")))]
    for _ in range(LEVELS):
        children = F.sort_array(F.collect_list(F.struct("node", "hash")))
        joined = F.array_join(F.transform(children, lambda c: F.concat(c["node"].cast("string"), F.lit("="), c["hash"])), "|")
        parent = F.floor(F.col("node") / FANOUT).cast("long")
        levels.append(
            materialize(levels[-1].groupBy("archive", parent.alias("parent")).agg(F.sha2(joined.cast("binary"), 256).alias("hash")))
            .withColumnRenamed("parent", "node")
        )
    return levels


def differing_ranges(first: list[DataFrame], second: list[DataFrame]) -> DataFrame:
    """Byte ranges (archive, node) that differ, found by following mismatching branches down."""
    suspects = None
    for one, other in zip(reversed(first), reversed(second), strict=True):
        if suspects is not None:
            parents = suspects.withColumnRenamed("node", "parent")
            one, other = (
                level.withColumn("parent", F.floor(F.col("node") / FANOUT).cast("long"))
                .join(parents, ["archive", "parent"], "left_semi").drop("parent")
                for level in (one, other)
            )
        both = one.join(other.withColumnRenamed("hash", "other_hash"), ["archive", "node"], "full")
        suspects = materialize(both.filter(~F.col("hash").eqNullSafe(F.col("other_hash"))).select("archive", "node"))
    return suspects


def audit_replicas(first: DataFrame, second: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Records that differ between two replicas, given as ``record_digests`` of each.

    Returns archive, offset, how many records each replica has there, and damage:
    'missing' (only in the first), 'extra' (only in the second) or 'changed'.
    Repeated records count, in any order; equal replicas give no row.
    """
    first, second = materialize(first), materialize(second)
    ranges = differing_ranges(build_tree(first, range_bytes), build_tree(second, range_bytes))
    node = F.floor(F.col("offset") / range_bytes).cast("long")

    def at_offsets(digests: DataFrame, side: str) -> DataFrame:
        inside = digests.withColumn("node", node).join(ranges, ["archive", "node"], "left_semi")
        return inside.groupBy("archive", "offset").agg(F.count("*").alias(f"{side}_records"), combined("digest").alias(f"{side}_hash"))

    return (
        at_offsets(first, "first").join(at_offsets(second, "second"), ["archive", "offset"], "full")
        .filter(~F.col("first_hash").eqNullSafe(F.col("second_hash")))
        .select(
            "archive", "offset",
            F.coalesce("first_records", F.lit(0)).alias("first_records"),
            F.coalesce("second_records", F.lit(0)).alias("second_records"),
            F.when(F.col("second_hash").isNull(), "missing").when(F.col("first_hash").isNull(), "extra")
            .otherwise("changed").alias("damage"),
        )
    )
