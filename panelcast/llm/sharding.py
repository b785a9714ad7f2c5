"""Even shards of indivisible groups by Karmarkar-Karp differencing.

Copies of one text must land in one shard, so the units to balance are groups
of equal texts. Differencing keeps partial partitions, each a tuple of shard
totals, and again and again combines the two with the largest spread in opposite
order, so that the heavy end of one meets the light end of the other.

The search runs over a bounded number of units however many groups there are:
a group of at least ``1 / bundles`` of all bytes is a unit of its own, and the
others are hashed into ``bundles`` bundles. Only unit totals reach the driver.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.sources import materialize


def difference_partition(sizes: list[int], shards: int) -> list[int]:
    """Shard of each unit, by Karmarkar-Karp differencing over ``shards`` ways.

    A partial partition holds one (total, node) per shard, in descending order.
    A node is a unit number or a pair of nodes that share a shard, so combining
    costs ``shards`` steps and the members are read off once at the end.
    """
    if not sizes:
        return []
    empty = (0, None)
    heap = [(-size, unit, ((size, unit), *[empty] * (shards - 1))) for unit, size in enumerate(sizes)]
    heapq.heapify(heap)
    number = len(sizes)
    while len(heap) > 1:
        _, _, first = heapq.heappop(heap)
        _, _, second = heapq.heappop(heap)
        merged = [
            (a + b, y if x is None else x if y is None else (x, y))
            for (a, x), (b, y) in zip(first, reversed(second), strict=True)
        ]
        merged.sort(key=lambda part: -part[0])
        heapq.heappush(heap, (merged[-1][0] - merged[0][0], number, tuple(merged)))
        number += 1
    shard_of = [0] * len(sizes)
    for shard, (_, node) in enumerate(heap[0][2]):
        stack = [node]
        while stack:
            top = stack.pop()
            if isinstance(top, tuple):
                stack.extend(top)
            elif top is not None:
                shard_of[top] = shard
    return shard_of


def shard_documents(docs: DataFrame, shards: int = 16, bundles: int = 16_384, slot_rows: int = 50_000) -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes.

    Size is the UTF-8 length of the text plus 1. Equal texts share a shard; a
    null text counts as an empty one. A group larger than a fair share makes its
    shard as large as itself, and the others stay even. Slots number the rows of
    a shard from 0 without gaps, in an order that depends on the ids alone;
    repeated ids get slots of their own.

    Returns doc_id, size, text_crc32, law, shard, slot, grown_shard (null: adding
    a shard redistributes groups under this law).
    """
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = materialize(
        docs.select(
            "doc_id",
            (F.length(raw) + 1).cast("long").alias("size"),
            F.crc32(raw).alias("text_crc32"),
            F.unhex(F.md5(raw)).alias("group"),
        )
    )
    totals = rows.agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).first()
    heavy = (totals["bytes"] or 0) / bundles
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"))
    bundle = F.pmod(F.xxhash64("group"), F.lit(bundles)).cast("int")
    unit = F.when(F.col("size") >= heavy, F.col("group"))
    units = (
        groups.groupBy(unit.alias("group"), F.when(unit.isNull(), bundle).alias("bundle"))
        .agg(F.sum("size").alias("size"))
        .orderBy("bundle", "group")
        .collect()  # at most 2 * bundles rows
    )
    placed = difference_partition([u["size"] for u in units], shards)
    spark = docs.sparkSession
    heavy_units = [(bytes(u["group"]), s) for u, s in zip(units, placed, strict=True) if u["group"] is not None]
    light_units = [(u["bundle"], s) for u, s in zip(units, placed, strict=True) if u["group"] is None]
    by_group = spark.createDataFrame(heavy_units, "group binary, group_shard int")
    by_bundle = spark.createDataFrame(light_units, "bundle int, bundle_shard int")
    blocks = 64 + (totals["rows"] or 0) // (shards * slot_rows)
    assigned = (
        rows.withColumn("bundle", bundle)
        .join(F.broadcast(by_group), "group", "left")
        .join(F.broadcast(by_bundle), "bundle", "left")
        .select(
            "doc_id", "size", "text_crc32",
            F.coalesce("group_shard", "bundle_shard").alias("shard"),
            F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"),
        )
    )
    counts = assigned.groupBy("shard", "block").count()
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32", "size")
    return (
        assigned.withColumn("place", F.row_number().over(within) - 1)
        .join(starts, ["shard", "block"])
        .select(
            "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
            (F.col("start") + F.col("place")).cast("long").alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
        )
    )
