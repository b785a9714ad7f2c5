"""A z-fast trie of conversation prefixes.

Conversations that begin with the same turns share the nodes of a trie. The trie is
compacted: only nodes where conversations end or part are stored, each with the edge
that leads to it. A node is filed under its handle, the prefix on that edge whose
depth is divisible by the highest power of two. A new conversation finds the place
where it leaves the trie by a binary search over such depths, with one look-up of a
prefix hash a step, however long the shared part is. Conversations are inserted in
batches: a batch splits the edges that it leaves and adds the parts that are new. At
last the edges are expanded to one row for every distinct prefix.

Every step is a join or an aggregation of prefix hashes, so neither the trie nor a
long conversation has to fit into one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.joining import broadcast_if_small
from panelcast.sources import materialize

WORD = r"[^\x20\x09-\x0D]+"
# Turns of a long conversation are hashed in runs of this many, so that no task reads all of them.
RUN_TURNS = 1_000
# Ids of conversations that end together are joined in ranges of this many, then hashed in order.
RANGE_IDS = 1_024
ROOT = "named_struct('x', 0L, 'y', 0L)"
NODE_SCHEMA = "prefix struct<x:long,y:long>, depth long, above long, parent struct<x:long,y:long>, conv_id long"


def fattest(low: Column, high: Column) -> Column:
    """The number in (low, high] that the highest power of two divides, for low < high."""
    below = F.pow(F.lit(2), F.length(F.bin(low.bitwiseXOR(high))) - 1).cast("long")
    return high - high % below


def prefix_paths(turns: DataFrame) -> DataFrame:
    """conv_id, depth, prefix, before, own and words of every prefix of every conversation.

    ``prefix`` is a 128-bit hash of the first ``depth`` turns and ``before`` that
    of one turn fewer; ``own`` counts the words of the last turn, ``words`` those
    of all. A start row (position 0) gives depth 0.
    """
    depth = F.col("position").cast("long")
    marks = (F.when(depth > 0, F.xxhash64(F.lit(seed), depth, "role", "text")).otherwise(0) for seed in (1, 2))
    rows = turns.select(
        "conv_id", depth.alias("depth"), F.floor((depth - 1) / RUN_TURNS).alias("run"),
        *(mark.alias(name) for mark, name in zip(marks, ("mark_x", "mark_y"), strict=True)),
        F.when(depth > 0, F.regexp_count("text", F.lit(WORD))).otherwise(0).cast("long").alias("own"),
    )

    def add_up(window: Window, x: str, y: str, words: str) -> list[Column]:
        return [F.bit_xor(x).over(window).alias("x"), F.bit_xor(y).over(window).alias("y"), F.sum(words).over(window).alias("words")]

    in_run = Window.partitionBy("conv_id", "run").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    parts = materialize(rows.select("*", *add_up(in_run, "mark_x", "mark_y", "own")))
    over_runs = Window.partitionBy("conv_id").orderBy("run").rowsBetween(Window.unboundedPreceding, 0)
    full_runs = parts.filter((F.col("depth") > 0) & (F.col("depth") % RUN_TURNS == 0))
    earlier = materialize(full_runs.select("conv_id", (F.col("run") + 1).alias("run"), *add_up(over_runs, "x", "y", "words")))
    earlier = earlier.select("conv_id", "run", *(F.col(c).alias(f"earlier_{c}") for c in ("x", "y", "words")))
    summed = parts.join(broadcast_if_small(earlier), ["conv_id", "run"], "left")
    x, y = (F.col(c).bitwiseXOR(F.coalesce(f"earlier_{c}", F.lit(0))) for c in ("x", "y"))
    return summed.select(
        "conv_id", "depth", F.struct(x.alias("x"), y.alias("y")).alias("prefix"),
        F.struct(x.bitwiseXOR(F.col("mark_x")).alias("x"), y.bitwiseXOR(F.col("mark_y")).alias("y")).alias("before"),
        "own", (F.col("words") + F.coalesce("earlier_words", F.lit(0))).alias("words"),
    )


def along(edges: DataFrame, paths: DataFrame, *columns: str) -> DataFrame:
    """Every depth of every edge, with the named columns of its conversation's path there."""
    depths = edges.filter("above < depth").select(
        F.col("prefix").alias("node"), "conv_id", F.explode(F.sequence(F.col("above") + 1, "depth")).alias("depth")
    )
    return depths.join(paths.select("conv_id", "depth", *columns), ["conv_id", "depth"])


def search(nodes: DataFrame, strings: DataFrame, paths: DataFrame) -> DataFrame:
    """Where each string leaves the trie: conv_id, depth, base, and the edge it follows beyond ``base``.

    The string agrees with the trie on its first ``base`` turns at least. ``edge``
    is null where no edge goes on from there.
    """
    keyed = materialize(
        nodes.select(F.col("prefix").alias("node"), F.col("depth").alias("reach"), "above", "conv_id",
                     F.explode(F.array(fattest(F.col("above"), F.col("depth")), F.col("above") + 1)).alias("depth"))
        .join(paths.select("conv_id", "depth", "prefix"), ["conv_id", "depth"]).drop("conv_id").distinct()
    )
    handles = broadcast_if_small(materialize(
        keyed.filter(F.col("depth") == fattest(F.col("above"), F.col("reach"))).select("prefix", "node", "reach", F.col("above").alias("node_above"))
    ))
    names = broadcast_if_small(materialize(keyed.filter("depth = above + 1").select("prefix", F.col("node").alias("child"))))
    own = paths.select("conv_id", F.col("depth").alias("at"), "prefix")
    places = strings.select(
        "conv_id", "depth", F.lit(0).cast("long").alias("low"), F.col("depth").alias("high"),
        F.expr(ROOT).alias("last"), F.lit(0).cast("long").alias("last_above"),
    )
    while True:
        is_open = F.col("low") < F.col("high")
        asked = places.withColumn("at", F.when(is_open, fattest(F.col("low"), F.col("high"))))
        found = asked.join(own, ["conv_id", "at"], "left").join(handles, "prefix", "left")
        places = materialize(found.select(
            "conv_id", "depth", F.coalesce("reach", "low").alias("low"),
            F.when(is_open & F.col("reach").isNull(), F.col("at") - 1).otherwise(F.col("high")).alias("high"),
            F.coalesce("node", "last").alias("last"), F.coalesce("node_above", "last_above").alias("last_above"),
        ))
        if places.filter(is_open).isEmpty():
            break
    # The last node found may be left on its own edge, beyond its handle; otherwise a child's edge may go on.
    checked = places.join(own.withColumnRenamed("at", "low"), ["conv_id", "low"], "left").withColumn(
        "whole", (F.col("low") == 0) | F.coalesce(F.col("prefix") == F.col("last"), F.lit(False))
    ).drop("prefix")
    onward = checked.withColumn("at", F.col("low") + 1).join(own, ["conv_id", "at"], "left").join(names, "prefix", "left")
    return materialize(onward.select(
        "conv_id", "depth", F.when(F.col("whole"), F.col("low")).otherwise(F.col("last_above")).alias("base"),
        F.when(F.col("whole"), F.col("child")).otherwise(F.col("last")).alias("edge"),
    ))


def insert(nodes: DataFrame, strings: DataFrame, paths: DataFrame) -> DataFrame:
    """The nodes of the trie with a batch of different strings (conv_id, depth) added."""
    places = search(nodes, strings, paths)
    touched = materialize(nodes.join(places.select(F.col("edge").alias("prefix")).distinct(), "prefix", "left_semi"))
    on_edges = materialize(along(touched, paths, "prefix").select("prefix", F.col("node").alias("edge")))
    rest = materialize(
        places.select("conv_id", "base", F.col("depth").alias("length")).join(paths, "conv_id").filter("depth > base")
        .join(broadcast_if_small(on_edges), "prefix", "left")
        .select("conv_id", "depth", "length", "prefix", "before", "edge")
    )
    # A string parts from an edge, or ends on it, at the last prefix that it shares with it.
    shared = rest.filter("edge is not null").groupBy("conv_id").agg(F.max(F.struct("depth", "prefix", "edge")).alias("cut"))
    cuts = shared.select("cut.*", "conv_id").groupBy("prefix", "edge", "depth").agg(F.min("conv_id").alias("conv_id"))
    whole = touched.select(F.col("prefix").alias("edge"), "above", "parent", F.col("depth").alias("reach"))
    ends = touched.select("prefix", F.col("prefix").alias("edge"), "depth", "conv_id")
    pieces = cuts.join(whole.select("edge", "reach"), "edge").filter("depth < reach").drop("reach").unionByName(ends)
    on_edge = Window.partitionBy("edge").orderBy("depth")
    split = pieces.join(whole, "edge").select(
        "prefix", "depth", F.coalesce(F.lag("depth").over(on_edge), "above").alias("above"),
        F.coalesce(F.lag("prefix").over(on_edge), "parent").alias("parent"), "conv_id",
    )
    fresh = rest.filter("edge is null")
    links = fresh.groupBy("prefix").agg(
        F.any_value("before").alias("before"), F.min("conv_id").alias("speaker"), F.max((F.col("depth") == F.col("length")).cast("int")).alias("ends")
    )
    children = links.groupBy(F.col("before").alias("prefix")).agg(F.count("*").alias("children"))
    joints = materialize(
        links.join(children, "prefix", "left").filter("ends = 1 or children > 1").select("prefix", "speaker")
    )
    path = Window.partitionBy("conv_id").orderBy("depth")
    joint_above = F.last(F.when(F.col("speaker").isNotNull(), F.struct("prefix", "depth")), ignorenulls=True)
    left_at = F.first(F.struct(F.col("before").alias("prefix"), (F.col("depth") - 1).alias("depth")))
    added = (
        fresh.join(joints, "prefix", "left")
        .withColumn("up", F.coalesce(
            joint_above.over(path.rowsBetween(Window.unboundedPreceding, -1)), left_at.over(path.rowsBetween(Window.unboundedPreceding, 0))
        ))
        .filter("speaker = conv_id")
        .select("prefix", "depth", F.col("up.depth").alias("above"), F.col("up.prefix").alias("parent"), "conv_id")
    )
    untouched = nodes.join(touched.select("prefix"), "prefix", "left_anti")
    return materialize(untouched.unionByName(split).unionByName(added))


def subtree_sums(nodes: DataFrame, sums: list[str], smallest: str) -> DataFrame:
    """``nodes`` with each named column added up, and ``smallest`` minimised, over the node's subtree.

    Each round doubles the distance that values have travelled towards the root.
    """
    state = nodes.withColumn("up", F.col("parent"))
    while True:
        arrived = state.filter("up is not null").groupBy(F.col("up").alias("prefix")).agg(
            *(F.sum(c).alias(f"more_{c}") for c in sums), F.min(smallest).alias("lower")
        )
        ahead = materialize(state.filter("up is not null").select(F.col("prefix").alias("up"), F.col("up").alias("next")))
        state = materialize(
            state.join(arrived, "prefix", "left").join(broadcast_if_small(ahead), "up", "left")
            .select(
                *(c for c in nodes.columns if c not in (*sums, smallest)), F.col("next").alias("up"),
                *((F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in sums), F.least(smallest, "lower").alias(smallest),
            )
        )
        if state.filter("up is not null").isEmpty():
            return state.drop("up")


def hash_ids(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ascending conv_ids of every prefix.

    Such a hash has to be computed in order, so one task reads the joined ids of a
    prefix; it holds a batch of them at a time.
    """
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    ranges = ends.groupBy("prefix", F.floor(F.col("conv_id") / RANGE_IDS).alias("range")).agg(ids.alias("ids"))
    ordered = ranges.select("prefix.x", "prefix.y", "range", "ids").repartition("x", "y").sortWithinPartitions("x", "y", "range")

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for x, y, text in zip(batch["x"], batch["y"], batch["ids"], strict=True):
                if (x, y) == current:
                    state.update(b",")
                else:
                    if current:
                        done.append((*current, state.hexdigest()))
                    current, state = (x, y), hashlib.sha256()
                state.update(text.encode())
            yield pd.DataFrame(done, columns=["x", "y", "ends_sha256"])
        if current:
            yield pd.DataFrame([(*current, state.hexdigest())], columns=["x", "y", "ends_sha256"])

    hashed = ordered.mapInPandas(digest, "x long, y long, ends_sha256 string")
    return hashed.select(F.struct("x", "y").alias("prefix"), "ends_sha256")


def conversation_prefixes(turns: DataFrame, batches: int = 2) -> DataFrame:
    """One row for every distinct sequence of first turns, the empty one included.

    ``turns`` holds conv_id, position (from 1, without gaps), role and text; null
    roles and texts count as empty ones. A row with position 0 lets a conversation
    without turns take part. Rows that repeat a conversation's position are not
    allowed; other columns are ignored, and no rows give no rows.

    Returns conv_id (the smallest of those that begin so), depth, parent_conv_id,
    n_convs, n_children, n_leaves (childless prefixes at or below it), saved_tokens
    (words that need not be processed again if each prefix at or below it is
    processed once) and ends_sha256 (hash of the ids of conversations that end there).
    """
    filled = turns.select("conv_id", "position", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    paths = materialize(prefix_paths(filled))
    ends = materialize(
        paths.groupBy("conv_id").agg(F.max(F.struct("depth", "prefix", "words")).alias("end")).select("conv_id", "end.*")
    )
    strings = materialize(ends.groupBy("prefix").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("depth").alias("depth"), F.max("words").alias("words")
    ))
    nodes = turns.sparkSession.createDataFrame([], NODE_SCHEMA)
    for batch in range(batches):
        mine = strings.filter((F.col("depth") > 0) & (F.pmod(F.xxhash64("conv_id"), F.lit(batches)) == batch))
        nodes = insert(nodes, mine.select("conv_id", "depth"), paths)

    root = strings.limit(1).select(
        F.expr(ROOT).alias("prefix"), F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("above"),
        F.lit(None).cast("struct<x:long,y:long>").alias("parent"), F.lit(None).cast("long").alias("conv_id"),
    )
    edges = materialize(along(nodes, paths, "own", "words"))
    edge_words = edges.groupBy(F.col("node").alias("prefix")).agg(F.sum("own").alias("edge_words"), F.max("words").alias("words_to"))
    children = nodes.groupBy(F.col("parent").alias("prefix")).agg(F.count("*").alias("n_children"))
    ending = strings.select("prefix", "n_convs", (F.col("n_convs") * F.col("words")).alias("all_words"), F.col("conv_id").alias("first_conv"))
    joined = nodes.union(root).select("prefix", "depth", "above", "parent")
    for side in (edge_words, children, ending):
        joined = joined.join(side, "prefix", "left")
    own = joined.fillna(0, ["edge_words", "words_to", "n_children", "n_convs", "all_words"]).withColumns(
        {"n_leaves": (F.col("n_children") == 0).cast("long"), "tree_words": F.col("edge_words")}
    )
    stats = subtree_sums(materialize(own), ["n_convs", "all_words", "n_leaves", "tree_words"], "first_conv")
    above = stats.select(F.col("prefix").alias("parent"), F.col("first_conv").alias("parent_conv"))
    stats = stats.join(broadcast_if_small(materialize(above)), "parent", "left").join(hash_ids(ends), "prefix", "left")

    rows = stats.withColumnRenamed("prefix", "node").withColumnRenamed("depth", "reach").join(
        edges.select("node", "depth", (F.col("words") - F.col("own")).alias("words_before")), "node", "left"
    ).fillna(0, ["depth", "words_before"])
    at_node, at_top = F.col("depth") == F.col("reach"), F.col("depth") == F.col("above") + 1
    below = F.col("tree_words") - F.col("edge_words") + F.col("words_to") - F.col("words_before")
    return rows.select(
        F.col("first_conv").alias("conv_id"), "depth",
        F.when(F.col("depth") == 0, None).when(at_top, F.col("parent_conv")).otherwise(F.col("first_conv")).alias("parent_conv_id"),
        "n_convs", F.when(at_node, F.col("n_children")).otherwise(1).alias("n_children"), "n_leaves",
        (F.col("all_words") - F.col("n_convs") * F.col("words_before") - below).alias("saved_tokens"),
        F.when(at_node & F.col("ends_sha256").isNotNull(), F.col("ends_sha256")).otherwise(F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )
