"""Exact groups of documents whose shingle sets are close in Jaccard distance.

Jaccard distance is a metric, so a pivot tells much about two documents that are
compared with it: their distance is at least the difference of their distances to
the pivot. The join uses that in levels, each within the regions of the last.

1. Single shingles are the first pivots. Two similar sets must share one of their
   few rarest shingles, so every document enters the regions of those alone.
   Unrelated documents are at distance 1 from each other, and no other pivot
   could tell them apart.
2. In each region the most typical document is the next pivot. Documents within
   the limit of it are linked through it and need no comparison among themselves.
3. The others lie in rings around the pivot, as wide as the limit. A link can only
   join neighbouring rings, so each document is repeated in one ring beyond its
   own, and rings are compared exactly, in blocks of bounded size.

No link is lost: every pair within the limit shares a region, a pivot, and one
ring or two neighbouring ones.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.batches import map_texts
from panelcast.llm.components import connected_components
from panelcast.llm.tables import rows_with_ids
from panelcast.sources import materialize

SHORT_SCHEMA = "doc_id long, n_shingles long, digest binary, n_low int, low array<long>"
WORD_MEMORY = 100_000
# A block of documents is compared at once; long documents fill it before it has all its rows.
BLOCK_ROWS = 1_000
BLOCK_SHINGLES = 500_000


class WordHashes(dict):
    """64-bit hashes of words, computed when first met."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > WORD_MEMORY:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_hashes(text: str | None, words: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``words`` words.

    A-Z is lower-cased and words are divided by ASCII white space. A text of
    fewer words is one shingle, and one without words has none.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(hashes.__getitem__, tokens), np.uint64, len(tokens))
    size = min(words, len(codes))
    mixed = np.full(len(codes) - size + 1, size, np.uint64)
    for k in range(size):  # order matters, so each place mixes what came before it
        mixed = (mixed ^ codes[k : len(codes) - size + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def needed(n: int, percent: int) -> int:
    """How many of its ``n`` shingles, in any fixed order, a document must show: a similar one has one of them."""
    return n - -(-percent * n // 100) + 1


def short_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Size, digest and lowest-hashed shingles of every document.

    Those below a fixed bound come first (``n_low`` of them); they are more than
    needed, so that common ones can be passed over. A document with too few goes
    on in hash order.
    """
    bound = np.uint64(min(1.0, 1.3 * (1 - percent / 100)) * (2**64 - 2**12))

    hashes = WordHashes()

    def shorten(batch: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            found = shingle_hashes(text, words, hashes)
            n, low = len(found), int(np.searchsorted(found, bound))
            take = max(low, needed(n, percent)) if n else 0
            rows.append((doc_id, n, xxhash.xxh3_128_digest(found.tobytes()), low, found[:take].view(np.int64)))
        return pd.DataFrame(rows, columns=["doc_id", "n_shingles", "digest", "n_low", "low"])

    return map_texts(docs.select("doc_id", "text"), shorten, SHORT_SCHEMA)


def region_members(sets: DataFrame, percent: int) -> DataFrame:
    """Regions of shared rare shingles: shingle, doc_id, n_shingles, and lone, the share that nobody else has.

    Shingles are ordered by how many documents have them, so a passage that many
    documents share makes no region unless it is most of their text.
    """
    rows = sets.select("doc_id", "n_low", F.posexplode("low").alias("at", "shingle")).select(
        "shingle", "doc_id", F.when(F.col("at") >= F.col("n_low"), F.col("at") + 1).otherwise(0).alias("late")
    )
    shared = rows.groupBy("shingle").agg(F.count("*").alias("holders")).filter("holders > 1")
    of_doc = Window.partitionBy("doc_id")
    in_order = of_doc.orderBy("late", "holders", "shingle")
    early = F.sum((F.col("late") == 0).cast("int")).over(of_doc)
    lone = F.col("n_low") - early
    show = F.col("n_shingles") - F.ceil(F.lit(percent) * F.col("n_shingles") / 100) + 1
    place = F.when(F.col("late") > 0, F.col("late")).otherwise(lone + F.row_number().over(in_order))
    return (
        rows.join(shared, "shingle")
        .join(sets.select("doc_id", "n_shingles", "n_low"), "doc_id")
        .select("shingle", "doc_id", place.alias("place"), show.alias("show"), (lone / F.col("n_shingles")).alias("lone"), "n_shingles")
        .filter("place <= show")
        .select("shingle", "doc_id", "n_shingles", "lone")
    )


def full_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """Whole shingle sets of the documents in ``wanted``."""

    hashes = WordHashes()

    def shingle(batch: pd.DataFrame) -> pd.DataFrame:
        sets = [shingle_hashes(text, words, hashes).view(np.int64) for text in batch["text"]]
        return pd.DataFrame({"doc_id": batch["doc_id"], "shingles": sets})

    chosen = rows_with_ids(docs.select("doc_id", "text"), wanted)
    return map_texts(chosen, shingle, "doc_id long, shingles array<long>")


def link_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """n_shingles and component_id of every document.

    Two documents are linked when the shingles they share are at least
    ``percent`` of those either has. component_id is the smallest doc_id
    reachable by links. Documents without words are linked with nothing. Equal
    sets are compared once, whatever their number.
    """
    short = materialize(short_sets(docs, words, percent))
    classes = materialize(short.filter("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("class_id")))
    copies = short.join(classes, "digest").filter("doc_id != class_id")
    distinct = rows_with_ids(short.filter("n_shingles > 0"), copies, present=False)
    regions = materialize(region_members(distinct, percent))
    cells = materialize(pivot_cells(regions, percent))
    wanted = cells.select(F.explode(F.array("pivot", "doc_id")).alias("doc_id")).distinct()
    sets = materialize(full_sets(docs, wanted, words))
    placed = materialize(place_around_pivots(cells, sets, percent))
    by_pivot = placed.filter("ring = 0").select(F.col("doc_id").alias("a"), F.col("pivot").alias("b"))
    links = by_pivot.union(compare_rings(placed, sets, percent))
    components = connected_components(links).select(F.col("node").alias("class_id"), "component")
    of_class = classes.join(components, "class_id", "left")
    return (
        short.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest"))
        .join(of_class, "digest", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "class_id", "doc_id").alias("component_id"))
    )


def pivot_cells(regions: DataFrame, percent: int) -> DataFrame:
    """The other documents of every pivot's regions, as pivot and doc_id.

    A pivot with one other document is left out if their sizes alone rule a link out.
    """
    typical = F.min(F.struct("lone", "doc_id", "n_shingles"))
    pivots = regions.groupBy("shingle").agg(typical.alias("top"), F.count("*").alias("members")).filter("members > 1")
    cells = (
        regions.join(pivots, "shingle")
        .select(F.col("top.doc_id").alias("pivot"), F.col("top.n_shingles").alias("pivot_size"), "doc_id", "n_shingles")
        .filter("pivot != doc_id").distinct()
    )
    smaller, larger = F.least("pivot_size", "n_shingles"), F.greatest("pivot_size", "n_shingles")
    alone = cells.groupBy("pivot").agg(F.count("*").alias("others")).filter("others = 1").select("pivot", F.lit(True).alias("alone"))
    return (
        cells.join(alone, "pivot", "left")
        .filter(F.col("alone").isNull() | (100 * smaller >= percent * larger))
        .select("pivot", "doc_id")
    )


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The document with the smallest doc_id of every linked group, with its columns as they are."""
    linked = link_documents(docs, words, percent)
    return rows_with_ids(docs, linked.filter("component_id != doc_id"), present=False)


def place_around_pivots(cells: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Ring of every document around its pivots: 0 within the limit, others by distance."""
    pivot_sets = sets.select(F.col("doc_id").alias("pivot"), F.col("shingles").alias("pivot_shingles"))
    both = F.size(F.array_intersect("shingles", "pivot_shingles"))
    either = F.size("shingles") + F.size("pivot_shingles") - both
    width = (1 - percent / 100) * (1 + 1e-9)
    ring = F.when(100 * both >= percent * either, 0).otherwise(
        F.greatest(F.lit(1), F.floor((1 - both / either) / width)).cast("int")
    )
    return cells.join(sets, "doc_id").join(pivot_sets, "pivot").select(
        "pivot", "doc_id", ring.alias("ring"), F.size("shingles").alias("n_shingles")
    ).distinct()


def compare_rings(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between documents of one ring or two neighbouring ones, as a spanning set.

    A document outside the limit is an asker in its own ring and answers there
    and in the next ring out; one within the limit only answers in ring 1. Askers
    and answerers are split into blocks by a hash, and each pair of blocks meets
    in one unit.
    """
    sizes = placed.groupBy("pivot", "ring").agg(F.count("*").alias("rows"), F.sum("n_shingles").alias("shingles"))
    outside = sizes.filter("ring > 0")
    inside = sizes.select(
        "pivot", (F.col("ring") + 1).alias("ring"), F.col("rows").alias("inner_rows"), F.col("shingles").alias("inner_shingles")
    )

    def block_count(rows: Column, shingles: Column) -> Column:
        return F.ceil(F.greatest(rows / BLOCK_ROWS, shingles / BLOCK_SHINGLES)).cast("int")

    blocks = outside.join(inside, ["pivot", "ring"], "left").select(
        "pivot", "ring",
        block_count(F.col("rows"), F.col("shingles")).alias("ask_blocks"),
        block_count(
            F.col("rows") + F.coalesce("inner_rows", F.lit(0)), F.col("shingles") + F.coalesce("inner_shingles", F.lit(0))
        ).alias("answer_blocks"),
    )
    mine = F.xxhash64("doc_id")

    def deal(rows: DataFrame, asks: bool) -> DataFrame:
        own, other = ("ask_blocks", "answer_blocks") if asks else ("answer_blocks", "ask_blocks")
        ask, answer = ("own", "other") if asks else ("other", "own")
        return (
            rows.join(blocks, ["pivot", "ring"])
            .withColumn("own", F.pmod(mine, F.col(own)).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
            .select("doc_id", "n_shingles", F.lit(asks).alias("asks"), F.xxhash64("pivot", "ring", ask, answer).alias("unit"))
        )

    answers = placed.select("pivot", "doc_id", "n_shingles", F.explode(F.array("ring", F.col("ring") + 1)).alias("ring"))
    dealt = materialize(deal(placed.filter("ring > 0"), True).union(deal(answers.filter("ring > 0"), False)))
    total = dealt.agg(F.count("*").alias("rows"), F.coalesce(F.sum("n_shingles"), F.lit(0)).alias("shingles")).first()
    groups = max(1, total["rows"] // (2 * BLOCK_ROWS), total["shingles"] // (2 * BLOCK_SHINGLES))
    return (
        dealt.drop("n_shingles").join(sets, "doc_id")
        .groupBy(F.pmod("unit", F.lit(groups)).alias("group"))
        .applyInPandas(lambda rows: link_units(rows, percent), "a long, b long")
    )


def link_units(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Compare askers with answerers in every unit of a group."""
    links: list[tuple[int, int]] = []
    for _, unit in rows.groupby("unit", sort=False):
        asking = unit["asks"].to_numpy()
        if asking.any() and not asking.all():
            links += link_blocks(unit[asking], unit[~asking], percent)
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def link_blocks(askers: pd.DataFrame, answerers: pd.DataFrame, percent: int) -> list[tuple[int, int]]:
    """For every asker the smallest linked answerer of each linked group, by exact intersection sizes."""
    ask_ids, answer_ids = askers["doc_id"].to_numpy(), answerers["doc_id"].to_numpy()
    ask_sizes, answer_sizes = (frame["shingles"].map(len).to_numpy() for frame in (askers, answerers))
    values = np.concatenate([*askers["shingles"], *answerers["shingles"]])
    owner = np.repeat(np.arange(len(ask_ids) + len(answer_ids)), np.concatenate([ask_sizes, answer_sizes]))
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    number = np.cumsum(np.concatenate([[False], values[1:] != values[:-1]]))
    both = np.zeros((len(ask_ids), len(answer_ids)), np.float32)
    for start in range(0, number[-1] + 1, 1024):  # shingles in slices, so that the tables stay small
        first, last = np.searchsorted(number, [start, start + 1024])
        table = np.zeros((len(ask_ids) + len(answer_ids), 1024), np.float32)
        table[owner[first:last], number[first:last] - start] = 1
        both += table[: len(ask_ids)] @ table[len(ask_ids) :].T
    linked = 100 * both >= percent * (ask_sizes[:, None] + answer_sizes[None, :] - both)
    linked &= ask_ids[:, None] != answer_ids[None, :]
    return spanning_links(ask_ids, answer_ids, linked)


def spanning_links(ask_ids: np.ndarray, answer_ids: np.ndarray, linked: np.ndarray) -> list[tuple[int, int]]:
    """As few of the links as keep the same documents connected."""
    leader: dict[int, int] = {}

    def find(node: int) -> int:
        while leader.setdefault(node, node) != node:
            leader[node] = leader[leader[node]]
            node = leader[node]
        return node

    kept = []
    for i, j in zip(*np.nonzero(linked), strict=True):
        a, b = int(ask_ids[i]), int(answer_ids[j])
        if (x := find(a)) != (y := find(b)):
            leader[x] = y
            kept.append((a, b))
    return kept
