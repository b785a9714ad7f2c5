"""Near-duplicate groups with odd sketches of MinHash samples.

A text's MinHash samples are folded into a short bitmap: each sample flips one bit.
Two bitmaps then differ where the samples do, and the number of bits set in their XOR
estimates a high similarity more precisely than as many bytes of samples could.

1. Bands of samples put similar texts into common buckets. In a bucket the bitmaps
   decide which texts may be similar, and only as many of these links are kept as hold
   the texts together. They make clusters.
2. A link between two texts lies within a cluster, so there the whole shingle sets are
   compared: first with one text of the cluster, then, for texts that are not close to
   it, in blocks of bounded size.

Every link of the result is confirmed on whole sets. A similar pair is missed only if no
band and no chain of estimates joins it: with the usual settings less than once in a
million pairs at the limit.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.batches import map_groups, map_texts
from panelcast.llm.components import connected_components
from panelcast.llm.jaccard import WordHashes, full_sets, link_blocks, shingle_hashes
from panelcast.llm.tables import rows_with_ids
from panelcast.operators.joining import broadcast_if_small
from panelcast.sources import materialize

BANDS, BAND_SAMPLES = 32, 4
SAMPLES = BANDS * BAND_SAMPLES
SKETCH_BITS = 512
# Buckets of more texts than this are taken as one cluster without looking at their bitmaps.
BUCKET_ROWS = 20_000
# A block of texts is compared at once; long texts fill it before it has all its rows.
BLOCK_ROWS, BLOCK_SHINGLES = 1_000, 500_000
SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, bands array<long>, sketch binary"
MULTIPLIERS = np.random.default_rng(0).integers(0, 2**64, SAMPLES, np.uint64) | np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)


def min_samples(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """MinHash samples, one row for each set; set ``k`` begins at ``starts[k]`` in ``values``."""
    return np.stack([np.minimum.reduceat(values * m, starts) for m in MULTIPLIERS], axis=1)


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Bitmaps in which every sample of a row has flipped one bit."""
    place = ((samples ^ MULTIPLIERS) * MIX) >> np.uint64(64 - int(math.log2(SKETCH_BITS)))
    flat = np.arange(len(samples))[:, None] * SKETCH_BITS + place.astype(np.int64)
    flips = np.bincount(flat.ravel(), minlength=len(samples) * SKETCH_BITS).reshape(len(samples), SKETCH_BITS)
    return np.packbits((flips & 1).astype(np.uint8), axis=1)


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of a row; different bands never share keys."""
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(samples), BANDS))
    for k in range(BAND_SAMPLES):
        keys = (keys ^ samples[:, k::BAND_SAMPLES]) * MIX
        keys ^= keys >> np.uint64(32)
    return keys


def differing_bits(percent: int) -> int:
    """Most bits by which the bitmaps of two texts at the limit differ, but for one pair in a million."""
    change = 1 - percent / 100
    differing = SAMPLES * change + 5 * math.sqrt(SAMPLES * change * (1 - change))
    expected = SKETCH_BITS / 2 * (1 - math.exp(-4 * differing / SKETCH_BITS))
    return math.ceil(expected + 2 * math.sqrt(expected))


def sketch_documents(docs: DataFrame, words: int) -> DataFrame:
    """Size, digest, band keys and odd sketch of the shingle set of every document."""
    hashes = WordHashes()

    def sketch(batch: pd.DataFrame) -> pd.DataFrame:
        sets = [shingle_hashes(text, words, hashes) for text in batch["text"]]
        sizes = np.array([len(s) for s in sets])
        bands, sketches = [None] * len(sets), [None] * len(sets)
        filled = np.flatnonzero(sizes)
        if len(filled):
            starts = (np.cumsum(sizes) - sizes)[filled]
            samples = min_samples(np.concatenate(sets), starts)
            for at, keys, bits in zip(filled, band_keys(samples).view(np.int64), odd_sketches(samples), strict=True):
                bands[at], sketches[at] = keys, bits.tobytes()
        digests = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
        return pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": sizes, "digest": digests, "bands": bands, "sketch": sketches})

    return map_texts(docs.select("doc_id", "text"), sketch, SKETCH_SCHEMA)


def bitmaps(sketches: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), np.uint64).reshape(len(sketches), -1)


def link_bucket(ids: np.ndarray, maps: np.ndarray, most: int) -> list[tuple[int, int]]:
    """As few links as join all texts of a bucket that are connected by bitmaps differing in ``most`` bits or fewer."""
    links, left = [], np.arange(len(ids))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            close = np.bitwise_count(maps[left] ^ maps[at]).sum(axis=1) <= most
            links += [(int(ids[k]), int(ids[at])) for k in left[close]]
            reached += left[close].tolist()
            left = left[~close]
    return links


def candidate_links(sketches: DataFrame, most: int) -> DataFrame:
    """Links a, b that join all texts which share a band and have bitmaps differing in ``most`` bits or fewer.

    Buckets with the same texts are looked at once.
    """
    placed = sketches.select("doc_id", F.explode("bands").alias("bucket"))
    members = placed.groupBy("bucket").agg(
        F.count("*").alias("rows"), F.min("doc_id").alias("first"), F.bit_xor(F.xxhash64("doc_id")).alias("mix")
    )
    buckets = materialize(
        members.filter("rows > 1").groupBy("rows", "first", "mix").agg(F.min("bucket").alias("bucket")).select("bucket", "first", "rows")
    )
    filled = materialize(placed.join(broadcast_if_small(buckets), "bucket"))
    large = filled.filter((F.col("rows") > BUCKET_ROWS) & (F.col("doc_id") != F.col("first"))).select(
        F.col("doc_id").alias("a"), F.col("first").alias("b")
    )
    small = filled.filter(F.col("rows") <= BUCKET_ROWS).select("bucket", "doc_id").join(sketches.select("doc_id", "sketch"), "doc_id")

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        ids, maps = rows["doc_id"].to_numpy(), bitmaps(rows["sketch"])
        edges = [0, *(np.flatnonzero(np.diff(rows["bucket"].to_numpy())) + 1).tolist(), len(rows)]
        links = [pair for k, end in zip(edges, edges[1:], strict=False) for pair in link_bucket(ids[k:end], maps[k:end], most)]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return map_groups(small, "bucket", link, "a long, b long").union(large)


def confirmed_links(clusters: DataFrame, sketches: DataFrame, sets: DataFrame, percent: int, most: int) -> DataFrame:
    """Links between texts of a cluster (doc_id, cluster) that hold on whole shingle sets.

    ``cluster`` is the id of one of its texts, with which all others are compared first.
    """
    centre = sets.select(F.col("doc_id").alias("cluster"), F.col("shingles").alias("central"))
    both = F.size(F.array_intersect("shingles", "central"))
    either = F.size("shingles") + F.size("central") - both
    compared = materialize(
        clusters.join(sets, "doc_id").join(centre, "cluster")
        .select("cluster", "doc_id", F.size("shingles").alias("size"), (100 * both >= percent * either).alias("central"))
    )
    direct = compared.filter("central and doc_id != cluster").select(F.col("doc_id").alias("a"), F.col("cluster").alias("b"))

    def blocks(rows: Column, shingles: Column) -> Column:
        return F.ceil(F.greatest(rows / BLOCK_ROWS, shingles / BLOCK_SHINGLES)).cast("int")

    lone = (~F.col("central")).cast("long")
    open_clusters = materialize(
        compared.groupBy("cluster").agg(
            F.sum(lone).alias("askers"), blocks(F.sum(lone), F.sum(lone * F.col("size"))).alias("ask_blocks"),
            blocks(F.count("*"), F.sum("size")).alias("answer_blocks"), F.count("*").alias("rows"),
        ).filter("askers > 0 and rows > 2").select("cluster", "ask_blocks", "answer_blocks")
    )
    waiting = compared.join(broadcast_if_small(open_clusters), "cluster")

    def deal(rows: DataFrame, asks: bool) -> DataFrame:
        own, other = ("ask_blocks", "answer_blocks") if asks else ("answer_blocks", "ask_blocks")
        mine = F.pmod(F.xxhash64("doc_id"), F.col(own)).cast("int")
        spread = rows.select("cluster", "doc_id", mine.alias("mine"), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias("theirs"))
        ask, answer = ("mine", "theirs") if asks else ("theirs", "mine")
        return spread.select(F.xxhash64("cluster", ask, answer).alias("unit"), "doc_id", F.lit(asks).alias("asks"))

    dealt = deal(waiting.filter("not central"), True).union(deal(waiting, False))
    units = dealt.join(sketches.select("doc_id", "sketch"), "doc_id").join(sets, "doc_id")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        links: list[tuple[int, int]] = []
        for _, unit in rows.groupby("unit", sort=False):
            asks = unit["asks"].to_numpy()
            askers, answerers = unit[asks], unit[~asks]
            if len(askers) and len(answerers):
                ask_maps, answer_maps = bitmaps(askers["sketch"]), bitmaps(answerers["sketch"])
                close = np.stack([np.bitwise_count(answer_maps ^ one).sum(axis=1) <= most for one in ask_maps])
                close &= askers["doc_id"].to_numpy()[:, None] != answerers["doc_id"].to_numpy()[None, :]
                if close.any():
                    links += link_blocks(askers[close.any(axis=1)], answerers[close.any(axis=0)], percent)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return direct.union(map_groups(units, "unit", compare, "a long, b long"))


def sketch_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """n_shingles, component_id and kept of every document, by runs of ``words`` words.

    Two documents are linked when the shingles they share are at least ``percent``
    of those either has. component_id is the smallest doc_id reachable by links,
    and ``kept`` is true for that document alone. A text of fewer words is one
    shingle; null texts and those without words are linked with nothing and kept.
    Equal sets are compared once, whatever their number. Rows that repeat a
    doc_id are returned as often as they occur and must have equal texts.
    """
    sketches = materialize(sketch_documents(docs, words))
    filled = sketches.filter("n_shingles > 0")
    classes = materialize(filled.groupBy("digest").agg(F.min("doc_id").alias("class_id")))
    distinct = materialize(
        rows_with_ids(filled, classes.select(F.col("class_id").alias("doc_id"))).dropDuplicates(["doc_id"]).drop("digest")
    )
    most = differing_bits(percent)
    clusters = materialize(
        connected_components(candidate_links(distinct, most)).select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))
    )
    sets = materialize(full_sets(docs, clusters, words).dropDuplicates(["doc_id"]))
    links = confirmed_links(clusters, distinct, sets, percent, most)
    components = connected_components(links).select(F.col("node").alias("class_id"), "component")
    of_class = classes.join(components, "class_id", "left")
    component = F.coalesce("component", "class_id", "doc_id")
    return (
        sketches.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest"))
        .join(of_class, "digest", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
    )
