"""Approximate nearest neighbours with a forest of random-projection trees.

Each tree halves the space again and again by a hyperplane between two random
points. The hyperplanes are fitted on a bounded sample, but every vector is put
into a leaf of every tree. A query walks all trees through one priority queue,
which always opens the branch closest to the query whichever tree it is in, until
it has visited enough leaves and these hold enough vectors. The vectors in those leaves are then ranked exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.sources import materialize

HIT_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class Forest:
    """Hyperplanes of all trees: ``normals[tree, node]`` and ``offsets[tree, node]``, node 1 the root.

    Vectors get one more component that makes all of them equally long, so that
    the largest inner product is also the smallest angle.
    """

    normals: np.ndarray
    offsets: np.ndarray
    depth: int
    radius: float

    def lengthened(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(0.0, self.radius**2 - (vectors**2).sum(axis=1)))
        return np.concatenate([vectors, rest[:, None]], axis=1)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf number of each vector in each tree."""
        points = self.lengthened(vectors)
        node = np.ones((len(self.normals), len(points)), dtype=np.int64)
        for _ in range(self.depth):
            for tree, at in enumerate(node):
                side = np.einsum("ij,ij->i", points, self.normals[tree, at]) >= self.offsets[tree, at]
                node[tree] = 2 * at + side
        return node

    def search(self, query: np.ndarray, visits: int, sizes: np.ndarray, least: int) -> list[tuple[int, int]]:
        """The leaves nearest to the query, as (tree, leaf), over all trees together.

        At least ``visits`` leaves are opened, and more until those of one tree
        hold ``least`` vectors by ``sizes[tree, leaf]``. Leaves of one tree share
        no vectors, so that many different ones are found.
        """
        point = np.append(query, 0.0)
        margins = np.einsum("tnd,d->tn", self.normals, point) - self.offsets
        queue = [(0.0, tree, 1) for tree in range(len(margins))]
        found = []
        held = np.zeros(len(margins), dtype=np.int64)
        while queue and (len(found) < visits or held.max() < least):
            crossed, tree, node = heapq.heappop(queue)
            if node >= 1 << self.depth:
                found.append((tree, node))
                held[tree] += sizes[tree, node]
                continue
            margin = float(margins[tree, node])
            heapq.heappush(queue, (max(crossed, -margin), tree, 2 * node + 1))
            heapq.heappush(queue, (max(crossed, margin), tree, 2 * node))
        return found


def fit_forest(sample: np.ndarray, radius: float, trees: int, depth: int, seed: int = 0) -> Forest:
    """Grow trees on a sample, each node halving its points along the line between two random clusters."""
    draw = np.random.default_rng(seed)
    nodes = 1 << depth
    forest = Forest(np.zeros((trees, nodes, sample.shape[1] + 1)), np.zeros((trees, nodes)), depth, radius)
    points = forest.lengthened(sample)
    for tree in range(trees):
        members = {1: points}
        for node in range(1, nodes):
            own = members.pop(node)
            normal = split_direction(own, draw)
            along = own @ normal
            middle = np.median(along) if len(along) else 0.0
            forest.normals[tree, node], forest.offsets[tree, node] = normal, middle
            members[2 * node + 1], members[2 * node] = own[along >= middle], own[along < middle]
    return forest


def split_direction(points: np.ndarray, draw: np.random.Generator) -> np.ndarray:
    """Unit vector between two cluster centres that start at random points; any direction if all points are equal."""
    normal = np.zeros(points.shape[1])
    if len(points) > 1:
        left, right = points[draw.choice(len(points), 2, replace=False)]
        for _ in range(4):
            side = points @ (left - right) >= 0.5 * (left @ left - right @ right)
            if side.all() or not side.any():
                break
            left, right = points[side].mean(axis=0), points[~side].mean(axis=0)
        normal = left - right
    if not normal.any():
        normal = draw.standard_normal(points.shape[1])
    return normal / np.linalg.norm(normal)


def usable_vectors(vectors: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """vec_id and vector of the rows that take part: not null, not zero, all components finite."""
    infinite = F.lit(float("inf"))
    sound = F.forall(
        vector_col, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < infinite), F.lit(False))
    ) & F.exists(vector_col, lambda x: x != 0)
    return vectors.filter(F.col("vec_id").isNotNull() & F.coalesce(sound, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col(vector_col).alias("vector")
    )


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 20, trees: int = 4, share: float = 11 / 32,
    leaf_rows: int = 20_000, sample_rows: int = 20_000,
) -> DataFrame:
    """The ``k`` found neighbours of largest inner product for every query, never the query itself.

    Both tables hold vec_id and vector, as ``usable_vectors`` returns them. Every
    tree has at least 64 leaves, and more once leaves would exceed ``leaf_rows``.
    Each query searches the ``share`` of all trees' leaves that is nearest to it,
    so that a larger table loses no neighbours by having more leaves, and further
    ones while it has found too few candidates to fill the result. The trees are
    fitted on at most ``sample_rows`` vectors.

    Equal vectors are searched once, and of any number of equal candidates the
    ``k + 1`` smallest ids are kept, which are all that a result can hold.
    Returns query_id, rank, vec_id, score; ties go to the smaller id.
    """
    spark = vectors.sparkSession
    key = F.struct(F.xxhash64("vector"), F.xxhash64("vector", F.lit(1)))
    copies = Window.partitionBy("key").orderBy("vec_id")
    candidates = materialize(
        vectors.dropDuplicates(["vec_id"]).withColumn("key", key)
        .withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1).select("vec_id", "vector")
    )
    longest = F.max(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    size = candidates.agg(F.count("*").alias("rows"), F.sqrt(longest).alias("radius")).first()
    if not size["rows"]:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = candidates.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vector").collect()
    depth = max(6, int(np.ceil(np.log2(size["rows"] / leaf_rows))))
    visits = int(np.ceil(share * trees * 2**depth))
    forest = spark.sparkContext.broadcast(
        fit_forest(np.array([row["vector"] for row in sample], float), size["radius"], trees, depth)
    )

    def to_leaves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                for tree, leaf in enumerate(forest.value.leaves(np.stack(batch["vector"]).astype(float))):
                    yield batch.assign(tree=tree, leaf=leaf)

    def to_sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                for tree, leaves in enumerate(forest.value.leaves(np.stack(batch["vector"]).astype(float))):
                    leaf, rows = np.unique(leaves, return_counts=True)
                    yield pd.DataFrame({"tree": tree, "leaf": leaf, "rows": rows})

    sizes = np.zeros((trees, 2 << depth), dtype=np.int64)
    counted = candidates.select("vector").mapInPandas(to_sizes, "tree int, leaf long, rows long")
    for row in counted.groupBy("tree", "leaf").agg(F.sum("rows").alias("rows")).collect():
        sizes[row["tree"], row["leaf"]] = row["rows"]
    leaf_sizes = spark.sparkContext.broadcast(sizes)

    def to_visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [forest.value.search(np.asarray(v, float), visits, leaf_sizes.value, k + 1) for v in batch["vector"]]
            if found:
                spread = batch.loc[batch.index.repeat([len(f) for f in found])]
                tree, leaf = np.array([place for f in found for place in f]).T
                yield spread.assign(tree=tree, leaf=leaf)

    asked = materialize(queries.dropDuplicates(["vec_id"]).withColumn("key", key))
    distinct = asked.groupBy("key").agg(F.min("vec_id").alias("vec_id"), F.any_value("vector").alias("vector"))
    placed = "vec_id long, vector array<float>, tree int, leaf long"
    visited = distinct.select("vec_id", "vector").mapInPandas(to_visits, placed).groupBy("tree", "leaf")
    stored = candidates.mapInPandas(to_leaves, placed).groupBy("tree", "leaf")
    hits = visited.cogroup(stored).applyInPandas(lambda q, c: rank_leaf(q, c, k + 1), HIT_SCHEMA)
    first = Window.partitionBy("first_id").orderBy(F.desc("score"), "vec_id")
    best = (
        hits.groupBy(F.col("query_id").alias("first_id"), "vec_id").agg(F.max("score").alias("score"))
        .withColumn("place", F.row_number().over(first)).filter(F.col("place") <= k + 1)
    )
    members = asked.select(F.col("vec_id").alias("query_id"), "key").join(
        distinct.select("key", F.col("vec_id").alias("first_id")), "key"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        members.join(best, "first_id")
        .filter(F.col("query_id") != F.col("vec_id"))
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def rank_leaf(queries: pd.DataFrame, candidates: pd.DataFrame, keep: int, block: int = 512) -> pd.DataFrame:
    """The best ``keep`` candidates of one leaf for every query that visits it."""
    if not len(queries) or not len(candidates):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    candidates = candidates.sort_values("vec_id")
    ids, vectors = candidates["vec_id"].to_numpy(), np.stack(candidates["vector"]).astype(float)
    parts = []
    for start in range(0, len(queries), block):
        some = queries.iloc[start : start + block]
        asked = np.stack(some["vector"]).astype(float)
        products = asked @ vectors.T
        # Products of equal vectors may differ in their last bits, so all that come close to the last place go on.
        last = -np.partition(-products, min(keep, len(ids)) - 1, axis=1)[:, min(keep, len(ids)) - 1]
        query, column = np.nonzero(products >= (last - 1e-12 * np.abs(products).max(axis=1))[:, None])
        score = (asked[query] * vectors[column]).sum(axis=1)
        parts.append(pd.DataFrame({"query_id": some["vec_id"].to_numpy()[query], "vec_id": ids[column], "score": score}))
    return pd.concat(parts)
