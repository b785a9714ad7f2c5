"""Nearest neighbours against brute force, and damage that an audit must locate."""

from __future__ import annotations

import numpy as np
import pytest

from panelcast.llm import fixity, neighbours


def test_neighbours_are_found_and_scored(spark):
    draw = np.random.default_rng(0)
    vectors = draw.standard_normal((600, 12)).astype("float32")
    vectors[100:140] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [0.0] * 12), (902, [float("nan")] + [1.0] * 11), (903, [None] + [1.0] * 11)]
    table = neighbours.usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert table.count() == 600
    found = neighbours.nearest_vectors(table, table.filter("vec_id % 20 = 0"), k=10).toPandas()
    products = vectors.astype(float) @ vectors.astype(float).T
    hits = []
    for query, group in found.groupby("query_id"):
        group = group.sort_values("rank")
        assert list(group["rank"]) == list(range(1, 11))
        assert query not in set(group.vec_id)
        np.testing.assert_allclose(group.score, products[query, group.vec_id], rtol=1e-12)
        order = [i for i in np.lexsort((np.arange(600), -np.round(products[query], 9))) if i != query][:10]
        hits.append(len(set(order) & set(group.vec_id)) / 10)
    assert len(hits) == 30
    assert np.mean(hits) >= 0.9
    assert neighbours.nearest_vectors(table.limit(0), table).count() == 0


@pytest.mark.parametrize("leaf_rows", [10, 5])
def test_neighbours_are_found_in_deeper_trees(spark, leaf_rows):
    vectors = np.random.default_rng(1).standard_normal((1200, 48)).astype("float32")
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<float>")
    found = neighbours.nearest_vectors(table, table.filter("vec_id % 20 = 0"), leaf_rows=leaf_rows).toPandas()
    products = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(products, -np.inf)
    nearest = {query: set(np.argsort(-products[query])[:20]) for query in range(0, 1200, 20)}
    hits = [len(nearest[query] & set(group.vec_id)) / 20 for query, group in found.groupby("query_id")]
    assert len(hits) == 60
    assert np.mean(hits) >= 0.9


@pytest.mark.parametrize("rows", [15, 24])
def test_small_tables_give_full_results(spark, rows):
    vectors = np.random.default_rng(2).standard_normal((rows, 12))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<float>")
    found = neighbours.nearest_vectors(table, table).groupBy("query_id").count().collect()
    assert {r["query_id"]: r["count"] for r in found} == {i: min(20, rows - 1) for i in range(rows)}


def test_audit_locates_damage(spark):
    schema = "archive string, offset long, content string"
    rows = [(f"a{i % 3}", (i // 3) * 900, f"record {i}") for i in range(3000)] + [(None, None, None)]
    damaged = [r for r in rows if r != rows[7]]
    damaged[100] = (*damaged[100][:2], "flipped")
    damaged += [rows[500], ("a1", 5, "new")]

    def audit(other):
        sides = (spark.createDataFrame(side, schema).repartition(4) for side in (rows, other))
        found = fixity.audit_replicas(*(fixity.record_digests(s, "archive", "offset", "content") for s in sides))
        return {(r["archive"], r["offset"]): r["damage"] for r in found.collect()}

    assert audit(rows[::-1]) == {}
    assert audit(damaged) == {
        rows[7][:2]: "missing", damaged[100][:2]: "changed", rows[500][:2]: "changed", ("a1", 5): "extra"
    }
    assert len(audit([])) == 3001


def test_neighbours_do_not_depend_on_the_scale_of_the_values(spark):
    vectors = np.random.default_rng(4).standard_normal((400, 16))
    found = []
    for scale in (1.0, 2.0**-24):
        rows = [(i, (v * scale).tolist()) for i, v in enumerate(vectors.astype("float32").astype(float))]
        table = spark.createDataFrame(rows, "vec_id long, vector array<float>")
        result = neighbours.nearest_vectors(table, table.filter("vec_id % 20 = 0"), k=5)
        found.append({(r["query_id"], r["rank"], r["vec_id"]) for r in result.collect()})
    assert len(found[0]) == 100
    assert found[0] == found[1]
