"""Consolidated contracts, separate panels and the whole-design ridge, on rows made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from panelcast.operators import linear
from panelcast.plans import jobs
from panelcast.sources.facts import read_contracts, table_path


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_feature_panels_equal_one_panel_per_key(spark, request, folder):
    data = request.getfixturevalue(folder)
    panels = jobs.feature_panels(spark, data).cache()
    single = jobs.build_feature_panel(spark, data)
    own = panels.filter("key_name = 'issuer_category'").drop("key_name").toDF(*single.columns)
    assert own.count() == single.count() > 0
    order = ["issuer_category", "month"]
    one, other = (t.toPandas().sort_values(order, ignore_index=True) for t in (own, single))
    assert (one[order] == other[order]).all().all()
    np.testing.assert_allclose(one.iloc[:, 2:].astype(float), other.iloc[:, 2:].astype(float), rtol=1e-9, atol=1e-6)
    assert {r["key_name"] for r in panels.select("key_name").distinct().collect()} == {"issuer_category", "purpose", "crop"}


def test_consolidation_keeps_every_contract_once(spark, odd_dir, tmp_path):
    facts = read_contracts(spark, table_path(odd_dir, "credit_contracts"))
    rows = jobs.consolidate_contracts(spark, odd_dir, str(tmp_path)).toPandas()
    assert sorted(rows["contract_id"]) == sorted(r[0] for r in facts.select("contract_id").distinct().collect())
    kept, held = (spark.read.parquet(f"{tmp_path}/{name}").count() for name in ("contracts", "quarantine"))
    assert (kept, held) == (rows["reason"].isna().sum(), rows["reason"].notna().sum())
    usable = rows[rows["reason"].isna()]
    assert usable["month"].notna().all() and (usable["amount"] >= 0).all()
    assert not usable["issuer_category"].str.contains(r"\s|[A-Z]").any()


def test_reasons_and_spellings(spark, tmp_path):
    schema = "contract_id long, period string, issuer_category string, amount double, borrower_doc string"
    inputs = [
        (1, "2021-05-17", " Small   Producer\t", 0.0, " 12.3-4 "), (2, None, None, None, None), (3, "2021-05-01", " 　", 1.0, "--"),
        (4, "2021-05-01", "a", -1.0, None), (5, "2021-05-01", "a", float("inf"), None), (6, "2021-05-01", "a", float("nan"), None),
    ]
    rows = spark.createDataFrame(inputs, schema).selectExpr(
        "contract_id", "cast(period as date) period", "issuer_category", "amount", "timestamp'2021-06-01 00:00:00' loaded_at", "borrower_doc"
    )
    rows.write.parquet(f"{tmp_path}/in/credit_contracts.parquet")
    found = {r["contract_id"]: r for r in jobs.consolidate_contracts(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()}
    assert (found[1]["issuer_category"], found[1]["borrower"], found[1]["month"].day) == ("small_producer", "1234", 1)
    assert [found[k]["reason"] for k in range(1, 7)] == [None, "no_month", "no_category", "bad_amount", "bad_amount", "bad_amount"]


def test_wide_ridge_equals_a_numpy_fit(spark):
    draw = np.random.default_rng(2)
    x = draw.standard_normal((500, 12)) * np.arange(1, 13)
    x[:, 5] = 3.0
    y = x @ draw.standard_normal(12) + 100 + draw.standard_normal(500)
    rows = [(row.tolist(), float(v)) for row, v in zip(x, y, strict=True)] + [(x[0].tolist(), None), ([None] * 12, 1.0)]
    table = spark.createDataFrame(rows, "x array<double>, y double").repartition(4)
    names = [f"c{k}" for k in range(12)]
    found = {r["term"]: r for r in linear.fit_wide_ridge(table, "x", names, "y", alpha=2.0, block_rows=50).collect()}
    scaled = (x - x.mean(axis=0)) / np.where(x.std(axis=0) > 0, x.std(axis=0), 1.0)
    effects = np.linalg.solve(scaled.T @ scaled + 2.0 * np.eye(12), scaled.T @ (y - y.mean()))
    np.testing.assert_allclose([found[n]["effect"] for n in names], effects, rtol=1e-8, atol=1e-9)
    assert found["c5"]["effect"] == 0


def test_ten_features_are_named(spark, sf0001):
    rows = jobs.feature_importance(spark, sf0001).collect()
    assert len({r["term"] for r in rows}) == 10
    assert [abs(r["effect"]) for r in rows] == sorted((abs(r["effect"]) for r in rows), reverse=True)
