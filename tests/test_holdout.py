"""The joint audit of a model equals its separate reports, on results made up for the tests."""

from __future__ import annotations

import random
from datetime import date

import numpy as np
import pytest

from panelcast.operators import audit, holdout, linear, tuning
from panelcast.plans import jobs

RESULTS = "month date, actual double, predicted double"


@pytest.fixture(scope="module")
def results(spark):
    rng = random.Random(3)
    amounts = [0.0, -50.0, *(10 ** rng.uniform(2, 7) for _ in range(200))]
    rows = [(date(2024, 1 + i % 4, 1), y, y * rng.uniform(0.5, 1.6) - 20) for i, y in enumerate(amounts)]
    return spark.createDataFrame([*rows, (None, 500.0, 700.0), (date(2024, 1, 1), None, 5.0)], RESULTS)


@pytest.fixture(scope="module")
def report(spark, results):
    effects = spark.createDataFrame([("a", 1.0), ("b", -3.0), ("c", 0.5)], "term string, effect double")
    return holdout.holdout_audit(results, effects, top=2).toPandas()


def test_every_part_equals_its_own_report(results, report):
    known = results.where("actual is not null")
    whole = report[report["part"] == "all"].iloc[0]
    for name, value in audit.holdout_metrics(known).first().asDict().items():
        if name != "direction":
            assert whole[name] == pytest.approx(value)
    assert whole["r2"] == pytest.approx(tuning.r2_alarm(known).first()["r2"])
    bands = report[report["part"] == "band"].set_index("item")
    expected = audit.error_by_band(known).toPandas().set_index("band")
    np.testing.assert_allclose(bands.loc[expected.index, ["mape", "mae", "rows"]].astype(float), expected[["mape", "mae", "rows"]])
    assert len(bands) == len(expected)
    months = {r["month"] and str(r["month"]): r["abs_error"] for r in audit.monthly_closing(known).collect()}
    found = report[report["part"] == "month"]
    assert {item or None: gap for item, gap in zip(found["item"], found["gap"])} == pytest.approx(months)
    sizes = audit.value_segments(known).groupBy("segment").count().collect()
    segments = report[report["part"] == "segment"].set_index("item")["rows"]
    assert segments.to_dict() == {r["segment"]: r["count"] for r in sizes}
    positive = known.where("actual > 0 and predicted > 0").count()
    assert report.loc[report["part"] == "agreement", "rows"].sum() == positive
    assert report.loc[report["part"] == "importance", "item"].tolist() == ["b", "a"]


def test_leakage_alarm(spark, results, report):
    effects = spark.createDataFrame([], "term string, effect double")
    perfect = results.selectExpr("month", "actual", "actual as predicted")
    assert not report.loc[report["part"] == "all", "alarm"].item()
    assert holdout.holdout_audit(perfect, effects).where("part = 'all'").first()["alarm"]
    assert holdout.holdout_audit(results.limit(0), effects).where("alarm").count() == 0


def test_wide_model_predicts_a_linear_target(spark):
    rng = np.random.default_rng(1)
    rows = [([float(a), float(b)], float(3 * a - 2 * b + 7)) for a, b in rng.normal(size=(300, 2))]
    df = spark.createDataFrame(rows, "x array<double>, y double")
    model = linear.fit_wide_ridge(df, "x", ["a", "b"], "y", alpha=1e-9)
    scored = linear.predict_wide(df, df, "x", ["a", "b"], "y", model).toPandas()
    np.testing.assert_allclose(scored["predicted"], scored["y"], atol=1e-6)


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_audit_covers_all_test_rows(spark, request, folder):
    data = request.getfixturevalue(folder)
    report = jobs.holdout_audit(spark, data).toPandas()
    rows = jobs.holdout_results(spark, data).count()
    assert report.loc[report["part"] == "all", "rows"].item() == rows
    assert report.loc[report["part"] == "month", "rows"].sum() == rows
    assert report["part"].eq("importance").sum() == 10
