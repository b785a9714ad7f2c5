"""Forecasts, features as known at the time, and drift, on small tables made up for the tests."""

from __future__ import annotations

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from panelcast.operators import drift, forecast, vintages
from panelcast.operators.features import FEATURE_COLUMNS, temporal_features
from panelcast.plans import jobs

FACTS = "contract_id long, loaded_at timestamp, issuer_category string, period date, amount double"


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_forecast_is_better_than_the_mean(spark, request, folder):
    data = request.getfixturevalue(folder)
    results = jobs.forecast_next_month(spark, data).cache()
    panel = jobs.build_feature_panel(spark, data)
    months = panel.filter("month >= '2021-01-01'").select("issuer_category", "month")
    assert results.join(months, ["issuer_category", "month"], "left_anti").filter("actual is not null").count() == 0
    assert results.filter("actual is null").count() == panel.select("issuer_category").distinct().count()
    assert results.count() == months.count() + results.filter("actual is null").count()
    assert results.filter("predicted is null or isnan(predicted) or predicted <= 0 or predicted > 1e300").count() == 0
    scores = forecast.mean_deviance(results).first()
    assert scores["model"] < scores["baseline"]


def test_forecast_repeats_itself(spark, sf0001):
    first, second = (jobs.forecast_next_month(spark, sf0001).toPandas() for _ in range(2))
    order = ["issuer_category", "month"]
    pd.testing.assert_frame_equal(*(f.sort_values(order, ignore_index=True) for f in (first, second)))


def test_forecast_without_positive_totals(spark):
    sparse = spark.createDataFrame([("a", date(2021, 1, 1), 0.0), ("b", date(2021, 3, 1), -5.0)], "k string, month date, total double")
    rows = forecast.forecast_totals(forecast.features_with_next_month(sparse, "k"), "k", "2021-01-01").collect()
    assert len(rows) == 8 and {r["predicted"] for r in rows} == {0.01}


def made_up_versions() -> list[tuple]:
    draw = np.random.default_rng(5)
    rows = []
    for contract in range(150):
        for _ in range(draw.integers(1, 4)):
            loaded = datetime(2021, int(draw.integers(1, 13)), int(draw.integers(1, 28)), 12)
            period = date(2021, int(draw.integers(1, 13)), 15) if draw.random() > 0.05 else None
            amount = [0.0, None, -7.5, 123.45, 0.1][draw.integers(0, 5)]
            rows.append((contract, loaded, "ab"[draw.integers(0, 2)] if draw.random() > 0.05 else None, period, amount))
    rows.append((900, datetime(2021, 5, 1), "a", date(2021, 4, 1), 1000.0))  # loaded just as May begins
    unique = {(r[0], r[1]): r for r in rows}
    return [*unique.values(), *list(unique.values())[:20]]


def test_features_as_known_equal_a_rebuild_per_month(spark):
    rows = made_up_versions()
    facts = spark.createDataFrame(rows, FACTS)
    found = vintages.features_as_known(facts, "issuer_category").toPandas().set_index(["issuer_category", "month"])
    frame = pd.DataFrame(rows, columns=["id", "loaded", "key", "period", "amount"]).drop_duplicates(["id", "loaded"])
    frame["month"] = [p and p.replace(day=1) for p in frame["period"]]
    kept = frame.dropna(subset=["key", "month"])
    months = [date(2021, m, 1) for m in range(kept["month"].min().month, kept["month"].max().month + 1)]

    def totals(before: datetime) -> dict:
        latest = frame[frame["loaded"] < before].sort_values("loaded").groupby("id").tail(1)
        return latest.dropna(subset=["key", "month"]).fillna({"amount": 0.0}).groupby(["key", "month"])["amount"].sum().to_dict()

    final = totals(datetime(2100, 1, 1))
    assert len(found) == len(months) * 2
    panels = [
        (key, m, as_of, float(totals(datetime(as_of.year, as_of.month, 1)).get((key, m), 0.0)))
        for as_of in months for key in "ab" for m in months
    ]
    panel = spark.createDataFrame(panels, "issuer_category string, month date, as_of date, total double")
    expected = temporal_features(panel, ["issuer_category", "as_of"]).filter("month = as_of").toPandas()
    for row in expected.to_dict("records"):
        got = found.loc[(row["issuer_category"], row["month"])]
        assert got["total"] == pytest.approx(final.get((row["issuer_category"], row["month"]), 0.0))
        np.testing.assert_allclose(
            got[FEATURE_COLUMNS].astype(float), [np.nan if row[c] is None else row[c] for c in FEATURE_COLUMNS], rtol=1e-9, atol=1e-9
        )


def test_drift_equals_brute_force(spark):
    draw = np.random.default_rng(1)
    schema = "same double, apart double, mixed double, kind string, none string"
    sides = []
    for shift, rows in ((0, 60), (1, 90)):
        mixed = [None if draw.random() < 0.1 else float(draw.integers(0, 9) + shift) for _ in range(rows)]
        sides.append([(float(k % 3), k + 1000.0 * shift, mixed[k], "xyz"[draw.integers(shift, 3)], None) for k in range(rows)])
    frames = [spark.createDataFrame(side, schema) for side in sides]
    numeric, named = ["same", "apart", "mixed"], ["kind", "none"]
    found = {r["column_name"]: r for r in drift.column_drift(*frames, numeric, named).collect()}
    swapped = {r["column_name"]: r["distance"] for r in drift.column_drift(*frames[::-1], numeric, named).collect()}
    assert {c: r["distance"] for c, r in found.items()} == swapped
    assert (found["same"]["distance"], found["apart"]["distance"], found["none"]["distance"]) == (0.0, 1.0, None)
    first, second = ([r[2] for r in side if r[2] is not None] for side in sides)
    gap = max(abs(np.mean([v <= x for v in first]) - np.mean([v <= x for v in second])) for x in first + second)
    assert found["mixed"]["distance"] == pytest.approx(gap)
    assert found["mixed"]["first_nulls"] == pytest.approx(1 - len(first) / 60)
    shares = [{v: np.mean([r[3] == v for r in side]) for v in "xyz"} for side in sides]
    assert found["kind"]["distance"] == pytest.approx(sum(abs(shares[0][v] - shares[1][v]) for v in "xyz") / 2)
