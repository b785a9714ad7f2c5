"""Panel jobs read the contracts once: what they return no longer depends on the files."""

from __future__ import annotations

from datetime import date

import pytest

from panelcast.operators import panel, quality
from panelcast.plans import jobs


@pytest.mark.parametrize("name", ["month_calendar", "panel_grid", "densify_panel", "lag_features", "rolling_mean"])
def test_panel_plans_hold_no_scan_of_the_facts(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "credit_contracts" not in plan


def test_duplicates_are_counted_in_one_scan(spark, sf0001):
    plan = jobs.duplicate_contract_rows(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parquet") == 1


def test_duplicate_counts(spark):
    rows = [(1, 2.0), (1, 2.0), (1, 3.0), (2, None), (2, None), (3, float("nan"))]
    found = quality.duplicate_contract_rows(spark.createDataFrame(rows, "contract_id long, amount double")).first()
    assert (found["rows"], found["contracts"], found["extra_rows"], found["exact_repeats"]) == (6, 3, 3, 2)


def test_keys_without_a_period_get_a_series_of_zeros(spark):
    rows = [("a", date(2021, 1, 5), 2.0), ("a", date(2021, 3, 1), None), ("b", None, 7.0), (None, date(2022, 1, 1), 1.0)]
    facts = spark.createDataFrame(rows, "issuer_category string, period date, amount double")
    for every, keys in ((True, "ab"), (False, "a")):
        found = panel.dense_panel(facts, keys_from_all_rows=every).collect()
        totals = {(r["issuer_category"], r["month"].month): r["total"] for r in found}
        assert totals == {(k, m): 2.0 if (k, m) == ("a", 1) else 0.0 for k in keys for m in (1, 2, 3)}
