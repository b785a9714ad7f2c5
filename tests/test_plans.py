"""Physical plans: no Python on the panel path, pruned scans, windows only over the panel."""

from __future__ import annotations

from panelcast.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_panel_has_no_python_and_prunes_columns(spark, sf0001):
    assert "Python" not in _plan(jobs.rolling_mean(spark, sf0001))
    plan = _plan(jobs.aggregate_panel(spark, sf0001))  # the panel's totals are checkpointed, so its scan shows here
    assert "Python" not in plan
    assert "ReadSchema: struct<period:date,issuer_category:string,amount:double>" in plan


def test_filters_reach_the_scan(spark, sf0001):
    plan = _plan(jobs.aggregate_panel(spark, sf0001))
    assert "PushedFilters: [IsNotNull(period), IsNotNull(issuer_category)]" in plan


def test_windows_run_on_the_panel_not_the_facts(spark, sf0001):
    plan = _plan(jobs.lag_features(spark, sf0001))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows, plan
    # Every window is partitioned by the series key, so no window pulls all rows into one task.
    assert all("windowspecdefinition(issuer_category#" in line for line in windows)


def test_contracts_are_not_shuffled_to_meet_their_features(spark, sf0001):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # leaves the choice to the measured size
    try:
        plan = _plan(jobs.attach_features(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
