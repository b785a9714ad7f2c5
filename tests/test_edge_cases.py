"""Cases worked by hand that real feeds hold only now and then."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from panelcast.operators.ordering import with_sum_before
from panelcast.operators.profile import pair_correlations
from panelcast.operators.quantiles import exact_quantiles, weighted_lower_median
from panelcast.plans import jobs
from panelcast.plans.refresh import FeatureStore
from panelcast.sources.facts import CONTRACT_SCHEMA, read_contracts


def contracts(spark, rows, parts=1):
    """A table folder whose made-up contracts have the given contract_id, period, class, amount and load time."""
    names = ["contract_id", "period", "issuer_category", "amount", "loaded_at"]
    full = [tuple(dict(zip(names, row, strict=True)).get(f.name) for f in CONTRACT_SCHEMA.fields) for row in rows]
    folder = tempfile.mkdtemp(prefix="panelcast-case-")
    spark.createDataFrame(full, CONTRACT_SCHEMA).repartition(parts).write.parquet(f"{folder}/credit_contracts.parquet")
    return folder


LOADED = dt.datetime(2021, 3, 1, 8, 0, 0, 123456)
ROWS = [
    (1, dt.date(2021, 1, 1), "small", 100.0, LOADED),
    (2, dt.date(2021, 2, 1), "small", 10.0, LOADED + dt.timedelta(microseconds=1)),
    (3, None, "large", 5.0, LOADED),
]


@pytest.mark.parametrize("job", [jobs.lag_features, jobs.rolling_mean, jobs.rolling_frequency, jobs.rolling_active_count])
def test_class_without_a_period_has_its_series(spark, job):
    found = job(spark, contracts(spark, ROWS)).select("issuer_category", "month").collect()
    assert sorted({row["issuer_category"] for row in found}) == ["large", "small"]
    assert len(found) == 4


def test_refresh_counts_microsecond_loads_once(spark):
    facts = read_contracts(spark, f"{contracts(spark, ROWS)}/credit_contracts.parquet")
    store = FeatureStore(spark, tempfile.mkdtemp(prefix="panelcast-store-"))
    for _ in range(2):
        store.refresh(facts, LOADED)
        store.refresh(facts, LOADED + dt.timedelta(microseconds=1))
    totals = {row["month"].month: row["total"] for row in store.features().collect()}
    assert totals == {1: 100.0, 2: 10.0}


def test_correlation_is_null_where_the_pair_is_constant(spark):
    rows = [(0.1, 1.0, 1.0), (0.1, 2.0, 2.0), (0.1, 4.0, 3.0), (7.0, None, 4.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double").repartition(3)
    found = {(r["col_a"], r["col_b"]): r["corr"] for r in pair_correlations(df, [("a", "b"), ("a", "c"), ("b", "c")]).collect()}
    assert found["a", "b"] is None
    assert found["a", "c"] == pytest.approx(0.7745966692)
    assert found["b", "c"] == pytest.approx(0.9819805061)


def test_streams_read_a_table_of_part_files(spark):
    folder = contracts(spark, ROWS, parts=3)
    assert len([f for f in os.listdir(f"{folder}/credit_contracts.parquet") if f.startswith("part-")]) > 1
    totals = {r["month"].month: r["total"] for r in jobs.stream_panel_totals(spark, folder).collect()}
    assert totals == {1: 100.0, 2: 10.0}
    assert sorted(r["contract_id"] for r in jobs.stream_latest_versions(spark, folder).collect()) == [1, 2, 3]


def test_tables_built_from_two_folders_both_stay(spark):
    first = jobs.build_feature_panel(spark, contracts(spark, ROWS))
    second = jobs.build_feature_panel(spark, contracts(spark, ROWS[:1]))
    assert (first.count(), second.count()) == (2, 1)


def test_quantiles_with_many_equal_values(spark):
    values = [0.0] * 400 + [-0.0] * 5 + [float(v) for v in range(1, 596)]
    df = spark.createDataFrame([(v, 1.0) for v in values], "v double, w double").repartition(4)
    found = exact_quantiles(df, "v", [0.0, 0.4, 0.5, 0.9, 1.0]).first()
    assert found.asDict() == pytest.approx({"rows": 1000, "p0": 0.0, "p40": 0.0, "p50": 95.5, "p90": 495.1, "p100": 595.0})
    assert weighted_lower_median(df, "v", "w").first().median == 95.0
    assert exact_quantiles(df.limit(0), "v", [0.5]).count() == 0
    assert weighted_lower_median(df.limit(0), "v", "w").first().median is None


def test_sum_before_runs_over_all_partitions(spark):
    df = spark.range(1, 101).repartition(5)
    found = with_sum_before(df, [df["id"].asc()], "id", "before").collect()
    assert {r["id"]: r["before"] for r in found} == {n: n * (n - 1) // 2 for n in range(1, 101)}
