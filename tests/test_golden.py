"""Small hand-worked cases for the panel, window, split, profile, preprocessing and audit operators."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from panelcast.operators import audit, features, panel, preprocess, profile, splits
from panelcast.operators.quantiles import exact_quantiles, weighted_lower_median


def d(y, m, day=1):
    return dt.date(y, m, day)


@pytest.fixture(scope="module")
def small_facts(spark):
    # Made-up contract rows for the test: category A in five months of 2021, B once, one row without a category.
    rows = [
        (1, "A", d(2021, 1), 60.0),
        (2, "A", d(2021, 1, 15), 40.0),
        (3, "A", d(2021, 3), 200.0),
        (4, "A", d(2021, 4), 300.0),
        (5, "A", d(2021, 6), 600.0),
        (6, "B", d(2021, 3), 50.0),
        (7, None, d(2021, 2), 999.0),
    ]
    return spark.createDataFrame(rows, "contract_id long, issuer_category string, period date, amount double")


def test_dense_panel_fills_gaps(small_facts):
    dense = panel.dense_panel(small_facts, "issuer_category").orderBy("issuer_category", "month").collect()
    assert len(dense) == 12
    b = [r.total for r in dense if r.issuer_category == "B"]
    assert b == [0.0, 0.0, 50.0, 0.0, 0.0, 0.0]
    a = [r.total for r in dense if r.issuer_category == "A"]
    assert a == [100.0, 0.0, 200.0, 300.0, 0.0, 600.0]


def test_rolling_features_shift_1_length_3(small_facts):
    dense = panel.dense_panel(small_facts, "issuer_category")
    feats = features.temporal_features(dense, "issuer_category", shifts=[1], windows=[3])
    a = feats.where("issuer_category = 'A'").orderBy("month").collect()
    assert [r.lag_1 for r in a] == [None, 100.0, 0.0, 200.0, 300.0, 0.0]
    assert [r.mean_1_3 for r in a][:3] == [None, None, None]
    assert a[3].mean_1_3 == pytest.approx(100.0)
    assert a[4].mean_1_3 == pytest.approx(166.666667)
    assert a[4].volatility_1_3 == pytest.approx(152.752523)
    assert a[3].ratio_1_3 == pytest.approx(0.499975, rel=1e-5)
    assert a[5].ratio_1_3 == pytest.approx(16666.666667, rel=1e-6)
    assert a[4].variation_1_3 == pytest.approx(0.916460, rel=1e-5)
    assert [r.frequency_1_3 for r in a] == [None, None, 1, 2, 2, 2]
    assert [r.active_1_3 for r in a] == [None, None, None, 2, 2, 2]


def test_attach_keeps_every_fact(small_facts):
    feats = features.temporal_features(panel.dense_panel(small_facts, "issuer_category"), "issuer_category")
    joined = features.attach_features(small_facts, feats, "issuer_category")
    assert joined.count() == 7
    row = joined.where(F.col("issuer_category").isNull()).first()
    assert row.lag_1 is None and row.sin_month is None
    assert joined.where("contract_id = 2").first().period == d(2021, 1)


def test_duplicate_guard_raises(spark):
    df = spark.createDataFrame([("a", d(2021, 1)), ("a", d(2021, 1))], "k string, month date")
    with pytest.raises(ValueError):
        panel.assert_unique(df, ["k", "month"])


def test_period_removal_keeps_nulls_and_bad_text(spark):
    texts = ["2019-12-31", "2020-01-01", "2020-12-31", "2020-12-31 12:00:00", "bad", None]
    df = spark.createDataFrame([(t,) for t in texts], "raw string").select(
        F.try_to_timestamp("raw").alias("ts")
    )
    kept = features.exclude_period(df, "ts", "2020-01-01", "2020-12-31")
    assert kept.count() == 4
    counts = features.exclusion_counts(df, "ts", "2020-01-01", "2020-12-31").first()
    assert (counts.rows, counts.removed) == (6, 2)


def test_out_of_time_cut_is_inclusive(spark):
    df = spark.createDataFrame([(d(2021, m),) for m in range(1, 7)], "period date")
    labelled = splits.out_of_time_split(df, "period", 3)
    oot = sorted(r.period.month for r in labelled.where("split = 'oot'").collect())
    assert oot == [3, 4, 5, 6]


@pytest.mark.parametrize("n, n_test", [(10, 2), (11, 3)])
def test_ordered_holdout_sizes(spark, n, n_test):
    df = spark.range(n).select(F.col("id").alias("contract_id"), F.lit(None).cast("timestamp").alias("loaded_at"))
    held = splits.ordered_holdout(df.repartition(3), [F.col("contract_id")], 0.2)
    rows = held.orderBy("position").collect()
    assert [r.position for r in rows] == list(range(n))
    assert [r.contract_id for r in rows] == list(range(n))
    assert sum(r.role == "test" for r in rows) == n_test
    assert all(r.role == "test" for r in rows[n - n_test :])


def test_expanding_folds_on_ten_rows(spark):
    df = spark.range(10).select(F.col("id").alias("position"))
    bounds = splits.expanding_fold_bounds(df, 3)
    summary = splits.fold_summary(splits.assign_folds(df, bounds)).orderBy("fold", "role").collect()
    got = [(r.fold, r.role, r.first_position, r.last_position) for r in summary]
    assert got == [
        (0, "train", 0, 3), (0, "validate", 4, 5),
        (1, "train", 0, 5), (1, "validate", 6, 7),
        (2, "train", 0, 7), (2, "validate", 8, 9),
    ]


def test_pairwise_correlation_and_constant(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, None), (3.0, 5.0), (None, 9.0), (4.0, 4.0)], "a double, b double")
    r = profile.correlation_matrix(df, ["a", "b"]).first()
    assert r.pairs == 3 and r.corr == pytest.approx(0.785714, rel=1e-5)
    const = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0), (1.0, 3.0)], "a double, b double")
    assert profile.correlation_matrix(const, ["a", "b"]).first().corr is None


def test_impute_then_scale(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    state = preprocess.fit_scaling(df, ["x"])
    assert state.medians["x"] == pytest.approx(2.5)
    assert state.means["x"] == pytest.approx(3.7)
    assert state.scales["x"] == pytest.approx(3.218695, rel=1e-6)
    first = df.select(state.scaled("x").alias("z")).first().z
    assert first == pytest.approx(-0.838849, rel=1e-5)


def test_ordinal_codes_with_missing_and_unseen(spark):
    train = spark.createDataFrame([("b",), ("a",), (None,)], "c string")
    vocab = preprocess.fit_ordinal(train, ["c"])
    apply = spark.createDataFrame([("a",), ("b",), (None,), ("z",)], "c string").withColumn("i", F.monotonically_increasing_id())
    coded = preprocess.apply_ordinal(apply, vocab, ["c"]).orderBy("i").collect()
    assert [r.c_code for r in coded] == [0, 1, 2, -1]


def test_target_encoding(spark):
    rows = [(1, 0.0), (1, 4.0), (2, 6.0), (2, 10.0), (3, 20.0)]
    df = spark.createDataFrame(rows, "code long, amount double")
    table, m = preprocess.fit_target_encoding(df, ["code"])
    enc = {r.code: r.encoding for r in table.collect()}
    assert m == pytest.approx(8.0)
    assert enc[1] == pytest.approx(2.247934, rel=1e-6)
    assert enc[2] == pytest.approx(8.0)
    assert enc[3] == pytest.approx(20.0)
    unseen = spark.createDataFrame([(9,)], "code long")
    assert preprocess.apply_target_encoding(unseen, table, ["code"], m).first().code_te == pytest.approx(8.0)


def test_cross_fit_never_uses_own_fold(spark):
    # Made-up rows for the test: one code whose amounts identify their fold.
    df = spark.range(200).select(
        F.col("id").alias("contract_id"), F.lit(1).cast("long").alias("code"), F.col("id").cast("double").alias("amount")
    )
    enc = preprocess.cross_fit_target_encoding(df, ["code"], folds=5).cache()
    by_fold = {r.fold: r.code_te for r in enc.groupBy("fold").agg(F.first("code_te").alias("code_te")).collect()}
    for fold, value in by_fold.items():
        others = enc.where(F.col("fold") != fold).agg(F.avg("amount")).first()[0]
        assert value == pytest.approx(others, rel=1e-9)


@pytest.fixture(scope="module")
def results(spark):
    # Made-up holdout results for the test.
    rows = [
        (1, d(2021, 1), 0.0, 1000.0),
        (2, d(2021, 1), 10000.0, 12000.0),
        (3, d(2021, 1), 50000.0, 40000.0),
        (4, d(2021, 2), 100000.0, 130000.0),
        (5, d(2021, 2), 200000.0, 250000.0),
        (6, d(2021, 2), 2000000.0, 1500000.0),
    ]
    return spark.createDataFrame(rows, "row_id long, month date, actual double, predicted double")


def test_result_metrics(results):
    m = audit.holdout_metrics(results).first()
    assert m.mae == pytest.approx(98833.333333)
    assert m.rmse == pytest.approx(205550.075002)
    assert m.wmape == pytest.approx(0.251271, rel=1e-5)
    assert m.bias == pytest.approx(-71166.666667)
    assert m.direction == "underestimate"
    oot = audit.oot_metrics(results, 0.79).first()
    assert oot.r2 == pytest.approx(0.918861, rel=1e-5)
    assert oot.relative_bias == pytest.approx(-0.180932, rel=1e-5)
    assert oot.calibrated_wmape == pytest.approx(0.355894, rel=1e-5)


def test_segments_and_quantiles(results):
    q = exact_quantiles(results, "actual", [0.5, 0.9]).first()
    assert (q.p50, q.p90) == (75000.0, 1100000.0)
    seg = {r.row_id: r.segment for r in audit.value_segments(results).collect()}
    assert seg == {1: "inactive", 2: "small", 3: "small", 4: "medium", 5: "medium", 6: "whale"}


def test_bands_and_monthly(results):
    bands = {r.band: r.mape for r in audit.error_by_band(results).collect()}
    assert bands == pytest.approx({"0-10k": 20.0, "10k-50k": 20.0, "50k-200k": 27.5, "1M+": 25.0})
    assert audit.band_mean_mape(audit.error_by_band(results)).first().mean_mape == pytest.approx(23.125)
    monthly = {r.month.month: r.rel_error for r in audit.monthly_closing(results).collect()}
    assert monthly[1] == pytest.approx(0.116667, rel=1e-5) and monthly[2] == pytest.approx(0.182609, rel=1e-5)
    closing = audit.closing_wmape(audit.monthly_closing(results)).first().closing_wmape
    assert closing == pytest.approx(0.180932, rel=1e-5)
    cal = {r.month.month: r.calibrated for r in audit.calibrated_monthly(results, 0.79).collect()}
    assert cal == pytest.approx({1: 41870.0, 2: 1485200.0})


def test_calibration_factor(results):
    fit = audit.fit_calibration(results).first()
    assert fit.factor == pytest.approx(1.333333, rel=1e-5)
    assert fit.wmape_after <= fit.wmape_before


def test_split_at_value_excludes_the_cut(results):
    sides = {r.row_id: r.side for r in audit.split_at_value(results).collect()}
    assert 4 not in sides and sides[5] == "above" and sides[3] == "below"


def test_weighted_median_brute_force(spark):
    # Made-up weighted values for the test, with repeated values and zero weights.
    import random

    rng = random.Random(7)
    rows = [(float(rng.randint(-5, 30)), float(rng.choice([0, 0.5, 1, 2, 7]))) for _ in range(300)]
    df = spark.createDataFrame(rows, "v double, w double").repartition(5)
    got = weighted_lower_median(df, "v", "w").first().median
    kept = sorted((v, w) for v, w in rows if w > 0)
    total = sum(w for _, w in kept)
    cum = 0.0
    for v, w in kept:
        cum += w
        if cum >= total / 2:
            expected = v
            break
    assert got == expected


def test_exact_quantiles_match_brute_force(spark):
    import random

    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", None]), float(rng.randint(0, 50))) for _ in range(500)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {r.g: (r.rows, r.p50, r.p90) for r in exact_quantiles(df, "v", [0.5, 0.9], "g").collect()}
    for g in ["a", "b", None]:
        vals = sorted(v for k, v in rows if k == g)
        n = len(vals)

        def q(p):
            pos = p * (n - 1)
            lo = math.floor(pos)
            hi = min(lo + 1, n - 1)
            return vals[lo] + (vals[hi] - vals[lo]) * (pos - lo)

        assert got[g][0] == n
        assert got[g][1] == pytest.approx(q(0.5)) and got[g][2] == pytest.approx(q(0.9))
