"""Properties that hold for any input: panel size and totals, split disjointness, partition independence."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelcast.operators import features, panel, splits

ROWS = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c", None]),
        st.integers(min_value=0, max_value=23),
        st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False)),
    ),
    min_size=1,
    max_size=40,
)


def _df(spark, rows):
    # Made-up rows for the test: a category, a month offset and an amount.
    data = [(k, dt.date(2020 + m // 12, m % 12 + 1, 1 + (m % 3)), v) for k, m, v in rows]
    return spark.createDataFrame(data, "issuer_category string, period date, amount double")


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_dense_panel_is_keys_times_months_and_keeps_the_total(spark, rows):
    df = _df(spark, rows)
    kept = [(k, m, v) for k, m, v in rows if k is not None]
    dense = panel.dense_panel(df, "issuer_category")
    if not kept:
        assert dense.count() == 0
        return
    months = max(m for _, m, _ in kept) - min(m for _, m, _ in kept) + 1
    keys = len({k for k, _, _ in kept})
    assert dense.count() == keys * months
    total = dense.agg(F.sum("total")).first()[0]
    assert abs(total - sum(v for _, _, v in kept if v is not None)) < 1e-6 * (1 + abs(total))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, month=st.integers(min_value=0, max_value=23))
def test_changing_a_month_never_changes_earlier_features(spark, rows, month):
    df = _df(spark, rows)
    changed = df.withColumn(
        "amount",
        F.when(F.trunc("period", "month") == F.lit(dt.date(2020 + month // 12, month % 12 + 1, 1)), F.lit(12345.0)).otherwise(F.col("amount")),
    )
    cut = dt.date(2020 + month // 12, month % 12 + 1, 1)

    def feats(frame):
        dense = panel.dense_panel(frame, "issuer_category")
        out = features.temporal_features(dense, "issuer_category").where(F.col("month") <= F.lit(cut))
        return sorted(tuple(r) for r in out.drop("total").collect())

    assert feats(df) == feats(changed)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(n=st.integers(min_value=1, max_value=60), parts=st.integers(min_value=1, max_value=7))
def test_holdout_does_not_depend_on_partitioning(spark, n, parts):
    df = spark.range(n).select((F.col("id") * 7 % 13).alias("k"), F.col("id").alias("contract_id"))
    a = splits.ordered_holdout(df, [F.col("k"), F.col("contract_id")], 0.2)
    b = splits.ordered_holdout(df.repartition(parts), [F.col("k"), F.col("contract_id")], 0.2)
    ra = sorted((r.contract_id, r.position, r.role) for r in a.collect())
    rb = sorted((r.contract_id, r.position, r.role) for r in b.collect())
    assert ra == rb
    assert sorted(p for _, p, _ in ra) == list(range(n))
