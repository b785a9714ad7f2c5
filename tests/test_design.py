"""The design matrix costs little per row: summaries are broadcast and shared features are scaled once."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators import design, preprocess
from panelcast.operators.features import FEATURE_COLUMNS
from panelcast.plans.modelling import ForecastData
from panelcast.sources.storage import materialize


@pytest.fixture(scope="module")
def train(spark):
    rows = [(i % 3, [1.0, None, 4.0][i % 3], 0.1, "ab"[i % 2], i % 4, float(i), f"2024-0{1 + i % 3}-01") for i in range(30)]
    df = spark.createDataFrame(rows, "g int, x double, same double, c string, code long, amount double, day string")
    return materialize(df.withColumn("period", F.to_date("day")))


@pytest.fixture(scope="module")
def state(train):
    return design.fit_design(train, ["x", "same"], ["c"], ["code"])


def test_summaries_are_broadcast_to_the_rows(train, state):
    plan = design.apply_design(train, state)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_scales_weigh_repeated_rows(train):
    fitted = preprocess.fit_scaling(train, ["x", "same"])
    x = np.array([1.0, 2.5, 4.0] * 10)
    assert fitted.medians == {"x": 2.5, "same": 0.1}
    assert fitted.means["x"] == pytest.approx(x.mean()) and fitted.scales["x"] == pytest.approx(x.std())
    assert fitted.scales["same"] == 1.0


def test_features_scaled_in_their_own_table_give_the_same_design(train, state):
    groups = design.scale_numeric(train.select("g", "x", "same").distinct().where("g > 0"), state, "scaled", ["g"])
    # Rows of group 0 find no features, as if these were null.
    plain = train.withColumns({c: F.when(F.col("g") > 0, F.col(c)) for c in ("x", "same")})
    joined = design.apply_design_to_scaled(train.join(groups, "g", "left"), state, "scaled", "v", ["amount"])
    expected = design.apply_design(plain, state, as_array="v", keep=["amount"])
    found, wanted = (np.array([r["v"] for r in df.orderBy("amount").collect()]) for df in (joined, expected))
    np.testing.assert_allclose(found, wanted)


def test_rows_are_sorted_without_their_features(spark, sf0001):
    data = ForecastData(spark, sf0001)
    assert not set(data.ordered.columns) & {*FEATURE_COLUMNS, "notes"}
    assert data.holdout.count() == data.ordered.count()
