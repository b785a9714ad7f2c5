"""The incremental feature refresh equals a full rebuild, also after a run that stops part-way."""

from __future__ import annotations

import tempfile

from panelcast.plans.modelling import feature_panel
from panelcast.plans.refresh import FeatureStore, load_cutoffs
from panelcast.sources.facts import read_contracts, table_path
from tests.compare import assert_same_rows


def test_runs_equal_full_rebuild(spark, sf0001):
    facts = read_contracts(spark, table_path(sf0001, "credit_contracts"))
    store = FeatureStore(spark, tempfile.mkdtemp(prefix="panelcast-store-"))
    cuts = load_cutoffs(facts)
    assert len(cuts) >= 3
    for cut in cuts:
        store.refresh(facts, cut)
    expected = feature_panel(facts, "issuer_category").toPandas()
    assert_same_rows(store.features().select(*expected.columns), expected)


def test_stopped_run_is_redone_without_double_counting(spark, sf0001):
    facts = read_contracts(spark, table_path(sf0001, "credit_contracts"))
    store = FeatureStore(spark, tempfile.mkdtemp(prefix="panelcast-store-"))
    cuts = load_cutoffs(facts)
    store.refresh(facts, cuts[0])
    store.refresh(facts, cuts[1], stop_before_commit=True)
    assert store.last_run()["run_id"] == 0
    for cut in cuts[1:]:
        store.refresh(facts, cut)
    expected = feature_panel(facts, "issuer_category").toPandas()
    assert_same_rows(store.features().select(*expected.columns), expected)
    assert store.last_run()["run_id"] == len(cuts) - 1
