"""The feature table, the modelling table and its splits, built once per job.

``ForecastData`` wires the operators together for one folder of input tables:
the fact rows, the gap-free feature panel per issuer category, every fact row
with its features minus the warm-up year, the out-of-time split and the ordered
holdout. Each step is built lazily and the steps that later jobs reread are
checkpointed once, so a job never recomputes the numbering of rows or the
features in two different ways.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.columns import month_start
from panelcast.operators.features import (
    FEATURE_COLUMNS,
    attach_features,
    exclude_period,
    temporal_features,
)
from panelcast.operators.panel import aggregate_panel, assert_unique, densify_panel, panel_grid
from panelcast.operators.splits import holdout_order, ordered_holdout, out_of_time_split
from panelcast.sources.facts import read_agencies, read_borrowers, read_contracts, table_path
from panelcast.sources.storage import materialize

WARM_UP_START = "2020-01-01"
WARM_UP_END = "2020-12-31"
OOT_MONTHS = 3
TEST_SIZE = 0.2
CALIBRATION_FACTOR = 0.79

# Model feature roles: numeric features, categorical columns, date parts and
# target-encoded organisation codes; every other column is left out.
CATEGORICAL_COLUMNS = ["issuer_category", "crop", "purpose", "program", "state"]
CODE_COLUMNS = ["central_code", "cooperative_code", "agency_code"]
MEASURE_COLUMNS = ["amount", "avg_ticket", "interest_amount", "insurance_rate"]


def feature_panel(
    facts: DataFrame,
    key: str = "issuer_category",
    *,
    period: str = "period",
    value: str = "amount",
    check_unique: bool = True,
) -> DataFrame:
    """Gap-free monthly totals per ``key`` with the 40 temporal features.

    Raises ``ValueError`` if the aggregated panel repeats a key and month.
    """
    sparse = materialize(aggregate_panel(facts, key, period, value))  # the only scan of the facts
    if check_unique:
        assert_unique(sparse, [key, "month"])
    panel = densify_panel(panel_grid(sparse, sparse, key), sparse, key)
    return temporal_features(panel, key, "month", "total")


class ForecastData:
    """Lazily built inputs of the forecasting jobs for one folder of tables."""

    def __init__(self, spark: SparkSession, data_dir: str, *, key: str = "issuer_category"):
        self.spark = spark
        self.data_dir = data_dir
        self.key = key

    @cached_property
    def facts(self) -> DataFrame:
        return read_contracts(self.spark, table_path(self.data_dir, "credit_contracts"))

    @cached_property
    def raw_facts(self) -> DataFrame:
        return read_contracts(self.spark, table_path(self.data_dir, "credit_contracts"), keep_nan=True)

    @cached_property
    def agencies(self) -> DataFrame:
        return read_agencies(self.spark, table_path(self.data_dir, "agencies"))

    @cached_property
    def borrowers(self) -> DataFrame:
        return read_borrowers(self.spark, table_path(self.data_dir, "borrowers"))

    @cached_property
    def features(self) -> DataFrame:
        """The feature panel, checkpointed: it is small and read by several joins."""
        return materialize(feature_panel(self.facts, self.key))

    @cached_property
    def attached(self) -> DataFrame:
        """Every fact row with its features; the period becomes its month start."""
        return attach_features(self.facts, self.features, self.key)

    @cached_property
    def modelling(self) -> DataFrame:
        """``attached`` without the warm-up year; features still saw that year."""
        return exclude_period(self.attached, "period", WARM_UP_START, WARM_UP_END)

    @cached_property
    def labelled(self) -> DataFrame:
        """The modelling table with ``split`` ('development', 'oot' or NULL) and ``cut_month``."""
        return out_of_time_split(self.modelling, "period", OOT_MONTHS)

    @cached_property
    def ordered(self) -> DataFrame:
        """Development rows with their ``position`` and ``role`` ('train' or 'test'), still without features.

        The rows are sorted before they get their features, and without the texts
        that no model reads, so the sort moves and writes narrow rows.
        """
        dated = self.facts.drop("borrower_doc", "notes").withColumn("period", month_start("period"))
        rows = out_of_time_split(exclude_period(dated, "period", WARM_UP_START, WARM_UP_END), "period", OOT_MONTHS)
        dev = rows.where(F.col("split") == "development").drop("split", "cut_month")
        return ordered_holdout(dev, holdout_order(self.key, "period"), TEST_SIZE)

    @cached_property
    def holdout(self) -> DataFrame:
        """``ordered`` with the features of every row."""
        return attach_features(self.ordered, self.features, self.key)

    @cached_property
    def train(self) -> DataFrame:
        return self.holdout.where(F.col("role") == "train")

    @cached_property
    def test(self) -> DataFrame:
        return self.holdout.where(F.col("role") == "test")

    @cached_property
    def oot(self) -> DataFrame:
        return self.labelled.where(F.col("split") == "oot").drop("split", "cut_month")


__all__ = [
    "CALIBRATION_FACTOR",
    "CATEGORICAL_COLUMNS",
    "CODE_COLUMNS",
    "FEATURE_COLUMNS",
    "ForecastData",
    "MEASURE_COLUMNS",
    "feature_panel",
]
