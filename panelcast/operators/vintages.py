"""Monthly features as they stood when each month began.

A contract row has two times: the month that it belongs to and the moment it was
loaded. Each version of a contract is in force from its loading to that of the next
one. Versions become changes, plus when one comes into force and minus when it is
replaced, summed per key, month and month of knowledge. What was known at the start
of a month is then a running sum of a table that no longer grows with the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.columns import month_start, utc_date
from panelcast.operators.features import DEFAULT_SHIFTS, DEFAULT_WINDOWS, feature_names, temporal_features
from panelcast.operators.panel import month_bounds, month_sequence
from panelcast.sources.storage import materialize

# Exact sums, so that a replaced amount leaves nothing behind.
EXACT = "decimal(38,8)"


def version_changes(facts: DataFrame, key: str) -> DataFrame:
    """key, month, known_from, change and current: the summed amount that each month start adds to a total.

    ``current`` sums the amounts that no later version replaces. Repeated rows of
    one version count once.
    """
    versions = facts.groupBy("contract_id", "loaded_at").agg(
        F.any_value(F.struct(F.col(key).alias("key"), month_start("period").alias("month"), "amount")).alias("row")
    )
    replaced = F.lead("loaded_at").over(Window.partitionBy("contract_id").orderBy("loaded_at"))
    amount = F.coalesce(F.expr(f"try_cast(row.amount AS {EXACT})"), F.lit(0).cast(EXACT))

    def known(moment: str) -> F.Column:
        return F.add_months(F.trunc(utc_date(moment), "month"), 1)

    spans = versions.withColumn("replaced_at", replaced).select(
        F.col("row.key").alias(key), F.col("row.month").alias("month"), amount.alias("amount"),
        known("loaded_at").alias("start"), known("replaced_at").alias("end"),
    ).filter(F.col(key).isNotNull() & F.col("month").isNotNull())
    none = F.lit(0).cast(EXACT)
    changes = F.array(
        F.struct(F.col("start").alias("known_from"), F.col("amount").alias("change"),
                 F.when(F.col("end").isNull(), F.col("amount")).otherwise(none).alias("current")),
        F.struct(F.col("end").alias("known_from"), (-F.col("amount")).cast(EXACT).alias("change"), none.alias("current")),
    )
    return (
        spans.select(key, "month", F.explode(changes).alias("c")).select(key, "month", "c.*").filter("known_from is not null")
        .groupBy(key, "month", "known_from").agg(F.sum("change").alias("change"), F.sum("current").alias("current"))
    )


def features_as_known(facts: DataFrame, key: str) -> DataFrame:
    """The temporal features per key and month, each row from what had been loaded before its month began.

    ``total`` is the month's total by the latest versions, as the target. Keys
    and calendar are those of all rows with a key and a period.
    """
    changes = materialize(version_changes(facts, key))
    current = changes.groupBy(key, "month").agg(F.sum("current").cast("double").alias("total"))
    first, last = month_bounds(changes)
    reach = max(DEFAULT_SHIFTS) + max(DEFAULT_WINDOWS) - 1
    rows = changes.select(key).distinct().select(key, F.explode(month_sequence(first, last)).alias("as_of"))
    # No feature looks back further than ``reach`` months, so each row gets that much of its series.
    earliest = F.greatest(first, F.add_months("as_of", -reach))
    cells = rows.select(key, "as_of", F.explode(month_sequence(earliest, F.col("as_of"))).alias("month"))
    known = (
        cells.join(changes.select(key, "month", "known_from", "change"), [key, "month"]).filter("known_from <= as_of")
        .groupBy(key, "as_of", "month").agg(F.sum("change").cast("double").alias("total"))
    )
    series = cells.join(known, [key, "as_of", "month"], "left").fillna(0.0, ["total"])
    features = temporal_features(series, [key, "as_of"]).filter("month = as_of").drop("total", "as_of")
    return features.join(current, [key, "month"], "left").select(
        key, "month", F.coalesce("total", F.lit(0.0)).alias("total"), *feature_names()
    )
