"""Feed-quality checks: repeats, current versions, code and borrower consistency.

Each check is a join or an aggregation that Spark distributes. Where a hot key
can appear (the busy agency, borrowers with many contracts) the rows are
aggregated per key before any join, so the shuffle carries one row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.columns import digits_only, month_start


def duplicate_contract_rows(raw: DataFrame, key: str = "contract_id") -> DataFrame:
    """One row: rows, distinct keys, rows beyond the first per key, exact repeated rows.

    Whole-row comparison treats NULL as equal to NULL and NaN as equal to NaN,
    which is how Spark groups values.
    """
    different = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = different.groupBy(key).agg(F.sum("_copies").alias("_rows"), F.sum(F.col("_copies") - 1).alias("_repeats"))
    none = F.lit(0).cast("long")
    counts = per_key.agg(
        F.coalesce(F.sum("_rows"), none).alias("rows"), F.count(key).alias("contracts"),
        F.coalesce(F.sum("_repeats"), none).alias("exact_repeats"),
    )
    return counts.select("rows", "contracts", (F.col("rows") - F.col("contracts")).alias("extra_rows"), "exact_repeats")


def latest_versions(df: DataFrame, key: str = "contract_id", version: str = "loaded_at") -> DataFrame:
    """The row with the greatest ``version`` per ``key``.

    Rows that tie on key and version must be equal in every column (re-delivered
    copies), so the pick is unambiguous. ``max_by`` aggregates partially before
    the shuffle.
    """
    others = [c for c in df.columns if c != key]
    latest = df.groupBy(key).agg(F.max_by(F.struct(*others), F.col(version)).alias("_row"))
    return latest.select(key, *[F.col(f"_row.{c}").alias(c) for c in others])


def one_spelling(column: str) -> Column:
    """Lower-case text without outer white space, each inner run of it turned into one underscore; NULL if nothing is left."""
    trimmed = F.regexp_replace(F.col(column), r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")
    return F.when(F.length(trimmed) > 0, F.lower(F.regexp_replace(trimmed, r"\p{IsWhite_Space}+", "_")))


def consolidate(latest: DataFrame) -> DataFrame:
    """Current contracts in one spelling, with the reason why a row cannot be used for forecasting.

    ``reason`` is 'no_month', 'no_category', 'bad_amount' (missing, negative or
    infinite), the first that applies, or NULL for a usable row. No row is lost.
    """
    amount = F.col("amount")
    cleaned = latest.select(
        "contract_id", month_start("period").alias("month"), one_spelling("issuer_category").alias("issuer_category"),
        "amount", "central_code", "cooperative_code", "agency_code", digits_only("borrower_doc").alias("borrower"),
        "crop", "purpose", "program", "state",
    )
    return cleaned.withColumn(
        "reason",
        F.when(F.col("month").isNull(), "no_month").when(F.col("issuer_category").isNull(), "no_category")
        .when(amount.isNull() | (amount < 0) | (amount == float("inf")), "bad_amount"),
    )


def agency_code_audit(facts: DataFrame, agencies: DataFrame) -> DataFrame:
    """Row count per status: missing_code, unknown_agency, parent_mismatch or ok."""
    reg = agencies.select(
        F.col("agency_code").alias("_reg_agency"),
        F.col("cooperative_code").alias("_reg_coop"),
        F.col("central_code").alias("_reg_central"),
    )
    joined = facts.select("agency_code", "cooperative_code", "central_code").join(
        reg, F.col("agency_code") == F.col("_reg_agency"), "left"
    )
    coop_bad = F.col("cooperative_code").isNotNull() & (F.col("cooperative_code") != F.col("_reg_coop"))
    central_bad = F.col("central_code").isNotNull() & (F.col("central_code") != F.col("_reg_central"))
    status = (
        F.when(F.col("agency_code").isNull(), F.lit("missing_code"))
        .when(F.col("_reg_agency").isNull(), F.lit("unknown_agency"))
        .when(coop_bad | central_bad, F.lit("parent_mismatch"))
        .otherwise(F.lit("ok"))
    )
    return joined.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("rows"))


def unregistered_borrowers(
    facts: DataFrame, borrowers: DataFrame, doc: str = "borrower_doc", period: str = "period"
) -> DataFrame:
    """Contract documents whose digits match no register entry's digits.

    The contract side is aggregated per digit string first, so a borrower with
    many contracts is one row before the anti join.
    """
    used = (
        facts.select(digits_only(doc).alias("borrower"), month_start(period).alias("_month"))
        .where(F.col("borrower").isNotNull())
        .groupBy("borrower")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("_month").alias("first_month"),
            F.max("_month").alias("last_month"),
        )
    )
    registered = borrowers.select(digits_only(doc).alias("borrower")).where(F.col("borrower").isNotNull())
    return used.join(registered, "borrower", "left_anti")
