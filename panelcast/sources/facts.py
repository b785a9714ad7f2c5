"""Declared schemas and readers for the credit-contract tables.

The readers pass an explicit schema, so no inference job runs and the Parquet
scan prunes columns and pushes filters. ``read_contracts`` turns a NaN amount
into SQL NULL on entry: Spark orders NaN above every number, so ``NaN > 0`` is
true there, while the modelling semantics treat NaN as missing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CONTRACT_SCHEMA = T.StructType(
    [
        T.StructField("contract_id", T.LongType()),
        T.StructField("period", T.DateType()),
        T.StructField("issuer_category", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("central_code", T.LongType()),
        T.StructField("cooperative_code", T.LongType()),
        T.StructField("agency_code", T.LongType()),
        T.StructField("borrower_doc", T.StringType()),
        T.StructField("avg_ticket", T.DoubleType()),
        T.StructField("interest_amount", T.DoubleType()),
        T.StructField("insurance_rate", T.DoubleType()),
        T.StructField("contract_count", T.LongType()),
        T.StructField("crop", T.StringType()),
        T.StructField("purpose", T.StringType()),
        T.StructField("program", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("notes", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
CONTRACT_COLUMNS = [f.name for f in CONTRACT_SCHEMA.fields]

AGENCY_SCHEMA = T.StructType(
    [
        T.StructField("agency_code", T.LongType()),
        T.StructField("cooperative_code", T.LongType()),
        T.StructField("central_code", T.LongType()),
        T.StructField("agency_name", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("opened_on", T.DateType()),
        T.StructField("closed_on", T.DateType()),
        T.StructField("status", T.StringType()),
    ]
)

BORROWER_SCHEMA = T.StructType(
    [
        T.StructField("borrower_doc", T.StringType()),
        T.StructField("person_type", T.StringType()),
        T.StructField("issuer_category", T.StringType()),
        T.StructField("home_agency_code", T.LongType()),
        T.StructField("registered_on", T.DateType()),
        T.StructField("farm_area_ha", T.DoubleType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def nan_to_null(column: str) -> F.Column:
    """The column with NaN replaced by NULL, keeping its name."""
    c = F.col(column)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c).alias(column)


def read_contracts(spark: SparkSession, path: str, *, keep_nan: bool = False) -> DataFrame:
    """The contract fact table with its declared schema; NaN amounts become NULL.

    ``keep_nan=True`` returns the amounts exactly as stored.
    """
    df = spark.read.schema(CONTRACT_SCHEMA).parquet(path)
    if keep_nan:
        return df
    return df.select(*[nan_to_null(c) if c == "amount" else F.col(c) for c in CONTRACT_COLUMNS])


def read_agencies(spark: SparkSession, path: str) -> DataFrame:
    """The agency register (one row per agency_code)."""
    return spark.read.schema(AGENCY_SCHEMA).parquet(path)


def read_borrowers(spark: SparkSession, path: str) -> DataFrame:
    """The borrower register (one row per canonical borrower_doc)."""
    return spark.read.schema(BORROWER_SCHEMA).parquet(path)
