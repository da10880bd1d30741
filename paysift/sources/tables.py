"""Readers for the input tables, each with a declared schema.

A *tables folder* holds one Parquet dataset per table, named ``<table>.parquet``.
Declaring the schema keeps types stable (zone-less timestamps stay
``timestamp_ntz``) and avoids an inference pass over large inputs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from paysift import schemas
from paysift.sources.store import exists

_SCHEMAS = {
    "payments": schemas.PAYMENTS,
    "payment_feed_lines": schemas.FEED_LINES,
    "score_requests": schemas.SCORE_REQUESTS,
    "probe_vectors": schemas.PROBE_VECTORS,
    "market_monthly": schemas.MARKET_MONTHLY,
    "annual_fraud": schemas.ANNUAL_FRAUD,
}


#: Background figures that a tables folder may lack.
OPTIONAL = {"market_monthly", "annual_fraud"}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a tables folder with its declared schema; an absent market table is empty."""
    if name in OPTIONAL and not exists(spark, table_path(tables_dir, name)):
        return spark.createDataFrame([], _SCHEMAS[name])
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def read_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "payments")


def read_transactions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw-stage CSV with a header; empty fields become null."""
    return (spark.read.schema(schemas.PAYMENTS)
            .option("header", True)
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
            .csv(path))
