"""Readers of the raw input tables, each under its declared schema.

Every reader takes the folder holding ``<name>.parquet`` tables.  Passing the
declared schema keeps the scan to the declared columns and lets Catalyst prune
and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hashlake import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, ddl: str) -> DataFrame:
    return spark.read.schema(ddl).parquet(table_path(data_dir, name))


def minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "minute_bars", schemas.MINUTE_BARS)


def api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses", schemas.API_RESPONSES)


def income_statement_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "income_statement_files", schemas.INCOME_STATEMENT_FILES)


def balance_sheet_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "balance_sheet_files", schemas.BALANCE_SHEET_FILES)


def fx_rate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fx_rate_files", schemas.FX_RATE_FILES)


def miner_operating_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "miner_operating_metrics", schemas.OPERATING_METRIC_FILES)
