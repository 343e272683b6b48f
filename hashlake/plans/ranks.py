"""Per-day open and close ranks of the main feed's minute bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashlake.functions.time import utc_date
from hashlake.operators.ranks import row_numbers, value_at_rank
from hashlake.plans.models import stg_btcusd
from hashlake.sources import tables


def _staged_with_date(spark: SparkSession, data_dir: str) -> DataFrame:
    stg = stg_btcusd(tables.minute_bars(spark, data_dir))
    return stg.withColumn("date", utc_date("Timestamp_unix"))


def window_open_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main-feed staged rows numbered within their UTC day, earliest first."""
    staged = _staged_with_date(spark, data_dir)
    return row_numbers(staged, ["date"], F.col("Timestamp_unix"), "open_rank")


def window_close_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main-feed staged rows numbered within their UTC day, latest first."""
    staged = _staged_with_date(spark, data_dir)
    return row_numbers(staged, ["date"], F.col("Timestamp_unix"), "close_rank", descending=True)


def daily_open_close_by_rank(ranked: DataFrame) -> DataFrame:
    """Open of each day's rank-1 opening row and close of its rank-1 closing
    row, from rows carrying both ranks."""
    return ranked.groupBy("date").agg(
        F.max(value_at_rank("open_rank", "Open")).alias("open"),
        F.max(value_at_rank("close_rank", "Close")).alias("close"),
    )
