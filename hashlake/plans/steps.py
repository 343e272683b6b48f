"""The project's individual steps, each runnable on its own over the raw tables.

These are the building blocks the larger jobs compose: the three parts of
the daily bar, the two joins of the mart, the epoch and calendar functions,
the payload sources and the staging views.  Running one alone shows exactly
what that step contributes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashlake import schemas
from hashlake.functions.finance import hashprice
from hashlake.functions.time import epoch_of_date, epoch_to_long, instant_of_epoch, utc_date
from hashlake.operators.snapshots import earliest_snapshot_rows
from hashlake.plans.models import (
    CALENDAR_REWARD_SQL,
    HASHRATE_DAILY_SQL,
    HASHRATE_SAMPLES_SQL,
    PRICE_DAILY_SQL,
    block_reward_calendar,
    hashrate_daily,
    hashrate_samples,
    network_metrics_frame,
    price_daily,
    stg_hashrate,
)
from hashlake.plans.responses import split_array_payloads
from hashlake.sources import tables


# --- the daily bar, part by part -------------------------------------------
def agg_daily_high_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest High and lowest Low of the main feed per UTC day."""
    return price_daily(spark, data_dir).select("date", "high", "low")


def agg_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed Volume of the main feed per UTC day, repeated rows included."""
    return price_daily(spark, data_dir).select("date", "volume")


def agg_daily_open_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open of each day's first bar and Close of its last."""
    return price_daily(spark, data_dir).select("date", "open", "close")


def sort_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily price table ordered by ascending date (NULL date first)."""
    return price_daily(spark, data_dir).orderBy(F.col("date").asc_nulls_first())


# --- the mart's joins ------------------------------------------------------
def join_price_hashrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily prices left-joined to the daily mean hashrate on the date."""
    return price_daily(spark, data_dir).join(hashrate_daily(spark, data_dir), "date", "left")


def join_price_reward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily prices left-joined to the reward calendar on the price date."""
    return price_daily(spark, data_dir).join(block_reward_calendar(spark), "date", "left")


def fn_hashprice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hashprice expression and its inputs per mart day."""
    mart = network_metrics_frame(spark, data_dir)
    return mart.select(
        "date", "close", "block_reward", "avg_hashrate",
        hashprice("close", "block_reward", "avg_hashrate").alias("hashprice_usd_per_ph_day"),
    )


# --- epoch and calendar functions ------------------------------------------
def fn_epoch_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bar's stored time and its whole-second epoch (halves away from zero)."""
    bars = tables.minute_bars(spark, data_dir)
    return bars.select("market", "Timestamp", epoch_to_long("Timestamp").alias("Timestamp_unix"))


def fn_timestamp_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hashrate sample's epoch as a UTC instant."""
    samples = hashrate_samples(tables.api_responses(spark, data_dir))
    return samples.select("response_id", "idx", "timestamp", instant_of_epoch("timestamp").alias("time"))


def fn_utc_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bar's rounded epoch and its UTC calendar day."""
    bars = tables.minute_bars(spark, data_dir)
    t = epoch_to_long("Timestamp")
    return bars.select("market", "Timestamp", t.alias("t"), utc_date(t).alias("date"))


# --- payload sources and staging views -------------------------------------
def src_hashrate_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flattened samples of the usable hashrate payloads."""
    return hashrate_samples(tables.api_responses(spark, data_dir)).select("timestamp", "avgHashrate")


def src_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON text per record of the usable statement and FX payloads, by key."""
    return split_array_payloads(spark, data_dir).select("key", "record")


def stg_hashrate_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging view of the hashrate samples."""
    return stg_hashrate(src_hashrate_payload(spark, data_dir))


def stg_income_statement_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging view of the loaded income statements (earliest snapshot per key)."""
    rows = earliest_snapshot_rows(tables.income_statement_files(spark, data_dir))
    return schemas.conform(rows, schemas.INCOME_STATEMENT)


def stg_balance_sheet_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging view of the loaded balance sheets (earliest snapshot per key)."""
    rows = earliest_snapshot_rows(tables.balance_sheet_files(spark, data_dir))
    return schemas.conform(rows, schemas.BALANCE_SHEET)


def stg_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging view of the loaded FX bars with their load time."""
    rows = earliest_snapshot_rows(tables.fx_rate_files(spark, data_dir))
    stamped = rows.withColumn("created_at", F.timestamp_seconds(epoch_of_date("fetch_date")))
    return schemas.conform(stamped, schemas.FX_RATES_STORED)


# --- DuckDB SQL stating the results, used by the tests --------------------
_PRICE = "WITH " + PRICE_DAILY_SQL.strip()
AGG_DAILY_HIGH_LOW_SQL = _PRICE + "\nSELECT date, high, low FROM price_daily"
AGG_DAILY_VOLUME_SQL = _PRICE + "\nSELECT date, volume FROM price_daily"
AGG_DAILY_OPEN_CLOSE_SQL = _PRICE + "\nSELECT date, open, close FROM price_daily"
SORT_BY_DATE_SQL = _PRICE + "\nSELECT * FROM price_daily ORDER BY date NULLS FIRST"
JOIN_PRICE_HASHRATE_SQL = (
    _PRICE + ",\n" + HASHRATE_DAILY_SQL.strip()
    + "\nSELECT p.*, h.avg_hashrate FROM price_daily p LEFT JOIN hr_daily h ON p.date = h.date"
)
JOIN_PRICE_REWARD_SQL = (
    _PRICE + "\nSELECT p.*, " + CALENDAR_REWARD_SQL.format(d="p.date") + " AS block_reward FROM price_daily p"
)
FN_EPOCH_TO_LONG_SQL = 'SELECT market, "Timestamp", CAST(round("Timestamp") AS BIGINT) AS Timestamp_unix FROM minute_bars'
FN_UTC_DATE_SQL = """
SELECT market, "Timestamp", CAST(round("Timestamp") AS BIGINT) AS t,
       (DATE '1970-01-01' + CAST(floor(CAST(round("Timestamp") AS BIGINT) / 86400.0) AS INTEGER)) AS date
FROM minute_bars
"""
FN_TIMESTAMP_SECONDS_SQL = (
    "WITH " + HASHRATE_SAMPLES_SQL.strip()
    + '\nSELECT response_id, idx, "timestamp", to_timestamp("timestamp") AS time FROM hr_samples'
)
SRC_HASHRATE_PAYLOAD_SQL = "WITH " + HASHRATE_SAMPLES_SQL.strip() + '\nSELECT "timestamp", avgHashrate FROM hr_samples'
STG_HASHRATE_SQL = (
    "WITH " + HASHRATE_SAMPLES_SQL.strip() + '\nSELECT "timestamp" AS Timestamp_unix, avgHashrate FROM hr_samples'
)
