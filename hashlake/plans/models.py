"""The price, hashrate and reward models and the daily hashprice mart.

Model chain::

    minute_bars   -> stg_btcusd       -> int_btcusd_daily   --+
    api_responses -> hashrate samples -> int_hashrate_daily --+-> network_metrics
    reward calendar -> int_block_reward --------------------+

The two daily inputs of the mart are hash aggregates keyed by date; their
joins carry no hints, so Spark broadcasts a side only when its measured size
is under the broadcast threshold (adaptive execution re-checks at run time)
and falls back to a shuffled join otherwise.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashlake.constants import (
    DEFAULT_AS_OF,
    GENESIS_DATE,
    HALVING_SCHEDULE,
    HASHRATE_ENDPOINT,
    INTERMEDIATE_BTC,
    MART_BTC,
)
from hashlake.functions.finance import calendar_reward, hashprice, reward_on
from hashlake.functions.payloads import accept_repeated_members, hashrate_array, parsed_body, variant_field
from hashlake.functions.time import epoch_to_long, utc_date
from hashlake.operators.bars import daily_bars, main_feed
from hashlake.sinks.warehouse import Warehouse
from hashlake.sources import tables

MART_COLUMNS = (
    "date", "open", "high", "low", "close", "volume", "block_reward", "avg_hashrate", "hashprice_usd_per_ph_day",
)


# --- staging ----------------------------------------------------------------
def stg_btcusd(minute_bars: DataFrame) -> DataFrame:
    """Main-feed rows with integer epoch seconds and the five bar columns."""
    return main_feed(minute_bars).select(
        epoch_to_long("Timestamp").alias("Timestamp_unix"), "Open", "High", "Low", "Close", "Volume"
    )


def stg_hashrate(hashrate_src: DataFrame) -> DataFrame:
    """Staging view of the hashrate source: the epoch renamed, values as stored."""
    return hashrate_src.select(F.col("timestamp").alias("Timestamp_unix"), "avgHashrate")


# --- price ------------------------------------------------------------------
def int_btcusd_daily_from(main_bars: DataFrame, ts_col: str = "Timestamp") -> DataFrame:
    """Daily OHLCV of one feed's rows by UTC day of the rounded time.

    Repeats count in the volume, and rows without a time form one NULL-date
    row.  ``ts_col`` is the raw double time or an already rounded epoch.
    """
    return daily_bars(main_bars, keys=(), ts_col=ts_col, keep_null_time=True, with_bars=False)


# --- hashrate ---------------------------------------------------------------
def hashrate_samples(responses: DataFrame) -> DataFrame:
    """One row per element of the ``hashrates`` array of every usable hashrate
    response: response_id, fetch_date, fetched_at, idx, timestamp, avgHashrate.

    Usable means status 200 and a body that is a JSON object whose
    ``hashrates`` member is an array; other responses give no rows.  Nothing
    is deduplicated.  ``avgHashrate`` stays a double (values near 1e21 do not
    fit a bigint).
    """
    usable = accept_repeated_members(responses).where(
        (F.col("endpoint") == F.lit(HASHRATE_ENDPOINT)) & (F.col("status") == 200)
    ).select("response_id", "fetch_date", "fetched_at", hashrate_array(parsed_body("body")).alias("samples"))
    # The outer form keeps the optimizer from adding a non-empty-array filter
    # below the projection, which would parse every body a second time.
    exploded = usable.select(
        "response_id", "fetch_date", "fetched_at", F.posexplode_outer("samples").alias("idx", "e")
    ).where(F.col("idx").isNotNull())
    return exploded.select(
        "response_id",
        "fetch_date",
        "fetched_at",
        "idx",
        variant_field("e", "timestamp", "bigint").alias("timestamp"),
        variant_field("e", "avgHashrate", "double").alias("avgHashrate"),
    )


def int_hashrate_daily_from(samples: DataFrame) -> DataFrame:
    """Unweighted mean hashrate per UTC day; NULL-time samples form no row."""
    return (
        samples.where(F.col("timestamp").isNotNull())
        .groupBy(utc_date("timestamp").alias("date"))
        .agg(F.avg("avgHashrate").alias("avg_hashrate"))
    )


# --- block reward -----------------------------------------------------------
def block_reward_calendar(
    spark: SparkSession,
    as_of: _dt.date = DEFAULT_AS_OF,
    start: _dt.date = GENESIS_DATE,
    schedule=HALVING_SCHEDULE,
) -> DataFrame:
    """One row per day from ``start`` through ``as_of`` with its block reward.

    Its size is fixed by the two dates (about 6,200 rows to 2025), never by
    the data.  A halving day carries the new reward.
    """
    n_days = max((as_of - start).days + 1, 0)
    return spark.range(n_days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date")
    ).select("date", reward_on("date", schedule).alias("block_reward"))


def int_block_reward_from(reward_src: DataFrame) -> DataFrame:
    """One reward per date: repeated loads of the calendar collapse to one row."""
    return reward_src.groupBy("date").agg(F.min("block_reward").alias("block_reward"))


# --- mart -------------------------------------------------------------------
def network_metrics_from(price_daily: DataFrame, hashrate_daily: DataFrame, reward_daily: DataFrame) -> DataFrame:
    """Daily price bars with block reward, mean hashrate and hashprice.

    Both joins are left joins on the price date: hashrate days without a
    price are dropped, and the reward survives a missing hashrate.
    """
    return (
        price_daily.join(hashrate_daily, "date", "left")
        .join(reward_daily, "date", "left")
        .select(
            "date", "open", "high", "low", "close", "volume",
            F.col("block_reward").cast("double").alias("block_reward"),
            "avg_hashrate",
            hashprice("close", F.col("block_reward").cast("double"), "avg_hashrate").alias(
                "hashprice_usd_per_ph_day"
            ),
        )
    )


# --- jobs -------------------------------------------------------------------
def price_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily main-feed bars (NULL-date row included) over the raw minute bars."""
    return int_btcusd_daily_from(main_feed(tables.minute_bars(spark, data_dir)))


def hashrate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean hashrate over the raw API responses."""
    return int_hashrate_daily_from(hashrate_samples(tables.api_responses(spark, data_dir)))


def network_metrics_frame(spark: SparkSession, data_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The mart as a lazy DataFrame over the raw tables (nothing stored)."""
    return network_metrics_from(
        price_daily(spark, data_dir), hashrate_daily(spark, data_dir), block_reward_calendar(spark, as_of)
    )


def stg_btcusd_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging view of the main price feed."""
    return stg_btcusd(tables.minute_bars(spark, data_dir))


def int_btcusd_daily(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Rebuild the daily price table from the main feed and return it."""
    wh = warehouse or Warehouse.for_run(spark, "price")
    return wh.replace(price_daily(spark, data_dir), INTERMEDIATE_BTC, "int_btcusd_daily", sort_within=["date"])


def int_hashrate_daily(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Rebuild the daily hashrate table from the hashrate payloads and return it."""
    wh = warehouse or Warehouse.for_run(spark, "hashrate")
    return wh.replace(hashrate_daily(spark, data_dir), INTERMEDIATE_BTC, "int_hashrate_daily", sort_within=["date"])


def network_metrics(
    spark: SparkSession, data_dir: str, as_of: _dt.date = DEFAULT_AS_OF, warehouse: Warehouse | None = None
) -> DataFrame:
    """Flagship: rebuild the daily hashprice mart in full and return it."""
    wh = warehouse or Warehouse.for_run(spark, "mart")
    return wh.replace(network_metrics_frame(spark, data_dir, as_of), MART_BTC, "network_metrics", sort_within=["date"])


# --- DuckDB SQL stating the results, used by the tests --------------------
# Shared CTEs: the rounded bar time, the hashrate samples and the calendar reward.
BAR_TIME_SQL = "CAST(round(\"Timestamp\") AS BIGINT)"
UTC_DATE_SQL = "(DATE '1970-01-01' + CAST(floor({t} / 86400.0) AS INTEGER))"

HASHRATE_SAMPLES_SQL = """
hr_usable AS (
    SELECT response_id, fetched_at, json_extract(body, '$.hashrates[*]') AS arr
    FROM api_responses
    WHERE endpoint = 'hashrate' AND status = 200 AND json_valid(body)
      AND json_type(body) = 'OBJECT' AND json_type(body, '$.hashrates') = 'ARRAY'
),
hr_elements AS (
    SELECT response_id, fetched_at, unnest(arr) AS e, generate_subscripts(arr, 1) - 1 AS idx FROM hr_usable
),
hr_samples AS (
    SELECT response_id, fetched_at, CAST(idx AS INTEGER) AS idx,
           TRY_CAST(json_extract_string(e, '$.timestamp') AS BIGINT) AS "timestamp",
           TRY_CAST(json_extract_string(e, '$.avgHashrate') AS DOUBLE) AS avgHashrate
    FROM hr_elements
)"""

HASHRATE_DAILY_SQL = HASHRATE_SAMPLES_SQL + """,
hr_daily AS (
    SELECT (DATE '1970-01-01' + CAST(floor("timestamp" / 86400.0) AS INTEGER)) AS date,
           avg(avgHashrate) AS avg_hashrate
    FROM hr_samples WHERE "timestamp" IS NOT NULL GROUP BY 1
)"""

CALENDAR_REWARD_SQL = """CASE WHEN {d} BETWEEN DATE '2009-01-03' AND DATE '2025-12-31' THEN
    CASE WHEN {d} >= DATE '2028-05-01' THEN 1.5625 WHEN {d} >= DATE '2024-04-20' THEN 3.125
         WHEN {d} >= DATE '2020-05-11' THEN 6.25 WHEN {d} >= DATE '2016-07-09' THEN 12.5
         WHEN {d} >= DATE '2012-11-28' THEN 25.0 ELSE 50.0 END::DOUBLE END"""

PRICE_DAILY_SQL = """
main_bars AS (
    SELECT *, CAST(round("Timestamp") AS BIGINT) AS t FROM minute_bars WHERE market = 'BTCUSD'
),
price_daily AS (
    SELECT (DATE '1970-01-01' + CAST(floor(t / 86400.0) AS INTEGER)) AS date,
           coalesce(arg_min_null("Open", "Timestamp"), min("Open") FILTER (WHERE "Timestamp" IS NULL)) AS open,
           max(High) AS high, min(Low) AS low,
           coalesce(arg_max_null("Close", "Timestamp"), max("Close") FILTER (WHERE "Timestamp" IS NULL)) AS close,
           sum(Volume) AS volume
    FROM main_bars GROUP BY 1
)"""

STG_BTCUSD_SQL = """
SELECT CAST(round("Timestamp") AS BIGINT) AS Timestamp_unix, "Open", High, Low, "Close", Volume
FROM minute_bars WHERE market = 'BTCUSD'
"""

INT_BTCUSD_DAILY_SQL = "WITH " + PRICE_DAILY_SQL + "\nSELECT * FROM price_daily"

INT_HASHRATE_DAILY_SQL = "WITH " + HASHRATE_DAILY_SQL + "\nSELECT * FROM hr_daily"

NETWORK_METRICS_MART_SQL = PRICE_DAILY_SQL + "," + HASHRATE_DAILY_SQL.lstrip() + """,
mart AS (
    SELECT p.date, p.open, p.high, p.low, p.close, p.volume,
           """ + CALENDAR_REWARD_SQL.format(d="p.date") + """ AS block_reward,
           h.avg_hashrate
    FROM price_daily p LEFT JOIN hr_daily h ON p.date = h.date
),
network_metrics AS (
    SELECT *, ((close * block_reward * 144) / nullif(avg_hashrate, 0)) * 1e15 AS hashprice_usd_per_ph_day
    FROM mart
)"""

NETWORK_METRICS_SQL = "WITH " + NETWORK_METRICS_MART_SQL + "\nSELECT * FROM network_metrics"
