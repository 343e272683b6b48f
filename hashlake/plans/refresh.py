"""The model refresh, the daily end-to-end run and the monthly backfill.

The refresh publishes six staging views and rebuilds the daily price,
hashrate and reward tables and the hashprice mart from whatever source
DataFrames it is given; :func:`refresh_models` feeds it the raw tables as
they stand, :func:`daily_refresh` the tables its loads maintain.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashlake import schemas
from hashlake.constants import (
    DEFAULT_AS_OF,
    INTERMEDIATE_BTC,
    MAIN_FEED,
    MART_BTC,
    SOURCE_BTC,
    SOURCE_OTHER,
    SOURCE_STATEMENTS,
    STAGING_BTC,
    STAGING_OTHER,
    STAGING_STATEMENTS,
)
from hashlake.functions.time import epoch_to_long, month_start
from hashlake.operators.bars import main_feed
from hashlake.plans import loads
from hashlake.plans.models import (
    int_block_reward_from,
    int_btcusd_daily_from,
    int_hashrate_daily_from,
    network_metrics_from,
    stg_hashrate,
)
from hashlake.sinks.warehouse import Warehouse
from hashlake.sources import tables


@dataclass
class ModelSources:
    """Source tables of the models."""

    prices: DataFrame  # minute bars: market plus the six bar columns
    hashrate: DataFrame  # timestamp, avgHashrate
    block_reward: DataFrame  # date, block_reward
    income: DataFrame  # the 38 income-statement columns
    balance: DataFrame  # the 54 balance-sheet columns
    fx: DataFrame  # the ten FX columns and created_at


def run_concurrently(tasks: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
    """Run independent jobs from parallel driver threads, so their small
    stages share the cluster instead of queueing; the first failure is
    raised once every job has stopped."""
    with ThreadPoolExecutor(max_workers=max(len(tasks), 1)) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def _ensure_namespaces(warehouse: Warehouse, *layers: str) -> None:
    for layer in layers:
        warehouse.ensure_namespace(layer)


def publish_staging_views(warehouse: Warehouse, prices: str) -> list[tuple[str, str]]:
    """Publish the six staging views over the stored source tables, so that any
    later session can query them; ``prices`` is the stored table of minute bars.

    Returns the layer and name of each view.  They read the tables, so later
    loads show without publishing again.
    """
    source = warehouse.name
    quoted = lambda ddl: ", ".join(f"`{n}`" for n in schemas.names(ddl))
    views = {
        (STAGING_BTC, "stg_btcusd"): f"SELECT try_cast(round(Timestamp) AS BIGINT) AS Timestamp_unix, Open, High, Low, "
        f"Close, Volume FROM {source(SOURCE_BTC, prices)} WHERE market = '{MAIN_FEED}'",
        (STAGING_BTC, "stg_hashrate"): f"SELECT timestamp AS Timestamp_unix, avgHashrate "
        f"FROM {source(SOURCE_BTC, loads.HASHRATE_SRC)}",
        (STAGING_BTC, "stg_block_reward"): f"SELECT DISTINCT date, block_reward "
        f"FROM {source(SOURCE_BTC, loads.BLOCK_REWARD_SRC)}",
        (STAGING_STATEMENTS, "stg_income_statement_annual"): f"SELECT {quoted(schemas.INCOME_STATEMENT)} "
        f"FROM {source(SOURCE_STATEMENTS, loads.INCOME_SRC)}",
        (STAGING_STATEMENTS, "stg_balance_sheet_annual"): f"SELECT {quoted(schemas.BALANCE_SHEET)} "
        f"FROM {source(SOURCE_STATEMENTS, loads.BALANCE_SRC)}",
        (STAGING_OTHER, "stg_fx_rates"): f"SELECT {quoted(schemas.FX_RATES_STORED)} "
        f"FROM {source(SOURCE_OTHER, loads.FX_SRC)}",
    }
    for (layer, view), query in views.items():
        warehouse.publish_stored_view(query, layer, view)
    return [*views]


def refresh(warehouse: Warehouse, sources: ModelSources) -> DataFrame:
    """Publish the staging views, rebuild the four model tables in full and
    return the stored mart.  Rerunning it gives the same tables."""
    wh = warehouse
    stg_price = wh.publish_view(
        main_feed(sources.prices).select(
            epoch_to_long("Timestamp").alias("Timestamp_unix"), "Open", "High", "Low", "Close", "Volume"
        ),
        STAGING_BTC, "stg_btcusd",
    )
    stg_hr = wh.publish_view(stg_hashrate(sources.hashrate), STAGING_BTC, "stg_hashrate")
    stg_reward = wh.publish_view(sources.block_reward.select("date", "block_reward"), STAGING_BTC, "stg_block_reward")
    # Each statement view reads its own source; conform() fails on a crossed input.
    wh.publish_view(schemas.conform(sources.income, schemas.INCOME_STATEMENT), STAGING_STATEMENTS,
                    "stg_income_statement_annual")
    wh.publish_view(schemas.conform(sources.balance, schemas.BALANCE_SHEET), STAGING_STATEMENTS,
                    "stg_balance_sheet_annual")
    wh.publish_view(schemas.conform(sources.fx, schemas.FX_RATES_STORED), STAGING_OTHER, "stg_fx_rates")

    # The three daily tables are independent; the mart waits for all of them.
    _ensure_namespaces(wh, INTERMEDIATE_BTC, MART_BTC)
    built = run_concurrently(
        {
            "price": lambda: wh.replace(
                int_btcusd_daily_from(stg_price, ts_col="Timestamp_unix"), INTERMEDIATE_BTC, "int_btcusd_daily",
                sort_within=["date"],
            ),
            "hashrate": lambda: wh.replace(
                int_hashrate_daily_from(stg_hr.withColumnRenamed("Timestamp_unix", "timestamp")),
                INTERMEDIATE_BTC, "int_hashrate_daily", sort_within=["date"],
            ),
            "reward": lambda: wh.replace(
                int_block_reward_from(stg_reward), INTERMEDIATE_BTC, "int_block_reward", sort_within=["date"]
            ),
        }
    )
    mart = network_metrics_from(built["price"], built["hashrate"], built["reward"])
    return wh.replace(mart, MART_BTC, "network_metrics", sort_within=["date"])


def refresh_models(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None, as_of: _dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Refresh the models over the sources as they stand: the raw minute bars
    (repeats included), the loaded hashrate samples, the reward calendar and
    the loaded statements and FX rates."""
    wh = warehouse or Warehouse.for_run(spark, "refresh")
    _ensure_namespaces(wh, SOURCE_BTC, SOURCE_STATEMENTS, SOURCE_OTHER)
    loaded = run_concurrently(
        {
            "hashrate": lambda: loads.load_hashrate(spark, data_dir, wh),
            "reward": lambda: loads.load_block_reward(spark, wh, as_of),
            "income": lambda: loads.load_income_statements(spark, data_dir, wh),
            "balance": lambda: loads.load_balance_sheets(spark, data_dir, wh),
            "fx": lambda: loads.load_fx_rates(spark, data_dir, wh),
        }
    )
    sources = ModelSources(
        prices=tables.minute_bars(spark, data_dir),
        hashrate=loaded["hashrate"],
        block_reward=loaded["reward"],
        income=loaded["income"],
        balance=loaded["balance"],
        fx=loaded["fx"],
    )
    return refresh(wh, sources)


def daily_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None, as_of: _dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Run every load in dependency order, then the refresh; return the mart.

    A load that fails stops the run.  Rerunning, or restarting after a stop,
    gives the same mart and leaves the stored tables as they were, except
    that the reward source gains one more copy of the calendar.
    """
    wh = warehouse or Warehouse.for_run(spark, "daily")
    _ensure_namespaces(wh, SOURCE_BTC, SOURCE_STATEMENTS, SOURCE_OTHER)
    # The loads read disjoint sources and write disjoint tables, so they run
    # side by side; the refresh starts only after every load has succeeded.
    loaded = run_concurrently(
        {
            "prices": lambda: loads.load_minute_prices(spark, data_dir, wh),
            "hashrate": lambda: loads.load_hashrate(spark, data_dir, wh),
            "reward": lambda: loads.load_block_reward(spark, wh, as_of),
            "landing": lambda: loads.land_api_snapshots(spark, data_dir, wh),
            "income": lambda: loads.load_income_statements(spark, data_dir, wh),
            "balance": lambda: loads.load_balance_sheets(spark, data_dir, wh),
            "fx": lambda: loads.load_fx_rates(spark, data_dir, wh),
        }
    )
    publish_staging_views(wh, loads.MINUTE_PRICES)
    sources = ModelSources(
        loaded["prices"], loaded["hashrate"], loaded["reward"], loaded["income"], loaded["balance"], loaded["fx"]
    )
    return refresh(wh, sources)


# --- monthly backfill -------------------------------------------------------
DAILY_BARS_BY_MONTH = "int_btcusd_daily_by_month"


def backfill_monthly_bars(
    spark: SparkSession,
    data_dir: str,
    start: _dt.date = _dt.date(2024, 1, 1),
    end: _dt.date = _dt.date(2024, 7, 1),
    warehouse: Warehouse | None = None,
    market: str = MAIN_FEED,
) -> DataFrame:
    """Recompute the main feed's daily bars for the whole months in
    ``[start, end)`` and rewrite only those months of the month-partitioned
    daily table; return the rows of the range.

    The bound on the stored time (half a second before each border, since a
    bar 0.5 s early rounds into the later day) reaches the Parquet scan, so
    only the range is read.
    """
    if start.day != 1 or end.day != 1:
        raise ValueError("start and end must be first days of months")
    wh = warehouse or Warehouse.for_run(spark, "backfill")
    lo = float((start - _dt.date(1970, 1, 1)).days * 86400) - 0.5
    hi = float((end - _dt.date(1970, 1, 1)).days * 86400) - 0.5
    bars = main_feed(tables.minute_bars(spark, data_dir), market).where(
        (F.col("Timestamp") >= lo) & (F.col("Timestamp") < hi)
    )
    daily = (
        int_btcusd_daily_from(bars)
        .where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end)))
        .withColumn("month", month_start("date"))
        .select("date", "open", "high", "low", "close", "volume", "month")
    )
    daily = daily.persist()  # daily rows of the range
    in_range = (F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end))
    stored = wh.overwrite_partitions(daily, INTERMEDIATE_BTC, DAILY_BARS_BY_MONTH, ["month"])
    # A month that no longer has bars gets no new rows, so its old ones go by themselves.
    emptied = stored.where(in_range).select("month").distinct().join(daily.select("month"), "month", "left_anti")
    wh.drop_partitions(INTERMEDIATE_BTC, DAILY_BARS_BY_MONTH, "month", [r.month for r in emptied.collect()])
    daily.unpersist()
    stored = wh.read(INTERMEDIATE_BTC, DAILY_BARS_BY_MONTH)
    return stored.where(in_range).select(
        "date", "month", "open", "high", "low", "close", "volume"
    )


BACKFILL_MONTHLY_BARS_SQL = """
WITH main_bars AS (
    SELECT *, CAST(round("Timestamp") AS BIGINT) AS t FROM minute_bars WHERE market = 'BTCUSD'
),
d AS (
    SELECT (DATE '1970-01-01' + CAST(floor(t / 86400.0) AS INTEGER)) AS date,
           arg_min_null("Open", "Timestamp") AS open, max(High) AS high, min(Low) AS low,
           arg_max_null("Close", "Timestamp") AS close, sum(Volume) AS volume
    FROM main_bars WHERE t IS NOT NULL GROUP BY 1
)
SELECT date, date_trunc('month', date)::DATE AS month, open, high, low, close, volume
FROM d WHERE date >= DATE '2024-01-01' AND date < DATE '2024-07-01'
"""
