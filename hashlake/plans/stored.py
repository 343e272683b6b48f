"""Writing tables, views and files, and reading them back.

Each job writes to its warehouse (a fresh one unless given) and returns what
is stored afterwards.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashlake import schemas
from hashlake.constants import DEFAULT_AS_OF, MART_BTC, SOURCE_BTC, SOURCE_OTHER, SOURCE_STATEMENTS
from hashlake.functions.time import utc_date
from hashlake.operators.bars import main_feed
from hashlake.operators.snapshots import any_null, earliest_snapshot_rows
from hashlake.plans import loads
from hashlake.plans.models import network_metrics, stg_btcusd
from hashlake.plans.refresh import publish_staging_views
from hashlake.session import checkpoint_root
from hashlake.sinks.files import land_ndjson, write_csv
from hashlake.sinks.tables import insert_new
from hashlake.sinks.warehouse import Warehouse
from hashlake.sources import tables
from hashlake.sources.files import read_csv

BAR_COLUMNS = ("Timestamp", "Open", "High", "Low", "Close", "Volume")
BALANCE_ENDPOINT = "balance-sheet-statement"
INCOME_ENDPOINT = "income-statement"


def main_feed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return main_feed(tables.minute_bars(spark, data_dir)).select(*BAR_COLUMNS)


def fx_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return schemas.conform(tables.fx_rate_files(spark, data_dir), schemas.FX_RATE_FILES)


# --- files --------------------------------------------------------------------
def export_hashprice_csv(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The daily hashprice table as CSV files with a header row, in place of the last export."""
    wh = warehouse or Warehouse.for_run(spark, "csvexport")
    return wh.replace_csv(network_metrics(spark, data_dir), MART_BTC, "network_metrics_csv")


def read_price_csv(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None, schema: str | None = None) -> DataFrame:
    """The main feed's bars through a CSV file: names from its header, types from its values unless given."""
    wh = warehouse or Warehouse.for_run(spark, "csvread")
    path = wh.path("landing", "prices", f"run={uuid.uuid4().hex}")
    write_csv(main_feed_bars(spark, data_dir), path)
    return read_csv(spark, path, schema)


def land_fx_records(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """FX records as JSON lines in files of their own for each fetch date and symbol; returns what the files hold.

    A folder name can't tell a NULL from an empty symbol, so names start with a letter unless the symbol is NULL.
    """
    wh = warehouse or Warehouse.for_run(spark, "fxlanding")
    root = wh.path("landing", "fx")
    rows = fx_files(spark, data_dir)
    records = rows.select("fetch_date", F.concat(F.lit("s"), "symbol").alias("key"), F.to_json(F.struct(*rows.columns)).alias("record"))
    land_ndjson(records, root, ["fetch_date", "key"])
    lines = spark.read.schema(schemas.FX_RATE_FILES).option("mode", "FAILFAST").option("recursiveFileLookup", True)
    return lines.json(root)


def landed_statements(spark: SparkSession, warehouse: Warehouse, endpoint: str, ddl: str, fetch_date: _dt.date | None = None) -> DataFrame:
    """Landed statement files of an endpoint as typed rows, with their fetch date; a date without files is an error."""
    root = warehouse.path("landing", "snapshots", f"endpoint={endpoint}")
    path = root if fetch_date is None else f"{root}/fetch_date={fetch_date.isoformat()}"
    reader = spark.read.schema(f"fetch_date DATE, {ddl}").option("mode", "FAILFAST").option("timeZone", "UTC")
    return schemas.conform(reader.option("basePath", root).json(path), f"fetch_date DATE, {ddl}")


def read_balance_files(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None, fetch_date: _dt.date | None = None) -> DataFrame:
    """Balance sheets read back from the files that the snapshot landing writes."""
    wh = warehouse or Warehouse.for_run(spark, "balancefiles")
    loads.land_api_snapshots(spark, data_dir, wh, (BALANCE_ENDPOINT,))
    return landed_statements(spark, wh, BALANCE_ENDPOINT, schemas.BALANCE_SHEET, fetch_date)


def responses_of_good_loads(
    spark: SparkSession, data_dir: str, endpoint: str | None = None, fetch_date: _dt.date | None = None
) -> DataFrame:
    """Responses of the loads (one endpoint on one fetch date) in which every status is 200.

    For a single load, given by both arguments, a bad status raises an error.
    """
    responses = tables.api_responses(spark, data_dir)
    if endpoint is not None:
        responses = responses.where(F.col("endpoint") == endpoint)
    if fetch_date is not None:
        responses = responses.where(F.col("fetch_date") == F.lit(fetch_date))
    bad = responses.where(~F.col("status").eqNullSafe(200))
    if endpoint is not None and fetch_date is not None and (first := bad.select("key", "status").first()):
        raise ValueError(f"{endpoint} on {fetch_date}: status {first.status} for {first.key}")
    good = responses.join(bad.select("endpoint", "fetch_date").distinct(), ["endpoint", "fetch_date"], "left_anti")
    return good.select("response_id", "endpoint", "key", "fetch_date", "body")


# --- tables -------------------------------------------------------------------
def publish_views(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Store the source tables, publish the staging views over them, and list the views with their sizes."""
    wh = warehouse or Warehouse.for_run(spark, "views")
    wh.replace(tables.minute_bars(spark, data_dir), SOURCE_BTC, "minute_bars")
    loads.load_hashrate(spark, data_dir, wh)
    loads.load_block_reward(spark, wh, as_of)
    loads.load_income_statements(spark, data_dir, wh)
    loads.load_balance_sheets(spark, data_dir, wh)
    loads.load_fx_rates(spark, data_dir, wh)
    listed = None
    for layer, view in publish_staging_views(wh, "minute_bars"):
        rows = spark.table(wh.name(layer, view))
        one = rows.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(layer).alias("namespace"), F.lit(view).alias("view"), F.lit(len(rows.columns)).alias("columns"), "rows"
        )
        listed = one if listed is None else listed.unionByName(one)
    return listed


def add_fetched_statements(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The stored income statements after adding those that the API responses bring and the table lacks."""
    wh = warehouse or Warehouse.for_run(spark, "newstatements")
    loads.load_income_statements(spark, data_dir, wh)
    loads.land_api_snapshots(spark, data_dir, wh, (INCOME_ENDPOINT,))
    landed = landed_statements(spark, wh, INCOME_ENDPOINT, schemas.INCOME_STATEMENT)
    stored = insert_new(wh, earliest_snapshot_rows(landed), SOURCE_STATEMENTS, loads.INCOME_SRC, ["symbol", "date"])
    return stored.select(*schemas.names(schemas.INCOME_STATEMENT))


def rebuild_final_rates(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The table of each pair's final close by day, rebuilt in full over the version that held first closes."""
    wh = warehouse or Warehouse.for_run(spark, "finalrates")
    rows = fx_files(spark, data_dir).where(~any_null(["symbol", "date", "close"]))
    pick = lambda choose: rows.groupBy("symbol", "date").agg(choose(F.struct("fetch_date", "close")).alias("r")).select("symbol", "date", "r.*")
    wh.replace(pick(F.min).withColumn("is_first", F.lit(True)), SOURCE_OTHER, "fx_final_rates")
    return wh.replace(pick(F.max), SOURCE_OTHER, "fx_final_rates")


def append_price_history(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The main feed's table after two loads, each of which appends the whole history."""
    wh = warehouse or Warehouse.for_run(spark, "appended")
    wh.append(main_feed_bars(spark, data_dir), SOURCE_BTC, "btcusd_history")
    return wh.append(main_feed_bars(spark, data_dir), SOURCE_BTC, "btcusd_history")


def create_fx_table(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The FX table after a run that creates it from the first snapshot and one that finds it and leaves it alone."""
    wh = warehouse or Warehouse.for_run(spark, "created")
    files = fx_files(spark, data_dir)
    ends = files.agg(F.min("fetch_date"), F.max("fetch_date")).first()
    for fetch_date in ends:
        snapshot = files.where(F.col("fetch_date") == F.lit(fetch_date)).drop("fetch_date")
        stored = wh.create_if_absent(snapshot, SOURCE_OTHER, "fx_first_snapshot")
    return stored


# --- columns ------------------------------------------------------------------
def stamp_load_time(spark: SparkSession, data_dir: str, now: _dt.datetime = _dt.datetime(2025, 12, 31, tzinfo=_dt.timezone.utc)) -> DataFrame:
    """All FX rows of a run with one load time."""
    return fx_files(spark, data_dir).drop("fetch_date").withColumn("created_at", F.timestamp_micros(F.lit(round(now.timestamp() * 1_000_000))))


def mark_open_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every main-feed bar, with its open if it is the day's first row and its close if it is the last."""
    rows = stg_btcusd(tables.minute_bars(spark, data_dir)).select("Timestamp_unix", "Open", "Close")
    checkpoint_root(spark)  # checkpoint() needs the shared folder; it keeps the ids as they are
    rows = rows.select(utc_date("Timestamp_unix").alias("date"), "*", F.monotonically_increasing_id().alias("id")).checkpoint()
    time = F.coalesce("Timestamp_unix", F.lit(0))  # bars without a time are a day of their own
    ends = rows.groupBy("date").agg(F.min_by("id", time).alias("first"), F.max_by("id", time).alias("last"))
    rows = rows.alias("r").join(ends.alias("e"), F.col("r.date").eqNullSafe(F.col("e.date")))
    return rows.select("r.date", "Timestamp_unix", F.when(F.col("id") == F.col("first"), F.col("Open")).alias("open"), F.when(F.col("id") == F.col("last"), F.col("Close")).alias("close"))


# --- DuckDB SQL stating the results, used by the tests ------------------------
SINK_NDJSON_SQL = "SELECT * FROM fx_rate_files"
SRC_CSV_SQL = """SELECT "Timestamp", "Open", High, Low, "Close", Volume FROM minute_bars WHERE market = 'BTCUSD'"""
SINK_APPEND_SQL = f"{SRC_CSV_SQL} UNION ALL {SRC_CSV_SQL}"
RESPONSE_GUARD_SQL = """
SELECT response_id, endpoint, key, fetch_date, body FROM api_responses a WHERE NOT EXISTS (
  SELECT 1 FROM api_responses b WHERE b.endpoint = a.endpoint AND b.fetch_date = a.fetch_date AND b.status IS DISTINCT FROM 200)
"""
FINAL_RATES_SQL = """
SELECT symbol, date, fetch_date, max(close) AS close FROM fx_rate_files f
WHERE symbol IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL AND fetch_date = (
  SELECT max(fetch_date) FROM fx_rate_files g WHERE g.symbol = f.symbol AND g.date = f.date AND g.close IS NOT NULL)
GROUP BY ALL
"""
FIRST_SNAPSHOT_SQL = "SELECT * EXCLUDE (fetch_date) FROM fx_rate_files WHERE fetch_date = (SELECT min(fetch_date) FROM fx_rate_files)"
LOAD_TIME_SQL = "SELECT * EXCLUDE (fetch_date), TIMESTAMP '2025-12-31' AS created_at FROM fx_rate_files"
