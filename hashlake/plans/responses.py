"""Checks, parsing and audits of raw API responses.

Bodies are parsed once per job into VARIANT values; the checks and the
array splits are expressions over that value, so they run inside the scan
without Python.  A response's outcome is the first failing check:
``status`` (not 200), ``body`` (NULL or not valid JSON, truncated text
included) or ``shape`` (a hashrate body that is not an object with a
``hashrates`` array, or another endpoint's body that is not a top-level
array).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashlake.constants import FX_ENDPOINT, FX_PAIRS, HASHRATE_ENDPOINT, SNAPSHOT_PREFIXES, SOURCE_OTHER
from hashlake.functions.payloads import (
    accept_repeated_members,
    expected_array,
    parsed_body,
    rejection_reason,
    variant_to_json,
)
from hashlake.functions.paths import snapshot_path, snapshot_prefix
from hashlake.plans.models import HASHRATE_SAMPLES_SQL, hashrate_samples
from hashlake.sinks.tables import write_split
from hashlake.sinks.warehouse import Warehouse
from hashlake.sources import tables

RESPONSE_COLUMNS = ("response_id", "endpoint", "key", "fetch_date", "fetched_at", "status")


def checked_responses(responses: DataFrame) -> DataFrame:
    """Responses with ``records`` (the expected array, as ARRAY<VARIANT>, or
    NULL) and ``reason`` (NULL for a usable response)."""
    return accept_repeated_members(responses).withColumn("_parsed", parsed_body("body")).withColumn(
        "records", expected_array("endpoint", "_parsed")
    ).withColumn("reason", rejection_reason("status", "_parsed", "records")).drop("_parsed")


def usable_records(responses: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per element of the expected array of each usable response:
    the ``keep`` columns, ``idx`` (0-based position) and ``e`` (VARIANT)."""
    checked = checked_responses(responses).where(F.col("reason").isNull())
    # The outer form keeps the optimizer from adding a non-empty-array filter
    # below the projection, which would parse the body a second time.
    return checked.select(*keep, F.posexplode_outer("records").alias("idx", "e")).where(F.col("idx").isNotNull())


def require_usable(responses: DataFrame) -> DataFrame:
    """The responses, failing the job on the first one that is not usable.

    For loads that must stop rather than quarantine.  The check sits in a
    filter (``raise_error`` inside the predicate), so it runs for every row
    even when no later step reads the checked columns.
    """
    checked = checked_responses(responses)
    failure = F.raise_error(
        F.format_string("unusable response %s: %s", F.col("response_id").cast("string"), F.col("reason"))
    )
    guarded = checked.where(F.when(F.col("reason").isNull(), F.lit(True)).otherwise(failure.cast("boolean")))
    return guarded.drop("records", "reason")


def response_checks(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Outcome for every response; rejected ones (with body and reason) are
    written to a quarantine table and the rest to a checked-responses table,
    in one pass over the bodies."""
    wh = warehouse or Warehouse.for_run(spark, "checks")
    annotated = checked_responses(tables.api_responses(spark, data_dir))
    clean, rejected = write_split(
        annotated, wh, SOURCE_OTHER, "api_responses_checked", "api_responses_quarantine",
        F.col("reason").isNotNull(), RESPONSE_COLUMNS, (*RESPONSE_COLUMNS, "body", "reason"),
    )
    cols = ["response_id", "endpoint", "key", "fetch_date"]
    return clean.select(*cols, F.lit(True).alias("ok"), F.lit(None).cast("string").alias("reason")).unionByName(
        rejected.select(*cols, F.lit(False).alias("ok"), "reason")
    )


def parse_hashrate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per daily sample of every usable hashrate response, with the
    response id and the sample's array position."""
    return hashrate_samples(tables.api_responses(spark, data_dir)).select(
        "response_id", "idx", "timestamp", "avgHashrate"
    )


def split_array_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON text per record of every usable statement or FX response."""
    responses = tables.api_responses(spark, data_dir).where(F.col("endpoint") != F.lit(HASHRATE_ENDPOINT))
    return usable_records(responses, ("response_id", "endpoint", "key")).select(
        "response_id", "endpoint", "key", "idx", variant_to_json("e").alias("record")
    )


def snapshot_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing path of every statement or FX request, per endpoint, fetch date
    and key, with the number of responses."""
    responses = tables.api_responses(spark, data_dir).where(F.col("endpoint").isin(*SNAPSHOT_PREFIXES))
    return (
        responses.groupBy("endpoint", "fetch_date", "key")
        .agg(F.count(F.lit(1)).alias("responses"))
        .select(
            "endpoint", "fetch_date", "key",
            snapshot_path(snapshot_prefix("endpoint"), "fetch_date", "key").alias("path"),
            "responses",
        )
    )


def fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response outcomes per endpoint and fetch date."""
    checked = checked_responses(tables.api_responses(spark, data_dir))
    reason = F.col("reason")
    return checked.groupBy("endpoint", "fetch_date").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(reason.isNull()).alias("usable"),
        F.count_if(reason == "status").alias("failed_status"),
        F.count_if(reason.isin("body", "shape")).alias("bad_body"),
        F.count_distinct("key").alias("keys"),
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
    )


def fx_missing_pairs(spark: SparkSession, data_dir: str, pairs: Sequence[str] = FX_PAIRS) -> DataFrame:
    """Configured FX pairs without a usable response on each FX run date."""
    fx = tables.api_responses(spark, data_dir).where(F.col("endpoint") == F.lit(FX_ENDPOINT))
    expected = fx.select("fetch_date").distinct().select(
        "fetch_date", F.explode(F.array(*[F.lit(p) for p in pairs])).alias("symbol")
    )
    usable = (
        checked_responses(fx).where(F.col("reason").isNull()).select("fetch_date", F.col("key").alias("symbol"))
    )
    return expected.join(usable, ["fetch_date", "symbol"], "left_anti")


# --- DuckDB SQL stating the results, used by the tests --------------------
REASON_SQL = """CASE WHEN status IS DISTINCT FROM 200 THEN 'status'
     WHEN body IS NULL OR NOT json_valid(body) THEN 'body'
     WHEN endpoint = 'hashrate' AND NOT (json_type(body) = 'OBJECT'
          AND coalesce(json_type(body, '$.hashrates') = 'ARRAY', false)) THEN 'shape'
     WHEN endpoint <> 'hashrate' AND json_type(body) <> 'ARRAY' THEN 'shape' END"""

RESPONSE_CHECKS_SQL = f"""
SELECT response_id, endpoint, key, fetch_date, reason IS NULL AS ok, reason
FROM (SELECT *, {REASON_SQL} AS reason FROM api_responses)
"""

PARSE_HASHRATE_PAYLOADS_SQL = "WITH " + HASHRATE_SAMPLES_SQL.strip() + """
SELECT response_id, idx, "timestamp", avgHashrate FROM hr_samples
"""

SPLIT_ARRAY_PAYLOADS_SQL = f"""
WITH u AS (
  SELECT response_id, endpoint, key, json_extract(body, '$[*]') AS arr
  FROM (SELECT *, {REASON_SQL} AS reason FROM api_responses)
  WHERE endpoint <> 'hashrate' AND reason IS NULL
)
SELECT response_id, endpoint, key, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS idx,
       CAST(unnest(arr) AS VARCHAR) AS record
FROM u
"""

SNAPSHOT_MANIFEST_SQL = """
SELECT endpoint, fetch_date, key,
       CASE endpoint WHEN 'income-statement' THEN 'mining_stocks/income_statement/annual'
                     WHEN 'balance-sheet-statement' THEN 'mining_stocks/balance_sheet/annual'
                     ELSE 'fx_rates' END || '/' || strftime(fetch_date, '%Y-%m-%d') || '/' || key || '.ndjson' AS path,
       count(*) AS responses
FROM api_responses
WHERE endpoint IN ('income-statement', 'balance-sheet-statement', 'historical-price-eod')
GROUP BY endpoint, fetch_date, key
"""

FETCH_AUDIT_SQL = f"""
SELECT endpoint, fetch_date, count(*) AS responses, count(*) FILTER (WHERE reason IS NULL) AS usable,
       count(*) FILTER (WHERE reason = 'status') AS failed_status,
       count(*) FILTER (WHERE reason IN ('body', 'shape')) AS bad_body,
       count(DISTINCT key) AS keys, min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM (SELECT *, {REASON_SQL} AS reason FROM api_responses)
GROUP BY endpoint, fetch_date
"""

FX_MISSING_PAIRS_SQL = f"""
WITH p AS (
  SELECT fetch_date, unnest(['USDCAD', 'EURUSD', 'GBPUSD', 'USDJPY', 'AUDUSD', 'USDCHF', 'NZDUSD', 'USDCNY',
                             'USDMXN', 'USDINR']) AS symbol
  FROM (SELECT DISTINCT fetch_date FROM api_responses WHERE endpoint = 'historical-price-eod')
),
u AS (SELECT DISTINCT fetch_date, key FROM (SELECT *, {REASON_SQL} AS reason FROM api_responses)
      WHERE endpoint = 'historical-price-eod' AND reason IS NULL)
SELECT fetch_date, symbol FROM p
WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.fetch_date = p.fetch_date AND u.key = p.symbol)
"""
