"""Consensus prices, figures as they were known, statement checks and repairs, and difficulty events."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hashlake import schemas
from hashlake.plans import history, market, statement_repairs
from tests.conftest import assert_rows_match


def day(text):
    return dt.date.fromisoformat(text)


def statements(spark, ddl, rows):
    """Made-up statements; fields that a row doesn't name are NULL."""
    names = schemas.names(ddl)
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], ddl)


def test_consensus_counts_each_feed_once(spark, tmp_path):
    # Made-up prices: feed A repeats its row and has a later one within the minute; -0.5 rounds away from zero to -1.
    rows = [("A", 60.0, 5.0), ("A", 60.0, 5.0), ("A", 119.4, 10.0), ("A", 119.0, 8.0), ("BTCUSD", 61.0, 20.0), ("B", -0.5, 0.0), ("B", None, 1.0), ("B", 60.0, None)]
    bars = spark.createDataFrame(rows, "market string, Timestamp double, Close double")
    bars.select("market", "Timestamp", *[F.lit(1.0).alias(c) for c in ("Open", "High", "Low")], "Close", F.lit(1.0).alias("Volume")).write.parquet(f"{tmp_path}/minute_bars.parquet")
    out = market.consensus_minute_price(spark, str(tmp_path)).withColumn("minute", F.unix_seconds("minute"))
    assert_rows_match(out.collect(), [(60, 2, 15.0, 10.0 / 15.0 * 10000, 20.0), (-60, 1, 0.0, None, None)])


def test_restated_figures_count_once_they_appear(spark):
    base = {"symbol": "AAA", "date": day("2020-12-31"), "fillingDate": day("2021-02-15"), "fetch_date": day("2022-03-01"), "revenue": 1.0}
    rows = [
        base,
        # Filed later within the same snapshot, restated afterwards, and a next year filed in between.
        base | {"fillingDate": day("2021-03-31"), "revenue": 3.0, "netIncome": 7.0},
        base | {"fetch_date": day("2021-08-31"), "fillingDate": day("2021-02-15"), "revenue": 2.0, "symbol": "BBB"},
        base | {"fetch_date": day("2021-10-01"), "revenue": None, "symbol": "BBB"},
        base | {"date": day("2019-12-31"), "fillingDate": day("2021-05-01"), "revenue": 99.0},
        base | {"fillingDate": None, "revenue": 99.0},
    ]
    out = history.fundamentals_as_known_from(statements(spark, schemas.INCOME_STATEMENT_FILES, rows), day("2021-11-15"))
    found = {(r.symbol, str(r.month_end)[:7]): (r.revenue, r.netIncome, r.age_days) for r in out.collect()}
    assert len(found) == 18 and max(found)[1] == "2021-10"
    assert found["AAA", "2021-02"] == (1.0, None, 59)
    assert found["AAA", "2021-03"][:2] == found["AAA", "2021-10"][:2] == (3.0, 7.0)
    assert found["BBB", "2021-09"][0] == 2.0 and found["BBB", "2021-10"][0] is None


def test_broken_totals(spark):
    rows = [
        {"revenue": 10.0, "costOfRevenue": 4.0, "grossProfit": 7.0},
        {"revenue": 10.0, "costOfRevenue": 4.0, "grossProfit": 7.5, "netIncome": 1.0, "incomeBeforeTax": 5.0},
    ]
    out = statement_repairs.broken_identities(statements(spark, schemas.INCOME_STATEMENT_FILES, rows), "income", statement_repairs.INCOME_IDENTITIES)
    assert [tuple(r) for r in out.collect()] == [("income", None, None, None, "grossProfit", 7.5, 6.0)]


def test_keys_are_recovered_from_both_tables(spark):
    end = day("2022-12-31")
    income = [
        {"symbol": " aaa ", "cik": "123", "calendarYear": "2022", "revenue": 1.0},
        {"symbol": "", "cik": "0000000123", "calendarYear": "2022"},
        {"symbol": None, "cik": "77", "date": end},
        {"symbol": None, "cik": "", "date": end},
    ]
    balance = [
        {"symbol": "AAA", "cik": "0000000123", "calendarYear": "2022", "date": end},
        {"symbol": "BBB", "cik": "0000000077", "calendarYear": "2022", "date": end},
        {"symbol": "CCC", "cik": "0000000077", "calendarYear": None},
    ]
    done = statement_repairs.repaired_keys(
        statements(spark, schemas.INCOME_STATEMENT_FILES, income), statements(spark, schemas.BALANCE_SHEET_FILES, balance)
    )
    shown = [[tuple(r) for r in rows.select("symbol", "date", "cik", "repaired").collect()] for rows in done]
    assert_rows_match(shown[0], [
        ("AAA", end, "0000000123", True), ("AAA", end, "0000000123", True), (None, end, "0000000077", True), (None, end, None, True),
    ])
    assert_rows_match(shown[1], [("AAA", end, "0000000123", False), ("BBB", end, "0000000077", False), ("CCC", None, "0000000077", False)])
    assert done[0].columns == [*schemas.names(schemas.INCOME_STATEMENT_FILES), "repaired"]
    assert done[0].agg(F.sum("revenue")).first()[0] == 1.0


def response(number, minute, heights, hashrate):
    """A made-up hashrate response that shows ``heights`` with their start times."""
    body = {"hashrates": [{"timestamp": 1704067200, "avgHashrate": hashrate}], "difficulty": [{"height": h, "time": t, "difficulty": 1.0} for h, t in heights]}
    return (number, "hashrate", "all", day("2024-01-01"), dt.datetime(2024, 1, 1, 0, minute), 200, json.dumps(body))
