"""The price, hashrate and reward models and the hashprice mart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hashlake.plans import models
from hashlake.sources import tables
from tests.conftest import assert_matches_sql, assert_rows_match, duck_for


def test_stg_btcusd_matches_sql(spark, sf_dir, duck):
    assert_matches_sql(models.stg_btcusd_job(spark, sf_dir), duck, models.STG_BTCUSD_SQL)


def test_daily_price_matches_sql(spark, sf_dir, duck):
    assert_matches_sql(models.price_daily(spark, sf_dir), duck, models.INT_BTCUSD_DAILY_SQL)


def test_daily_hashrate_matches_sql(spark, sf_dir, duck):
    assert_matches_sql(models.hashrate_daily(spark, sf_dir), duck, models.INT_HASHRATE_DAILY_SQL)


def test_network_metrics_matches_sql(spark, sf_dir, duck):
    df = models.network_metrics(spark, sf_dir)
    assert df.columns == list(models.MART_COLUMNS)
    assert_matches_sql(df, duck, models.NETWORK_METRICS_SQL)


TIED_PICKS_SQL = """
WITH b AS (SELECT * FROM minute_bars WHERE market = 'BTCUSD' AND "Timestamp" IS NOT NULL),
d AS (SELECT *, (DATE '1970-01-01' + CAST(floor(CAST(round("Timestamp") AS BIGINT) / 86400.0) AS INTEGER)) AS date
      FROM b),
e AS (SELECT date, min("Timestamp") AS lo, max("Timestamp") AS hi FROM d GROUP BY 1)
SELECT e.date, list(DISTINCT coalesce(d."Open", -1)) FILTER (WHERE d."Timestamp" = e.lo),
       list(DISTINCT coalesce(d."Close", -1)) FILTER (WHERE d."Timestamp" = e.hi)
FROM d JOIN e USING (date) GROUP BY 1
"""


def test_network_metrics_on_odd_rows(spark, odd_dir):
    # Rows tied on a day's first or last time may give either value, so open
    # and close are checked against the tied candidates.
    con = duck_for(odd_dir)
    df = models.network_metrics_frame(spark, odd_dir)
    others = ["date", "high", "low", "volume", "block_reward", "avg_hashrate"]
    sql = "WITH " + models.NETWORK_METRICS_MART_SQL + f"\nSELECT {', '.join(others)} FROM network_metrics"
    assert_matches_sql(df.select(*others), con, sql)
    picks = {r[0]: (r[1], r[2]) for r in con.execute(TIED_PICKS_SQL).fetchall()}
    for row in df.where("date IS NOT NULL").collect():
        opens, closes = picks[row["date"]]
        assert (row["open"] if row["open"] is not None else -1) in opens
        assert (row["close"] if row["close"] is not None else -1) in closes


def test_mart_has_one_row_per_price_day(spark, sf_dir):
    mart = models.network_metrics_frame(spark, sf_dir)
    days = models.price_daily(spark, sf_dir)
    assert mart.count() == days.count() == mart.select("date").distinct().count()


def test_flagship_plan_has_no_window_or_python(spark, sf_dir):
    df = models.network_metrics_frame(spark, sf_dir)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "Python" not in plan and "BatchEvalPython" not in plan
    # Both daily sides are small here, so Spark broadcasts them by measured size (no hints).
    final = plan.split("== Initial Plan ==")[0]
    assert final.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan
    assert "partial_min_by" in plan


def _golden_frames(spark):
    # Hand-checkable bars around the 2024 halving (invented values).
    bars = spark.createDataFrame(
        [
            ("BTCUSD", 1713571140.0, 63500.0, 64100.0, 63400.0, 64000.0, 2.0),
            ("BTCUSD", 1713484800.0, 63000.0, 63200.0, 62900.0, 63100.0, 1.5),
            ("BTCUSD", 1713528000.0, 63100.0, 65000.0, 60000.0, 63500.0, 0.5),
            ("BTCUSD", 1713571199.5, 64000.0, 64200.0, 63900.0, 64100.0, 1.0),
            ("BTCUSD", 1713657540.0, 64100.0, 65100.0, 64000.0, 65000.0, 3.0),
            ("BTCUSD", 1713657600.0, None, 65500.0, 64800.0, 65200.0, None),
            ("BTCUSD", 1713657660.0, 65200.0, 65300.0, 65100.0, 65250.0, 0.25),
            ("BTCUSD", 1713744000.0, 66000.0, 66000.0, 66000.0, 66000.0, 1.0),
            ("BTCUSD", None, 1.0, 1.0, 1.0, 1.0, 1.0),
            ("btcusd", 1713484800.0, 1.0, 1.0, 1.0, 1.0, 100.0),
        ],
        "market string, Timestamp double, Open double, High double, Low double, Close double, Volume double",
    )
    samples = spark.createDataFrame(
        [(1713484800, 6.0e20), (1713528000, 6.8e20), (1713571200, 6.5e20), (1713744000, 0.0), (1713830400, 7e20)],
        "timestamp bigint, avgHashrate double",
    )
    return bars, samples


def test_golden_hashprice_across_halving(spark):
    bars, samples = _golden_frames(spark)
    from hashlake.operators.bars import main_feed

    price = models.int_btcusd_daily_from(main_feed(bars))
    mart = models.network_metrics_from(
        price, models.int_hashrate_daily_from(samples), models.block_reward_calendar(spark, dt.date(2024, 4, 23))
    )
    expected = [
        (dt.date(2024, 4, 19), 63000.0, 65000.0, 60000.0, 64000.0, 4.0, 6.25, 6.4e20, 90.0),
        (dt.date(2024, 4, 20), 64000.0, 65100.0, 63900.0, 65000.0, 4.0, 3.125, 6.5e20, 45.0),
        (dt.date(2024, 4, 21), None, 65500.0, 64800.0, 65250.0, 0.25, 3.125, None, None),
        (dt.date(2024, 4, 22), 66000.0, 66000.0, 66000.0, 66000.0, 1.0, 3.125, 0.0, None),
        (None, 1.0, 1.0, 1.0, 1.0, 1.0, None, None, None),
    ]
    assert_rows_match([tuple(r) for r in mart.collect()], expected, rel=1e-12)


def test_reward_calendar_size_and_halvings(spark):
    cal = models.block_reward_calendar(spark, dt.date(2028, 12, 31))
    assert cal.count() == 7303
    counts = {r["block_reward"]: r["n"] for r in cal.groupBy("block_reward").agg(F.count("*").alias("n")).collect()}
    assert counts == {50.0: 1425, 25.0: 1319, 12.5: 1402, 6.25: 1440, 3.125: 1472, 1.5625: 245}


def test_samples_keep_large_values(spark, sf_dir):
    s = models.hashrate_samples(tables.api_responses(spark, sf_dir))
    assert s.where(F.col("avgHashrate") > 1e21).count() > 0


def test_crossed_statement_input_fails(spark, sf_dir):
    # A balance sheet passed where an income statement is expected must not load as NULLs.
    import pytest
    from pyspark.errors import AnalysisException

    from hashlake import schemas

    balance = tables.balance_sheet_files(spark, sf_dir)
    with pytest.raises(AnalysisException):
        schemas.conform(balance, schemas.INCOME_STATEMENT).schema


def test_row_order_and_partitioning_change_nothing(spark, sf_dir, tmp_path):
    bars = tables.minute_bars(spark, sf_dir)
    shuffled_dir = str(tmp_path)
    bars.orderBy(F.rand(11)).repartition(13).write.parquet(f"{shuffled_dir}/minute_bars.parquet")
    import shutil

    shutil.copy(f"{sf_dir}/api_responses.parquet", f"{shuffled_dir}/api_responses.parquet")
    a = sorted(map(tuple, models.network_metrics_frame(spark, sf_dir).collect()), key=str)
    b = sorted(map(tuple, models.network_metrics_frame(spark, shuffled_dir).collect()), key=str)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert all((u == v) or (isinstance(u, float) and abs(u - v) <= 1e-9 * max(abs(u), abs(v))) for u, v in zip(x, y))
