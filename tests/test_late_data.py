"""Second runs, late files and parts of files: nothing is lost, nothing is stored twice."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from hashlake import schemas
from hashlake.constants import INTERMEDIATE_BTC, SOURCE_OTHER
from hashlake.functions.payloads import accept_repeated_members, parsed_body
from hashlake.plans import refresh, stored
from hashlake.sinks.tables import insert_new
from hashlake.sinks.warehouse import Warehouse

DAY = dt.date(2024, 1, 2)


def fx_rows(spark, *keys):
    """Made-up FX bars: fetch date, symbol and close of each."""
    rows = [(fetched, symbol, DAY, close) for fetched, symbol, close in keys]
    df = spark.createDataFrame(rows, "fetch_date date, symbol string, date date, close double")
    return df.withColumns({n: F.lit(None).cast(t) for n, t in schemas.fields(schemas.FX_RATE_FILES) if n not in df.columns})


def test_bodies_are_one_json_value(spark):
    cases = {
        "[1] trailing": False, "[1][2]": False, "1,2": False, "NaN": False, "'a'": False, "": False, "[1": False, None: False,
        "[1]] x": False, '[{"a":1}]]': False, '{"hashrates":[]}] junk': False, "[1]],[2": False, '1,"x"': False, " ": False,
        '[{"a":1,"a":2}]': True, " [1]\n": True, '"text"': True, '{"hashrates":[]}': True, "null": True,
    }
    df = accept_repeated_members(spark.createDataFrame([(x,) for x in cases], "body string"))
    assert {r[0]: r[1] for r in df.select("body", parsed_body("body").isNotNull()).collect()} == cases


def bars(spark, folder, *days):
    """Made-up bars, one at noon of each day."""
    rows = [("BTCUSD", dt.datetime(*d, 12, tzinfo=dt.timezone.utc).timestamp(), 1.0, 2.0, 1.0, 2.0, 3.0) for d in days]
    spark.createDataFrame(rows, schemas.MINUTE_BARS).write.parquet(f"{folder}/minute_bars.parquet")
    return str(folder)


def test_backfill_clears_emptied_months_only(spark, tmp_path):
    wh = Warehouse.for_run(spark, "emptied")
    run = lambda data, start, end: refresh.backfill_monthly_bars(spark, data, start, end, wh)
    before = bars(spark, tmp_path / "a", (2024, 1, 5), (2024, 2, 5), (2024, 3, 5))
    assert run(before, dt.date(2024, 1, 1), dt.date(2024, 4, 1)).count() == 3
    after = bars(spark, tmp_path / "b", (2024, 1, 6))
    assert [r.date for r in run(after, dt.date(2024, 1, 1), dt.date(2024, 3, 1)).collect()] == [dt.date(2024, 1, 6)]
    left = wh.read(INTERMEDIATE_BTC, refresh.DAILY_BARS_BY_MONTH)
    assert {r.date for r in left.collect()} == {dt.date(2024, 1, 6), dt.date(2024, 3, 5)}


def test_partitioned_appends_can_be_split(spark, monkeypatch):
    wh, plans = Warehouse.for_run(spark, "split"), []
    real = wh.replace
    monkeypatch.setattr(wh, "replace", lambda df, *a, **k: plans.append(df._jdf.queryExecution().toString()) or real(df, *a, **k))
    df = spark.range(10).select("id", F.lit(DAY).alias("day"))
    insert_new(wh, df, SOURCE_OTHER, "hot", ["id"], partition_col="day")
    assert "RebalancePartitions" in plans[0] and "REPARTITION_BY_COL" not in plans[0]


def test_exports_and_tables_replace_their_last_copy(spark):
    wh = Warehouse.for_run(spark, "replaced")
    for n in (5, 2):
        assert wh.replace_csv(spark.range(n), SOURCE_OTHER, "export").count() == n
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    views = {r.view: r for r in stored.publish_views(spark, data, wh).collect()}
    assert views["stg_block_reward"].rows == 6207 and views["stg_fx_rates"].columns == 11
    assert spark.newSession().table(wh.name("btc_stg", "stg_hashrate")).count() == views["stg_hashrate"].rows


def test_a_single_bad_load_fails(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    bad = spark.read.parquet(f"{data}/api_responses.parquet").where("status != 200").first()
    with pytest.raises(ValueError, match="status"):
        stored.responses_of_good_loads(spark, data, bad.endpoint, bad.fetch_date)
