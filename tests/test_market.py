"""Analytics over every feed's minute bars, checked against DuckDB SQL."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from hashlake.plans import market
from tests.conftest import assert_matches_sql

CASES = [
    (market.daily_bars_by_market, market.DAILY_BARS_BY_MARKET_SQL),
    (market.hourly_bars_by_market, market.HOURLY_BARS_BY_MARKET_SQL),
    (market.day_first_last_bars, market.DAY_FIRST_LAST_BARS_SQL),
    (market.block_reward_asof, market.BLOCK_REWARD_ASOF_SQL),
    (market.hashprice_by_market, market.HASHPRICE_BY_MARKET_SQL),
    (market.minute_coverage, market.MINUTE_COVERAGE_SQL),
    (market.duplicate_minutes, market.DUPLICATE_MINUTES_SQL),
    (market.minute_gaps, market.MINUTE_GAPS_SQL),
    (market.cross_market_basis, market.CROSS_MARKET_BASIS_SQL),
    (market.intraday_volume_profile, market.INTRADAY_VOLUME_PROFILE_SQL),
    (market.daily_returns_volatility, market.DAILY_RETURNS_VOLATILITY_SQL),
    (market.bar_sanity_quarantine, market.BAR_SANITY_QUARANTINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_matches_sql(job(spark, sf_dir), duck, sql, rel=1e-7)


def test_quarantine_and_clean_cover_input(spark, sf_dir):
    from hashlake.sinks.warehouse import Warehouse

    wh = Warehouse.for_run(spark, "t")
    quarantine = market.bar_sanity_quarantine(spark, sf_dir, wh)
    clean = wh.read("btc_src", "minute_bars_clean")
    total = spark.read.parquet(f"{sf_dir}/minute_bars.parquet").count()
    assert clean.count() + quarantine.count() == total
    assert clean.columns == list(market.BAR_COLUMNS)


def test_approx_quantiles_within_rank_bound(spark, sf_dir, duck):
    got = {(r["market"], r["date"]): r for r in market.approx_daily_price_quantiles(spark, sf_dir).collect()}
    ranks = duck.execute(
        """WITH t AS (SELECT market, (DATE '1970-01-01' + CAST(floor(CAST(round("Timestamp") AS BIGINT) / 86400.0)
                AS INTEGER)) AS date, "Close" AS c FROM minute_bars WHERE "Timestamp" IS NOT NULL AND "Close" IS NOT NULL)
           SELECT market, date, list(c ORDER BY c) FROM t GROUP BY ALL"""
    ).fetchall()
    assert len(ranks) == len(got)
    for m, d, values in ranks:
        row = got[(m, d)]
        n = len(values)
        assert row["n"] == n
        for q, v in ((0.5, row["p50"]), (0.95, row["p95"])):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1


def test_approx_distinct_feeds_within_five_percent(spark, sf_dir, duck):
    got = {r["date"]: r["feeds"] for r in market.approx_distinct_feeds_per_day(spark, sf_dir).collect()}
    exact = duck.execute(
        """SELECT (DATE '1970-01-01' + CAST(floor(CAST(round("Timestamp") AS BIGINT) / 86400.0) AS INTEGER)),
                  count(DISTINCT market) FROM minute_bars WHERE "Timestamp" IS NOT NULL GROUP BY 1"""
    ).fetchall()
    assert len(exact) == len(got)
    for d, n in exact:
        assert abs(got[d] - n) <= 0.05 * n


def test_gaps_split_by_day_equal_single_ordering(spark):
    # Bars two hours apart across midnight and inside a day (made-up rows).
    rows = [("F", float(t), 1.0, 1.0, 1.0, 1.0, 1.0) for t in (86400 - 120, 86400 + 3600 * 2, 86400 + 3600 * 2 + 60,
                                                               86400 + 3600 * 5)]
    df = spark.createDataFrame(rows, "market string, Timestamp double, Open double, High double, Low double, "
                                     "Close double, Volume double")
    import tempfile
    folder = tempfile.mkdtemp(prefix="gaps-")
    df.write.mode("overwrite").parquet(f"{folder}/minute_bars.parquet")
    got = market.minute_gaps(spark, folder).select("missing_minutes").collect()
    assert sorted(r[0] for r in got) == [121, 178]
