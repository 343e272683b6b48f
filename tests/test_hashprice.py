"""Summaries of the hashprice mart against DuckDB SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from hashlake.plans import hashprice
from tests.conftest import assert_matches_sql

CASES = [
    (hashprice.hashprice_monthly, hashprice.HASHPRICE_MONTHLY_SQL),
    (hashprice.hashprice_moving_average, hashprice.HASHPRICE_MOVING_AVERAGE_SQL),
    (hashprice.halving_era_summary, hashprice.HALVING_ERA_SUMMARY_SQL),
    (hashprice.halving_hashprice_change, hashprice.HALVING_HASHPRICE_CHANGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_matches_sql(job(spark, sf_dir), duck, sql, rel=1e-9)


def test_halving_change_on_made_up_series(spark, tmp_path):
    # Made-up main-feed bars: a constant price that doubles at the 2024 halving day,
    # with a constant hashrate, so hashprice halves and then stays (reward halves too).
    import json

    import pyarrow as pa
    import pyarrow.parquet as pq

    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows, responses = [], []
    for d in range(90):
        day = start + dt.timedelta(days=d)
        price = 60000.0 if day.date() < dt.date(2024, 4, 20) else 120000.0
        rows.append(("BTCUSD", day.timestamp(), price, price, price, price, 1.0))
    samples = [{"timestamp": int((start + dt.timedelta(days=d)).timestamp()), "avgHashrate": 6e20} for d in range(90)]
    responses.append((1, "hashrate", "all", dt.date(2024, 6, 1), dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc),
                      200, json.dumps({"hashrates": samples})))
    pq.write_table(pa.Table.from_pylist(
        [dict(zip(["market", "Timestamp", "Open", "High", "Low", "Close", "Volume"], r)) for r in rows]),
        tmp_path / "minute_bars.parquet")
    response_schema = pa.schema([
        ("response_id", pa.int64()), ("endpoint", pa.string()), ("key", pa.string()), ("fetch_date", pa.date32()),
        ("fetched_at", pa.timestamp("us", tz="UTC")), ("status", pa.int32()), ("body", pa.string()),
    ])
    pq.write_table(pa.Table.from_pylist(
        [dict(zip(response_schema.names, r)) for r in responses], schema=response_schema),
        tmp_path / "api_responses.parquet")
    out = hashprice.halving_hashprice_change(spark, str(tmp_path)).collect()
    assert len(out) == 1 and out[0]["halving_date"] == dt.date(2024, 4, 20)
    assert out[0]["change_pct"] == pytest.approx(0.0, abs=1e-9)
