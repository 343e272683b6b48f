"""Results of the jobs that write files and tables and read them back."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest

from hashlake import schemas
from hashlake.functions.time import epoch_to_long, utc_date
from hashlake.plans import stored
from hashlake.sinks.warehouse import Warehouse

DAY = dt.date(2024, 5, 1)


def responses(spark, folder, rows):
    """Made-up answers of fetch date, key, minute, status and records, for one endpoint each."""
    table = [(i, e, k, d, dt.datetime(2024, 5, 1, 0, m), s, r if isinstance(r, str) else json.dumps(r)) for i, (e, d, k, m, s, r) in enumerate(rows)]
    spark.createDataFrame(table, schemas.API_RESPONSES).write.parquet(f"{folder}/api_responses.parquet")


def test_landed_balance_sheets_come_back_typed(spark, tmp_path):
    later = DAY + dt.timedelta(1)
    record = {"date": "2023-12-31", "symbol": "AAA", "acceptedDate": "2024-02-01 23:30:00", "totalAssets": 5, "TotalDebt": 1, "unknown": [1]}
    e = "balance-sheet-statement"
    responses(spark, tmp_path, [
        (e, DAY, "AAA", 1, 200, [record | {"totalAssets": 4}]), (e, DAY, "AAA", 2, 200, [record, record]), (e, DAY, "AAA", 3, 500, [record]),
        (e, DAY, "BBB", 1, 200, []), (e, later, "AAA", 1, 200, [{"symbol": None}]), ("income-statement", DAY, "AAA", 1, 200, [record]),
    ])
    wh = Warehouse.for_run(spark, "balance")
    got = stored.read_balance_files(spark, str(tmp_path), wh)
    assert got.columns == schemas.names(schemas.BALANCE_SHEET_FILES)
    shown = Counter((r.fetch_date, r.date, r.symbol, r.acceptedDate, r.totalAssets, r.totalDebt) for r in got.collect())
    accepted = dt.datetime(2024, 2, 1, 23, 30)
    assert shown == {(DAY, dt.date(2023, 12, 31), "AAA", accepted, 5.0, None): 2, (later, None, None, None, None, None): 1}
    assert stored.read_balance_files(spark, str(tmp_path), wh, later).count() == 1
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        stored.read_balance_files(spark, str(tmp_path), wh, DAY - dt.timedelta(9))


def test_fetched_statements_fill_gaps_only(spark, tmp_path):
    names = schemas.names(schemas.INCOME_STATEMENT_FILES)
    row = lambda **known: tuple(known.get(n) for n in names)
    old = [row(fetch_date=DAY, symbol="AAA", date=dt.date(2022, 12, 31), revenue=1.0), row(fetch_date=DAY, symbol=None, date=dt.date(2022, 12, 31), revenue=2.0)]
    spark.createDataFrame(old, schemas.INCOME_STATEMENT_FILES).write.parquet(f"{tmp_path}/income_statement_files.parquet")
    record = lambda symbol, year, revenue: {"symbol": symbol, "date": f"{year}-12-31", "revenue": revenue}
    e, later = "income-statement", DAY + dt.timedelta(1)
    responses(spark, tmp_path, [
        (e, later, "AAA", 2, 200, [record("AAA", 2023, 8)]), (e, DAY, "AAA", 1, 200, [record("AAA", 2022, 9), record("AAA", 2023, 3), record("AAA", 2023, 3), record(None, 2022, 5)]),
        (e, later, "BBB", 3, 200, [record("BBB", 2023, 7)]), ("balance-sheet-statement", DAY, "CCC", 1, 200, [record("CCC", 2023, 7)]),
    ])
    got = stored.add_fetched_statements(spark, str(tmp_path))
    assert Counter((r.symbol, r.date.year, r.revenue) for r in got.collect()) == {("AAA", 2022, 1.0): 1, (None, 2022, 2.0): 1, ("AAA", 2023, 3.0): 2, (None, 2022, 5.0): 1, ("BBB", 2023, 7.0): 1}


def test_one_bar_opens_and_one_closes_each_day(spark, tmp_path):
    bars = [("BTCUSD", t, o, None, None, c, None) for t, o, c in [
        (86399.4, 1.0, 2.0), (86399.5, 3.0, 4.0), (86399.6, 5.0, 6.0), (90000.0, None, 7.0), (99999.0, 8.0, None), (None, 9.0, 10.0), (None, 11.0, 12.0), (5.0, None, 1.0)]]
    spark.createDataFrame([*bars, ("BTCUSD.000001", 1.0, 0.0, None, None, 0.0, None)], schemas.MINUTE_BARS).write.parquet(f"{tmp_path}/minute_bars.parquet")
    rows = stored.mark_open_close(spark, str(tmp_path)).collect()
    assert Counter((r.date, r.Timestamp_unix) for r in rows) == Counter((r.d, r.t) for r in spark.createDataFrame([(b[1],) for b in bars], "x double").select(epoch_to_long("x").alias("t")).select("t", utc_date("t").alias("d")).collect())
    days = {}
    for r in rows:
        opened, closed = days.setdefault(r.date and r.date.day, ([], []))
        opened += [r.open] * (r.open is not None)
        closed += [r.close] * (r.close is not None)
    assert days[1] == ([], [2.0])  # the day's first bar has no open
    assert days[2][0] in ([3.0], [5.0]) and days[2][1] == []
    assert len(days[None][0]) == len(days[None][1]) == 1
