"""Round trips through the CSV and NDJSON landings, and bad input that must fail."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from hashlake import schemas
from hashlake.sinks.files import land_ndjson, write_csv
from hashlake.sources.files import read_csv, read_ndjson_snapshot


def test_malformed_ndjson_line_fails(spark, tmp_path):
    # A made-up landing folder with one truncated record.
    folder = tmp_path / "endpoint=historical-price-eod" / "fetch_date=2024-01-02" / "key=USDCAD"
    folder.mkdir(parents=True)
    (folder / "part-0.txt").write_text('{"symbol":"USDCAD","date":"2024-01-01","close":1.3}\n{"symbol":"USDCAD","da\n')
    df = read_ndjson_snapshot(spark, str(tmp_path), "historical-price-eod", dt.date(2024, 1, 2), schemas.FX_RATES)
    with pytest.raises(Exception):
        df.collect()


def test_landing_deals_small_folders_to_many_tasks(spark, tmp_path):
    # Made-up records: 64 folders of two short lines, far less than one task's share of bytes.
    def records(keys, value):
        return spark.range(2 * keys).select(
            F.lit(dt.date(2024, 1, 2)).alias("fetch_date"), F.expr(f"'k' || id % {keys}").alias("key"),
            F.to_json(F.struct(F.lit(value).alias("v"))).alias("record"),
        )

    root = tmp_path / "landing"
    land_ndjson(records(64, 1), str(root), ["fetch_date", "key"])
    files = list(root.glob("fetch_date=2024-01-02/key=*/part-*"))
    assert len(files) == 64
    assert len({f.name.split("-")[1] for f in files}) >= 8  # the number of the task that wrote the file

    land_ndjson(records(3, 2), str(root), ["fetch_date", "key"])
    again = {f.parent.name: f.read_text() for f in root.glob("fetch_date=2024-01-02/key=*/part-*")}
    assert len(again) == len(list(root.glob("fetch_date=*/key=*/part-*"))) == 64
    assert {k for k, text in again.items() if text == '{"v":2}\n' * 2} == {"key=k0", "key=k1", "key=k2"}
    assert sum(text == '{"v":1}\n' * 2 for text in again.values()) == 61


def test_csv_round_trip_keeps_large_values(spark, tmp_path):
    df = spark.createDataFrame([(1713484800, 8.0e20), (1713571200, None)], schemas.HASHRATE)
    write_csv(df, str(tmp_path / "h"))
    back = read_csv(spark, str(tmp_path / "h"), schemas.HASHRATE)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    inferred = read_csv(spark, str(tmp_path / "h"))
    assert inferred.columns == ["timestamp", "avgHashrate"]


def test_csv_never_overwrites_an_existing_path(spark, tmp_path):
    df = spark.createDataFrame([(1, 2.0)], schemas.HASHRATE)
    write_csv(df, str(tmp_path / "once"))
    with pytest.raises(Exception):
        write_csv(df, str(tmp_path / "once"))


def test_csv_header_must_match_declared_names(spark, tmp_path):
    df = spark.createDataFrame([(1, 2.0)], "ts bigint, value double")
    write_csv(df, str(tmp_path / "wrong"))
    with pytest.raises(Exception):
        read_csv(spark, str(tmp_path / "wrong"), schemas.HASHRATE).collect()


def test_snapshot_timestamps_read_as_utc_in_any_session_zone(spark, tmp_path):
    # A made-up landed record read while the session zone is not UTC.
    folder = tmp_path / "endpoint=income-statement" / "fetch_date=2024-01-02" / "key=MARA"
    folder.mkdir(parents=True)
    (folder / "part-0.txt").write_text('{"symbol":"MARA","date":"2023-12-31","acceptedDate":"2024-01-01 00:30:00"}\n')
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = read_ndjson_snapshot(
            spark, str(tmp_path), "income-statement", dt.date(2024, 1, 2), schemas.INCOME_STATEMENT
        ).select(F.unix_timestamp("acceptedDate").alias("epoch")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row["epoch"] == int(dt.datetime(2024, 1, 1, 0, 30, tzinfo=dt.timezone.utc).timestamp())


def test_dated_layout_reads_every_key_of_one_day(spark, tmp_path):
    # Made-up FX files in the <prefix>/<yyyy-MM-dd>/<key>.ndjson layout.
    day = tmp_path / "fx_rates" / "2024-01-02"
    day.mkdir(parents=True)
    (day / "USDCAD.ndjson").write_text('{"symbol":"USDCAD","date":"2024-01-01","close":1.33}\n')
    (day / "EURUSD.ndjson").write_text('{"symbol":"EURUSD","date":"2024-01-01","close":1.1,"extra":7}\n')
    df = read_ndjson_snapshot(spark, str(tmp_path), "historical-price-eod", dt.date(2024, 1, 2), schemas.FX_RATES,
                              layout="dated")
    assert sorted((r["symbol"], r["close"]) for r in df.collect()) == [("EURUSD", 1.1), ("USDCAD", 1.33)]
    with pytest.raises(Exception):
        read_ndjson_snapshot(spark, str(tmp_path), "historical-price-eod", dt.date(2024, 1, 3), schemas.FX_RATES,
                             layout="dated").collect()
