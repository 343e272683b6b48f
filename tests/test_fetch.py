"""The executor-side fetcher over file:// URLs and a missing file."""

from __future__ import annotations

import base64
import datetime as dt
import json

import pytest

from hashlake.sources.fetch import KeyedFetch, fetch_payloads


def test_fetch_reads_files_and_reports_missing(spark, tmp_path):
    # Made-up payload files for two keys; the third key has no file.
    (tmp_path / "income-statement_MARA.json").write_text('[{"symbol":"MARA"}]')
    (tmp_path / "income-statement_RIOT.json").write_text("[]")
    requests = spark.createDataFrame(
        [("income-statement", k, dt.date(2024, 1, 2)) for k in ("MARA", "RIOT", "NONE")],
        "endpoint string, key string, fetch_date date",
    )
    out = fetch_payloads(requests, f"file://{tmp_path}/{{endpoint}}_{{key}}.json", partitions=2)
    got = {r["key"]: (r["status"], r["body"]) for r in out.collect()}
    assert got == {"MARA": (200, '[{"symbol":"MARA"}]'), "RIOT": (200, "[]"), "NONE": (None, None)}


def data_url(text):
    return "data:application/json;base64," + base64.b64encode(text.encode()).decode()


def test_keys_read_like_a_table(spark, tmp_path):
    spark.dataSource.register(KeyedFetch)
    # Made-up answers; the last two addresses can't be read, and the token in one is made up as well.
    bodies = {"a b": '[{"x": 1}]', "ü": "not JSON\n", "empty": ""}
    requests = [["e", k, data_url(b)] for k, b in bodies.items()] + [["e", "gone", "file:///no/such/file?token=hidden"], ["e", "odd", "no address"]]
    table = spark.read.format("keyed_fetch").option("requests", json.dumps(requests)).option("partitions", 2).load()
    assert table.schema.simpleString() == "struct<endpoint:string,key:string,status:int,body:string>"
    assert {tuple(r) for r in table.collect()} == {("e", k, 200, b) for k, b in bodies.items()} | {("e", "gone", None, None), ("e", "odd", None, None)}
    assert table.rdd.getNumPartitions() == 2
    (tmp_path / "e_MARA.json").write_text("[]")
    by_key = spark.read.format("keyed_fetch").option("endpoint", "e").option("keys", "MARA, RIOT").option("url", f"file://{tmp_path}/{{endpoint}}_{{key}}.json").load()
    assert {tuple(r) for r in by_key.collect()} == {("e", "MARA", 200, "[]"), ("e", "RIOT", None, None)}


def test_keyed_fetch_says_what_it_needs(spark):
    spark.dataSource.register(KeyedFetch)
    with pytest.raises(Exception, match="needs the option requests"):
        spark.read.format("keyed_fetch").option("keys", "MARA").load().collect()
