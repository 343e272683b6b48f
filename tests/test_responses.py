"""Response checks, payload parsing, manifests, audits and hashrate analytics."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from hashlake.plans import responses
from hashlake.sinks.warehouse import Warehouse


def test_split_records_keep_every_member(spark, sf_dir, duck):
    got = {
        (r["response_id"], r["idx"]): json.loads(r["record"])
        for r in responses.split_array_payloads(spark, sf_dir).collect()
    }
    expected = {(r[0], r[3]): json.loads(r[4]) for r in duck.execute(responses.SPLIT_ARRAY_PAYLOADS_SQL).fetchall()}
    assert got == expected


def test_quarantine_holds_rejected_with_body(spark, sf_dir):
    wh = Warehouse.for_run(spark, "t")
    checks = responses.response_checks(spark, sf_dir, wh)
    quarantine = wh.read("other_src", "api_responses_quarantine")
    assert quarantine.count() == checks.where(~F.col("ok")).count() > 0
    assert set(r[0] for r in quarantine.select("reason").distinct().collect()) <= {"status", "body", "shape"}


def test_checks_on_made_up_bodies(spark, tmp_path):
    # Made-up responses covering each outcome.
    rows = [
        (1, "hashrate", "all", 500, '{"hashrates":[]}', "status"),
        (2, "hashrate", "all", 200, None, "body"),
        (3, "hashrate", "all", 200, '{"hashrates":[{"timestamp":1', "body"),
        (4, "hashrate", "all", 200, '{"error":"x"}', "shape"),
        (5, "income-statement", "MARA", 200, '{"Error Message":"x"}', "shape"),
        (6, "income-statement", "MARA", 200, "[]", None),
        (7, "hashrate", "1m", 200, '{"hashrates":[{"timestamp":1,"avgHashrate":8e20}]}', None),
        (8, "historical-price-eod", "USDCAD", 200, "Too Many Requests", "body"),
    ]
    df = spark.createDataFrame(
        [(i, e, k, None, None, s, b) for i, e, k, s, b, _ in rows],
        "response_id bigint, endpoint string, key string, fetch_date date, fetched_at timestamp, status int, "
        "body string",
    )
    got = {r["response_id"]: r["reason"] for r in responses.checked_responses(df).collect()}
    assert got == {i: reason for i, *_, reason in rows}


def test_guard_passes_usable_and_fails_on_the_first_bad_response(spark):
    # Made-up responses: two usable, then one with a failed status.
    ddl = ("response_id bigint, endpoint string, key string, fetch_date date, fetched_at timestamp, "
           "status int, body string")
    good = [(1, "income-statement", "MARA", None, None, 200, "[]"),
            (2, "hashrate", "all", None, None, 200, '{"hashrates":[]}')]
    ok = responses.require_usable(spark.createDataFrame(good, ddl))
    assert ok.count() == 2 and "reason" not in ok.columns
    bad = spark.createDataFrame(good + [(3, "income-statement", "RIOT", None, None, 500, None)], ddl)
    with pytest.raises(Exception, match="unusable response 3"):
        responses.require_usable(bad).select("response_id").collect()
