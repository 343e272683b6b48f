"""Each individual step against DuckDB SQL."""

from __future__ import annotations

import json

import pytest

from hashlake.plans import steps


def test_sorted_daily_table_is_in_date_order(spark, sf_dir):
    dates = [r["date"] for r in steps.sort_by_date(spark, sf_dir).collect()]
    assert dates[0] is None and dates[1:] == sorted(dates[1:])


def test_json_records_keep_keys(spark, sf_dir):
    rows = steps.src_json_records(spark, sf_dir).collect()
    assert rows and all(isinstance(json.loads(r["record"]), dict) for r in rows)


def test_fn_hashprice_matches_mart(spark, sf_dir):
    from hashlake.plans.models import network_metrics_frame

    mart = {r["date"]: r["hashprice_usd_per_ph_day"] for r in network_metrics_frame(spark, sf_dir).collect()}
    got = {r["date"]: r["hashprice_usd_per_ph_day"] for r in steps.fn_hashprice(spark, sf_dir).collect()}
    assert got == mart
