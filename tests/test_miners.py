"""Miners' economics, statement versions and difficulty epochs against SQL and on made-up rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from hashlake import schemas
from hashlake.plans import history


def day(text):
    return dt.date.fromisoformat(text)


def test_returning_figures_start_a_new_version(spark):
    rows = [("2024-01-01", 5.0, None), ("2024-02-01", 5.0, None), ("2024-03-01", 6.0, None), ("2024-04-01", 5.0, None), ("2024-04-01", None, None), ("2024-05-01", 5.0, 1.0)]
    files = spark.createDataFrame([("AAA", day("2023-12-31"), day(f), r, e) for f, r, e in rows], "symbol string, date date, fetch_date date, revenue double, eps double")
    files = files.withColumns({m: F.lit(None).cast("double") for m in schemas.INCOME_MEASURES if m not in files.columns})
    got = history.statement_versions_from(files).orderBy("version").collect()
    assert [(r.version, str(r.valid_from), r.valid_to and str(r.valid_to), r.snapshots, r.revenue) for r in got] == [
        (1, "2024-01-01", "2024-03-01", 2, 5.0), (2, "2024-03-01", "2024-04-01", 1, 6.0), (3, "2024-04-01", "2024-05-01", 1, 5.0), (4, "2024-05-01", None, 1, 5.0),
    ]
