"""CSV and NDJSON readers for landed files."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from hashlake.constants import SNAPSHOT_PREFIXES


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """CSV with one header row.  Without a schema the types are inferred;
    with one, the header must name the declared columns, and a malformed
    line fails the read."""
    reader = spark.read.option("header", True).option("mode", "FAILFAST").option("timeZone", "UTC")
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).option("enforceSchema", False).csv(path)


def read_ndjson_snapshot(
    spark: SparkSession,
    root: str,
    endpoint: str,
    fetch_date: _dt.date,
    schema: str,
    layout: str = "partitioned",
) -> DataFrame:
    """All keys' landed records of one endpoint and fetch date, under the
    declared schema.  A missing snapshot folder or a malformed line fails the
    read; unknown members are ignored and missing ones read as NULL.  Text
    timestamps are read as UTC whatever the session time zone.

    ``layout`` is ``"partitioned"`` for folders written by
    :func:`hashlake.sinks.files.land_ndjson`
    (``endpoint=<e>/fetch_date=<d>/key=<k>/``), or ``"dated"`` for files named
    ``<prefix>/<yyyy-MM-dd>/<key>.ndjson`` with the endpoint's landing prefix.
    """
    if layout == "dated":
        path = f"{root.rstrip('/')}/{SNAPSHOT_PREFIXES[endpoint]}/{fetch_date.isoformat()}/*.ndjson"
    elif layout == "partitioned":
        path = f"{root.rstrip('/')}/endpoint={endpoint}/fetch_date={fetch_date.isoformat()}"
    else:
        raise ValueError(f"unknown landing layout {layout!r}")
    # Timestamps in the records (acceptedDate) are UTC wall-clock text.
    return spark.read.schema(schema).option("mode", "FAILFAST").option("timeZone", "UTC").json(path)
