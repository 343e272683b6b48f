"""Landing paths of dated snapshots."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hashlake.constants import SNAPSHOT_PREFIXES


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def snapshot_prefix(endpoint: Column | str) -> Column:
    """Landing prefix of a snapshot endpoint; NULL for other endpoints."""
    e = _c(endpoint)
    expr = None
    for name, prefix in SNAPSHOT_PREFIXES.items():
        expr = F.when(e == F.lit(name), F.lit(prefix)) if expr is None else expr.when(e == F.lit(name), F.lit(prefix))
    return expr


def snapshot_path(prefix: Column | str, fetch_date: Column | str, key: Column | str) -> Column:
    """``<prefix>/<yyyy-MM-dd>/<key>.ndjson`` for a fetch date and key."""
    return F.format_string("%s/%s/%s.ndjson", _c(prefix), F.date_format(_c(fetch_date), "yyyy-MM-dd"), _c(key))
