"""Operators over dated snapshots keyed by ``(symbol, date)``.

A key's history is the union of every snapshot that carried it.  The
insert-only loads keep the earliest snapshot's rows of each key; analytics
look at earliest versus latest versions.  Both are expressed as hash
aggregates keyed by the snapshot key plus semi joins, never as windows, so a
key repeated in a large share of all rows is reduced map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATEMENT_KEYS = ("symbol", "date")


def any_null(keys: Sequence[str]) -> Column:
    """True when any key column is NULL."""
    out = F.col(keys[0]).isNull()
    for k in keys[1:]:
        out = out | F.col(k).isNull()
    return out


def earliest_snapshot_rows(
    rows: DataFrame,
    keys: Sequence[str] = STATEMENT_KEYS,
    snapshot_col: str = "fetch_date",
    null_keys_match: bool = False,
) -> DataFrame:
    """Every row of each key's earliest snapshot, repeats within it kept.

    This is what loading the snapshots one at a time, oldest first, into an
    insert-new table leaves behind.  With ``null_keys_match=False`` a key with
    a NULL part never matches anything, so all such rows are kept; with
    ``True`` NULL parts compare equal and are treated like any other key.
    """
    first = rows
    if not null_keys_match:
        first = rows.where(~any_null(keys))
    first = first.groupBy(*keys).agg(F.min(snapshot_col).alias(snapshot_col))
    cond = None
    for k in (*keys, snapshot_col):
        c = rows[k].eqNullSafe(first[k])
        cond = c if cond is None else cond & c
    kept = rows.join(first, cond, "left_semi")
    if null_keys_match:
        return kept
    return kept.unionByName(rows.where(any_null(keys)))


def one_row_per_key(rows: DataFrame, keys: Sequence[str] = STATEMENT_KEYS) -> DataFrame:
    """Drop rows with a NULL key part and keep one whole row per key."""
    return rows.where(~any_null(keys)).dropDuplicates(list(keys))


def latest_value(
    rows: DataFrame, value: str, keys: Sequence[str] = STATEMENT_KEYS, snapshot_col: str = "fetch_date"
) -> DataFrame:
    """``value`` of a row of each key's latest snapshot."""
    return rows.groupBy(*keys).agg(F.max_by(value, snapshot_col).alias(value))


def first_and_last(
    rows: DataFrame, values: Sequence[str], keys: Sequence[str] = STATEMENT_KEYS, snapshot_col: str = "fetch_date"
) -> DataFrame:
    """Per key: first and last snapshot dates and a whole row of each."""
    record = F.struct(*values)
    return rows.groupBy(*keys).agg(
        F.min(snapshot_col).alias("first_fetch"),
        F.max(snapshot_col).alias("last_fetch"),
        F.min_by(record, snapshot_col).alias("first"),
        F.max_by(record, snapshot_col).alias("last"),
    )
