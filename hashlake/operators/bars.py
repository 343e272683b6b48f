"""Resampling of minute bars into daily and hourly OHLCV bars.

Open and close are picked with ``min_by``/``max_by`` inside one hash
aggregation.  That plans as a partial aggregate on every map task followed by
a final aggregate after one shuffle on the group key, so a feed or a day that
holds a large share of all rows is collapsed map-side before it moves, and no
sort or window is needed.  Ranking every row per day (the textbook
rank-then-pick form) would shuffle and sort every minute row twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashlake.constants import MAIN_FEED
from hashlake.functions.time import epoch_to_long, hour_start, utc_date

BAR_VALUES = ("Open", "High", "Low", "Close", "Volume")


def main_feed(bars: DataFrame, market: str = MAIN_FEED) -> DataFrame:
    """Rows of one feed; the label is compared exactly (case and spaces count)."""
    return bars.where(F.col("market") == F.lit(market))


def with_bar_time(bars: DataFrame, ts_col: str = "Timestamp") -> DataFrame:
    """Add ``t`` (whole epoch seconds, halves away from zero) and its UTC ``date``."""
    return bars.withColumn("t", epoch_to_long(ts_col)).withColumn("date", utc_date("t"))


def _order_key(ts_col: str) -> Column:
    # Ordering by the stored time orders rows exactly as the rounded second
    # does, and also orders two stamps that round to the same second.
    return F.col(ts_col).cast("double")


def _first_value(value: str, ts_col: str) -> Column:
    # Rows without a time have no order; their group takes the row with the
    # smallest value, which keeps the pick repeatable across runs.
    return F.coalesce(F.min_by(value, _order_key(ts_col)), F.min(F.when(F.col(ts_col).isNull(), F.col(value))))


def _last_value(value: str, ts_col: str) -> Column:
    return F.coalesce(F.max_by(value, _order_key(ts_col)), F.max(F.when(F.col(ts_col).isNull(), F.col(value))))


def ohlcv_aggregates(ts_col: str = "Timestamp", with_bars: bool = True) -> list[Column]:
    """Aggregates of one bar: open/close of the earliest/latest row (NULL kept
    when that row's value is NULL), max high, min low, summed volume."""
    aggs = [
        _first_value("Open", ts_col).alias("open"),
        F.max("High").alias("high"),
        F.min("Low").alias("low"),
        _last_value("Close", ts_col).alias("close"),
        F.sum("Volume").alias("volume"),
    ]
    if with_bars:
        aggs.append(F.count(F.lit(1)).alias("bars"))
    return aggs


def daily_bars(
    bars: DataFrame,
    keys: Sequence[str] = ("market",),
    ts_col: str = "Timestamp",
    keep_null_time: bool = False,
    with_bars: bool = True,
) -> DataFrame:
    """Daily OHLCV per ``keys`` and UTC day of the rounded time.

    Rows whose time is NULL are left out unless ``keep_null_time`` is set, in
    which case they form one NULL-date bar per key.
    """
    timed = with_bar_time(bars, ts_col)
    if not keep_null_time:
        timed = timed.where(F.col("t").isNotNull())
    return timed.groupBy(*keys, "date").agg(*ohlcv_aggregates(ts_col, with_bars))


def hourly_bars(bars: DataFrame, keys: Sequence[str] = ("market",), ts_col: str = "Timestamp") -> DataFrame:
    """Hourly OHLCV per ``keys``; ``hour_start`` is the UTC instant of the hour."""
    timed = with_bar_time(bars, ts_col).where(F.col("t").isNotNull())
    return (
        timed.groupBy(*keys, F.floor(F.col("t") / 3600).alias("hour"))
        .agg(*ohlcv_aggregates(ts_col))
        .withColumn("hour_start", hour_start(F.col("hour") * 3600))
        .drop("hour")
    )


def first_last_bars(bars: DataFrame, keys: Sequence[str] = ("market",), ts_col: str = "Timestamp") -> DataFrame:
    """Per key and UTC day: first and last rounded time, the first open, the
    last close and the number of rows."""
    timed = with_bar_time(bars, ts_col).where(F.col("t").isNotNull())
    k = _order_key(ts_col)
    return timed.groupBy(*keys, "date").agg(
        F.min("t").alias("first_ts"),
        F.max("t").alias("last_ts"),
        F.min_by("Open", k).alias("first_open"),
        F.max_by("Close", k).alias("last_close"),
        F.count(F.lit(1)).alias("bars"),
    )
