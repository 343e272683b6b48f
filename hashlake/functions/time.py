"""Epoch and calendar arithmetic that never depends on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_to_long(col: Column | str) -> Column:
    """Round a floating epoch to whole seconds, halves away from zero.

    A plain cast would truncate (86399.5 -> 86399, the previous day); Spark's
    ``round`` on doubles rounds half up in magnitude, so 1713571199.5 becomes
    1713571200.  Non-finite values give NULL instead of failing the job.
    """
    return F.round(_c(col)).try_cast("long")


def utc_date(epoch_seconds: Column | str) -> Column:
    """UTC calendar day of an epoch in seconds, by integer arithmetic."""
    days = F.floor(_c(epoch_seconds) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def hour_start(epoch_seconds: Column | str) -> Column:
    """Instant of the start of the UTC hour holding the epoch."""
    return F.timestamp_seconds(F.floor(_c(epoch_seconds) / F.lit(SECONDS_PER_HOUR)) * SECONDS_PER_HOUR)


def epoch_of_date(date_col: Column | str) -> Column:
    """Epoch seconds of 00:00 UTC on a date."""
    return F.unix_date(_c(date_col)).cast("long") * SECONDS_PER_DAY


def month_start(date_col: Column | str) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(_c(date_col), "month")


def instant_of_epoch(epoch_seconds: Column | str) -> Column:
    """Epoch seconds as a TIMESTAMP instant."""
    return F.timestamp_seconds(_c(epoch_seconds))
