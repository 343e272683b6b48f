"""Hashprice, block reward and safe ratio expressions."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hashlake.constants import BLOCKS_PER_DAY, HALVING_SCHEDULE, HASHES_PER_PETAHASH


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator``; NULL when either is NULL or the divisor is 0."""
    return F.try_divide(_c(numerator), _c(denominator))


def hashprice(
    close: Column | str,
    block_reward: Column | str,
    avg_hashrate: Column | str,
    blocks_per_day: int = BLOCKS_PER_DAY,
) -> Column:
    """USD earned per PH/s per day: ``((close * reward * blocks) / hashrate) * 1e15``.

    Evaluated in that order in double precision; merging the two constants
    would change the rounding.  A zero hashrate gives NULL, not an error.
    Transaction fees are not included.
    """
    revenue = _c(close) * _c(block_reward) * F.lit(blocks_per_day)
    return F.try_divide(revenue, _c(avg_hashrate)) * F.lit(HASHES_PER_PETAHASH)


def reward_on(
    date_col: Column | str,
    schedule: Sequence[tuple[_dt.date, float]] = HALVING_SCHEDULE,
) -> Column:
    """Block reward of the latest schedule entry on or before the date.

    Dates before the first entry get the first entry's reward (the initial
    subsidy).  The schedule is a handful of constant rows, so this as-of
    lookup is a CASE expression evaluated inside the scan: no join, no shuffle.
    """
    d = _c(date_col)
    ordered = sorted(schedule)
    expr = F.when(d >= F.lit(ordered[-1][0]), F.lit(float(ordered[-1][1])))
    for start, reward in reversed(ordered[:-1]):
        expr = expr.when(d >= F.lit(start), F.lit(float(reward)))
    return F.when(d.isNotNull(), expr.otherwise(F.lit(float(ordered[0][1]))))


def calendar_reward(
    date_col: Column | str,
    as_of: _dt.date,
    schedule: Sequence[tuple[_dt.date, float]] = HALVING_SCHEDULE,
) -> Column:
    """Reward from the daily reward calendar: defined from the first schedule
    day through ``as_of`` inclusive, NULL outside it."""
    d = _c(date_col)
    first = min(schedule)[0]
    inside = (d >= F.lit(first)) & (d <= F.lit(as_of))
    return F.when(inside, reward_on(d, schedule))
