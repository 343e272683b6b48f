"""Summaries of the daily hashprice mart: months, trailing averages, halving eras."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashlake.constants import DEFAULT_AS_OF, HALVING_DATES
from hashlake.functions.time import month_start
from hashlake.operators.asof import fan_out_days, trailing_mean
from hashlake.plans.models import NETWORK_METRICS_MART_SQL, network_metrics_frame


def _mart(spark: SparkSession, data_dir: str, as_of: _dt.date) -> DataFrame:
    return network_metrics_frame(spark, data_dir, as_of).withColumnRenamed("hashprice_usd_per_ph_day", "hashprice")


def hashprice_monthly(spark: SparkSession, data_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per calendar month of the mart: days, priced days, mean/min/max
    hashprice and mean close."""
    mart = _mart(spark, data_dir, as_of).where(F.col("date").isNotNull())
    return mart.groupBy(month_start("date").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.count("hashprice").alias("priced_days"),
        F.avg("hashprice").alias("mean_hashprice"),
        F.min("hashprice").alias("min_hashprice"),
        F.max("hashprice").alias("max_hashprice"),
        F.avg("close").alias("mean_close"),
    )


def hashprice_moving_average(spark: SparkSession, data_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Trailing 7- and 30-calendar-day means of the daily hashprice.

    Each priced day is fanned out over the windows it belongs to (7 and 30
    rows), so the windows are equi-join aggregates instead of one window over
    the whole series in a single task.
    """
    mart = _mart(spark, data_dir, as_of).where(F.col("date").isNotNull()).select("date", "hashprice")
    ma7 = trailing_mean(mart, [], "date", "hashprice", 7, "ma_7d")
    ma30 = trailing_mean(mart, [], "date", "hashprice", 30, "ma_30d")
    return mart.join(ma7, "date", "left").join(ma30, "date", "left").select("date", "hashprice", "ma_7d", "ma_30d")


def halving_era_summary(spark: SparkSession, data_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per block-reward era present in the mart: its first and last day, days,
    and mean close, hashrate and hashprice."""
    mart = _mart(spark, data_dir, as_of).where(F.col("date").isNotNull() & F.col("block_reward").isNotNull())
    return mart.groupBy("block_reward").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("days"),
        F.avg("close").alias("mean_close"),
        F.avg("avg_hashrate").alias("mean_hashrate"),
        F.avg("hashprice").alias("mean_hashprice"),
    )


def halving_hashprice_change(
    spark: SparkSession,
    data_dir: str,
    as_of: _dt.date = DEFAULT_AS_OF,
    halvings: Sequence[_dt.date] = HALVING_DATES,
    days: int = 30,
) -> DataFrame:
    """Mean hashprice in the ``days`` days before and from each halving, and
    the change in percent, for halvings with a priced day in that span."""
    mart = _mart(spark, data_dir, as_of).where(F.col("date").isNotNull() & F.col("hashprice").isNotNull())
    dates = spark.createDataFrame([(h,) for h in halvings], "halving_date date")
    span = fan_out_days(dates.withColumn("start", F.date_sub("halving_date", days)), "start", 2 * days, "date")
    joined = span.join(mart.select("date", "hashprice"), "date")
    before = F.avg(F.when(F.col("date") < F.col("halving_date"), F.col("hashprice")))
    after = F.avg(F.when(F.col("date") >= F.col("halving_date"), F.col("hashprice")))
    summary = joined.groupBy("halving_date").agg(before.alias("before"), after.alias("after"))
    change = (F.try_divide(F.col("after"), F.col("before")) - 1) * 100
    return summary.select("halving_date", "before", "after", change.alias("change_pct"))


# --- DuckDB SQL stating the results, used by the tests --------------------
_MART = "WITH " + NETWORK_METRICS_MART_SQL.strip() + ",\nm AS (SELECT * FROM network_metrics WHERE date IS NOT NULL)"

HASHPRICE_MONTHLY_SQL = _MART + """
SELECT date_trunc('month', date)::DATE AS month, count(*) AS days, count(hashprice_usd_per_ph_day) AS priced_days,
       avg(hashprice_usd_per_ph_day) AS mean_hashprice, min(hashprice_usd_per_ph_day) AS min_hashprice,
       max(hashprice_usd_per_ph_day) AS max_hashprice, avg(close) AS mean_close
FROM m GROUP BY 1
"""

HASHPRICE_MOVING_AVERAGE_SQL = _MART + """
SELECT date, hashprice_usd_per_ph_day AS hashprice,
       avg(hashprice_usd_per_ph_day) OVER (ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS ma_7d,
       avg(hashprice_usd_per_ph_day) OVER (ORDER BY date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW) AS ma_30d
FROM m
"""

HALVING_ERA_SUMMARY_SQL = _MART + """
SELECT block_reward, min(date) AS first_date, max(date) AS last_date, count(*) AS days, avg(close) AS mean_close,
       avg(avg_hashrate) AS mean_hashrate, avg(hashprice_usd_per_ph_day) AS mean_hashprice
FROM m WHERE block_reward IS NOT NULL GROUP BY block_reward
"""

HALVING_HASHPRICE_CHANGE_SQL = _MART + """,
h AS (SELECT unnest([DATE '2012-11-28', DATE '2016-07-09', DATE '2020-05-11', DATE '2024-04-20', DATE '2028-05-01'])
             AS halving_date),
s AS (
  SELECT h.halving_date,
         avg(m.hashprice_usd_per_ph_day) FILTER (WHERE m.date < h.halving_date) AS before,
         avg(m.hashprice_usd_per_ph_day) FILTER (WHERE m.date >= h.halving_date) AS after,
         count(m.hashprice_usd_per_ph_day) AS n
  FROM h JOIN m ON m.date >= h.halving_date - 30 AND m.date <= h.halving_date + 29
  GROUP BY h.halving_date
)
SELECT halving_date, before, after, (after / nullif(before, 0) - 1) * 100 AS change_pct FROM s WHERE n > 0
"""
