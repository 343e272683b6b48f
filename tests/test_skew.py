"""A hot feed and a hot timestamp: results stay exact and work is reduced map-side."""

from __future__ import annotations

from pyspark.sql import functions as F

from hashlake.operators.bars import daily_bars


def _skewed(spark, tmp_path):
    # Made-up bars: feed HOT holds a third of all rows, and one of its minutes
    # is repeated 5,000 times; other feeds have one bar per minute.
    hot = spark.range(5000).select(
        F.lit("HOT").alias("market"), F.lit(1713484800.0).alias("Timestamp"),
        F.lit(100.0).alias("Open"), F.lit(101.0).alias("High"), F.lit(99.0).alias("Low"),
        F.lit(100.5).alias("Close"), F.lit(1.0).alias("Volume"),
    )
    hot_rest = spark.range(5000).select(
        F.lit("HOT").alias("market"), (F.lit(1713484860.0) + F.col("id") * 60).alias("Timestamp"),
        F.lit(100.0).alias("Open"), F.lit(102.0).alias("High"), F.lit(98.0).alias("Low"),
        F.lit(100.0).alias("Close"), F.lit(2.0).alias("Volume"),
    )
    cold = spark.range(20000).select(
        F.concat(F.lit("F"), (F.col("id") % 20).cast("string")).alias("market"),
        (F.lit(1713484800.0) + (F.col("id") / 20).cast("long") * 60).alias("Timestamp"),
        F.lit(1.0).alias("Open"), F.lit(1.0).alias("High"), F.lit(1.0).alias("Low"),
        F.lit(1.0).alias("Close"), F.lit(1.0).alias("Volume"),
    )
    folder = str(tmp_path)
    hot.unionByName(hot_rest).unionByName(cold).repartition(12).write.parquet(f"{folder}/minute_bars.parquet")
    return folder


def test_hot_feed_daily_bars_exact_and_partially_aggregated(spark, tmp_path):
    folder = _skewed(spark, tmp_path)
    bars = spark.read.parquet(f"{folder}/minute_bars.parquet")
    daily = daily_bars(bars)
    hot = {r["date"]: r for r in daily.where(F.col("market") == "HOT").collect()}
    first_day = min(hot)
    assert hot[first_day]["open"] == 100.0 and hot[first_day]["high"] == 102.0
    assert sum(r["bars"] for r in hot.values()) == 10000
    assert sum(r["volume"] for r in hot.values()) == 5000 * 1.0 + 5000 * 2.0
    plan = daily._jdf.queryExecution().executedPlan().toString()
    assert "partial_min_by" in plan and "partial_sum" in plan
