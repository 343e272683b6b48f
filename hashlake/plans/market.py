"""Analytics over every price feed's minute bars.

All jobs read ``minute_bars`` under its declared schema.  Per-feed results
are hash aggregates keyed by (feed, day) or finer, so a hot feed is reduced
map-side before any shuffle.  Where rows must be ordered (gaps, returns),
the ordered groups are per-feed daily rows or per-(feed, day) minutes, whose
sizes are bounded by the calendar, not by the number of input rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hashlake.constants import DEFAULT_AS_OF, MAIN_FEED, SOURCE_BTC
from hashlake.functions.finance import calendar_reward, hashprice, reward_on, safe_divide
from hashlake.functions.time import epoch_to_long, instant_of_epoch
from hashlake.operators.bars import daily_bars, first_last_bars, hourly_bars, main_feed, with_bar_time
from hashlake.plans.models import CALENDAR_REWARD_SQL, HASHRATE_DAILY_SQL, hashrate_daily
from hashlake.sinks.tables import write_split
from hashlake.sinks.warehouse import Warehouse
from hashlake.sources import tables

BAR_COLUMNS = ("market", "Timestamp", "Open", "High", "Low", "Close", "Volume")


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.minute_bars(spark, data_dir)


# --- resampling -------------------------------------------------------------
def daily_bars_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily OHLCV and bar count of every feed by UTC day."""
    return daily_bars(_bars(spark, data_dir)).select(
        "market", "date", "open", "high", "low", "close", "volume", "bars"
    )


def hourly_bars_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly OHLCV and bar count of every feed."""
    return hourly_bars(_bars(spark, data_dir)).select(
        "market", "hour_start", "open", "high", "low", "close", "volume", "bars"
    )


def day_first_last_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last bar time of each feed and day, with first open and last close."""
    return first_last_bars(_bars(spark, data_dir)).select(
        "market", "date", "first_ts", "last_ts", "first_open", "last_close", "bars"
    )


def block_reward_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block reward of every distinct trading day of every feed (as-of lookup
    into the halving schedule, evaluated as an expression)."""
    days = with_bar_time(_bars(spark, data_dir)).where(F.col("date").isNotNull()).select("market", "date").distinct()
    return days.select("market", "date", reward_on("date").alias("block_reward"))


def hashprice_by_market(spark: SparkSession, data_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Daily hashprice of every feed from its own daily close."""
    closes = daily_bars(_bars(spark, data_dir)).select("market", "date", "close")
    return (
        closes.join(hashrate_daily(spark, data_dir), "date", "left")
        .withColumn("block_reward", calendar_reward("date", as_of))
        .select(
            "market", "date", "close", "block_reward", "avg_hashrate",
            hashprice("close", "block_reward", "avg_hashrate").alias("hashprice"),
        )
    )


def consensus_minute_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """One price for each minute: the median of all feeds' last closes in it, with their spread in basis points.

    Each feed counts once for a minute, however many rows it has there, so repeated rows change nothing.  The median is
    taken over feeds, not rows, which bounds what a minute gathers.
    """
    second = F.col("second")
    bars = _bars(spark, data_dir).select("market", epoch_to_long("Timestamp").alias("second"), F.col("Close").alias("close"))
    bars = bars.where("second IS NOT NULL AND close IS NOT NULL").withColumn("minute", second - F.pmod(second, F.lit(60)))
    last = F.max(F.struct("second", "close"))["close"].alias("close")
    closes = bars.groupBy("minute", "market").agg(last)
    minutes = closes.groupBy("minute").agg(
        F.count(F.lit(1)).alias("feeds"),
        F.median("close").alias("price"),
        (F.max("close") - F.min("close")).alias("spread"),
        F.max(F.when(F.col("market") == MAIN_FEED, F.col("close"))).alias("main_close"),
    )
    return minutes.select(
        instant_of_epoch("minute").alias("minute"), "feeds", "price",
        (safe_divide("spread", "price") * 10000).alias("spread_bps"), "main_close",
    )


# --- data quality -----------------------------------------------------------
def minute_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and day: rows, distinct minutes, repeated stamps, missing
    minutes of the 1,440 and rows with any NULL bar value.

    One aggregation per (feed, day): the distinct seconds and minutes are
    collected as sets, which a UTC day bounds at 86,400 and 1,440 values
    however many copies of a bar arrive, and copies collapse map-side.
    """
    timed = with_bar_time(_bars(spark, data_dir)).where(F.col("t").isNotNull())
    any_null = F.col("Open").isNull() | F.col("High").isNull() | F.col("Low").isNull()
    any_null = any_null | F.col("Close").isNull() | F.col("Volume").isNull()
    minutes = F.size(F.collect_set(F.floor(F.col("t") / 60))).cast("long")
    return timed.groupBy("market", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        minutes.alias("minutes"),
        (F.count(F.lit(1)) - F.size(F.collect_set("t"))).alias("repeated"),
        (F.lit(1440) - minutes).alias("missing"),
        F.count_if(any_null).alias("incomplete"),
    )


def bar_rejection_reason() -> F.Column:
    """First failing bar law of a row, or NULL for a valid bar."""
    values = ("Open", "High", "Low", "Close", "Volume")
    missing = F.lit(False)
    for v in values:
        missing = missing | F.col(v).isNull()
    out_of_range = (F.col("Open") < F.col("Low")) | (F.col("Open") > F.col("High"))
    out_of_range = out_of_range | (F.col("Close") < F.col("Low")) | (F.col("Close") > F.col("High"))
    return (
        F.when(F.col("Timestamp").isNull(), F.lit("no_time"))
        .when(missing, F.lit("missing_value"))
        .when(F.col("High") < F.col("Low"), F.lit("high_below_low"))
        .when(out_of_range, F.lit("out_of_range"))
        .when(F.col("Volume") < 0, F.lit("negative_volume"))
    )


def bar_sanity_quarantine(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Write valid bars to a clean table and the others, with the first
    broken law, to a quarantine table; return the quarantine."""
    wh = warehouse or Warehouse.for_run(spark, "barcheck")
    annotated = _bars(spark, data_dir).withColumn("reason", bar_rejection_reason())
    _, quarantine = write_split(
        annotated, wh, SOURCE_BTC, "minute_bars_clean", "minute_bars_quarantine",
        F.col("reason").isNotNull(), BAR_COLUMNS, (*BAR_COLUMNS, "reason"),
    )
    return quarantine


def duplicate_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed timestamps held by two or more rows, with the number of copies and
    of distinct value tuples (NULL equal to NULL)."""
    bars = _bars(spark, data_dir).where(F.col("Timestamp").isNotNull())
    versions = bars.groupBy(*BAR_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy("market", "Timestamp")
        .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("copies") >= 2)
    )


def minute_gaps(spark: SparkSession, data_dir: str, min_missing: int = 60) -> DataFrame:
    """Outages: consecutive bar minutes of a feed at least ``min_missing``
    minutes apart.

    Each (feed, day) is reduced to its sorted distinct minutes, at most 1,440
    values whatever the number of rows (duplicates are dropped map-side), and
    gaps inside the day are read off that array.  Gaps across midnight come
    from a one-row-per-day summary ordered per feed, so no feed is ever
    ordered row by row in one task.
    """
    timed = with_bar_time(_bars(spark, data_dir)).where(F.col("t").isNotNull())
    m = F.floor(F.col("t") / 60)
    per_day = timed.groupBy("market", F.floor(m / 1440).alias("day")).agg(
        F.array_sort(F.collect_set(m)).alias("ms")
    )
    steps = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("ms") - 1, F.lit(1))),
        lambda i: F.struct(F.element_at("ms", i).alias("a"), F.element_at("ms", i + 1).alias("b")),
    )
    within = per_day.where(F.size("ms") > 1).select("market", F.inline(steps))
    edges = per_day.select("market", "day", F.element_at("ms", 1).alias("first_m"), F.element_at("ms", -1).alias("last_m"))
    across = edges.select(
        "market",
        F.lag("last_m").over(Window.partitionBy("market").orderBy("day")).alias("a"),
        F.col("first_m").alias("b"),
    ).where(F.col("a").isNotNull())
    missing = F.col("b") - F.col("a") - 1
    return within.unionByName(across).where(missing >= min_missing).select(
        "market",
        instant_of_epoch((F.col("a") + 1) * 60).alias("gap_start"),
        instant_of_epoch(F.col("b") * 60).alias("gap_end"),
        missing.cast("long").alias("missing_minutes"),
    )


def cross_market_basis(spark: SparkSession, data_dir: str, main: str = MAIN_FEED) -> DataFrame:
    """Each feed's daily close against the main feed's, in basis points."""
    closes = daily_bars(_bars(spark, data_dir)).select("market", "date", "close").where(F.col("close").isNotNull())
    main_closes = closes.where((F.col("market") == main) & (F.col("close") != 0)).select(
        "date", F.col("close").alias("main_close")
    )
    return (
        closes.where(F.col("market") != main)
        .join(main_closes, "date")
        .select(
            "market", "date", "close", "main_close",
            ((F.col("close") / F.col("main_close") - 1) * 10000).alias("basis_bps"),
        )
    )


def intraday_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars and mean volume of the main feed by minute of the UTC day."""
    timed = with_bar_time(main_feed(_bars(spark, data_dir))).where(F.col("t").isNotNull())
    return (
        timed.groupBy(F.floor(F.pmod(F.col("t"), F.lit(86400)) / 60).cast("int").alias("minute_of_day"))
        .agg(F.count(F.lit(1)).alias("bars"), F.avg("Volume").alias("mean_volume"))
    )


def daily_returns_volatility(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Daily log return of every feed's close and its trailing ``days``-day
    sample standard deviation (calendar window, current day included)."""
    closes = daily_bars(_bars(spark, data_dir)).select("market", "date", "close")
    by_feed = Window.partitionBy("market").orderBy("day")
    prev = closes.withColumn("day", F.unix_date("date")).withColumn(
        "prev_day", F.lag("day").over(by_feed)
    ).withColumn("prev_close", F.lag("close").over(by_feed))
    valid = (F.col("prev_day") == F.col("day") - 1) & (F.col("close") > 0) & (F.col("prev_close") > 0)
    returns = prev.withColumn("log_return", F.when(valid, F.log(F.col("close") / F.col("prev_close"))))
    trailing = by_feed.rangeBetween(-(days - 1), 0)
    return returns.select(
        "market", "date", "close", "log_return", F.stddev_samp("log_return").over(trailing).alias("vol_30d")
    )


def approx_daily_price_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of each feed's minute closes per
    day (a mergeable sketch per group, rank error about n / ``accuracy``)."""
    timed = with_bar_time(_bars(spark, data_dir)).where(F.col("t").isNotNull() & F.col("Close").isNotNull())
    q = F.percentile_approx("Close", [0.5, 0.95], accuracy)
    return (
        timed.groupBy("market", "date")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("market", "date", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))
    )


def approx_distinct_feeds_per_day(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of feeds with a bar on each UTC day (HyperLogLog++)."""
    timed = with_bar_time(_bars(spark, data_dir)).where(F.col("t").isNotNull())
    return timed.groupBy("date").agg(F.approx_count_distinct("market", rsd).alias("feeds"))


# --- DuckDB SQL stating the results, used by the tests --------------------
_TIMED_SQL = """timed AS (
    SELECT *, CAST(round("Timestamp") AS BIGINT) AS t,
           (DATE '1970-01-01' + CAST(floor(CAST(round("Timestamp") AS BIGINT) / 86400.0) AS INTEGER)) AS date
    FROM minute_bars WHERE "Timestamp" IS NOT NULL
)"""

_DAILY_SQL = _TIMED_SQL + """,
daily AS (
    SELECT market, date, arg_min_null("Open", "Timestamp") AS open, max(High) AS high, min(Low) AS low,
           arg_max_null("Close", "Timestamp") AS close, sum(Volume) AS volume, count(*) AS bars
    FROM timed GROUP BY market, date
)"""

DAILY_BARS_BY_MARKET_SQL = "WITH " + _DAILY_SQL + "\nSELECT * FROM daily"

HOURLY_BARS_BY_MARKET_SQL = "WITH " + _TIMED_SQL + """
SELECT market, to_timestamp(floor(t / 3600.0) * 3600) AS hour_start,
       arg_min_null("Open", "Timestamp") AS open, max(High) AS high, min(Low) AS low,
       arg_max_null("Close", "Timestamp") AS close, sum(Volume) AS volume, count(*) AS bars
FROM timed GROUP BY market, floor(t / 3600.0)
"""

DAY_FIRST_LAST_BARS_SQL = "WITH " + _TIMED_SQL + """
SELECT market, date, min(t) AS first_ts, max(t) AS last_ts, arg_min_null("Open", "Timestamp") AS first_open,
       arg_max_null("Close", "Timestamp") AS last_close, count(*) AS bars
FROM timed GROUP BY market, date
"""

REWARD_ON_SQL = """CASE WHEN {d} >= DATE '2028-05-01' THEN 1.5625 WHEN {d} >= DATE '2024-04-20' THEN 3.125
    WHEN {d} >= DATE '2020-05-11' THEN 6.25 WHEN {d} >= DATE '2016-07-09' THEN 12.5
    WHEN {d} >= DATE '2012-11-28' THEN 25.0 ELSE 50.0 END::DOUBLE"""

BLOCK_REWARD_ASOF_SQL = "WITH " + _TIMED_SQL + """
SELECT market, date, """ + REWARD_ON_SQL.format(d="date") + """ AS block_reward
FROM (SELECT DISTINCT market, date FROM timed)
"""

MINUTE_COVERAGE_SQL = "WITH " + _TIMED_SQL + """
SELECT market, date, count(*) AS rows, count(DISTINCT floor(t / 60.0)) AS minutes,
       count(*) - count(DISTINCT t) AS repeated, 1440 - count(DISTINCT floor(t / 60.0)) AS missing,
       count(*) FILTER (WHERE "Open" IS NULL OR High IS NULL OR Low IS NULL OR "Close" IS NULL OR Volume IS NULL)
         AS incomplete
FROM timed GROUP BY market, date
"""

BAR_SANITY_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT market, "Timestamp", "Open", High, Low, "Close", Volume,
    CASE WHEN "Timestamp" IS NULL THEN 'no_time'
         WHEN "Open" IS NULL OR High IS NULL OR Low IS NULL OR "Close" IS NULL OR Volume IS NULL THEN 'missing_value'
         WHEN High < Low THEN 'high_below_low'
         WHEN "Open" < Low OR "Open" > High OR "Close" < Low OR "Close" > High THEN 'out_of_range'
         WHEN Volume < 0 THEN 'negative_volume' END AS reason
  FROM minute_bars) WHERE reason IS NOT NULL
"""

DUPLICATE_MINUTES_SQL = """
WITH v AS (
  SELECT market, "Timestamp", count(*) AS n FROM minute_bars WHERE "Timestamp" IS NOT NULL
  GROUP BY market, "Timestamp", "Open", High, Low, "Close", Volume
)
SELECT market, "Timestamp", sum(n)::BIGINT AS copies, count(*) AS versions
FROM v GROUP BY market, "Timestamp" HAVING sum(n) >= 2
"""

MINUTE_GAPS_SQL = "WITH " + _TIMED_SQL + """,
m AS (SELECT DISTINCT market, CAST(floor(t / 60.0) AS BIGINT) AS m FROM timed),
p AS (SELECT market, lag(m) OVER (PARTITION BY market ORDER BY m) AS a, m AS b FROM m)
SELECT market, to_timestamp((a + 1) * 60) AS gap_start, to_timestamp(b * 60) AS gap_end,
       b - a - 1 AS missing_minutes
FROM p WHERE a IS NOT NULL AND b - a - 1 >= 60
"""

CROSS_MARKET_BASIS_SQL = "WITH " + _DAILY_SQL + """
SELECT d.market, d.date, d.close, m.close AS main_close, (d.close / m.close - 1) * 10000 AS basis_bps
FROM daily d JOIN daily m ON m.market = 'BTCUSD' AND m.date = d.date
WHERE d.market <> 'BTCUSD' AND d.close IS NOT NULL AND m.close IS NOT NULL AND m.close <> 0
"""

INTRADAY_VOLUME_PROFILE_SQL = "WITH " + _TIMED_SQL + """
SELECT CAST(floor((t % 86400) / 60.0) AS INTEGER) AS minute_of_day, count(*) AS bars, avg(Volume) AS mean_volume
FROM timed WHERE market = 'BTCUSD' GROUP BY 1
"""

DAILY_RETURNS_VOLATILITY_SQL = "WITH " + _DAILY_SQL + """,
r AS (
  SELECT market, date, close,
         CASE WHEN lag(date) OVER w = date - 1 AND close > 0 AND lag(close) OVER w > 0
              THEN ln(close / lag(close) OVER w) END AS log_return
  FROM daily WINDOW w AS (PARTITION BY market ORDER BY date)
)
SELECT market, date, close, log_return,
       stddev_samp(log_return) OVER (PARTITION BY market ORDER BY date
                                     RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW) AS vol_30d
FROM r
"""

HASHPRICE_BY_MARKET_SQL = "WITH " + _DAILY_SQL + "," + HASHRATE_DAILY_SQL.lstrip() + """,
priced AS (
  SELECT d.market, d.date, d.close, """ + CALENDAR_REWARD_SQL.format(d="d.date") + """ AS block_reward,
         h.avg_hashrate
  FROM daily d LEFT JOIN hr_daily h ON d.date = h.date
)
SELECT *, ((close * block_reward * 144) / nullif(avg_hashrate, 0)) * 1e15 AS hashprice FROM priced
"""

CONSENSUS_MINUTE_PRICE_SQL = """
WITH bars AS (
  SELECT market, TRY_CAST(round("Timestamp") AS BIGINT) AS second, "Close" AS close FROM minute_bars WHERE "Close" IS NOT NULL
),
closes AS (
  SELECT CAST(floor(second / 60.0) AS BIGINT) AS minute, market, arg_max(close, (second, close)) AS close
  FROM bars WHERE second IS NOT NULL GROUP BY ALL
)
SELECT make_timestamp(minute * 60000000), count(*), median(close),
       (max(close) - min(close)) / nullif(median(close), 0) * 10000, max(close) FILTER (WHERE market = 'BTCUSD')
FROM closes GROUP BY minute
"""
