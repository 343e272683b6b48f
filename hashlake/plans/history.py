"""How miners' annual income statements changed from snapshot to snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hashlake import schemas
from hashlake.constants import DEFAULT_AS_OF
from hashlake.operators.snapshots import any_null
from hashlake.sources import tables


def statement_versions_from(files: DataFrame) -> DataFrame:
    """Runs of snapshots that hold the same figures of a ``(symbol, date)``, with the time each run was current.

    Repeated rows of a snapshot are merged first, so a window holds one row for each snapshot of a key.  All measures
    are compared, NULL being equal to NULL.
    """
    measures, key = schemas.INCOME_MEASURES, ["symbol", "date"]
    snapshots = files.where(~any_null(key)).groupBy(*key, "fetch_date").agg(*[F.max(m).alias(m) for m in measures])
    in_time = Window.partitionBy(*key).orderBy("fetch_date")
    figures = F.struct(*measures)
    # The first snapshot has none before it, which no figures are equal to.
    changed = ~F.lag(figures).over(in_time).eqNullSafe(figures)
    numbered = snapshots.withColumn("changed", changed.cast("int")).withColumn("version", F.sum("changed").over(in_time).cast("int"))
    shown = ("revenue", "netIncome", "eps")
    versions = numbered.groupBy(*key, "version").agg(
        F.min("fetch_date").alias("valid_from"), F.count(F.lit(1)).alias("snapshots"), *[F.max(m).alias(m) for m in shown]
    )
    following = F.lead("valid_from").over(Window.partitionBy(*key).orderBy("version"))
    return versions.select(*key, "version", "valid_from", following.alias("valid_to"), "snapshots", *shown)


def statement_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each miner's annual income statement and the time it was the current one."""
    return statement_versions_from(tables.income_statement_files(spark, data_dir))


def fundamentals_as_known_from(files: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each miner's latest fiscal year at every month end up to ``as_of``, by what was known then.

    A year's first figures are known from the day they were filed, later ones from the day they were fetched.  Rows are
    reduced to the months that bring news before any window; the months between repeat what was known.
    """
    rows = files.where("symbol IS NOT NULL AND date IS NOT NULL AND fillingDate IS NOT NULL")
    figures, snapshot = ["revenue", "netIncome"], ["symbol", "date", "fetch_date"]
    news = rows.groupBy(*snapshot, F.last_day("fillingDate").alias("filed")).agg(*[F.max(m).alias(m) for m in figures])
    first = F.min("fetch_date").over(Window.partitionBy("symbol", "date"))
    news = news.withColumn("month", F.when(F.col("fetch_date") == first, F.col("filed")).otherwise(F.last_day("fetch_date")))
    # Rows of one snapshot may have been filed in different months: each month knows those up to it.
    so_far = Window.partitionBy(*snapshot).orderBy("month")
    news = news.select(*snapshot, "month", *[F.max(m).over(so_far).alias(m) for m in figures])
    # The newest snapshot of the latest year wins, and of that the figures of its latest month.
    best = F.max(F.struct("date", "fetch_date", "month", *figures))
    by_month = Window.partitionBy("symbol").orderBy("month")
    known = news.groupBy("symbol", "month").agg(best.alias("best"))
    known = known.select("symbol", "month", F.max("best").over(by_month).alias("best"), F.lead("month").over(by_month).alias("next"))
    last = (as_of + dt.timedelta(days=1)).replace(day=1) - dt.timedelta(days=1)
    until = F.least(F.add_months(F.trunc("next", "month"), -1), F.trunc(F.lit(last), "month"))
    months = F.sequence(F.trunc("month", "month"), until, F.expr("INTERVAL 1 MONTH"))
    known = known.where(F.col("month") <= F.lit(last)).select("symbol", F.explode(months).alias("start"), "best")
    return known.withColumn("month_end", F.last_day("start")).select(
        "symbol", "month_end", "best.date", "best.fetch_date", *[f"best.{m}" for m in figures],
        F.date_diff("month_end", "best.date").alias("age_days"),
    )


def fundamentals_as_known(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each miner's latest fiscal year as it was known at every month end, for comparisons without hindsight."""
    return fundamentals_as_known_from(tables.income_statement_files(spark, data_dir), as_of)


# --- DuckDB SQL stating the results, used by the tests ------------------------
STATEMENT_VERSIONS_SQL = f"""WITH snapshots AS (
  SELECT symbol, date, fetch_date, {", ".join(f"max({m}) AS {m}" for m in schemas.INCOME_MEASURES)}
  FROM income_statement_files WHERE symbol IS NOT NULL AND date IS NOT NULL GROUP BY symbol, date, fetch_date
),
marked AS (
  SELECT *, row_number() OVER w = 1 OR {" OR ".join(f"lag({m}) OVER w IS DISTINCT FROM {m}" for m in schemas.INCOME_MEASURES)} AS changed
  FROM snapshots WINDOW w AS (PARTITION BY symbol, date ORDER BY fetch_date)
),
numbered AS (
  SELECT *, CAST(sum(CAST(changed AS INTEGER)) OVER (PARTITION BY symbol, date ORDER BY fetch_date) AS INTEGER) AS version FROM marked
),
versions AS (
  SELECT symbol, date, version, min(fetch_date) AS valid_from, count(*) AS snapshots,
         any_value(revenue) AS revenue, any_value(netIncome) AS netIncome, any_value(eps) AS eps
  FROM numbered GROUP BY symbol, date, version
)
SELECT symbol, date, version, valid_from, lead(valid_from) OVER (PARTITION BY symbol, date ORDER BY version), snapshots,
       revenue, netIncome, eps FROM versions
"""

FUNDAMENTALS_AS_KNOWN_SQL = """
WITH figures AS (
  SELECT symbol, date, fetch_date, revenue, netIncome,
         CASE WHEN fetch_date = min(fetch_date) OVER (PARTITION BY symbol, date) THEN fillingDate ELSE fetch_date END AS known
  FROM income_statement_files WHERE symbol IS NOT NULL AND date IS NOT NULL AND fillingDate IS NOT NULL
),
months AS (
  SELECT last_day(unnest(generate_series(date_trunc('month', min(known)), TIMESTAMP '2025-12-31', INTERVAL 1 MONTH))) AS month_end
  FROM figures
),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY symbol, month_end ORDER BY date DESC, fetch_date DESC) AS place
  FROM figures JOIN months ON known <= month_end
)
SELECT symbol, month_end, date, fetch_date, max(revenue), max(netIncome), CAST(month_end - date AS INTEGER)
FROM ranked WHERE place = 1 GROUP BY symbol, month_end, date, fetch_date
"""
