"""Checks and repairs of landed annual statements, before miners are compared by them."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hashlake.constants import STAGING_STATEMENTS
from hashlake.sinks.warehouse import Warehouse
from hashlake.sources import tables

CIK_LENGTH = 10

# Totals and what they are made up of.
INCOME_IDENTITIES = {
    "grossProfit": "revenue - costOfRevenue",
    "netIncome": "incomeBeforeTax - incomeTaxExpense",
}
BALANCE_IDENTITIES = {
    "totalCurrentAssets": "cashAndShortTermInvestments + netReceivables + inventory + otherCurrentAssets",
    "totalAssets": "totalCurrentAssets + totalNonCurrentAssets",
    "totalLiabilitiesAndTotalEquity": "totalLiabilities + totalEquity",
    "netDebt": "totalDebt - cashAndCashEquivalents",
}


# --- totals -----------------------------------------------------------------
def broken_identities(rows: DataFrame, statement: str, identities: dict[str, str], tolerance: float = 1.0) -> DataFrame:
    """One row for each total that is more than ``tolerance`` away from its parts; a NULL on either side proves nothing."""
    checks = [
        F.struct(F.lit(field).alias("field"), F.col(field).alias("reported"), F.expr(parts).alias("expected"))
        for field, parts in identities.items()
    ]
    failed = F.filter(F.array(*checks), lambda c: F.abs(c["reported"] - c["expected"]) > tolerance)
    return rows.select(F.lit(statement).alias("statement"), "fetch_date", "symbol", "date", F.inline(failed))


def statement_identity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed statements whose totals contradict their own parts, one row for each failed check."""
    income = broken_identities(tables.income_statement_files(spark, data_dir), "income", INCOME_IDENTITIES)
    return income.unionByName(broken_identities(tables.balance_sheet_files(spark, data_dir), "balance", BALANCE_IDENTITIES))


# --- keys -------------------------------------------------------------------
def _clean_symbol(symbol: Column) -> Column:
    return F.nullif(F.translate(F.trim(symbol), ascii_lowercase, ascii_uppercase), F.lit(""))


def _clean_cik(cik: Column) -> Column:
    # ``lpad`` would also cut longer numbers.
    padded = F.when(F.length(cik) < CIK_LENGTH, F.lpad(cik, CIK_LENGTH, "0")).otherwise(cik)
    return F.when(cik != "", padded)


def _only_value(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The ``value`` of each key that has exactly one, as ``found``; NULLs count neither as keys nor as values."""
    return (
        rows.dropna(subset=[*keys, value]).groupBy(*keys).agg(F.min(value).alias("found"), F.max(value).alias("_other"))
        .where("found = _other").drop("_other")
    )


def repaired_keys(income: DataFrame, balance: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both statement tables with ``symbol``, ``date`` and ``cik`` repaired, and ``repaired``, true where that changed a row.

    Symbols and company numbers are first brought to one form.  A missing symbol then comes from the company number and a
    missing date from symbol and fiscal year, wherever the rows of both tables agree on a single value.
    """
    keys = ["symbol", "date", "cik"]
    both = [
        rows.withColumns({**{f"_{k}": F.col(k) for k in keys}, "symbol": _clean_symbol(F.col("symbol")), "cik": _clean_cik(F.col("cik"))})
        for rows in (income, balance)
    ]
    for value, by in (("symbol", ["cik"]), ("date", ["symbol", "calendarYear"])):
        # One row for each company or fiscal year, which Spark broadcasts while that is small.
        known = [rows.select(*by, value) for rows in both]
        found = _only_value(known[0].unionByName(known[1]), by, value)
        both = [rows.join(found, by, "left").withColumn(value, F.coalesce(value, "found")).drop("found") for rows in both]
    changed = ~(F.struct(*keys).eqNullSafe(F.struct(*[F.col(f"_{k}").alias(k) for k in keys])))
    done = [rows.withColumn("repaired", changed) for rows in both]
    return done[0].select(*income.columns, "repaired"), done[1].select(*balance.columns, "repaired")


def repair_statement_keys(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Store both statement tables with repaired keys and return every row's keys.

    The stored tables keep all other columns and mark the rows that were repaired.
    """
    wh = warehouse or Warehouse.for_run(spark, "repairs")
    income, balance = repaired_keys(tables.income_statement_files(spark, data_dir), tables.balance_sheet_files(spark, data_dir))
    stored = {
        "income": wh.replace(income, STAGING_STATEMENTS, "income_statement_repaired"),
        "balance": wh.replace(balance, STAGING_STATEMENTS, "balance_sheet_repaired"),
    }
    shown = [
        rows.select(F.lit(name).alias("statement"), "fetch_date", "date", "symbol", "cik", "repaired") for name, rows in stored.items()
    ]
    return shown[0].unionByName(shown[1])


# --- DuckDB SQL stating the results, used by the tests --------------------
STATEMENT_IDENTITY_CHECKS_SQL = "\nUNION ALL ".join(
    f"SELECT '{statement}', fetch_date, symbol, date, '{field}', {field}, {parts} FROM {table} WHERE abs({field} - ({parts})) > 1"
    for statement, table, identities in (
        ("income", "income_statement_files", INCOME_IDENTITIES), ("balance", "balance_sheet_files", BALANCE_IDENTITIES)
    )
    for field, parts in identities.items()
)

REPAIR_STATEMENT_KEYS_SQL = f"""
WITH landed AS (
  SELECT 'income' AS statement, fetch_date, date, symbol, cik, calendarYear FROM income_statement_files
  UNION ALL SELECT 'balance', fetch_date, date, symbol, cik, calendarYear FROM balance_sheet_files
),
cleaned AS (
  SELECT *, nullif(translate(trim(symbol, ' '), '{ascii_lowercase}', '{ascii_uppercase}'), '') AS s,
         CASE WHEN length(cik) BETWEEN 1 AND 9 THEN lpad(cik, 10, '0') ELSE nullif(cik, '') END AS c FROM landed
),
companies AS (SELECT c, any_value(s) AS found FROM cleaned WHERE c IS NOT NULL GROUP BY c HAVING count(DISTINCT s) = 1),
named AS (SELECT cleaned.*, coalesce(s, found) AS name FROM cleaned LEFT JOIN companies USING (c)),
years AS (
  SELECT name, calendarYear, any_value(date) AS year_end FROM named
  WHERE name IS NOT NULL AND calendarYear IS NOT NULL GROUP BY ALL HAVING count(DISTINCT date) = 1
)
SELECT statement, fetch_date, coalesce(date, year_end), name, c,
       (date IS NULL AND year_end IS NOT NULL) OR name IS DISTINCT FROM symbol OR c IS DISTINCT FROM cik
FROM named LEFT JOIN years USING (name, calendarYear)
"""
