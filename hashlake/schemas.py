"""Declared schemas of every source, written as Spark DDL.

Field names keep the spelling of the upstream JSON keys exactly (for example
``fillingDate``, ``ebitdaratio`` and ``epsdiluted``): JSON keys are
case-sensitive and a misspelt name would read as a silent NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MINUTE_BARS = (
    "market STRING, Timestamp DOUBLE, Open DOUBLE, High DOUBLE, Low DOUBLE, Close DOUBLE, Volume DOUBLE"
)

# CSV landing files of the price, hashrate and reward sources.
BTCUSD_CSV = "Timestamp DOUBLE, Open DOUBLE, High DOUBLE, Low DOUBLE, Close DOUBLE, Volume DOUBLE"
HASHRATE = "timestamp BIGINT, avgHashrate DOUBLE"
BLOCK_REWARD = "date DATE, block_reward DOUBLE"

API_RESPONSES = (
    "response_id BIGINT, endpoint STRING, key STRING, fetch_date DATE, fetched_at TIMESTAMP, "
    "status INT, body STRING"
)

_STATEMENT_HEADER = (
    "date DATE, symbol STRING, reportedCurrency STRING, cik STRING, fillingDate DATE, "
    "acceptedDate TIMESTAMP, calendarYear STRING, period STRING"
)
_LINKS = "link STRING, finalLink STRING"

INCOME_MEASURES = (
    "revenue", "costOfRevenue", "grossProfit", "grossProfitRatio", "researchAndDevelopmentExpenses",
    "generalAndAdministrativeExpenses", "sellingAndMarketingExpenses",
    "sellingGeneralAndAdministrativeExpenses", "otherExpenses", "operatingExpenses", "costAndExpenses",
    "interestIncome", "interestExpense", "depreciationAndAmortization", "ebitda", "ebitdaratio",
    "operatingIncome", "operatingIncomeRatio", "totalOtherIncomeExpensesNet", "incomeBeforeTax",
    "incomeBeforeTaxRatio", "incomeTaxExpense", "netIncome", "netIncomeRatio", "eps", "epsdiluted",
    "weightedAverageShsOut", "weightedAverageShsOutDil",
)

BALANCE_MEASURES = (
    "cashAndCashEquivalents", "shortTermInvestments", "cashAndShortTermInvestments", "netReceivables",
    "inventory", "otherCurrentAssets", "totalCurrentAssets", "propertyPlantEquipmentNet", "goodwill",
    "intangibleAssets", "goodwillAndIntangibleAssets", "longTermInvestments", "taxAssets",
    "otherNonCurrentAssets", "totalNonCurrentAssets", "otherAssets", "totalAssets", "accountPayables",
    "shortTermDebt", "taxPayables", "deferredRevenue", "otherCurrentLiabilities",
    "totalCurrentLiabilities", "longTermDebt", "deferredRevenueNonCurrent",
    "deferredTaxLiabilitiesNonCurrent", "otherNonCurrentLiabilities", "totalNonCurrentLiabilities",
    "otherLiabilities", "capitalLeaseObligations", "totalLiabilities", "preferredStock", "commonStock",
    "retainedEarnings", "accumulatedOtherComprehensiveIncomeLoss", "othertotalStockholdersEquity",
    "totalStockholdersEquity", "totalEquity", "totalLiabilitiesAndStockholdersEquity",
    "minorityInterest", "totalLiabilitiesAndTotalEquity", "totalInvestments", "totalDebt", "netDebt",
)


def _measures_ddl(names: tuple[str, ...]) -> str:
    return ", ".join(f"{n} DOUBLE" for n in names)


INCOME_STATEMENT = f"{_STATEMENT_HEADER}, {_measures_ddl(INCOME_MEASURES)}, {_LINKS}"
BALANCE_SHEET = f"{_STATEMENT_HEADER}, {_measures_ddl(BALANCE_MEASURES)}, {_LINKS}"
FX_RATES = (
    "symbol STRING, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume DOUBLE, "
    "change DOUBLE, changePercent DOUBLE, vwap DOUBLE"
)
FX_RATES_STORED = f"{FX_RATES}, created_at TIMESTAMP"
OPERATING_MEASURES = ("hashrate_ehs", "btc_mined", "btc_held")
OPERATING_METRICS = f"month_end DATE, symbol STRING, {_measures_ddl(OPERATING_MEASURES)}"

# Landed snapshot tables carry the fetch date in front of the record's fields.
INCOME_STATEMENT_FILES = f"fetch_date DATE, {INCOME_STATEMENT}"
BALANCE_SHEET_FILES = f"fetch_date DATE, {BALANCE_SHEET}"
FX_RATE_FILES = f"fetch_date DATE, {FX_RATES}"
OPERATING_METRIC_FILES = f"fetch_date DATE, {OPERATING_METRICS}"


def fields(ddl: str) -> list[tuple[str, str]]:
    """Split a flat DDL string into ``(name, type)`` pairs."""
    out = []
    for part in ddl.split(","):
        name, typ = part.strip().split(" ", 1)
        out.append((name, typ.strip()))
    return out


def names(ddl: str) -> list[str]:
    """Column names of a flat DDL string, in order."""
    return [n for n, _ in fields(ddl)]


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select exactly the declared columns, in declared order and type.

    A missing column raises (the analyzer cannot resolve it), so a crossed or
    misspelt input fails instead of loading NULLs.
    """
    cols: list[Column] = [F.col(f"`{n}`").cast(t).alias(n) for n, t in fields(ddl)]
    return df.select(*cols)
