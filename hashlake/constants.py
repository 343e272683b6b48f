"""Fixed domain values: feeds, halving schedule, tickers, currency pairs."""

from __future__ import annotations

import datetime as _dt

# The main price feed's market label.
MAIN_FEED = "BTCUSD"

# Block subsidy schedule: (first day the reward applies, BTC per block).
# The first entry is the genesis block day; each later entry is a halving.
# The 2028 date is a forecast.
HALVING_SCHEDULE: tuple[tuple[_dt.date, float], ...] = (
    (_dt.date(2009, 1, 3), 50.0),
    (_dt.date(2012, 11, 28), 25.0),
    (_dt.date(2016, 7, 9), 12.5),
    (_dt.date(2020, 5, 11), 6.25),
    (_dt.date(2024, 4, 20), 3.125),
    (_dt.date(2028, 5, 1), 1.5625),
)
GENESIS_DATE = HALVING_SCHEDULE[0][0]
HALVING_DATES = tuple(d for d, _ in HALVING_SCHEDULE[1:])

# Last day of the generated reward calendar used by the marts.
DEFAULT_AS_OF = _dt.date(2025, 12, 31)

# Blocks mined per day at the 10-minute target, and hashes per second in one PH/s.
BLOCKS_PER_DAY = 144
HASHES_PER_PETAHASH = 1e15

# Configured FX pairs (quote per unit of base).
FX_PAIRS = ("USDCAD", "EURUSD", "GBPUSD", "USDJPY", "AUDUSD", "USDCHF", "NZDUSD", "USDCNY", "USDMXN", "USDINR")

# API endpoints and the landing prefix of each snapshot endpoint.
HASHRATE_ENDPOINT = "hashrate"
INCOME_ENDPOINT = "income-statement"
BALANCE_ENDPOINT = "balance-sheet-statement"
FX_ENDPOINT = "historical-price-eod"
SNAPSHOT_PREFIXES = {
    INCOME_ENDPOINT: "mining_stocks/income_statement/annual",
    BALANCE_ENDPOINT: "mining_stocks/balance_sheet/annual",
    FX_ENDPOINT: "fx_rates",
}

# Namespaces of the stored tables, by layer.
SOURCE_BTC = "btc_src"
SOURCE_STATEMENTS = "mining_stocks_fundamentals_src"
SOURCE_OTHER = "other_src"
STAGING_BTC = "btc_stg"
STAGING_STATEMENTS = "mining_stocks_fundamentals_stg"
STAGING_OTHER = "other_stg"
INTERMEDIATE_BTC = "btc_int"
MART_BTC = "bitcoin"
MART_STATEMENTS = "mining_stocks_fundamentals"
