"""Run one hashlake job from the command line or ``spark-submit``.

    spark-submit --py-files hashlake.zip -m hashlake daily_refresh s3://raw --warehouse s3://lake
    python -m hashlake daily_bars_by_market /data/raw --output /data/out/daily_bars

Jobs that maintain stored tables write them under ``--warehouse`` (a private
folder under ``spark.checkpoint.dir`` when omitted).  For every job the
returned rows are written as Parquet to ``--output`` when given, else their
count is printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from hashlake.plans import fx, hashprice, hashrate, history, loads, market, miners, models, ranks, refresh, responses, statement_repairs, statements, steps, stored
from hashlake.session import build_session
from hashlake.sinks.warehouse import Warehouse
from hashlake.streaming import difficulty, jobs as streams

JOBS = {
    "network_metrics": models.network_metrics,
    "int_btcusd_daily": models.int_btcusd_daily,
    "int_hashrate_daily": models.int_hashrate_daily,
    "stg_btcusd": models.stg_btcusd_job,
    "hashprice_monthly": hashprice.hashprice_monthly,
    "hashprice_moving_average": hashprice.hashprice_moving_average,
    "halving_era_summary": hashprice.halving_era_summary,
    "halving_hashprice_change": hashprice.halving_hashprice_change,
    "daily_bars_by_market": market.daily_bars_by_market,
    "hourly_bars_by_market": market.hourly_bars_by_market,
    "day_first_last_bars": market.day_first_last_bars,
    "block_reward_asof": market.block_reward_asof,
    "hashprice_by_market": market.hashprice_by_market,
    "minute_coverage": market.minute_coverage,
    "bar_sanity_quarantine": market.bar_sanity_quarantine,
    "duplicate_minutes": market.duplicate_minutes,
    "minute_gaps": market.minute_gaps,
    "cross_market_basis": market.cross_market_basis,
    "intraday_volume_profile": market.intraday_volume_profile,
    "daily_returns_volatility": market.daily_returns_volatility,
    "approx_daily_price_quantiles": market.approx_daily_price_quantiles,
    "approx_distinct_feeds_per_day": market.approx_distinct_feeds_per_day,
    "response_checks": responses.response_checks,
    "parse_hashrate_payloads": responses.parse_hashrate_payloads,
    "split_array_payloads": responses.split_array_payloads,
    "snapshot_manifest": responses.snapshot_manifest,
    "fetch_audit": responses.fetch_audit,
    "fx_missing_pairs": responses.fx_missing_pairs,
    "hashrate_preview": hashrate.hashrate_preview,
    "hashrate_top_drops": hashrate.hashrate_top_drops,
    "hashrate_by_month": hashrate.hashrate_by_month,
    "hashrate_latest_samples": hashrate.hashrate_latest_samples,
    "latest_annual_statement": statements.latest_annual_statement,
    "statement_restatements": statements.statement_restatements,
    "miner_income_ratios": statements.miner_income_ratios,
    "miner_balance_ratios": statements.miner_balance_ratios,
    "miner_annual_fundamentals": statements.miner_annual_fundamentals,
    "statements_in_usd": statements.statements_in_usd,
    "miner_revenue_rank": statements.miner_revenue_rank,
    "miner_unit_economics": statements.miner_unit_economics,
    "statement_versions": history.statement_versions,
    "difficulty_adjustments": hashrate.difficulty_adjustments,
    "miner_realised_hashprice": miners.miner_realised_hashprice,
    "miner_cost_per_btc": miners.miner_cost_per_btc,
    "miner_production_share": miners.miner_production_share,
    "miner_btc_debt_cover": miners.miner_btc_debt_cover,
    "miner_btc_sales": miners.miner_btc_sales,
    "load_operating_metrics": miners.load_operating_metrics,
    "miner_comparison": miners.miner_comparison,
    "consensus_minute_price": market.consensus_minute_price,
    "fundamentals_as_known": history.fundamentals_as_known,
    "statement_identity_checks": statement_repairs.statement_identity_checks,
    "repair_statement_keys": statement_repairs.repair_statement_keys,
    "stream_difficulty_refresh": difficulty.stream_difficulty_refresh,
    "fx_latest_rates": fx.fx_latest_rates,
    "fx_monthly_average": fx.fx_monthly_average,
    "fx_usd_per_unit": fx.fx_usd_per_unit,
    "fx_first_vs_final": fx.fx_first_vs_final,
    "btc_close_in_currencies": fx.btc_close_in_currencies,
    "btc_fx_correlation": fx.btc_fx_correlation,
    "hashprice_in_currencies": fx.hashprice_in_currencies,
    "load_minute_prices": loads.load_minute_prices,
    "load_hashrate": loads.load_hashrate,
    "land_api_snapshots": loads.land_api_snapshots,
    "load_income_statements": loads.load_income_statements,
    "load_balance_sheets": loads.load_balance_sheets,
    "load_fx_rates": loads.load_fx_rates,
    "read_statement_snapshot": loads.read_statement_snapshot,
    "statement_new_rows": loads.statement_new_rows,
    "refresh_models": refresh.refresh_models,
    "daily_refresh": refresh.daily_refresh,
    "backfill_monthly_bars": refresh.backfill_monthly_bars,
    "window_open_rank": ranks.window_open_rank,
    "window_close_rank": ranks.window_close_rank,
    "stream_hashrate_refresh": streams.stream_hashrate_refresh,
    "stream_fx_ingest": streams.stream_fx_ingest,
    "stream_statement_ingest": streams.stream_statement_ingest,
    "stream_daily_bars": streams.stream_daily_bars,
    "stream_minute_dedup": streams.stream_minute_dedup,
    "stream_network_metrics": streams.stream_network_metrics,
    "stream_response_quarantine": streams.stream_response_quarantine,
    "agg_daily_high_low": steps.agg_daily_high_low,
    "agg_daily_volume": steps.agg_daily_volume,
    "agg_daily_open_close": steps.agg_daily_open_close,
    "sort_by_date": steps.sort_by_date,
    "join_price_hashrate": steps.join_price_hashrate,
    "join_price_reward": steps.join_price_reward,
    "fn_epoch_to_long": steps.fn_epoch_to_long,
    "fn_timestamp_seconds": steps.fn_timestamp_seconds,
    "fn_utc_date": steps.fn_utc_date,
    "fn_hashprice": steps.fn_hashprice,
    "src_hashrate_payload": steps.src_hashrate_payload,
    "src_json_records": steps.src_json_records,
    "stg_hashrate": steps.stg_hashrate_view,
    "stg_income_statement_annual": steps.stg_income_statement_annual,
    "stg_balance_sheet_annual": steps.stg_balance_sheet_annual,
    "stg_fx_rates": steps.stg_fx_rates,
    "export_hashprice_csv": stored.export_hashprice_csv,
    "read_price_csv": stored.read_price_csv,
    "land_fx_records": stored.land_fx_records,
    "read_balance_files": stored.read_balance_files,
    "responses_of_good_loads": stored.responses_of_good_loads,
    "publish_views": stored.publish_views,
    "add_fetched_statements": stored.add_fetched_statements,
    "rebuild_final_rates": stored.rebuild_final_rates,
    "append_price_history": stored.append_price_history,
    "create_fx_table": stored.create_fx_table,
    "stamp_load_time": stored.stamp_load_time,
    "mark_open_close": stored.mark_open_close,
}


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the job and write or count its rows."""
    parser = argparse.ArgumentParser(prog="hashlake", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding the raw <table>.parquet files")
    parser.add_argument("--warehouse", help="root folder of the stored tables")
    parser.add_argument("--output", help="write the returned rows as Parquet here (must not exist)")
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"hashlake-{args.job}")
    job = JOBS[args.job]
    kwargs = {}
    if args.warehouse and "warehouse" in inspect.signature(job).parameters:
        kwargs["warehouse"] = Warehouse(spark, args.warehouse)
    result = job(spark, args.data_dir, **kwargs)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
