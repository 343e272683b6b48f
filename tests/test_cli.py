"""The command-line entry point runs a job and writes its rows."""

from __future__ import annotations

from hashlake.__main__ import JOBS, main


def test_cli_writes_job_output(spark, small_dir, tmp_path):
    out = tmp_path / "daily"
    assert main(["daily_bars_by_market", small_dir, "--output", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() == JOBS["daily_bars_by_market"](spark, small_dir).count()


def test_cli_uses_the_given_warehouse(spark, small_dir, tmp_path):
    assert main(["network_metrics", small_dir, "--warehouse", str(tmp_path / "lake")]) == 0
    assert (tmp_path / "lake" / "bitcoin.db" / "network_metrics").is_dir()
