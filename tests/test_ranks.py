"""Distributed row numbers against a plain window, including hot groups and NULL keys."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from hashlake.operators.ranks import row_numbers
from hashlake.plans import ranks


def test_row_numbers_are_a_permutation_in_key_order(spark):
    rng = random.Random(3)
    # Made-up rows: one group holds most rows, keys repeat, some are NULL.
    rows = [("hot" if rng.random() < 0.7 else f"g{rng.randint(0, 5)}", rng.choice([None, *range(20)])) for _ in range(3000)]
    rows += [(None, 1), (None, None), (None, 1)]
    df = spark.createDataFrame(rows, "g string, k int").repartition(7)
    out = row_numbers(df, ["g"], F.col("k"), "rn").collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r["g"], []).append((r["rn"], r["k"]))
    for g, items in by_group.items():
        items.sort()
        assert [n for n, _ in items] == list(range(1, len(items) + 1))
        keys = [k for _, k in items]
        non_null = [k for k in keys if k is not None]
        assert non_null == sorted(non_null) and keys[: len(non_null)] == non_null


def test_descending_numbers_match_window_on_distinct_keys(spark):
    df = spark.createDataFrame([(g, k) for g in ("a", "b") for k in range(50)], "g string, k int")
    ours = {(r["g"], r["k"]): r["rn"] for r in row_numbers(df, ["g"], F.col("k"), "rn", descending=True).collect()}
    w = Window.partitionBy("g").orderBy(F.col("k").desc())
    plain = {(r["g"], r["k"]): r["rn"] for r in df.withColumn("rn", F.row_number().over(w)).collect()}
    assert ours == plain


def test_rank_pick_equals_aggregate_pick(spark, sf_dir):
    from hashlake.plans.models import price_daily

    opened = ranks.window_open_rank(spark, sf_dir)
    both = row_numbers(opened, ["date"], F.col("Timestamp_unix"), "close_rank", descending=True)
    picked = {r["date"]: (r["open"], r["close"]) for r in ranks.daily_open_close_by_rank(both).collect()}
    agg = {r["date"]: (r["open"], r["close"]) for r in price_daily(spark, sf_dir).collect()}
    assert {d: v for d, v in picked.items() if d is not None} == {d: v for d, v in agg.items() if d is not None}
