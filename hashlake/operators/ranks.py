"""Row numbers within groups without ordering a whole group in one task.

``row_number().over(Window.partitionBy(g).orderBy(k))`` moves every row of a
group to one task and sorts it there; a group holding a large share of the
data (a busy day of a reloaded feed) then becomes one straggler.  Here the
number of each row is assembled from three bounded pieces:

1. rows before its key value in the group: a running sum over per-(group,
   key) counts, whose groups hold one row per distinct key value;
2. rows with the same key in earlier input partitions: a running sum over
   per-(group, key, partition) counts, whose groups hold one row per
   partition;
3. its position among rows with the same group, key and input partition,
   a group no larger than one input partition.

Row ids come from ``monotonically_increasing_id`` after a ``checkpoint()``,
so they stay stable if a task is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashlake.session import checkpoint_root


def row_numbers(
    df: DataFrame, groups: Sequence[str], order_key: Column, out_col: str, descending: bool = False
) -> DataFrame:
    """``df`` plus ``out_col``: 1, 2, ... within each group by ``order_key``
    (descending if asked).  Rows tied on the key are numbered in an
    arbitrary but fixed order; NULL keys sort last."""
    g = list(groups)
    key = order_key if not descending else -order_key
    checkpoint_root(df.sparkSession)  # checkpoint() below needs the shared folder
    tagged = (
        df.withColumn("_k", key)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_uid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_key = tagged.groupBy(*g, "_k").agg(F.count(F.lit(1)).alias("_n"))
    key_offsets = per_key.withColumn(
        "_before_key",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy(*g).orderBy(F.col("_k").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_n")
    per_pid = tagged.groupBy(*g, "_k", "_pid").agg(F.count(F.lit(1)).alias("_n"))
    pid_offsets = per_pid.withColumn(
        "_before_pid",
        F.coalesce(
            F.sum("_n").over(Window.partitionBy(*g, "_k").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).drop("_n")
    local = F.row_number().over(Window.partitionBy(*g, "_k", "_pid").orderBy("_uid"))
    keys = [*g, "_k"]
    rows = tagged.withColumn("_local", local)
    # NULL group or key values are values like any other here: null-safe joins.
    ko = key_offsets.alias("ko")
    rows = rows.alias("r").join(ko, [F.col(f"r.`{c}`").eqNullSafe(F.col(f"ko.`{c}`")) for c in keys], "left")
    rows = rows.select("r.*", "ko._before_key")
    po = pid_offsets.alias("po")
    rows = rows.alias("r").join(po, [F.col(f"r.`{c}`").eqNullSafe(F.col(f"po.`{c}`")) for c in [*keys, "_pid"]], "left")
    rows = rows.select("r.*", "po._before_pid")
    number = (F.col("_before_key") + F.col("_before_pid") + F.col("_local")).cast("long")
    return rows.withColumn(out_col, number).drop("_k", "_pid", "_uid", "_local", "_before_key", "_before_pid")


def value_at_rank(rank: Column | str, value: Column | str, rank_value: int = 1) -> Column:
    """The value on the row of the given rank, NULL on every other row."""
    r = F.col(rank) if isinstance(rank, str) else rank
    v = F.col(value) if isinstance(value, str) else value
    return F.when(r == rank_value, v)
