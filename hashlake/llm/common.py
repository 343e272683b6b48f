"""Steps that several text operators share: stored intermediates, global positions and connected components."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hashlake.session import new_run_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def store(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a fresh folder under the shared checkpoint folder and read back.

    This cuts the lineage, freezes values that depend on how rows were dealt to tasks, and lets later readers
    take only the columns they need.  Every executor can read the copy, so losing one costs no work.
    """
    path = new_run_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_own_columns(rows: DataFrame, step: Callable[[DataFrame], DataFrame], used: Sequence[str] = ()) -> DataFrame:
    """``step(rows)``, where columns of ``rows`` that start with an underscore have other names meanwhile.

    Steps name their working columns that way; so neither takes the other's.  Columns that the step ``used`` keep their
    names.
    """
    own = {c: f"set_aside_{i}" for i, c in enumerate(rows.columns) if c.startswith("_") and c not in used}
    return step(rows.withColumnsRenamed(own)).withColumnsRenamed({name: c for c, name in own.items()}) if own else step(rows)


# Places in the bitmap of keys that every executor gets: at most 2 MB, whatever the number of keys.
KEY_PLACES = 1 << 24


def mark_keys(rows: DataFrame, keys: DataFrame, key: str, name: str, places: int = KEY_PLACES) -> DataFrame:
    """``rows`` plus ``name``: false where ``key`` is surely not among ``keys``, true where it may be.

    Rows with long texts are marked where they lie, so that only those that may have a partner need a shuffle.  Every
    executor gets a bitmap of ``places`` bits, whatever the number of keys.
    """
    place = F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(places))
    part, bit = F.shiftright(place, 15), place.bitwiseAND(32767)
    bitmap = keys.select(part.alias("_part"), bit.alias("_bit")).groupBy("_part").agg(F.bitmap_construct_agg("_bit").alias("_bitmap"))
    byte = F.conv(F.hex(F.substring("_bitmap", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    found = F.coalesce(F.getbit(byte, bit.bitwiseAND(7).cast("int")) == 1, F.lit(False))
    return rows.withColumn("_part", part).join(F.broadcast(bitmap), "_part", "left").withColumn(name, found).drop("_part", "_bitmap")


def without_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` is not among ``keys``, without a shuffle of all rows; rows with a null key stay."""
    marked = mark_keys(rows, keys, key, "_may_go")
    return marked.where("not _may_go").unionByName(marked.where("_may_go").join(keys.select(key), key, "left_anti")).drop("_may_go")


def with_positions(df: DataFrame, order: list[Column], name: str, label: str) -> DataFrame:
    """``df`` plus ``name``: 0, 1, 2, ... over all rows in the given order.

    Rows are dealt out by ranges of the order, so each task sorts one range; a row's position is its place in its
    range plus the rows of earlier ranges.  End the order with a unique column so that equal keys can be split.
    """
    dealt = df.repartitionByRange(*order).sortWithinPartitions(*order)
    stored = store(dealt.withColumn("_at", F.monotonically_increasing_id()), label)
    part = F.shiftright("_at", 33)
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    # One row for each range: a few thousand at most.
    starts = stored.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    starts = starts.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    placed = stored.withColumn("_part", part).join(F.broadcast(starts), "_part")
    return placed.withColumn(name, F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1)).drop("_part", "_at", "_before")


def connected_components(edges: DataFrame, label: str) -> DataFrame:
    """``node``, ``component`` (smallest node reachable) for every node of ``edges`` (columns ``a`` and ``b``).

    Each pass hangs every node's larger neighbours on its smallest neighbour, then every node and its smaller
    neighbours on the smallest of them.  The edges stay as many as they were or fewer, and the passes needed grow
    with the logarithm of the longest path.  It ends when a pass changes nothing; the edges are then stars.
    """
    pair = edges.select(F.least("a", "b").alias("to"), F.greatest("a", "b").alias("node"))
    pair = store(pair.where("node != to").distinct(), label)
    seen = None
    while True:
        both = pair.select("node", "to").unionByName(pair.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least("node", F.min("to")).alias("low"))
        large = both.where("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("low").alias("to"))
        large = large.where("node != to").distinct()
        low = large.groupBy("node").agg(F.min("to").alias("low"))
        small = large.join(low, "node")
        small = small.select(F.explode(F.array(F.struct("node", F.col("low").alias("to")), F.struct(F.col("to").alias("node"), F.col("low").alias("to")))).alias("e"))
        pair = store(small.select("e.*").where("node != to").distinct(), label)
        now = pair.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == seen or not now[0]:
            break
        seen = now
    roots = pair.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return pair.select("node", F.col("to").alias("component")).unionByName(roots)
