"""Shards that all hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashlake.llm.common import table, with_own_columns, with_positions


def interleave_shards(rows: DataFrame, key: str, stratum: str, shards: int, seed: int = 17) -> DataFrame:
    """``rows`` plus ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard).

    Rows of a stratum are shuffled by a seeded hash of ``key`` and ranked; sorting all rows by rank over stratum
    size spreads every stratum evenly, and cutting that order into equal runs gives each shard the mixture of the
    whole table.  Shard counts differ by one row at most.

    A null stratum is a stratum of its own.  Repeated rows and null keys each keep a place of their own.  An empty
    table gives an empty result.  Columns named ``shard`` and ``slot`` are replaced; all others stay.
    """
    return with_own_columns(rows, lambda own: _interleaved(own, key, stratum, shards, seed), [key, stratum])


def _interleaved(rows: DataFrame, key: str, stratum: str, shards: int, seed: int) -> DataFrame:
    mixed = F.xxhash64(F.lit(seed), F.col(key))
    ranked = with_positions(rows.withColumn("_mix", mixed), [F.col(stratum), F.col("_mix"), F.col(key)], "_rank", "shard-ranks")
    sizes = ranked.groupBy(F.col(stratum).alias("_stratum")).agg(F.min("_rank").alias("_first"), F.count(F.lit(1)).alias("_size"))
    spread = ranked.join(sizes, F.col(stratum).eqNullSafe(F.col("_stratum")))
    spread = spread.withColumn("_share", (F.col("_rank") - F.col("_first") + 0.5) / F.col("_size")).drop("_rank", "_first", "_size", "_stratum")
    placed = with_positions(spread, [F.col("_share"), F.col("_mix"), F.col(key)], "_place", "shard-places")
    total = max(rows.count(), 1)
    placed = placed.withColumn("shard", F.expr(f"cast(_place * {shards} div {total} as int)"))
    slot = F.expr(f"_place - (shard * {total}L + {shards - 1}) div {shards}")
    return placed.withColumn("slot", slot).drop("_mix", "_share", "_place")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards, each with the table's mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return interleave_shards(rows, "doc_id", "source", 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )
