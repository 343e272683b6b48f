"""Table-level write patterns: insert-new and one-pass clean/quarantine splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashlake.sinks.warehouse import Warehouse


def anti_join(incoming: DataFrame, existing: DataFrame, keys: Sequence[str], null_safe: bool = False) -> DataFrame:
    """Rows of ``incoming`` whose key is absent from ``existing``.

    With ``null_safe=False`` a NULL key part never matches (SQL ``NOT EXISTS``
    semantics), so such rows always qualify; with ``True`` NULL equals NULL.
    Both forms plan as an equi anti join (hash or sort-merge, chosen by size).
    """
    right = existing.select(*keys).alias("_existing")
    left = incoming.alias("_incoming")
    conds = []
    for k in keys:
        lk, rk = F.col(f"_incoming.`{k}`"), F.col(f"_existing.`{k}`")
        conds.append(lk.eqNullSafe(rk) if null_safe else lk == rk)
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    return left.join(right, cond, "left_anti").select(*[F.col(f"_incoming.`{c}`").alias(c) for c in incoming.columns])


def write_split(
    annotated: DataFrame,
    warehouse: Warehouse,
    layer: str,
    clean_table: str,
    rejected_table: str,
    rejected: Column,
    clean_columns: Sequence[str],
    rejected_columns: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Write clean and rejected rows in one pass over the input.

    The rows land once, partitioned by outcome, and the two catalog tables
    point at the two partition folders, so the source is scanned and checked
    a single time however large it is.
    """
    warehouse.ensure_namespace(layer)
    root = warehouse.path(f"{layer}.db", f"{clean_table}__split")
    staged = annotated.withColumn("outcome", F.when(rejected, F.lit("rejected")).otherwise(F.lit("clean")))
    cols = list(dict.fromkeys([*clean_columns, *rejected_columns]))
    # Static overwrite: a rerun without rejected rows must not keep old ones.
    staged.select(*cols, "outcome").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        "outcome"
    ).parquet(root)
    spark = warehouse.spark
    schema = staged.select(*cols).schema
    for table, outcome, keep in ((clean_table, "clean", clean_columns), (rejected_table, "rejected", rejected_columns)):
        name = warehouse.name(layer, table)
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name in keep)
        spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet LOCATION '{root}/outcome={outcome}'")
    return (
        warehouse.read(layer, clean_table).select(*clean_columns),
        warehouse.read(layer, rejected_table).select(*rejected_columns),
    )


def insert_new(
    warehouse: Warehouse,
    batch: DataFrame,
    layer: str,
    table: str,
    keys: Sequence[str],
    null_safe: bool = False,
    dedupe_batch: bool = False,
    partition_col: str | None = None,
) -> DataFrame:
    """Append the rows of ``batch`` whose key is not stored yet.

    The first write wins: stored rows are never updated or deleted.  With
    ``dedupe_batch`` one row per key of the batch is kept as well, so the
    table holds each key once; otherwise repeats inside the batch all go in.
    Creates the namespace and table when absent.  The append is one job
    commit, so a rerun or a resumed run after a failure adds nothing twice.

    ``partition_col`` (a column of ``batch`` that is a function of the key)
    partitions the stored table, and the key check then reads only the
    stored partitions the batch touches: a semi join on the partition
    column that dynamic partition pruning turns into a partition filter.
    """
    new = batch.dropDuplicates(list(keys)) if dedupe_batch else batch
    if warehouse.exists(layer, table):
        existing = warehouse.read(layer, table)
        if partition_col:
            # An equality semi join (not a null-safe one) is what dynamic
            # partition pruning recognises; the NULL partition is added by a
            # static partition filter.
            touched = new.select(partition_col).distinct()
            existing = existing.join(touched, partition_col, "left_semi").unionByName(
                existing.where(F.col(partition_col).isNull())
            )
        new = anti_join(new, existing, keys, null_safe)
    if partition_col:
        # Few files per partition, and several tasks for one that holds most rows.
        new = new.hint("rebalance", partition_col)
        if not warehouse.exists(layer, table):
            return warehouse.replace(new, layer, table, partition_by=[partition_col])
    return warehouse.append(new, layer, table)
