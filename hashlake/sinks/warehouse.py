"""Catalog tables grouped in layer namespaces under one root folder.

A :class:`Warehouse` maps a ``(layer, table)`` pair to a catalog table
``<prefix><layer>.<table>`` whose namespace lives at ``<root>/<layer>.db``.
Giving each run its own prefix and root isolates test and ad-hoc runs from
each other; a production deployment uses one fixed root and no prefix.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hashlake.session import new_run_folder


class Warehouse:
    """Layer namespaces and their tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix

    @classmethod
    def for_run(cls, spark: SparkSession, label: str = "run") -> "Warehouse":
        """A private warehouse in a fresh folder under the shared checkpoint root."""
        token = uuid.uuid4().hex[:10]
        return cls(spark, f"{new_run_folder(spark, label)}-{token}", prefix=f"{label}_{token}_")

    # names -----------------------------------------------------------------
    def namespace(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"`{self.namespace(layer)}`.`{table}`"

    def path(self, *parts: str) -> str:
        """A folder under the warehouse root, for landings and checkpoints."""
        return "/".join([self.root, *parts])

    def ensure_namespace(self, layer: str) -> None:
        location = f"{self.root}/{layer}.db"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.namespace(layer)}` LOCATION '{location}'")

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.namespace(layer)}.{table}")

    def read(self, layer: str, table: str) -> DataFrame:
        """The stored rows.  The file listing is refreshed first, because a
        write made through another session (a streaming micro-batch runs in
        its own) does not invalidate this session's cached listing."""
        self.refresh(layer, table)
        return self.spark.table(self.name(layer, table))

    # writes ----------------------------------------------------------------
    def replace(
        self,
        df: DataFrame,
        layer: str,
        table: str,
        partition_by: Sequence[str] = (),
        sort_within: Sequence[str] = (),
    ) -> DataFrame:
        """Rebuild a table in full from ``df`` and return the stored rows.

        ``sort_within`` orders rows inside each output file (no shuffle), so
        Parquet min/max statistics let later range filters on those columns
        skip row groups.
        """
        self.ensure_namespace(layer)
        if sort_within:
            df = df.sortWithinPartitions(*sort_within)
        writer = df.write.mode("overwrite").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(self.name(layer, table))
        return self.read(layer, table)

    def replace_csv(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        """Rebuild a table whose files are CSV with a header row, for other programs to read."""
        self.ensure_namespace(layer)
        df.write.mode("overwrite").format("csv").option("header", True).saveAsTable(self.name(layer, table))
        return self.read(layer, table)

    def append(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        """Append rows by name, creating the namespace and table if absent.

        Duplicates are kept; use :func:`hashlake.sinks.tables.insert_new` to
        add only unseen keys.
        """
        self.ensure_namespace(layer)
        if self.exists(layer, table):
            stored_cols = self.read(layer, table).columns
            df.select(*stored_cols).write.mode("append").insertInto(self.name(layer, table))
        else:
            df.write.mode("append").format("parquet").saveAsTable(self.name(layer, table))
        return self.read(layer, table)

    def location(self, layer: str, table: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(layer, table)}").collect()
        return next(r["data_type"] for r in rows if r["col_name"] == "Location")

    def overwrite_partitions(self, df: DataFrame, layer: str, table: str, partition_by: Sequence[str]) -> DataFrame:
        """Replace only the partitions of a partitioned table that ``df`` has
        rows for; every other partition keeps its files.  Creates the table
        when absent.

        Rows are clustered by the partition columns first, so a partition gets
        few files; adaptive execution splits one that holds most rows.
        """
        df = df.hint("rebalance", *partition_by)
        if not self.exists(layer, table):
            return self.replace(df, layer, table, partition_by)
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(self.location(layer, table))
        )
        self.spark.sql(f"MSCK REPAIR TABLE {self.name(layer, table)}")
        return self.read(layer, table)

    def drop_partitions(self, layer: str, table: str, column: str, values: Sequence[object]) -> None:
        """Drop whole partitions of a table that this warehouse stores."""
        for value in values:
            self.spark.sql(f"ALTER TABLE {self.name(layer, table)} DROP IF EXISTS PARTITION ({column} = '{value}')")
        self.refresh(layer, table)

    def create_if_absent(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        """Create namespace and table from ``df``; an existing table stays as it is."""
        if not self.exists(layer, table):
            self.append(df, layer, table)
        return self.read(layer, table)

    def publish_stored_view(self, query: str, layer: str, view: str) -> None:
        """Publish a query over stored tables as a view that outlives the session; replaces an earlier one."""
        self.ensure_namespace(layer)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(layer, view)} AS {query}")

    def publish_view(self, df: DataFrame, layer: str, view: str) -> DataFrame:
        """Publish a staging model as a temporary view named ``<layer>__<view>``."""
        name = f"{self.namespace(layer)}__{view}"
        df.createOrReplaceTempView(name)
        return self.spark.table(name)

    def refresh(self, layer: str, table: str) -> None:
        self.spark.catalog.refreshTable(f"{self.namespace(layer)}.{table}")
