"""CSV and NDJSON landing writers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header row at a new ``path``; an existing path is an error,
    so nothing already there is ever removed.  Loads give each run its own
    folder and read back the one they wrote."""
    df.write.mode("errorifexists").option("header", True).csv(path)


def land_ndjson(records: DataFrame, root: str, partition_cols: Sequence[str], record_col: str = "record") -> None:
    """Write one NDJSON file per partition folder (one JSON text per line).

    Only the folders that receive rows are replaced (dynamic partition
    overwrite); other dates and keys stay as they were.  A folder whose
    payload is an empty array receives an empty line and so reads as no
    records.

    Time goes into creating files rather than into bytes, so the folders are
    dealt to many small tasks; adaptive execution, which joins small
    partitions, leaves a given number alone.  Neighbouring folders share a
    task, which creates the folders above them once.

    Landings that run side by side need an existing ``root`` or one each.
    """
    cols = list(partition_cols)
    spark = records.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 16 * spark.sparkContext.defaultParallelism)
    writer = records.repartitionByRange(tasks, *cols).select(*cols, record_col).write.partitionBy(*cols)
    try:
        # A new root has nothing to replace, so no folder has to be moved into place by itself.
        writer.mode("errorifexists").text(root)
    except AnalysisException as e:
        if e.getCondition() != "PATH_ALREADY_EXISTS":
            raise
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").text(root)
