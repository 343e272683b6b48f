"""Session defaults and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every hashlake job relies on: adaptive execution (runtime
# coalescing, skew-join splitting, size-checked broadcast conversion) and
# UTC rendering of instants.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


# Settings for a large cluster reading tens of terabytes.  Input splits and
# shuffle partitions target ~256 MB so a task's data fits in executor memory
# with room to spill; the initial shuffle partition count is deliberately
# high and adaptive execution coalesces it to the measured data size.  The
# RocksDB state store keeps streaming aggregation state (one row per feed and
# day) off the JVM heap.
CLUSTER_CONF = {
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(64 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(1024 * 1024 * 1024),
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(
    master: str | None = None, app_name: str = "hashlake", cluster: bool = False, **conf: str
) -> SparkSession:
    """A session with hashlake's recommended settings; ``cluster=True`` adds
    the large-cluster sizing above.  Explicit ``conf`` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(CLUSTER_CONF if cluster else {}), **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session names none, the folder given to ``setCheckpointDir`` is
    used.  Without that either, a local session uses its warehouse folder, and
    a cluster session fails: its machines would not see each other's files.
    The folder is registered, so ``DataFrame.checkpoint`` works as well.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
    root = root or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str = "run") -> str:
    """A fresh folder under the shared checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/hashlake/{label}-{uuid.uuid4().hex[:12]}"
