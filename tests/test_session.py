"""Where jobs write when no warehouse is given, and the cluster settings."""

from __future__ import annotations

from hashlake.session import CLUSTER_CONF, RECOMMENDED_CONF, checkpoint_root, new_run_folder
from hashlake.sinks.warehouse import Warehouse


def test_run_folders_live_under_the_session_checkpoint_dir(spark):
    root = checkpoint_root(spark)
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if configured:
        assert root == configured.rstrip("/")
    first, second = new_run_folder(spark, "a"), new_run_folder(spark, "a")
    assert first.startswith(root + "/hashlake/") and first != second
    wh = Warehouse.for_run(spark, "t")
    assert wh.root.startswith(root) and wh.prefix.startswith("t_")


def test_cluster_settings_are_sizes_and_known_keys():
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
    assert int(CLUSTER_CONF["spark.sql.files.maxPartitionBytes"]) == 256 * 1024 * 1024
    assert int(CLUSTER_CONF["spark.sql.shuffle.partitions"]) > 1000
    assert CLUSTER_CONF["spark.sql.streaming.stateStore.providerClass"].endswith("RocksDBStateStoreProvider")
