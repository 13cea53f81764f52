"""Spark session helpers and the shared working folder.

Jobs that write tables (landing tables, quarantines, stream sinks and checkpoints) put
them under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``, so that
every executor sees them and a lost executor can be replaced without losing state.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# On a cluster, stream state lives off the JVM heap in RocksDB, with incremental
# (changelog) checkpoints; local sessions keep the small state of tests in memory.
CLUSTER_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "eventide", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster leave ``master`` unset so that the submitter decides; size
    ``shuffle_partitions`` to the data (about 128 MB to 256 MB of shuffle per partition).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if not (master or "").startswith("local"):
        conf.update(CLUSTER_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, with its scheme.

    When the setting is missing on a local session (as in unit tests), a fresh folder is
    made and registered with the Spark context; on a cluster a missing setting is an error,
    because a folder local to one machine would not be visible to the others.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = f"file://{tempfile.mkdtemp(prefix='eventide-')}"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """The path of a new folder for one run of one job under the shared checkpoint folder.

    Spark's writers create it, on whatever file system it names.
    """
    return f"{checkpoint_root(spark).rstrip('/')}/eventide/{name}-{uuid.uuid4().hex[:12]}"
