"""Session helpers: building a session and finding the shared work folder.

Jobs that persist intermediate layers or cut lineage write under the folder
the cluster names in ``spark.checkpoint.dir``.  That folder must be on shared
storage (HDFS, object store) so any executor can read what another wrote.
Only when the setting is absent and Spark runs in local mode (tests, a
laptop) do we create a private folder and set it ourselves.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(
    app: str = "fitlake",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs assume.

    AQE with skew-join splitting is on: the compatibility feed has one OEM
    code holding about a tenth of all rows, and the gold join relies on AQE
    splitting that partition.  Timestamps are handled in UTC.  Streaming
    state (one entry per vehicle key for the streaming upsert) lives in
    RocksDB on local disk with changelog checkpoints, not on the JVM heap.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).
    When unset and running locally, a private folder is created and set, so
    tests work without configuration.  On a cluster an unset value is an
    error: a machine-local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    # The configured folder itself is stable across sessions (the context's
    # own checkpoint folder adds a per-context subfolder), so restartable
    # jobs find their earlier progress there.
    root = sc.getConf().get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fitlake-"))
        root = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")
