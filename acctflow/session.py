"""Session settings and the shared work folder.

Jobs that write tables (accounts, links, rejects, outbox, stream state) put
them under a folder the caller passes in.  When none is passed, they use a
fresh folder below the cluster's ``spark.checkpoint.dir``, which on a cluster
must name shared storage.  Only a ``local`` master may fall back to a
machine-local temporary folder, because there the driver is the only machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC day boundaries, adaptive execution (runtime
# partition coalescing toward ~128 MB per task, skew-join splitting, broadcast
# only after the real size is known), Arrow for the one Python stage
# (delivery), and RocksDB for streaming state, which grows with the number of
# tenant-days and must not live on the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    # Let Spark delete the checkpoint files this application wrote once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "acctflow", conf: dict | None = None) -> SparkSession:
    """Return a session with :data:`RECOMMENDED_CONF` applied.

    ``master`` is only for local runs; on a cluster leave it to spark-submit.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session, or the folder set on its
    context.  If neither is set and the master is local, a new temporary folder
    becomes the checkpoint folder.  On a cluster an unset value is an error.  A
    set one is taken at its word: shared storage mounted on every machine is a
    ``file:`` folder, too.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(HDFS, S3, ...) so that jobs can write their intermediate tables"
            )
        root = tempfile.mkdtemp(prefix="acctflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """The path of a new folder for one run of ``job`` below :func:`checkpoint_root`; Spark's writers create it."""
    return f"{checkpoint_root(spark)}/acctflow/{job}/{uuid.uuid4().hex}"
