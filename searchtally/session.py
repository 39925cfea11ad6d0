"""Session construction and the shared working folder.

Jobs that cut lineage, keep streaming checkpoints or stage tables write under
the folder the cluster names in ``spark.checkpoint.dir``.  That folder must be
shared storage (HDFS, object store) on a cluster, so it is always read from the
session; only a local-mode session without one gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on.  The two legacy flags let ``decode`` use
# the JVM's GBK codec and replace malformed bytes with U+FFFD instead of failing.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


# Settings for cluster sessions.  Batch shuffles start wide and adaptive
# execution merges small partitions up to the advisory size, so one setting
# serves gigabytes and hundreds of terabytes alike.
CLUSTER_CONF = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
}


def build_session(master: str | None = None, app_name: str = "searchtally",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect.

    ``shuffle_partitions`` sets the partition count of shuffles.  Streaming
    aggregations fix it in their checkpoint for the life of the query, so for
    large state it should be sized up front (a few hundred megabytes of state
    per partition); batch shuffles are resized by adaptive execution.  A
    session that is not local also gets :data:`CLUSTER_CONF`.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if not _is_local(spark):
        for key, value in CLUSTER_CONF.items():
            if key not in (conf or {}):
                spark.conf.set(key, value)
    return spark


def enable_legacy_charsets(spark: SparkSession) -> None:
    """Allow ``decode`` to use non-standard JVM charsets such as GBK, replacing
    malformed input with U+FFFD rather than raising."""
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    spark.conf.set("spark.sql.legacy.codingErrorAction", "true")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared working folder: ``spark.checkpoint.dir`` from the session.

    A local-mode session without the setting gets a fresh temporary folder,
    which is then recorded as the session's checkpoint folder.  A cluster
    session without it is an error, because a machine-local folder would not
    survive the loss of an executor.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    path = tempfile.mkdtemp(prefix="searchtally-")
    spark.sparkContext.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def run_dir(spark: SparkSession, label: str) -> str:
    """The path of a new folder under the working folder for one run of a job;
    the first write makes it."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
