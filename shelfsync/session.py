"""Spark session helpers and shared-storage locations.

Jobs that cut lineage or stage output need a folder every executor can see.
That folder is the cluster's ``spark.checkpoint.dir``. Only a local-mode
session without one gets a private temporary folder, so tests can run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings a job of this library expects; a cluster's own settings win.
DEFAULT_CONF = {
    # Adaptive execution: coalesce small shuffle partitions, split skewed
    # join partitions, switch joins once real sizes are known.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Larger input splits keep the task count of a very large scan manageable.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Checkpoint files of DataFrames no longer referenced are removed by Spark.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "shelfsync", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    preset = SparkConf()
    conf = {k: v for k, v in DEFAULT_CONF.items() if not preset.contains(k)}
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh temporary folder; a
    cluster session without it is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = current.rsplit("/", 1)[0]
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="shelfsync-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique path below the checkpoint root for one job's own use."""
    return f"{checkpoint_root(spark)}/shelfsync/{purpose}-{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    The folder is resolved first (see ``checkpoint_root``), so the call
    works in any session that follows the library's rules.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
