"""Session settings and the shared working folder."""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

# Settings every job of this package relies on: ANSI casts (strict parsing),
# zone-less wall-clock times in UTC, and adaptive execution so that joins
# whose build side turns out small at run time become broadcast joins, and
# skewed shuffle partitions are split. The small minimum partition size
# lets adaptive execution keep several writer tasks on small inputs; on
# large inputs the advisory size (64 MB) decides as usual.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "shoplake",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with :data:`RECOMMENDED_CONF` applied.

    ``master`` is left to the cluster manager when ``None``. On a cluster,
    size ``shuffle_partitions`` so one shuffle partition holds roughly
    100-200 MB; AQE coalesces the small ones at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def lists_many_folders(job: Callable) -> Callable:
    """Let each task list many folders while ``job`` runs; its first argument is a session or a warehouse.

    Landed files lie in a folder each. Spark gives up to 10,000 folders a task of their
    own, and such a task takes far longer to start than to list one folder.
    """
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

    @functools.wraps(job)
    def run(at, *args, **kwargs):
        spark = at if isinstance(at, SparkSession) else at.spark
        before = spark.conf.get(setting)
        spark.conf.set(setting, min(int(before), 4 * spark.sparkContext.defaultParallelism))
        try:
            return job(at, *args, **kwargs)
        finally:
            spark.conf.set(setting, before)
    return run


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs cut lineage and keep their scratch tables there, never in a
    machine-local temporary folder, so that a lost executor can be replaced
    without losing the data it wrote.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach (HDFS, S3, ABFS, GCS, NFS)")
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, uniquely named folder under the checkpoint root."""
    return f"{checkpoint_root(spark)}/shoplake/{purpose}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe unique identifier, used for per-run databases."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
