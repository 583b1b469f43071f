"""Session settings and the shared work area used by jobs that write tables.

Every job in this package runs on whatever SparkSession the caller hands
it.  ``build_session`` is a convenience for scripts and tests; on a cluster
the session comes from the platform and only ``work_path`` is consulted.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import SparkSession

# Settings the jobs rely on.  Times are read and reported in UTC, adaptive
# execution re-plans joins and coalesces small shuffles at run time, and
# skewed join partitions are split.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName("fleetlake")
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, staged files and job state.

    It is the cluster's ``spark.checkpoint.dir`` when set.  Otherwise the
    warehouse folder is used, which is shared storage by definition since
    managed tables live there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # remote sessions have no SparkContext
            root = None
    if not root:
        root = posixpath.join(spark.conf.get("spark.sql.warehouse.dir"), "_fleetlake")
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below :func:`work_root`."""
    return posixpath.join(work_root(spark), *parts)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable and return its folder."""
    root = work_root(spark)
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(posixpath.join(root, "checkpoints"))
    except Exception:  # remote sessions have no SparkContext
        pass
    return root
