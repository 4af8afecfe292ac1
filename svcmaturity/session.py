"""Session settings and the shared folders a job writes to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings the jobs are designed around: adaptive execution re-plans
# joins and coalesces small shuffles at run time, splits skewed join
# partitions, and dates are interpreted in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

STORE_CONF = "spark.svcmaturity.store"
# How many of the loads that a process publishes for a feed stay, and for how many seconds a replaced one stays at least.
KEEP_CONF = "spark.svcmaturity.keepVersions"
KEEP_SECONDS_CONF = "spark.svcmaturity.keepReplacedSeconds"


def build_session(app_name: str = "svcmaturity", master: str | None = None, **conf: str) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` applied; extra settings win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    Read from the session (``spark.checkpoint.dir`` or an earlier
    ``setCheckpointDir``).  Only a local-mode session without one gets a fresh
    folder of its own; on a cluster the shared folder must be configured.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="svcmaturity-checkpoint-"))
    return sc.getCheckpointDir()


def store_root(spark: SparkSession) -> str:
    """Root folder of the published tables.

    ``spark.svcmaturity.store`` when set; otherwise a folder in the configured
    ``spark.checkpoint.dir``, which later sessions with the same settings find
    again.  Only a local session without either gets a folder of its own.
    """
    configured = spark.conf.get(STORE_CONF, None)
    if configured:
        return configured.rstrip("/")
    shared = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    root = f"{shared.rstrip('/')}/svcmaturity-store"
    spark.conf.set(STORE_CONF, root)
    return root


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]
