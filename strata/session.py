"""Session helpers shared by the jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Read and write times in UTC, as the feeds state their times in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    The folder comes from ``spark.checkpoint.dir``.  A session without that setting uses a
    folder below the warehouse, which all executors reach as well.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        configured = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_shared"
        spark.conf.set(CHECKPOINT_CONF, configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def fresh_namespace(purpose: str) -> str:
    """A catalog-safe prefix that keeps one run's databases apart from another's."""
    return f"{purpose}_{uuid.uuid4().hex[:8]}_"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, placing checkpoints in the shared folder."""
    shared_dir(spark)


def run_together(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent jobs at the same time and return their results in order.

    Small jobs leave most of a cluster idle while they are planned and committed, so together they take
    little longer than the slowest.  All have ended when this returns; then the first failure, if any, is raised.
    """
    if not jobs:
        return []
    with ThreadPoolExecutor(len(jobs)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [job.result() for job in running]
