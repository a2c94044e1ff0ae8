"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.checkpoint.dir"
DROP_SHUFFLES_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, saved runs and exports.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which every
    executor can reach. A local session without that setting gets a new local folder,
    which serves as long as its context; a cluster session without it is an error.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if not configured:
        if sc.getCheckpointDir() is not None:
            return os.path.dirname(sc.getCheckpointDir())
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError(f"set {WORK_DIR_CONF} to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="stackwise-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured


def new_output_dir(spark: SparkSession, kind: str) -> str:
    """A fresh, not yet existing folder under the work folder for one job's output."""
    return os.path.join(work_dir(spark), kind, uuid.uuid4().hex)


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """What is written within this block leaves no shuffle files behind.

    Spark otherwise keeps them until its garbage collector finds them unused, so that a job
    of many steps holds the shuffles of all its steps on disk.
    """
    before = spark.conf.get(DROP_SHUFFLES_CONF, "false")
    spark.conf.set(DROP_SHUFFLES_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(DROP_SHUFFLES_CONF, before)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` as a checkpoint, without the shuffles that made it."""
    with dropping_shuffles(df.sparkSession):
        # The setting counts for new DataFrames only.
        return df.select("*").checkpoint()


def recommended_conf() -> dict[str, str]:
    """Settings the jobs are designed for: AQE with skew-join splitting, UTC, ANSI mode."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
