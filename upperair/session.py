"""Session settings every job relies on, and the shared scratch folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs need: UTC wall clock for display and date parts, timestamps
# written as INT64 micros so Parquet min/max statistics can prune row groups, and
# adaptive execution for runtime partition coalescing and skew splitting.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# How much of a table's files one task scans, unless the session has its own size. Levels
# compress so well that Spark's usual 128 MB can hold 18 million of them, and a task that
# deals its rows to several hundred others keeps them in memory meanwhile.
SCAN_SIZE = ("spark.sql.files.maxPartitionBytes", "64MB")


def use_job_conf(spark: SparkSession) -> SparkSession:
    """Apply :data:`JOB_CONF`, and :data:`SCAN_SIZE` if no size is set, to the session and return it."""
    for key, value in JOB_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    if spark.conf.get(SCAN_SIZE[0], None) is None:
        spark.conf.set(*SCAN_SIZE)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder named by ``spark.checkpoint.dir``.

    Jobs cut lineage and stage their outputs there. Only a local-mode session that
    has no such setting gets a fresh temporary folder; on a cluster an unset
    setting is an error, because a machine-local folder is not shared.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder")
    path = tempfile.mkdtemp(prefix="upperair-checkpoint-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below :func:`shared_dir`, named after ``name``."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


@contextmanager
def scratch_dir(spark: SparkSession, name: str) -> Iterator[str]:
    """A :func:`fresh_dir` for one step's intermediate rows, deleted when the step is over."""
    made = fresh_dir(spark, name)
    try:
        yield made
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(made)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
