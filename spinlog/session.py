"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Dates, hours and minutes of listens are defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that need a written table to cut lineage or to hold their output
    when the caller names none put it here, never on a machine-local path.

    The folder is the same for every application that is configured alike, so
    that later runs find what earlier ones kept.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not sc.getCheckpointDir():
        if not configured:
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job output")
        sc.setCheckpointDir(configured)
    # Spark keeps its own checkpoints in a random folder below the configured one.
    return configured or os.path.dirname(sc.getCheckpointDir().rstrip("/"))


def job_dir(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A folder for one job's output under the shared folder."""
    return os.path.join(shared_dir(spark), "spinlog", job, run or uuid.uuid4().hex)


def stable_job_dir(spark: SparkSession, job: str, key: str) -> str:
    """A job's output folder for one input (``key``, e.g. its folder and day):
    a rerun for the same input writes to, and replaces, the same folder."""
    import hashlib

    return job_dir(spark, job, hashlib.md5(key.encode("utf-8")).hexdigest()[:16])
