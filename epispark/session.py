"""Session helpers: the shared work folder for models and lineage cuts."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, saved models and intermediate tables.

    Uses the session's ``spark.checkpoint.dir`` or the checkpoint folder set
    on its context. Only a local session may fall back to a folder under the
    SQL warehouse; on a cluster that could be one machine's disk, so there a
    missing setting is an error.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not conf:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor shares")
        base = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse").rstrip("/")
        conf = f"{base}/epispark_work"
        spark.sparkContext.setCheckpointDir(conf)
    return conf.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new output folder for one run of a job, under the shared work folder.

    No two runs share a folder, so a result stays readable after later runs.
    """
    return f"{work_dir(spark)}/jobs/{job}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """A new output folder for one run of a job over one data folder."""
    import hashlib

    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return run_dir(spark, f"{job}/{tag}")
