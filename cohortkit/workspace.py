"""Shared storage locations for job outputs.

Jobs that persist intermediate or final tables write below the folder the
cluster names in ``spark.checkpoint.dir``, which is shared by every
executor.  A machine-local temporary folder is never used, since executors
on other hosts could not read it back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder configured for the session (``spark.checkpoint.dir``)."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set: configure a shared folder for job outputs"
        )
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """The folder for the files of one run of ``job``: ``out_dir`` when the caller names
    one, whose earlier files are then replaced, else a fresh one under the shared root."""
    return out_dir.rstrip("/") if out_dir else f"{shared_root(spark)}/cohortkit/{job}/{uuid.uuid4().hex}"


def save_and_reload(df, path: str):
    """Write ``df`` as Parquet at ``path`` (replacing it) and return the table read
    back, so later outputs reuse the stored rows instead of recomputing them."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
