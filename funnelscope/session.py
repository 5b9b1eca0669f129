"""Session-level helpers: where shared outputs live and how lineage is cut."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, taken from ``spark.checkpoint.dir``.

    Jobs write their tables and cut lineage there.  On a local master without
    the setting (unit tests, a laptop) a private folder is created and
    registered as the checkpoint directory; on a cluster the setting is
    required, because a machine-local folder would not survive executor loss.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="funnelscope-")
        sc.setCheckpointDir(path)
        return path
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
    )


def job_dir(spark: SparkSession, job: str) -> str:
    """Default output folder of a named job under the shared folder."""
    return f"{shared_dir(spark)}/funnelscope/{job}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one call's intermediate tables.

    Queries that reuse an intermediate table (features read by several model
    fits) write it here once, which also cuts the lineage; a unique folder per
    call keeps concurrent or repeated calls from overwriting each other.
    """
    return f"{job_dir(spark, job)}/run-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, with its lineage cut.

    The rows survive the loss of an executor, and later uses read them instead of
    computing them again.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()
