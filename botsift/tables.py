"""Named tables in a dataset folder, and a shared scratch area for jobs.

A dataset folder holds one Parquet table per name, ``<root>/<name>.parquet``
(a file or a folder of part files). Jobs that take ``(spark, root)`` read
their inputs this way.

Jobs that must write intermediate or final tables put them under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), which every
executor can reach and which outlives a lost executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a cluster it must be configured (``spark.checkpoint.dir``). A local
    session without one gets a fresh temporary folder, as in tests.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="botsift-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unused path under the shared folder for one job's output."""
    return f"{shared_dir(spark)}/botsift/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Cuts the lineage so that later actions reuse the stored rows instead of
    recomputing them, and a lost executor does not force a recomputation
    from the source files.
    """
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
