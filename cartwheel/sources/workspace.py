"""Folders for intermediate and result tables.

Jobs write into the shared folder the cluster names in `spark.checkpoint.dir`
(HDFS, S3, ...), never into a machine-local temporary folder: any executor may
read a table back, and a lost executor does not take written results with it.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    In local mode (driver and executors on one machine) a session without one
    gets a fresh temporary folder; on a cluster a missing setting is an error,
    since a machine-local folder would not be visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        checkpoint = sc._jsc.sc().getCheckpointDir()
        root = checkpoint.get() if checkpoint.isDefined() else None
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="run-cartwheel-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job`, so a run never replaces another run's output."""
    return f"{work_root(spark)}/cartwheel/{job}/{uuid.uuid4().hex}"


def stable_folder(spark: SparkSession, job: str, *identity: str) -> str:
    """A folder that is the same for every run of `job` over the same inputs.

    Restartable jobs (streaming) keep their progress here and resume from it.
    """
    digest = hashlib.sha256("\x1f".join(identity).encode("utf-8")).hexdigest()[:16]
    return f"{work_root(spark)}/cartwheel/{job}/{digest}"


def materialize(df: DataFrame) -> DataFrame:
    """`df` computed once and kept in the shared checkpoint folder, for steps that read it more than once.

    Unlike a cached table it is known only to its caller: a later query over the
    same files reads those files, so it sees it when they have changed.
    """
    work_root(df.sparkSession)
    return df.checkpoint()
