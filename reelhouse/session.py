"""Where jobs keep their intermediate and output files.

Jobs that write tables, checkpoints or streaming progress put them under the
shared folder the cluster names in ``spark.checkpoint.dir``.  The setting is
read from the session.  Only a local session, whose executor is the driver itself,
gets a temporary folder when it names none; on a cluster a machine-local folder would
not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def is_local(spark: SparkSession) -> bool:
    """Whether the session runs in one process, without executors of their own."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (session conf or SparkContext)."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value and is_local(spark):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reelhouse-"))
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` use the shared folder and return that folder."""
    folder = work_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder + "/rdd-checkpoints")
    return folder


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{work_dir(spark)}/reelhouse/{job}/{uuid.uuid4().hex}"


def materialize(df, job: str):
    """Write ``df`` as a Parquet table in a fresh run folder and read it back.

    This cuts the lineage like ``checkpoint()``, survives the loss of executors, and
    unlike a checkpoint gives the optimizer the table's real size, so small
    intermediate tables are broadcast instead of shuffled.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.parquet(path)
