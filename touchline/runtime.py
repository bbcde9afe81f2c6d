"""Session-level helpers: where a job may write, and how it cuts lineage.

A job never invents a machine-local folder. Everything it writes lives under the shared folder the
cluster names in ``spark.checkpoint.dir``; when a session has no such setting (a laptop, a unit
test) the Spark warehouse folder is used instead and recorded as the checkpoint folder.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

_RUNS = "touchline-runs"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job outputs, from the session settings."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, for the tables and reports of one job run."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/{_RUNS}/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str, replace_partial: bool = False) -> DataFrame:
    """Write ``df`` as parquet to a new folder ``path`` and return a frame reading it back.

    A written table survives executor loss and lets later steps reuse one routing instead of
    recomputing it against tables that have since changed. The folder must not exist, unless
    ``replace_partial`` says it holds an unfinished attempt of this same step.
    """
    df.write.mode("overwrite" if replace_partial else "errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def unique_child(folder: str) -> str:
    """A new sub-folder name below ``folder``, so repeated calls never write over each other."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{folder.rstrip('/')}/{stamp}-{uuid.uuid4().hex[:12]}"


def finished_folders(spark: SparkSession, folder: str) -> list[str]:
    """The names of the sub-folders of ``folder`` whose write finished, in order; none if it doesn't exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    base = path(folder)
    files = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(base):
        return []
    children = [status.getPath() for status in files.listStatus(base) if status.isDirectory()]
    return sorted(child.getName() for child in children if files.exists(path(child, "_SUCCESS")))
