"""Where jobs write their snapshots, quarantines and exports.

Output goes below the session's checkpoint folder, the shared location a
cluster names in ``spark.checkpoint.dir``, in a fresh folder per job run,
so a rerun never overwrites an earlier run and an executor lost mid-job
costs only a recomputation.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises when none is configured."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
                           "to a folder shared by the cluster")
    return d.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job``."""
    return f"{shared_dir(spark)}/belegfluss/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back, cutting its lineage.

    Used where a costly result feeds several branches of a plan.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether there is a folder at ``path`` (any file system)."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path) and fs.getFileStatus(path).isDirectory()


def finished_folders(spark: SparkSession, folder: str, name: str) -> list[int]:
    """Numbers of the subfolders ``<name>=<number>`` of ``folder`` whose
    writing was completed, ascending (any file system)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        key, _, number = status.getPath().getName().partition("=")
        if key == name and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(number))
    return sorted(found)
