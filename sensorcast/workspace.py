"""Where jobs keep the tables they write.

Every job that persists data (snapshots, registries, logs, stream
checkpoints) writes under one shared folder.  On a cluster that folder is
the one named by ``spark.checkpoint.dir``; it must be visible to every
executor, so a machine-local temporary folder is never used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/sensorcast/{job}/{uuid.uuid4().hex}"


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder and read it back, so that several steps share one computation."""
    path = f"{new_run_dir(df.sparkSession, job)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job itself wrote in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
