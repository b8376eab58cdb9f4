"""Cutting lineage: write an intermediate result to the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str | None:
    """The folder the cluster names in ``spark.checkpoint.dir``, if any."""
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jdir.get() if jdir.isDefined() else None


def new_run_folder(spark: SparkSession) -> str | None:
    """A fresh folder for one run's intermediate results, or None."""
    root = checkpoint_root(spark)
    if not root:
        return None
    return f"{root.rstrip('/')}/stageline-{uuid.uuid4().hex}"


def remove_run_folder(spark: SparkSession, folder: str | None) -> None:
    """Delete a folder made by :func:`new_run_folder` in this run."""
    if not folder or "/stageline-" not in folder:
        return
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame, name: str, folder: str | None = None, **options) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    Later jobs then read a compact columnar copy instead of recomputing the
    plan, and a lost executor costs a re-read, not a re-parse.  Without a
    checkpoint folder the plan stays lazy.  ``options`` are those of Spark's
    Parquet writer.
    """
    spark = df.sparkSession
    folder = folder or new_run_folder(spark)
    if not folder:
        return df
    path = f"{folder}/{name}"
    df.write.options(**options).parquet(path)
    return spark.read.parquet(path)
