"""The landing area: delivered export files and their raw lines.

Three tables describe it:

* ``export_files``: one row per delivery (file_id, dataset, batch_date, path,
  received_at).  A later delivery to the same path overwrites the earlier file.
* ``export_lines``: the bytes of every delivery, one row per line
  (file_id, line_no, raw).  Rows repeated for the same (file_id, line_no) are
  copies of one line.
* ``load_requests``: the daily trigger log (request_id, logical_date, names,
  namespace, requested_at).
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Landing:
    """DataFrames of one landing area."""

    files: DataFrame
    lines: DataFrame
    requests: DataFrame | None = None

    @property
    def spark(self) -> SparkSession:
        return self.files.sparkSession


def read_landing(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> Landing:
    """Open ``export_files``, ``export_lines`` and ``load_requests`` under ``base_dir``."""

    def table(name: str) -> DataFrame:
        return spark.read.format(fmt).load(os.path.join(base_dir, f"{name}.{fmt}"))

    requests_path = os.path.join(base_dir, f"load_requests.{fmt}")
    requests = table("load_requests") if exists(spark, requests_path) else None
    return Landing(table("export_files"), table("export_lines"), requests)


def exists(spark: SparkSession, path: str) -> bool:
    """True when Spark's file system has a file or folder at ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder; none if it doesn't exist."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()] if fs.exists(hpath) else []


def _delivery_order() -> Column:
    # The current delivery of a path is the latest received; ties go to the
    # larger file_id.
    return F.struct("received_at", "file_id")


def current_deliveries(files: DataFrame, as_of: Column | None = None) -> DataFrame:
    """The delivery occupying each path, optionally as seen at time ``as_of``.

    One aggregate over ``path``; map-side partial aggregation keeps the
    shuffle to one row per path and partition.
    """
    if as_of is not None:
        files = files.where(F.col("received_at") <= as_of)
    latest = files.groupBy("path").agg(
        F.max_by(F.struct(*files.columns), _delivery_order()).alias("d")
    )
    return latest.select("d.*")


def resolve_landing_files(files: DataFrame) -> DataFrame:
    """Per path: the current delivery, its dataset and day, and delivery history."""
    order = _delivery_order()
    return files.groupBy("path").agg(
        F.max_by("file_id", order).alias("file_id"),
        F.max_by("dataset", order).alias("dataset"),
        F.max_by("batch_date", order).alias("batch_date"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )


# The same report in plain SQL over the three tables (used to cross-check).
RESOLVE_LANDING_FILES_SQL = """
WITH ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY path ORDER BY received_at DESC, file_id DESC) AS rn,
         count(*) OVER (PARTITION BY path) AS deliveries,
         min(received_at) OVER (PARTITION BY path) AS first_received_at,
         max(received_at) OVER (PARTITION BY path) AS last_received_at
  FROM export_files
)
SELECT path, file_id, dataset, batch_date, deliveries, first_received_at, last_received_at
FROM ranked WHERE rn = 1
"""
