"""Intermediate results of a running operator in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stageline.plans.materialize import materialize, new_run_folder, remove_run_folder

#: Makes Spark delete a query's shuffle files when the query ends.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Saved:
    """Tables of one run: written once, read by later steps, removed when no longer needed.

    Without a checkpoint folder the tables stay lazy.
    """

    def __init__(self, spark: SparkSession):
        self.spark, self.folders = spark, {}

    def table(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and read it back; its shuffle files go as soon as it is written."""
        folder = new_run_folder(self.spark)
        before = self.spark.conf.get(CLEAN_UP, None)
        self.spark.conf.set(CLEAN_UP, "true")
        try:
            out = materialize(df, name, folder)
        finally:
            self.spark.conf.unset(CLEAN_UP) if before is None else self.spark.conf.set(CLEAN_UP, before)
        self.drop(name)
        self.folders[name] = folder
        return out

    def drop(self, *names: str) -> None:
        """Remove tables of this run that nothing reads any more."""
        for name in names:
            remove_run_folder(self.spark, self.folders.pop(name, None))
