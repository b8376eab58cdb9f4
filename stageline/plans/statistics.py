"""Statistics of deliveries, kept between runs.

One row per delivery says whether it is valid, names its columns and holds the
mergeable counts that type inference needs.  A delivery never changes, so each is
parsed once; the types of any set of files follow from their rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageline.functions.missing import nullify_markers
from stageline.operators.batches import batch_status, batch_types, column_stats
from stageline.operators.deliveries import request_names
from stageline.plans.parse import ParsedExports
from stageline.plans.staging import request_membership
from stageline.sources.landing import Landing, exists, subfolders

COUNTS = ["non_null", "all_integer", "fits_long", "all_number", "all_boolean"]
KEPT = (
    "file_id bigint, valid boolean, column_names array<string>, data_rows bigint, counts array<struct<column_no: int, "
    "non_null: bigint, all_integer: boolean, fits_long: boolean, all_number: boolean, all_boolean: boolean>>"
)

REQUEST = ("request_id", "table_name")


class DeliveryStatistics:
    """The statistics kept in folder ``root``; each run adds a folder, which counts once it is complete."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    @property
    def status(self) -> DataFrame:
        """One row per delivery seen so far: ``file_id``, ``valid``, ``column_names``, ``data_rows`` and ``counts``."""
        runs = [f"{self.root}/{name}" for name in subfolders(self.spark, self.root) if exists(self.spark, f"{self.root}/{name}/_SUCCESS")]
        return self.spark.read.schema(KEPT).parquet(*runs) if runs else self.spark.createDataFrame([], KEPT)

    @property
    def columns(self) -> DataFrame:
        """The counts, one row per delivery and column."""
        return self.status.select("file_id", F.inline("counts"))

    def add(self, landing: Landing, file_ids: DataFrame) -> int:
        """Parse those of the deliveries that have no statistics yet; returns how many they were."""
        new = landing.files.join(file_ids.select("file_id"), "file_id", "left_semi").join(self.status, "file_id", "left_anti")
        count = new.count()
        if count:
            parsed = ParsedExports(landing.lines, new)
            counts = F.struct(F.col("column_no").cast("int").alias("column_no"), *COUNTS)
            per_file = column_stats(parsed).groupBy("file_id").agg(F.collect_list(counts).alias("counts"))
            status = parsed.status.select("file_id", "valid", "column_names", F.col("data_rows").cast("long").alias("data_rows"))
            status.join(per_file, "file_id", "left").write.parquet(f"{self.root}/{uuid.uuid4().hex}")
            parsed.release()
        return count


def types_of_past_loads(landing: Landing, kept: DeliveryStatistics) -> DataFrame:
    """Per request, loaded table and column: the type that was staged, from the files that the request saw."""
    seen = request_membership(landing, landing.requests)
    kept.add(landing, seen)
    types = batch_types(kept, seen, REQUEST, stats=kept.columns)
    return types.select(*REQUEST, "column_no", "column_name", "data_type", "non_null")


def reload_differences(landing: Landing, current: DataFrame, kept: DeliveryStatistics) -> DataFrame:
    """Rows that loading a past day again would add or remove.

    Per dataset and day that would load: the rows of its ``current`` files
    against those of the files that its last successful request staged.  Files
    on both sides cancel out, so only the others are parsed; repeated rows count
    each time.
    """
    day = ["dataset", "batch_date"]
    seen = request_membership(landing, landing.requests)
    kept.add(landing, seen.select("file_id").unionByName(current.select("file_id")).distinct())
    now = current.join(batch_status(kept, current).where("loadable").select(*day), day).select(*day, "file_id")
    loaded = batch_status(kept, seen, REQUEST).where("loadable").select(*REQUEST)
    last = (
        request_names(landing.requests)
        .join(loaded, list(REQUEST))
        .groupBy(F.col("table_name").alias("dataset"), F.col("logical_date").alias("batch_date"))
        .agg(F.max_by(F.struct(*REQUEST), F.struct("requested_at", "request_id")).alias("request"))
        .join(now.select(*day).distinct(), day)
        .select(*day, "request.*")
    )
    before = seen.join(last, list(REQUEST)).select(*day, "file_id")

    sides = now.select("*", F.lit(1).alias("side")).unionByName(before.select("*", F.lit(-1).alias("side")))
    changed = sides.groupBy(*day, "file_id").agg(F.sum("side").alias("side")).where("side != 0")
    parsed = ParsedExports(landing.lines, landing.files.join(changed, "file_id", "left_semi"))
    per_file = changed.join(parsed.status.select("file_id", "column_names"), "file_id")
    data = parsed.join_files(parsed.data_records, per_file)
    positions = F.sequence(F.lit(0), F.col("header_fields") - 1)
    cells = F.transform(positions, lambda i: nullify_markers(F.get("cells", i)))
    rows = data.select(*day, "column_names", cells.alias("cells"), "side")
    copies = rows.groupBy(*day, "column_names", "cells").agg(F.sum("side").alias("more")).where("more != 0")
    change = F.when(F.col("more") > 0, "added").otherwise("removed")
    return copies.select(*day, change.alias("change"), F.abs("more").alias("copies"), "cells")
