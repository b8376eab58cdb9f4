"""Batches: the files of one dataset and day, loaded together as one table.

A batch is any grouping of deliveries, given as a membership table
(batch key columns + ``file_id``).  Per-file results are computed once and
merged per batch, so one parse serves many batches (days, or replayed load
requests that saw different deliveries of the same day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stageline.functions.missing import nullify_markers
from stageline.functions.types import decide_type, merge_stats, typed_values, value_stats
from stageline.plans.parse import ParsedExports

BATCH_KEYS = ("dataset", "batch_date")


def batch_status(parsed: ParsedExports, membership: DataFrame, keys=BATCH_KEYS) -> DataFrame:
    """Per batch: file count, bad files, distinct header lists, data rows, loadable."""
    files = parsed.status.select("file_id", "valid", "column_names", "data_rows")
    m = membership.select(*keys, "file_id").join(files, "file_id", "left")
    valid = F.coalesce(F.col("valid"), F.lit(False))
    out = m.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(~valid).alias("bad_files"),
        F.count_distinct(F.when(valid, F.col("column_names"))).alias("headers"),
        F.max(F.when(valid, F.col("column_names"))).alias("column_names"),
        F.sum(F.when(valid, F.col("data_rows"))).alias("data_rows"),
    )
    return out.withColumn("loadable", (F.col("bad_files") == 0) & (F.col("headers") == 1))


def column_stats(parsed: ParsedExports) -> DataFrame:
    """Per valid file and column: the mergeable statistics type inference needs."""
    cells = parsed.padded_cells(valid_only=True)
    value = nullify_markers(F.col("cell"))
    return cells.groupBy("file_id", "column_no").agg(*value_stats(value))


def batch_types(
    parsed, membership: DataFrame, keys=BATCH_KEYS, status: DataFrame | None = None, stats: DataFrame | None = None
) -> DataFrame:
    """Per loadable batch and column: name, inferred type and non-null count.

    With ``stats``, the output of :func:`column_stats` kept from earlier,
    ``parsed`` needs only a ``status``.
    """
    status = status if status is not None else batch_status(parsed, membership, keys)
    loadable = status.where("loadable")
    columns = loadable.select(
        *keys, "data_rows", F.posexplode("column_names").alias("pos", "column_name")
    ).select(*keys, "data_rows", (F.col("pos") + 1).cast("int").alias("column_no"), "column_name")
    stats = (
        membership.select(*keys, "file_id")
        .join(column_stats(parsed) if stats is None else stats, "file_id")
        .groupBy(*keys, "column_no")
        .agg(*merge_stats())
    )
    typed = columns.join(stats, [*keys, "column_no"], "left").withColumn(
        "non_null", F.coalesce(F.col("non_null"), F.lit(0)).cast("long")
    )
    return typed.select(
        *keys,
        "column_no",
        "column_name",
        decide_type(F.coalesce(F.col("data_rows"), F.lit(0)) > 0).alias("data_type"),
        "non_null",
    )


def apply_inferred_types(parsed: ParsedExports, membership: DataFrame, keys=BATCH_KEYS) -> DataFrame:
    """Every cell of every loadable batch converted to its column's type."""
    column = F.struct("column_no", "data_type")
    types = batch_types(parsed, membership, keys).groupBy(*keys).agg(F.array_sort(F.collect_list(column)).alias("types"))
    per_file = membership.select(*keys, "file_id").join(types, [*keys]).select("file_id", "types")
    joined = parsed.join_files(parsed.padded_cells(valid_only=True), per_file).withColumn(
        "data_type", F.element_at("types", F.col("column_no").cast("int"))["data_type"]
    )
    value = nullify_markers(F.col("cell"))
    return joined.select(
        "file_id",
        "record_no",
        F.col("column_no").cast("int").alias("column_no"),
        "data_type",
        *typed_values(value, F.col("data_type")),
    )


def schema_string(types: DataFrame, keys) -> DataFrame:
    """Per batch: 'name type, name type, ...' in column order."""
    ordered = types.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("column_no", "column_name", "data_type"))).alias("cols")
    )
    return ordered.select(
        *keys,
        F.array_join(F.transform("cols", lambda c: F.concat_ws(" ", c["column_name"], c["data_type"])), ", ").alias("schema"),
    )


def staged_schema_changes(parsed: ParsedExports, membership: DataFrame) -> DataFrame:
    """Loadable batches whose schema differs from the dataset's previous loadable batch."""
    schemas = schema_string(batch_types(parsed, membership), BATCH_KEYS)
    w = Window.partitionBy("dataset").orderBy("batch_date")
    prev = schemas.select(
        "dataset",
        "batch_date",
        "schema",
        F.lag("batch_date").over(w).alias("previous_batch_date"),
        F.lag("schema").over(w).alias("previous_schema"),
    )
    return prev.where(F.col("previous_schema").isNotNull() & (F.col("schema") != F.col("previous_schema"))).select(
        "dataset", "batch_date", "previous_batch_date", "schema", "previous_schema"
    )
