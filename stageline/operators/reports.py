"""File-level and record-level reports over parsed exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageline.functions.missing import MISSING_MARKERS, nullify_markers
from stageline.plans.parse import ParsedExports


def assemble_records(parsed: ParsedExports) -> DataFrame:
    """Line span of every record of every file, blank records included."""
    return parsed.record_lines


def validate_export_files(parsed: ParsedExports) -> DataFrame:
    """Per delivery: valid, or the fault that makes the loader refuse it."""
    return parsed.status.select("file_id", "path", "valid", "error")


def header_column_names(parsed: ParsedExports) -> DataFrame:
    """Column names of every valid file, in header order (column_no from 1)."""
    valid = parsed.status.where("valid and column_names is not null")
    return valid.select("file_id", F.posexplode("column_names").alias("pos", "column_name")).select(
        "file_id", (F.col("pos") + 1).alias("column_no"), "column_name"
    )


def scan_delimited_files(parsed: ParsedExports) -> DataFrame:
    """Data cells of every valid file as written (quotes resolved)."""
    return parsed.padded_cells(valid_only=True)


def normalize_missing_markers(parsed: ParsedExports, markers=MISSING_MARKERS) -> DataFrame:
    """Data cells with the missing-value markers turned into nulls."""
    return parsed.padded_cells(valid_only=True).select(
        "file_id", "record_no", "column_no", nullify_markers(F.col("cell"), markers).alias("value")
    )


def find_ragged_records(parsed: ParsedExports) -> DataFrame:
    """Data records whose field count differs from their file's header."""
    data = parsed.data_records.where(F.col("n_fields") != F.col("header_fields"))
    return data.select(
        "file_id",
        "record_no",
        F.col("n_fields").alias("fields"),
        F.col("header_fields").alias("expected"),
        F.when(F.col("n_fields") < F.col("header_fields"), F.lit("short")).otherwise(F.lit("long")).alias("kind"),
    )


def profile_export_files(parsed: ParsedExports, markers=MISSING_MARKERS) -> DataFrame:
    """Per valid, non-empty file: record, column, short-row, blank-line and null counts."""
    data = parsed.join_files(parsed.data_records, parsed.status.where("valid").select("file_id"), "left_semi")
    padded = F.transform(F.sequence(F.lit(0), F.col("header_fields") - 1), lambda i: F.get("cells", i))
    nulls = F.size(F.filter(padded, lambda c: c.isNull() | c.isin(*markers)))
    per_file = data.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("data_rows"),
        F.count_if(F.col("n_fields") < F.col("header_fields")).alias("short_rows"),
        F.sum(nulls).alias("null_cells"),
        F.count_if(nulls == F.col("header_fields")).alias("rows_all_null"),
    )
    files = parsed.status.where("valid and first_line_no is not null").select(
        "file_id",
        F.coalesce(F.col("header_fields"), F.lit(0)).alias("columns"),
        F.coalesce(F.col("blank_records"), F.lit(0)).alias("blank_lines"),
    )
    out = files.join(per_file, "file_id", "left")
    return out.select(
        "file_id",
        F.coalesce("data_rows", F.lit(0)).alias("data_rows"),
        F.col("columns").cast("int").alias("columns"),
        F.coalesce("short_rows", F.lit(0)).alias("short_rows"),
        F.col("blank_lines").cast("long").alias("blank_lines"),
        F.coalesce("null_cells", F.lit(0)).cast("long").alias("null_cells"),
        F.coalesce("rows_all_null", F.lit(0)).alias("rows_all_null"),
    )
