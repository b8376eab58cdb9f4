"""Where the faults of refused files are, so that a sender can mend a file in one go."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageline.functions.dialect import BLANK_LINE_PART, count_delimiters, reopens
from stageline.plans.parse import ParsedExports


def _fault(rows: DataFrame, error: str, line_no: str | Column = "line_no") -> DataFrame:
    return rows.select("file_id", F.lit(error).alias("error"), (F.col(line_no) if isinstance(line_no, str) else line_no).alias("line_no"))


def locate_export_faults(parsed: ParsedExports) -> DataFrame:
    """Every fault of every refused file: ``file_id``, ``error`` and ``line_no``.

    An unclosed quote is on the line where its span began, a record with too
    many fields on its first line; an empty file has no line.  Fields are
    counted line by line from the state that the line starts in, so a quote
    that swallows most of a file never gathers its text.
    """
    refused = parsed.status.where("not valid").select("file_id", "error", "unclosed_quote")
    faulty = refused.where("error != 'empty_file'").select("file_id", "unclosed_quote")
    states, lines = parsed.join_files(parsed.line_states, faulty), parsed.join_files(parsed.text_lines, faulty)

    opens = F.col("ends_open") & (~F.col("in_quote") | reopens(F.col("lat")))
    unclosed = lines.where(F.col("unclosed_quote") & opens).groupBy("file_id").agg(F.max("line_no").alias("line_no"))

    records = lines.groupBy("file_id", "record_no").agg(
        F.min("line_no").alias("line_no"),
        (F.sum(count_delimiters(F.col("lat"), F.col("delimiter"), F.col("in_quote"))) + 1).alias("fields"),
        F.bool_and(F.regexp_like("lat", F.lit(BLANK_LINE_PART))).alias("blank"),
    )
    rows = records.where((F.col("fields") > 1) | ~F.col("blank"))
    width = rows.groupBy("file_id").agg(F.min_by("fields", "record_no").alias("header_fields"))
    long_rows = parsed.join_files(rows, width).where("fields > header_fields")

    return (
        _fault(states.where("bad"), "undefined_byte")
        .unionByName(_fault(states.where("stray"), "stray_quote"))
        .unionByName(_fault(unclosed, "unclosed_quote"))
        .unionByName(_fault(long_rows, "long_row"))
        .unionByName(_fault(refused.where("error = 'empty_file'"), "empty_file", F.lit(None).cast("long")))
    )
