"""Line-level views of export files: first lines, delimiters, decoding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageline.functions.charset import has_undefined_byte, high_bytes, latin1, latin1_to_cp1251, utf8_bytes
from stageline.functions.dialect import detect_delimiter


def line_span(lines: DataFrame) -> DataFrame:
    """Per file: first and last line number and line count (two long columns read)."""
    return lines.groupBy("file_id").agg(
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
        F.count("line_no").alias("line_count"),
    )


def first_lines(lines: DataFrame, span: DataFrame) -> DataFrame:
    """The raw bytes of each file's first line.

    ``min_by(raw, line_no)`` would force a sort-based aggregate over every
    line; instead the lines are joined to the per-file span table (one row per
    file, usually broadcast) on (file_id, first line number).
    """
    firsts = lines.join(
        span.select("file_id", F.col("first_line_no").alias("line_no")), ["file_id", "line_no"]
    )
    # Rows repeated for one (file_id, line_no) are copies; keep one.
    return firsts.groupBy("file_id").agg(F.first("raw").alias("first_raw"))


def detect_delimiters(lines: DataFrame) -> DataFrame:
    """Delimiter of every file in ``lines``, from its first line."""
    firsts = first_lines(lines, line_span(lines))
    return firsts.select("file_id", detect_delimiter(latin1(F.col("first_raw"))).alias("delimiter"))


def decode_lines(lines: DataFrame) -> DataFrame:
    """Every line decoded from Windows-1251; lines with byte 0x98 get null text."""
    lat = latin1(F.col("raw"))
    bad = has_undefined_byte(lat)
    return lines.select(
        "file_id",
        "line_no",
        F.when(~bad, latin1_to_cp1251(lat)).alias("text"),
        bad.alias("bad_byte"),
    )


def detect_encodings(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per delivery: UTF-8 or Windows-1251, judged by all of its bytes above 0x7F.

    A file is UTF-8 when more than half of these bytes belong to well-formed
    UTF-8 sequences.  No sequence spans lines, so each line is counted alone and
    the counts are summed; a file without such bytes is Windows-1251.
    """
    text = lines.select("file_id", latin1(F.col("raw")).alias("lat"))
    counts = text.groupBy("file_id").agg(F.sum(high_bytes("lat")).alias("high_bytes"), F.sum(utf8_bytes("lat")).alias("utf8_bytes"))
    found = files.select("file_id").join(counts, "file_id", "left").na.fill(0)
    encoding = F.when(F.col("utf8_bytes") * 2 > F.col("high_bytes"), F.lit("UTF-8")).otherwise("windows-1251")
    return found.select("file_id", encoding.alias("encoding"), "high_bytes", "utf8_bytes")


# Delimiters in plain SQL (DuckDB): the first line's bytes are shown as text
# with non-printable bytes, quotes and backslashes escaped as \xNN, so quoted
# spans are removed as \x22 ... \x22 and a tab is looked for as \x09.
DETECT_DELIMITERS_SQL = r"""
WITH firsts AS (
  SELECT file_id, arg_min(raw, line_no) AS raw FROM export_lines GROUP BY file_id
), shown AS (
  SELECT file_id, regexp_replace(CAST(raw AS VARCHAR), '(\\x0D)?\\x0A$', '') AS line FROM firsts
), bare AS (
  SELECT file_id, regexp_replace(line, '\\x22.*?(\\x22|$)', '', 'g') AS rest FROM shown
)
SELECT file_id,
       CASE WHEN contains(rest, ',') THEN ','
            WHEN contains(rest, '\x09') THEN chr(9)
            WHEN contains(rest, ';') THEN ';'
            WHEN contains(rest, '|') THEN '|'
            WHEN contains(rest, ' ') THEN ' '
            WHEN contains(rest, ':') THEN ':'
       END AS delimiter
FROM bare
"""
