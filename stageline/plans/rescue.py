"""The sound records of files that are refused or garbled, and the faulty ones apart.

The usual parse gives up a file at its first stray or unclosed quote, because
such a quote can turn all that follows inside out.  Here a quoted span may only
stay open at a line end if it is closed further down with nothing after it.
Otherwise the record is that one line, and reading resumes on the next.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stageline.operators.quotes import line_transitions
from stageline.plans.parse import ParsedExports
from stageline.sources.landing import Landing, current_deliveries
from stageline.sources.lines import detect_encodings

#: A UTF-8 byte-order mark, one code point per byte.
BYTE_ORDER_MARK = "\xef\xbb\xbf"

#: Encodings as :func:`detect_encodings` calls them, and as files are read in them.
READ_AS = {"UTF-8": "utf-8", "windows-1251": "cp1251"}


def closes_below(lines: DataFrame) -> DataFrame:
    """Add ``closes``: a span left open by this line is closed further down, with no text after it.

    Only the next line that closes an open span matters.  It is looked for in
    the line's own chunk, then in a table of one row per later chunk.  Copies
    of a line don't count as lines below it.
    """
    ends_span = ~F.col("open1") | F.col("stray1")
    soundly = F.when(ends_span, ~F.col("stray1"))
    chunks = lines.groupBy("file_id", "chunk").agg(F.min_by(soundly, F.when(ends_span, F.col("line_no"))).alias("next"))
    later = Window.partitionBy("file_id").orderBy(F.desc("chunk")).rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("file_id", "chunk", F.last("next", ignorenulls=True).over(later).alias("later"))
    below = Window.partitionBy("file_id", "chunk").orderBy(F.desc("line_no")).rangeBetween(Window.unboundedPreceding, -1)
    own = lines.withColumn("own", F.last(soundly, ignorenulls=True).over(below))
    return own.join(chunks, ["file_id", "chunk"]).withColumn("closes", F.coalesce("own", "later", F.lit(False))).drop("own", "later")


class RescuedExports(ParsedExports):
    """A parse in which a faulty quote costs one line; ``stray`` marks these lines."""

    def _texts(self, lines: DataFrame) -> DataFrame:
        marked = (F.col("line_no") == F.col("first_line_no")) & F.startswith("lat", F.lit(BYTE_ORDER_MARK))
        return super()._texts(lines).withColumn("lat", F.when(marked, F.substring("lat", 4, 1 << 30)).otherwise(F.col("lat")))

    def _transitions(self, lines: DataFrame) -> DataFrame:
        # read by the summary of chunks and by the lines themselves
        changes = line_transitions(lines).select("file_id", "chunk", "line_no", "bad", "open0", "open1", "stray0", "stray1")
        lines = closes_below(self._keep(changes, "transitions"))
        broken = F.col("stray0") | (F.col("open0") & ~F.col("closes"))
        return lines.withColumns({"open0": F.col("open0") & ~broken, "stray0": broken, "stray1": F.lit(False)}).drop("closes")

    def _mark_clean(self, parts: DataFrame) -> DataFrame:
        return parts.withColumn("clean", F.lit(True))

    @cached_property
    def judged_records(self) -> DataFrame:
        """Data records with their ``fault`` or null: ``file_id``, ``record_no``, ``line_no``, ``fault``, ``cells``.

        Sound records are padded with nulls to the header's width.  In a file
        with a faulty quote a short record may be the rest of a broken one, so it
        is a fault there.  Files without a sound header have no rows.
        """
        broken = F.when(F.col("stray"), "quote").when(F.col("bad_byte"), "undefined_byte")
        records = self.records.withColumn("fault", broken).where(F.col("fault").isNotNull() | ~F.col("is_blank"))
        files = records.groupBy("file_id").agg(F.min("record_no").alias("header_no"), F.bool_or("stray").alias("quotes"))
        heads = records.where("fault is null").select("file_id", F.col("record_no").alias("header_no"), F.col("n_fields").alias("width"))
        data = self.join_files(records, files.join(heads, ["file_id", "header_no"])).where("record_no > header_no")
        fault = (
            F.when(F.col("fault").isNotNull(), F.col("fault"))
            .when(F.col("n_fields") > F.col("width"), "long_row")
            .when(F.col("quotes") & (F.col("n_fields") < F.col("width")), "short_row")
        )
        padded = F.transform(F.sequence(F.lit(0), F.col("width") - 1), lambda i: F.get("cells", i))
        data = data.withColumn("fault", fault)
        return self._keep(
            data.select("file_id", "record_no", F.col("first_line_no").alias("line_no"), "fault", F.when(F.col("fault").isNull(), padded).alias("cells")),
            "judged",
        )

    @property
    def faulty_bytes(self) -> DataFrame:
        """Faulty records as they were delivered: ``file_id``, ``line_no``, ``fault`` and ``raw``."""
        faulty = self.judged_records.where("fault is not null").drop("cells").withColumnRenamed("line_no", "first_line")
        lines = self.text_lines.select("file_id", "record_no", F.struct("line_no", "lat").alias("line")).join(faulty, ["file_id", "record_no"])
        whole = lines.groupBy("file_id", "record_no", F.col("first_line").alias("line_no"), "fault").agg(F.sort_array(F.collect_list("line")).alias("parts"))
        text = F.array_join(F.transform("parts", lambda p: p["lat"]), "")
        return whole.select("file_id", "line_no", "fault", F.encode(text, "ISO-8859-1").alias("raw"))


def rescue_refused_files(landing: Landing, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the current files that are refused, or are UTF-8, record by record.

    Returns the judged records and the faulty ones with their original bytes,
    both written under ``folder``.
    """
    current = current_deliveries(landing.files)
    spark, usual = current.sparkSession, ParsedExports(landing.lines, current, keep_cells=False)
    found = usual.status.select("file_id", "valid").join(detect_encodings(current, landing.lines), "file_id")
    found.where("not valid or encoding = 'UTF-8'").select("file_id", "encoding").write.parquet(f"{folder}/files")
    usual.release()
    files = spark.read.parquet(f"{folder}/files")
    for name, encoding in READ_AS.items():
        rescued = RescuedExports(landing.lines, files.where(F.col("encoding") == name), encoding=encoding)
        rescued.judged_records.drop("record_no").write.mode("append").parquet(f"{folder}/records")
        rescued.faulty_bytes.write.mode("append").parquet(f"{folder}/set_aside")
        rescued.release()
    return spark.read.parquet(f"{folder}/records"), spark.read.parquet(f"{folder}/set_aside")
