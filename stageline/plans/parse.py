"""Parse a set of delivered export files into records, cells and file status.

Plan, for a set of deliveries (one row per file_id):

1. Per file, the first and last line number (a hash aggregate over two long
   columns) and the first line's bytes; the delimiter comes from that line.
2. Whether a line starts inside quotes depends on all lines above it.  How each
   line changes that state is shuffled by (file_id, line_no div C), without its
   text; so a huge file is spread over many tasks.
3. The states found are packed into a few bits a line and sent to the lines,
   whose text is never moved.  Lines that hold a whole record (start and end
   outside quotes: nearly all) become records where they are; only lines of
   multi-line records are grouped by (file_id, record_no).
4. Records are split into cells with a regex per delimiter, decoded to
   Windows-1251 text.  The result is written once to the checkpoint folder.
5. Per-file status (faults, header, field counts) comes from hash aggregates
   over the records, never from collecting a file.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stageline.functions.charset import latin1, read_as, undefined_in
from stageline.functions.dialect import BLANK_CELL, detect_delimiter, split_cells, strip_line_end
from stageline.functions.names import header_names
from stageline.operators.quotes import DEFAULT_CHUNK_LINES, line_transitions, pack_states, resolve_chunks, scan_chunks, unpack_states
from stageline.plans.materialize import materialize, new_run_folder, remove_run_folder
from stageline.sources.lines import first_lines, line_span

# Blank records are numbered out of the data-record sequence with a per-file
# prefix count over blocks of this many record numbers.
DEFAULT_CHUNK_RECORDS = 4096

# Tables of one row per file are sent to all tasks up to this many files.
FEW_FILES = 250_000

# Packed line states are sent to all tasks up to this many words of 64 lines (some 100 MB).
FEW_WORDS = 1 << 22

# The numbers of blank records are sent to all tasks up to this many (some 30 MB).
FEW_BLANKS = 1 << 22

# Faults that make a file unloadable, in the order they are reported.
FAULTS = ("empty_file", "undefined_byte", "stray_quote", "unclosed_quote", "long_row")


class ParsedExports:
    """Records, cells and status of a set of deliveries.

    ``deliveries`` needs ``file_id`` and may carry ``dataset``, ``batch_date``,
    ``path`` and ``received_at``; ``lines`` is the export_lines table.
    ``delimiter`` holds for all files; without it, each file's first line tells.
    With ``keep_cells=False`` the records are not written: for callers that want
    the files' ``status`` and read no records themselves.
    """

    def __init__(
        self,
        lines: DataFrame,
        deliveries: DataFrame,
        chunk_lines: int = DEFAULT_CHUNK_LINES,
        chunk_records: int = DEFAULT_CHUNK_RECORDS,
        keep: bool = True,
        delimiter: str | None = None,
        encoding: str = "cp1251",
        keep_cells: bool = True,
    ):
        self.delimiter = delimiter
        self.encoding = encoding
        self.deliveries = deliveries
        self.chunk_lines = int(chunk_lines)
        self.chunk_records = int(chunk_records)
        self.keep = keep
        self.keep_cells = keep_cells
        self._lines = lines.select("file_id", "line_no", "raw")
        self._folder = new_run_folder(lines.sparkSession) if keep else None

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write an intermediate result to the checkpoint folder and read it back.

        Zstandard writes about half as much of export text as Spark's usual codec.
        """
        return materialize(df, name, self._folder, compression="zstd") if self._folder else df

    @cached_property
    def _blocks(self) -> DataFrame:
        """Per file: every block of ``chunk_records`` record numbers."""
        last = F.expr(f"last_record_no div {self.chunk_records}")
        return self._scan[1].select("file_id", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"))

    @property
    def _may_send(self) -> bool:
        """True when sizes are known from written tables and the session lets Spark send tables to all tasks."""
        return bool(self._folder) and not self._lines.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")

    @cached_property
    def _few_files(self) -> bool:
        """True when a table of one row per file can be sent to all tasks."""
        return self._may_send and self._spans.count() <= FEW_FILES

    def _small(self, per_file: DataFrame) -> DataFrame:
        """Tell Spark to send a table of one row per file to all tasks if that is safe."""
        return F.broadcast(per_file) if self._few_files else per_file

    def join_files(self, records: DataFrame, per_file: DataFrame, how: str = "inner") -> DataFrame:
        """Join a per-file table to rows that have ``file_id`` and ``record_no``.

        Spark can't tell how small a per-file table is and would move all records
        to join it; up to :data:`FEW_FILES` files it is sent to them instead.
        Beyond that the key is the file and a block of its record numbers, so the
        records of one very large file stay spread over many tasks.
        """
        if self._few_files:
            return records.join(self._small(per_file), "file_id", how)
        keyed = records.withColumn("block", F.expr(f"record_no div {self.chunk_records}"))
        return keyed.join(per_file.join(self._blocks, "file_id"), ["file_id", "block"], how).drop("block")

    def release(self) -> None:
        """Delete this parse's written intermediate results."""
        remove_run_folder(self.deliveries.sparkSession, self._folder)

    # -- line level -------------------------------------------------------

    @cached_property
    def _spans(self) -> DataFrame:
        """Per file with lines: first and last line number and line count, copies included."""
        return self._keep(line_span(self._lines).join(self.deliveries.select("file_id"), "file_id", "left_semi"), "spans")

    @cached_property
    def files(self) -> DataFrame:
        """Per file with lines: delimiter, first and last line number and line count, copies included."""
        firsts = first_lines(self._lines, self._small(self._spans))
        files = self._spans.join(firsts, "file_id").select(
            "file_id",
            "first_line_no",
            "last_line_no",
            "line_count",
            (F.lit(self.delimiter) if self.delimiter else detect_delimiter(latin1(F.col("first_raw")))).alias("delimiter"),
        )
        return self._keep(files, "files")

    @cached_property
    def _scan(self) -> tuple[DataFrame, DataFrame]:
        c = self.chunk_lines
        lines, facts, key = self._lines.withColumn("chunk", F.expr(f"line_no div {c}")), self.files.select("file_id", "delimiter", "first_line_no"), ["file_id"]
        if not self._few_files:
            # the lines are moved, so those of one very large file go to many tasks
            spread = F.sequence(F.expr(f"first_line_no div {c}"), F.expr(f"last_line_no div {c}"))
            facts, key = self.files.select("file_id", "delimiter", "first_line_no", F.explode(spread).alias("chunk")), ["file_id", "chunk"]
        lines = lines.join(self._small(facts), key)
        lines = self._texts(lines).withColumn("bad", undefined_in(F.col("lat"), self.encoding))
        # The within-chunk window pass is written once: the chunk summaries
        # read a few of its columns, and applying the chunk start states is
        # then a map-side join instead of a second window pass.
        changes = self._transitions(lines).select("file_id", "chunk", "line_no", "bad", "open0", "open1", "stray0", "stray1")
        scanned = self._keep(scan_chunks(changes), "line_scan")
        return resolve_chunks(scanned, keep=lambda chunks: self._keep(chunks, "chunks"))

    def _texts(self, lines: DataFrame) -> DataFrame:
        """Add ``lat``, the text of each line (``raw``) of a file that begins at ``first_line_no``."""
        return lines.withColumn("lat", latin1(F.col("raw")))

    def _transitions(self, lines: DataFrame) -> DataFrame:
        """How each line changes the quote state."""
        return line_transitions(lines)

    @property
    def line_states(self) -> DataFrame:
        """Per line, without its text: ``in_quote``, ``ends_open``, ``stray``, ``bad``, ``record_no``."""
        return self._scan[0]

    @cached_property
    def _packed(self) -> DataFrame:
        """The line states, packed, with the facts of each file that reading its lines takes."""
        packed = self._keep(pack_states(self.line_states), "packed_states")
        few = self._may_send and (packed.agg(F.sum(F.size("starts"))).first()[0] or 0) <= FEW_WORDS
        packed = packed.join(self._small(self.files.select("file_id", "delimiter", "first_line_no")), "file_id")
        return F.broadcast(packed) if few else packed

    @cached_property
    def _single_lines(self) -> DataFrame:
        """The lines without copies; only files that have some are searched for them."""
        found = self._packed.groupBy("file_id").agg(F.sum("lines").alias("lines")).join(self.files, "file_id")
        copied = self._keep(found.where("lines < line_count").select("file_id"), "copied")
        if self._folder and copied.isEmpty():
            return self._lines
        copied = self._small(copied)
        once = self._lines.join(copied, "file_id", "left_semi").dropDuplicates(["file_id", "line_no"])
        return self._lines.join(copied, "file_id", "left_anti").unionByName(once)

    @property
    def text_lines(self) -> DataFrame:
        """The lines with their states, ``delimiter`` and text: ``lat``, one code point per byte."""
        return self._texts(unpack_states(self._single_lines, self._packed)).drop("raw", "first_line_no")

    @property
    def record_lines(self) -> DataFrame:
        """First and last line of every record, blank records included; no text is read."""
        whole = ~F.col("in_quote") & ~F.col("ends_open")
        line = F.col("line_no")
        single = self.line_states.where(whole).select("file_id", "record_no", line.alias("first_line_no"), line.alias("last_line_no"))
        parts = self.line_states.where(~whole).groupBy("file_id", "record_no")
        return single.unionByName(parts.agg(F.min(line).alias("first_line_no"), F.max(line).alias("last_line_no")))

    # -- records ----------------------------------------------------------

    @cached_property
    def records(self) -> DataFrame:
        """One row per record of every file.

        Columns: file_id, record_no, first_line_no, last_line_no, cells
        (array<string>), n_fields, is_blank, and the record's faults:
        bad_byte (holds 0x98), stray (text after a closing quote), open_end
        (a quoted span is still open at its end: the file's last record).
        """
        records = self._read_records(self.text_lines)
        return self._keep(records, "records") if self.keep_cells else records

    def _read_records(self, states: DataFrame) -> DataFrame:
        """The records that some :attr:`text_lines` make up."""
        whole = ~F.col("in_quote") & ~F.col("ends_open")
        single = states.where(whole).select(
            "file_id",
            "record_no",
            F.col("line_no").alias("first_line_no"),
            F.col("line_no").alias("last_line_no"),
            "delimiter",
            "lat",
            F.col("bad").alias("bad_byte"),
            "stray",
            F.lit(False).alias("open_end"),
        )
        parts, gather = self._mark_clean(states.where(~whole)), F.col("clean")
        multi = parts.groupBy("file_id", "record_no").agg(
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
            F.first("delimiter").alias("delimiter"),
            F.array_sort(F.collect_list(F.when(gather, F.struct("line_no", "lat")))).alias("parts"),
            F.bool_or("bad").alias("bad_byte"),
            F.bool_or("stray").alias("stray"),
            F.max_by("ends_open", "line_no").alias("open_end"),
        ).select(
            "file_id",
            "record_no",
            "first_line_no",
            "last_line_no",
            "delimiter",
            F.when(F.size("parts") > 0, F.array_join(F.transform("parts", lambda p: p["lat"]), "")).alias("lat"),
            "bad_byte",
            "stray",
            "open_end",
        )
        records = single.unionByName(multi)
        # Decode once into a column; the splitter refers to it from every
        # delimiter branch.
        decoded = records.select(
            "file_id",
            "record_no",
            "first_line_no",
            "last_line_no",
            "delimiter",
            read_as(strip_line_end(F.col("lat")), self.encoding).alias("text"),
            "bad_byte",
            "stray",
            "open_end",
        )
        cells = F.when(~F.col("open_end"), split_cells(F.col("text"), F.col("delimiter")))
        split = decoded.select(
            "file_id", "record_no", "first_line_no", "last_line_no", cells.alias("cells"), "bad_byte", "stray", "open_end"
        )
        return split.select(
            "*",
            F.size("cells").alias("n_fields"),
            ((F.size("cells") == 1) & F.get("cells", 0).rlike(BLANK_CELL)).alias("is_blank"),
        )

    def _mark_clean(self, parts: DataFrame) -> DataFrame:
        """Add ``clean`` to lines of longer records: true where their text is wanted.

        A quote opened by mistake can swallow thousands of lines, but then its
        file is refused: text is gathered for files without faults only.
        """
        faulty = self.line_states.groupBy("file_id").agg(F.bool_or(F.col("bad") | F.col("stray")).alias("faulty"))
        closed = self._scan[1].where("not ends_in_quote")
        clean = closed.join(faulty.where("not faulty"), "file_id").select("file_id", F.lit(True).alias("clean"))
        return self.join_files(parts, clean, "left")

    @cached_property
    def file_stats(self) -> DataFrame:
        """Per file with lines, in one aggregate over its records: the faults
        visible before field counting, the header record number and width of
        the widest record, and blank and kept record counts."""
        kept = ~F.col("is_blank")
        stats = self.records.groupBy("file_id").agg(
            F.bool_or("bad_byte").alias("undefined_byte"),
            F.bool_or("stray").alias("stray_quote"),
            F.bool_or("open_end").alias("unclosed_quote"),
            F.min(F.when(kept, F.col("record_no"))).alias("header_no"),
            F.max(F.when(kept, F.col("n_fields"))).alias("max_fields"),
            F.count_if(F.col("is_blank")).alias("blank_records"),
            F.count_if(kept).alias("kept_records"),
            F.max("record_no").alias("record_count"),
        ).withColumn(
            "parse_ok", ~F.col("undefined_byte") & ~F.col("stray_quote") & ~F.col("unclosed_quote")
        )
        return self._keep(stats, "file_stats")

    @cached_property
    def parsed_records(self) -> DataFrame:
        """Records of files that parse: no 0x98, stray or unclosed quote."""
        ok = self.file_stats.where("parse_ok").select("file_id")
        return self.join_files(self.records, ok, "left_semi")

    @cached_property
    def headers(self) -> DataFrame:
        """Per parsed file: header record number, cells, names and field count,
        the widest record's field count and record counts."""
        stats = self.file_stats.where("parse_ok").drop("undefined_byte", "stray_quote", "unclosed_quote", "parse_ok")
        numbers = self._small(stats.select("file_id", F.col("header_no").alias("record_no")))
        if self.keep_cells:
            head = self.records.join(numbers, ["file_id", "record_no"])
        else:  # only the lines of headers are read as records again
            head = self._read_records(self.text_lines.join(numbers, ["file_id", "record_no"], "left_semi"))
        head = head.select("file_id", F.col("cells").alias("header_cells"))
        return stats.join(head, "file_id", "left").select(
            "*",
            header_names("header_cells").alias("column_names"),
            F.size("header_cells").alias("header_fields"),
        )

    @cached_property
    def status(self) -> DataFrame:
        """One row per delivery: faults, validity, delimiter and header."""
        d = self.deliveries
        s = (
            d.join(self.files, "file_id", "left")
            .join(self.file_stats, "file_id", "left")
            .join(self.headers.select("file_id", "header_cells", "column_names", "header_fields"), "file_id", "left")
        )
        empty = F.col("first_line_no").isNull()
        long_row = F.coalesce(F.col("max_fields") > F.col("header_fields"), F.lit(False))
        error = (
            F.when(empty, F.lit("empty_file"))
            .when(F.col("undefined_byte"), F.lit("undefined_byte"))
            .when(F.col("stray_quote"), F.lit("stray_quote"))
            .when(F.col("unclosed_quote"), F.lit("unclosed_quote"))
            .when(long_row, F.lit("long_row"))
        )
        out = s.select(
            "*",
            error.alias("error"),
            error.isNull().alias("valid"),
            F.coalesce(F.col("parse_ok"), F.lit(False)).alias("parsed"),
            F.coalesce(F.col("kept_records") - 1, F.lit(0)).alias("data_rows"),
        ).drop("parse_ok")
        # One row per file, read by most reports: keep it.
        return self._keep(out, "status")

    # -- data records -----------------------------------------------------

    @cached_property
    def data_records(self) -> DataFrame:
        """Data records of every parsed file, numbered from 1 after the header
        and skipped blank records.

        Columns: file_id, record_no (data numbering), source_record_no, cells,
        n_fields, header_fields.
        """
        rec = self.parsed_records
        head = self.status.where("parsed and header_no is not null").select(
            "file_id", "header_no", "header_fields", "blank_records", "record_count"
        )
        data = self.join_files(rec.where(~F.col("is_blank")), head).where(F.col("record_no") > F.col("header_no"))

        # Blank records before each data record, by blocks of record numbers:
        # a block lists at most chunk_records blank numbers, and a per-file
        # running sum over blocks gives the count before each block.
        b = self.chunk_records
        blanks = rec.where(F.col("is_blank")).select("file_id", "record_no")
        per_block = blanks.groupBy("file_id", F.expr(f"record_no div {b}").alias("block")).agg(
            F.count(F.lit(1)).alias("n"), F.collect_list("record_no").alias("blank_nos")
        )
        grid = head.where(F.col("blank_records") > 0).select(
            "file_id", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"record_count div {b}"))).alias("block")
        )
        wb = Window.partitionBy("file_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        blocks = grid.join(per_block, ["file_id", "block"], "left").select(
            "file_id",
            "block",
            F.coalesce(F.sum(F.coalesce("n", F.lit(0))).over(wb), F.lit(0)).alias("before"),
            "blank_nos",
        )
        # few records are blank: their numbers are sent to the others, which stay where they are
        blocks = self._keep(blocks, "blank_records")
        if self._few_files and (head.agg(F.sum("blank_records")).first()[0] or 0) <= FEW_BLANKS:
            blocks = F.broadcast(blocks)
        data = data.withColumn("block", F.expr(f"record_no div {b}")).join(blocks, ["file_id", "block"], "left")
        in_block = F.coalesce(
            F.size(F.filter("blank_nos", lambda n: n < F.col("record_no"))), F.lit(0)
        )
        skipped = F.coalesce(F.col("before"), F.lit(0)) + in_block
        return data.select(
            "file_id",
            (F.col("record_no") - 1 - skipped).alias("record_no"),
            F.col("record_no").alias("source_record_no"),
            "cells",
            "n_fields",
            "header_fields",
        )

    def padded_cells(self, valid_only: bool = True) -> DataFrame:
        """One row per data cell: file_id, record_no, column_no, cell.

        Short records are padded with null cells up to the header's width.
        """
        data = self.data_records
        if valid_only:
            data = self.join_files(data, self.status.where("valid").select("file_id"), "left_semi")
        return data.select(
            "file_id",
            "record_no",
            F.posexplode(
                F.transform(F.sequence(F.lit(0), F.col("header_fields") - 1), lambda i: F.get("cells", i))
            ).alias("pos", "cell"),
        ).select("file_id", "record_no", (F.col("pos") + 1).alias("column_no"), "cell")
