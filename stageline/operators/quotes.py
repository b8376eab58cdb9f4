"""Quote state across lines: where records start and end.

A record ends at a line end outside quoted spans, so whether a line starts a
record depends on every earlier line of its file.  Each line is a function
from its start state (outside quotes / inside an open span) to its end state;
there are four such functions (identity, the two constants, swap) and the
start state of a line is the composition of all earlier ones.

The composition is a prefix scan.  To keep one very large file from landing
in a single task, lines are split into chunks of ``chunk_lines`` consecutive
line numbers.  Each chunk is scanned with window functions under both
possible start states; a small per-file scan over chunk summaries then fixes
each chunk's real start state and record-number offset, and one join on
(file_id, chunk) - the key the lines are already partitioned by - applies it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stageline.functions.dialect import pattern_for

DEFAULT_CHUNK_LINES = 1 << 16


def line_transitions(lines: DataFrame) -> DataFrame:
    """Add the per-line transition: end state from either start state.

    Input columns: ``lat`` (line as ISO-8859-1 text) and ``delimiter``.
    Adds booleans ``open0``/``open1`` (line end falls inside a quoted span when
    the line starts outside / inside one) and ``stray0``/``stray1`` (a quoted
    span is followed by text).  Lines without a quote skip the regexes.
    """
    body = F.col("lat")
    has_quote = F.instr("lat", '"') > 0
    d = F.col("delimiter")

    def matches(attr: str) -> Column:
        # unlike regexp_like, this keeps a pattern that varies compiled from row to row
        return F.regexp_instr(body, pattern_for(d, attr)) > 0

    return lines.select(
        "*",
        (has_quote & ~matches("closes_from_start")).alias("open0"),
        (~has_quote | ~matches("closes_from_open")).alias("open1"),
        (has_quote & matches("stray_from_start")).alias("stray0"),
        (has_quote & matches("stray_from_open")).alias("stray1"),
    )


def _xor(a, b):
    return (a & ~b) | (~a & b)


def _odd(n):
    return (n % 2) == 1


def scan_quote_state(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Start state, end state and record number of every line.

    Input: ``file_id``, ``chunk``, ``line_no`` plus the columns of
    :func:`line_transitions`.  Repeated (file_id, line_no) rows are copies and
    are kept once.  Returns ``(lines, files)``: lines gain ``in_quote`` (the
    line starts inside a quoted span), ``ends_open`` (its line end is inside
    one), ``stray`` and ``record_no`` (1 for the record starting at the first
    line); files holds ``file_id``, ``ends_in_quote`` (a span is still open
    at the end of the file) and ``last_record_no``.
    """
    return resolve_chunks(scan_chunks(lines))


def scan_chunks(lines: DataFrame) -> DataFrame:
    """Within-chunk pass: per line, the composite transition of the chunk's
    lines so far (after and before the line) and the record starts counted
    under both possible chunk start states.  One shuffle, by (file_id, chunk).
    """
    w = Window.partitionBy("file_id", "chunk").orderBy("line_no")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    deduped = (
        lines.withColumn("_prev_no", F.lag("line_no").over(w))
        .where(F.col("_prev_no").isNull() | (F.col("_prev_no") != F.col("line_no")))
        .drop("_prev_no")
    )

    const = F.col("open0") == F.col("open1")
    swap = F.col("open0") & ~F.col("open1")
    # Composite of the chunk's lines up to this one: either a constant end
    # state (a line that fixes the state occurred) followed by swaps, or the
    # chunk's start state flipped by the number of swaps.
    step1 = deduped.select(
        "*",
        F.sum(swap.cast("int")).over(upto).alias("_swaps"),
        F.last(F.when(const, F.col("open0")), ignorenulls=True).over(upto).alias("_cval"),
    )
    step2 = step1.select(
        "*",
        F.last(F.when(const, F.col("_swaps")), ignorenulls=True).over(upto).alias("_cswaps"),
    )
    after_fixed = F.col("_cval").isNotNull()
    after_val = _xor(F.col("_cval"), _odd(F.col("_swaps") - F.col("_cswaps")))
    after_par = _odd(F.col("_swaps"))
    step3 = step2.select(
        *[c for c in step2.columns if not c.startswith("_")],
        after_fixed.alias("a_fixed"),
        F.coalesce(after_val, F.lit(False)).alias("a_val"),
        after_par.alias("a_par"),
    )
    b_fixed = F.coalesce(F.lag("a_fixed").over(w), F.lit(False))
    b_val = F.coalesce(F.lag("a_val").over(w), F.lit(False))
    b_par = F.coalesce(F.lag("a_par").over(w), F.lit(False))
    step4 = step3.select("*", b_fixed.alias("b_fixed"), b_val.alias("b_val"), b_par.alias("b_par"))
    # A line starts a record when it starts outside quotes; count those under
    # both possible chunk start states.
    starts_if_out = F.when(F.col("b_fixed"), ~F.col("b_val")).otherwise(~F.col("b_par"))
    starts_if_in = F.when(F.col("b_fixed"), ~F.col("b_val")).otherwise(F.col("b_par"))
    return step4.select(
        "*",
        F.sum(starts_if_out.cast("long")).over(upto).alias("n_out"),
        F.sum(starts_if_in.cast("long")).over(upto).alias("n_in"),
    )


def resolve_chunks(scanned: DataFrame, keep=None) -> tuple[DataFrame, DataFrame]:
    """Across-chunk pass: a per-file scan over chunk summaries (one small row
    per chunk) fixes each chunk's start state and record offset; a join on
    (file_id, chunk) applies them to the lines.  See :func:`scan_quote_state`.
    ``keep``, if given, stores the chunk table (one row per chunk), which
    both results read.
    """
    # The composite after a chunk's last line; one max_by per field keeps the
    # aggregation buffers fixed-width, so it is a hash aggregate.
    chunks = scanned.groupBy("file_id", "chunk").agg(
        *[F.max_by(c, "line_no").alias(c) for c in ("a_fixed", "a_val", "a_par", "n_out", "n_in")]
    )
    wc = Window.partitionBy("file_id").orderBy("chunk")
    cupto = wc.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    c_swap = ~F.col("a_fixed") & F.col("a_par")
    c1 = chunks.select(
        "*",
        F.sum(c_swap.cast("int")).over(cupto).alias("_swaps"),
        F.last(F.when(F.col("a_fixed"), F.col("a_val")), ignorenulls=True).over(cupto).alias("_cval"),
    )
    c2 = c1.select(
        "*",
        F.last(F.when(F.col("a_fixed"), F.col("_swaps")), ignorenulls=True).over(cupto).alias("_cswaps"),
    )
    # State after each chunk, starting the file outside quotes.
    c_after = F.when(
        F.col("_cval").isNotNull(),
        _xor(F.col("_cval"), _odd(F.col("_swaps") - F.col("_cswaps"))),
    ).otherwise(_odd(F.col("_swaps")))
    c3 = c2.select("file_id", "chunk", "n_out", "n_in", c_after.alias("after"))
    c4 = c3.select(
        "*", F.coalesce(F.lag("after").over(wc), F.lit(False)).alias("x")
    )
    c5 = c4.select(
        "*",
        F.coalesce(
            F.sum(F.when(F.col("x"), F.col("n_in")).otherwise(F.col("n_out"))).over(
                wc.rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("offset"),
    )
    if keep is not None:
        c5 = keep(c5)
    chunk_start = c5.select("file_id", "chunk", "x", "offset")
    total = F.col("offset") + F.when(F.col("x"), F.col("n_in")).otherwise(F.col("n_out"))
    file_end = c5.groupBy("file_id").agg(
        F.max_by("after", "chunk").alias("ends_in_quote"),
        F.max_by(total, "chunk").alias("last_record_no"),
    )

    x = F.col("x")
    joined = scanned.join(chunk_start, ["file_id", "chunk"])
    in_quote = F.when(F.col("b_fixed"), F.col("b_val")).otherwise(_xor(x, F.col("b_par")))
    ends_open = F.when(F.col("a_fixed"), F.col("a_val")).otherwise(_xor(x, F.col("a_par")))
    internal = {"open0", "open1", "stray0", "stray1", "a_fixed", "a_val", "a_par", "b_fixed", "b_val", "b_par", "n_out", "n_in", "x", "offset"}
    out = joined.select(
        *[c for c in scanned.columns if c not in internal],
        in_quote.alias("in_quote"),
        ends_open.alias("ends_open"),
        F.when(in_quote, F.col("stray1")).otherwise(F.col("stray0")).alias("stray"),
        (F.col("offset") + F.when(x, F.col("n_in")).otherwise(F.col("n_out"))).alias("record_no"),
    )
    return out, file_end


#: Of these, ``stray`` and ``bad`` are rare: a row without any has no list for them.
PACKED_FLAGS = ("starts", "ends_open", "stray", "bad")


def pack_states(states: DataFrame) -> DataFrame:
    """Line states in a few bits a line: one row per file and block of 4,096 line numbers.

    Each element of a row's arrays covers 64 line numbers: a bit per line for
    each flag, and in ``before`` the record number reached by the lines above.
    ``lines`` counts the lines.  So states can be sent to the text of the lines,
    and the text stays where it is.
    """
    starts = ~F.col("in_quote")
    flags = {"starts": starts} | {c: F.col(c) for c in PACKED_FLAGS[1:]}
    bit = F.expr("shiftleft(1L, cast(line_no & 63 as int))")
    words = states.groupBy("file_id", F.expr("shiftright(line_no, 6)").alias("word")).agg(
        *[F.bit_or(F.when(flag, bit).otherwise(0)).alias(name) for name, flag in flags.items()],
        F.min(F.col("record_no") - starts.cast("int")).alias("before"),
        F.count(F.lit(1)).alias("lines"),
    )
    place = F.expr("cast(word & 63 as int)")
    columns = (*PACKED_FLAGS, "before")
    blocks = words.groupBy("file_id", F.expr("shiftright(word, 6)").alias("line_block")).agg(
        F.map_from_entries(F.collect_list(F.struct(place, F.struct(*columns)))).alias("words"),
        F.max(place).alias("last"),
        F.sum("lines").alias("lines"),
    )

    def listed(name: str) -> Column:
        return F.transform(F.sequence(F.lit(0), "last"), lambda i: F.try_element_at("words", i)[name])

    blocks = blocks.select("file_id", "line_block", "lines", *[listed(c).alias(c) for c in columns])
    return blocks.withColumns({c: F.when(F.exists(c, lambda w: w != 0), F.col(c)) for c in ("stray", "bad")})


def unpack_states(lines: DataFrame, packed: DataFrame) -> DataFrame:
    """Join lines to the output of :func:`pack_states`: adds the states and any other columns of ``packed``."""
    joined = lines.withColumn("line_block", F.expr("shiftright(line_no, 12)")).join(packed, ["file_id", "line_block"])

    def flag(name: str) -> Column:
        return F.expr(f"coalesce(shiftright(get({name}, cast(shiftright(line_no, 6) & 63 as int)), cast(line_no & 63 as int)) & 1, 0) = 1")

    # the starts of later lines are shifted out, the others counted
    record_no = F.expr(
        "get(before, cast(shiftright(line_no, 6) & 63 as int))"
        " + bit_count(shiftleft(get(starts, cast(shiftright(line_no, 6) & 63 as int)), 63 - cast(line_no & 63 as int)))"
    )
    others = [c for c in joined.columns if c not in {*PACKED_FLAGS, "before", "lines", "line_block"}]
    return joined.select(
        *others, (~flag("starts")).alias("in_quote"), *[flag(c).alias(c) for c in PACKED_FLAGS[1:]], record_no.alias("record_no")
    )
