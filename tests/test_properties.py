"""Randomised files against the brute-force reader, and the decoding law."""

import datetime as dt
import os
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute
from landing_builder import build, split_lines
from stageline.functions.charset import encode_cp1251
from stageline.operators import reports as R
from stageline.plans.parse import ParsedExports
from stageline.sources.landing import current_deliveries, read_landing
from stageline.sources.lines import decode_lines

# Made-up pieces that exercise quoting, delimiters, line ends and Cyrillic bytes.
TOKENS = [b"a", b"b1", b" ", b";", b",", b"\t", b'"', b'""', b"\n", b"\r\n", "ё".encode("cp1251"), b"NA", b"x y"]
FILES = st.lists(st.sampled_from(TOKENS), min_size=0, max_size=30).map(b"".join)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(FILES, min_size=1, max_size=8), st.integers(min_value=1, max_value=4))
def test_random_files_match_brute_force(spark, contents, chunk):
    files = [{"data": d, "day": dt.date(2025, 3, 1), "file_id": i + 1} for i, d in enumerate(contents)]
    landing = build(spark, files)
    p = ParsedExports(landing.lines, current_deliveries(landing.files), chunk_lines=chunk, chunk_records=2)
    status = {r.file_id: r for r in p.status.collect()}
    spans = defaultdict(list)
    for r in R.assemble_records(p).collect():
        spans[r.file_id].append((r.record_no, r.first_line_no // 10, r.last_line_no // 10))
    cells = defaultdict(dict)
    for r in R.scan_delimited_files(p).collect():
        cells[r.file_id].setdefault(r.record_no, {})[r.column_no] = r.cell
    for i, data in enumerate(contents):
        fid = i + 1
        want = brute.parse_file(list(enumerate(split_lines(data))))
        assert status[fid].error == want["error"], data
        assert [(a, b) for _, a, b in sorted(spans.get(fid, []))] == want["records"], data
        if want["error"] is None and want.get("header") is not None:
            width = len(want["header"])
            rows = {n + 1: {c + 1: (row[c] if c < len(row) else None) for c in range(width)} for n, row in enumerate(want["data"])}
            assert cells.get(fid, {}) == rows, data


def test_decoding_round_trips(spark, data_dir):
    landing = read_landing(spark, os.path.join(data_dir, "sf0.001"))
    decoded = decode_lines(landing.lines)
    joined = decoded.join(landing.lines.dropDuplicates(["file_id", "line_no"]), ["file_id", "line_no"])
    good = joined.where(~F.col("bad_byte"))
    assert good.where(encode_cp1251(F.col("text")) != F.col("raw")).count() == 0
    bad = joined.where(F.col("bad_byte"))
    assert bad.where(F.col("text").isNotNull()).count() == 0
    assert bad.where(F.instr(F.hex("raw"), "98") == 0).count() == 0
    assert decoded.count() == landing.lines.select("file_id", "line_no").distinct().count()
