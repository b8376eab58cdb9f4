"""The Spark parse against a direct character-by-character reading of every file."""

import os
from collections import defaultdict

import pytest

import brute
from stageline.operators import reports as R
from stageline.plans.parse import ParsedExports
from stageline.sources.landing import current_deliveries, read_landing


def expected(spark, base):
    files = spark.read.parquet(os.path.join(base, "export_files.parquet")).collect()
    latest = {}
    for f in files:
        key = (f.received_at, f.file_id)
        if f.path not in latest or key > latest[f.path][0]:
            latest[f.path] = (key, f.file_id)
    current = sorted(v[1] for v in latest.values())
    lines = defaultdict(list)
    for r in spark.read.parquet(os.path.join(base, "export_lines.parquet")).collect():
        lines[r.file_id].append((r.line_no, bytes(r.raw)))
    return {f: brute.parse_file(lines.get(f, [])) for f in current}


@pytest.mark.parametrize("folder,chunk", [("sf0.001", 1 << 16), ("sf0.001", 7), ("odd", 5)])
def test_matches_brute_force(spark, data_dir, folder, chunk):
    base = os.path.join(data_dir, folder)
    exp = expected(spark, base)
    landing = read_landing(spark, base)
    p = ParsedExports(landing.lines, current_deliveries(landing.files), chunk_lines=chunk, chunk_records=max(2, chunk // 3))

    status = {r.file_id: r for r in p.status.collect()}
    assert set(status) == set(exp)
    for f, e in exp.items():
        assert status[f].error == e["error"], f
        assert status[f].delimiter == e["delimiter"], f
        if e.get("header") is not None and e["error"] in (None, "long_row"):
            assert list(status[f].column_names) == brute.header_names(e["header"]), f

    spans = defaultdict(list)
    for r in R.assemble_records(p).collect():
        spans[r.file_id].append((r.record_no, r.first_line_no, r.last_line_no))
    for f, e in exp.items():
        got = sorted(spans.get(f, []))
        assert [n for n, _, _ in got] == list(range(1, len(got) + 1)), f
        assert [(a, b) for _, a, b in got] == e["records"], f

    cells = defaultdict(dict)
    for r in R.scan_delimited_files(p).collect():
        cells[r.file_id].setdefault(r.record_no, {})[r.column_no] = r.cell
    for f, e in exp.items():
        if e["error"] is None and e.get("header") is not None:
            width = len(e["header"])
            want = {i + 1: {c + 1: (row[c] if c < len(row) else None) for c in range(width)} for i, row in enumerate(e["data"])}
            assert cells.get(f, {}) == want, f
        else:
            assert f not in cells, f
