"""Small hand-written export files with the expected parse, written out literally."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from landing_builder import build
from stageline.operators import batches as B
from stageline.operators import reports as R
from stageline.plans.parse import ParsedExports
from stageline.sources.landing import current_deliveries

# All file contents below are made up for the test, broken ones on purpose.
CASES = {
    "doubled_quote": b'a;b\n1;"x""y"\n',
    "quoted_delimiter": b'a;b\n1;"x;y"\n',
    "quoted_newline": b'a;b\n1;"x\ny"\n',
    "stray_quote": b'a;b\n"x"y;1\n',
    "crlf": b"a;b\r\n1;x\r\n",
    "blank_lines": b"a;b\n\n   \n1;x\n;\n",
    "short_row": b"a;b;c\n1;x;y\n2;z\n",
    "long_row": b"a;b\n1;x\n2;y;z\n",
    "long_first_row": b"a;b\n1;2;3\n",
    "header_names": b"a;a;;b\n1;2;3;4\n",
    "header_case": b"a;A\n1;2\n",
    "header_only": b"a;b\n",
    "empty_file": b"",
    "unclosed_quote": b'a;b\n1;"x\n2;y\n',
    "quoted_crlf": b'a;b\r\n1;"x\r\ny"\r\n',
    "tab": b"a\tb\n1\t2\n",
    "comma_wins": b"id;amount, rub\n1;2\n",
    "quoted_header": b'"amount, rub";id\n1;2\n',
    "one_column": b"amount\n1\n",
    "cyrillic": "код;имя\n1;Ёё№\n".encode("cp1251"),
    "undefined_byte": b"a;b\n1;\x98\n",
    "markers": b'a;b\n1;NA\n2;"null"\n3;na\n',
    "four_types": b"i;f;b;s\n007;1e3;TRUE;2025-01-19\n",
    "not_numbers": b"a;b;c\n1d;1,5;yes\n",
    "nullable_int": b"a;b\n9007199254740993;x\n;y\n",
    "huge_int": b"a;b\n9223372036854775808;x\n",
    "all_null": b"a;b\n1;\n2;NA\n",
    "duplicates": b"a;b\n1;x\n1;x\n",
    # Made up for the test: an unterminated last line and a quoted blank record.
    "no_final_newline": b'a;b\n1;"x"',
    "quoted_blank_record": b'a;b\n"  "\n1;2\n',
    "delimiters_only_header": b";;\n1;2;3\n",
}
NAMES = list(CASES)
DAY0 = dt.date(2025, 3, 1)


@pytest.fixture(scope="module")
def parsed(spark):
    files = [
        {"data": data, "day": DAY0 + dt.timedelta(days=i), "name": f"{name}.csv", "file_id": i + 1}
        for i, (name, data) in enumerate(CASES.items())
    ]
    landing = build(spark, files)
    return ParsedExports(landing.lines, current_deliveries(landing.files), chunk_lines=2, chunk_records=2)


@pytest.fixture(scope="module")
def results(parsed):
    status = {r.file_id: r for r in parsed.status.collect()}
    cells = {}
    for r in R.normalize_missing_markers(parsed).collect():
        cells.setdefault(r.file_id, {}).setdefault(r.record_no, {})[r.column_no] = r.value
    raw = {}
    for r in R.scan_delimited_files(parsed).collect():
        raw.setdefault(r.file_id, {}).setdefault(r.record_no, {})[r.column_no] = r.cell
    names = {}
    for r in R.header_column_names(parsed).collect():
        names.setdefault(r.file_id, {})[r.column_no] = r.column_name
    membership = parsed.deliveries.select("dataset", "batch_date", "file_id")
    types = {}
    for r in B.batch_types(parsed, membership).collect():
        types.setdefault((r.batch_date - DAY0).days + 1, {})[r.column_name] = r.data_type
    return status, cells, raw, names, types


def fid(name):
    return NAMES.index(name) + 1


def rows(table, name):
    recs = table.get(fid(name), {})
    return [tuple(recs[r][c] for c in sorted(recs[r])) for r in sorted(recs)]


def test_errors(results):
    status = results[0]
    expected = {
        "stray_quote": "stray_quote",
        "long_row": "long_row",
        "long_first_row": "long_row",
        "empty_file": "empty_file",
        "unclosed_quote": "unclosed_quote",
        "undefined_byte": "undefined_byte",
    }
    for name in NAMES:
        assert status[fid(name)].error == expected.get(name), name


def test_quoting(results):
    raw = results[2]
    assert rows(raw, "doubled_quote") == [("1", 'x"y')]
    assert rows(raw, "quoted_delimiter") == [("1", "x;y")]
    assert rows(raw, "quoted_newline") == [("1", "x\ny")]
    assert rows(raw, "crlf") == [("1", "x")]
    assert rows(raw, "quoted_crlf") == [("1", "x\r\ny")]
    assert rows(raw, "no_final_newline") == [("1", "x")]


def test_blank_and_ragged_records(results):
    raw, cells = results[2], results[1]
    assert rows(raw, "blank_lines") == [("1", "x"), ("", "")]
    assert rows(cells, "blank_lines") == [("1", "x"), (None, None)]
    assert rows(cells, "short_row") == [("1", "x", "y"), ("2", "z", None)]
    assert rows(raw, "quoted_blank_record") == [("1", "2")]
    assert rows(raw, "duplicates") == [("1", "x"), ("1", "x")]
    assert rows(raw, "header_only") == []


def test_header_names(results):
    names = results[3]
    assert [names[fid("header_names")][i] for i in range(1, 5)] == ["a", "a.1", "Unnamed: 2", "b"]
    assert [names[fid("header_case")][i] for i in (1, 2)] == ["a", "A"]
    assert [names[fid("delimiters_only_header")][i] for i in (1, 2, 3)] == ["Unnamed: 0", "Unnamed: 1", "Unnamed: 2"]
    assert [names[fid("cyrillic")][i] for i in (1, 2)] == ["код", "имя"]
    assert rows(results[2], "cyrillic") == [("1", "Ёё№")]


def test_delimiters(results):
    status = results[0]
    assert status[fid("tab")].delimiter == "\t"
    assert status[fid("comma_wins")].delimiter == ","
    assert status[fid("quoted_header")].delimiter == ";"
    assert status[fid("one_column")].delimiter is None
    assert rows(results[2], "one_column") == [("1",)]


def test_markers(results):
    assert rows(results[1], "markers") == [("1", None), ("2", None), ("3", "na")]


def test_types(results):
    types = results[4]
    assert types[fid("four_types")] == {"i": "bigint", "f": "double", "b": "boolean", "s": "string"}
    assert types[fid("not_numbers")] == {"a": "string", "b": "string", "c": "string"}
    assert types[fid("nullable_int")]["a"] == "bigint"
    assert types[fid("huge_int")]["a"] == "string"
    assert types[fid("all_null")]["b"] == "double"
    assert types[fid("header_only")] == {"a": "string", "b": "string"}


def test_typed_values(parsed):
    membership = parsed.deliveries.select("dataset", "batch_date", "file_id")
    out = B.apply_inferred_types(parsed, membership).where(F.col("file_id").isin(fid("four_types"), fid("nullable_int")))
    got = {(r.file_id, r.record_no, r.column_no): r for r in out.collect()}
    four = fid("four_types")
    assert got[(four, 1, 1)].long_value == 7
    assert got[(four, 1, 2)].double_value == 1000.0
    assert got[(four, 1, 3)].bool_value is True
    assert got[(four, 1, 4)].text_value == "2025-01-19"
    assert got[(fid("nullable_int"), 1, 1)].long_value == 9007199254740993
    assert got[(fid("nullable_int"), 2, 1)].long_value is None
    assert not math.isnan(got[(four, 1, 2)].double_value)


def test_ragged_records(parsed):
    got = {(r.file_id, r.record_no): (r.fields, r.expected, r.kind) for r in R.find_ragged_records(parsed).collect()}
    assert got[(fid("short_row"), 2)] == (2, 3, "short")
    assert got[(fid("long_row"), 2)] == (3, 2, "long")
    assert got[(fid("long_first_row"), 1)] == (3, 2, "long")
    assert (fid("undefined_byte"), 1) not in got


def test_profile(parsed):
    got = {r.file_id: r for r in R.profile_export_files(parsed).collect()}
    blank = got[fid("blank_lines")]
    assert (blank.data_rows, blank.columns, blank.short_rows, blank.blank_lines, blank.null_cells, blank.rows_all_null) == (2, 2, 0, 2, 2, 1)
    short = got[fid("short_row")]
    assert (short.data_rows, short.short_rows, short.null_cells) == (2, 1, 1)
    assert got[fid("header_only")].data_rows == 0
    assert fid("empty_file") not in got and fid("long_row") not in got


def test_batches_follow_file_validity(parsed, results):
    status = results[0]
    membership = parsed.deliveries.select("dataset", "batch_date", "file_id")
    for r in B.batch_status(parsed, membership).collect():
        f = (r.batch_date - DAY0).days + 1
        assert r.files == 1
        assert r.loadable == (status[f].error is None and status[f].column_names is not None)
