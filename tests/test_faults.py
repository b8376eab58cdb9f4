"""Fault positions and encodings, compared with a reader that walks the bytes."""

import os
import re

import pytest

import brute
from landing_builder import build
from stageline import jobs
from stageline.operators.faults import locate_export_faults
from stageline.plans.parse import ParsedExports
from stageline.sources.lines import detect_encodings


def faults(lines: list) -> set:
    """(error, line_no) of one file."""
    if not lines:
        return {("empty_file", None)}
    d, out, state, records, current, opened = brute.delimiter(lines[0][1]), set(), "start", [], None, None
    for no, raw in lines:
        text, i = raw.decode("latin-1"), 0
        if "\x98" in text:
            out.add(("undefined_byte", no))
        if current is None:
            current = [no, 1, ""]
            records.append(current)
        while i < len(text):
            ch = text[i]
            i += 1
            if state == "quoted":
                if ch != '"':
                    current[2] += ch
                elif text[i : i + 1] == '"':
                    current[2] += ch
                    i += 1
                else:
                    state = "after"
            elif ch == "\n":
                current, state = None, "start"
            elif ch == d:
                current[1] += 1
                state = "start"
            elif state == "start" and ch == '"':
                state, opened = "quoted", no
            elif state == "after" and ch + text[i:] == "\r\n":
                pass
            else:
                if state == "after":
                    out.add(("stray_quote", no))
                current[2] += ch
                state = "text"
    if state == "quoted":
        out.add(("unclosed_quote", opened))
    rows = [r for r in records if r[1] > 1 or set(r[2]) - brute.BLANK]
    return out | {("long_row", r[0]) for r in rows if r[1] > rows[0][1]}


# File contents are made up, most of them broken on purpose.
BROKEN = [
    b"",
    b"a;b\n1;2\n",
    b'a;b\n"1"x;2\n1;2;3\n"1"x;"y"z\n\x98;1\n1;\x98\x98;3\n',
    b'a;b\n"1\n\x98;2;3\n4";5\n"6\n7";8;9\n"10;11\n12";"13\n14;15',
    b'a;b\n"1\n2";"3\n4";"5\n6\n7',
    b'"a\nb";c\n" \n"\n1;2;3\n1;""";;"";";4\n',
    b"one\ntwo\n\"th\"ree\n",
    b'a;b\n"x"\r;1\n"x"\r\n"x"\r',
    b'\n  \n""\n" \n\t"\na|b\n1|2|3\n',
]


def test_each_fault_has_its_line(spark):
    landing = build(spark, [{"data": data} for data in BROKEN])
    lines = {}
    for r in landing.lines.collect():
        lines.setdefault(r.file_id, []).append((r.line_no, bytes(r.raw)))
    want = {(i, *fault) for i in range(1, len(BROKEN) + 1) for fault in faults(sorted(lines.get(i, [])))}
    for chunk in (20, 1 << 16):
        parsed = ParsedExports(landing.lines, landing.files, chunk_lines=chunk, chunk_records=2)
        found = [tuple(r) for r in locate_export_faults(parsed).collect()]
        assert len(found) == len(set(found)) and set(found) == want
        assert {r.file_id for r in parsed.status.where("not valid").collect()} == {f[0] for f in want}


@pytest.mark.parametrize("folder", ["odd"])
def test_refused_files_have_faults(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    refused = {r.file_id for r in jobs.validate_export_files(spark, base).where("not valid").collect()}
    assert {r.file_id for r in jobs.locate_export_faults(spark, base).collect()} == refused


SEQUENCE = re.compile(
    rb"[\xC2-\xDF][\x80-\xBF]|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}|\xED[\x80-\x9F][\x80-\xBF]"
    rb"|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}|\xF4[\x80-\x8F][\x80-\xBF]{2}"
)


def test_encodings(spark):
    text = "ид;имя\n1;Ёж – «да»\n"
    contents = [text.encode("cp1251"), text.encode("utf-8"), text.encode("utf-8-sig"), b"", b"a;b\n", "я".encode() + b"\n\xff", "я".encode() + b"\n\xff\xfe\xfd",
                b"\xc0\x80 \xed\xa0\x80 \xf4\x90\x80\x80 \xf0\x9f\x98\x80", "РРРР Сегодня".encode("cp1251")]
    landing = build(spark, [{"data": data} for data in contents])
    want = set()
    for i, data in enumerate(contents, 1):
        high, well = sum(b > 127 for b in data), sum(map(len, SEQUENCE.findall(data)))
        want.add((i, "UTF-8" if 2 * well > high else "windows-1251", high, well))
    assert {tuple(r) for r in detect_encodings(landing.files, landing.lines).collect()} == want
    assert [w[1] for w in sorted(want)][:5] == ["windows-1251", "UTF-8", "UTF-8", "windows-1251", "windows-1251"]
