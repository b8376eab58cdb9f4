"""Rescued records, compared with a reader that takes one record after the other."""

import os
from collections import Counter

import pytest

import brute
from landing_builder import build
from stageline.plans.parse import ParsedExports
from stageline.plans.rescue import RescuedExports, rescue_refused_files
from stageline.sources.landing import current_deliveries, read_landing
from stageline.sources.lines import detect_encodings


def rescued(lines: list, encoding: str) -> tuple[list, list]:
    """Judged records of one file, and the bytes of its faulty ones."""
    d, rows, at = brute.delimiter(lines[0][1]), [], 0
    lines = [(lines[0][0], lines[0][1].removeprefix(b"\xef\xbb\xbf")), *lines[1:]]
    while at < len(lines):
        found = brute.records(lines[at : at + 1], d)
        first, last, text, stray, is_open = found[0] if found else (lines[at][0], lines[at][0], "", False, False)
        if is_open and not stray:
            first, last, text, stray, is_open = brute.records(lines[at:], d)[0]
        if stray or is_open:
            rows.append((first, "quote", None, lines[at][1]))
            at += 1
            continue
        while at < len(lines) and lines[at][0] <= last:
            at += 1
        raw = text.encode("latin-1")
        try:
            cells = brute.cells(brute.strip_end(raw.decode(encoding)), d)
        except UnicodeDecodeError:
            rows.append((first, "undefined_byte", None, raw))
            continue
        if len(cells) > 1 or set(cells[0]) - brute.BLANK:
            rows.append((first, None, cells, raw))
    if not rows or rows[0][1]:
        return [], []
    width, quotes = len(rows[0][2]), any(r[1] == "quote" for r in rows)
    judged, aside = [], []
    for first, fault, cells, raw in rows[1:]:
        if not fault and len(cells) != width:
            fault = "long_row" if len(cells) > width else "short_row" if quotes else None
        judged.append((first, fault, None if fault else tuple(cells + [None] * (width - len(cells)))))
        if fault:
            aside.append((first, fault, raw))
    return judged, aside


def compare(landing, records, aside) -> Counter:
    """Check the results against the plain reader; returns how often each fault occurs."""
    current = current_deliveries(landing.files)
    refused = {r.file_id for r in ParsedExports(landing.lines, current).status.where("not valid").collect()}
    encodings = {r.file_id: r.encoding for r in detect_encodings(current, landing.lines).collect()}
    chosen = {f for f, name in encodings.items() if f in refused or name == "UTF-8"}
    lines = {}
    for r in landing.lines.collect():
        if r.file_id in chosen:
            lines.setdefault(r.file_id, {})[r.line_no] = bytes(r.raw)
    want, want_aside = Counter(), Counter()
    for file_id, own in lines.items():
        judged, faulty = rescued(sorted(own.items()), "utf-8" if encodings[file_id] == "UTF-8" else "cp1251")
        want.update((file_id, *row) for row in judged)
        want_aside.update((file_id, *row) for row in faulty)
    assert Counter((r.file_id, r.line_no, r.fault, r.cells and tuple(r.cells)) for r in records.collect()) == want
    assert Counter((r.file_id, r.line_no, r.fault, bytes(r.raw)) for r in aside.collect()) == want_aside
    return Counter(row[2] for row in want)


# File contents are made up, most of them broken on purpose.
BROKEN = [
    b"",
    b'a;b\n1;2\n"3"x;4\n5;6\n7\n8;9;10\n\x98;1\n',
    b'a;b\n"1\n2";3\n"4;5\n6;7\n"8";9\n"10\n11"x;12\n13;"14\n15"\n"16;17\n18;19',
    b'a;b\n"1\n2";"3\n4";"5\n6\n7;8\n',
    b'a;b\n1;"2\n3";"4\n5"\n6;"7\n8;9\n"10";"11\n12"\n1;2;3\n',
    b'a"b";c\n"x"y;1\n2;3\n',
    b'"a"b;c\n1;2\n',
    b'\n \na;b\n\n1\n1;2;3\n " \n',
    "﻿\"имя\";б\nЁж;«да»\nодин\n\"ж\nук\";1\n".encode(),
    "имя;б\nЁж;да\n".encode() + b"\xff;1\nx;y\n",
    "﻿\nимя\nЁж\n\"ж\"ук\n".encode(),
    b'a;b\n"' + b"1;2\n" * 30 + b'3";4\n"5"x;6\n',
]


def test_sound_records_of_broken_files(spark, scratch):
    landing = build(spark, [{"data": data} for data in BROKEN])
    records, aside = rescue_refused_files(landing, f"{scratch}/rescued")
    assert set(compare(landing, records, aside)) == {None, "quote", "undefined_byte", "long_row", "short_row"}


def test_spans_are_followed_across_chunks(spark):
    landing = build(spark, [{"data": data} for data in BROKEN[1:8]])
    whole, parts = (
        {(r.file_id, r.line_no, r.fault, str(r.cells)) for r in RescuedExports(landing.lines, landing.files, chunk_lines=c, chunk_records=2).judged_records.collect()}
        for c in (1 << 16, 20)
    )
    assert whole == parts and len(whole) > 20


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_delivered_files(spark, data_dir, scratch, folder):
    landing = read_landing(spark, os.path.join(data_dir, folder))
    compare(landing, *rescue_refused_files(landing, f"{scratch}/rescued"))
