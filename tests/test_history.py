"""Histories of deals and products, compared with a direct reading of the rules."""

import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest

import brute
from stageline import jobs
from stageline.plans.records import DEAL_COLUMNS, PRODUCT_COLUMNS

D1, D2 = dt.date(2025, 3, 1), dt.date(2025, 3, 2)


def as_integer(v):
    return int(v) if v is not None and re.fullmatch(r"\s*[+-]?\d+\s*", v, re.A) and abs(int(v)) < 2**63 else None


def as_decimal(v):
    return float(v.replace(",", ".")) if v is not None and re.fullmatch(r"\s*[+-]?(\d+[.,]?\d*|[.,]\d+)([eE][+-]?\d+)?\s*", v, re.A) else None


def as_date(v):
    for form, order in ((r"\s*(\d{4})-(\d\d)-(\d\d)\s*", (1, 2, 3)), (r"\s*(\d\d)\.(\d\d)\.(\d{4})\s*", (3, 2, 1))):
        found = re.fullmatch(form, v or "", re.A)
        if found:
            try:
                return dt.date(*(int(found[k]) for k in order))
            except ValueError:
                return None
    return None


def as_boolean(v):
    return {"true": True, "false": False}.get((v or "").strip().lower())


READ = {
    "deal_id": as_integer, "client_id": as_integer, "amount": as_decimal, "deal_date": as_date, "is_paid": as_boolean,
    "product_id": as_integer, "size": as_integer, "price": as_decimal,
}


def expected(folder: str, dataset: str, columns: list, whole: bool) -> list:
    """(order, record as text) for every record that belongs to the history."""
    files = {r["file_id"]: r for r in pq.read_table(f"{folder}/export_files.parquet").to_pylist() if r["dataset"] == dataset}
    current = {}
    for r in sorted(files.values(), key=lambda r: (r["received_at"], r["file_id"])):
        current[r["path"]] = r
    lines = {r["file_id"]: [] for r in current.values()}
    for r in pq.read_table(f"{folder}/export_lines.parquet").to_pylist():
        if r["file_id"] in lines:
            lines[r["file_id"]].append((r["line_no"], r["raw"]))
    out = []
    for r in current.values():
        info = brute.parse_file(lines[r["file_id"]])
        names = brute.header_names(info["header"]) if not info["error"] and info["header"] else []
        if info["error"] or set(names) - set(columns) or (whole and set(columns) - set(names)):
            continue
        for no, row in enumerate(info["data"], 1):
            cells = dict(zip(names, row))
            values = {c: None if cells.get(c) in brute.MARKERS else cells.get(c) for c in columns}
            out.append(((r["batch_date"], r["received_at"], r["file_id"], no), values))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_deals_match_direct_reading(spark, data_dir, scratch, folder):
    base = os.path.join(data_dir, folder)
    rows = expected(base, "deal_info", DEAL_COLUMNS, False)
    found = jobs.stage_deal_history(spark, base, scratch)
    assert found.columns == ["file_id", "record_no", "batch_date", *DEAL_COLUMNS[:-1], "kommentariy"]
    want = sorted(((o[2], o[3], o[0], *v.values()) for o, v in rows), key=str)
    assert sorted(map(tuple, found.collect()), key=str) == want
    shown = spark.table("stage.deal_history")
    assert "комментарий" in shown.columns and shown.count() == len(want)
    refused = spark.table("stage.deal_history_refused")
    assert refused.where("reason is null").isEmpty()

    newest = {}
    for order, values in sorted(rows, key=lambda r: r[0]):
        typed = {c: READ[c](v) if c in READ else v for c, v in values.items()}
        if typed["deal_id"] is not None:
            newest[typed["deal_id"]] = (*typed.values(), order[0])
    latest = jobs.latest_deals(spark, base, scratch)
    assert sorted(map(tuple, latest.collect())) == sorted(newest.values())


def test_product_versions_match_direct_reading(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    days = {}
    for order, values in sorted(expected(base, "product_info", PRODUCT_COLUMNS, True), key=lambda r: r[0]):
        typed = [READ[c](v) if c in READ else v for c, v in values.items()]
        if typed[0] is not None:
            days.setdefault(typed[0], {})[order[0]] = tuple(typed)
    want = []
    for held in days.values():
        runs = []
        for day, values in sorted(held.items()):
            if not runs or runs[-1][0] != values:
                runs.append((values, day))
        want += [(*values, day, runs[k + 1][1] if k + 1 < len(runs) else None) for k, (values, day) in enumerate(runs)]
    assert sorted(map(tuple, jobs.product_versions(spark, base, scratch).collect()), key=str) == sorted(want, key=str)
