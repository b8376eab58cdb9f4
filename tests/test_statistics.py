"""Types of past loads and reload differences, from statistics kept per delivery."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import brute
from landing_builder import build
from stageline import jobs
from stageline.functions.types import value_stats
from stageline.operators.batches import batch_types
from stageline.plans import statistics
from stageline.plans.parse import ParsedExports
from stageline.plans.staging import request_membership
from stageline.sources.landing import Landing, current_deliveries, read_landing

D1, D2 = dt.date(2025, 3, 1), dt.date(2025, 3, 2)


def at(day, hour):
    return dt.datetime(2025, 3, day, hour)


def test_kept_statistics_give_the_types_of_a_fresh_parse(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    landing = read_landing(spark, base)
    seen = request_membership(landing, landing.requests)
    parsed = ParsedExports(landing.lines, landing.files.join(seen, "file_id", "left_semi"))
    fresh = batch_types(parsed, seen, statistics.REQUEST)
    found = jobs.types_of_past_loads(spark, base, scratch).collect()
    assert found and sorted(map(tuple, found)) == sorted(map(tuple, fresh.collect()))
    kept = statistics.DeliveryStatistics(spark, f"{scratch}/deliveries")
    assert kept.add(landing, seen) == 0  # nothing is parsed twice


# File contents are made up; p.csv is replaced and late.csv arrives after the load.
FILES = [
    {"data": b"a;b\n1;x\n1;x\n2;NA\n", "name": "p.csv", "received": at(1, 20)},
    {"data": b"a;b\n7;same\n", "name": "q.csv", "received": at(1, 20)},
    {"data": b"a;b\n1;x\n2;\n3;X\n4\n", "name": "p.csv", "received": at(2, 20)},
    {"data": b"a;b\n7;same\n7;same\n", "name": "late.csv", "received": at(3, 20)},
    {"data": b"c\n5\n5\n", "day": D2, "name": "never-loaded.csv", "received": at(3, 20)},
    {"data": b"a\n1\n", "dataset": "product_info", "name": "x.csv", "received": at(1, 20)},
    {"data": b'a\n"1"z\n', "dataset": "product_info", "name": "x.csv", "received": at(1, 22)},
]


def test_differences_of_a_reload(spark, scratch):
    names = ["deal_info", "product_info"]
    requests = [(1, D1, names, None, at(2, 0)), (2, D1, ["deal_info"], None, at(1, 1)), (3, D2, names, None, at(3, 0))]
    landing = build(spark, FILES, requests)
    kept = statistics.DeliveryStatistics(spark, scratch)
    found = statistics.reload_differences(landing, current_deliveries(landing.files), kept)
    want = {
        (D1, "removed", 1, ("1", "x")),
        (D1, "added", 1, ("3", "X")),
        (D1, "added", 1, ("4", None)),
        (D1, "added", 2, ("7", "same")),
        (D2, "added", 2, ("5",)),
    }
    assert sorted(((r.batch_date, r.change, r.copies, tuple(r.cells)) for r in found.collect()), key=str) == sorted(want, key=str)
    unchanged = Landing(landing.files.where("file_id in (1, 2)"), landing.lines, landing.requests)
    assert statistics.reload_differences(unchanged, current_deliveries(unchanged.files), kept).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_differences_match_direct_reading(spark, data_dir, scratch, folder):
    landing = read_landing(spark, os.path.join(data_dir, folder))
    files = {r.file_id: r for r in landing.files.collect()}
    lines = {f: [] for f in files}
    for r in landing.lines.collect():
        lines[r.file_id].append((r.line_no, bytes(r.raw)))
    info = {f: brute.parse_file(rows) for f, rows in lines.items()}

    def seen(dataset, day, until):
        paths = {}
        for r in sorted(files.values(), key=lambda r: (r.received_at, r.file_id)):
            if (r.dataset, r.batch_date) == (dataset, day) and r.received_at <= until:
                paths[r.path] = r.file_id
        return paths.values()

    def rows(chosen):
        """All rows of a batch, or None if it doesn't load."""
        names = {tuple(brute.header_names(info[f]["header"])) for f in chosen if not info[f]["error"] and info[f]["header"]}
        if not chosen or any(info[f]["error"] for f in chosen) or len(names) != 1:
            return None
        width = len(next(iter(names)))
        padded = ([*row, *[None] * (width - len(row))] for f in chosen for row in info[f]["data"])
        return Counter((*names, tuple(None if c in brute.MARKERS else c for c in row)) for row in padded)

    want = []
    for dataset, day in {(r.dataset, r.batch_date) for r in files.values()}:
        now, before = rows(seen(dataset, day, dt.datetime.max)), Counter()
        if now is None:
            continue
        for r in sorted(landing.requests.where(f"logical_date = date'{day}'").collect(), key=lambda r: (r.requested_at, r.request_id)):
            loaded = rows(seen(dataset, day, r.requested_at)) if dataset in r.names else None
            before = before if loaded is None else loaded
        want += [(dataset, day, "added", n, row[1]) for row, n in (now - before).items()]
        want += [(dataset, day, "removed", n, row[1]) for row, n in (before - now).items()]
    kept = statistics.DeliveryStatistics(spark, scratch)
    found = statistics.reload_differences(landing, current_deliveries(landing.files), kept).collect()
    assert sorted(((*r[:4], tuple(r.cells)) for r in found), key=str) == sorted(want, key=str)


def test_first_bytes_never_hide_a_number_or_boolean(spark):
    flags = {
        "\t+5 ": (True, True, False), " .5e1": (False, True, False), "inf": (False, True, False), "INFINITY": (False, True, False),
        "\n-Inf": (False, True, False), "truE": (False, False, True), "False": (False, False, True), "true ": (False, False, False),
        "Иван": (False, False, False), ":5": (False, False, False), "i5": (False, False, False),
    }
    values = spark.createDataFrame([(v,) for v in flags], "v string")
    found = values.groupBy("v").agg(*value_stats(F.col("v"))).collect()
    assert {r.v: (r.all_integer, r.all_number, r.all_boolean) for r in found} == flags
