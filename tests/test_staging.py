"""Loads into the catalog and over JDBC: replace, refuse, keep, resume."""

import datetime as dt
import os
import uuid

import pytest

from landing_builder import build
from stageline.plans import staging as S
from stageline.sinks import catalog
from stageline.streaming.arrivals import run_arrivals

# File contents in these tests are made up, some broken on purpose.
D1, D2, D3 = dt.date(2025, 3, 1), dt.date(2025, 3, 2), dt.date(2025, 3, 3)


def ns():
    return "t_" + uuid.uuid4().hex[:8]


def table_rows(spark, namespace, name):
    return sorted(tuple(r) for r in spark.table(catalog.table_name(namespace, name)).collect())


def test_namespace_twice_keeps_tables(spark):
    space = ns()
    landing = build(spark, [{"data": b"a;b\n1;x\n", "day": D1}])
    catalog.ensure_namespace(spark, space)
    S.stage_batch(spark, landing, "deal_info", namespace=space)
    catalog.ensure_namespace(spark, space)
    assert table_rows(spark, space, "deal_info") == [(1, "x")]


def test_schema_drift_replaces_columns_and_rows(spark):
    space = ns()
    landing = build(spark, [
        {"data": b"a;b\n1;x\n2;y\n", "day": D1},
        {"data": b"a;c;d\n3;TRUE;1.5\n", "day": D2},
    ])
    S.stage_batch(spark, landing, "deal_info", D1, namespace=space)
    S.stage_batch(spark, landing, "deal_info", D2, namespace=space)
    df = spark.table(catalog.table_name(space, "deal_info"))
    assert df.columns == ["a", "c", "d"]
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["bigint", "boolean", "double"]
    assert table_rows(spark, space, "deal_info") == [(3, True, 1.5)]


def test_reload_gives_same_rows(spark):
    space = ns()
    landing = build(spark, [{"data": b"a;b\n1;x\n1;x\n", "day": D1}])
    S.stage_batch(spark, landing, "deal_info", namespace=space)
    S.stage_batch(spark, landing, "deal_info", namespace=space)
    assert table_rows(spark, space, "deal_info") == [(1, "x"), (1, "x")]


def test_refused_batch_keeps_table(spark):
    space = ns()
    landing = build(spark, [
        {"data": b"a;b\n1;x\n", "day": D1},
        {"data": b"a;b\n1;x\n2;y;z\n", "day": D2},
    ])
    S.stage_batch(spark, landing, "deal_info", D1, namespace=space)
    with pytest.raises(S.StagingError, match="long_row"):
        S.stage_batch(spark, landing, "deal_info", D2, namespace=space)
    assert table_rows(spark, space, "deal_info") == [(1, "x")]


def test_differing_headers_refused(spark):
    space = ns()
    landing = build(spark, [
        {"data": b"a;b\n1;x\n", "day": D1},
        {"data": b"a;c\n1;x\n", "day": D1},
    ])
    with pytest.raises(S.StagingError, match="header"):
        S.stage_batch(spark, landing, "deal_info", D1, namespace=space)
    assert not spark.catalog.tableExists(catalog.table_name(space, "deal_info"))


def test_header_only_gives_empty_string_table(spark):
    space = ns()
    landing = build(spark, [{"data": b"a;b\n", "day": D1}])
    S.stage_batch(spark, landing, "deal_info", namespace=space)
    df = spark.table(catalog.table_name(space, "deal_info"))
    assert df.columns == ["a", "b"]
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["string", "string"]
    assert df.count() == 0


def test_case_collisions_get_suffix_in_table(spark):
    space = ns()
    landing = build(spark, [{"data": "a;A;комментарий\n1;2;x\n".encode("cp1251"), "day": D1}])
    S.stage_batch(spark, landing, "deal_info", namespace=space)
    assert spark.table(catalog.table_name(space, "deal_info")).columns == ["a", "A.1", "комментарий"]


def test_request_with_missing_table_fails_after_loading_others(spark):
    space = ns()
    requests = [(1, D1, ["deal_info", "product_info", "deal_info"], space, dt.datetime(2025, 3, 2, 0, 1))]
    landing = build(spark, [{"data": b"a;b\n1;x\n", "day": D1}], requests)
    with pytest.raises(S.StagingError, match="product_info"):
        S.stage_request(spark, landing, 1)
    assert table_rows(spark, space, "deal_info") == [(1, "x")]
    assert not spark.catalog.tableExists(catalog.table_name(space, "product_info"))


def test_request_sees_only_earlier_deliveries(spark):
    space = ns()
    requests = [(1, D1, ["deal_info"], space, dt.datetime(2025, 3, 1, 21, 0))]
    landing = build(spark, [
        {"data": b"a;b\n1;x\n", "day": D1, "name": "p.csv", "received": dt.datetime(2025, 3, 1, 20, 0)},
        {"data": b"a;b\n2;y\n", "day": D1, "name": "p.csv", "received": dt.datetime(2025, 3, 1, 22, 0)},
    ], requests)
    summary = S.stage_request(spark, landing, 1).collect()
    assert [(r.table_name, r.row_count, r.column_count) for r in summary] == [("deal_info", 1, 2)]
    assert table_rows(spark, space, "deal_info") == [(1, "x")]


def test_view_publication_switches_whole_snapshots(spark):
    space = ns()
    landing = build(spark, [
        {"data": b"a;b\n1;x\n", "day": D1},
        {"data": b"a;c\n2;y\n3;z\n", "day": D2},
    ])
    first = S.stage_batch(spark, landing, "deal_info", D1, namespace=space, table="load")
    catalog.publish_view(spark, space, "deal_info", first.path)
    assert table_rows(spark, space, "deal_info") == [(1, "x")]
    second = S.stage_batch(spark, landing, "deal_info", D2, namespace=space, table="load")
    catalog.publish_view(spark, space, "deal_info", second.path)
    assert spark.table(catalog.table_name(space, "deal_info")).columns == ["a", "c"]
    assert table_rows(spark, space, "deal_info") == [(2, "y"), (3, "z")]
    # The earlier snapshot is intact for anyone still reading it.
    assert sorted(tuple(r) for r in first.read(spark).collect()) == [(1, "x")]


def _replay_landing(spark, space):
    at = lambda d, h=0: dt.datetime.combine(d, dt.time(h)) + dt.timedelta(days=1)
    requests = [
        (1, D1, ["deal_info"], space, at(D1)),
        (2, D2, ["deal_info"], None, at(D2)),
        (3, D2, ["deal_info"], space, at(D2, 3)),
        (4, D3, ["deal_info", "client_info"], space, at(D3)),
    ]
    files = [
        {"data": b"a;b\n1;x\n", "day": D1},
        {"data": b"a;b\n2;y\n2;y;z\n", "day": D2, "name": "f.csv", "received": dt.datetime(2025, 3, 2, 20)},
        {"data": b"a;b\n2;y\n", "day": D2, "name": "f.csv", "received": dt.datetime(2025, 3, 3, 2)},
        {"data": b"a\n3\n", "day": D3},
    ]
    return build(spark, files, requests)


def test_replay_outcomes_and_resume(spark, scratch):
    space = ns()
    landing = _replay_landing(spark, space)
    full = S.replay_requests(spark, landing, os.path.join(scratch, "full"))
    got = sorted((r.request_id, r.table_name, r.outcome, r.row_count) for r in full.collect())
    assert got == [
        (1, "deal_info", "loaded", 1),
        (2, "deal_info", "failed", None),
        (3, "deal_info", "loaded", 1),
        (4, "client_info", "failed", None),
        (4, "deal_info", "loaded", 1),
    ]
    assert table_rows(spark, space, "deal_info") == [(3,)]

    space2 = ns()
    landing2 = _replay_landing(spark, space2)
    state = os.path.join(scratch, "resumed")
    S.replay_requests(spark, landing2, state, stop_after=2)
    assert table_rows(spark, space2, "deal_info") == [(1, "x")]
    resumed = S.replay_requests(spark, landing2, state)
    again = sorted((r.request_id, r.table_name, r.outcome, r.row_count) for r in resumed.collect())
    assert again == got
    assert table_rows(spark, space2, "deal_info") == [(3,)]


def test_arrival_stream_stages_newest_loadable_day(spark, scratch):
    space = ns()
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    build(spark, [
        {"data": b"a;b\n1;x\n", "day": D1, "received": dt.datetime(2025, 3, 1, 20)},
        {"data": b"a;b\n2;y\n", "day": D2, "name": "f.csv", "received": dt.datetime(2025, 3, 2, 20)},
        {"data": b"a;b\n2;y;z\n", "day": D2, "name": "g.csv", "received": dt.datetime(2025, 3, 2, 21)},
        # A late delivery of an older day must not replace the newer table.
        {"data": b"a;b\n0;late\n", "day": D1, "name": "late.csv", "received": dt.datetime(2025, 3, 3, 9)},
    ], folder=folder)
    state = os.path.join(scratch, "state")
    stager = run_arrivals(spark, folder, state, namespace=space)
    # D2 loads when f.csv arrives; the broken g.csv then makes D2 fail, which
    # leaves the staged D2 table alone, and the late D1 file is older than it.
    assert sorted(tuple(r) for r in stager.staged_rows("deal_info").collect()) == [(2, "y")]
    again = run_arrivals(spark, folder, state, namespace=space)
    assert sorted(tuple(r) for r in again.staged_rows("deal_info").collect()) == [(2, "y")]


class OneTableBreaks(S.CatalogSink):
    """Fails to write or to publish the tables named so."""

    def write_group(self, spark, namespace, name, *rest):
        if name == "unwritten":
            raise OSError("disk full")
        return super().write_group(spark, namespace, name, *rest)

    def publish(self, spark, namespace, name, path, schema):
        if name == "unpublished":
            raise OSError("catalog away")
        super().publish(spark, namespace, name, path, schema)


def test_one_failed_table_leaves_the_others_replaced(spark):
    space, names = ns(), ["unwritten", "unpublished", "deal_info"]
    files = [{"data": b"a;b\n%d;x\n" % k, "day": day, "dataset": name} for k, day in enumerate((D1, D2)) for name in names]
    requests = [(k, day, names, space, dt.datetime(2025, 3, 5, k)) for k, day in enumerate((D1, D2))]
    landing = build(spark, files, requests)
    S.stage_request(spark, landing, 0)
    with pytest.raises(S.StagingError, match="(?s)unwritten .*disk full.*unpublished .*catalog away"):
        S.stage_request(spark, landing, 1, sink=OneTableBreaks())
    assert [table_rows(spark, space, name) for name in names] == [[(0, "x")], [(0, "x")], [(1, "x")]]


def test_replay_records_tables_that_could_not_be_replaced(spark, scratch):
    space, names = ns(), ["unwritten", "unpublished", "deal_info"]
    landing = build(spark, [{"data": b"a\n1\n", "day": D1, "dataset": n} for n in names], [(7, D1, names, space, dt.datetime(2025, 3, 5))])
    log = S.replay_requests(spark, landing, scratch, sink=OneTableBreaks())
    assert {r.table_name: r.outcome for r in log.collect()} == {"unwritten": "failed", "unpublished": "failed", "deal_info": "loaded"}


def test_failed_switch_keeps_the_old_table(spark):
    space = ns()
    landing = build(spark, [{"data": b"a;b\n1;x\n", "day": D1}])
    staged = S.stage_batch(spark, landing, "deal_info", namespace=space)
    broken = staged.schema.add("a", "string")  # a repeated column makes the new table fail
    with pytest.raises(Exception, match="COLUMN_ALREADY_EXISTS"):
        catalog.point_table(spark, space, "deal_info", staged.path, broken)
    assert table_rows(spark, space, "deal_info") == [(1, "x")]


def test_column_named_like_the_batch_number_and_header_only_view(spark):
    space = ns()
    S.stage_batch(spark, build(spark, [{"data": b"_batch;b\n1;x\n", "day": D1}]), "deal_info", namespace=space)
    assert table_rows(spark, space, "deal_info") == [(1, "x")]
    staged = S.stage_batch(spark, build(spark, [{"data": b"a;b\n", "day": D1}]), "deal_info", namespace=space)
    catalog.publish_view(spark, space, "shown", staged.path)
    assert spark.table(catalog.table_name(space, "shown")).columns == ["a", "b"]


def test_finding_a_loadable_request_infers_no_types(spark, monkeypatch):
    asked = dt.datetime(2025, 3, 3)
    requests = [
        (1, D1, ["deal_info"], None, asked),
        (2, D1, ["deal_info", "product_info"], None, asked + dt.timedelta(hours=1)),
        (3, D2, ["deal_info"], None, asked + dt.timedelta(hours=2)),
    ]
    landing = build(spark, [{"data": b"a;b\n1;x\n", "day": D1}, {"data": b'a;b\n1;"x\n', "day": D2}], requests)
    monkeypatch.setattr(S, "batch_types", None)
    assert S.latest_loadable_request(spark, landing) == 1
