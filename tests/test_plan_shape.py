"""Guards on the physical plan of the parse: properties that matter at scale."""

import datetime as dt

from landing_builder import build
from stageline.jobs import loadable_days
from stageline.operators.quotes import line_transitions, pack_states, unpack_states
from stageline.plans.parse import ParsedExports
from stageline.sources.landing import current_deliveries


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_parse_plan_shape(spark):
    landing = build(spark, [{"data": b'a;b\n1;"x\ny"\n2;z\n'}, {"data": b"c,d\n3,4\n"}])
    parsed = ParsedExports(landing.lines, current_deliveries(landing.files), keep=False)
    states, ends = parsed._scan
    for df in (states, ends, parsed.records):
        text = plan_text(df)
        assert "CartesianProduct" not in text
        assert "BroadcastNestedLoopJoin" not in text
    summary = [line for line in plan_text(ends).splitlines() if "max_by(a_fixed" in line]
    assert summary and all("HashAggregate" in line for line in summary)
    # The lines are shuffled by (file_id, chunk) for the scan, so one large
    # file spreads over many partitions.
    scan = plan_text(states)
    assert any("hashpartitioning(file_id" in line and "chunk" in line for line in scan.splitlines())


def test_records_are_never_joined_by_file_alone(spark):
    # The second file is made up: its stray quote swallows all later lines.
    swallowed = b'c,d\n"1"x,"2\n' + b"3,4\n" * 2000 + b'5",6\n'
    landing = build(spark, [{"data": b'a;b\n1;"x\ny"\n\n2;z\n'}, {"data": swallowed}])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        parsed = ParsedExports(landing.lines, current_deliveries(landing.files), chunk_lines=50, chunk_records=3)
        cells = parsed.padded_cells()
        assert sorted((r.record_no, r.column_no, r.cell) for r in cells.collect()) == [(1, 1, "1"), (1, 2, "x\ny"), (2, 1, "2"), (2, 2, "z")]
        joins = [line for line in plan_text(cells).splitlines() if "SortMergeJoin" in line and "LeftSemi" in line]
        assert joins and all("block" in line for line in joins)
        spans = parsed.records.where("file_id = 2 and last_line_no > first_line_no").collect()
        assert [(r.first_line_no, r.last_line_no, r.cells) for r in spans] == [(10, 20020, None)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_joining_facts_of_files_moves_no_records(spark):
    landing = build(spark, [{"data": b'a;b\n1;"x\ny"\n\n2;z\n'}, {"data": b"c,d\n3,4\n"}])
    parsed = ParsedExports(landing.lines, current_deliveries(landing.files))
    cells = parsed.padded_cells()
    text = plan_text(cells)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    assert "SortMergeJoin" not in plan_text(parsed.headers)
    assert sorted((r.record_no, r.column_no, r.cell) for r in cells.where("file_id = 1").collect()) == [
        (1, 1, "1"), (1, 2, "x\ny"), (2, 1, "2"), (2, 2, "z")
    ]


def test_lines_are_kept_as_bytes_and_packed(spark):
    landing = build(spark, [{"data": "имя;город\nАнна;Омск\n".encode("cp1251")}])
    parsed = ParsedExports(landing.lines, current_deliveries(landing.files))
    assert [r.cell for r in parsed.padded_cells().orderBy("column_no").collect()] == ["Анна", "Омск"]
    kept = spark.read.parquet(f"{parsed._folder}/line_scan")
    assert "string" not in {kind for name, kind in kept.dtypes if name != "delimiter"}
    assert all(".zstd." in path for path in kept.inputFiles())


def test_the_text_of_lines_is_never_moved(spark):
    landing = build(spark, [{"data": b'a;b\n1;"x\ny"\n' + b"2;z\n" * 200}, {"data": b"c,d\n3,4\n"}])
    parsed = ParsedExports(landing.lines, current_deliveries(landing.files))
    assert parsed.records.count() == 204
    assert "binary" not in {kind for _, kind in spark.read.parquet(f"{parsed._folder}/line_scan").dtypes}
    text = plan_text(parsed.text_lines)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_lines_stay_in_place_where_spark_would_send_no_table_by_itself(spark, monkeypatch):
    # As with many files: no table of one row per file is small enough for Spark's own limit.
    landing = build(spark, [{"data": b'a;b\n1;"x\ny"\n\n2;z\n'}, {"data": b"c,d\n3,4\n"}])
    plans, keep = {}, ParsedExports._keep

    def noted(self, df, name):
        plans[name] = plan_text(df)
        return keep(self, df, name)

    monkeypatch.setattr(ParsedExports, "_keep", noted)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        cells = ParsedExports(landing.lines, current_deliveries(landing.files)).padded_cells()
        assert "SortMergeJoin" not in plan_text(cells)
        assert "SortMergeJoin" not in plans["line_scan"]
        assert sorted((r.record_no, r.cell) for r in cells.where("file_id = 1").collect()) == [(1, "1"), (1, "x\ny"), (2, "2"), (2, "z")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_validity_is_found_without_writing_records(spark, scratch, monkeypatch):
    # The second day's stray quote is made up.
    days = [{"data": b'\na;b\n1;"x\ny"\n'}, {"data": b'a;b\n"1"x;2\n', "day": dt.date(2025, 3, 2)}]
    build(spark, days, folder=scratch)
    names, keep = [], ParsedExports._keep
    monkeypatch.setattr(ParsedExports, "_keep", lambda self, df, name: names.append(name) or keep(self, df, name))
    assert loadable_days(spark, scratch, "deal_info") == [dt.date(2025, 3, 1)]
    assert "status" in names and "records" not in names


def test_patterns_of_delimiters_are_not_compiled_for_each_line(spark):
    lines = spark.createDataFrame([('"a";b\n', ";"), ('"a\n', ";"), ('"a"b,c\n', ","), ('"a";b\n', None)], "lat string, delimiter string")
    found = line_transitions(lines)
    assert "RLIKE" not in plan_text(found).upper()
    assert [(r.open0, r.open1, r.stray0, r.stray1) for r in found.collect()] == [
        (False, False, False, True), (True, False, False, True), (False, False, True, True), (False, False, True, True)
    ]


def test_packed_states_give_back_every_state(spark):
    # Line numbers with gaps, copies and values on both sides of each block's end.
    numbers = [1, 2, 62, 63, 64, 65, 4094, 4095, 4096, 4097, 8191, 12345, 1 << 40]
    states = [(7, n, i % 3 == 1, i % 3 == 0, i % 5 == 4, i == 6, 10 + sum(k % 3 != 1 for k in range(i + 1))) for i, n in enumerate(numbers)]
    columns = ["file_id", "line_no", "in_quote", "ends_open", "stray", "bad", "record_no"]
    df = spark.createDataFrame(states, columns)
    packed = pack_states(df)
    assert packed.agg({"lines": "sum"}).first()[0] == len(numbers)
    again = unpack_states(df.select("file_id", "line_no").unionByName(df.select("file_id", "line_no")), packed)
    assert sorted(map(tuple, again.select(*columns).collect())) == sorted(states * 2)
