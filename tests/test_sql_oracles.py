"""Reports that plain SQL can state, compared with DuckDB over the same tables."""

import os

import duckdb
import pytest

from stageline import jobs
from stageline.operators.deliveries import MISSED_LATE_DELIVERIES_SQL, REQUEST_NAMESPACES_SQL
from stageline.sources.landing import RESOLVE_LANDING_FILES_SQL
from stageline.sources.lines import DETECT_DELIMITERS_SQL

CASES = [
    ("resolve_landing_files", RESOLVE_LANDING_FILES_SQL),
    ("detect_delimiters", DETECT_DELIMITERS_SQL),
    ("missed_late_deliveries", MISSED_LATE_DELIVERIES_SQL),
    ("create_stage_namespace", REQUEST_NAMESPACES_SQL),
]


def duck(base, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("export_files", "export_lines", "load_requests"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(base, t)}.parquet'")
    return con.execute(sql).fetchall()


def norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES)
def test_query_matches_sql(spark, data_dir, folder, name, sql):
    base = os.path.join(data_dir, folder)
    df = getattr(jobs, name)(spark, base)
    got = sorted(tuple(norm(v) for v in r) for r in df.collect())
    want = sorted(tuple(norm(v) for v in r) for r in duck(base, sql))
    assert got == want
