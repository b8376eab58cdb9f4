"""Build small landing tables from file contents written out in a test."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from stageline.sources.landing import Landing

FILES_SCHEMA = "file_id bigint, dataset string, batch_date date, path string, received_at timestamp"
LINES_SCHEMA = "file_id bigint, line_no bigint, raw binary"
REQUESTS_SCHEMA = "request_id bigint, logical_date date, names array<string>, namespace string, requested_at timestamp"


def split_lines(data: bytes) -> list[bytes]:
    out, start = [], 0
    while start < len(data):
        end = data.find(b"\n", start)
        end = len(data) if end < 0 else end + 1
        out.append(data[start:end])
        start = end
    return out


def build(spark: SparkSession, files: list[dict], requests: list[tuple] | None = None, folder: str | None = None) -> Landing:
    """``files``: dicts with data (bytes) and optional dataset, day, name, received.

    Line numbers step by 10 so that they are increasing but not dense.
    Written to Parquet under ``folder`` when given, as the jobs expect.
    """
    frows, lrows = [], []
    for i, f in enumerate(files, start=1):
        day = f.get("day", dt.date(2025, 3, 1))
        dataset = f.get("dataset", "deal_info")
        name = f.get("name", f"part-{i:03d}.csv")
        received = f.get("received", dt.datetime.combine(day, dt.time(20, 0)) + dt.timedelta(minutes=i))
        fid = f.get("file_id", i)
        frows.append((fid, dataset, day, f"{day.isoformat()}/{dataset}.csv/{name}", received))
        for n, line in enumerate(split_lines(f["data"])):
            lrows.append((fid, n * 10, bytearray(line)))
    fdf = spark.createDataFrame(frows, FILES_SCHEMA)
    ldf = spark.createDataFrame(lrows, LINES_SCHEMA)
    rdf = spark.createDataFrame(requests or [], REQUESTS_SCHEMA)
    if folder:
        fdf.write.parquet(os.path.join(folder, "export_files.parquet"))
        ldf.write.parquet(os.path.join(folder, "export_lines.parquet"))
        rdf.write.parquet(os.path.join(folder, "load_requests.parquet"))
        fdf = spark.read.parquet(os.path.join(folder, "export_files.parquet"))
        ldf = spark.read.parquet(os.path.join(folder, "export_lines.parquet"))
        rdf = spark.read.parquet(os.path.join(folder, "load_requests.parquet"))
    return Landing(fdf, ldf, rdf)
