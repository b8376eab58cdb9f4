"""Delivery timing against the daily trigger log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def request_names(requests: DataFrame) -> DataFrame:
    """One row per request and distinct table name."""
    return requests.select(
        "request_id",
        "logical_date",
        "requested_at",
        F.coalesce(F.col("namespace"), F.lit("stage")).alias("namespace"),
        F.explode(F.array_distinct("names")).alias("table_name"),
    )


def missed_late_deliveries(files: DataFrame, requests: DataFrame) -> DataFrame:
    """Deliveries a covering request ran without, and whether a later one saw them.

    A request covers a delivery of its logical date and one of its names; it
    sees deliveries received at or before it started.  The request log is
    small and does not grow with the data, so the join is a broadcast.
    """
    req = F.broadcast(request_names(requests))
    cov = files.join(
        req,
        (files["batch_date"] == req["logical_date"]) & (files["dataset"] == req["table_name"]),
    )
    per_file = cov.groupBy("file_id").agg(
        F.max_by(
            F.when(F.col("requested_at") < F.col("received_at"), F.col("request_id")),
            F.when(F.col("requested_at") < F.col("received_at"), F.struct("requested_at", "request_id")),
        ).alias("missed_request_id"),
        F.bool_or(F.col("requested_at") >= F.col("received_at")).alias("seen_later"),
    )
    return (
        files.join(per_file.where(F.col("missed_request_id").isNotNull()), "file_id")
        .select("file_id", "path", "batch_date", "received_at", "missed_request_id", "seen_later")
    )


MISSED_LATE_DELIVERIES_SQL = """
WITH req AS (
  SELECT DISTINCT request_id, logical_date, requested_at, unnest(names) AS table_name
  FROM load_requests
), cov AS (
  SELECT f.file_id, f.path, f.batch_date, f.received_at, r.request_id, r.requested_at
  FROM export_files f JOIN req r ON f.batch_date = r.logical_date AND f.dataset = r.table_name
), missed AS (
  SELECT file_id, request_id AS missed_request_id,
         row_number() OVER (PARTITION BY file_id ORDER BY requested_at DESC, request_id DESC) AS rn
  FROM cov WHERE requested_at < received_at
)
SELECT c.file_id, c.path, c.batch_date, c.received_at, m.missed_request_id,
       bool_or(c.requested_at >= c.received_at) AS seen_later
FROM cov c JOIN missed m ON c.file_id = m.file_id AND m.rn = 1
GROUP BY c.file_id, c.path, c.batch_date, c.received_at, m.missed_request_id
"""

REQUEST_NAMESPACES_SQL = """
SELECT DISTINCT coalesce(namespace, 'stage') AS namespace FROM load_requests
"""
