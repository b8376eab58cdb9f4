"""Replacing tables in the Spark catalog.

A load writes its rows to a fresh snapshot folder under the namespace's
location, never touching the data the current table reads.  Only when the
write has finished does the catalog switch: ``CREATE TABLE ... LOCATION`` the
new snapshot under a passing name, ``DROP TABLE`` the old one (external, so its
files stay) and rename.  A failed load therefore leaves the old table exactly as it was,
and a reader never sees a partially written table.  Between the last two
statements the name is briefly absent; :func:`publish_view` gives a
publication with no such gap.

Earlier snapshots are kept, which allows rollback; removing them is a
retention decision left to the operator.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def quote(identifier: str) -> str:
    """A back-quoted SQL identifier."""
    return "`" + identifier.replace("`", "``") + "`"


def table_name(namespace: str, name: str) -> str:
    return f"{quote(namespace)}.{quote(name)}"


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create ``namespace`` if it is absent; an existing one is left alone."""
    sql = f"CREATE NAMESPACE IF NOT EXISTS {quote(namespace)}"
    if location:
        sql += f" LOCATION '{_sql_string(location)}'"
    spark.sql(sql)


def namespace_location(spark: SparkSession, namespace: str) -> str:
    rows = spark.sql(f"DESCRIBE NAMESPACE EXTENDED {quote(namespace)}").collect()
    for row in rows:
        if row[0].strip().lower() == "location":
            return row[1]
    raise ValueError(f"namespace {namespace} has no location")


def _sql_string(s: str) -> str:
    return s.replace("\\", "\\\\").replace("'", "\\'")


def schema_ddl(schema: StructType) -> str:
    return ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)


def write_snapshot(df: DataFrame, namespace: str, name: str) -> str:
    """Write ``df`` to a new snapshot folder of ``namespace.name``; return its path."""
    spark = df.sparkSession
    root = namespace_location(spark, namespace).rstrip("/")
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    path = f"{root}/{name}__snapshots/{stamp}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return path


def point_table(spark: SparkSession, namespace: str, name: str, path: str, schema: StructType) -> None:
    """Make ``namespace.name`` an external Parquet table over ``path``.

    The new table is created under another name first, so whatever fails
    there leaves the old one in place.
    """
    full, new = table_name(namespace, name), table_name(namespace, f"{name}__new_{uuid.uuid4().hex[:12]}")
    spark.sql(f"CREATE TABLE {new} ({schema_ddl(schema)}) USING parquet LOCATION '{_sql_string(path)}'")
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    spark.sql(f"ALTER TABLE {new} RENAME TO {full}")


def replace_table(df: DataFrame, namespace: str, name: str) -> str:
    """Replace ``namespace.name`` with the rows and schema of ``df``.

    Returns the snapshot path the table now reads.
    """
    path = write_snapshot(df, namespace, name)
    point_table(df.sparkSession, namespace, name, path, df.schema)
    return path


def publish_view(spark: SparkSession, namespace: str, name: str, path: str) -> None:
    """Publish a snapshot as the view ``namespace.name`` in one catalog step.

    ``CREATE OR REPLACE VIEW`` swaps the definition atomically, so a reader
    resolves either the previous snapshot or this one, each complete.
    """
    spark.sql(
        f"CREATE OR REPLACE VIEW {table_name(namespace, name)} AS "
        f"SELECT * FROM parquet.`{path.replace('`', '``')}`"
    )


def read_snapshot(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of one snapshot (immutable, unlike the table name)."""
    return spark.read.schema(schema).parquet(path)
