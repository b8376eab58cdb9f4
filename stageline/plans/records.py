"""What the histories of deals and products tell: current states and versions."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stageline.functions.values import read_boolean, read_date, read_decimal, read_integer
from stageline.plans.history import History
from stageline.sources.landing import exists, subfolders

DEAL_COLUMNS = ["deal_id", "client_id", "status", "amount", "currency", "deal_date", "priority", "manager", "is_paid", "комментарий"]
PRODUCT_COLUMNS = ["product_id", "product_name", "brand", "product_type", "size", "price", "barcode"]

#: How typed columns are read; all others stay text.
READ = {
    "deal_id": read_integer,
    "client_id": read_integer,
    "amount": read_decimal,
    "deal_date": read_date,
    "is_paid": read_boolean,
    "product_id": read_integer,
    "size": read_integer,
    "price": read_decimal,
}


def typed(records: DataFrame, columns: list[str], key: str) -> DataFrame:
    """Records with an integer ``key``, their columns read by :data:`READ`."""
    values = [READ[c](c).alias(c) if c in READ else F.col(c) for c in columns]
    return records.select("file_id", "record_no", "batch_date", *values).where(F.col(key).isNotNull())


def newest(records: DataFrame, deliveries: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Per key the record of the latest day, then the later received file, the larger file id and record number."""
    ordered = records.join(deliveries.select("file_id", "received_at"), "file_id")
    order = F.struct("batch_date", "received_at", "file_id", "record_no")
    values = [c for c in ("batch_date", *columns) if c not in keys]
    best = ordered.groupBy(*keys).agg(F.max_by(F.struct(*values), order).alias("best"))
    return best.select(*keys, *(F.col("best").getField(c).alias(c) for c in values))


def latest_records(spark: SparkSession, history: History, key: str, root: str) -> DataFrame:
    """The current state: per ``key`` its newest record over all days, kept in folder ``root``.

    The state remembers the delivery table that it was made from.  Only keys
    that occur in deliveries taken in or replaced since are looked up again, in
    the records of all days, so a withdrawn record makes way for an older one.
    """
    states = [int(name) for name in subfolders(spark, root) if exists(spark, f"{root}/{name}/_SUCCESS")]
    last = max((n for n in states if n <= history.number), default=0)
    if last < history.number:
        before = replace(history, number=last)
        now, then = (h.deliveries.where("run is not null").select("file_id", "run") for h in (history, before))
        changed = now.exceptAll(then).unionByName(then.exceptAll(now))
        touched = typed(history.records_of(changed), history.columns, key).select(key).distinct()
        records = typed(history.records, history.columns, key)
        if last:
            records = records.join(touched, key, "left_semi")
        state = newest(records, history.deliveries, [key], history.columns)
        if last:
            state = state.unionByName(spark.read.parquet(f"{root}/{last}").join(touched, key, "left_anti"))
        state.write.parquet(f"{root}/{history.number}")
    return spark.read.parquet(f"{root}/{history.number}")


def versions(history: History, key: str) -> DataFrame:
    """Each run of days on which a key's record stays the same, with its first day and that of the next version.

    Of a key's records on one day the one from the later file counts.  Days
    without a record end nothing.
    """
    values = [c for c in history.columns if c != key]
    days = newest(typed(history.records, history.columns, key), history.deliveries, [key, "batch_date"], values)
    by_day = Window.partitionBy(key).orderBy("batch_date")
    same = F.lag(F.struct(*values)).over(by_day).eqNullSafe(F.struct(*values))
    starts = days.withColumn("starts", ~same).where("starts")
    return starts.select(key, *values, F.col("batch_date").alias("valid_from"), F.lead("batch_date").over(by_day).alias("valid_to"))
