"""Whole rows as one struct column, so that an operator can carry any columns along."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(rows: DataFrame, run: Callable, schema) -> DataFrame:
    """Run a function over the Arrow batches of ``rows``.

    Batches are bounded by bytes, as texts may be long.  The setting stays in
    the session, because the result is lazy; one that is there is kept.
    """
    if rows.sparkSession.conf.get(BATCH_BYTES, None) is None:
        rows.sparkSession.conf.set(BATCH_BYTES, str(8 << 20))
    return rows.mapInArrow(run, schema)


def _inner(column: str, text: str) -> str:
    return "text_" if column == text else f"{column}_"


def packed(docs: DataFrame, text: str = "text") -> DataFrame:
    """All columns in ``row``: the text as ``text_``, the others with an underscore after their names."""
    return docs.select(F.struct(*(F.col(f"`{c}`").alias(_inner(c, text)) for c in docs.columns)).alias("row"))


def unpacked(docs: DataFrame, text: str = "text", new_text: Column | None = None) -> Column:
    """``row`` with the names of ``docs`` again, and another text if one is given."""
    fields = [new_text if c == text and new_text is not None else F.col("row").getField(_inner(c, text)) for c in docs.columns]
    return F.struct(*(f.alias(c) for f, c in zip(fields, docs.columns, strict=True))).alias("row")
