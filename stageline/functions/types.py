"""Whole-column type inference and casts for staged text.

A column's type is decided from all of its non-null values:

* every value is an integer (optional spaces, optional sign, digits) -> bigint
  when all fit in 64 bits, else string;
* otherwise every value is a decimal number with optional exponent, or
  inf/infinity in any case -> double;
* otherwise every value is true/false in any case -> boolean;
* otherwise string.

A column with no non-null values is double, or string when the batch has no
data rows.  The statistics behind the decision are counts and logical ANDs,
so they merge across files and partitions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER = r"\A\s*[+-]?\d+\s*\z"
NUMBER = r"(?i)\A\s*[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?|inf|infinity)\s*\z"
BOOLEAN = r"(?i)\A(?:true|false)\z"

TYPES = ("bigint", "double", "boolean", "string")


def value_stats(value: Column) -> list[Column]:
    """Aggregates over one column's values (nulls are ignored)."""
    present = value.isNotNull()
    # White space, signs, the point and digits all sort before ":", so most text
    # is told from numbers by its first byte, without a regex.
    early = value < ":"
    integer = early & value.rlike(INTEGER)
    number = (early | value.startswith("i") | value.startswith("I")) & value.rlike(NUMBER)
    return [
        F.count(value).alias("non_null"),
        F.bool_and(F.when(present, integer)).alias("all_integer"),
        F.bool_and(F.when(present & integer, value.try_cast("bigint").isNotNull())).alias("fits_long"),
        F.bool_and(F.when(present, number)).alias("all_number"),
        F.bool_and(F.when(present, F.length(value).between(4, 5) & value.rlike(BOOLEAN))).alias("all_boolean"),
    ]


def merge_stats() -> list[Column]:
    """Merge per-part outputs of :func:`value_stats`."""
    return [
        F.sum("non_null").alias("non_null"),
        F.bool_and("all_integer").alias("all_integer"),
        F.bool_and("fits_long").alias("fits_long"),
        F.bool_and("all_number").alias("all_number"),
        F.bool_and("all_boolean").alias("all_boolean"),
    ]


def decide_type(has_rows: Column) -> Column:
    """The type name from merged stats; ``has_rows``: the batch has data rows."""
    return (
        F.when(F.col("non_null") == 0, F.when(has_rows, F.lit("double")).otherwise(F.lit("string")))
        .when(F.col("all_integer"), F.when(F.coalesce(F.col("fits_long"), F.lit(True)), F.lit("bigint")).otherwise(F.lit("string")))
        .when(F.col("all_number"), F.lit("double"))
        .when(F.col("all_boolean"), F.lit("boolean"))
        .otherwise(F.lit("string"))
    )


def cast_value(value: Column, data_type: str) -> Column:
    """A text value as the given inferred type."""
    if data_type == "bigint":
        return F.trim(value).cast("bigint")
    if data_type == "double":
        return F.trim(value).cast("double")
    if data_type == "boolean":
        return F.when(value.isNotNull(), F.lower(value) == F.lit("true"))
    return value


def typed_values(value: Column, data_type: Column) -> list[Column]:
    """The four typed projections of a value; only the one of its type is set."""
    return [
        F.when(data_type == "bigint", cast_value(value, "bigint")).alias("long_value"),
        F.when(data_type == "double", cast_value(value, "double")).alias("double_value"),
        F.when(data_type == "boolean", cast_value(value, "boolean")).alias("bool_value"),
        F.when(data_type == "string", value).alias("text_value"),
    ]
