"""Typed values from the mixed ways in which exports write them; a misfit is null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\r\x0b\x0c"


def _bare(value: str) -> Column:
    """The text without its outer spaces."""
    return F.btrim(F.col(value), F.lit(SPACES))


def read_integer(value: str) -> Column:
    """A 64-bit integer with optional sign and leading zeros."""
    return F.when(_bare(value).rlike(r"\A[+-]?[0-9]+\z"), _bare(value).try_cast("bigint"))


def read_decimal(value: str) -> Column:
    """A number with a decimal point or comma, optional sign and exponent."""
    number = r"\A[+-]?(?:[0-9]+[.,]?[0-9]*|[.,][0-9]+)(?:[eE][+-]?[0-9]+)?\z"
    return F.when(_bare(value).rlike(number), F.replace(_bare(value), F.lit(","), F.lit(".")).try_cast("double"))


def read_date(value: str) -> Column:
    """A day written as 2025-03-01 or 01.03.2025."""
    turned = F.regexp_replace(_bare(value), r"\A([0-9]{2})\.([0-9]{2})\.([0-9]{4})\z", "$3-$2-$1")
    return F.when(turned.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), turned.try_cast("date"))


def read_boolean(value: str) -> Column:
    """``true`` or ``false`` in any case."""
    low = F.lower(_bare(value))
    return F.when(low.isin("true", "false"), low == "true")
