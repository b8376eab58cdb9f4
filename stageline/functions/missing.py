"""Missing-value markers.

A parsed cell equal (as a whole, case and spaces counting) to one of these
strings is a missing value: the empty string and the eighteen spellings of
"not available" that spreadsheet and dataframe exports commonly write.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def nullify_markers(cell: Column, markers=MISSING_MARKERS) -> Column:
    """Null for a marker or a null cell, the cell unchanged otherwise."""
    return F.when(~cell.isin(*markers), cell)
