"""stageline: stage delimited text exports into warehouse tables with Spark.

The library reads a landing area of delivered export files (held as raw line
bytes), decodes Windows-1251 text, detects each file's delimiter, reassembles
records across quoted line ends, parses cells with spreadsheet-style quoting,
turns missing-value markers into nulls, infers each column's type from a whole
batch and replaces one staging table per dataset, in the Spark catalog or over
JDBC.  Every step is a DataFrame job; only per-column profiles reach the
driver.
"""

from stageline.sources.landing import Landing, read_landing

__all__ = ["Landing", "read_landing"]
