"""Column names from a header record, as spreadsheet exports expect them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Empty header cells are named after their 0-based position; a name already
# given becomes "<name>.<k>" with the smallest k from 1 not yet taken.
_NAMES = """
aggregate(
  transform(cells, (c, i) -> IF(c = '', concat('Unnamed: ', CAST(i AS STRING)), c)),
  CAST(array() AS ARRAY<STRING>),
  (acc, n) -> concat(acc, array(IF(
    array_contains(acc, n),
    concat(n, '.', CAST(element_at(
      filter(sequence(1, size(acc) + 1), k -> NOT array_contains(acc, concat(n, '.', CAST(k AS STRING)))),
      1) AS STRING)),
    n)))
)
"""


def header_names(cells_column: str) -> Column:
    """Names for a header's cells (array<string> column named ``cells_column``)."""
    return F.expr(_NAMES.replace("transform(cells,", f"transform(`{cells_column}`,"))


def dedupe_case_insensitive(names: list[str]) -> list[str]:
    """Rename names that collide ignoring case (``a``, ``A`` -> ``a``, ``A.1``).

    Spark resolves column names case-insensitively by default, so a table
    cannot hold both.  Used only when writing a table.
    """
    taken: set[str] = set()
    out = []
    for name in names:
        candidate, k = name, 0
        while candidate.lower() in taken:
            k += 1
            candidate = f"{name}.{k}"
        taken.add(candidate.lower())
        out.append(candidate)
    return out


# Lowercase Russian letters in alphabet order and their Latin spellings, used
# to give Cyrillic column names an ASCII form for tools that need one.
_TRANSLIT = {
    "а": "a", "б": "b", "в": "v", "г": "g", "д": "d", "е": "e", "ё": "e",
    "ж": "zh", "з": "z", "и": "i", "й": "y", "к": "k", "л": "l", "м": "m",
    "н": "n", "о": "o", "п": "p", "р": "r", "с": "s", "т": "t", "у": "u",
    "ф": "f", "х": "kh", "ц": "ts", "ч": "ch", "ш": "sh", "щ": "shch", "ъ": "",
    "ы": "y", "ь": "", "э": "e", "ю": "yu", "я": "ya",
}


def transliterate(name: str) -> str:
    """ASCII spelling of a Cyrillic name (``комментарий`` -> ``kommentariy``)."""
    out = []
    for ch in name:
        low = ch.lower()
        if low in _TRANSLIT:
            lat = _TRANSLIT[low]
            out.append(lat.capitalize() if ch != low else lat)
        else:
            out.append(ch)
    return "".join(out)
