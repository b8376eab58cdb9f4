"""Delimiter candidates and the quoting rules, as Java regular expressions.

Quoting follows the usual spreadsheet convention: a double quote at the start
of a cell opens a quoted span, which ends at a quote not followed by another
quote (a doubled quote is a literal quote).  A quote anywhere else is a
literal character.  Every pattern here is deterministic (possessive
quantifiers, unrolled loops), so it runs in linear time and cannot overflow
the regex engine's stack on long cells.

Patterns are rendered per delimiter; see :func:`pattern_for` for how a
row's pattern is chosen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delimiters the detector looks for, in order of preference.
DELIMITERS = (",", "\t", ";", "|", " ", ":")

# Characters Python's str.strip() removes that can occur in decoded
# Windows-1251 text: ASCII white space, the separators 0x1C-0x1F and the
# no-break space.  A one-field record made of these only is a blank line.
BLANK_CHARS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \xa0"

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'  # a complete quoted span
_SPAN_REST = r'[^"]*+(?:""[^"]*+)*+"'  # rest of a span already open, to its close


def _char_class(chars: str) -> str:
    out = []
    for ch in chars:
        if ch in "\\^-[]&":
            out.append("\\" + ch)
        elif ch == "\t":
            out.append(r"\t")
        elif ch in "\n\r\x0b\x0c" or ord(ch) < 0x20 or ord(ch) > 0x7E:
            out.append("\\x{%x}" % ord(ch))
        else:
            out.append(ch)
    return "".join(out)


class Dialect:
    """Regexes for one delimiter (``None``: a record is a single cell)."""

    def __init__(self, delimiter: str | None):
        self.delimiter = delimiter
        if delimiter is None:
            d, nd, nqd = "(?!)", r"[\s\S]", '[^"]'
        else:
            c = _char_class(delimiter)
            d, nd, nqd = f"[{c}]", f"[^{c}]", f'[^"{c}]'
        unquoted = f"{nqd}{nd}*+"
        cell = f"(?:{_QUOTED}{nd}*+|{unquoted})?"
        well_formed = f"(?:(?:{_QUOTED}|{unquoted})?{d})*+"
        # Text right after a closing quote that is neither a delimiter nor
        # the line's own end (LF or CRLF).
        stray_char = rf"(?!\r?\n\z){nd}"
        # A line (with its line end) read from a record start ends outside
        # any quoted span.  Unquoted cells swallow the line end.
        self.closes_from_start = rf"\A(?:{cell}{d})*+{cell}(?:\r?\n)?\z"
        # The same, for a line that starts inside an open quoted span.
        self.closes_from_open = rf"\A{_SPAN_REST}{nd}*+(?:{d}{cell})*+\z"
        # Some quoted span in the line is followed by text before the next
        # delimiter ("text after a closing quote").
        self.stray_from_start = rf"\A{well_formed}{_QUOTED}{stray_char}"
        self.stray_from_open = rf"\A{_SPAN_REST}(?:{d}{well_formed}{_QUOTED})?{stray_char}"
        # One cell, raw (quotes kept), followed by its delimiter; the record
        # text gets a delimiter appended so that every cell is followed by one.
        self.cell = rf"\G({_QUOTED}|(?:{unquoted})?){d}"
        # One cell as it counts in a file with faults: text after a closing
        # quote belongs to it, and an open span has no end.
        self.any_cell = rf"\G(?:{_QUOTED}{nd}*+|{unquoted})?{d}"
        # Pattern for ``split`` on records without quotes.
        self.split = None if delimiter is None else ("\\" + delimiter if delimiter == "|" else delimiter)


DIALECTS = {d: Dialect(d) for d in DELIMITERS + (None,)}

# Patterns are also built per row from the file's delimiter: a template is a
# dialect rendered with a placeholder character, split around it.  Spark keeps
# the last compiled pattern of a non-constant regex, and rows arrive grouped
# by file, so each file's patterns are compiled about once per task.
_PLACEHOLDER = "\x00"
_TEMPLATE = Dialect(_PLACEHOLDER)


def pattern_for(delimiter: Column, attr: str) -> Column:
    """The dialect pattern ``attr`` for each row's delimiter (null: one column)."""
    parts = getattr(_TEMPLATE, attr).split("\\x{0}")
    pieces = [F.lit(parts[0])]
    for part in parts[1:]:
        pieces += [delimiter, F.lit(part)]
    return F.when(delimiter.isNull(), F.lit(getattr(DIALECTS[None], attr))).otherwise(F.concat(*pieces))

#: A single-field record made of blank characters only.
BLANK_CELL = rf"\A[{_char_class(BLANK_CHARS)}]*\z"


#: One line of a blank record, which may be quoted and span lines.
BLANK_LINE_PART = rf'\A[{_char_class(BLANK_CHARS)}]*"?[{_char_class(BLANK_CHARS)}]*(?:"[\r\n]*)?\z'


def count_delimiters(line: Column, delimiter: Column, in_quote: Column) -> Column:
    """How many delimiters of a line are outside of quotes; ``in_quote``: the line starts inside a quoted span."""
    # the rest of an open span is text of its cell; without a closing quote it takes up the whole line
    closed = F.regexp_replace(line, rf"\A{_SPAN_REST}", "x")
    text = F.when(~in_quote, line).when(closed != line, closed).otherwise("")
    plain = F.length(text) - F.length(F.replace(text, delimiter, F.lit("")))
    counted = F.when(F.instr(text, '"') > 0, F.regexp_count(text, pattern_for(delimiter, "any_cell"))).otherwise(plain)
    return F.when(delimiter.isNull(), F.lit(0)).otherwise(counted)


def reopens(line: Column) -> Column:
    """True when a line that starts inside a quoted span closes it; if it also ends in one, that is another."""
    return F.regexp_like(line, F.lit(rf"\A{_SPAN_REST}"))


def strip_line_end(text: Column) -> Column:
    """Remove one trailing LF or CRLF (plain byte comparisons, no regex)."""
    n = F.length(text)
    return (
        F.when(text.endswith("\r\n"), text.substr(F.lit(1), n - 2))
        .when(text.endswith("\n"), text.substr(F.lit(1), n - 1))
        .otherwise(text)
    )


def unquote(cell: Column) -> Column:
    """Drop a quoted cell's outer quotes and undouble its inner quotes."""
    inner = cell.substr(F.lit(2), F.length(cell) - 2)
    return F.when(cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(cell)


def split_cells(text: Column, delimiter: Column) -> Column:
    """Cells of a record (line end removed), quotes resolved, as array<string>.

    Records without a quote take the plain ``split`` path; others are cut
    with the dialect's cell regex and unquoted.  A file without a delimiter
    has one cell per record.
    """
    quoted = F.transform(
        F.regexp_extract_all(F.concat(text, delimiter), pattern_for(delimiter, "cell"), 1), unquote
    )
    plain = F.split(text, F.when(delimiter == "|", F.lit("\\|")).otherwise(delimiter), -1)
    return (
        F.when(delimiter.isNull(), F.array(unquote(text)))
        .when(F.instr(text, '"') > 0, quoted)
        .otherwise(plain)
    )


def detect_delimiter(first_line: Column) -> Column:
    """Delimiter of a file from its first line (ISO-8859-1 text).

    The line end is removed, then every span from a double quote to the next
    one (or to the end) is dropped; the first candidate that still occurs is
    the delimiter.  Null means the file has a single column.
    """
    bare = F.regexp_replace(strip_line_end(first_line), r'"[^"]*(?:"|\z)', "")
    expr = F.lit(None).cast("string")
    for d in reversed(DELIMITERS):
        expr = F.when(F.instr(bare, d) > 0, F.lit(d)).otherwise(expr)
    return expr
