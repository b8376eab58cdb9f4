"""Windows-1251 text handling with built-in column functions.

Raw bytes are first decoded as ISO-8859-1, which maps every byte to the code
point of the same value and is always available.  ASCII structure (quotes,
delimiters, line ends) is identical in both encodings, so parsing can work on
that text; cell values are then mapped to Windows-1251 with one ``translate``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The byte Windows-1251 leaves undefined; a file holding it cannot be decoded.
UNDEFINED_BYTE = 0x98

# Code points 0x80..0xFF as ISO-8859-1 decodes them, and the characters
# Windows-1251 assigns to the same bytes, taken from Python's codec so that
# no table is transcribed by hand.  0x98 maps to U+FFFD.
LATIN1_HIGH = "".join(chr(b) for b in range(0x80, 0x100))
CP1251_HIGH = bytes(range(0x80, 0x100)).decode("cp1251", errors="replace")


def latin1(raw: Column) -> Column:
    """Decode binary as ISO-8859-1: one code point per byte, never fails."""
    return F.decode(raw, "ISO-8859-1")


def latin1_to_cp1251(text: Column) -> Column:
    """Re-read ISO-8859-1 decoded text as Windows-1251."""
    return F.translate(text, LATIN1_HIGH, CP1251_HIGH)


def has_undefined_byte(latin1_text: Column) -> Column:
    """True when the ISO-8859-1 decoded text holds the undefined byte 0x98."""
    return F.instr(latin1_text, chr(UNDEFINED_BYTE)) > 0


#: Encodings of delimited files.  In both, the bytes of quotes, delimiters and line ends stand for nothing else.
ENCODINGS = ("cp1251", "utf-8")


def _utf8(latin1_text: Column) -> Column:
    return F.try_validate_utf8(F.encode(latin1_text, "ISO-8859-1").cast("string"))


def read_as(latin1_text: Column, encoding: str) -> Column:
    """Re-read ISO-8859-1 decoded text in one of :data:`ENCODINGS`."""
    return latin1_to_cp1251(latin1_text) if encoding == "cp1251" else _utf8(latin1_text)


def undefined_in(latin1_text: Column, encoding: str) -> Column:
    """True when ISO-8859-1 decoded text holds bytes that the encoding doesn't define."""
    return has_undefined_byte(latin1_text) if encoding == "cp1251" else _utf8(latin1_text).isNull()


#: Well-formed UTF-8 sequences of two to four bytes, one code point per byte: no
#: overlong forms, surrogates or values above U+10FFFF.
UTF8_SEQUENCE = (
    r"[\xC2-\xDF][\x80-\xBF]|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}|\xED[\x80-\x9F][\x80-\xBF]"
    r"|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}|\xF4[\x80-\x8F][\x80-\xBF]{2}"
)


def _matched(column: str, pattern: str) -> Column:
    return F.length(column) - F.length(F.regexp_replace(column, pattern, ""))


def high_bytes(latin1_column: str) -> Column:
    """Bytes above 0x7F of ISO-8859-1 decoded text."""
    return _matched(latin1_column, r"[\x80-\xFF]+")


def utf8_bytes(latin1_column: str) -> Column:
    """Those bytes that belong to a well-formed UTF-8 sequence."""
    return _matched(latin1_column, f"(?:{UTF8_SEQUENCE})+")


def decode_cp1251(raw: Column) -> Column:
    """Decode Windows-1251 bytes; null when the undefined byte occurs."""
    lat = latin1(raw)
    return F.when(~has_undefined_byte(lat), latin1_to_cp1251(lat))


def encode_cp1251(text: Column) -> Column:
    """Encode text back to Windows-1251 bytes (inverse of ``decode_cp1251``)."""
    return F.encode(F.translate(text, CP1251_HIGH, LATIN1_HIGH), "ISO-8859-1")
