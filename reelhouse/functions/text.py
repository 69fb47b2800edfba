"""Whitespace handling for raw export lines.

Export files arrive with tabs, carriage returns, no-break spaces and other Unicode
spaces around their text.  ``strip_whitespace`` removes the same characters as
Python's ``str.strip()`` from both ends and leaves inner text alone.  The byte-order
mark U+FEFF and the zero-width space U+200B are not whitespace.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.isspace() defines it: U+0009-U+000D, U+001C-U+0020,
# U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
# Written as a Java regex character class body.
WHITESPACE_CLASS = (
    r"\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

_EDGES = rf"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+\z"


# Space separators (Unicode category Zs): U+0020, U+00A0, U+1680, U+2000-U+200A,
# U+202F, U+205F, U+3000.  "Trimming spaces" removes these, not tabs or line breaks.
SPACE_CHARS = " \u00a0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u202f\u205f\u3000"


# Every whitespace character, as text.
WHITESPACE_CHARS = "\t\n\v\f\r\x1c\x1d\x1e\x1f\x85\u2028\u2029" + SPACE_CHARS


def trim_spaces(text: Column) -> Column:
    """Remove leading and trailing space characters (category Zs)."""
    return F.btrim(text, F.lit(SPACE_CHARS))


def trim_whitespace(text: Column) -> Column:
    """The same as ``strip_whitespace`` for short values such as numbers, without a pattern."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(text, _EDGES, "")


def is_blank(text: Column) -> Column:
    """True when nothing but whitespace is left."""
    return strip_whitespace(text) == F.lit("")
