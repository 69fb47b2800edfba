"""Reading numbers that arrive as text.

Exports carry years, runtimes and scores as text such as ``' 2004 '``, ``'1999.0'``,
``'95.5'``, ``'n/a'``, ``'7,1'`` or ``'NaN'``.  A value is read only when, after
trimming spaces, it is a plain decimal number: an optional sign, digits, and an
optional point followed by digits.  Anything else becomes NULL, so one bad cell never
fails a job (casts stay inside ``try_cast`` and run with ANSI mode on).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.functions.text import trim_spaces

# A plain decimal number: optional sign, digits, optional fraction.  \z anchors at the
# very end, so a trailing line break does not pass.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _trimmed(text: Column) -> Column:
    return trim_spaces(text)


def is_decimal_text(text: Column) -> Column:
    """True when the trimmed text is a plain decimal number (NULL for NULL)."""
    return _trimmed(text).rlike(DECIMAL_TEXT)


def to_double(text: Column) -> Column:
    """Decimal text as a double; other text, 'NaN' and NULL give NULL."""
    return F.when(is_decimal_text(text), _trimmed(text).try_cast("double"))


def to_int_truncated(text: Column) -> Column:
    """Decimal text truncated toward zero to an int ('90.5' -> 90, '1999.0' -> 1999)."""
    return F.when(is_decimal_text(text), _trimmed(text).try_cast("double").try_cast("int"))


def to_decimal(text: Column, precision: int = 10, scale: int = 2) -> Column:
    """Decimal text as ``decimal(precision, scale)``, rounded half up; NULL when unreadable."""
    return F.when(is_decimal_text(text), _trimmed(text).try_cast(f"decimal({precision},{scale})"))


def year_to_date(year: Column) -> Column:
    """1 January of the year, for years 1 to 9999; NULL otherwise."""
    return F.when(year.between(1, 9999), F.make_date(year, F.lit(1), F.lit(1)))


def decade_of(year: Column) -> Column:
    """The decade a year falls in: ``year - year mod 10`` (floor modulo)."""
    return year - F.pmod(year, F.lit(10))


def expand_decades(decades: Column, span: int = 10) -> Column:
    """Chosen decades as the distinct, ascending years they cover.

    A decade ``d`` covers ``d`` to ``d + span - 1``.  NULL elements are ignored; a NULL
    array stays NULL and an empty array stays empty.
    """
    years = F.flatten(
        F.transform(
            F.filter(decades, lambda d: d.isNotNull()),
            lambda d: F.sequence(d, d + F.lit(span - 1)),
        )
    )
    return F.array_sort(F.array_distinct(years))
