"""Minimum viewer age from an age certification.

The questionnaire maps five certifications to ages and treats every other value,
NULL, lower case and padded codes included, as adults-only plus one year (19).  So an
18-year-old may watch an ``R`` title but not a ``G`` one; this is the catalog's rule and
is kept as it is, with the table and the default exposed as parameters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Certification -> minimum age; exact, case-sensitive matches only.
DEFAULT_MIN_AGES: dict[str, int] = {
    "R": 18,
    "TV-MA": 18,
    "PG-14": 14,
    "PG-13": 13,
    "TV-Y": 7,
}
DEFAULT_MIN_AGE = 19


def min_age(
    certification: Column,
    mapping: dict[str, int] | None = None,
    default: int = DEFAULT_MIN_AGE,
) -> Column:
    """One CASE expression from the mapping; anything unlisted gets ``default``."""
    mapping = DEFAULT_MIN_AGES if mapping is None else mapping
    expr = None
    for code, age in mapping.items():
        expr = (F.when if expr is None else expr.when)(certification == F.lit(code), F.lit(age))
    if expr is None:
        return F.lit(default).cast("int")
    return expr.otherwise(F.lit(default)).cast("int")
