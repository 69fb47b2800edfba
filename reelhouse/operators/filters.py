"""Row filters over the catalog, as the questionnaire applies them.

Substring tests are case-sensitive on the raw text (``'music'`` is found in
``'musical'``), and a NULL predicate drops the row.  Literal choices are ORed into one
predicate so Catalyst can push it to the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.lists import contains_any, contains_count, is_list_literal


def filter_age(catalog: DataFrame, age: int) -> DataFrame:
    """Titles whose minimum age (column ``min_age``) is at most the viewer's age."""
    return catalog.where(F.col("min_age") <= F.lit(age))


def filter_type(catalog: DataFrame, type_choice: str) -> DataFrame:
    """Rows whose ``type`` contains the choice; an empty choice keeps everything."""
    if not type_choice:
        return catalog
    return catalog.where(F.col("type").contains(type_choice))


def mean_minutes_for_type(catalog: DataFrame, type_choice: str) -> F.Column:
    """Truncated mean runtime of the rows whose type contains the choice, as a scalar.

    It is a scalar subquery: Spark computes the one value in its own small job and
    inlines it, so no join or driver round trip is needed.
    """
    rows = catalog.where(F.col("type").contains(type_choice)) if type_choice else catalog
    return rows.agg(F.avg("minutes").cast("int").alias("m")).scalar()


def filter_runtime(catalog: DataFrame, type_choice: str, duration: str) -> DataFrame:
    """Keep titles clearly shorter or longer than their type's mean runtime.

    ``m`` is the truncated mean over every row of the type, before any other filter;
    shorter means ``minutes < m - 1`` and longer ``minutes > m + 1``.  Without a type,
    or with any other duration, nothing is filtered.
    """
    if not type_choice or duration not in ("shorter", "longer"):
        return catalog
    m = mean_minutes_for_type(catalog, type_choice)
    typed = filter_type(catalog, type_choice).withColumn("mean_minutes", m)
    if duration == "shorter":
        return typed.where(F.col("minutes") < F.col("mean_minutes") - 1)
    return typed.where(F.col("minutes") > F.col("mean_minutes") + 1)


def decade_years(decades: Sequence[int], span: int = 10) -> list[int]:
    """The years a list of decades covers; ``span=9`` reproduces the nine-year rule."""
    return sorted({d + i for d in decades for i in range(span)})


def filter_decades(catalog: DataFrame, decades: Sequence[int], span: int = 10) -> DataFrame:
    """Titles released in any chosen decade (``year`` column); no choice keeps all."""
    if not decades:
        return catalog
    return catalog.where(F.col("year").isin(decade_years(decades, span)))


def filter_countries(catalog: DataFrame, countries: Sequence[str]) -> DataFrame:
    """Rows whose production-country text contains any choice."""
    if not countries:
        return catalog
    return catalog.where(contains_any(F.col("production_countries"), list(countries)))


def filter_genres(catalog: DataFrame, genres: Sequence[str]) -> DataFrame:
    """Rows whose genre text contains any choice."""
    if not genres:
        return catalog
    return catalog.where(contains_any(F.col("genres"), list(genres)))


def filter_list_literals(df: DataFrame, column: str) -> DataFrame:
    """Rows whose column is a well-formed list literal ('[' ... ']', untrimmed)."""
    return df.where(is_list_literal(F.col(column)))


def project(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep the named columns, for example ``title`` and ``description``."""
    return df.select(*cols)


def with_match_count(df: DataFrame, genres: Sequence[str]) -> DataFrame:
    """Add ``nb_genre``: how many chosen genres occur in the genre text, each once."""
    return df.withColumn("nb_genre", contains_count(F.col("genres"), list(genres)))
