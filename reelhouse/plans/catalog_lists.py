"""Catalog parsing, facet, filter and ranking jobs.

These expose the questionnaire's building blocks one at a time: the three list
parsers, the facet menus, each filter with a fixed choice, and the sorts and top-k
lists.  ``*_SQL`` constants restate each result in DuckDB SQL over the raw table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.lists import contains_count, parse_compact, parse_lenient, parse_words
from reelhouse.functions.numbers import decade_of
from reelhouse.operators import facets, filters, ranking
from reelhouse.operators.reports import genre_elements
from reelhouse.plans.common import load_catalog
from reelhouse.plans.reference_sql import FEATURES, WELL_FORMED, compact, lenient, words

# The genres the match-count jobs look for.
CHOSEN_GENRES = ["action", "drama"]


def distinct_genre_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct raw genre texts of the current catalog."""
    return facets.distinct_values(load_catalog(spark, base_dir), "genres")


def genre_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The genre menu: distinct compact genre tokens."""
    return facets.genre_vocabulary(load_catalog(spark, base_dir))


def country_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct country tokens of the well-formed country lists."""
    return facets.country_tokens(load_catalog(spark, base_dir))


def country_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The country menu: country tokens that are not also genre tokens."""
    return facets.country_vocabulary(load_catalog(spark, base_dir))


def decade_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The period menu: release decades of the current catalog."""
    return facets.decade_vocabulary(load_catalog(spark, base_dir))


def facet_menus(spark: SparkSession, base_dir: str) -> DataFrame:
    """The genre, decade and country choices the questionnaire offers."""
    return facets.facet_menus(load_catalog(spark, base_dir))


def facet_menu_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every menu choice with the number of current titles it would keep."""
    return facets.facet_menu_counts(load_catalog(spark, base_dir))


def parse_genres_compact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every genre text read as compact tokens (the menus' reading)."""
    return load_catalog(spark, base_dir).select("id", parse_compact(F.col("genres")).alias("tokens"))


def parse_genres_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every genre text read as word tokens (the exploration figures' reading)."""
    return load_catalog(spark, base_dir).select("id", parse_words(F.col("genres")).alias("tokens"))


def parse_genres_lenient(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every genre text read leniently into elements (the genre report's reading)."""
    return load_catalog(spark, base_dir).select("id", parse_lenient(F.col("genres")).alias("tokens"))


def min_age_by_title(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimum viewer age of every title from its certification."""
    return load_catalog(spark, base_dir).select("id", "age_certification", "min_age")


def genre_match_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every title, how many of action and drama its genre text contains."""
    return load_catalog(spark, base_dir).select(
        "id", contains_count(F.col("genres"), CHOSEN_GENRES).alias("nb_genre")
    )


def well_formed_genre_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles whose genre value is a well-formed list literal."""
    return filters.filter_list_literals(load_catalog(spark, base_dir), "genres").select("id", "genres")


def filter_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles a 16-year-old may watch, with their minimum age."""
    return filters.filter_age(load_catalog(spark, base_dir), 16).select("id", "min_age")


def filter_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles whose type contains SHOW."""
    return filters.filter_type(load_catalog(spark, base_dir), "SHOW").select("id", "type")


def filter_runtime_shorter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movies clearly shorter than the mean movie runtime."""
    return filters.filter_runtime(load_catalog(spark, base_dir), "MOVIE", "shorter").select(
        "id", "minutes", "mean_minutes"
    )


def filter_runtime_longer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shows clearly longer than the mean show runtime."""
    return filters.filter_runtime(load_catalog(spark, base_dir), "SHOW", "longer").select(
        "id", "minutes", "mean_minutes"
    )


def filter_decades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles released in the 1990s or 2000s (ten-year decades)."""
    return filters.filter_decades(load_catalog(spark, base_dir), [1990, 2000]).select("id", "year")


def filter_decades_span9(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles released in the 1990s or 2000s under the nine-year decade rule."""
    return filters.filter_decades(load_catalog(spark, base_dir), [1990, 2000], span=9).select("id", "year")


def filter_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles whose country text contains US or FR."""
    return filters.filter_countries(load_catalog(spark, base_dir), ["US", "FR"]).select(
        "id", "production_countries"
    )


def filter_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles whose genre text contains music (musical matches too)."""
    return filters.filter_genres(load_catalog(spark, base_dir), ["music"]).select("id", "genres")


def sort_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every title's position in release-year order, unknown years first."""
    catalog = load_catalog(spark, base_dir).select("id", "year")
    return ranking.with_global_position(catalog, [F.col("year").asc_nulls_first(), F.col("id").asc()]).select(
        "id", "year", "position"
    )


def top_by_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best-scored titles."""
    top = ranking.top_by_score(load_catalog(spark, base_dir), 10)
    return top.select(F.col("rank").cast("int").alias("rank"), "id", F.col("score").alias("imdb_score"))


def top_by_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten titles matching most of action and drama, best score first."""
    catalog = filters.with_match_count(load_catalog(spark, base_dir), CHOSEN_GENRES)
    top = ranking.top_by_match(catalog, 10)
    return top.select(F.col("rank").cast("int").alias("rank"), "id", "nb_genre", F.col("score").alias("imdb_score"))


def first_n(spark: SparkSession, base_dir: str) -> DataFrame:
    """A preview of the twenty titles with the smallest ids."""
    top = ranking.first_n(load_catalog(spark, base_dir), 20)
    return top.select(F.col("rank").cast("int").alias("rank"), "id", "title")


def top_titles_per_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best-scored titles of every exact genre element."""
    elements = genre_elements(load_catalog(spark, base_dir), "id", "score", distinct=True)
    top = ranking.top_k_per_group(elements, ["genre"], ranking.score_order(), 10)
    return top.select("genre", F.col("rank").cast("int").alias("rank"), "id", F.col("score").alias("imdb_score"))


def top_titles_per_decade(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best-scored titles of every release decade."""
    catalog = load_catalog(spark, base_dir).where(F.col("year").isNotNull())
    with_decade = catalog.select("id", "score", decade_of(F.col("year")).alias("decade"))
    top = ranking.top_k_per_group(with_decade, ["decade"], ranking.score_order(), 10)
    return top.select("decade", F.col("rank").cast("int").alias("rank"), "id", F.col("score").alias("imdb_score"))


# ---------------------------------------------------------------------------
# Reference SQL

_W = f"WITH {FEATURES}"
_CONTAINS_COUNT = "(CASE WHEN contains(genres, 'action') THEN 1 ELSE 0 END + CASE WHEN contains(genres, 'drama') THEN 1 ELSE 0 END)"

DISTINCT_GENRE_STRINGS_SQL = f"{_W} SELECT DISTINCT genres FROM feat"
GENRE_VOCABULARY_SQL = f"{_W} SELECT DISTINCT t AS genre FROM (SELECT unnest({compact('genres')}) AS t FROM feat) WHERE t <> ''"
COUNTRY_TOKENS_SQL = (
    f"{_W} SELECT DISTINCT t AS country FROM (SELECT unnest({compact('production_countries')}) AS t FROM feat) WHERE t <> ''"
)
COUNTRY_VOCABULARY_SQL = f"""{_W}
SELECT DISTINCT t AS country FROM (SELECT unnest({compact('production_countries')}) AS t FROM feat)
WHERE t <> '' AND t NOT IN (SELECT g FROM (SELECT unnest({compact('genres')}) AS g FROM feat) WHERE g IS NOT NULL)"""
DECADE_VOCABULARY_SQL = f"{_W} SELECT DISTINCT year - ((year % 10) + 10) % 10 AS decade FROM feat WHERE year IS NOT NULL"
FACET_MENUS_SQL = f"""{_W},
g AS (SELECT DISTINCT t FROM (SELECT unnest({compact('genres')}) AS t FROM feat) WHERE t <> ''),
c AS (SELECT DISTINCT t FROM (SELECT unnest({compact('production_countries')}) AS t FROM feat) WHERE t <> '')
SELECT 'genre' AS facet, t AS value FROM g
UNION ALL SELECT 'country', t FROM c WHERE t NOT IN (SELECT t FROM g)
UNION ALL SELECT DISTINCT 'decade', CAST(year - ((year % 10) + 10) % 10 AS VARCHAR) FROM feat WHERE year IS NOT NULL"""
FACET_MENU_COUNTS_SQL = f"""{_W},
g AS (SELECT DISTINCT t FROM (SELECT unnest({compact('genres')}) AS t FROM feat) WHERE t <> ''),
c AS (SELECT DISTINCT t FROM (SELECT unnest({compact('production_countries')}) AS t FROM feat) WHERE t <> '')
SELECT 'genre' AS facet, t AS value, (SELECT count(*) FROM feat WHERE contains(genres, t)) AS n_titles FROM g
UNION ALL SELECT 'country', t, (SELECT count(*) FROM feat WHERE contains(production_countries, t))
FROM c WHERE t NOT IN (SELECT t FROM g)
UNION ALL SELECT 'decade', CAST(year - ((year % 10) + 10) % 10 AS VARCHAR), count(*) FROM feat
WHERE year IS NOT NULL GROUP BY 2"""
PARSE_GENRES_COMPACT_SQL = f"{_W} SELECT id, {compact('genres')} AS tokens FROM feat"
PARSE_GENRES_WORDS_SQL = f"{_W} SELECT id, {words('genres')} AS tokens FROM feat"
PARSE_GENRES_LENIENT_SQL = f"{_W} SELECT id, {lenient('genres')} AS tokens FROM feat"
MIN_AGE_BY_TITLE_SQL = f"{_W} SELECT id, age_certification, min_age FROM feat"
GENRE_MATCH_COUNT_SQL = f"{_W} SELECT id, CAST({_CONTAINS_COUNT} AS INTEGER) AS nb_genre FROM feat"
WELL_FORMED_GENRE_LISTS_SQL = f"{_W} SELECT id, genres FROM feat WHERE {WELL_FORMED.format(c='genres')}"
FILTER_AGE_SQL = f"{_W} SELECT id, min_age FROM feat WHERE min_age <= 16"
FILTER_TYPE_SQL = f"{_W} SELECT id, type FROM feat WHERE contains(type, 'SHOW')"
FILTER_RUNTIME_SHORTER_SQL = f"""{_W},
m AS (SELECT CAST(trunc(avg(minutes)) AS INTEGER) AS m FROM feat WHERE contains(type, 'MOVIE'))
SELECT id, minutes, m AS mean_minutes FROM feat, m WHERE contains(type, 'MOVIE') AND minutes < m - 1"""
FILTER_RUNTIME_LONGER_SQL = f"""{_W},
m AS (SELECT CAST(trunc(avg(minutes)) AS INTEGER) AS m FROM feat WHERE contains(type, 'SHOW'))
SELECT id, minutes, m AS mean_minutes FROM feat, m WHERE contains(type, 'SHOW') AND minutes > m + 1"""
FILTER_DECADES_SQL = f"{_W} SELECT id, year FROM feat WHERE year BETWEEN 1990 AND 2009"
FILTER_DECADES_SPAN9_SQL = (
    f"{_W} SELECT id, year FROM feat WHERE year BETWEEN 1990 AND 1998 OR year BETWEEN 2000 AND 2008"
)
FILTER_COUNTRIES_SQL = (
    f"{_W} SELECT id, production_countries FROM feat "
    "WHERE contains(production_countries, 'US') OR contains(production_countries, 'FR')"
)
FILTER_GENRES_SQL = f"{_W} SELECT id, genres FROM feat WHERE contains(genres, 'music')"
SORT_BY_YEAR_SQL = f"{_W} SELECT id, year, row_number() OVER (ORDER BY year ASC NULLS FIRST, id) AS position FROM feat"
TOP_BY_SCORE_SQL = f"""{_W}
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, id) AS INTEGER) AS rank,
                      id, score AS imdb_score FROM feat) WHERE rank <= 10"""
TOP_BY_MATCH_SQL = f"""{_W}
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY {_CONTAINS_COUNT} DESC, score DESC NULLS LAST, id) AS INTEGER) AS rank,
                      id, CAST({_CONTAINS_COUNT} AS INTEGER) AS nb_genre, score AS imdb_score FROM feat) WHERE rank <= 10"""
FIRST_N_SQL = f"""{_W}
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS rank, id, title FROM feat) WHERE rank <= 20"""
TOP_TITLES_PER_GENRE_SQL = f"""{_W},
e AS (SELECT DISTINCT id, score, unnest({lenient('genres')}) AS genre FROM feat)
SELECT * FROM (SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY score DESC NULLS LAST, id) AS INTEGER) AS rank,
                      id, score AS imdb_score FROM e) WHERE rank <= 10"""
TOP_TITLES_PER_DECADE_SQL = f"""{_W},
d AS (SELECT id, score, year - ((year % 10) + 10) % 10 AS decade FROM feat WHERE year IS NOT NULL)
SELECT * FROM (SELECT decade, CAST(row_number() OVER (PARTITION BY decade ORDER BY score DESC NULLS LAST, id) AS INTEGER) AS rank,
                      id, score AS imdb_score FROM d) WHERE rank <= 10"""


def top_titles_per_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best-scored titles per production-country token (well-formed lists).

    One country may be on a third of all titles; the partial top-k on every task keeps
    that group from landing whole in one task.
    """
    from reelhouse.operators.reports import country_tokens_of

    catalog = load_catalog(spark, base_dir)
    per_country = catalog.select("id", "score", F.explode(country_tokens_of(F.col("production_countries"))).alias("country"))
    top = ranking.top_k_per_group(per_country, ["country"], ranking.score_order(), 10)
    return top.select("country", F.col("rank").cast("int").alias("rank"), "id", F.col("score").alias("imdb_score"))


TOP_TITLES_PER_COUNTRY_SQL = f"""{_W},
c AS (SELECT DISTINCT id, score, unnest({compact('production_countries')}) AS country FROM feat)
SELECT * FROM (SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY score DESC NULLS LAST, id) AS INTEGER) AS rank,
                      id, score AS imdb_score FROM c WHERE country <> '') WHERE rank <= 10"""
