"""Catalog statistics jobs: figures, grouped reports and per-genre statistics.

Every job reads ``title_records`` from ``base_dir``, reduces it to the current catalog
(newest export per id) and aggregates.  ``*_SQL`` constants restate each result in
DuckDB SQL over the raw table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators import reports
from reelhouse.plans.common import load_catalog
from reelhouse.plans.reference_sql import FEATURES, WELL_FORMED, lenient, number, truncated, words
from reelhouse.session import new_run_dir
from reelhouse.sources.tables import read_title_records

# Genres given one mean-score row each, matched or not.
UNION_GENRES = ("action", "comedy", "drama", "filmnoir", "music")


def count_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of titles in the current catalog."""
    return reports.count_rows(load_catalog(spark, base_dir))


def avg_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean IMDb score of the current catalog."""
    return reports.avg_score(load_catalog(spark, base_dir))


def total_runtime(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total runtime of all titles, movies and shows alike."""
    return reports.total_runtime(load_catalog(spark, base_dir))


def catalog_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, mean IMDb score and total runtime in one row."""
    return reports.catalog_summary(load_catalog(spark, base_dir))


def count_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles per type value."""
    return reports.count_by_type(load_catalog(spark, base_dir))


def avg_score_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean IMDb score per type value."""
    return reports.avg_score_by_type(load_catalog(spark, base_dir))


def avg_runtime_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Truncated mean runtime of movies and of shows."""
    return reports.avg_runtime_by_type_choice(load_catalog(spark, base_dir))


def count_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles per release year, keyed by 1 January of the year."""
    return reports.count_by_year(load_catalog(spark, base_dir))


def avg_score_by_genre_combo(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean IMDb score per raw genre text."""
    return reports.avg_score_by_genre_combo(load_catalog(spark, base_dir))


def count_by_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each exact genre element."""
    return reports.count_by_genre(load_catalog(spark, base_dir))


def avg_score_by_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean IMDb score per exact genre element, over all occurrences."""
    return reports.avg_score_by_genre(load_catalog(spark, base_dir))


def decimal_avg_score_for_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact decimal mean score of the titles listing the action genre."""
    return reports.decimal_avg_score_for_genre(load_catalog(spark, base_dir), "action", match="element")


def decimal_avg_score_whole_string(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decimal mean score of the titles whose whole genre text is action."""
    return reports.decimal_avg_score_for_genre(load_catalog(spark, base_dir), "action", match="whole")


def count_by_genre_contains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles whose genre text contains each genre word."""
    return reports.count_by_genre_contains(load_catalog(spark, base_dir))


def avg_score_by_genre_contains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean IMDb score of the titles whose genre text contains each genre word."""
    return reports.avg_score_by_genre_contains(load_catalog(spark, base_dir))


def union_genre_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """One mean-score row for each genre of a fixed list, matched or not."""
    return reports.union_genre_scores(load_catalog(spark, base_dir), UNION_GENRES)


def genre_pair_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles per pair of genres they carry together."""
    return reports.genre_pair_counts(load_catalog(spark, base_dir))


def genre_year_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles per exact genre element and release year."""
    return reports.genre_year_counts(load_catalog(spark, base_dir))


def genre_type_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles and mean score per exact genre element and type."""
    return reports.genre_type_scores(load_catalog(spark, base_dir))


def country_genre_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles per country token and exact genre element."""
    return reports.country_genre_counts(load_catalog(spark, base_dir))


def decade_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles and mean runtime per release decade and type."""
    return reports.decade_type_counts(load_catalog(spark, base_dir))


def catalog_exploration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, mean score, titles per type, total runtime and titles per genre word."""
    return reports.catalog_exploration(load_catalog(spark, base_dir))


def explode_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per title and element of its lenient genre list, with position."""
    return reports.explode_genres(load_catalog(spark, base_dir))


# ---------------------------------------------------------------------------
# Reference SQL

_W = f"WITH {FEATURES}"

COUNT_ROWS_SQL = f"{_W} SELECT count(*) AS n_titles FROM feat"
AVG_SCORE_SQL = f"{_W} SELECT avg(score) AS avg_imdb_score FROM feat"
TOTAL_RUNTIME_SQL = f"{_W} SELECT CAST(sum(minutes) AS BIGINT) AS total_minutes FROM feat"
CATALOG_SUMMARY_SQL = (
    f"{_W} SELECT count(*) AS n_titles, avg(score) AS avg_imdb_score, "
    "CAST(sum(minutes) AS BIGINT) AS total_minutes FROM feat"
)
COUNT_BY_TYPE_SQL = f"{_W} SELECT type, count(*) AS n_titles FROM feat GROUP BY type"
AVG_SCORE_BY_TYPE_SQL = f"{_W} SELECT type, avg(score) AS avg_imdb_score FROM feat GROUP BY type"
AVG_RUNTIME_BY_TYPE_SQL = f"""{_W}
SELECT c.type_choice, CAST(trunc(avg(f.minutes)) AS INTEGER) AS mean_minutes
FROM (VALUES ('MOVIE'), ('SHOW')) AS c(type_choice)
LEFT JOIN feat f ON contains(f.type, c.type_choice)
GROUP BY c.type_choice"""
COUNT_BY_YEAR_SQL = f"""{_W}
SELECT CASE WHEN year BETWEEN 1 AND 9999 THEN make_date(year, 1, 1) END AS release_date,
       count(*) AS n_titles
FROM feat GROUP BY 1"""
AVG_SCORE_BY_GENRE_COMBO_SQL = f"{_W} SELECT genres, avg(score) AS avg_imdb_score FROM feat GROUP BY genres"
_ELEMENTS = f"SELECT id, score, type, year, unnest({lenient('genres')}) AS genre FROM feat"
COUNT_BY_GENRE_SQL = f"{_W}, e AS ({_ELEMENTS}) SELECT genre, count(*) AS n_titles FROM e GROUP BY genre"
AVG_SCORE_BY_GENRE_SQL = f"{_W}, e AS ({_ELEMENTS}) SELECT genre, avg(score) AS avg_imdb_score FROM e GROUP BY genre"
DECIMAL_AVG_SCORE_FOR_GENRE_SQL = f"""{_W}
SELECT CAST(round(avg(CASE WHEN regexp_full_match(trim(imdb_score), '[+-]?[0-9]+(\\.[0-9]+)?')
                          THEN TRY_CAST(trim(imdb_score) AS DECIMAL(10,2)) END), 6) AS DECIMAL(14,6)) AS avg_score
FROM feat WHERE list_contains({lenient('genres')}, 'action')"""
DECIMAL_AVG_SCORE_WHOLE_STRING_SQL = f"""{_W}
SELECT CAST(round(avg(CASE WHEN regexp_full_match(trim(imdb_score), '[+-]?[0-9]+(\\.[0-9]+)?')
                          THEN TRY_CAST(trim(imdb_score) AS DECIMAL(10,2)) END), 6) AS DECIMAL(14,6)) AS avg_score
FROM feat WHERE genres = 'action'"""
_TOKENS = f"""tokens AS (
  SELECT DISTINCT t AS token FROM (SELECT unnest({words('genres')}) AS t FROM feat WHERE {WELL_FORMED.format(c='genres')})
  WHERE t <> ''
)"""
COUNT_BY_GENRE_CONTAINS_SQL = f"""{_W}, {_TOKENS}
SELECT token AS genre, count(*) AS n_titles FROM tokens JOIN feat ON contains(feat.genres, tokens.token)
GROUP BY token"""
AVG_SCORE_BY_GENRE_CONTAINS_SQL = f"""{_W}, {_TOKENS}
SELECT token AS genre, avg(score) AS avg_imdb_score FROM tokens JOIN feat ON contains(feat.genres, tokens.token)
GROUP BY token"""
UNION_GENRE_SCORES_SQL = f"""{_W}
SELECT g.genre, avg(f.score) AS avg_imdb_score
FROM (VALUES ('action'), ('comedy'), ('drama'), ('filmnoir'), ('music')) AS g(genre)
LEFT JOIN feat f ON contains(f.genres, g.genre)
GROUP BY g.genre"""
_SETS = f"SELECT id, list_sort(list_distinct(list_filter({lenient('genres')}, lambda x: x <> ''))) AS s FROM feat"
GENRE_PAIR_COUNTS_SQL = f"""{_W}, sets AS ({_SETS}),
e AS (SELECT id, unnest(s) AS g FROM sets)
SELECT a.g AS genre_a, b.g AS genre_b, count(*) AS n_titles
FROM e a JOIN e b ON a.id = b.id AND a.g < b.g
GROUP BY 1, 2"""
_DISTINCT_ELEMENTS = f"SELECT DISTINCT id, score, type, year, unnest({lenient('genres')}) AS genre FROM feat"
GENRE_YEAR_COUNTS_SQL = f"""{_W}, e AS ({_DISTINCT_ELEMENTS})
SELECT genre, year, count(*) AS n_titles FROM e GROUP BY genre, year"""
GENRE_TYPE_SCORES_SQL = f"""{_W}, e AS ({_DISTINCT_ELEMENTS})
SELECT genre, type, count(*) AS n_titles, avg(score) AS avg_imdb_score FROM e GROUP BY genre, type"""
COUNTRY_GENRE_COUNTS_SQL = f"""{_W},
c AS (SELECT DISTINCT id, unnest(CASE WHEN {WELL_FORMED.format(c='production_countries')}
        THEN string_split(translate(production_countries, '[]'' ', ''), ',') END) AS country FROM feat),
g AS (SELECT DISTINCT id, unnest({lenient('genres')}) AS genre FROM feat)
SELECT country, genre, count(*) AS n_titles FROM c JOIN g USING (id) WHERE country <> '' GROUP BY 1, 2"""
DECADE_TYPE_COUNTS_SQL = f"""{_W}
SELECT year - (year % 10 + 10) % 10 AS decade, type, count(*) AS n_titles, avg(minutes) AS avg_minutes
FROM feat GROUP BY 1, 2"""
CATALOG_EXPLORATION_SQL = f"""{_W}, {_TOKENS}
SELECT 'row_count' AS metric, CAST(NULL AS VARCHAR) AS key, CAST(count(*) AS DOUBLE) AS value FROM feat
UNION ALL SELECT 'avg_score', NULL, avg(score) FROM feat
UNION ALL SELECT 'total_runtime', NULL, CAST(sum(minutes) AS DOUBLE) FROM feat
UNION ALL SELECT 'titles_by_type', type, CAST(count(*) AS DOUBLE) FROM feat GROUP BY type
UNION ALL SELECT 'genre_contains', token, CAST(count(*) AS DOUBLE)
  FROM tokens JOIN feat ON contains(feat.genres, tokens.token) GROUP BY token"""
EXPLODE_GENRES_SQL = f"""{_W}
SELECT id, CAST(pos - 1 AS INTEGER) AS pos, genre FROM (
  SELECT id, unnest(l) AS genre, unnest(generate_series(1, len(l))) AS pos
  FROM (SELECT id, {lenient('genres')} AS l FROM feat))"""


def export_catalog_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the three catalog reports as CSV datasets and return them, read back."""
    out = new_run_dir(spark, "export_catalog_reports")
    paths = reports.export_reports(load_catalog(spark, base_dir), out)
    return reports.read_reports(spark, paths)


EXPORT_CATALOG_REPORTS_SQL = f"""{_W}
SELECT 'titles_per_year' AS report,
       CAST(CASE WHEN year BETWEEN 1 AND 9999 THEN make_date(year, 1, 1) END AS VARCHAR) AS group_key,
       CAST(count(*) AS DOUBLE) AS value FROM feat GROUP BY 2
UNION ALL SELECT 'avg_score_by_type', type, avg(score) FROM feat GROUP BY type
UNION ALL SELECT 'genre_counts', genre, CAST(count(*) AS DOUBLE) FROM ({_ELEMENTS}) GROUP BY genre"""


def reports_per_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three catalog reports for every export file, to follow the catalog over time."""
    return reports.export_reports_per_file(read_title_records(spark, base_dir), new_run_dir(spark, "reports_per_export"))


REPORTS_PER_EXPORT_SQL = f"""
WITH titles AS (SELECT DISTINCT ON (id, source_file) * FROM title_records),
t AS (SELECT source_file, type, genres, {number('imdb_score')} AS score, {truncated('release_year')} AS year FROM titles),
r AS (
  SELECT source_file, 'titles_per_year' AS report,
         CAST(CASE WHEN year BETWEEN 1 AND 9999 THEN make_date(year, 1, 1) END AS VARCHAR) AS group_key, CAST(count(*) AS DOUBLE) AS value
  FROM t GROUP BY 1, 3
  UNION ALL SELECT source_file, 'avg_score_by_type', type, avg(score) FROM t GROUP BY source_file, type
  UNION ALL SELECT source_file, 'genre_counts', genre, CAST(count(*) AS DOUBLE)
  FROM (SELECT source_file, unnest({lenient('genres')}) AS genre FROM t) GROUP BY source_file, genre
)
SELECT source_file, exported_at, report, group_key, value
FROM r JOIN (SELECT source_file, max(exported_at) AS exported_at FROM title_records GROUP BY source_file) USING (source_file)"""


def score_histogram_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles per half-point IMDb score bucket and type."""
    return reports.score_histogram_by_type(load_catalog(spark, base_dir), 0.5)


def genre_score_by_decade(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles and mean IMDb score per exact genre element and release decade."""
    return reports.genre_score_by_decade(load_catalog(spark, base_dir))


SCORE_HISTOGRAM_BY_TYPE_SQL = f"""{_W}
SELECT type, CAST(floor(score / 0.5) * 0.5 AS DOUBLE) AS bucket, count(*) AS n_titles
FROM feat WHERE score IS NOT NULL GROUP BY 1, 2"""
GENRE_SCORE_BY_DECADE_SQL = f"""{_W},
e AS (SELECT DISTINCT id, score, year, unnest({lenient('genres')}) AS genre FROM feat WHERE year IS NOT NULL)
SELECT genre, year - ((year % 10) + 10) % 10 AS decade, count(*) AS n_titles, avg(score) AS avg_imdb_score
FROM e GROUP BY 1, 2"""
