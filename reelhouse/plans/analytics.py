"""Analytical jobs: sketches, id linking, genre similarity, imputation and clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators import linking, modeling, similarity
from reelhouse.plans.common import load_catalog
from reelhouse.plans.reference_sql import FEATURES, lenient
from reelhouse.sources.tables import read_title_records

# Clusters for the title grouping job.
TITLE_CLUSTERS = 8


def approx_distinct_titles_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct title ids that ever listed each country token, over all exports."""
    return modeling.approx_distinct_ids_by_country(read_title_records(spark, base_dir))


def approx_score_quantiles_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated median and 90th-percentile IMDb score per type."""
    return modeling.approx_score_quantiles_by_type(load_catalog(spark, base_dir))


def approx_median_runtime_by_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated median runtime per exact genre element of the current catalog."""
    return modeling.approx_median_runtime_by_genre(load_catalog(spark, base_dir))


def link_ids_by_imdb(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of ids that share IMDb ids, directly or through chains, with group size."""
    return linking.link_ids(read_title_records(spark, base_dir))


def similar_titles_by_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every title, the five other titles with the most similar genre sets."""
    return similarity.similar_titles(load_catalog(spark, base_dir), 5)


def impute_missing_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """IMDb score predicted from the TMDB score for titles lacking one (least-squares line)."""
    return modeling.impute_scores(load_catalog(spark, base_dir))


def title_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """K-means cluster of every current title by score, runtime, popularity and genres."""
    return modeling.cluster_titles(load_catalog(spark, base_dir), k=TITLE_CLUSTERS)


# ---------------------------------------------------------------------------
# Reference SQL.  The EXACT_* statements give the exact answers the sketch jobs estimate;
# tests check the estimates against them within the allowed error.

_W = f"WITH {FEATURES}"

IMPUTE_MISSING_SCORES_SQL = f"""{_W},
fit AS (SELECT regr_slope(score, tmdb_score) AS b, regr_intercept(score, tmdb_score) AS a
        FROM feat WHERE score IS NOT NULL AND tmdb_score IS NOT NULL AND NOT isnan(tmdb_score))
SELECT id, tmdb_score, a + b * tmdb_score AS predicted_score
FROM feat, fit WHERE score IS NULL AND tmdb_score IS NOT NULL AND NOT isnan(tmdb_score)"""
SIMILAR_TITLES_BY_GENRE_SQL = f"""{_W},
sets AS (SELECT id, score, list_distinct(list_filter({lenient('genres')}, lambda x: x <> '')) AS s FROM feat),
ne AS (SELECT * FROM sets WHERE len(s) > 0),
pairs AS (
  SELECT a.id, b.id AS other_id, b.score AS other_score,
         len(list_intersect(a.s, b.s))::DOUBLE / len(list_distinct(list_concat(a.s, b.s)))::DOUBLE AS similarity
  FROM ne a JOIN ne b ON a.id <> b.id AND len(list_intersect(a.s, b.s)) > 0
)
SELECT id, rank, other_id, similarity FROM (
  SELECT id, other_id, similarity,
         CAST(row_number() OVER (PARTITION BY id ORDER BY similarity DESC, other_score DESC NULLS LAST, other_id) AS INTEGER) AS rank
  FROM pairs) WHERE rank <= 5"""
EXACT_DISTINCT_TITLES_BY_COUNTRY_SQL = """
SELECT country, count(DISTINCT id) AS n_ids FROM (
  SELECT id, unnest(string_split(translate(production_countries, '[]'' ', ''), ',')) AS country
  FROM title_records WHERE starts_with(production_countries, '[') AND ends_with(production_countries, ']'))
WHERE country <> '' GROUP BY country"""
EXACT_SCORE_QUANTILES_BY_TYPE_SQL = f"""{_W}
SELECT type, quantile_disc(score, 0.5) AS p50_score, quantile_disc(score, 0.9) AS p90_score
FROM feat WHERE score IS NOT NULL GROUP BY type"""
EXACT_MEDIAN_RUNTIME_BY_GENRE_SQL = f"""{_W},
e AS (SELECT DISTINCT id, minutes, unnest({lenient('genres')}) AS genre FROM feat)
SELECT genre, CAST(quantile_disc(minutes, 0.5) AS INTEGER) AS median_minutes FROM e WHERE minutes IS NOT NULL GROUP BY genre"""
