"""Recommendation jobs over a folder of catalog tables.

Each job takes ``(spark, base_dir)``, where ``base_dir`` holds ``title_records`` and,
for the profile jobs, ``viewer_profiles``.  The fixed-viewer jobs exercise the three
ranking branches of the questionnaire (by genre match, by score, unranked) and both
duration choices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.numbers import expand_decades
from reelhouse.operators import advice
from reelhouse.operators.profile_checks import refused_answers
from reelhouse.operators.recommend import Preferences, candidate_counts, recommend, recommend_batch
from reelhouse.plans.common import load_catalog
from reelhouse.plans.catalog_lists import FACET_MENUS_SQL
from reelhouse.plans.reference_sql import CATALOG, FEATURES
from reelhouse.session import new_run_dir
from reelhouse.sources.tables import read_title_records, read_viewer_profiles

# The flagship viewer: an 18-year-old wanting action or drama movies from the US or
# France, released in the 1990s or 2000s, ranked by popularity.
FLAGSHIP_VIEWER = Preferences(
    age=18,
    type="MOVIE",
    genres=("action", "drama"),
    decades=(1990, 2000),
    countries=("US", "FR"),
    popular=True,
)


def _ranked(df: DataFrame, with_title: bool = True) -> DataFrame:
    cols = ["rank", "id"] + (["title"] if with_title else []) + ["nb_genre", "imdb_score"]
    return df.select(*cols)


def recommend_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten titles for the flagship viewer, with their descriptions."""
    return recommend(load_catalog(spark, base_dir), FLAGSHIP_VIEWER).select(
        "rank", "id", "title", "description", "nb_genre", "imdb_score"
    )


def recommend_popular(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best-scored titles a 30-year-old may watch."""
    return _ranked(recommend(load_catalog(spark, base_dir), Preferences(age=30, popular=True)))


def recommend_unranked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten titles for a 30-year-old who declines ranking: the smallest ids."""
    return _ranked(recommend(load_catalog(spark, base_dir), Preferences(age=30, popular=False)))


def recommend_shorter_shows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best-scored shows a 13-year-old may watch, clearly shorter than the mean show."""
    prefs = Preferences(age=13, type="SHOW", duration="shorter", popular=True)
    return _ranked(recommend(load_catalog(spark, base_dir), prefs))


def recommend_longer_music(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long movies with music in their genres for a 19-year-old; the genre choice ranks."""
    prefs = Preferences(age=19, type="MOVIE", duration="longer", genres=("music",), popular=False)
    return _ranked(recommend(load_catalog(spark, base_dir), prefs))


def recommend_for_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to ten titles for every viewer profile."""
    return recommend_batch(load_catalog(spark, base_dir), read_viewer_profiles(spark, base_dir))


def profile_candidate_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per profile, the titles passing all its filters before the top ten are taken."""
    return candidate_counts(load_catalog(spark, base_dir), read_viewer_profiles(spark, base_dir))


def profile_decade_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each profile's chosen decades as the distinct, ascending years they cover."""
    profiles = read_viewer_profiles(spark, base_dir).dropDuplicates(["profile_id"])
    return profiles.select("profile_id", expand_decades(F.col("decades")).alias("years"))


def answers_to_relax(spark: SparkSession, base_dir: str) -> DataFrame:
    """For viewers who match fewer than ten titles, what each answer costs them."""
    return advice.answers_to_relax(load_catalog(spark, base_dir), read_viewer_profiles(spark, base_dir))


def recommendation_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles that the newest export brought to, moved on or displaced from viewers' lists."""
    return advice.recommendation_changes(read_title_records(spark, base_dir), read_viewer_profiles(spark, base_dir))


def check_viewer_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The answers that the questionnaire would refuse.

    Profiles without any are written to a table of accepted profiles, one row each, the others
    to a quarantine table beside it.
    """
    out = new_run_dir(spark, "check_viewer_profiles")
    profiles = read_viewer_profiles(spark, base_dir).dropDuplicates(["profile_id"])
    refused_answers(load_catalog(spark, base_dir), profiles).write.parquet(out + "/refused")
    refused = spark.read.parquet(out + "/refused")
    faulty = refused.select("profile_id").distinct()
    profiles.join(faulty, "profile_id", "left_anti").write.parquet(out + "/accepted")
    profiles.join(faulty, "profile_id", "left_semi").write.parquet(out + "/quarantine")
    return refused


# ---------------------------------------------------------------------------
# Reference SQL

_W = f"WITH {FEATURES}"


def _single_viewer_sql(where: str, nb_genre: str, order: str, cols: str, mean_type: str | None = None) -> str:
    mean = ""
    if mean_type:
        mean = f", m AS (SELECT CAST(trunc(avg(minutes)) AS INTEGER) AS m FROM feat WHERE contains(type, '{mean_type}')) "
    source = "feat, m" if mean_type else "feat"
    return f"""{_W}{mean}
SELECT {cols} FROM (
  SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank, id, title, description,
         CAST({nb_genre} AS INTEGER) AS nb_genre, score AS imdb_score
  FROM {source} WHERE {where}) WHERE rank <= 10"""


_ACTION_DRAMA = "(CASE WHEN contains(genres, 'action') THEN 1 ELSE 0 END + CASE WHEN contains(genres, 'drama') THEN 1 ELSE 0 END)"
_RANKED_COLS = "rank, id, title, nb_genre, imdb_score"

RECOMMEND_TITLES_SQL = _single_viewer_sql(
    "min_age <= 18 AND contains(type, 'MOVIE') AND year BETWEEN 1990 AND 2009 "
    "AND (contains(production_countries, 'US') OR contains(production_countries, 'FR')) "
    "AND (contains(genres, 'action') OR contains(genres, 'drama'))",
    _ACTION_DRAMA,
    f"{_ACTION_DRAMA} DESC, score DESC NULLS LAST, id",
    "rank, id, title, description, nb_genre, imdb_score",
)
RECOMMEND_POPULAR_SQL = _single_viewer_sql("min_age <= 30", "0", "score DESC NULLS LAST, id", _RANKED_COLS)
RECOMMEND_UNRANKED_SQL = _single_viewer_sql("min_age <= 30", "0", "id", _RANKED_COLS)
RECOMMEND_SHORTER_SHOWS_SQL = _single_viewer_sql(
    "min_age <= 13 AND contains(type, 'SHOW') AND minutes < m - 1", "0", "score DESC NULLS LAST, id", _RANKED_COLS, "SHOW"
)
RECOMMEND_LONGER_MUSIC_SQL = _single_viewer_sql(
    "min_age <= 19 AND contains(type, 'MOVIE') AND minutes > m + 1 AND contains(genres, 'music')",
    "1",
    "score DESC NULLS LAST, id",
    _RANKED_COLS,
    "MOVIE",
)

_PROFILE_SETTINGS = f"""{_W},
p AS (SELECT DISTINCT ON (profile_id) * FROM viewer_profiles),
ps AS (
  SELECT profile_id, age, nullif(type, '') AS t,
         CASE WHEN nullif(type, '') IS NOT NULL AND duration IN ('shorter', 'longer') THEN duration END AS dur,
         list_filter(decades, lambda d: d IS NOT NULL) AS decs,
         list_distinct(list_filter(countries, lambda c: c IS NOT NULL)) AS cs,
         list_distinct(list_filter(genres, lambda g: g IS NOT NULL)) AS gs,
         coalesce(popular, true) AS pop
  FROM p
),
m AS (
  SELECT c.t, CAST(trunc(avg(f.minutes)) AS INTEGER) AS m
  FROM (SELECT DISTINCT t FROM ps WHERE t IS NOT NULL) c LEFT JOIN feat f ON contains(f.type, c.t)
  GROUP BY c.t
)
"""

_PROFILE_PAIRS = f"""{_PROFILE_SETTINGS},
pairs AS (
  SELECT ps.profile_id, f.id, f.score,
         CASE WHEN gs IS NULL OR len(gs) = 0 THEN 0
              ELSE len(list_filter(gs, lambda g: contains(f.genres, g))) END AS nb_genre,
         (gs IS NOT NULL AND len(gs) > 0) OR pop AS by_score
  FROM ps JOIN feat f ON f.min_age <= ps.age
  LEFT JOIN m ON m.t = ps.t
  WHERE (ps.t IS NULL OR contains(f.type, ps.t))
    AND (ps.dur IS NULL OR (ps.dur = 'shorter' AND f.minutes < m.m - 1) OR (ps.dur = 'longer' AND f.minutes > m.m + 1))
    AND (decs IS NULL OR len(decs) = 0 OR len(list_filter(decs, lambda d: f.year BETWEEN d AND d + 9)) > 0)
    AND (cs IS NULL OR len(cs) = 0 OR len(list_filter(cs, lambda c: contains(f.production_countries, c))) > 0)
    AND (gs IS NULL OR len(gs) = 0 OR len(list_filter(gs, lambda g: contains(f.genres, g))) > 0)
)"""

RECOMMEND_FOR_PROFILES_SQL = f"""{_PROFILE_PAIRS}
SELECT profile_id, rank, id, nb_genre, imdb_score FROM (
  SELECT profile_id, id, CAST(nb_genre AS INTEGER) AS nb_genre, score AS imdb_score,
         CAST(row_number() OVER (PARTITION BY profile_id
              ORDER BY nb_genre DESC, CASE WHEN by_score THEN score END DESC NULLS LAST, id) AS INTEGER) AS rank
  FROM pairs) WHERE rank <= 10"""
RECOMMEND_PROFILE_STREAM_SQL = RECOMMEND_FOR_PROFILES_SQL
PROFILE_CANDIDATE_COUNTS_SQL = f"""{_PROFILE_PAIRS}
SELECT p.profile_id, CAST(count(pairs.id) AS BIGINT) AS n_candidates
FROM (SELECT DISTINCT profile_id FROM viewer_profiles) p LEFT JOIN pairs USING (profile_id)
GROUP BY p.profile_id"""
PROFILE_DECADE_YEARS_SQL = """
SELECT profile_id, CAST(list_sort(list_distinct(flatten(list_transform(list_filter(decades, lambda d: d IS NOT NULL),
                                  lambda d: generate_series(d, d + 9))))) AS INTEGER[]) AS years
FROM (SELECT DISTINCT ON (profile_id) * FROM viewer_profiles)"""

RECOMMENDATION_CHANGES_SQL = f"""
WITH new_lists AS ({RECOMMEND_FOR_PROFILES_SQL}),
old_lists AS ({RECOMMEND_FOR_PROFILES_SQL.replace("FROM title_records", "FROM title_records WHERE exported_at < (SELECT max(exported_at) FROM title_records)")}),
{CATALOG}
SELECT profile_id, id, title, o.rank AS old_rank, n.rank AS new_rank
FROM old_lists o FULL JOIN new_lists n USING (profile_id, id) JOIN catalog USING (id)
WHERE o.rank IS DISTINCT FROM n.rank"""

ANSWERS_TO_RELAX_SQL = f"""{_PROFILE_SETTINGS},
tests AS (
  SELECT ps.profile_id, ps.t IS NOT NULL AS has_type, ps.dur IS NOT NULL AS has_duration, len(decs) > 0 AS has_decades,
         len(cs) > 0 AS has_countries, len(gs) > 0 AS has_genres,
         ps.t IS NULL OR coalesce(contains(f.type, ps.t), false) AS type_ok,
         ps.dur IS NULL OR coalesce(CASE ps.dur WHEN 'shorter' THEN f.minutes < m.m - 1 ELSE f.minutes > m.m + 1 END, false) AS duration_ok,
         coalesce(len(decs), 0) = 0 OR len(list_filter(decs, lambda d: f.year BETWEEN d AND d + 9)) > 0 AS decades_ok,
         coalesce(len(cs), 0) = 0 OR len(list_filter(cs, lambda c: contains(f.production_countries, c))) > 0 AS countries_ok,
         coalesce(len(gs), 0) = 0 OR len(list_filter(gs, lambda g: contains(f.genres, g))) > 0 AS genres_ok,
         f.min_age <= ps.age AS age_ok
  FROM ps CROSS JOIN feat f LEFT JOIN m ON m.t = ps.t
),
counts AS (
  SELECT profile_id, any_value(has_type) AS has_type, any_value(has_duration) AS has_duration, any_value(has_decades) AS has_decades,
         any_value(has_countries) AS has_countries, any_value(has_genres) AS has_genres,
         count(*) FILTER (WHERE age_ok AND type_ok AND duration_ok AND decades_ok AND countries_ok AND genres_ok) AS n_now,
         count(*) FILTER (WHERE age_ok AND decades_ok AND countries_ok AND genres_ok) AS no_type,
         count(*) FILTER (WHERE age_ok AND type_ok AND decades_ok AND countries_ok AND genres_ok) AS no_duration,
         count(*) FILTER (WHERE age_ok AND type_ok AND duration_ok AND countries_ok AND genres_ok) AS no_decades,
         count(*) FILTER (WHERE age_ok AND type_ok AND duration_ok AND decades_ok AND genres_ok) AS no_countries,
         count(*) FILTER (WHERE age_ok AND type_ok AND duration_ok AND decades_ok AND countries_ok) AS no_genres
  FROM tests GROUP BY profile_id
)
SELECT profile_id, answer, n_now, n_without FROM (
  SELECT profile_id, 'type' AS answer, n_now, no_type AS n_without FROM counts WHERE has_type
  UNION ALL SELECT profile_id, 'duration', n_now, no_duration FROM counts WHERE has_duration
  UNION ALL SELECT profile_id, 'decades', n_now, no_decades FROM counts WHERE has_decades
  UNION ALL SELECT profile_id, 'countries', n_now, no_countries FROM counts WHERE has_countries
  UNION ALL SELECT profile_id, 'genres', n_now, no_genres FROM counts WHERE has_genres
) WHERE n_now < 10"""

CHECK_VIEWER_PROFILES_SQL = f"""
WITH menus AS ({FACET_MENUS_SQL}),
p AS (SELECT DISTINCT ON (profile_id) * FROM viewer_profiles),
choices AS (
  SELECT profile_id, 'genres' AS field, 'genre' AS facet, unnest(list_distinct(genres)) AS value FROM p
  UNION ALL SELECT profile_id, 'countries', 'country', unnest(list_distinct(countries)) FROM p
  UNION ALL SELECT profile_id, 'decades', 'decade', CAST(unnest(list_distinct(decades)) AS VARCHAR) FROM p
  UNION ALL SELECT profile_id, 'genres', 'genre', NULL FROM p WHERE len(list_filter(genres, lambda g: g IS NULL)) > 0
  UNION ALL SELECT profile_id, 'countries', 'country', NULL FROM p WHERE len(list_filter(countries, lambda c: c IS NULL)) > 0
  UNION ALL SELECT profile_id, 'decades', 'decade', NULL FROM p WHERE len(list_filter(decades, lambda d: d IS NULL)) > 0
)
SELECT profile_id, 'age' AS field, CAST(age AS VARCHAR) AS value FROM p WHERE age IS NULL OR age < 7
UNION ALL SELECT profile_id, 'type', type FROM p WHERE type NOT IN ('', 'MOVIE', 'SHOW')
UNION ALL SELECT profile_id, 'duration', duration FROM p
  WHERE duration NOT IN ('any', 'shorter', 'longer') OR (duration IN ('shorter', 'longer') AND coalesce(type, '') = '')
UNION ALL SELECT profile_id, field, value FROM choices WHERE NOT EXISTS
  (SELECT 1 FROM menus WHERE menus.facet = choices.facet AND menus.value = choices.value)"""
