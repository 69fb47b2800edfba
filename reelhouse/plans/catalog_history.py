"""Jobs over every loaded export: snapshots, version history, profiling and round trips.

``catalog_upsert_latest`` and ``catalog_csv_round_trip`` write under the shared folder
named by ``spark.checkpoint.dir`` (a fresh run folder each time) and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators import history, quality
from reelhouse.session import new_run_dir
from reelhouse.sources.csv_files import read_csv, write_csv
from reelhouse.sources.catalog_table import CurrentCatalogTable
from reelhouse.sources.tables import TITLE_RECORDS_SCHEMA, read_title_records
from reelhouse.plans.reference_sql import CATALOG, number, truncated

def catalog_latest_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest row of every title, unchanged, with its number of versions."""
    return history.latest_snapshot(read_title_records(spark, base_dir))


def coerce_catalog_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year, runtime and score of every title version read as numbers."""
    return history.coerce_numbers(read_title_records(spark, base_dir))


def catalog_column_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL, blank and unreadable value counts per catalog column over every loaded row."""
    return quality.column_quality(read_title_records(spark, base_dir))


def title_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per title: versions, first and last export, score then and now, repeated rows."""
    return history.version_history(read_title_records(spark, base_dir))


def score_drift_between_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score and vote change of each title version since its previous export."""
    return history.score_drift(read_title_records(spark, base_dir))


def catalog_upsert_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the exports into the current-catalog table and return its compacted snapshot.

    Each batch takes every third export month, so all but the first bring rows that are
    older than some already merged.  The last batch is merged again after a compaction,
    which changes nothing.
    """
    records = read_title_records(spark, base_dir)
    table = CurrentCatalogTable(spark, new_run_dir(spark, "catalog_upsert_latest"))
    batch = F.coalesce(F.month("exported_at") % 3, F.lit(0))
    for batch_id in range(3):
        table.merge(records.where(batch == batch_id), batch_id)
    table.compact()
    table.merge(records.where(batch == 2), 2)
    table.compact()
    return table.snapshot()


def catalog_csv_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every record as CSV with a header and read it back with the explicit schema."""
    out = new_run_dir(spark, "catalog_csv_round_trip") + "/title_records_csv"
    write_csv(read_title_records(spark, base_dir), out)
    return read_csv(spark, out, schema=TITLE_RECORDS_SCHEMA)


# ---------------------------------------------------------------------------
# Reference SQL

_COLS = (
    "id, title, type, description, release_year, age_certification, runtime, genres, production_countries, "
    "imdb_id, imdb_score, imdb_votes, tmdb_popularity, tmdb_score, source_file, exported_at"
)

CATALOG_LATEST_SNAPSHOT_SQL = f"""WITH {CATALOG},
v AS (SELECT id, CAST(count(DISTINCT source_file) AS INTEGER) AS n_versions FROM title_records GROUP BY id)
SELECT {_COLS}, n_versions FROM catalog JOIN v USING (id)"""
CATALOG_UPSERT_LATEST_SQL = f"WITH {CATALOG} SELECT {_COLS} FROM catalog"
CATALOG_CSV_ROUND_TRIP_SQL = f"SELECT {_COLS} FROM title_records"
COERCE_CATALOG_NUMBERS_SQL = f"""SELECT DISTINCT id, source_file, {truncated('release_year')} AS release_year,
  {truncated('runtime')} AS runtime, {number('imdb_score')} AS imdb_score FROM title_records"""
TITLE_VERSION_HISTORY_SQL = f"""WITH v AS (
  SELECT DISTINCT id, source_file, exported_at, {number('imdb_score')} AS score FROM title_records
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY exported_at ASC, source_file DESC) AS first_rn,
            row_number() OVER (PARTITION BY id ORDER BY exported_at DESC, source_file DESC) AS last_rn
  FROM v
), r AS (SELECT id, count(*) AS n_rows FROM title_records GROUP BY id)
SELECT id, CAST(count(*) AS INTEGER) AS n_versions, min(exported_at) AS first_exported_at,
       max(exported_at) AS last_exported_at,
       max(CASE WHEN first_rn = 1 THEN score END) AS first_score,
       max(CASE WHEN last_rn = 1 THEN score END) AS last_score,
       max(CASE WHEN last_rn = 1 THEN score END) - max(CASE WHEN first_rn = 1 THEN score END) AS score_change,
       CAST(any_value(n_rows) - count(*) AS BIGINT) AS n_repeats
FROM ranked JOIN r USING (id) GROUP BY id"""
SCORE_DRIFT_BETWEEN_EXPORTS_SQL = f"""WITH v AS (
  SELECT DISTINCT id, source_file, exported_at, {number('imdb_score')} AS score, imdb_votes FROM title_records
), l AS (
  SELECT id, source_file,
         lag(source_file) OVER w AS prev_source_file,
         score - lag(score) OVER w AS score_change,
         imdb_votes - lag(imdb_votes) OVER w AS votes_change
  FROM v WINDOW w AS (PARTITION BY id ORDER BY exported_at, source_file)
)
SELECT * FROM l WHERE prev_source_file IS NOT NULL"""
_Q_COLS = [
    ("id", "text"), ("title", "text"), ("type", "text"), ("description", "text"),
    ("release_year", "number"), ("age_certification", "text"), ("runtime", "number"),
    ("genres", "list"), ("production_countries", "list"), ("imdb_id", "text"),
    ("imdb_score", "number"), ("imdb_votes", "double"), ("tmdb_popularity", "double"), ("tmdb_score", "double"),
]


def _quality_row(name: str, kind: str) -> str:
    if kind == "double":
        blank = "0"
        unreadable = f"count(*) FILTER (WHERE isnan({name}))"
    else:
        blank = f"count(*) FILTER (WHERE trim({name}) = '')"
        if kind == "number":
            unreadable = (
                f"count(*) FILTER (WHERE trim({name}) <> '' AND NOT regexp_full_match(trim({name}), "
                r"'[+-]?[0-9]+(\.[0-9]+)?'))"
            )
        elif kind == "list":
            unreadable = (
                f"count(*) FILTER (WHERE trim({name}) <> '' AND NOT (starts_with({name}, '[') AND ends_with({name}, ']')))"
            )
        else:
            unreadable = "0"
    return (
        f"SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {name} IS NULL) AS n_null, "
        f"CAST({blank} AS BIGINT) AS n_blank, CAST({unreadable} AS BIGINT) AS n_unreadable FROM title_records"
    )


CATALOG_COLUMN_QUALITY_SQL = "\nUNION ALL ".join(_quality_row(n, k) for n, k in _Q_COLS)
