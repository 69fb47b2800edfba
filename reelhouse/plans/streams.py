"""Streaming jobs over a table folder, run until they have caught up with the input.

Each run uses a fresh folder under ``spark.checkpoint.dir`` for its tables and its
streaming checkpoint.  After the first run, the stream is started a second time on the
same checkpoint: with no new input it must leave the result unchanged, which is what a
restart after a stop looks like.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators.matching import FILTER_COLUMNS
from reelhouse.plans.common import load_catalog
from reelhouse.session import new_run_dir
from reelhouse.streaming import catalog_stream, export_stream, profile_stream


def catalog_upsert_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current catalog maintained from title records read as a stream."""
    run = new_run_dir(spark, "catalog_upsert_stream")
    for _ in range(2):
        catalog_stream.start_catalog_upsert(spark, base_dir, run + "/table", run + "/checkpoint")
    return catalog_stream.read_current_catalog(spark, run + "/table")


def export_daily_type_counts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running distinct version counts per UTC export day and type, from a stream."""
    run = new_run_dir(spark, "export_daily_type_counts_stream")
    for _ in range(2):
        catalog_stream.start_daily_type_counts(spark, base_dir, run + "/table", run + "/checkpoint")
    return catalog_stream.read_daily_type_counts(spark, run + "/table")


def ingest_export_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export lines repaired incrementally from a stream into a records table."""
    run = new_run_dir(spark, "ingest_export_stream")
    for _ in range(2):
        export_stream.start_export_ingest(spark, base_dir, run + "/table", run + "/checkpoint")
    return export_stream.read_repaired(spark, run + "/table")


def recommend_profile_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to ten titles for each viewer profile arriving on a stream, once per profile."""
    run = new_run_dir(spark, "recommend_profile_stream")
    catalog_path = run + "/catalog"
    load_catalog(spark, base_dir).select("id", "score", *FILTER_COLUMNS).write.parquet(catalog_path)
    for _ in range(2):
        profile_stream.start_profile_answers(spark, base_dir, catalog_path, run + "/table", run + "/checkpoint")
    return profile_stream.read_answers(spark, run + "/table")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the stream's final counts equal this batch statement.

EXPORT_DAILY_TYPE_COUNTS_STREAM_SQL = """
SELECT CAST(exported_at AT TIME ZONE 'UTC' AS DATE) AS export_day, type, count(*) AS n_versions
FROM (SELECT DISTINCT id, source_file, type, exported_at FROM title_records)
GROUP BY 1, 2"""
