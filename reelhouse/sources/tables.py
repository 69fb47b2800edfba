"""The catalog's tables and their schemas.

``title_records``   one row per title per loaded monthly export (all text as exported)
``export_lines``    one row per text line of a raw CSV export file
``viewer_profiles`` one row per submitted preference questionnaire

Tables live in one folder as ``<name>.parquet``.  They are always read with an explicit
schema, so there is no inference pass and Parquet can prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CATALOG_TEXT_COLUMNS = [
    "id",
    "title",
    "type",
    "description",
    "release_year",
    "age_certification",
    "runtime",
    "genres",
    "production_countries",
    "imdb_id",
    "imdb_score",
]
CATALOG_DOUBLE_COLUMNS = ["imdb_votes", "tmdb_popularity", "tmdb_score"]
# The 14 columns of a catalog export, in file order.
CATALOG_COLUMNS = CATALOG_TEXT_COLUMNS + CATALOG_DOUBLE_COLUMNS

TITLE_RECORDS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in CATALOG_TEXT_COLUMNS]
    + [T.StructField(c, T.DoubleType()) for c in CATALOG_DOUBLE_COLUMNS]
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("exported_at", T.TimestampType()),
    ]
)

EXPORT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

VIEWER_PROFILES_SCHEMA = T.StructType(
    [
        T.StructField("profile_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("type", T.StringType()),
        T.StructField("duration", T.StringType()),
        T.StructField("genres", T.ArrayType(T.StringType())),
        T.StructField("decades", T.ArrayType(T.IntegerType())),
        T.StructField("countries", T.ArrayType(T.StringType())),
        T.StructField("popular", T.BooleanType()),
    ]
)

SCHEMAS = {
    "title_records": TITLE_RECORDS_SCHEMA,
    "export_lines": EXPORT_LINES_SCHEMA,
    "viewer_profiles": VIEWER_PROFILES_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the catalog tables with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_title_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "title_records")


def read_export_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "export_lines")


def read_viewer_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "viewer_profiles")
