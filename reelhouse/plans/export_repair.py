"""Jobs over raw export lines: numbering, stripping, repair, profiling and loading.

``repair_export_files`` and ``load_repaired_catalog`` write their outputs under the
shared folder named by ``spark.checkpoint.dir`` (a fresh run folder each time) and
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.operators import repair
from reelhouse.plans.reference_sql import strip
from reelhouse.session import new_run_dir
from reelhouse.sources.csv_files import write_lines
from reelhouse.sources.tables import read_export_lines


def number_export_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every export line with whether it starts a record and its record number."""
    return repair.number_lines(read_export_lines(spark, base_dir)).select(
        "file_name", "line_no", "is_start", "record_no"
    )


def strip_export_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every export line stripped of Unicode whitespace, flagged when blank."""
    return repair.strip_lines(read_export_lines(spark, base_dir))


def rebuild_records_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records rebuilt with the strict start rule, fragments joined by a space."""
    return repair.repair_records(read_export_lines(spark, base_dir), repair.STRICT_START, sep=" ")


def export_file_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per export file: lines, blank lines, CR endings, records and joined records."""
    return repair.export_file_stats(read_export_lines(spark, base_dir))


def unparseable_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuilt data records that are not well-formed 14-field CSV rows."""
    return repair.unparseable_records(repair.repair_records(read_export_lines(spark, base_dir)))


def write_repaired_files(records: DataFrame, out_dir: str) -> None:
    """One folder per export file, its records as UTF-8 lines in record order.

    A global sort on (file, record) range-partitions the records, so a big file is
    written by several tasks whose part files, in name order, keep record order.  Only
    the folders of files present in ``records`` are replaced.
    """
    ordered = records.orderBy("file_name", "record_no").select("file_name", F.col("record").alias("value"))
    write_lines(ordered, out_dir, column="value", partition_by="file_name")


def repair_export_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild every export file's records, write them as text, return the records."""
    out = new_run_dir(spark, "repair_export_files")
    records = repair.repair_records(read_export_lines(spark, base_dir))
    records.write.parquet(out + "/records")
    saved = spark.read.parquet(out + "/records")
    write_repaired_files(saved, out + "/files")
    return saved


QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("record", T.StringType()),
    ]
)


def load_repaired_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed titles from repaired records; malformed records go to a quarantine table."""
    out = new_run_dir(spark, "load_repaired_catalog")
    records = repair.repair_records(read_export_lines(spark, base_dir))
    records.write.parquet(out + "/records")
    saved = spark.read.parquet(out + "/records")
    repair.parse_records(saved).write.parquet(out + "/catalog")
    repair.unparseable_records(saved).write.parquet(out + "/quarantine")
    return spark.read.parquet(out + "/catalog")


def load_catalog_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed titles straight from the raw export text files in a folder.

    The files are read in parallel, however large each is, and records broken by stray line
    breaks are put together again.  The catalog is written as a table and returned;
    records that are not well-formed go to a quarantine table beside it.
    """
    out = new_run_dir(spark, "load_catalog_files")
    records = repair.records_of_files(spark, path)
    # Paths come as URIs, in which a plus sign stands for itself.
    name = F.url_decode(F.replace(F.substring_index("file_name", "/", -1), F.lit("+"), F.lit("%2B")))
    records.withColumn("file_name", name).write.parquet(out + "/records")
    saved = spark.read.parquet(out + "/records")
    repair.parse_records(saved).write.parquet(out + "/catalog")
    repair.unparseable_records(saved).write.parquet(out + "/quarantine")
    return spark.read.parquet(out + "/catalog")


# ---------------------------------------------------------------------------
# Reference SQL

def _numbered_sql(start_re: str) -> str:
    return f"""numbered AS (
  SELECT file_name, line_no, line, regexp_matches(line, '{start_re}') AS is_start,
         sum(CASE WHEN regexp_matches(line, '{start_re}') THEN 1 ELSE 0 END)
           OVER (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS record_no
  FROM export_lines
)"""


def _records_sql(start_re: str, sep: str) -> str:
    return f"""WITH {_numbered_sql(start_re)},
s AS (SELECT *, {strip('line')} AS st FROM numbered),
r AS (
  SELECT file_name, CAST(record_no AS BIGINT) AS record_no,
         coalesce(string_agg(CASE WHEN st <> '' THEN st END, '{sep}' ORDER BY line_no), '') AS record,
         CAST(count(*) AS INTEGER) AS n_lines,
         count(CASE WHEN st <> '' THEN 1 END) AS n_parts,
         count(CASE WHEN st = '' THEN 1 END) AS n_blank,
         count(CASE WHEN ends_with(line, chr(13)) THEN 1 END) AS n_crlf
  FROM s GROUP BY file_name, record_no
)"""


_FIELD_RE = '(?:[^",]*|"(?:[^"]|"")*")'
_WELL_FORMED_RE = f"^{_FIELD_RE}(?:,{_FIELD_RE}){{13}}$"

NUMBER_EXPORT_LINES_SQL = f"WITH {_numbered_sql('^t[ms]')} SELECT file_name, line_no, is_start, CAST(record_no AS BIGINT) AS record_no FROM numbered"
STRIP_EXPORT_LINES_SQL = (
    f"SELECT file_name, line_no, {strip('line')} AS stripped, {strip('line')} = '' AS is_blank FROM export_lines"
)
REPAIR_EXPORT_FILES_SQL = f"{_records_sql('^t[ms]', '')} SELECT file_name, record_no, record, n_lines FROM r WHERE record <> ''"
REBUILD_RECORDS_STRICT_SQL = (
    f"{_records_sql('^t[ms][0-9]+,', ' ')} SELECT file_name, record_no, record, n_lines FROM r WHERE record <> ''"
)
EXPORT_FILE_STATS_SQL = f"""{_records_sql('^t[ms]', '')}
SELECT file_name, CAST(sum(n_lines) AS BIGINT) AS n_lines, CAST(sum(n_blank) AS BIGINT) AS n_blank,
       CAST(sum(n_crlf) AS BIGINT) AS n_crlf, CAST(count(*) FILTER (WHERE record <> '') AS BIGINT) AS n_records,
       CAST(count(*) FILTER (WHERE record <> '' AND n_parts >= 2) AS BIGINT) AS n_joined
FROM r GROUP BY file_name"""
UNPARSEABLE_RECORDS_SQL = f"""{_records_sql('^t[ms]', '')}
SELECT file_name, record_no, record FROM r
WHERE record <> '' AND record_no > 0 AND NOT regexp_matches(record, '{_WELL_FORMED_RE}')"""
