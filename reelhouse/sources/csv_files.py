"""CSV and text sources and sinks.

CSV exports quote fields that hold commas, quotes or line breaks and double the
quotes inside them.  Spark's own default escape is a backslash, which would shift
columns on such fields, so every reader and writer here sets ``escape='"'``.  Reads
take an explicit schema whenever one is known; inference costs an extra full pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Options shared by the catalog's CSV readers and writers.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    breaks_in_fields: bool = True,
    **options: str,
) -> DataFrame:
    """Read CSV with a header.  With ``schema`` there is no inference pass.

    Descriptions may hold line breaks inside quotes, and a file that may hold them has to be
    read by one task.  Where no field does, ``breaks_in_fields=False`` lets many tasks share
    a large file.  The empty string and NULL stay apart (``""`` versus an empty field).
    """
    # An unquoted empty field is NULL and a quoted "" the empty string; the null marker
    # is set to a NUL character so that the empty string is not also read as NULL.
    opts = dict(CSV_OPTIONS, multiLine=str(breaks_in_fields).lower(), nullValue="\u0000", emptyValue="")
    opts.update(options)
    opts = {k: v for k, v in opts.items() if v is not None}
    reader = spark.read.options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, **options: str) -> None:
    """Write CSV with a header row, replacing earlier output at ``path``.

    NULL is written as an empty field and the empty string as ``""``; timestamps carry
    their UTC offset.
    """
    opts = dict(CSV_OPTIONS, emptyValue='""', nullValue="")
    opts.update(options)
    df.write.mode("overwrite").options(**opts).csv(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 text files as ``(file_name, split_start, line_no, line)`` rows, one per line.

    Large files are read in splits by several tasks.  ``split_start`` is the byte offset of a
    line's split, and ``line_no`` that offset plus the line's place in the split.  Every line
    takes at least one byte, so ``line_no`` ascends through the whole file, with gaps.  One
    task may read splits of several files; places are therefore counted per split.  Lines
    end at LF, CR LF or CR, and a byte-order mark at the start of a file is dropped.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("_read"),
        F.col("value").alias("line"),
    )
    place = F.row_number().over(Window.partitionBy("file_name", "split_start").orderBy("_read"))
    return lines.select("file_name", "split_start", (F.col("split_start") + place - 1).alias("line_no"), "line")


def write_lines(df: DataFrame, path: str, column: str = "value", partition_by: str | None = None) -> None:
    """Write one text line per row; with ``partition_by``, one folder per key.

    Only the folders of keys present in ``df`` are replaced (dynamic partition
    overwrite), so writing some files leaves the others untouched.
    """
    cols = [partition_by, column] if partition_by else [column]
    writer = df.select(*cols).write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(partition_by)
    writer.text(path)
