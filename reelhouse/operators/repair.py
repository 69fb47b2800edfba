"""Rebuilding CSV records that stray line breaks split across several lines.

Raw export files arrive as ``export_lines`` rows ``(file_name, line_no, line)``.  A line
*starts* a record when its raw text (before any stripping) matches the start pattern:
by default it begins with ``tm`` or ``ts``, the prefixes of title ids.  Every other line
belongs to the record opened by the latest start line of its file; lines before a
file's first start form record 0, normally the header.  A record is its lines,
stripped of Unicode whitespace, blank ones dropped, joined with ``sep`` (nothing by
default).

Numbering depends on line order, and one file may hold a tenth of all lines, so a
window over a whole file would put that file in one task.  Instead:

1. lines are cut into blocks of ``block_size`` consecutive line numbers per file;
2. a running count of start lines is taken inside each block (a window over the block);
3. the per-block totals (a small table) get a prefix sum per file, the block offsets;
4. ``record_no`` = block offset + running count, and records are assembled by grouping
   on ``(file_name, record_no)`` with their fragments sorted by ``line_no``.

A record that crosses a block boundary is still assembled whole, because step 4 groups
by record number, not by block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.numbers import to_double, to_int_truncated
from reelhouse.functions.text import strip_whitespace, trim_whitespace
from reelhouse.sources.csv_files import read_lines
from reelhouse.sources.tables import CATALOG_COLUMNS

# A record starts on a line whose raw text begins with a title-id prefix.
START_PREFIX = r"^t[ms]"
# Stricter: 't', then 'm' or 's', then digits, then a comma ('tsunami' does not start one).
STRICT_START = r"^t[ms][0-9]+,"

DEFAULT_BLOCK_SIZE = 1 << 16

# One CSV field: unquoted without quotes or commas, or wholly quoted with "" for a quote.
# Possessive quantifiers keep the Java matcher from backtracking on long descriptions.
_FIELD = r'(?:[^",]*+|"(?:[^"]++|"")*+")'
WELL_FORMED_14 = rf"^{_FIELD}(?:,{_FIELD}){{13}}\z"
_FIELD_CAPTURE = r',("(?:[^"]++|"")*+"|[^",]*+)'


def _starts_record(line: Column, start_pattern: str) -> Column:
    """The start test; the default prefix rule uses plain prefix checks (no regex)."""
    if start_pattern == START_PREFIX:
        return line.startswith("tm") | line.startswith("ts")
    return line.rlike(start_pattern)


def number_lines(
    lines: DataFrame,
    start_pattern: str = START_PREFIX,
    block_size: int = DEFAULT_BLOCK_SIZE,
    file_col: str = "file_name",
    order_col: str = "line_no",
    block_col: str | None = None,
) -> DataFrame:
    """Add ``is_start`` and ``record_no`` to every line, numbering records per file.

    ``block_col`` names a column whose values already cut each file into ascending blocks,
    such as the splits in which a text file was read.
    """
    block = F.col(block_col) if block_col else F.floor(F.col(order_col) / F.lit(block_size)).cast("long")
    tagged = lines.select("*", _starts_record(F.col("line"), start_pattern).alias("is_start"), block.alias("_block"))
    in_block = Window.partitionBy(file_col, "_block").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = tagged.withColumn("_local", F.sum(F.col("is_start").cast("long")).over(in_block))
    block_totals = tagged.groupBy(file_col, "_block").agg(F.sum(F.col("is_start").cast("long")).alias("_starts"))
    before = Window.partitionBy(file_col).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = block_totals.select(
        file_col, "_block", F.coalesce(F.sum("_starts").over(before), F.lit(0)).alias("_offset")
    )
    return (
        local.join(offsets, [file_col, "_block"])
        .withColumn("record_no", (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_block", "_local", "_offset")
    )


def strip_lines(lines: DataFrame) -> DataFrame:
    """Each line stripped of Unicode whitespace, and whether it is blank."""
    stripped = strip_whitespace(F.col("line"))
    return lines.select("file_name", "line_no", stripped.alias("stripped"), (stripped == "").alias("is_blank"))


def assemble_records(numbered: DataFrame, sep: str = "") -> DataFrame:
    """Join each record's non-blank stripped lines in line order.

    Returns ``file_name, record_no, record, n_lines, n_parts, n_blank, n_crlf`` for every
    record, including records whose text is empty.
    """
    stripped = strip_whitespace(F.col("line"))
    part = F.when(stripped != "", F.struct(F.col("line_no").alias("n"), stripped.alias("t")))
    grouped = numbered.groupBy("file_name", "record_no").agg(
        F.array_sort(F.collect_list(part)).alias("_parts"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.when(stripped == "", 1).otherwise(0)).alias("n_blank"),
        F.sum(F.when(F.col("line").endswith("\r"), 1).otherwise(0)).alias("n_crlf"),
    )
    return grouped.select(
        "file_name",
        "record_no",
        F.array_join(F.transform("_parts", lambda p: p["t"]), sep).alias("record"),
        F.col("n_lines").cast("int").alias("n_lines"),
        F.size("_parts").alias("n_parts"),
        "n_blank",
        "n_crlf",
    )


def repair_records(
    lines: DataFrame, start_pattern: str = START_PREFIX, sep: str = "", block_size: int = DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """Rebuilt records with non-empty text: ``file_name, record_no, record, n_lines``."""
    records = assemble_records(number_lines(lines, start_pattern, block_size), sep)
    return records.where(F.col("record") != "").select("file_name", "record_no", "record", "n_lines")


def export_file_stats(lines: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Per file: lines, blank lines, CR endings, rebuilt records and joined records.

    Only counts are needed, so records are never assembled: a record has text when it
    has a non-blank line, and was joined when it has two or more.
    """
    numbered = number_lines(lines, START_PREFIX, block_size)
    blank = strip_whitespace(F.col("line")) == ""
    per_record = numbered.groupBy("file_name", "record_no").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum(F.when(blank, 1).otherwise(0)).alias("_blank"),
        F.sum(F.when(F.col("line").endswith("\r"), 1).otherwise(0)).alias("_crlf"),
    )
    parts = F.col("_lines") - F.col("_blank")
    return per_record.groupBy("file_name").agg(
        F.sum("_lines").cast("bigint").alias("n_lines"),
        F.sum("_blank").cast("bigint").alias("n_blank"),
        F.sum("_crlf").cast("bigint").alias("n_crlf"),
        F.sum(F.when(parts >= 1, 1).otherwise(0)).cast("bigint").alias("n_records"),
        F.sum(F.when(parts >= 2, 1).otherwise(0)).cast("bigint").alias("n_joined"),
    )


def is_well_formed(record: Column) -> Column:
    """Exactly 14 comma-separated fields, each unquoted or wholly quoted."""
    return record.rlike(WELL_FORMED_14)


def unparseable_records(records: DataFrame) -> DataFrame:
    """Data records (record 0, the header, skipped) that are not well-formed."""
    return records.where((F.col("record_no") > 0) & ~is_well_formed(F.col("record"))).select(
        "file_name", "record_no", "record"
    )


def _unquote(field: Column) -> Column:
    """Remove enclosing quotes and undo doubled quotes; an empty field, quoted or not, is NULL."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.nullif(F.when(field.startswith('"'), F.regexp_replace(inner, '""', '"')).otherwise(field), F.lit(""))


def parse_records(records: DataFrame) -> DataFrame:
    """Typed title rows from well-formed data records (record 0 dropped).

    Fields are split with one regular expression pass; quotes are removed and doubled
    quotes undone; an empty field is NULL.  Years and runtimes become truncated ints and
    the four scores doubles; unreadable numbers and NaN become NULL.
    """
    data = records.where((F.col("record_no") > 0) & is_well_formed(F.col("record")))
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.col("record")), F.lit(_FIELD_CAPTURE), 1)
    split = data.select("file_name", "record_no", fields.alias("_fields"))
    texts = []
    for i, name in enumerate(CATALOG_COLUMNS):
        texts.append(_unquote(F.col("_fields")[i]).alias(name))
    typed = split.select("file_name", "record_no", *texts)
    casts = {
        "release_year": to_int_truncated,
        "runtime": to_int_truncated,
        "imdb_score": to_double,
        "imdb_votes": to_double,
        "tmdb_popularity": to_double,
        "tmdb_score": to_double,
    }
    return typed.select(
        "file_name",
        "record_no",
        *[casts[c](trim_whitespace(F.col(c))).alias(c) if c in casts else F.col(c) for c in CATALOG_COLUMNS],
    )


def records_of_files(spark, path: str, start_pattern: str = START_PREFIX, sep: str = "") -> DataFrame:
    """Rebuilt records of the text files at ``path``: ``file_name, record_no, record, n_lines``.

    The splits in which the files were read serve as blocks, so lines are shuffled once to
    be numbered and once to meet the other lines of their record.
    """
    numbered = number_lines(read_lines(spark, path), start_pattern, block_col="split_start")
    return assemble_records(numbered, sep).where(F.col("record") != "").select("file_name", "record_no", "record", "n_lines")


def load_repaired(spark, path: str, start_pattern: str = START_PREFIX) -> tuple[DataFrame, DataFrame]:
    """Raw CSV export files at ``path`` -> (typed title rows, malformed records).

    Reads the files as text (split across tasks), rebuilds broken records, drops each
    file's header record and parses the rest; records that are not well-formed come back
    separately for quarantine.  ``file_name`` is the path of a record's file.
    """
    records = records_of_files(spark, path, start_pattern)
    return parse_records(records), unparseable_records(records)
