"""Column profiling of the loaded exports: NULLs, blanks and unreadable values.

All fourteen catalog columns are measured in one aggregate (one scan, partial
aggregation on every task); the single wide row is then unpivoted into one row per
column.  No input row is dropped or altered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.lists import is_list_literal
from reelhouse.functions.numbers import is_decimal_text
from reelhouse.functions.text import trim_spaces
from reelhouse.sources.tables import CATALOG_COLUMNS, CATALOG_DOUBLE_COLUMNS

NUMERIC_TEXT_COLUMNS = ("release_year", "runtime", "imdb_score")
LIST_COLUMNS = ("genres", "production_countries")


def _is_blank(c: Column, name: str) -> Column:
    if name in CATALOG_DOUBLE_COLUMNS:
        return F.lit(False)
    return trim_spaces(c) == ""


def _is_unreadable(c: Column, name: str) -> Column:
    present = c.isNotNull()
    if name in CATALOG_DOUBLE_COLUMNS:
        return present & F.isnan(c)
    not_blank = present & (trim_spaces(c) != "")
    if name in NUMERIC_TEXT_COLUMNS:
        return not_blank & ~is_decimal_text(c)
    if name in LIST_COLUMNS:
        return not_blank & ~is_list_literal(c)
    return F.lit(False)


def column_quality(records: DataFrame) -> DataFrame:
    """``column_name, n_rows, n_null, n_blank, n_unreadable`` per catalog column."""

    def count_if(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for name in CATALOG_COLUMNS:
        c = F.col(name)
        aggs += [
            count_if(c.isNull()).alias(f"{name}__null"),
            count_if(_is_blank(c, name)).alias(f"{name}__blank"),
            count_if(_is_unreadable(c, name)).alias(f"{name}__unreadable"),
        ]
    wide = records.agg(*aggs)
    per_column = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col("n_rows").alias("n_rows"),
                F.col(f"{name}__null").alias("n_null"),
                F.col(f"{name}__blank").alias("n_blank"),
                F.col(f"{name}__unreadable").alias("n_unreadable"),
            )
            for name in CATALOG_COLUMNS
        ]
    )
    return wide.select(F.explode(per_column).alias("r")).select("r.*")
