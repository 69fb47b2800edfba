"""How titles change across monthly exports.

A *version* is one (id, source_file): a title as one export carried it.  Repeated loads
of an export produce identical rows, so repeats never change a result here.  Every job is
one shuffle on ``id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.numbers import to_double, to_int_truncated
from reelhouse.operators.catalog import latest_with_version_count, versions


def coerce_numbers(records: DataFrame) -> DataFrame:
    """Year, runtime and score of every version read as numbers (bad text -> NULL)."""
    return records.dropDuplicates(["id", "source_file"]).select(
        "id",
        "source_file",
        to_int_truncated(F.col("release_year")).alias("release_year"),
        to_int_truncated(F.col("runtime")).alias("runtime"),
        to_double(F.col("imdb_score")).alias("imdb_score"),
    )


def version_history(records: DataFrame) -> DataFrame:
    """Per id: versions, first and last export, score then and now, repeated rows.

    A single aggregate per id with partial aggregation on every task.  ``max_by`` picks
    the newest version's score; the oldest uses the same with the time negated, so that
    on equal times the greatest source_file still wins.  Repeats are identical rows and
    cannot change a min, max or max_by.
    """
    score = to_double(F.col("imdb_score"))
    newest = F.struct(F.col("exported_at"), F.col("source_file"))
    oldest = F.struct(-F.unix_micros(F.col("exported_at")), F.col("source_file"))
    return (
        records.groupBy("id")
        .agg(
            F.size(F.collect_set("source_file")).cast("int").alias("n_versions"),
            F.count(F.lit(1)).alias("_rows"),
            F.min("exported_at").alias("first_exported_at"),
            F.max("exported_at").alias("last_exported_at"),
            F.max_by(score, oldest).alias("first_score"),
            F.max_by(score, newest).alias("last_score"),
        )
        .select(
            "id",
            "n_versions",
            "first_exported_at",
            "last_exported_at",
            "first_score",
            "last_score",
            (F.col("last_score") - F.col("first_score")).alias("score_change"),
            (F.col("_rows") - F.col("n_versions")).cast("bigint").alias("n_repeats"),
        )
    )


def score_drift(records: DataFrame) -> DataFrame:
    """Per version with an earlier one: score and vote change since the previous export."""
    v = versions(records).select(
        "id", "source_file", "exported_at", to_double(F.col("imdb_score")).alias("score"), "imdb_votes"
    )
    w = Window.partitionBy("id").orderBy("exported_at", "source_file")
    return v.select(
        "id",
        "source_file",
        F.lag("source_file").over(w).alias("prev_source_file"),
        (F.col("score") - F.lag("score").over(w)).alias("score_change"),
        (F.col("imdb_votes") - F.lag("imdb_votes").over(w)).alias("votes_change"),
    ).where(F.col("prev_source_file").isNotNull())


def latest_snapshot(records: DataFrame) -> DataFrame:
    """All columns of each id's newest row, plus ``n_versions``."""
    return latest_with_version_count(records)
