"""From loaded exports to the current catalog.

``title_records`` holds every version of every title: one row per title per monthly
export, with repeated loads and late arrivals.  The *current catalog* keeps, per id,
the row of the newest export (greatest ``exported_at``, ties to the greatest
``source_file``).  It is one shuffle on ``id``: a window with ``row_number() == 1``,
which Spark turns into a partial per-partition top-1 before the exchange, so repeated
versions are thinned out map-side.

``with_features`` adds the typed columns most jobs need: ``score``, ``year``,
``minutes`` and ``min_age``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.numbers import to_decimal, to_double, to_int_truncated
from reelhouse.functions.ratings import min_age
from reelhouse.functions.text import trim_whitespace


def version_order() -> list[F.Column]:
    """Newest export first; on equal times the greatest source_file first."""
    return [F.col("exported_at").desc(), F.col("source_file").desc()]


def latest_versions(records: DataFrame, key: str = "id") -> DataFrame:
    """Per key, the row of the newest export (ties: greatest source_file)."""
    w = Window.partitionBy(key).orderBy(*version_order())
    return records.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def latest_with_version_count(records: DataFrame, key: str = "id") -> DataFrame:
    """The newest row per key plus ``n_versions``, the distinct source files it appears in.

    Versions are counted from two narrow columns, so the newest-row window still drops old
    versions, with their long descriptions, before the shuffle.
    """
    counts = records.groupBy(F.col(key).alias("_key")).agg(F.count_distinct("source_file").cast("int").alias("n_versions"))
    return latest_versions(records, key).join(counts, F.col(key).eqNullSafe(F.col("_key"))).drop("_key")


def with_features(catalog: DataFrame) -> DataFrame:
    """Add ``score`` (double), ``year`` and ``minutes`` (truncated ints) and ``min_age``.

    Any white space around a number is ignored.
    """
    return catalog.select(
        "*",
        to_double(trim_whitespace(F.col("imdb_score"))).alias("score"),
        to_int_truncated(trim_whitespace(F.col("release_year"))).alias("year"),
        to_int_truncated(trim_whitespace(F.col("runtime"))).alias("minutes"),
        min_age(F.col("age_certification")).alias("min_age"),
    )


def current_catalog(records: DataFrame) -> DataFrame:
    """The current catalog with its typed feature columns."""
    return with_features(latest_versions(records))


def versions(records: DataFrame) -> DataFrame:
    """One row per (id, source_file); repeated loads of an export are identical rows.

    The input is hash-partitioned on ``id`` once, which serves both this de-duplication
    and any later per-id window, so the pair costs one shuffle.
    """
    return records.repartition("id").dropDuplicates(["id", "source_file"])


def coerce_numeric(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Replace text columns by numbers: ``{"runtime": "int", "imdb_score": "double"}``.

    ``int`` truncates toward zero (``'90.5'`` -> 90), ``double`` reads the value as is,
    and ``decimal(p,s)`` rounds half up; text that is not a plain decimal becomes NULL.
    """
    def convert(name: str, target: str) -> F.Column:
        if target == "int":
            return to_int_truncated(F.col(name))
        if target == "double":
            return to_double(F.col(name))
        if target.startswith("decimal(") and target.endswith(")"):
            precision, scale = (int(x) for x in target[len("decimal(") : -1].split(","))
            return to_decimal(F.col(name), precision, scale)
        raise ValueError(f"unsupported numeric type {target!r} for column {name!r}")

    return df.select(*[convert(c, types[c]).alias(c) if c in types else F.col(c) for c in df.columns])
