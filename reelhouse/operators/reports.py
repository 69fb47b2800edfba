"""Catalog statistics: global figures, grouped reports and per-genre statistics.

Every report is one aggregate over the catalog (partial aggregation on each task, a
small shuffle of group keys).  Per-genre statistics come in three kinds, because the
catalog's list text is read three ways:

* by exact element of the lenient parse (``count_by_genre``, ``avg_score_by_genre``)
* by substring containment of a word token in the raw text
  (``count_by_genre_contains``, ``avg_score_by_genre_contains``)
* by the raw text itself (``avg_score_by_genre_combo``)

The containment reports never compare every title with every token: titles are first
reduced to their distinct genre texts, which the genre vocabulary bounds.  That small table
is written once; the tokens come from it, and only its texts are tested against them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions.lists import is_list_literal, parse_compact, parse_lenient, parse_words, token_set
from reelhouse.functions.numbers import decade_of, to_decimal, year_to_date
from reelhouse.operators.catalog import with_features
from reelhouse.session import materialize
from reelhouse.sources.csv_files import read_csv, write_csv


def count_rows(catalog: DataFrame) -> DataFrame:
    return catalog.agg(F.count(F.lit(1)).alias("n_titles"))


def avg_score(catalog: DataFrame) -> DataFrame:
    return catalog.agg(F.avg("score").alias("avg_imdb_score"))


def total_runtime(catalog: DataFrame) -> DataFrame:
    """Sum of the runtime of every title, films and shows alike."""
    return catalog.agg(F.sum("minutes").cast("bigint").alias("total_minutes"))


def catalog_summary(catalog: DataFrame) -> DataFrame:
    """Size, mean score and total runtime in one aggregate, so one scan."""
    return catalog.agg(
        F.count(F.lit(1)).alias("n_titles"),
        F.avg("score").alias("avg_imdb_score"),
        F.sum("minutes").cast("bigint").alias("total_minutes"),
    )


def count_by_type(catalog: DataFrame) -> DataFrame:
    return catalog.groupBy("type").agg(F.count(F.lit(1)).alias("n_titles"))


def avg_score_by_type(catalog: DataFrame) -> DataFrame:
    return catalog.groupBy("type").agg(F.avg("score").alias("avg_imdb_score"))


def avg_runtime_by_type_choice(catalog: DataFrame, choices: Sequence[str] = ("MOVIE", "SHOW")) -> DataFrame:
    """Truncated mean runtime of the rows whose type contains each choice.

    A row may contain several choices, so the choices are aggregated side by side in one
    pass and then unpivoted, instead of one scan per choice.
    """
    aggs = [
        F.avg(F.when(F.col("type").contains(c), F.col("minutes"))).cast("int").alias(f"c{i}")
        for i, c in enumerate(choices)
    ]
    wide = catalog.agg(*aggs)
    return wide.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("type_choice"), F.col(f"c{i}").alias("mean_minutes")) for i, c in enumerate(choices)])
        ).alias("r")
    ).select("r.*")


def avg_runtime_for_type(catalog: DataFrame, type_choice: str) -> DataFrame:
    """One row: the truncated mean runtime of the rows whose type contains the choice."""
    return catalog.where(F.col("type").contains(type_choice)).agg(F.avg("minutes").cast("int").alias("mean_minutes"))


def count_by_year(catalog: DataFrame) -> DataFrame:
    """Titles per release year, keyed by 1 January of the year (NULL year its own group)."""
    return catalog.groupBy(year_to_date(F.col("year")).alias("release_date")).agg(
        F.count(F.lit(1)).alias("n_titles")
    )


def avg_score_by_genre_combo(catalog: DataFrame) -> DataFrame:
    """Mean score per raw genre text, so element order and spelling matter."""
    return catalog.groupBy("genres").agg(F.avg("score").alias("avg_imdb_score"))


def genre_elements(catalog: DataFrame, *cols: str, distinct: bool = False) -> DataFrame:
    """One row per title and element of its lenient genre list (``genre`` column).

    With ``distinct`` a title contributes each element once.
    """
    elements = parse_lenient(F.col("genres"))
    if distinct:
        elements = F.array_distinct(elements)
    return catalog.select(*cols, F.explode(elements).alias("genre"))


def count_by_genre(catalog: DataFrame) -> DataFrame:
    """Occurrences of each exact element; repeats count each time, '[]' counts under ''."""
    return genre_elements(catalog).groupBy("genre").agg(F.count(F.lit(1)).alias("n_titles"))


def avg_score_by_genre(catalog: DataFrame) -> DataFrame:
    """Mean score over all occurrences of each exact element."""
    return genre_elements(catalog, "score").groupBy("genre").agg(F.avg("score").alias("avg_imdb_score"))


def decimal_avg_score_for_genre(catalog: DataFrame, genre: str = "action", match: str = "element") -> DataFrame:
    """Exact decimal mean of scores read as ``decimal(10,2)`` for one genre.

    ``match="element"`` tests the elements of the lenient parse; ``match="whole"``
    compares the whole raw text, which no list literal can equal.
    """
    if match == "whole":
        cond = F.col("genres") == F.lit(genre)
    else:
        cond = F.array_contains(parse_lenient(F.col("genres")), genre)
    return catalog.where(cond).agg(
        F.avg(to_decimal(F.col("imdb_score"), 10, 2)).cast("decimal(14,6)").alias("avg_score")
    )


def word_tokens(catalog: DataFrame) -> DataFrame:
    """Distinct word tokens of the well-formed genre lists, '' excluded (``token``)."""
    return (
        catalog.where(is_list_literal(F.col("genres")))
        .select(F.explode(parse_words(F.col("genres"))).alias("token"))
        .where(F.col("token") != "")
        .distinct()
    )


def _text_totals(catalog: DataFrame, *keys: str) -> DataFrame:
    """Per genre text (and ``keys``): titles, score sum and count, and minutes, as a written table."""
    totals = catalog.groupBy("genres", *keys).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("score").alias("_score_sum"),
        F.count("score").alias("_score_n"),
        F.sum("minutes").alias("_minutes"),
    )
    return materialize(totals, "genre-texts")


def _token_text_matches(totals: DataFrame) -> DataFrame:
    """(token, genre text) pairs where the text contains the token, from the totals per text.

    Both sides are bounded by the genre vocabulary, not by the number of titles.
    """
    return word_tokens(totals).join(totals, F.col("genres").contains(F.col("token")))


def _count_by_token(totals: DataFrame) -> DataFrame:
    return _token_text_matches(totals).groupBy(F.col("token").alias("genre")).agg(
        F.sum("_rows").cast("bigint").alias("n_titles")
    )


def count_by_genre_contains(catalog: DataFrame) -> DataFrame:
    """Per word token, the titles whose raw genre text contains it (once per title)."""
    return _count_by_token(_text_totals(catalog))


def avg_score_by_genre_contains(catalog: DataFrame) -> DataFrame:
    """Per word token, the mean score of the titles whose raw genre text contains it."""
    return _token_text_matches(_text_totals(catalog)).groupBy(F.col("token").alias("genre")).agg(
        (F.sum("_score_sum") / F.sum("_score_n")).alias("avg_imdb_score")
    )


def union_genre_scores(catalog: DataFrame, genres: Sequence[str]) -> DataFrame:
    """One mean-score row per listed genre, NULL when nothing matches.

    All genres are averaged side by side in a single pass, then unpivoted.
    """
    wide = catalog.agg(
        *[F.avg(F.when(F.col("genres").contains(g), F.col("score"))).alias(f"g{i}") for i, g in enumerate(genres)]
    )
    return wide.select(
        F.explode(
            F.array(*[F.struct(F.lit(g).alias("genre"), F.col(f"g{i}").alias("avg_imdb_score")) for i, g in enumerate(genres)])
        ).alias("r")
    ).select("r.*")


def explode_genres(catalog: DataFrame) -> DataFrame:
    """One row per title and list element, with its 0-based position."""
    return catalog.select("id", F.posexplode(parse_lenient(F.col("genres"))).alias("pos", "genre")).select(
        "id", F.col("pos").cast("int").alias("pos"), "genre"
    )


def genre_pair_counts(catalog: DataFrame) -> DataFrame:
    """Titles per unordered pair of different genres they carry together.

    Pairs are formed inside each title's own (short) genre set, never across titles.
    """
    s = F.array_sort(token_set(parse_lenient(F.col("genres"))))
    pairs = F.flatten(
        F.transform(
            s,
            lambda x, i: F.transform(
                F.slice(s, i + 2, F.greatest(F.size(s), F.lit(1))),
                lambda y: F.struct(x.alias("genre_a"), y.alias("genre_b")),
            ),
        )
    )
    return (
        catalog.select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.genre_a").alias("genre_a"), F.col("p.genre_b").alias("genre_b"))
        .agg(F.count(F.lit(1)).alias("n_titles"))
    )


def genre_year_counts(catalog: DataFrame) -> DataFrame:
    return (
        genre_elements(catalog, "year", distinct=True)
        .groupBy("genre", "year")
        .agg(F.count(F.lit(1)).alias("n_titles"))
    )


def genre_type_scores(catalog: DataFrame) -> DataFrame:
    return (
        genre_elements(catalog, "type", "score", distinct=True)
        .groupBy("genre", "type")
        .agg(F.count(F.lit(1)).alias("n_titles"), F.avg("score").alias("avg_imdb_score"))
    )


def country_tokens_of(text: F.Column) -> F.Column:
    """Distinct compact country tokens of a well-formed list, '' excluded."""
    return token_set(parse_compact(text))


def country_genre_counts(catalog: DataFrame) -> DataFrame:
    """Titles per (country token, exact genre element) pair they carry."""
    return (
        catalog.select(
            F.explode(country_tokens_of(F.col("production_countries"))).alias("country"),
            F.array_distinct(parse_lenient(F.col("genres"))).alias("_genres"),
        )
        .select("country", F.explode("_genres").alias("genre"))
        .groupBy("country", "genre")
        .agg(F.count(F.lit(1)).alias("n_titles"))
    )


def decade_type_counts(catalog: DataFrame) -> DataFrame:
    return catalog.groupBy(decade_of(F.col("year")).alias("decade"), "type").agg(
        F.count(F.lit(1)).alias("n_titles"), F.avg("minutes").alias("avg_minutes")
    )


def catalog_exploration(catalog: DataFrame) -> DataFrame:
    """The exploration figures as (metric, key, value) rows.

    The catalog is reduced once to totals per genre text and type.  Size, mean score, total
    runtime, titles per type and titles containing each token all come from these totals.
    """
    totals = _text_totals(catalog, "type")
    scalars = totals.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("double").alias("row_count"),
        (F.sum("_score_sum") / F.sum("_score_n")).alias("avg_score"),
        F.sum("_minutes").cast("double").alias("total_runtime"),
    ).select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.lit(None).cast("string").alias("key"), F.col(m).alias("value"))
                    for m in ("row_count", "avg_score", "total_runtime")
                ]
            )
        ).alias("r")
    ).select("r.*")
    by_type = totals.groupBy(F.col("type").alias("key")).agg(F.sum("_rows").cast("double").alias("value")).select(
        F.lit("titles_by_type").alias("metric"), "key", "value"
    )
    contains = _count_by_token(totals).select(
        F.lit("genre_contains").alias("metric"), F.col("genre").alias("key"), F.col("n_titles").cast("double").alias("value")
    )
    return scalars.unionByName(by_type).unionByName(contains)


# The three exported reports and the schema of each CSV dataset.
REPORT_SCHEMAS = {
    "titles_per_year": T.StructType(
        [T.StructField("release_year", T.DateType()), T.StructField("n_titles", T.LongType())]
    ),
    "avg_score_by_type": T.StructType(
        [T.StructField("type", T.StringType()), T.StructField("avg_imdb_score", T.DoubleType())]
    ),
    "genre_counts": T.StructType(
        [T.StructField("genre", T.StringType()), T.StructField("n_titles", T.LongType())]
    ),
}


def catalog_reports(catalog: DataFrame) -> dict[str, DataFrame]:
    """Titles per year (sorted by year), mean score per type, and genre counts."""
    per_year = count_by_year(catalog).select(F.col("release_date").alias("release_year"), "n_titles")
    return {
        "titles_per_year": per_year.orderBy(F.col("release_year").asc_nulls_first()),
        "avg_score_by_type": avg_score_by_type(catalog),
        "genre_counts": count_by_genre(catalog),
    }


def export_reports(catalog: DataFrame, out_dir: str) -> dict[str, str]:
    """Write each report as its own CSV dataset with a header; returns the paths.

    The columns they need are written once and feed all reports; each write replaces
    earlier output of the same report only.
    """
    catalog = materialize(catalog.select("year", "type", "score", "genres"), "catalog-reports")
    paths = {}
    for name, df in catalog_reports(catalog).items():
        paths[name] = f"{out_dir.rstrip('/')}/{name}"
        write_csv(df, paths[name])
    return paths


def export_reports_per_file(records: DataFrame, out_dir: str) -> DataFrame:
    """The three reports for the titles of every export file, written and read back.

    Returns ``source_file, exported_at, report, group_key, value``.  A file's repeated rows of
    one id count once, and titles of other exports play no part.  Each report becomes a CSV
    dataset with a header under ``out_dir``, replacing its earlier output.
    """
    titles = with_features(records.dropDuplicates(["id", "source_file"]))
    titles = materialize(titles.select("source_file", "exported_at", "year", "type", "score", "genres"), "export-reports")
    times = titles.groupBy("source_file").agg(F.max("exported_at").alias("exported_at"))
    count = F.count(F.lit(1)).cast("double")
    reports = {
        "titles_per_year": (titles.withColumn("key", F.date_format(year_to_date(F.col("year")), "yyyy-MM-dd")), count),
        "avg_score_by_type": (titles.withColumn("key", F.col("type")), F.avg("score")),
        "genre_counts": (titles.withColumn("key", F.explode(parse_lenient(F.col("genres")))), count),
    }
    parts = []
    for name, (rows, value) in reports.items():
        report = rows.groupBy("source_file", F.col("key").alias("group_key")).agg(value.alias("value"))
        report = report.join(times, "source_file").select("source_file", "exported_at", "group_key", "value")
        path = f"{out_dir.rstrip('/')}/{name}"
        write_csv(report, path)
        written = read_csv(records.sparkSession, path, schema=report.schema)
        parts.append(written.select("source_file", "exported_at", F.lit(name).alias("report"), "group_key", "value"))
    return reduce(DataFrame.unionByName, parts)


def read_reports(spark, paths: dict[str, str]) -> DataFrame:
    """The written reports as (report, group_key, value) rows, read back with schemas."""
    parts = []
    for name, path in paths.items():
        schema = REPORT_SCHEMAS[name]
        df = read_csv(spark, path, schema=schema)
        key, value = schema.fieldNames()
        key_col = F.date_format(key, "yyyy-MM-dd") if name == "titles_per_year" else F.col(key)
        parts.append(df.select(F.lit(name).alias("report"), key_col.alias("group_key"), F.col(value).cast("double").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def score_histogram_by_type(catalog: DataFrame, width: float = 0.5) -> DataFrame:
    """Titles per score bucket of ``width`` points and type; unknown scores excluded.

    ``bucket`` is the bucket's lower edge, ``floor(score / width) * width``.
    """
    bucket = F.floor(F.col("score") / F.lit(width)) * F.lit(width)
    return (
        catalog.where(F.col("score").isNotNull())
        .groupBy("type", bucket.cast("double").alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n_titles"))
    )


def genre_score_by_decade(catalog: DataFrame) -> DataFrame:
    """Titles and mean score per exact genre element and release decade (known years)."""
    return (
        genre_elements(catalog.where(F.col("year").isNotNull()), "year", "score", distinct=True)
        .groupBy("genre", decade_of(F.col("year")).alias("decade"))
        .agg(F.count(F.lit(1)).alias("n_titles"), F.avg("score").alias("avg_imdb_score"))
    )
