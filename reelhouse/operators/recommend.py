"""Rule-based recommendations: one viewer, or a whole table of viewer profiles.

A viewer states an age, a type (``MOVIE``/``SHOW`` or any), whether titles should run
shorter or longer than the type's mean, and any number of genres, decades and
production countries.  A title qualifies when it passes every stated filter:

* its minimum age (from the certification) is at most the viewer's age
* its type contains the chosen type
* with a type chosen, ``minutes < m - 1`` (shorter) or ``minutes > m + 1`` (longer),
  ``m`` being the truncated mean runtime of all titles of that type
* its year falls in a chosen decade (``d`` to ``d + 9``)
* its country text contains any chosen country; its genre text any chosen genre

Qualifying titles are ranked by how many chosen genres they contain, then by score
(unless no genre is chosen and ranking by popularity is declined), then by id.

``recommend`` answers one viewer with literal predicates and a top-k, no joins.
``recommend_batch`` answers a table of profiles in one distributed job:

1. profiles with the same effective answers (ages that allow the same certifications,
   the same choice sets) share a signature and are answered once;
2. blocks of titles meet parts of the signatures as bitmaps (``matching``), so a popular
   choice never becomes a row per matching title, and each block returns at most ``k``
   titles per signature;
3. large catalogs are cut into slices in rank order, the first one small and each later one
   larger.  A signature meets slice after slice and leaves once ``k`` titles that contain all
   of its genres are found, since no later title can displace them;
4. answers are joined back to profile ids (AQE splits a signature shared by very many
   profiles).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.lists import contains_count
from reelhouse.functions.numbers import expand_decades
from reelhouse.functions.ratings import DEFAULT_MIN_AGE, DEFAULT_MIN_AGES
from reelhouse.operators.filters import (
    filter_age,
    filter_countries,
    filter_decades,
    filter_genres,
    filter_runtime,
    filter_type,
)
from reelhouse.operators.matching import FILTER_COLUMNS, count_titles, first_titles
from reelhouse.operators.ranking import top_k, top_k_per_group
from reelhouse.session import materialize


@dataclass(frozen=True)
class Preferences:
    """One viewer's answers.  Empty tuples and an empty type mean "no constraint"."""

    age: int = 18
    type: str = ""
    duration: str = "any"
    genres: tuple[str, ...] = field(default_factory=tuple)
    decades: tuple[int, ...] = field(default_factory=tuple)
    countries: tuple[str, ...] = field(default_factory=tuple)
    popular: bool = True
    span: int = 10


def ranking_order(by_score: bool | Column, genre_ranked: bool = True) -> list[Column]:
    order = []
    if genre_ranked:
        order.append(F.col("nb_genre").desc())
    if isinstance(by_score, bool):
        if by_score:
            order.append(F.col("score").desc_nulls_last())
    else:
        order.append(F.when(by_score, F.col("score")).desc_nulls_last())
    order.append(F.col("id").asc())
    return order


def candidates(catalog: DataFrame, prefs: Preferences) -> DataFrame:
    """Catalog rows (with features) passing every filter of one viewer."""
    df = filter_runtime(catalog, prefs.type, prefs.duration)
    df = filter_age(df, prefs.age)
    df = filter_type(df, prefs.type)
    df = filter_decades(df, prefs.decades, prefs.span)
    df = filter_countries(df, prefs.countries)
    df = filter_genres(df, prefs.genres)
    return df


def recommend(catalog: DataFrame, prefs: Preferences, k: int = 10) -> DataFrame:
    """Up to ``k`` titles for one viewer with ``rank``, ``nb_genre`` and ``imdb_score``."""
    df = candidates(catalog, prefs).withColumn("nb_genre", contains_count(F.col("genres"), list(prefs.genres)))
    if prefs.genres:
        order = ranking_order(True)
    elif prefs.popular:
        order = ranking_order(True, genre_ranked=False)
    else:
        order = [F.col("id").asc()]
    ranked = top_k(df, order, k)
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "id",
        "title",
        "description",
        "nb_genre",
        F.col("score").alias("imdb_score"),
    )


# ---------------------------------------------------------------------------
# Many profiles at once


def _clean_choices(arr: Column) -> Column:
    """Distinct non-NULL choices, sorted; NULL when there are none (no constraint)."""
    cleaned = F.array_sort(F.array_distinct(F.filter(arr, lambda x: x.isNotNull())))
    return F.when(F.size(cleaned) > 0, cleaned)


def _age_cap(age: Column, mapping: dict[str, int] | None = None, default: int = DEFAULT_MIN_AGE) -> Column:
    """The greatest minimum age a viewer of ``age`` may watch; -1 when none.

    Viewers whose ages give the same cap see the same titles, so they can share a
    signature.
    """
    levels = sorted(set((DEFAULT_MIN_AGES if mapping is None else mapping).values()) | {default}, reverse=True)
    expr = None
    for level in levels:
        expr = (F.when if expr is None else expr.when)(age >= F.lit(level), F.lit(level))
    return expr.otherwise(F.lit(-1))


def profile_signatures(profiles: DataFrame, span: int = 10) -> DataFrame:
    """One row per profile_id with its normalised preference signature ``sig``.

    Profiles with the same effective answers share a signature and are answered once.
    """
    one = profiles.dropDuplicates(["profile_id"])
    s_type = F.when(F.col("type") != "", F.col("type"))
    sig = F.struct(
        _age_cap(F.col("age")).alias("age"),
        s_type.alias("type"),
        F.when(s_type.isNotNull() & F.col("duration").isin("shorter", "longer"), F.col("duration")).alias("duration"),
        F.when(
            F.size(F.filter("decades", lambda d: d.isNotNull())) > 0, expand_decades(F.col("decades"), span)
        ).alias("years"),
        _clean_choices(F.col("countries")).alias("countries"),
        _clean_choices(F.col("genres")).alias("genres"),
        F.coalesce(F.col("popular"), F.lit(True)).alias("popular"),
    )
    return one.select("profile_id", sig.alias("sig"))


def _mean_minutes_by_type(totals: DataFrame, sigs: DataFrame) -> DataFrame:
    """Truncated mean runtime per chosen type (titles whose type contains it).

    ``totals`` has one row per type value, so the containment test runs over distinct type
    values only.
    """
    chosen = sigs.where(F.col("sig.duration").isNotNull()).select(F.col("sig.type").alias("choice")).distinct()
    return (
        chosen.join(totals, F.col("type").contains(F.col("choice")), "left")
        .groupBy("choice")
        .agg((F.sum("minutes") / F.sum("n")).cast("int").alias("m"))
    )


def _sig(name: str) -> Column:
    return F.col(f"sig.{name}")


# Titles in the first slice, and how many times as large the slices up to each later one are.
FIRST_SLICE = 250_000
SLICE_GROWTH = 8


@dataclass(frozen=True)
class TitleIndex:
    """The title side of the batch recommender, written once and reused.

    ``titles`` has the columns that filters and rankings read, and the slices ``score_slice``
    and ``id_slice`` of each title in the two ranking orders, from 0 to ``slices`` - 1.
    ``runtimes`` has the total ``minutes`` and the number ``n`` of titles with a runtime per
    type value.  A stream of profiles builds the index once and answers every micro-batch
    against it.
    """

    titles: DataFrame
    runtimes: DataFrame
    slices: int


def _in_one_slice(titles: DataFrame) -> DataFrame:
    return titles.select("*", F.lit(0).alias("score_slice"), F.lit(0).alias("id_slice"))


def _in_slices(titles: DataFrame, first_slice: int) -> tuple[DataFrame, int]:
    """Add each title's slice in the order by score and by id; also the number of slices.

    Range partitions follow the order, so slices are runs of partitions.  Their exact sizes
    do not matter.
    """
    partitions = math.ceil(titles.count() / first_slice)
    if partitions <= 1:
        return _in_one_slice(titles), 1
    starts = [1]
    while starts[-1] * SLICE_GROWTH < partitions:
        starts.append(starts[-1] * SLICE_GROWTH)
    for name, order in (("score_slice", [F.col("score").desc_nulls_last(), F.col("id")]), ("id_slice", [F.col("id")])):
        place = reduce(lambda n, start: n + F.when(F.spark_partition_id() >= start, 1).otherwise(0), starts, F.lit(0))
        titles = materialize(titles.repartitionByRange(partitions, *order).withColumn(name, place), "recommend-slices")
    return titles, len(starts) + 1


def index_titles(catalog: DataFrame, *, first_slice: int = FIRST_SLICE, ranked: bool = True) -> TitleIndex:
    """Write the title side of the batch recommender to the shared folder.

    Counting needs no order: with ``ranked`` false all titles stay in one slice, unsorted.
    """
    titles = materialize(catalog.select("id", "score", *FILTER_COLUMNS), "recommend-titles")
    timed = titles.where(F.col("minutes").isNotNull() & F.col("type").isNotNull())
    runtimes = timed.groupBy("type").agg(F.sum("minutes").alias("minutes"), F.count(F.lit(1)).alias("n"))
    sliced, slices = _in_slices(titles, first_slice) if ranked else (_in_one_slice(titles), 1)
    return TitleIndex(sliced, runtimes, slices)


def number_signatures(signed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``sigs``, the distinct signatures with a unique ``sig_id``, and ``signed`` with that id
    in place of its signature ``sig``.

    Both feed several joins, so they rest on tables in the shared folder, where the planner
    also sees their real (small) sizes.
    """
    signed = materialize(signed, "recommend-profiles")
    distinct_sigs = signed.select("sig").distinct()
    sigs = materialize(distinct_sigs.withColumn("sig_id", F.monotonically_increasing_id()), "recommend-signatures")
    # The one join on the full signature; everything after uses the compact id.
    return sigs, signed.join(sigs, "sig").drop("sig")


def with_mean_minutes(index: TitleIndex, sigs: DataFrame) -> DataFrame:
    """Add ``m``, the mean runtime of a signature's type in the indexed catalog."""
    means = _mean_minutes_by_type(index.runtimes, sigs)
    return sigs.join(means, _sig("type") == F.col("choice"), "left").drop("choice")


def prepare(index: TitleIndex, profiles: DataFrame, span: int = 10) -> tuple[DataFrame, DataFrame]:
    """The profile side: signatures with ``sig_id`` and ``m``, and each profile's ``sig_id``."""
    sigs, signed = number_signatures(profile_signatures(profiles, span))
    return materialize(with_mean_minutes(index, sigs), "recommend-signature-means"), signed


def recommend_batch(catalog: DataFrame, profiles: DataFrame, k: int = 10, span: int = 10) -> DataFrame:
    """Up to ``k`` titles per profile: ``profile_id, rank, id, nb_genre, imdb_score``."""
    return recommend_indexed(index_titles(catalog), profiles, k, span)


def recommend_indexed(index: TitleIndex, profiles: DataFrame, k: int = 10, span: int = 10) -> DataFrame:
    """``recommend_batch`` against an already written title index."""
    sigs, signed = prepare(index, profiles, span)
    ranked = ranked_titles(index, sigs, k)
    return signed.join(ranked, "sig_id").select("profile_id", "rank", "id", "nb_genre", "imdb_score")


def ranked_titles(index: TitleIndex, sigs: DataFrame, k: int = 10) -> DataFrame:
    """Up to ``k`` titles per signature: ``sig_id, rank, id, nb_genre, imdb_score``.

    ``sigs`` are searched slice by slice, and leave once no later title can enter their list.
    """
    waiting = sigs.withColumn("_by_score", _sig("genres").isNotNull() | _sig("popular"))
    found = None
    for place in range(index.slices):
        best = [
            first_titles(index.titles.where(F.col(column) == place), waiting.where(chosen), by_score, k).withColumn("_by_score", F.lit(by_score))
            for column, chosen, by_score in (("score_slice", F.col("_by_score"), True), ("id_slice", ~F.col("_by_score"), False))
        ]
        here = best[0].unionByName(best[1])
        if index.slices > 1:
            here = materialize(here, "recommend-found")
        found = here if found is None else found.unionByName(here)
        if place < index.slices - 1:
            full = found.groupBy("sig_id", "nb_genre").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= k)
            waiting = waiting.join(
                full.select(F.col("sig_id").alias("_full"), "nb_genre"),
                (F.col("sig_id") == F.col("_full")) & (F.col("nb_genre") == F.coalesce(F.array_size(_sig("genres")), F.lit(0))),
                "left_anti",
            )
            waiting = materialize(waiting, "recommend-waiting")
            if waiting.isEmpty():
                break
    return top_k_per_group(found, ["sig_id"], ranking_order(F.col("_by_score")), k).select(
        "sig_id", F.col("rank").cast("int").alias("rank"), "id", "nb_genre", F.col("score").alias("imdb_score")
    )


def candidate_counts(catalog: DataFrame, profiles: DataFrame, span: int = 10) -> DataFrame:
    """Per profile, how many titles pass all its filters (0 when none)."""
    index = index_titles(catalog, ranked=False)
    sigs, signed = prepare(index, profiles, span)
    return signed.join(count_matches(index, sigs), "sig_id").select("profile_id", F.col("n_titles").alias("n_candidates"))


def count_matches(index: TitleIndex, sigs: DataFrame) -> DataFrame:
    """``sig_id`` and ``n_titles``, the titles passing all filters of each signature (0 when none)."""
    found = count_titles(index.titles, sigs).groupBy("sig_id").agg(F.sum("n").alias("n_titles"))
    return sigs.select("sig_id").join(found, "sig_id", "left").fillna(0, ["n_titles"])


def preferences_frame(spark, prefs: Sequence[tuple[int, Preferences]]) -> DataFrame:
    """A profile table from (profile_id, Preferences) pairs, for tests and examples."""
    from reelhouse.sources.tables import VIEWER_PROFILES_SCHEMA

    rows = [
        (pid, None, p.age, p.type, p.duration, list(p.genres), list(p.decades), list(p.countries), p.popular)
        for pid, p in prefs
    ]
    return spark.createDataFrame(rows, VIEWER_PROFILES_SCHEMA)


__all__ = [
    "Preferences",
    "candidates",
    "recommend",
    "recommend_batch",
    "candidate_counts",
    "profile_signatures",
    "prepare",
    "index_titles",
    "number_signatures",
    "with_mean_minutes",
    "ranked_titles",
    "count_matches",
    "recommend_indexed",
    "TitleIndex",
]
