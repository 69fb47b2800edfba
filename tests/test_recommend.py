"""Recommendation: the batch recommender agrees with the one-viewer recommender."""

from __future__ import annotations

import dataclasses

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelhouse.operators.recommend import (
    Preferences,
    candidates,
    index_titles,
    preferences_frame,
    recommend,
    recommend_batch,
    recommend_indexed,
)
from reelhouse.plans.common import load_catalog

# Made-up viewers covering every ranking branch, both durations, a viewer too young
# for any title and a country no title has.
PROFILES = [
    (1, Preferences(age=18, type="MOVIE", genres=("action", "drama"), decades=(1990, 2000), countries=("US", "FR"))),
    (2, Preferences(age=30)),
    (3, Preferences(age=30, popular=False)),
    (4, Preferences(age=13, type="SHOW", duration="shorter")),
    (5, Preferences(age=19, type="MOVIE", duration="longer", genres=("music",), popular=False)),
    (6, Preferences(age=6)),
    (7, Preferences(age=30, countries=("ZZ",))),
    (8, Preferences(age=16, genres=("comedy",), countries=("US",))),
    (9, Preferences(age=40, countries=("FR", "JP"), popular=False)),
    (10, Preferences(age=25, decades=(1980,), genres=("film noir", "crime"))),
]


@pytest.fixture(scope="module")
def catalog(spark, sf001):
    return load_catalog(spark, sf001).cache()


def test_batch_equals_single_viewer(spark, catalog):
    batch = recommend_batch(catalog, preferences_frame(spark, PROFILES))
    got = {}
    for r in batch.collect():
        got.setdefault(r["profile_id"], []).append((r["rank"], r["id"], r["nb_genre"], r["imdb_score"]))
    for pid, prefs in PROFILES:
        want = [(r["rank"], r["id"], r["nb_genre"], r["imdb_score"]) for r in recommend(catalog, prefs).collect()]
        assert sorted(got.get(pid, [])) == sorted(want), pid


def test_too_young_and_unknown_country_get_nothing(spark, catalog):
    assert recommend(catalog, Preferences(age=6)).count() == 0
    assert recommend(catalog, Preferences(age=30, countries=("ZZ",))).count() == 0


def test_adding_a_filter_never_adds_a_candidate(spark, catalog):
    loose = candidates(catalog, Preferences(age=30, type="MOVIE")).select("id")
    tight = candidates(catalog, Preferences(age=30, type="MOVIE", genres=("drama",))).select("id")
    assert tight.subtract(loose).count() == 0
    assert tight.count() <= loose.count()


def test_duration_margins_are_strict(spark):
    # Made-up movies with runtimes 98..104 (mean 100, truncated).
    rows = [(f"tm{i}", "MOVIE", m, 19, float(i), "x", "['drama']", "['US']", 2000) for i, m in enumerate([98, 99, 100, 101, 102, 104])]
    df = spark.createDataFrame(
        rows, "id string, type string, minutes int, min_age int, score double, title string, genres string, production_countries string, year int"
    ).withColumn("description", F.lit(""))
    shorter = [r["id"] for r in recommend(df, Preferences(age=30, type="MOVIE", duration="shorter")).collect()]
    longer = sorted(r["id"] for r in recommend(df, Preferences(age=30, type="MOVIE", duration="longer")).collect())
    assert shorter == ["tm0"]
    assert longer == ["tm4", "tm5"]


def test_slices_change_no_list_and_stop_early(spark, catalog):
    wishes = [
        Preferences(age=30), Preferences(age=30, popular=False), Preferences(age=13, popular=False, type="SHOW"),
        Preferences(age=30, genres=("drama", "comedy", "crime")), Preferences(age=30, countries=("US",)),
        Preferences(age=30, decades=(1990, 2010)), Preferences(age=19, genres=("music", "war"), countries=("JP",)),
        Preferences(age=30, genres=("zz",)), Preferences(age=18, type="MOVIE", duration="longer", genres=("drama",)),
    ]
    profiles = preferences_frame(spark, list(enumerate(wishes)))
    whole, sliced = index_titles(catalog), index_titles(catalog, first_slice=60)
    assert whole.slices == 1 and sliced.slices > 2
    lists = [sorted(map(tuple, recommend_indexed(index, profiles).collect())) for index in (whole, sliced)]
    assert lists[0] == lists[1] and {row[0] for row in lists[0]} == {0, 1, 2, 3, 4, 5, 6, 8}
    # Viewers who are easy to please need none of the later slices.
    first = dataclasses.replace(sliced, titles=sliced.titles.where("score_slice < 2 OR id_slice < 2"))
    easy = profiles.where("profile_id < 2")
    assert first.titles.count() < sliced.titles.count()
    assert sorted(map(tuple, recommend_indexed(first, easy).collect())) == [row for row in lists[0] if row[0] < 2]


# Made-up viewer answers drawn at random.
RANDOM_PREFS = st.builds(
    Preferences,
    age=st.sampled_from([5, 7, 12, 13, 16, 18, 30]),
    type=st.sampled_from(["", "MOVIE", "SHOW"]),
    duration=st.sampled_from(["any", "shorter", "longer"]),
    genres=st.lists(st.sampled_from(["drama", "comedy", "music", "film noir", "crime", "zz"]), max_size=3).map(tuple),
    decades=st.lists(st.sampled_from([1980, 1990, 2000, 2010, 2020]), max_size=2).map(tuple),
    countries=st.lists(st.sampled_from(["US", "FR", "GB", "JP", "ZZ"]), max_size=2).map(tuple),
    popular=st.booleans(),
)


@settings(max_examples=3, deadline=None)
@given(st.lists(RANDOM_PREFS, min_size=1, max_size=4))
def test_random_profiles_batch_equals_single(spark, catalog, prefs):
    profiles = list(enumerate(prefs, start=1))
    batch = recommend_batch(catalog, preferences_frame(spark, profiles))
    got = {}
    for r in batch.collect():
        got.setdefault(r["profile_id"], []).append((r["rank"], r["id"], r["nb_genre"]))
    for pid, p in profiles:
        want = [(r["rank"], r["id"], r["nb_genre"]) for r in recommend(catalog, p).collect()]
        assert sorted(got.get(pid, [])) == sorted(want), (pid, p)
