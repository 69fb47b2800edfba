"""Titles and sets of answers meeting as bitmaps, on made-up titles and viewers."""

from __future__ import annotations

from dataclasses import replace

import pyarrow as pa
import pytest

from reelhouse.operators import matching
from reelhouse.operators.advice import answers_to_relax
from reelhouse.operators.recommend import (
    Preferences,
    candidate_counts,
    candidates,
    index_titles,
    preferences_frame,
    prepare,
    recommend,
    recommend_batch,
)

TITLE = "id string, title string, description string, score double, type string, min_age int, year int, minutes int, production_countries string, genres string"
VIEWERS = [
    Preferences(age=30), Preferences(age=30, popular=False), Preferences(age=14, type="SHOW", duration="longer"),
    Preferences(age=30, type="MOVIE", duration="shorter", genres=("drama", "war", "")), Preferences(age=30, type="none", duration="longer"),
    Preferences(age=18, countries=("US", "FR"), decades=(1990, 2010)), Preferences(age=5), Preferences(age=40, genres=("é",), popular=False),
]


@pytest.fixture
def titles(spark):
    rows = [
        (
            f"t{i * 37 % 701:03}", "x", "x", None if i % 9 == 0 else i % 13 / 2, None if i % 50 == 0 else ("MOVIE", "SHOW")[i % 2], (7, 13, 18, 19)[i % 4],
            None if i % 11 == 0 else 1980 + i % 40, None if i % 7 == 0 else 60 + i % 61, ("['US']", "['FR', 'JP']", None)[i % 3],
            ("['drama', 'war']", "['drama']", None, "['café']", "[]")[i % 5],
        )
        for i in range(701)
    ]
    return spark.createDataFrame(rows, TITLE).cache()


def test_popular_answers_return_few_rows_and_equal_filtering(spark, titles, monkeypatch):
    monkeypatch.setattr(matching, "BLOCK_TITLES", 250)
    monkeypatch.setattr(matching, "PART_SIGNATURES", 3)
    profiles = preferences_frame(spark, list(enumerate(VIEWERS)))
    # Three blocks: three counts and at most 3 * k titles for each viewer, however many match.
    index = index_titles(titles)
    sigs = prepare(index, profiles)[0]
    assert matching.count_titles(index.titles, sigs).count() == 3 * len(VIEWERS)
    assert matching.first_titles(index.titles, sigs, True, 4).groupBy("sig_id").count().where("count > 12").count() == 0
    counts = {row["profile_id"]: row["n_candidates"] for row in candidate_counts(titles, profiles).collect()}
    assert counts == {n: candidates(titles, viewer).count() for n, viewer in enumerate(VIEWERS)}
    found = sorted(tuple(row) for row in recommend_batch(titles, profiles, k=4).collect())
    wanted = [(n, r["rank"], r["id"], r["nb_genre"], r["imdb_score"]) for n, viewer in enumerate(VIEWERS) for r in recommend(titles, viewer, 4).collect()]
    assert found == sorted(wanted)


@pytest.fixture
def no_ranking(monkeypatch):
    def ranked(*_):
        raise AssertionError("counting must not sort the catalog into slices")

    monkeypatch.setattr("reelhouse.operators.recommend._in_slices", ranked)


def test_advice_counts_an_unsorted_catalog(spark, titles, no_ranking):
    viewer = Preferences(age=30, type="MOVIE", genres=("war", "none"), countries=("GB",))
    found = {row["answer"]: (row["n_now"], row["n_without"]) for row in answers_to_relax(titles, preferences_frame(spark, [(1, viewer)])).collect()}
    wider = {"type": replace(viewer, type=""), "countries": replace(viewer, countries=()), "genres": replace(viewer, genres=())}
    assert found == {answer: (0, candidates(titles, without).count()) for answer, without in wider.items()}
    assert found["countries"][1] > 0


def test_candidates_are_counted_in_an_unsorted_catalog(spark, titles, no_ranking):
    counts = candidate_counts(titles, preferences_frame(spark, [(1, VIEWERS[3])])).collect()
    assert [row["n_candidates"] for row in counts] == [candidates(titles, VIEWERS[3]).count()]


def test_packed_titles_keep_their_order_and_matches(titles):
    block = titles.select("id", "score", *matching.FILTER_COLUMNS).toArrow().sort_by([("score", "descending"), ("id", "ascending")])
    packed = pa.ipc.open_stream(matching.pack_titles(block)).read_all()
    assert packed["id"].to_pylist() == block["id"].to_pylist()
    for test in [("genres", "contains", "war"), ("year", "in", (1990, 2001)), ("minutes", "shorter", 90), ("min_age", "up to", 13)]:
        assert (matching.title_bitmaps(packed)(*test) == matching.title_bitmaps(block)(*test)).all()


def test_copies_of_packed_titles_are_small(titles):
    block = titles.select("id", "score", *matching.FILTER_COLUMNS).toArrow()
    many = pa.concat_tables([block] * 20)
    assert len(matching.pack_titles(many)) < many.nbytes / 5


def test_empty_tables(spark, titles):
    profiles = preferences_frame(spark, list(enumerate(VIEWERS)))
    assert {row["n_candidates"] for row in candidate_counts(titles.limit(0), profiles).collect()} == {0}
    assert recommend_batch(titles.limit(0), profiles).count() == 0
    assert recommend_batch(titles, profiles.limit(0)).count() == 0
