"""Advice to viewers and checks of their profiles, on made-up titles and answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reelhouse.operators import advice, profile_checks
from reelhouse.operators.catalog import current_catalog
from reelhouse.operators.recommend import Preferences, candidates, preferences_frame
from reelhouse.plans import recommendations
from reelhouse.sources.tables import TITLE_RECORDS_SCHEMA, VIEWER_PROFILES_SCHEMA, read_title_records


def title(name, month=1, kind="MOVIE", year="1995", rating="R", minutes="90", genres="['drama']", countries="['US']", score="5.0", text=None):
    when = dt.datetime(2024, month, 1)
    return (name, text or name.upper(), kind, None, year, rating, minutes, genres, countries, None, score, 1.0, 1.0, 1.0, f"titles_{month}.csv", when)


def changes(spark, rows, profiles, k=2):
    found = advice.recommendation_changes(spark.createDataFrame(rows, TITLE_RECORDS_SCHEMA), profiles, k)
    return sorted((tuple(row) for row in found.collect()), key=repr)


def test_changes_name_new_moved_and_displaced_titles(spark):
    viewers = preferences_frame(spark, [(1, Preferences(age=30)), (2, Preferences(age=30, genres=("horror",)))])
    old = [title("tm1", score="8.0"), title("tm2", score="7.0"), title("tm3", score="6.0")]
    # With one export time there was no list before.
    assert changes(spark, old, viewers) == [(1, "tm1", "TM1", None, 1), (1, "tm2", "TM2", None, 2)]
    # tm3 rises to the top, tm1 moves down, tm2 is displaced; its newest title text is shown.
    new = [title("tm3", 2, score="9.0"), title("tm2", 2, score="7.5", text="Renamed")]
    wanted = [(1, "tm1", "TM1", 1, 2), (1, "tm2", "Renamed", 2, None), (1, "tm3", "TM3", None, 1)]
    assert changes(spark, old + new + new, viewers.unionByName(viewers)) == wanted
    # Equal lists give no rows.
    assert changes(spark, old + [title("tm4", 2, score="1.0")], viewers) == []


def test_relaxed_answers_equal_filtering_for_each_viewer(spark, sf0001):
    catalog = current_catalog(read_title_records(spark, sf0001)).cache()
    viewers = [
        Preferences(age=18, type="SHOW", duration="longer", genres=("horror",), decades=(1990,), countries=("FR", "JP")),
        Preferences(age=14, type="MOVIE", duration="shorter", countries=("IN",)),
        Preferences(age=30, genres=("war",), decades=(1970, 1980)),
        Preferences(age=40),
        Preferences(age=6, type="MOVIE"),
    ]
    found = advice.answers_to_relax(catalog, preferences_frame(spark, list(enumerate(viewers)))).collect()
    wanted = []
    for n, viewer in enumerate(viewers):
        now = candidates(catalog, viewer).count()
        for answer, open_value in (("type", ""), ("duration", "any"), ("genres", ()), ("decades", ()), ("countries", ())):
            if now < 10 and getattr(viewer, answer) != open_value:
                wider = Preferences(**{**vars(viewer), answer: open_value})
                wanted.append((n, answer, now, candidates(catalog, wider).count()))
    assert len(wanted) > 5
    assert sorted(tuple(row) for row in found) == sorted(wanted)
    catalog.unpersist()


def test_every_rule_of_the_questionnaire_refuses(spark):
    catalog = current_catalog(spark.createDataFrame([title("tm1", genres="['film noir']", countries="['US', 'filmnoir']", year="\t1995 ")], TITLE_RECORDS_SCHEMA))
    profile = lambda n, age=20, kind="MOVIE", duration="any", genres=(), decades=(), countries=(): (n, None, age, kind, duration, genres, decades, countries, True)
    rows = [
        profile(1, 7, "SHOW", "longer", ["filmnoir"], [1990], ["US"]),
        profile(2, None, None, None, None, None, None),
        profile(3, 6, "movie", "", ["film noir", "film noir"], [1995, None], ["filmnoir", "us", None]),
        profile(4, 8, "", "shorter"),
        profile(5, 8, None, "longer"),
    ]
    found = profile_checks.refused_answers(catalog, spark.createDataFrame(rows, VIEWER_PROFILES_SCHEMA)).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(
        [
            (2, "age", None), (3, "age", "6"), (3, "type", "movie"), (3, "duration", ""), (3, "genres", "film noir"),
            (3, "decades", "1995"), (3, "decades", None), (3, "countries", "filmnoir"), (3, "countries", "us"),
            (3, "countries", None), (4, "duration", "shorter"), (5, "duration", "longer"),
        ],
        key=repr,
    )


def test_profiles_are_split_into_accepted_and_quarantined(spark, sf0001):
    refused = recommendations.check_viewer_profiles(spark, sf0001)
    run = refused.inputFiles()[0].rsplit("/refused/", 1)[0]
    accepted, quarantined = (spark.read.parquet(f"{run}/{name}") for name in ("accepted", "quarantine"))
    ids = lambda df: {row[0] for row in df.select("profile_id").collect()}
    everyone = spark.read.parquet(f"{sf0001}/viewer_profiles.parquet")
    assert ids(quarantined) == ids(refused) and ids(accepted) == ids(everyone) - ids(refused)
    assert accepted.groupBy("profile_id").count().where(F.col("count") > 1).count() == 0
