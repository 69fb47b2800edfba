"""Catalog jobs on a few made-up titles, with results worked out by hand.

After newest-export-wins the catalog is:

    id  type   year  minutes  genres          countries  score
    t1  MOVIE  1999  90       drama, music    US         8
    t2  SHOW   1999  45       musical         US, GB     4
    t3  MOVIE  2001  100      drama, drama    us, drama  -
    t4  -      -     -        []              []         -
    t5  SHOW   -     30       film noir, bare -          9
    t6  MOVIE  2005  -        -               GB         -
    t7  MOVIE  1990  80       film noir       FR         8
"""

from __future__ import annotations

import datetime as dt

import pytest

from reelhouse.operators.recommend import Preferences, preferences_frame
from reelhouse.plans import catalog_history, catalog_lists, catalog_reports, recommendations
from reelhouse.sources.tables import TITLE_RECORDS_SCHEMA

JAN, FEB = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
FIELDS = "id type release_year age_certification runtime genres production_countries imdb_score imdb_votes source_file exported_at".split()
ROWS = [
    ("t1", "MOVIE", "1999", "R", "90", "['drama', 'music']", "['US']", "8.0", 15.0, "feb", FEB),
    ("t1", "MOVIE", "1999", "R", "90", "['drama', 'music']", "['US']", "7.0", 10.0, "jan", JAN),
    ("t1", "MOVIE", "1999", "R", "90", "['drama', 'music']", "['US']", "7.0", 10.0, "jan", JAN),
    ("t2", "SHOW", "1999.0", "PG-13", "45.9", "['musical']", "['US', 'GB']", "4.0", None, "feb2", FEB),
    ("t2", "SHOW", "1999.0", "PG-13", "45.9", "['musical']", "['US', 'GB']", " 6.0 ", 3.0, "feb", FEB),
    ("t3", "MOVIE", "2001", None, "100", "['drama', 'drama']", "['us', 'drama']", "NaN", None, "jan", JAN),
    ("t4", None, None, None, None, "[]", "[]", "5,5", None, "jan", JAN),
    ("t5", "SHOW", "soon", None, "30", "film noir", None, "9.0", None, "jan", JAN),
    ("t6", "MOVIE", "2005", None, "", None, "['GB']", "", None, "jan", JAN),
    ("t7", "MOVIE", "1990", None, "80", "['film noir']", "['FR']", "8.0", None, "jan", JAN),
]
PROFILES = [
    (1, Preferences(age=13)),
    (2, Preferences(age=30, type="MOVIE", duration="shorter")),  # mean 90, so under 89 minutes
    (3, Preferences(age=30, genres=["music"])),
    (4, Preferences(age=7)),
    (5, Preferences(age=30, decades=[2000], countries=["GB"])),
]
CONTAINS = {"drama": (2, 8.0), "music": (2, 6.0), "musical": (1, 4.0), "film": (2, 8.5), "noir": (2, 8.5)}

EXPECTED = {
    catalog_reports.count_by_genre: [("drama", 3), ("music", 1), ("musical", 1), ("", 1), ("film noir", 2)],
    catalog_reports.avg_score_by_genre: [("drama", 8.0), ("music", 8.0), ("musical", 4.0), ("", None), ("film noir", 8.5)],
    catalog_reports.count_by_year: [
        (dt.date(1990, 1, 1), 1), (dt.date(1999, 1, 1), 2), (dt.date(2001, 1, 1), 1), (dt.date(2005, 1, 1), 1), (None, 2),
    ],
    catalog_reports.genre_pair_counts: [("drama", "music", 1)],
    catalog_reports.genre_year_counts: [
        ("drama", 1999, 1), ("music", 1999, 1), ("musical", 1999, 1), ("drama", 2001, 1),
        ("", None, 1), ("film noir", None, 1), ("film noir", 1990, 1),
    ],
    catalog_reports.genre_type_scores: [
        ("drama", "MOVIE", 2, 8.0), ("music", "MOVIE", 1, 8.0), ("musical", "SHOW", 1, 4.0),
        ("", None, 1, None), ("film noir", "SHOW", 1, 9.0), ("film noir", "MOVIE", 1, 8.0),
    ],
    catalog_reports.country_genre_counts: [
        ("US", "drama", 1), ("US", "music", 1), ("US", "musical", 1), ("GB", "musical", 1),
        ("us", "drama", 1), ("drama", "drama", 1), ("FR", "film noir", 1),
    ],
    catalog_reports.decade_type_counts: [
        (1990, "MOVIE", 2, 85.0), (1990, "SHOW", 1, 45.0), (2000, "MOVIE", 2, 100.0), (None, None, 1, None), (None, "SHOW", 1, 30.0),
    ],
    catalog_reports.count_by_genre_contains: [(token, n) for token, (n, _) in CONTAINS.items()],
    catalog_reports.avg_score_by_genre_contains: [(token, score) for token, (_, score) in CONTAINS.items()],
    catalog_reports.catalog_exploration: [
        ("row_count", None, 7.0), ("avg_score", None, 7.25), ("total_runtime", None, 345.0),
        ("titles_by_type", "MOVIE", 4.0), ("titles_by_type", "SHOW", 2.0), ("titles_by_type", None, 1.0),
        *[("genre_contains", token, float(n)) for token, (n, _) in CONTAINS.items()],
    ],
    catalog_lists.country_vocabulary: [("US",), ("GB",), ("us",), ("FR",)],
    catalog_lists.facet_menu_counts: [
        ("genre", "drama", 2), ("genre", "music", 2), ("genre", "musical", 1), ("genre", "filmnoir", 0),
        ("decade", "1990", 3), ("decade", "2000", 2),
        ("country", "US", 2), ("country", "GB", 2), ("country", "us", 1), ("country", "FR", 1),
    ],
    catalog_lists.top_titles_per_genre: [
        ("drama", 1, "t1", 8.0), ("drama", 2, "t3", None), ("music", 1, "t1", 8.0), ("musical", 1, "t2", 4.0),
        ("", 1, "t4", None), ("film noir", 1, "t5", 9.0), ("film noir", 2, "t7", 8.0),
    ],
    catalog_lists.top_titles_per_decade: [
        (1990, 1, "t1", 8.0), (1990, 2, "t7", 8.0), (1990, 3, "t2", 4.0), (2000, 1, "t3", None), (2000, 2, "t6", None),
    ],
    catalog_history.title_version_history: [
        ("t1", 2, JAN, FEB, 7.0, 8.0, 1.0, 1), ("t2", 2, FEB, FEB, 4.0, 4.0, 0.0, 0), ("t3", 1, JAN, JAN, None, None, None, 0),
        ("t4", 1, JAN, JAN, None, None, None, 0), ("t5", 1, JAN, JAN, 9.0, 9.0, 0.0, 0),
        ("t6", 1, JAN, JAN, None, None, None, 0), ("t7", 1, JAN, JAN, 8.0, 8.0, 0.0, 0),
    ],
    catalog_history.score_drift_between_exports: [("t1", "feb", "jan", 1.0, 5.0), ("t2", "feb2", "feb", -2.0, None)],
    recommendations.profile_candidate_counts: [(1, 1), (2, 1), (3, 2), (4, 0), (5, 1)],
}
# The menus are the choices that the counts list.
EXPECTED[catalog_lists.facet_menus] = [row[:2] for row in EXPECTED[catalog_lists.facet_menu_counts]]


@pytest.fixture(scope="module")
def few_titles(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("few"))
    rows = [tuple(dict(zip(FIELDS, row)).get(name) for name in TITLE_RECORDS_SCHEMA.fieldNames()) for row in ROWS]
    spark.createDataFrame(rows, TITLE_RECORDS_SCHEMA).write.parquet(f"{folder}/title_records.parquet")
    preferences_frame(spark, PROFILES).write.parquet(f"{folder}/viewer_profiles.parquet")
    return folder


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_result_worked_out_by_hand(spark, few_titles, job):
    assert sorted(map(tuple, job(spark, few_titles).collect()), key=repr) == sorted(EXPECTED[job], key=repr)


def test_latest_snapshot_keeps_the_newest_row_unchanged(spark, few_titles):
    rows = catalog_history.catalog_latest_snapshot(spark, few_titles).select("id", "imdb_score", "source_file", "n_versions")
    assert sorted(map(tuple, rows.collect())) == [
        ("t1", "8.0", "feb", 2), ("t2", "4.0", "feb2", 2), ("t3", "NaN", "jan", 1), ("t4", "5,5", "jan", 1),
        ("t5", "9.0", "jan", 1), ("t6", "", "jan", 1), ("t7", "8.0", "jan", 1),
    ]
