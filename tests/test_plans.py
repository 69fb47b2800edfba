"""Physical plan checks: no Python in the hot path, pruned scans, partial top-k."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from reelhouse.plans import catalog_lists, catalog_reports, export_repair, recommendations


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize(
    "job",
    [
        catalog_reports.count_by_genre,
        catalog_reports.count_by_genre_contains,
        catalog_reports.genre_pair_counts,
        catalog_lists.parse_genres_words,
        catalog_lists.top_titles_per_genre,
        export_repair.rebuild_records_strict,
        export_repair.unparseable_records,
        recommendations.recommend_titles,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_evaluation(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(catalog_reports.count_by_type(spark, sf001))
    schema_line = next(line for line in text.splitlines() if "ReadSchema" in line)
    for unused in ("description", "genres", "imdb_votes", "title:"):
        assert unused not in schema_line


def test_top_k_is_limited_before_the_exchange(spark, sf001):
    for job in (catalog_lists.top_titles_per_genre, catalog_lists.top_by_score, recommendations.recommend_titles):
        text = plan_text(job(spark, sf001))
        assert "WindowGroupLimit" in text or "TakeOrderedAndProject" in text, job.__name__


def test_newest_version_is_thinned_before_the_shuffle(spark, sf001):
    text = plan_text(catalog_reports.count_rows(spark, sf001))
    assert text.count("WindowGroupLimit") >= 2


def test_repair_has_no_whole_file_window(spark, sf001):
    text = re.sub(r"#\d+L?", "", plan_text(export_repair.number_export_lines(spark, sf001)))
    windows = set(re.findall(r"windowspecdefinition\((.*?) ASC", text))
    # One window over lines, by file and block, and one over the blocks of a file.
    assert windows == {"file_name, _block, line_no", "file_name, _block"}


@pytest.mark.parametrize(
    "job",
    [
        catalog_lists.country_vocabulary,
        catalog_lists.facet_menus,
        catalog_reports.avg_score_by_genre_contains,
        catalog_reports.catalog_exploration,
    ],
    ids=lambda f: f.__name__,
)
def test_title_records_are_scanned_at_most_once(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert len(re.findall(r"^Location: .*title_records", text, re.MULTILINE)) <= 1
