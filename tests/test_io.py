"""CSV and text sinks: exact round trips and report files."""

from __future__ import annotations

import datetime as dt
import glob
import os

from reelhouse.operators import reports
from reelhouse.plans import catalog_history, export_repair
from reelhouse.plans.common import load_catalog
from reelhouse.sources.csv_files import read_csv, write_csv
from reelhouse.sources.tables import TITLE_RECORDS_SCHEMA
from tests.support import assert_same, spark_result


def test_csv_round_trip_keeps_odd_values(spark, tmp_path):
    # Made-up rows: line breaks, doubled quotes, commas, empty versus NULL, padding,
    # Unicode and a NaN score.
    when = dt.datetime(2024, 5, 1, 10, 13)
    rows = [
        ("tm1", 'A "big", bad wolf', "MOVIE", "line one\nline two\r\nthree", " 1999 ", "", "95.5", "['drama']", None,
         "tt1", "NaN", float("nan"), 1.5e-7, None, "titles_2024-05-01.csv", when),
        ("ts2", "", None, "  padded  ", "unknown", "R", "", "[]", "['US', 'FR']", None, "7,1", 0.0, -2.25, 9.9,
         "titles_2024-05-01.csv", when),
        ("ts2", "", None, "  padded  ", "unknown", "R", "", "[]", "['US', 'FR']", None, "7,1", 0.0, -2.25, 9.9,
         "titles_2024-05-01.csv", when),
        ("tm3", "東京 🙂 Zoë", "movie", ",", "2001", None, "n/a", "drama", "['jp']", "tt3", "6.1", 1.0, 2.0, 3.0,
         "titles_2024-06-01.csv", when),
    ]
    df = spark.createDataFrame(rows, TITLE_RECORDS_SCHEMA)
    out = str(tmp_path / "csv")
    write_csv(df, out)
    write_csv(df, out)  # replacing earlier output
    back = read_csv(spark, out, schema=TITLE_RECORDS_SCHEMA)
    assert spark_result(back) == spark_result(df)
    header = open(sorted(glob.glob(out + "/part-*.csv"))[0], encoding="utf-8").readline()
    assert header.startswith("id,title,type,description")


def test_catalog_csv_round_trip_job(spark, sf001):
    assert_same(catalog_history.catalog_csv_round_trip(spark, sf001), sf001, catalog_history.CATALOG_CSV_ROUND_TRIP_SQL)


def test_reports_are_written_with_headers_and_sorted_years(spark, sf001, tmp_path):
    paths = reports.export_reports(load_catalog(spark, sf001), str(tmp_path / "reports"))
    assert set(paths) == {"titles_per_year", "avg_score_by_type", "genre_counts"}
    years = []
    for part in sorted(glob.glob(paths["titles_per_year"] + "/part-*.csv")):
        lines = open(part, encoding="utf-8").read().splitlines()
        assert lines[0] == "release_year,n_titles"
        years += [line.split(",")[0] for line in lines[1:]]
    known = [y for y in years if y]
    assert known == sorted(known) and (not years or years.index(known[0]) >= years.count(""))


def test_repaired_files_in_record_order(spark, sf001):
    records = export_repair.repair_export_files(spark, sf001)
    from urllib.parse import urlparse

    run = os.path.dirname(os.path.dirname(urlparse(records.inputFiles()[0]).path))
    folders = glob.glob(os.path.join(run, "files", "file_name=*"))
    assert folders
    want = {}
    for r in records.collect():
        want.setdefault(r["file_name"], []).append((r["record_no"], r["record"]))
    for folder in folders:
        name = folder.split("file_name=", 1)[1]
        text = []
        for part in sorted(glob.glob(folder + "/part-*")):
            text += open(part, encoding="utf-8").read().split("\n")[:-1]
        assert text == [rec for _, rec in sorted(want[name])]
