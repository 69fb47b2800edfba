"""Golden cases for the column functions: list parsers, numbers, ratings, whitespace."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelhouse.functions.lists import contains_count, parse_compact, parse_lenient, parse_words, token_set
from reelhouse.functions.numbers import decade_of, expand_decades, to_decimal, to_double, to_int_truncated, year_to_date
from reelhouse.functions.ratings import min_age
from reelhouse.functions.text import is_blank, strip_whitespace, trim_spaces


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


LIST_CASES = [
    ("['crime', 'drama']", ["crime", "drama"], ["crime", "drama"], ["crime", "drama"]),
    ("['film noir']", ["filmnoir"], ["film", "noir"], ["film noir"]),
    ("['a','b']", ["a", "b"], ["ab"], ["a,b"]),
    ("[]", [""], [""], [""]),
    ("action", None, None, ["action"]),
    ("['drama'", None, None, ["drama"]),
    ("[['x']]", ["x"], ["x"], ["x"]),
    (None, None, None, None),
]


@pytest.mark.parametrize("text,compact,words,lenient", LIST_CASES)
def test_list_parsers(spark, text, compact, words, lenient):
    assert _one(spark, [text], parse_compact) == [compact]
    assert _one(spark, [text], parse_words) == [words]
    assert _one(spark, [text], parse_lenient) == [lenient]


def test_token_set_drops_empty_and_repeats(spark):
    assert _one(spark, ["['drama', 'action', 'drama', '']"], lambda c: token_set(parse_lenient(c))) == [
        ["drama", "action"]
    ]


def test_numbers_from_text(spark):
    values = ["90", "90.5", " 2004 ", "1999.0", "-3.7", "x", "n/a", "NaN", "7,1", "", None, "5.", " 7.5　", "12\n"]
    assert _one(spark, values, to_int_truncated) == [90, 90, 2004, 1999, -3, None, None, None, None, None, None, None, 7, None]
    assert _one(spark, ["9.5", "10.0", "NaN", "7,1", None], to_double) == [9.5, 10.0, None, None, None]
    dec = _one(spark, ["6.555", "7"], to_decimal)
    assert [str(d) for d in dec] == ["6.56", "7.00"]


def test_year_date_and_decades(spark):
    assert _one(spark, [2019, None, 0], year_to_date, "int") == [dt.date(2019, 1, 1), None, None]
    assert _one(spark, [1999, 2000, 1989], decade_of, "int") == [1990, 2000, 1980]
    got = _one(spark, [[1990, None, 1990]], lambda c: expand_decades(c, 10), "array<int>")
    assert got == [list(range(1990, 2000))]
    assert _one(spark, [[]], expand_decades, "array<int>") == [[]]
    assert _one(spark, [None], expand_decades, "array<int>") == [None]


def test_min_age_boundaries(spark):
    certs = ["R", "TV-MA", "PG-14", "PG-13", "TV-Y", "TV-14", "G", None, "r", " TV-MA"]
    assert _one(spark, certs, min_age) == [18, 18, 14, 13, 7, 19, 19, 19, 19, 19]


def test_contains_count_counts_each_choice_once(spark):
    texts = ["['drama', 'action', 'drama']", "['comedy']", None, "drama"]
    assert _one(spark, texts, lambda c: contains_count(c, ["action", "drama", "action"])) == [2, 0, 0, 1]


def test_whitespace(spark):
    # Made-up lines with Unicode spaces around text; U+FEFF and U+200B are not whitespace.
    lines = [" \tabc \r", "　", "﻿id,x", "x​", "  a b  "]
    assert _one(spark, lines, strip_whitespace) == ["abc", "", "﻿id,x", "x​", "a b"]
    assert _one(spark, lines, is_blank) == [False, True, False, False, False]
    assert _one(spark, [" x\t ", " y "], trim_spaces) == ["x\t", "y"]


def test_coerce_numeric_keeps_other_columns(spark):
    from reelhouse.operators.catalog import coerce_numeric

    df = spark.createDataFrame([("a", " 90.5 ", "6.555", "x")], "id string, runtime string, score string, other string")
    row = coerce_numeric(df, {"runtime": "int", "score": "decimal(10,2)"}).first()
    assert (row["id"], row["runtime"], str(row["score"]), row["other"]) == ("a", 90, "6.56", "x")


def test_avg_runtime_for_type_truncates(spark):
    from reelhouse.operators.reports import avg_runtime_for_type

    # Made-up runtimes: movies 98..104 average 100.67, truncated to 100.
    df = spark.createDataFrame(
        [("MOVIE", m) for m in (98, 99, 100, 101, 102, 104)] + [("SHOW", 40), (None, 500)], "type string, minutes int"
    )
    assert avg_runtime_for_type(df, "MOVIE").first()["mean_minutes"] == 100
    assert avg_runtime_for_type(df, "NONE").first()["mean_minutes"] is None
