"""Property tests: column functions against plain-Python statements of the same rules,
and whole-catalog identities."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelhouse.functions.lists import parse_compact, parse_lenient, parse_words
from reelhouse.functions.text import strip_whitespace
from reelhouse.operators import reports
from reelhouse.plans.common import load_catalog

# Characters that exercise the parsers and the whitespace rules.
ALPHABET = st.sampled_from(list("ab ',[]\t\n\r") + ["\xa0", "　", " ", "​", "﻿", "\x1c", "é"])
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=40)


def well_formed(s):
    return s.startswith("[") and s.endswith("]")


def py_compact(s):
    if not well_formed(s):
        return None
    return "".join(c for c in s if c not in "[]' ").split(",")


def py_words(s):
    if not well_formed(s):
        return None
    return ["".join(c for c in w if c not in "[]',") for w in s.split()]


def py_lenient(s):
    if s.startswith("["):
        return s.strip("[]").replace("'", "").split(", ")
    return [s]


@settings(max_examples=15, deadline=None)
@given(TEXTS)
def test_parsers_follow_their_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = df.select(
        parse_compact(F.col("v")).alias("c"),
        parse_words(F.col("v")).alias("w"),
        parse_lenient(F.col("v")).alias("l"),
        strip_whitespace(F.col("v")).alias("s"),
    ).collect()
    for text, row in zip(texts, got):
        assert row["c"] == py_compact(text), text
        assert row["l"] == py_lenient(text), text
        assert row["s"] == text.strip(), text
        if well_formed(text) and text.strip() == text:
            assert row["w"] == py_words(text), text


def test_counts_by_type_and_year_sum_to_the_catalog(spark, sf001):
    catalog = load_catalog(spark, sf001)
    total = reports.count_rows(catalog).first()["n_titles"]
    assert reports.count_by_type(catalog).agg(F.sum("n_titles")).first()[0] == total
    assert reports.count_by_year(catalog).agg(F.sum("n_titles")).first()[0] == total


def py_repair(lines, sep=""):
    """The repair rule stated in plain Python over one file's lines (in order)."""
    records, current, count, n_lines = [], None, 0, 0
    for line in lines:
        if line.startswith(("tm", "ts")):
            if current is not None or n_lines:
                records.append((count, current or "", n_lines))
            count += 1
            current, n_lines = line.strip(), 1
        else:
            n_lines += 1
            piece = line.strip()
            if piece:
                current = piece if current is None or current == "" else current + sep + piece
    if current is not None or n_lines:
        records.append((count, current or "", n_lines))
    return [r for r in records if r[1] != ""]


LINE = st.sampled_from(["tm1,a", "ts2,b", "  tm3,c", "tsunami", "x", "", "   ", "\ty\r", "id,title", "\xa0z"])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(LINE, max_size=25), min_size=1, max_size=4), st.integers(min_value=1, max_value=6))
def test_repair_matches_plain_rule(spark, files, block):
    from reelhouse.operators.repair import repair_records
    from reelhouse.sources.tables import EXPORT_LINES_SCHEMA

    rows = [(f"f{i}", n * 2 + 1, line) for i, lines in enumerate(files) for n, line in enumerate(lines)]
    df = spark.createDataFrame(rows, EXPORT_LINES_SCHEMA)
    got = sorted(tuple(r) for r in repair_records(df, block_size=block).collect())
    want = sorted((f"f{i}", no, text, n) for i, lines in enumerate(files) for no, text, n in py_repair(lines))
    assert got == want


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(min_value=1890, max_value=2030)), min_size=1, max_size=300))
def test_global_position_matches_a_plain_sort(spark, years):
    from reelhouse.operators.ranking import with_global_position

    rows = [(f"id{i:04d}", y) for i, y in enumerate(years)]
    df = spark.createDataFrame(rows, "id string, year int").repartition(5)
    got = {r["id"]: r["position"] for r in with_global_position(df, [F.col("year").asc_nulls_first(), F.col("id")]).collect()}
    order = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(order)}


GENRE_LISTS = st.sampled_from(
    ["['a']", "['a', 'b']", "['b', 'a', 'b']", "['c']", "['a', 'c', 'd']", "[]", "['d']", None, "x", "['b', 'c']"]
)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(GENRE_LISTS, st.one_of(st.none(), st.sampled_from([5.0, 6.5, 7.0]))), min_size=2, max_size=40))
def test_similar_titles_match_brute_force(spark, titles):
    from reelhouse.operators.similarity import similar_titles

    # Made-up titles with few genres and tied scores, so ties decide many ranks.
    rows = [(f"t{i:03d}", g, s) for i, (g, s) in enumerate(titles)]
    df = spark.createDataFrame(rows, "id string, genres string, score double")
    got = sorted((r["id"], r["rank"], r["other_id"], round(r["similarity"], 9)) for r in similar_titles(df).collect())

    def gset(text):
        if text is None:
            return set()
        items = py_lenient(text) if text.startswith("[") else [text]
        return {x for x in items if x != ""}

    sets = {i: gset(g) for i, g, _ in rows}
    score = {i: s for i, _, s in rows}
    want = []
    for a in sets:
        if not sets[a]:
            continue
        cands = []
        for b in sets:
            if b == a or not sets[b]:
                continue
            sim = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if sim > 0:
                cands.append((-sim, score[b] is None, -(score[b] or 0), b, sim))
        for rank, c in enumerate(sorted(cands)[:5], start=1):
            want.append((a, rank, c[3], round(c[4], 9)))
    assert got == sorted(want)
