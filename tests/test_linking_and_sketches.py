"""Id linking against a brute-force union-find, and sketches against exact answers."""

from __future__ import annotations

import math
import os

import duckdb
import pyarrow.parquet as pq

from reelhouse.operators.linking import link_ids
from reelhouse.plans import analytics
from tests.support import duck_result


def _union_find_groups(pairs, ids):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_imdb = {}
    for i, imdb in pairs:
        by_imdb.setdefault(imdb, []).append(i)
    for members in by_imdb.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for i in ids:
        groups.setdefault(find(i), []).append(i)
    out = {}
    for members in groups.values():
        for i in members:
            out[i] = (min(members), len(members))
    return out


def test_link_ids_matches_union_find(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "title_records.parquet"), columns=["id", "imdb_id"]).to_pylist()
    ids = {r["id"] for r in table}
    pairs = {(r["id"], r["imdb_id"]) for r in table if r["imdb_id"] is not None}
    want = _union_find_groups(sorted(pairs), ids)
    got = {r["id"]: (r["group_id"], r["group_size"]) for r in analytics.link_ids_by_imdb(spark, sf001).collect()}
    assert got == want


def test_link_ids_follows_long_chains(spark):
    # Made-up chain t000 - i0 - t001 - i1 - ... - t299 with the smallest id in the
    # middle, plus a title without links: one group, however long the chain.
    n = 300
    names = [f"t{k:03d}" for k in range(n)]
    names[150], names[0] = names[0], names[150]
    rows = [(names[k], f"i{k}") for k in range(n)] + [(names[k + 1], f"i{k}") for k in range(n - 1)] + [("lone", None)]
    df = spark.createDataFrame(rows, "id string, imdb_id string")
    got = {r["id"]: (r["group_id"], r["group_size"]) for r in link_ids(df).collect()}
    assert got[names[-1]] == ("t000", n)
    assert got[names[0]] == ("t000", n)
    assert got["lone"] == ("lone", 1)


def test_approx_distinct_within_five_percent(spark, sf001):
    _, exact = duck_result(sf001, analytics.EXACT_DISTINCT_TITLES_BY_COUNTRY_SQL)
    want = dict(exact)
    got = {r["country"]: r["n_ids"] for r in analytics.approx_distinct_titles_by_country(spark, sf001).collect()}
    assert set(got) == set(want)
    for country, n in want.items():
        assert abs(got[country] - n) <= max(1, round(0.05 * n)), country


def _positions(sorted_values, value):
    lo = next(i for i, v in enumerate(sorted_values) if v == value)
    hi = max(i for i, v in enumerate(sorted_values) if v == value)
    return lo + 1, hi + 1


def _within_rank(values, q, got):
    values = sorted(values)
    n = len(values)
    exact = math.ceil(q * n)
    lo, hi = _positions(values, got)
    return lo - 0.01 * n <= exact <= hi + 0.01 * n


def test_quantiles_within_rank_error(spark, sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW title_records AS SELECT * FROM read_parquet('{sf001}/title_records.parquet')")
    from reelhouse.plans.reference_sql import FEATURES

    scores = con.execute(f"WITH {FEATURES} SELECT type, score FROM feat WHERE score IS NOT NULL").fetchall()
    by_type = {}
    for t, s in scores:
        by_type.setdefault(t, []).append(s)
    for r in analytics.approx_score_quantiles_by_type(spark, sf001).collect():
        assert _within_rank(by_type[r["type"]], 0.5, r["p50_score"])
        assert _within_rank(by_type[r["type"]], 0.9, r["p90_score"])
    minutes = con.execute(
        f"WITH {FEATURES} SELECT DISTINCT id, minutes, unnest(list_distinct(CASE WHEN starts_with(genres, '[') "
        "THEN string_split(replace(regexp_replace(genres, '^[\\[\\]]+|[\\[\\]]+$', '', 'g'), '''', ''), ', ') "
        "WHEN genres IS NOT NULL THEN [genres] END)) AS g FROM feat"
    ).fetchall()
    per_genre = {}
    for _, m, g in minutes:
        if m is not None:
            per_genre.setdefault(g, []).append(m)
    got = analytics.approx_median_runtime_by_genre(spark, sf001).collect()
    assert {r["genre"] for r in got} == set(per_genre)
    for r in got:
        assert _within_rank(per_genre[r["genre"]], 0.5, r["median_minutes"])
