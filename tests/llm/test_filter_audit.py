"""The filter audit against applying the filters one after the other, on invented rows."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np

from reelhouse.llm import filter_audit

DOCS = "doc_id long, text string, source string, failed int, all string"  # the last two clash with results


def fails(text: str, earlier: set[str]) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": text in earlier,
    }
    return {name for name, failed in tests.items() if failed}


def one_by_one(rows, labels):
    """Every figure by running each order over each part."""
    docs = [(i, text or "", source or "") for i, text, source, *_ in rows]
    failed = [(part, fails(t, {u for j, u, _ in docs if None not in (i, j) and j < i}), i) for i, t, part in docs]
    out, shapley = {}, Counter()
    for part in {part for part, _, _ in failed}:
        for order in permutations("ABCDE"):
            left = [(f, i) for p, f, i in failed if p == part]
            gone = []
            for step, name in enumerate(order, 1):
                now = [(f, i) for f, i in left if name in f]
                left = [(f, i) for f, i in left if name not in f]
                shapley[part, name] += len(now)
                out[part, "".join(order), step] = [
                    len(left), len(now), sum(name in f for f, _ in gone),
                    sum(f == {name} for p, f, _ in failed if p == part),
                    sum(labels.get(i, (0, 0))[0] == 1 for _, i in now), sum(labels.get(i, (0, 0))[1] == 1 for _, i in now),
                ]
                gone += now
    return {key: tuple(v) + (shapley[key[0], key[1][key[2] - 1]],) for key, v in out.items()}


def test_audit_equals_filtering_in_every_order(spark):
    pick = random.Random(5)
    words = [f"w{i}" for i in range(90)] + ["Upper", "CAPS", "a|b", "10%", "é😀"]
    texts = [None, "", " \n", "W" * 40, "x " * 60, " ".join(words[:60]) * 50]
    texts += [" ".join(pick.choices(words[: pick.choice([30, 90, 95])], k=pick.choice([20, 60, 90]))) for _ in range(40)]
    rows = [(n, pick.choice(texts), pick.choice(["a", "b", "", None]), 1, "x") for n in range(120)]
    rows += [(None, texts[7], "a", None, None), (None, texts[7], None, None, None), rows[3]]
    labels = {n: (pick.choice([0, 1, None]), pick.choice([0, 1])) for n in range(0, 120, 2)}
    table = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(spark.createDataFrame(rows, DOCS), table.unionByName(table)).collect()
    wanted = one_by_one(rows, labels)
    assert len(found) == len(wanted)
    assert {tuple(row[:3]): tuple(row[3:]) for row in found} == wanted


def test_empty_table_gives_no_rows(spark):
    docs, labels = spark.createDataFrame([], DOCS), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(docs, labels).count() == 0


def test_popcounts_of_bit_positions():
    words = np.random.default_rng(3).integers(0, 2**32, 10_001, dtype=np.uint32)
    for n in (0, 1, 2, 3, 7, 10_001):
        plain = [int(((words[:n] >> np.uint32(bit)) & 1).sum()) for bit in range(32)]
        assert filter_audit.positional_popcount(words[:n]).tolist() == plain
