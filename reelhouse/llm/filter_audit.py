"""How filters of documents interact: what each removes in every order of application.

Filters that look useful alone may remove the same documents, or good ones that another
order would have kept.  The audit needs no run per order:

1. every document gets a bit for each filter that it fails;
2. the five bits select a *survival word* of 32 bits, whose bit ``s`` is set when the
   document passes every filter of subset ``s`` (bit ``i`` of ``s`` stands for filter
   ``i``): a truth table of all subsets at once;
3. positional popcounts of the words count the survivors of every subset.  Words are
   added bit by bit with carry-save adders: three words of one weight become a sum and a
   carry of twice the weight, for all 32 positions together;
4. every figure of every order is a difference of two subset counts.

Counting goes by part (such as a source) and by label, so that an order's cost in good
documents, and its yield of toxic ones, can be read off.  Tasks reduce their documents to
one row of counts per part and batch before anything is shuffled, so a part that holds most
documents is no hot key.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5
SYMBOLS = r"[#$%&*|]"
SPACE = r"[\x20\x09-\x0D]+"

_SUBSETS = 1 << len(FILTERS)
# Survival word of each combination of failed filters.
_WORDS = np.array(
    [sum(1 << subset for subset in range(_SUBSETS) if not subset & failed) for failed in range(_SUBSETS)], dtype=np.uint32
)
_LABELS = ("all", "good", "toxic")
_COUNTS = [f"{label}_{subset}" for label in _LABELS for subset in range(_SUBSETS)]


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` and ``failed``, the bits of the filters that each document fails.

    A: under 50 words; B: under 65% of the words distinct; C: over 5% capital letters; D:
    a symbol of markup or tables; E: the same text as a document with a smaller id.  A null
    text is an empty one, a null source the part ``''``.  Rows without ``doc_id`` neither
    fail E nor make others fail it; repeated rows are judged alike.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    measured = docs.select(
        "doc_id",
        F.coalesce("source", F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.size(words).alias("n_words"),
        F.size(F.array_distinct(words)).alias("n_distinct"),
        (F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))).cast("long").alias("n_capitals"),
        F.length(text).alias("n_chars"),
        text.rlike(SYMBOLS).alias("has_symbol"),
    )
    tests = [
        F.col("n_words") < MIN_WORDS,
        100 * F.col("n_distinct").cast("long") < MIN_DISTINCT_PERCENT * F.col("n_words").cast("long"),
        100 * F.col("n_capitals") > MAX_CAPITAL_PERCENT * F.col("n_chars").cast("long"),
        F.col("has_symbol"),
    ]
    failed = sum((F.when(test, 1 << bit).otherwise(0) for bit, test in enumerate(tests)), F.lit(0))
    judged = measured.select("doc_id", "part", "digest", failed.alias("failed"))
    # Each text's first document is found by its digest and joined by its own id, so copies of
    # one text are reduced before they could meet in one task.
    firsts = judged.where(F.col("doc_id").isNotNull()).groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    first = (F.col("doc_id") == F.col("first_id")) & (F.col("digest") == F.col("first_digest"))
    copied = F.col("doc_id").isNotNull() & F.col("first_id").isNull()
    return judged.join(firsts.withColumnRenamed("digest", "first_digest"), first, "left").select(
        "doc_id", "part", F.col("failed").bitwiseOR(F.when(copied, 1 << FILTERS.index("E")).otherwise(0)).alias("failed")
    )


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """For each of the 32 bit positions, how many of the words have the bit set."""
    counts, weight = np.zeros(32, dtype=np.int64), 1
    positions = np.arange(32, dtype=np.uint32)
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third : 2 * third], words[2 * third : 3 * third]
            carries.append((a & b) | (c & (a ^ b)))
            words = np.concatenate([a ^ b ^ c, words[3 * third :]])
        counts += weight * ((words[:, None] >> positions) & 1).sum(axis=0, dtype=np.int64)
        words, weight = (np.concatenate(carries) if carries else words[:0]), 2 * weight
    return counts


def _count_survivors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        words = _WORDS[batch["failed"].to_numpy()]
        good, toxic = batch["good"].to_numpy(bool), batch["toxic"].to_numpy(bool)
        rows = []
        for part, at in batch.groupby("part").indices.items():
            own = words[at]
            counts = [positional_popcount(w) for w in (own, own[good[at]], own[toxic[at]])]
            rows.append([part, *np.concatenate(counts).tolist()])
        yield pd.DataFrame(rows, columns=["part", *_COUNTS])


def subset_survivors(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per ``part``, arrays ``all``, ``good`` and ``toxic`` of the survivors of every subset.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; of repeated rows one that says 1
    suffices, and documents without a label count under ``all`` only.
    """
    marks = labels.where(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").alias("labelled_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    judged = failed_filters(docs).join(marks, F.col("doc_id") == F.col("labelled_id"), "left")
    rows = judged.select("part", "failed", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")])
    schema = ", ".join(["part string", *(f"{c} long" for c in _COUNTS)])
    summed = rows.mapInPandas(_count_survivors, schema).groupBy("part").agg(*[F.sum(c).alias(c) for c in _COUNTS])
    return summed.select("part", *[F.array(*[f"{label}_{s}" for s in range(_SUBSETS)]).alias(label) for label in _LABELS])


def _subset(letters: Column) -> Column:
    """The subset number of an array of filter letters."""
    bit = lambda letter: F.call_function("shiftleft", F.lit(1), F.instr(F.lit(FILTERS), letter) - 1)
    return F.aggregate(letters, F.lit(0), lambda subset, letter: subset + bit(letter))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, with document counts.

    ``kept`` documents remain after the step and ``removed`` ones go in it; ``redundant`` ones
    fail its filter but went before; ``unique_fails`` fail no other filter.  ``good_lost`` and
    ``toxic_lost`` are removed documents with these labels.  ``shapley`` adds up what the
    step's filter removes over all orders.  An empty table gives no rows.
    """
    orders = ",".join("".join(order) for order in permutations(FILTERS))
    steps = (
        subset_survivors(docs, labels)
        .withColumn("filter_order", F.explode(F.split(F.lit(orders), ",")))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
        .withColumn("_letters", F.split("filter_order", ""))
        .withColumn("_filter", F.element_at("_letters", F.col("step")))
        .withColumn("_before", _subset(F.slice("_letters", 1, F.col("step") - 1)))
        .withColumn("_own", _subset(F.array("_filter")))
    )
    before, own, every = F.col("_before"), F.col("_own"), F.lit(_SUBSETS - 1)

    def passing(label: str, subset: Column) -> Column:
        return F.get(F.col(label), subset)

    def removed(label: str) -> Column:
        return passing(label, before) - passing(label, before + own)

    figures = steps.select(
        "part",
        "filter_order",
        "step",
        "_filter",
        passing("all", before + own).alias("kept"),
        removed("all").alias("removed"),
        (passing("all", F.lit(0)) - passing("all", own) - removed("all")).alias("redundant"),
        (passing("all", every - own) - passing("all", every)).alias("unique_fails"),
        removed("good").alias("good_lost"),
        removed("toxic").alias("toxic_lost"),
    )
    same_filter = Window.partitionBy("part", "_filter")
    return figures.withColumn("shapley", F.sum("removed").over(same_filter)).drop("_filter")
