"""Finding credentials in texts through a trigram index.

Each rule is a regular expression.  From it the operator derives a Boolean query:
alternatives, each a set of trigrams that any match must contain.  The index holds, for
every trigram that some rule asks for, the documents whose lower-case text contains it.
A rule reads only the documents in the intersection of its postings; a rule without
mandatory trigrams, such as long runs of hex digits, reads every text.

The main path uses DataFrame functions only.  Postings are grouped by document, so a
frequent trigram is no hot key.  Texts are never shuffled: the candidates go to the texts as
a bitmap of hashed ids whose size ``SLOTS`` bounds.  Two ids that share a slot cost one more
reading and change no result.

An index written with ``trigram_index`` can serve later scans of the same documents.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """``group`` of every match must have ``min_chars`` characters, else the match is dropped."""

    kind: str
    pattern: str
    min_chars: int = 0
    group: int = 0


BASE_RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_chars=8,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_chars=16),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{32,}"),
)
# Published token formats of common services.
RULES = BASE_RULES + (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"(?:ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
MAX_ALTERNATIVES = 64
# Ids are hashed to this many slots.  The bitmap has one row for 64 slots, so at most 2^20 rows.
SLOTS = 1 << 26

# The parts of a pattern: a character class, the start of a group, a quantifier or one character.
_PART = re.compile(
    r"\[\^?\]?(?:\\.|[^\]\\])*\]|\(\?(?:<?[=!]|<\w+>|>|[a-z-]*[:)])|(?:[*+?]|\{\d+(?:,\d*)?\})[+?]?"
    r"|\\[pP]\{\w+\}|\\x[0-9A-Fa-f]{2}|\\.|.",
    re.DOTALL,
)
_QUANTIFIER = re.compile(r"[*+?]|\{\d")
_FEW_CHARACTERS = re.compile(r"\[[^\^\\-]{1,5}\]")

# What a match must contain: the finished fragments, and the one that the next character extends.
Fragments = tuple[frozenset[str], str]


def _closed(found: set[Fragments]) -> set[Fragments]:
    return {(done | {last}, "") for done, last in found}


def _after_part(part: str, rest: list[str], before: set[Fragments]) -> set[Fragments]:
    """The fragments after one part, which for a group takes its content from ``rest``."""
    if re.fullmatch(r"\(\?<?[=!]", part):
        _after_group(rest, before)  # looks around, takes no characters
        return before
    if re.fullmatch(r"\(\?[a-z-]*\)", part):  # sets flags
        return before
    if part.startswith("("):
        return _after_group(rest, before)
    if _FEW_CHARACTERS.fullmatch(part):
        # A few characters after a literal extend it; elsewhere they only end a fragment.
        return {(done, last + c.lower()) if last else (done, "") for done, last in before for c in part[1:-1]}
    if part in (".", "^", "$") or len(part) > 2 or re.fullmatch(r"\\\w", part):
        return _closed(before)
    return {(done, last + part[-1].lower()) for done, last in before}


def _after_group(rest: list[str], before: set[Fragments]) -> set[Fragments]:
    """The fragments after the branches of a group, read from the end of ``rest`` to its bracket."""
    finished, now = set(), before
    while rest and (part := rest.pop()) != ")":
        if part == "|":
            finished, now = finished | now, before
            continue
        after = _after_part(part, rest, now)
        quantifier = rest.pop() if rest and _QUANTIFIER.match(rest[-1]) else ""
        if quantifier.startswith("?"):
            now = now | after
        elif quantifier.startswith(("*", "{0")):
            now = _closed(now)
        else:
            now = _closed(after) if quantifier else after
        if len(now) > MAX_ALTERNATIVES:
            now = {(frozenset(), "")}  # matches more texts, never fewer
    return finished | now


def trigram_query(pattern: str) -> set[frozenset[str]]:
    """Trigram sets of which every match contains at least one; empty when a full scan is needed.

    Patterns may not use comment mode or classes within classes.
    """
    found = _after_group(_PART.findall(pattern)[::-1], {(frozenset(), "")})
    sets = {
        frozenset(part[i : i + 3] for part in done | {last} for i in range(len(part) - 2)) for done, last in found
    }
    return set() if frozenset() in sets else {s for s in sets if not any(other < s for other in sets)}


def wanted_trigrams(rules: tuple[Rule, ...] = RULES) -> list[str]:
    """Every trigram that some rule asks for."""
    return sorted({trigram for rule in rules for query in trigram_query(rule.pattern) for trigram in query})


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings ``trigram, doc_id`` for the given trigrams in lower case."""
    lowered = docs.select("doc_id", F.lower("text").alias("lowered"))
    held = F.array_compact(F.array(*[F.when(F.col("lowered").contains(t), F.lit(t)) for t in trigrams]))
    return lowered.select("doc_id", F.explode(held.cast("array<string>")).alias("trigram"))


def candidates(postings: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id, kinds``: the rules whose trigram query each document satisfies."""
    wanted = [
        (rule.kind, number, len(trigrams), trigram)
        for rule in rules
        for number, trigrams in enumerate(sorted(trigram_query(rule.pattern), key=sorted))
        for trigram in sorted(trigrams)
    ]
    schema = "kind string, alternative int, needed int, trigram string"
    queries = postings.sparkSession.createDataFrame(wanted, schema)
    met = (
        postings.join(F.broadcast(queries), "trigram")  # bounded by the rules
        .groupBy("doc_id", "kind", "alternative", "needed")
        .agg(F.count_distinct("trigram").alias("met"))
        .where(F.col("met") == F.col("needed"))
    )
    return met.groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def _slot(doc_id: str) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(SLOTS))


def candidate_bitmap(found: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``slots`` and for each rule ``likely_<kind>``, whose bits mark the slots of its candidates."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("slot") % 64).cast("int"))
    marks = [
        F.bit_or(F.when(F.array_contains("kinds", rule.kind), bit).otherwise(F.lit(0))).alias(f"likely_{rule.kind}")
        for rule in rules
    ]
    slots = F.shiftright("slot", 6).alias("slots")
    return found.select(_slot("doc_id").alias("slot"), "kinds").groupBy(slots).agg(*marks)


def _spans(rule: Rule, rank: int, text: Column, matches: Column, groups: Column) -> Column:
    """(start, rank, kind, end) of the matches, from the lengths of the text between them."""
    between = F.split(text, rule.pattern, -1)
    step = lambda state, x: F.struct(
        (state["at"] + F.length(x["gap"]) + F.length(x["match"])).alias("at"),
        F.when(
            F.length(x["group"]) >= rule.min_chars,
            F.concat(
                state["spans"],
                F.array(
                    F.struct(
                        (state["at"] + F.length(x["gap"])).alias("start"),
                        F.lit(rank).alias("rank"),
                        F.lit(rule.kind).alias("kind"),
                        (state["at"] + F.length(x["gap"]) + F.length(x["match"])).alias("end"),
                    )
                ),
            ),
        )
        .otherwise(state["spans"])
        .alias("spans"),
    )
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")
    parts = F.arrays_zip(
        F.slice(between, 1, F.size(matches)).alias("gap"), matches.alias("match"), groups.alias("group")
    )
    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step)["spans"]
    return F.when(F.size(matches) > 0, found).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, postings: DataFrame | None = None) -> DataFrame:
    """The columns of ``docs`` and ``secrets``, the spans found in ``text``.

    ``postings`` is an index of ``docs`` that holds at least the trigrams of ``rules``; without
    it the operator indexes the texts itself.

    Spans are (start, rank, kind, end) in code points, end exclusive, by start and then by
    the order of the rules.  A column named ``secrets`` is replaced.  A null or empty text
    has no spans; rows that share a ``doc_id``, null included, are each read for every rule
    that any of them may match.  An empty table gives an empty result.
    """
    if postings is None:
        postings = trigram_index(docs, wanted_trigrams(rules))
    rows = docs.drop("secrets").select(
        F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"), _slot("doc_id").alias("slot")
    )
    likely = F.broadcast(candidate_bitmap(candidates(postings, rules), rules))  # at most SLOTS / 64 rows
    read = rows.join(likely, F.shiftright("slot", 6) == F.col("slots"), "left")
    matches = {}
    for rule in rules:
        marked = F.getbit(f"likely_{rule.kind}", (F.col("slot") % 64).cast("int")) == 1
        scan = marked if trigram_query(rule.pattern) else F.lit(True)
        for group in {0, rule.group}:
            found = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(group))
            matches[f"{rule.kind}_{group}"] = F.when(scan, found).otherwise(F.array().cast("array<string>"))
    found = read.select("row", "text", *[column.alias(name) for name, column in matches.items()])
    spans = [
        _spans(rule, rank, F.col("text"), F.col(f"{rule.kind}_0"), F.col(f"{rule.kind}_{rule.group}"))
        for rank, rule in enumerate(rules)
    ]
    return found.select("row.*", F.sort_array(F.concat(*spans)).alias("secrets"))
