"""Parsing list-valued text such as ``"['drama', 'crime']"``.

The catalog stores genres and production countries as Python-style list literals.
Three readings are in use, and they disagree on purpose:

* compact  (the facet menus):      ``"['film noir']"`` -> ``['filmnoir']``
* words    (exploration figures):  ``"['film noir']"`` -> ``['film', 'noir']``
* lenient  (the genre report):     ``"['film noir']"`` -> ``['film noir']``

All of them turn ``'[]'`` into ``['']``.  Compact and words read only well-formed
literals (text starting with ``[`` and ending with ``]``); lenient also reads a bare
word or an unclosed list.  Everything is a native expression, so it stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.functions.text import WHITESPACE_CLASS


def is_list_literal(text: Column) -> Column:
    """Non-NULL text that starts with '[' and ends with ']'."""
    return text.isNotNull() & text.startswith("[") & text.endswith("]")


def parse_compact(text: Column) -> Column:
    """Delete every '[', ']', apostrophe and space, then split on commas.

    Order, repeats and empty pieces are kept.  Text that is not a list literal gives NULL.
    """
    return F.when(is_list_literal(text), F.split(F.translate(text, "[]' ", ""), ",", -1))


def parse_words(text: Column) -> Column:
    """Split on runs of whitespace, then delete '[', ']', apostrophes and commas per piece.

    ``"['a','b']"`` gives ``['ab']``.  Text that is not a list literal gives NULL.
    """
    pieces = F.split(text, f"[{WHITESPACE_CLASS}]+", -1)
    return F.when(is_list_literal(text), F.transform(pieces, lambda w: F.translate(w, "[]',", "")))


def parse_lenient(text: Column) -> Column:
    """Lenient reading of a list literal.

    Text starting with '[' loses all leading and trailing '[' and ']', then every
    apostrophe, and is split on ', '.  Other non-NULL text becomes a one-element list of
    itself; NULL stays NULL.
    """
    inner = F.regexp_replace(text, r"^[\[\]]+|[\[\]]+\z", "")
    return F.when(text.startswith("["), F.split(F.translate(inner, "'", ""), ", ", -1)).when(
        text.isNotNull(), F.array(text)
    )


def token_set(tokens: Column) -> Column:
    """Distinct tokens without the empty one, in first-seen order."""
    return F.array_distinct(F.filter(tokens, lambda t: t != F.lit("")))


def contains_count(text: Column, choices: list[str]) -> Column:
    """How many distinct choices occur in ``text`` as case-sensitive substrings (NULL -> 0)."""
    distinct = list(dict.fromkeys(choices))
    if not distinct:
        return F.lit(0)
    hits = [F.when(text.contains(c), 1).otherwise(0) for c in distinct]
    total = hits[0]
    for h in hits[1:]:
        total = total + h
    return total.cast("int")


def contains_any(text: Column, choices: list[str]) -> Column:
    """True when ``text`` contains at least one choice (an OR that reaches the scan)."""
    if not choices:
        return F.lit(True)
    cond = text.contains(choices[0])
    for c in choices[1:]:
        cond = cond | text.contains(c)
    return cond
