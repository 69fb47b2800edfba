"""Finding benchmark questions in documents, also with other numbers, names and units.

Texts become templates: numbers, units of measurement and names turn into typed
placeholders, words into their lower-case form, and punctuation goes.  A capitalised word
at the start of a sentence may be a name or not, so windows that hold one are read both ways.
Windows of ``WINDOW`` template tokens are hashed and joined between benchmark and documents.  A match
must fill its slots consistently: along one alignment of an item with a document, equal
fillers of the item stand for equal fillers of the document, so "3 apples ... 3" matches
"7 apples ... 7" but not "7 apples ... 9".  Windows copied with their fillers count in any
case.  A window in which words are the minority says too little as a template and only
matches with the same fillers.  Scripts written without spaces are read character by character.  A document is reported for an item when such
windows cover at least ``MIN_SHARE`` of the item's windows.

Documents only ship windows whose hash is set in a bitmap of the benchmark's hashes.  The
bitmap has a fixed size, whatever the benchmark's; the exact hash join follows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 8
MIN_TOKENS = 5
MIN_SHARE = 0.4
BITMAP_BITS = 1 << 23
#: Units of measurement and currency that templates do not distinguish.
UNITS = frozenset(
    "mm cm m km inch inches ft feet foot yard yards mile miles mg g kg gram grams kilogram kilograms ton tons lb lbs pound "
    "pounds oz ounce ounces ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day "
    "days week weeks month months year years dollar dollars euro euros cent cents percent degree degrees mph kmh".split()
)
# Thai to Lao, Burmese, Khmer, Japanese syllables and Chinese characters.
_UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF"
_TOKEN = re.compile(rf"[0-9]+(?:[.,][0-9]+)*|[^\W\d_{_UNSPACED}]+|[{_UNSPACED}]|[.!?:\n$€£%]")
_END, _NUMBER, _UNIT, _NAME = range(4)
_PLACEHOLDERS = 4
_WINDOWS = "id long, text_hash long, position int, length int, bit int, key long, sure boolean, fillers array<string>"


class _Codes(dict):
    """Token -> template code; an odd code marks a word that may be a name."""

    def __missing__(self, token: str) -> int:
        if len(self) > 1_000_000:
            self.clear()
        if token[0] in ".!?:\n":
            code = _END
        elif token[0] in "0123456789":
            code = _NUMBER
        elif token in "$€£%" or token.lower() in UNITS:
            code = _UNIT
        else:
            code = xxhash.xxh3_64_intdigest(token.lower()) | 1 << 63
            code = code | 1 if token[0].isupper() and token[1:].islower() else code & ~1
        self[token] = code
        return code


def _templates(text: str, codes: _Codes) -> tuple[list[str], list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray | None]]]:
    """The tokens of a text and its readings, with capitals at sentence starts as words and as names.

    A reading has the template codes, the place of each in the tokens, its position in the
    first reading and, in the second one, whether it is such a capital.
    """
    tokens = _TOKEN.findall(text)
    code = np.fromiter(map(codes.__getitem__, tokens), dtype=np.uint64, count=len(tokens))
    word = code >= _PLACEHOLDERS
    capital = word & (code & np.uint64(1) == 1)
    leading = capital & np.append(True, code[:-1] == _END)[: len(code)]
    plain = np.where(word, code & ~np.uint64(1), code)

    def read(name: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        kept = np.flatnonzero((code != _END) & ~(name & np.append(False, name[:-1])[: len(name)]))
        return np.where(name, np.uint64(_NAME), plain)[kept], kept

    first, places = read(capital & ~leading)
    readings = [(first, places, np.arange(len(places)), None)]
    if leading.any():
        second, kept = read(capital)
        readings.append((second, kept, np.searchsorted(places, kept), leading[kept]))
    return tokens, readings


def _sums(marks: np.ndarray, length: int) -> np.ndarray:
    """How many marks each window of ``length`` holds."""
    total = np.append(0, np.cumsum(marks))
    return total[length:] - total[:-length]


def _keys(codes: list[np.ndarray]) -> np.ndarray:
    """Hashes of windows, given the codes of their first tokens, of their second and so on."""
    key = np.full(len(codes[0]), len(codes), np.uint64)
    for code in codes:
        key = key * np.uint64(0x9E3779B97F4A7C15) + code
    return key ^ key >> np.uint64(32)


def _windows(window: int, lengths: tuple[int, ...] = (), bitmap: np.ndarray | None = None):
    """Windows of template tokens as rows of ``_WINDOWS``.

    Windows of which fewer than half are words are hashed with their fillers.

    Documents are cut at every length in ``lengths`` and keep the windows that ``bitmap``
    admits; without ``lengths``, an item is cut at ``window`` or, if shorter, taken whole.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = _Codes()
        for batch in batches:
            rows = []
            for id_, text_hash, text in zip(batch["id"], batch["text_hash"], batch["text"]):
                tokens, readings = _templates(text, codes)
                for code, place, position, leading in readings:

                    def filler(i: int) -> str:
                        own = tokens[place[i] : place[i + 1] if i + 1 < len(place) else None]
                        return " ".join(t for t in own if t.istitle()) if code[i] == _NAME else own[0]

                    slot, exact = code < _PLACEHOLDERS, None
                    for length in lengths or (min(window, max(len(code), MIN_TOKENS)),):
                        count = len(code) - length + 1
                        if count < 1:
                            continue
                        key = _keys([code[i : i + count] for i in range(length)])
                        wordy = 2 * _sums(slot, length) <= length
                        if leading is not None:  # the other windows are in the first reading
                            found = wordy & (_sums(leading, length) > 0)
                        else:
                            found = np.ones(count, bool)
                            if not wordy.all():
                                if exact is None:
                                    exact = code.copy()
                                    exact[slot] = [xxhash.xxh3_64_intdigest(filler(i)) for i in np.flatnonzero(slot).tolist()]
                                few = np.flatnonzero(~wordy)
                                key[few] = _keys([exact[few + i] for i in range(length)])
                        bit = (key % np.uint64(BITMAP_BITS)).astype(np.int64)
                        if bitmap is not None:
                            found &= (bitmap[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1
                        for start in np.flatnonzero(found).tolist():
                            fillers = [filler(i) for i in range(start, start + length) if slot[i]] if wordy[start] else []
                            place_and_key = position[start], length, bit[start], key[start].astype(np.int64)
                            rows.append((id_, text_hash, *place_and_key, leading is None, fillers))
            found = pd.DataFrame(rows, columns=["id", "text_hash", "position", "length", "bit", "key", "sure", "fillers"])
            yield found.astype({"id": "Int64"})

    return cut


def _bitmap(windows: DataFrame) -> np.ndarray:
    """``BITMAP_BITS`` bits, set at the items' hashes; at most a row per 32 bits reaches the driver."""
    words = windows.groupBy((F.col("bit") / 32).cast("int").alias("word"))
    rows = words.agg(F.bit_or(F.expr("shiftleft(1L, bit % 32)")).alias("bits")).toPandas()
    bitmap = np.zeros(BITMAP_BITS // 32, dtype="<u4")
    bitmap[rows["word"].to_numpy()] = rows["bits"].to_numpy().astype("<u4")
    return bitmap.view(np.uint8)


def _consistent(slots: str) -> Column:
    """Whether equal fillers of the item always stand for equal fillers of the document."""
    return F.size(slots) == F.size(F.array_distinct(F.transform(slots, lambda s: s["item_fillers"])))


def _differs(slot: Column) -> Column:
    """Whether the fillers differ; a capitalised word before a copied name joins it and changes nothing."""
    return ~F.concat(F.lit(" "), slot["doc_fillers"]).endswith(F.concat(F.lit(" "), slot["item_fillers"]))


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, min_share: float = MIN_SHARE) -> DataFrame:
    """One row per document and benchmark item that it contains.

    ``doc_id, text_hash, item_id, matched_windows, item_windows, share`` and ``changed``, true
    when the document fills some slot differently.  ``doc_id`` and ``text_hash``, the
    ``xxhash64`` of the text, name a document, so rows without ``doc_id`` are told apart.  Items shorter than ``window`` tokens are matched
    as a whole, those under ``MIN_TOKENS`` tokens not at all.  Null texts contain nothing,
    repeated rows count once, and an empty table on either side gives an empty result.
    """
    items = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").alias("id"), F.xxhash64("text").alias("text_hash"), "text")
    texts = docs.where(F.col("text").isNotNull()).select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"), "text")
    item_side = items.mapInPandas(_windows(window), _WINDOWS)
    lengths = tuple(sorted(row["length"] for row in item_side.select("length").distinct().collect())) or (window,)
    doc_side = texts.mapInPandas(_windows(window, lengths, _bitmap(item_side)), _WINDOWS)
    sides = [
        side.select("key", *[F.col(c).alias(f"{name}_{c}") for c in ("id", "text_hash", "position", "sure", "fillers")])
        for name, side in (("doc", doc_side), ("item", item_side))
    ]
    slots, sure = F.arrays_zip("item_fillers", "doc_fillers"), F.col("item_sure") & F.col("doc_sure")
    changed = F.exists(slots, _differs)
    positions = lambda windows: F.collect_set(F.when(windows, F.col("item_position")))
    all_slots = lambda windows: F.array_distinct(F.flatten(F.collect_set(F.when(windows, slots))))
    aligned = (
        sides[0]
        .join(sides[1], "key")
        .groupBy("doc_id", "doc_text_hash", "item_id", (F.col("doc_position") - F.col("item_position")).alias("shift"))
        .agg(
            positions(~changed).alias("copied"),
            positions(changed & sure).alias("sure_changed"),
            positions(changed).alias("all_changed"),
            all_slots(changed & sure).alias("sure_slots"),
            all_slots(changed).alias("slots"),
        )
    )
    # A changed word that only may be a name must not discard the windows without it.
    refilled = F.when(_consistent("slots"), F.col("all_changed")).when(_consistent("sure_slots"), F.col("sure_changed"))
    counted = aligned.select(
        "doc_id",
        "doc_text_hash",
        "item_id",
        F.array_union("copied", F.coalesce(refilled, F.array().cast("array<int>"))).alias("positions"),
        (F.size("all_changed") > 0).alias("changed"),
    )
    matched = (
        counted.where(F.size("positions") > 0)
        .groupBy("doc_id", "doc_text_hash", "item_id")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_set("positions")))).alias("matched_windows"),
            F.max("changed").alias("changed"),
        )
    )
    totals = item_side.groupBy(F.col("id").alias("total_id")).agg(F.count_distinct("position").alias("item_windows"))
    return (
        matched.join(totals, F.col("item_id").eqNullSafe(F.col("total_id")))
        .withColumn("share", F.col("matched_windows") / F.col("item_windows"))
        .where(F.col("share") >= min_share)
        .select("doc_id", F.col("doc_text_hash").alias("text_hash"), "item_id", "matched_windows", "item_windows", "share", "changed")
    )
