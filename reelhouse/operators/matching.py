"""Which titles pass the filters of which sets of answers, for many of both.

Popular answers match a good part of a large catalog, so a table of all matching pairs grows
with the product of titles and viewers.  Here no pair becomes a row.  Titles are dealt into
blocks and signatures (sets of answers) into parts, and every block meets every part in one
Spark task.  A block travels as one packed value, so that its titles are sorted and encoded once,
not once for each part.  There each single answer is a bitmap over the block's titles: one test per
distinct column value, then one bit per title.  A signature is a few bitwise operations on
such bitmaps, and only its count or its first titles leave the task.  Choices that several
signatures share are combined once.

A block holds at most about ``BLOCK_TITLES`` titles and a part ``PART_SIGNATURES`` signatures,
which bounds the memory of a task at any catalog size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Title columns that the filters read.
FILTER_COLUMNS = ["type", "min_age", "year", "minutes", "production_countries", "genres"]

NO_TITLES = pa.schema(
    {
        "id": pa.string(), "score": pa.float64(), "type": pa.string(), "min_age": pa.int32(), "year": pa.int32(),
        "minutes": pa.int32(), "production_countries": pa.string(), "genres": pa.string(),
    }
).empty_table()

BLOCK_TITLES = 500_000
PART_SIGNATURES = 100_000
# Fewer signatures than this are not worth another copy of the titles.
SMALL_PART = 5_000
KEPT_BITMAPS = 1_000

TESTS = {
    "contains": lambda values, text: pc.match_substring(values, text),
    "up to": lambda values, limit: pc.less_equal(values, limit),
    "in": lambda values, chosen: pc.is_in(values, pa.array(chosen, values.type)),
    "shorter": lambda values, mean: pc.less(values, mean - 1),
    "longer": lambda values, mean: pc.greater(values, mean + 1),
}


def title_bitmaps(titles: pa.Table) -> Callable[[str, str, object], np.ndarray]:
    """A function from (column, test, value) to the bitmap of titles passing; null never passes."""
    encoded = {name: titles[name].combine_chunks().dictionary_encode() for name in FILTER_COLUMNS}
    codes = {name: column.indices.fill_null(-1).to_numpy(zero_copy_only=False) for name, column in encoded.items()}
    padding = np.zeros(-titles.num_rows % 64, dtype=bool)

    @lru_cache(maxsize=KEPT_BITMAPS)
    def passing(column: str, test: str, value: object) -> np.ndarray:
        if test == "contains any":
            return reduce(np.bitwise_or, (passing(column, "contains", text) for text in value))
        passes = TESTS[test](encoded[column].dictionary, value).to_numpy(zero_copy_only=False)
        # The code -1 of a null reads the last element.
        bits = np.append(passes.astype(bool), False)[codes[column]]
        return np.packbits(np.append(bits, padding), bitorder="little").view(np.uint64)

    return passing


def matches(passing: Callable[[str, str, object], np.ndarray], sig: dict, mean: int | None) -> np.ndarray:
    """Titles passing every filter but the one on genres."""
    found = passing("min_age", "up to", sig["age"])
    if sig["type"] is not None:
        found = found & passing("type", "contains", sig["type"])
    if sig["duration"] is not None:
        found = found & passing("minutes", sig["duration"], mean) if mean is not None else np.zeros_like(found)
    if sig["years"] is not None:
        found = found & passing("year", "in", tuple(sig["years"]))
    if sig["countries"] is not None:
        found = found & passing("production_countries", "contains any", tuple(sig["countries"]))
    return found


def matches_by_genres(passing: Callable[[str, str, object], np.ndarray], sig: dict, mean: int | None) -> list[np.ndarray]:
    """Titles passing every other filter: element ``n`` marks those with at least ``n`` of the genres.

    A signature with genres needs at least one of them; one without has only element 0.
    """
    levels = [matches(passing, sig, mean)]
    for genre in sig["genres"] or []:
        has = passing("genres", "contains", genre)
        more = [low & has for low in levels]
        levels = [levels[0], *(level | extra for level, extra in zip(levels[1:], more)), more[-1]]
        if len(levels) > 2 and not levels[-1].any():
            levels.pop()
    return levels


def first_places(bitmap: np.ndarray, k: int) -> np.ndarray:
    """Places of the first ``k`` set bits."""
    words = np.flatnonzero(bitmap)[:k]
    row, bit = np.nonzero(np.unpackbits(bitmap[words].view(np.uint8), bitorder="little").reshape(-1, 64))
    return (words[row] * 64 + bit)[:k]


def pack_titles(titles: pa.Table) -> bytes:
    """A block of titles in compressed Arrow format, each distinct filter value stored once."""
    for name in FILTER_COLUMNS:
        titles = titles.set_column(titles.column_names.index(name), name, titles[name].combine_chunks().dictionary_encode())
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, titles.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_table(titles.combine_chunks())
    return sink.getvalue().to_pybytes()


def _meet(
    titles: DataFrame, sigs: DataFrame, answer: Callable[[pa.Table, pa.Table], pa.Table], schema: str, order: Sequence[tuple[str, str]] = ()
) -> DataFrame:
    """The rows of ``answer(titles, signatures)`` for every block of titles, in ``order``, and part of signatures."""
    n_sigs, cores = sigs.count(), titles.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, math.ceil(titles.count() / BLOCK_TITLES))
    parts = max(1, math.ceil(n_sigs / PART_SIGNATURES), min(n_sigs // SMALL_PART, math.ceil(2 * cores / blocks)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n)).cast("int")

    def pack(block: pa.Table) -> pa.Table:
        rows = block.drop_columns(["_block"])
        packed = pack_titles(rows.sort_by(list(order)) if order else rows)
        return pa.table({"_block": block["_block"].slice(0, 1), "titles": pa.array([packed], pa.binary())})

    def unpack(block: pa.Table, sigs: pa.Table) -> pa.Table:
        return answer(pa.ipc.open_stream(block["titles"][0].as_buffer()).read_all() if block.num_rows else NO_TITLES, sigs)

    packed = titles.withColumn("_block", dealt("id", blocks)).groupBy("_block").applyInArrow(pack, "_block int, titles binary")
    left = packed.select("_block", "titles", every(parts).alias("_part"))
    right = sigs.select("sig_id", "sig", "m", every(blocks).alias("_block"), dealt("sig_id", parts).alias("_part"))
    keys = ["_block", "_part"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(unpack, schema)


def _each(sigs: pa.Table) -> Iterator[tuple[int, dict, int | None]]:
    for batch in sigs.select(["sig_id", "sig", "m"]).to_batches(max_chunksize=10_000):
        yield from zip(*(column.to_pylist() for column in batch.columns))


def count_titles(titles: DataFrame, sigs: DataFrame) -> DataFrame:
    """``sig_id`` and ``n``, to be added up: titles passing all filters of each signature.

    ``sigs`` has ``sig_id``, the answers ``sig`` and ``m``, the mean runtime of the chosen type.
    """

    def count(titles: pa.Table, sigs: pa.Table) -> pa.Table:
        ids, counts, passing = [], [], title_bitmaps(titles)
        for sig_id, sig, mean in _each(sigs):
            found = matches(passing, sig, mean)
            if sig["genres"]:
                found = found & passing("genres", "contains any", tuple(sig["genres"]))
            ids.append(sig_id)
            counts.append(int(np.bitwise_count(found).sum()))
        return pa.table({"sig_id": pa.array(ids, pa.int64()), "n": pa.array(counts, pa.int64())})

    return _meet(titles.select("id", *FILTER_COLUMNS), sigs, count, "sig_id long, n long")


def first_titles(titles: DataFrame, sigs: DataFrame, by_score: bool, k: int) -> DataFrame:
    """``sig_id, nb_genre, id, score`` of each signature's first ``k`` titles in every block.

    Titles with more of the chosen genres come first, then better scores if ``by_score``, then
    smaller ids.
    """
    order = [("score", "descending")] * by_score + [("id", "ascending")]

    def first(titles: pa.Table, sigs: pa.Table) -> pa.Table:
        ids, genres, places, passing = [], [], [np.empty(0, dtype=np.int64)], title_bitmaps(titles)
        for sig_id, sig, mean in _each(sigs):
            levels, wanted = matches_by_genres(passing, sig, mean), k
            for n in range(len(levels) - 1, 0 if sig["genres"] else -1, -1):
                here = first_places(levels[n] & ~levels[n + 1] if n + 1 < len(levels) else levels[n], wanted)
                ids += [sig_id] * len(here)
                genres += [n] * len(here)
                places.append(here)
                wanted -= len(here)
                if not wanted:
                    break
        chosen = titles.select(["id", "score"]).take(pa.array(np.concatenate(places)))
        return pa.table({"sig_id": pa.array(ids, pa.int64()), "nb_genre": pa.array(genres, pa.int32()), "id": chosen["id"], "score": chosen["score"]})

    return _meet(titles.select("id", "score", *FILTER_COLUMNS), sigs, first, "sig_id long, nb_genre int, id string, score double", order)
