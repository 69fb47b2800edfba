"""Aligning the tokens of two tokenizers, and finding which ids stand for the same text.

Both token sequences cover the same bytes.  Where a token of each ends at the same byte, the
sequences can be cut; the pieces between neighbouring cuts are the smallest groups of
tokens that stand for each other.  Cuts are found by divide and conquer: the common end
nearest to the middle of an interval, looked up by bisection, splits it in two, and an
interval without a common end inside is a group.

Both tokenizers also end a token before every space or line break that follows other text,
so equal words always fall into equal groups.  Each task aligns a word when it first meets
it and keeps the result in a bounded table.

Every pair of ids in a group is a link.  In how many documents of the corpus a pair is
linked tells real counterparts from chance: ``add_support`` counts the pairs in Spark and
brings the counts back to the documents.
"""

from __future__ import annotations

import json
import re
from array import array
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.pieces import MARKER, without_prefix, words_are_independent
from reelhouse.session import materialize

# How byte-level vocabularies split a text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A word with the white space before it; a space or line break after other text begins one.
_WORD = re.compile(r"\s+\S*(?:[^\S \n]\s*\S*)*")
TABLE_WORDS = 400_000
KEPT_CHARS = 64
# Support tables up to this many pairs, about 100 MB in memory, go to every executor.
BROADCAST_PAIRS = 2_000_000

# Rows that a task hands over at a time; their links may be many times as long as the texts.
OUTPUT_ROWS = 500

_FIGURES = ["n_a", "n_b", "n_groups", "n_links"]
_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links array<struct<a:int,b:int,times:long>>"


def byte_level_encoding(tokenizer_json: bytes) -> tiktoken.Encoding:
    """The encoder of a byte-level BPE file; its special tokens are plain text to it."""
    model = json.loads(tokenizer_json)["model"]
    # Printable bytes stand for themselves in such files, the others for letters from U+0100.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    ids = [model["vocab"][token] for token in merged]
    if ids != sorted(ids):
        raise ValueError("merges must be numbered in the order in which they apply")
    tokens = [*byte_of, *merged]
    ranks = {bytes(byte_of[c] for c in token): model["vocab"][token] for token in tokens}
    return tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _middle_cut(ends_a: list[int], ends_b: list[int], interval: tuple[int, int, int, int]) -> tuple[int, int] | None:
    """The common token end nearest to the middle of an interval, its own end excluded."""
    from_a, to_a, from_b, to_b = interval
    middle = (from_a + to_a) // 2
    for distance in range(to_a - middle + 1):
        for cut_a in (middle - distance, middle + distance):
            if from_a < cut_a < to_a:
                end = ends_a[cut_a - 1]
                at = bisect_left(ends_b, end, from_b, to_b - 1)
                if at < to_b - 1 and ends_b[at] == end:
                    return cut_a, at + 1
    return None


def shared_groups(ends_a: list[int], ends_b: list[int]) -> list[tuple[int, int]]:
    """Where the groups of two token sequences end, as numbers of tokens of both.

    The arguments are the byte offsets at which the tokens end; the last two are equal.
    """
    groups, waiting = [], [(0, len(ends_a), 0, len(ends_b))]
    while waiting:
        interval = from_a, to_a, from_b, to_b = waiting.pop()
        divisible = to_a - from_a > 1 and to_b - from_b > 1
        cut = _middle_cut(ends_a, ends_b, interval) if divisible else None
        if cut is None:
            groups.append((to_a, to_b))
        else:
            waiting += [(cut[0], to_a, cut[1], to_b), (from_a, cut[0], from_b, cut[1])]
    return groups


def _linked_pairs(ids_a: list[int], ids_b: list[int]) -> tuple[list[int], list[tuple[int, int]]]:
    """The pairs of a group, each packed into one number, and further occurrences of some."""
    if len(ids_a) * len(ids_b) <= 16:
        return [a << 32 | b for a in ids_a for b in ids_b], []
    # Long periodic texts can have huge groups of few different ids.
    times = {a << 32 | b: n * m for a, n in Counter(ids_a).items() for b, m in Counter(ids_b).items()}
    return list(times), [(pair, n - 1) for pair, n in times.items() if n > 1]


class _Aligner:
    """Alignments of texts, put together from those of their words."""

    def __init__(self, byte_model: bytes, piece_model: bytes, by_word: bool):
        first, second = byte_level_encoding(byte_model), without_prefix(piece_model)
        self.encode_a, self.encode_b = first.encode_ordinary, second.encode
        self.bytes_a = {first.encode_single_token(token): token for token in first.token_byte_values()}
        self.bytes_b = [
            bytes([int(piece[1:-1], 16)]) if second.is_byte(i) else piece.replace(MARKER, " ").encode()
            for i, piece in enumerate(map(second.id_to_piece, range(len(second))))
        ]
        self.names = list(map(str, range(max(first.n_vocab, len(second)))))
        self.words = _WORD.findall if by_word else lambda text: [text]
        self.table: dict[str, tuple] = {}

    def learn(self, words: list[str]) -> bool:
        """Align new words, given in the order of a text; false if their bytes do not come back."""
        joined = "".join(words)
        ids_a, ids_b = self.encode_a(joined), self.encode_b(joined)
        tokens_a, tokens_b = [self.bytes_a[i] for i in ids_a], [self.bytes_b[i] for i in ids_b]
        if not b"".join(tokens_a) == b"".join(tokens_b) == joined.encode():
            return False
        ends_a, ends_b = list(accumulate(map(len, tokens_a))), list(accumulate(map(len, tokens_b)))
        groups, cut_a, cut_b, name = iter(shared_groups(ends_a, ends_b)), 0, 0, self.names.__getitem__
        for word, word_end in zip(words, accumulate(len(word.encode()) for word in words)):
            first_a, first_b, texts, pairs, repeats, end = cut_a, cut_b, [], [], [], 0
            while end < word_end:
                from_a, from_b = cut_a, cut_b
                cut_a, cut_b = next(groups)
                end = ends_a[cut_a - 1]
                if cut_a - from_a == cut_b - from_b == 1:  # most groups
                    id_a, id_b = ids_a[from_a], ids_b[from_b]
                    texts.append(f"{id_a}|{id_b}")
                    pairs.append(id_a << 32 | id_b)
                    continue
                own_a, own_b = ids_a[from_a:cut_a], ids_b[from_b:cut_b]
                texts.append(f"{','.join(map(name, own_a))}|{','.join(map(name, own_b))}")
                linked, more = _linked_pairs(own_a, own_b)
                pairs += linked
                repeats += more
            self.table[word] = cut_a - first_a, cut_b - first_b, ";".join(texts), array("q", pairs).tobytes(), tuple(repeats)
        return True

    def align(self, text: str | None) -> tuple:
        """Figures, groups, and the distinct pairs of a text with their occurrences."""
        nothing = 0, 0, 0, 0, "", np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        if not text:
            return nothing
        if len(self.table) >= TABLE_WORDS:
            self.table.clear()
        words = self.words(" " + text)
        new = [word for word in dict.fromkeys(words) if word not in self.table]
        if new and not self.learn(new):
            return nothing
        n_a, n_b, texts, pairs, repeats = zip(*map(self.table.__getitem__, words))
        for word in new:
            if len(word) > KEPT_CHARS:
                del self.table[word]
        groups = ";".join(texts)
        distinct, times = np.unique(np.frombuffer(b"".join(pairs), dtype=np.int64), return_counts=True)
        for pair, more in chain.from_iterable(repeats):
            times[np.searchsorted(distinct, pair)] += more
        return sum(n_a), sum(n_b), groups.count("|"), int(times.sum()), groups, distinct, times


def align_tokens(docs: DataFrame, byte_model: bytes, piece_model: bytes) -> DataFrame:
    """The aligned tokens of a space and ``text`` in every document.

    ``byte_model`` is a byte-level BPE file (A), ``piece_model`` a SentencePiece model (B), which
    marks the first word by itself.  Returns ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``,
    of groups and of links, ``groups`` (the ids of A and B in each, such as ``7,8|5;9|6``), and
    ``links``, the distinct pairs with the times each occurs.

    Null and empty texts, and texts that a tokenizer does not give back byte by byte, have no
    tokens.  Repeated rows give equal results, and an empty table an empty one.
    """
    by_word = words_are_independent(piece_model)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _Aligner(byte_model, piece_model, by_word)
        for batch in batches:
            for start in range(0, len(batch), OUTPUT_ROWS):
                rows = batch.slice(start, OUTPUT_ROWS)
                *figures, groups, pairs, times = zip(*(aligner.align(text.as_py()) for text in rows["text"]))
                pair = np.concatenate(pairs)
                link = pa.StructArray.from_arrays(
                    [pa.array((pair >> 32).astype(np.int32)), pa.array(pair.astype(np.int32)), pa.array(np.concatenate(times))],
                    names=["a", "b", "times"],
                )
                ends = np.cumsum([0, *map(len, pairs)], dtype=np.int32)
                columns = [rows["doc_id"], *(pa.array(f, pa.int64()) for f in figures), pa.array(groups, pa.string())]
                names = ["doc_id", *_FIGURES, "groups", "links"]
                yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(ends, link)], names=names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(align, _SCHEMA)


def add_support(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` by what the whole table says about them.

    A pair's count is the number of rows in which it is linked.  ``n_best`` counts the links
    whose pair has the highest count of its first id, ties included; ``count_sum`` adds up the
    counts of all links.  Both are 0 for rows without links.  Columns of these names are replaced.
    """
    numbered = aligned.drop("n_best", "count_sum").withColumn("_row", F.monotonically_increasing_id())
    rows = materialize(numbered, "token-links")
    links = rows.select("_row", F.explode("links").alias("link")).select("_row", "link.*")
    counts = links.groupBy("a", "b").agg(F.count(F.lit(1)).alias("count"))
    highest = F.max("count").over(Window.partitionBy("a"))
    support = materialize(counts.withColumn("is_best", F.col("count") == highest), "token-pair-support")
    if support.count() <= BROADCAST_PAIRS:
        support = F.broadcast(support)
    sums = links.join(support, ["a", "b"]).groupBy("_row").agg(
        F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"),
    )
    joined = rows.drop("links").join(sums, "_row", "left").drop("_row")
    return joined.fillna(0, ["n_best", "count_sum"])
