"""Encoding texts with a SentencePiece model, and decoding them again.

A byte-pair model marks every space and merges neighbouring pieces.  Where no piece of its
vocabulary reaches from a word into the marker of the next, words never influence each
other.  A text can then be cut before its markers and each distinct marked word segmented
once: every task keeps a table from words to ids and joins the ids back in the order of the
text.  Most words of a corpus repeat, so few are segmented.  The table is bounded, and long
words are not kept in it; both only cost a repeated segmentation.  Models that do not allow
the cut are applied to whole texts.

Encoded texts are binary columns of little-endian unsigned 32-bit ids, the form in which
training jobs map token files into memory.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

MARKER = "▁"
TABLE_WORDS = 100_000
KEPT_CHARS = 64

# A word with the white space before it.
_MARKED_WORD = re.compile(r"[ \n]+[^ \n]*")


def read_model(path: str) -> bytes:
    """A tokenizer file, read where the job is planned; tasks receive its bytes."""
    with open(path, "rb") as file:
        return file.read()


def _pack(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


def without_prefix(model: bytes) -> SentencePieceProcessor:
    """The model without the marker it puts before a text: words then carry their own."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    proto.normalizer_spec.add_dummy_prefix = False
    return SentencePieceProcessor(model_proto=proto.SerializeToString())


def words_are_independent(model: bytes) -> bool:
    """Whether texts may be cut before spaces and line breaks."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    rules, kinds = proto.normalizer_spec, sentencepiece_model_pb2.TrainerSpec
    plain = rules.name == "identity" and rules.add_dummy_prefix and not rules.remove_extra_whitespaces
    crossing = re.compile(rf"[^{MARKER}]{MARKER}|\n")
    return plain and proto.trainer_spec.model_type == kinds.BPE and not any(crossing.search(p.piece) for p in proto.pieces)


class _WordTable(dict):
    """Packed ids by marked word, segmented at the first use."""

    def __init__(self, processor: SentencePieceProcessor):
        self.encode = processor.encode

    def __missing__(self, word: str) -> bytes:
        ids = _pack(self.encode(word))
        if len(word) <= KEPT_CHARS:
            if len(self) >= TABLE_WORDS:
                self.clear()
            self[word] = ids
        return ids


def _encoder(model: bytes, by_word: bool) -> Callable[[str | None], bytes]:
    """A function from a text to its packed ids between the begin and end ids."""
    whole = SentencePieceProcessor(model_proto=model)
    begin, end = _pack([whole.bos_id()]), _pack([whole.eos_id()])
    table = _WordTable(without_prefix(model)) if by_word else None

    def encode(text: str | None) -> bytes:
        if not text:
            return begin + end
        if table is None:
            return begin + _pack(whole.encode(text)) + end
        # The marker character itself reads as a space.
        words = _MARKED_WORD.finditer(" " + text.replace(MARKER, " "))
        return b"".join([begin, *(table[word.group()] for word in words), end])

    return encode


def _decode(processor: SentencePieceProcessor, packed: bytes | None) -> str | None:
    return None if packed is None else processor.decode(np.frombuffer(packed, dtype="<u4").tolist())


def encode_texts(text: Column, model: bytes) -> Column:
    """The ids of each text between the begin and end ids, packed.

    Equals the library's own encoding of the whole text.  A null text counts as empty and
    has just the two outer ids.
    """
    by_word = words_are_independent(model)

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ids = _encoder(model, by_word)
        for texts in batches:
            yield pd.Series([ids(text) for text in texts], dtype=object)

    return F.pandas_udf(encode, "binary")(text)


def decode_texts(ids: Column, model: bytes) -> Column:
    """The text of packed ids; null for null."""

    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        processor = SentencePieceProcessor(model_proto=model)
        for packed in batches:
            yield pd.Series([_decode(processor, p) for p in packed], dtype=object)

    return F.pandas_udf(decode, "string")(ids)


def round_trip(docs: DataFrame, model: bytes) -> DataFrame:
    """The columns of ``docs`` with ``piece_ids``, the packed ids of ``text``, and ``decoded``.

    Columns of these names are replaced.  Repeated rows give equal results, and an empty
    table an empty one.  Both steps share one Python process per task, which halves the
    memory that they need beside the JVM.
    """
    by_word = words_are_independent(model)

    def code(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encode, processor = _encoder(model, by_word), SentencePieceProcessor(model_proto=model)
        for texts in batches:
            packed = [encode(text) for text in texts]
            yield pd.DataFrame({"piece_ids": packed, "decoded": [_decode(processor, p) for p in packed]}, dtype=object)

    coded = docs.withColumn("_coded", F.pandas_udf(code, "piece_ids binary, decoded string")(F.col("text")))
    return coded.withColumns({name: F.col("_coded")[name] for name in ("piece_ids", "decoded")}).drop("_coded")
