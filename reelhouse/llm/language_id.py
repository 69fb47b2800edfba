"""Identifying languages by compression.

Each language is represented by a dictionary of raw text.  A document is cut into blocks
of ``BLOCK`` bytes, every block is compressed with the dictionary of each language, and the
language with the smallest total wins: text compresses best next to text of its own kind.
Blocks keep the dictionary in reach, so a long document is judged over its whole length
and not only where the compressor has not yet seen enough of the document itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bounds of the dictionaries: documents per language, characters of each, bytes in all.
SAMPLE_DOCS = 200
SAMPLE_CHARS = 1000
DICTIONARY_BYTES = 128 * 1024
BLOCK = 4096
LEVEL = 5
MIN_MARGIN = 0.02
UNKNOWN = "und"


def letters_only(text: str) -> str:
    """The words of a text in lower case, without digits and symbols, one space between them."""
    return re.sub(r"[\W\d_]+", " ", text.lower()).strip()


def fit_dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """Language -> raw text, most frequent language first, from a bounded sample of rows with ``doc_id``, ``text`` and ``lang``.

    At most ``SAMPLE_DOCS`` documents of each language, chosen by hash, reach the driver,
    each with a piece of at most ``SAMPLE_CHARS`` characters from a place chosen by hash.
    """
    place = 1 + F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", "piece")
    sample = (
        labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0))
        .select("lang", "doc_id", F.substring("text", place.cast("int"), F.lit(SAMPLE_CHARS)).alias("piece"))
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= SAMPLE_DOCS)
        .toPandas()
        .sort_values(["lang", "place"])
    )
    frequent = labelled.where(F.col("lang").isNotNull()).groupBy("lang").count().orderBy(F.desc("count"), "lang")
    texts = {
        row["lang"]: " ".join(map(letters_only, sample.loc[sample["lang"] == row["lang"], "piece"])).encode()
        for row in frequent.collect()
    }
    return {lang: text[-DICTIONARY_BYTES:] for lang, text in texts.items() if text}


def _predictor(dictionaries: dict[str, bytes]):
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compress = {}
        for rank, (lang, raw) in enumerate(dictionaries.items()):
            dictionary = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=LEVEL)
            frame = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
            compress[rank, lang] = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, **frame).compress
        for texts in batches:
            found = []
            for text in texts:
                plain = letters_only(text) if text else ""
                if not compress or not any(map(str.isalpha, plain)):  # fractions and raised digits are no letters
                    found.append((UNKNOWN, 0.0, False))
                    continue
                data = plain.encode()
                blocks = [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)]
                # Equal sizes, as very short texts may have, go to the more frequent language.
                sizes = sorted((sum(len(squeeze(block)) for block in blocks), lang) for lang, squeeze in compress.items())
                best, (_, lang) = sizes[0]
                margin = 1 - best / sizes[1][0] if len(sizes) > 1 else 1.0
                found.append((lang, min(1.0, 0.5 + 2 * margin), margin >= MIN_MARGIN))
            yield pd.DataFrame(found, columns=["lang", "score", "reliable"])

    return predict


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """The columns of ``docs`` with ``lang_pred``, ``score`` and ``reliable``.

    ``lang_pred`` is the best language, ``score`` grows from 0.5 with its lead over the second
    best and ``reliable`` is false when that lead is narrow.  A text that is null or has no
    letter gets ``und`` with score 0.  Existing columns of these names are replaced;
    repeated rows get equal results and an empty table an empty one.
    """
    added = ["lang_pred", "score", "reliable"]
    predict = F.pandas_udf(_predictor(dictionaries), "lang string, score double, reliable boolean")
    rows = docs.drop(*added).select(F.struct("*").alias("row"), "text").withColumn("found", predict("text"))
    return rows.select(
        "row.*", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"), F.col("found.reliable").alias("reliable")
    )
