"""Dropping long lines that many documents share.

Every line of at least ``min_chars`` characters has a key: the line without ASCII white
space at both ends, in ASCII lower case.  The operator explodes the keys of all texts,
hashes them to 128 bits, counts the distinct documents of each hash and drops every line
whose key occurs in at least ``min_docs`` documents, except in the document with the
largest id that holds it.  The other lines return to their places.

Only hashes and positions are shuffled for counting, each key first reduced to one row
per document and then to partial counts, so a line found in a third of all documents is
no hot key.  The text itself is shuffled once, to meet the positions to drop.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import materialize

MIN_CHARS = 40
MIN_DOCS = 5
SPACE = " \t\n\v\f\r"
_LINES = "doc_id long, text_hash long, position int, key binary"


def _long_lines(min_chars: int):
    def explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, hashes, positions, keys = [], [], [], []
            for doc_id, text_hash, text in zip(batch["doc_id"], batch["text_hash"], batch["text"]):
                for position, line in enumerate(text.split("\n")):
                    if len(line) < min_chars:
                        continue
                    line = line.strip(SPACE)
                    if len(line) >= min_chars:
                        ids.append(None if pd.isna(doc_id) else int(doc_id))
                        hashes.append(text_hash)
                        positions.append(position)
                        keys.append(xxhash.xxh3_128_digest(line.encode().lower()))  # bytes: ASCII letters only
            yield pd.DataFrame(
                {"doc_id": pd.array(ids, dtype="Int64"), "text_hash": hashes, "position": positions, "key": keys}
            )

    return explode


def shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``doc_id, text_hash, positions`` of the rows that lose lines, positions from 0."""
    texts = docs.where(F.length("text") >= min_chars).select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    lines = texts.mapInPandas(_long_lines(min_chars), _LINES)
    per_doc = lines.groupBy("key", "doc_id").agg(F.lit(1).alias("one"))
    shared = (
        per_doc.groupBy("key")
        .agg(F.count(F.lit(1)).alias("docs"), F.max("doc_id").alias("keeper"))
        .where(F.col("docs") >= min_docs)
    )
    # As a written table its size is known: a small one is broadcast, and no common line gathers in one task.
    dropped = lines.join(materialize(shared, "shared-lines"), "key").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    # Repeated rows name the same positions more than once.
    return dropped.groupBy("doc_id", "text_hash").agg(F.collect_set("position").alias("positions"))


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """The columns of ``docs`` with ``text`` reduced to the kept lines.

    Adds ``n_lines`` (before dropping) and ``n_dropped``; columns of ``docs`` with these
    names are replaced.  A null or empty text is one empty line and stays empty.  Rows
    without ``doc_id`` count as one document, smaller than all others.  Repeated rows
    count once and lose the same lines; an empty table gives an empty result.
    """
    drops = shared_lines(docs, min_chars, min_docs).select(
        F.col("doc_id").alias("drop_id"), F.col("text_hash").alias("drop_hash"), F.col("positions").alias("drop_positions")
    )
    rows = docs.drop("n_lines", "n_dropped").withColumn("text", F.coalesce("text", F.lit("")))
    row = rows.select(F.struct("*").alias("row"), F.xxhash64("text").alias("row_hash"))
    met = row.join(drops, F.col("row.doc_id").eqNullSafe(F.col("drop_id")) & (F.col("row_hash") == F.col("drop_hash")), "left")
    lines = F.split("row.text", "\n")
    kept = F.filter(lines, lambda line, i: ~F.array_contains("drop_positions", i))
    text = F.when(F.col("drop_positions").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    return met.select(
        *[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in rows.columns],
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("drop_positions"), F.lit(0)).cast("long").alias("n_dropped"),
    )
