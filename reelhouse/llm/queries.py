"""The text operators applied to the tables of a folder.

Each function takes a session and the folder that holds ``documents.parquet``,
``pages.parquet``, ``benchmark.parquet`` and ``labels.parquet``, and returns one compact row
per document or page: counts, decisions and digests instead of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import (
    benchmark_leaks,
    filter_audit,
    language_id,
    line_dedup,
    near_duplicates,
    page_text,
    personal_data,
    pieces,
    quality_rules,
    secret_scan,
    source_mix,
    token_alignment,
)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of the spans, comma-joined."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Emails, addresses, card and phone numbers and other personal data in every document."""
    found = personal_data.find_personal_data(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    spans = F.col("personal_data")
    base = F.filter(spans, lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    return found.select(
        "doc_id",
        *[_count(spans, kind).alias(f"n_{kind}") for kind in personal_data.BASE_KINDS],
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(spans).alias("spans"),
    )


def quality_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word and line figures, rule results and the kept flag of every document."""
    trusted = quality_rules.trusted_ids(read_table(spark, base_dir, "labels"))
    judged = quality_rules.judge_quality(read_table(spark, base_dir, "documents").select("doc_id", "text"), trusted)
    return judged.drop("text")


def shared_line_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines dropped per document because many documents share them, and a digest of the rest."""
    kept = line_dedup.drop_shared_lines(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones.

    Documents whose ``crc32(doc_id)`` leaves the remainder 1 modulo 3 are held out.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    dictionaries = language_id.fit_dictionaries(docs.where(~held_out & F.col("doc_id").isNotNull()))
    found = language_id.identify_language(docs.select("doc_id", "text"), dictionaries)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "reliable")


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that contain a benchmark question, reworded numbers and names included."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return benchmark_leaks.find_leaks(docs, read_table(spark, base_dir, "benchmark")).drop("text_hash")


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article text of every web page."""
    found = page_text.extract_main_text(read_table(spark, base_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of every document among those that share at least 80% of their word pairs."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicate_groups(docs, shingle_words=2)


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assigned passwords and tokens, access keys, long hex strings and service tokens."""
    found = secret_scan.find_secrets(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    spans, kinds = F.col("secrets"), [rule.kind for rule in secret_scan.BASE_RULES]
    return found.select(
        "doc_id",
        *[_count(spans, kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(_listed(F.filter(spans, lambda s: s["kind"].isin(*kinds))), 256).alias("base_sha256"),
        _listed(spans).alias("spans"),
    )


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document the weighted mix of sources takes."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "source")
    mixed = source_mix.mix_sources(docs, source_mix.label_weights(read_table(spark, base_dir, "labels")))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five document filters remove in each of their 120 orders, per source."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "source")
    return filter_audit.audit_filters(docs, read_table(spark, base_dir, "labels"))


def _tokenizer(name: str, folder: str | None) -> bytes:
    return pieces.read_model(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def token_alignments(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary correspond in every document.

    The tokenizers lie in ``tokenizer_dir``, by default the folder named by ``TOKENIZER_DIR``.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    models = [_tokenizer(name, tokenizer_dir) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = token_alignment.align_tokens(docs, *models)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return token_alignment.add_support(aligned.withColumn("groups_sha256", digest).drop("groups"))


def piece_round_trips(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """SentencePiece ids of every document and the text they decode to, as digests.

    The model lies in ``tokenizer_dir``, by default the folder named by ``TOKENIZER_DIR``.
    """
    model = _tokenizer("piece_bpe_32k.model", tokenizer_dir)
    coded = pieces.round_trip(read_table(spark, base_dir, "documents").select("doc_id", "text"), model)
    return coded.select(
        "doc_id",
        (F.octet_length("piece_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("piece_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
