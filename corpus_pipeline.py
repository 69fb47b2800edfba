"""From crawled documents to a training mix.

``STAGES`` names the steps in order.  Each takes the session, the documents that the step
before it left and the folder with the other tables, and returns the documents that remain,
with the columns of ``documents``; the last adds how often the mix takes each one.  Every
result is written to the shared folder before the next step reads it, so a lost executor
costs at most one step.

Rows without text or ``doc_id`` and repeated rows are handled as the operators' docstrings say.
Texts too short for the quality rules go in the first step, so only documents with words can
reach the mix.  An empty table passes through all steps and stays empty.

    python -c "import corpus_pipeline, pyspark.sql as s; corpus_pipeline.run(s.SparkSession.builder.getOrCreate(), '/data')"
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import benchmark_leaks, line_dedup, near_duplicates, quality_rules, source_mix
from reelhouse.llm.queries import read_table
from reelhouse.session import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    trusted = quality_rules.trusted_ids(read_table(spark, sf_dir, "labels"))
    return quality_rules.judge_quality(docs, trusted).where("kept").select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the long lines that many of them share; those left without a word go."""
    kept = line_dedup.drop_shared_lines(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark question."""
    leaks = benchmark_leaks.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    leaked = leaks.select(F.col("doc_id").alias("leaked_id"), F.col("text_hash").alias("leaked_hash")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("leaked_id")) & (F.xxhash64("text") == F.col("leaked_hash"))
    return docs.join(leaked, same, "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix, with ``copies``, the number of times each is taken."""
    weights = source_mix.label_weights(read_table(spark, sf_dir, "labels"))
    return source_mix.mix_sources(docs, weights).where("copies > 0").select(*docs.columns, "size", "copies")


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "corpus-pipeline")
    return docs
