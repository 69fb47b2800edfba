"""The whole pipeline on odd and empty tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture
def folder(spark, sf0001, tmp_path):
    """A folder of tables; returns a function that writes its documents."""
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")

    def with_documents(docs):
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        return str(tmp_path)

    return with_documents


def test_emptied_copies_stay_out_of_the_mix(spark, sf0001, folder):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    labels = spark.read.parquet(f"{sf0001}/labels.parquet").where("quality = 1")
    good = docs.join(labels, "doc_id", "left_semi").where("n_chars > 1500").orderBy("doc_id").limit(1)
    copies = good.withColumn("doc_id", F.explode(F.sequence(F.lit(9001), F.lit(9006))))
    # Made-up odd rows: nulls in every column, no text, white space only, a repeated row.
    odd = spark.createDataFrame([(None,) * 5, (9100, None, "en", None, None), (9101, "", None, "src0", 0), (9102, " \n\t", "en", "src1", 3)], docs.schema)
    mix = corpus_pipeline.run(spark, folder(docs.unionByName(copies).unionByName(odd).unionByName(copies.limit(1)))).cache()
    assert mix.count() > 20
    assert mix.where("text IS NULL OR text RLIKE '^[ \\\\n\\\\t]*$' OR size = 0").count() == 0
    assert mix.where("doc_id >= 9100").count() == 0
    mix.unpersist()


def test_empty_documents_table(spark, sf0001, folder):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    mix = corpus_pipeline.run(spark, folder(docs))
    assert mix.count() == 0 and mix.columns[: len(docs.columns)] == docs.columns
