"""Answering viewer profiles that arrive as a stream.

The title side of the recommender (the catalog columns that filters and rankings read) is
written once per run.  Profiles pass a streaming
de-duplication on ``profile_id`` (its state lives in the checkpoint, so a restarted
query still answers each profile once); each micro-batch then prepares only its own
profiles, is answered against that title index, and is appended to
``answers/batch_id=N``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelhouse.operators.recommend import index_titles, recommend_indexed
from reelhouse.streaming.common import batch_folder, read_table_stream, run_until_caught_up

ANSWERS_SCHEMA = T.StructType(
    [
        T.StructField("profile_id", T.LongType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("id", T.StringType()),
        T.StructField("nb_genre", T.IntegerType()),
        T.StructField("imdb_score", T.DoubleType()),
    ]
)


def start_profile_answers(
    spark: SparkSession,
    base_dir: str,
    catalog_path: str,
    table_dir: str,
    checkpoint_dir: str,
    k: int = 10,
    max_files_per_trigger: int | None = None,
) -> None:
    """Answer every profile of ``base_dir`` not answered before, until caught up."""
    profiles = read_table_stream(spark, base_dir, "viewer_profiles", max_files_per_trigger).dropDuplicates(["profile_id"])
    # Built by the first micro-batch of this run, then reused; a run that finds no new
    # profiles never builds it.
    index: list = []

    def answer(batch: DataFrame, batch_id: int) -> None:
        if not index:
            index.append(index_titles(spark.read.parquet(catalog_path)))
        recommend_indexed(index[0], batch, k).write.mode("overwrite").parquet(batch_folder(f"{table_dir}/answers", batch_id))

    run_until_caught_up(profiles.writeStream.foreachBatch(answer).option("checkpointLocation", checkpoint_dir))


def read_answers(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(ANSWERS_SCHEMA).parquet(f"{table_dir}/answers").select(*ANSWERS_SCHEMA.fieldNames())
