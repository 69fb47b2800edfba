"""Shared pieces of the streaming jobs.

Every streaming job reads a table folder with an explicit schema, keeps its progress
in a checkpoint location, and writes through ``foreachBatch`` into folders keyed by
micro-batch id.  A batch that is replayed after a failure rewrites exactly its own
folder with the same content, so replays never duplicate or lose rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.sources.tables import SCHEMAS


def read_table_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table of ``base_dir`` as a stream of new files, with the table's explicit schema.

    New files ``<name>*.parquet``, and new part files in folders of that name, are picked up
    as they appear.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{base_dir}/{name}*.parquet")


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """All batch folders under ``root`` with their ``batch_id`` column."""
    from pyspark.sql import types as T

    with_batch = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(with_batch).parquet(root)


def latest_emission(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row written by the greatest batch id (an update-mode changelog)."""
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "batch_id")


def run_until_caught_up(writer) -> None:
    """Start a query that processes all available input, then stops."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
