"""Streaming maintenance of the current catalog and of export-day counts.

``start_catalog_upsert`` keeps the current catalog from a stream of loaded title
records: every micro-batch is merged into a ``CurrentCatalogTable`` under its batch id.
Late rows from older exports never win, repeated rows change nothing, and a replayed
batch changes nothing.  A run that leaves changes ends with a compaction to one stored row
per id; a restart without new input writes nothing.

``start_daily_type_counts`` keeps distinct (id, source_file) counts per UTC export day
and type: a streaming de-duplication on (id, source_file) feeds a streaming count in
update mode.  Late rows still update their day, so the de-duplication state is not
bounded by a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.sources.catalog_table import CurrentCatalogTable
from reelhouse.streaming.common import batch_folder, latest_emission, read_batches, read_table_stream, run_until_caught_up


def start_catalog_upsert(
    spark: SparkSession, base_dir: str, table_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> None:
    """Run the upsert stream over the title records of ``base_dir`` until caught up."""
    records = read_table_stream(spark, base_dir, "title_records", max_files_per_trigger)
    table = CurrentCatalogTable(spark, table_dir)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id)

    run_until_caught_up(
        records.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint_dir)
    )
    if not table.changes().isEmpty():
        table.compact()


def read_current_catalog(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current catalog: the newest row per id, as the last complete run stored it."""
    return CurrentCatalogTable(spark, table_dir).snapshot()


def utc_day(ts: F.Column) -> F.Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


DAILY_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("export_day", T.DateType()),
        T.StructField("type", T.StringType()),
        T.StructField("n_versions", T.LongType()),
    ]
)


def start_daily_type_counts(
    spark: SparkSession, base_dir: str, table_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> None:
    """Run the export-day count stream over ``base_dir`` until caught up."""
    records = read_table_stream(spark, base_dir, "title_records", max_files_per_trigger)
    counts = (
        records.select("id", "source_file", "type", "exported_at")
        .dropDuplicates(["id", "source_file"])
        .groupBy(utc_day(F.col("exported_at")).alias("export_day"), "type")
        .agg(F.count(F.lit(1)).alias("n_versions"))
    )

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(f"{table_dir}/changes", batch_id))

    run_until_caught_up(
        counts.writeStream.outputMode("update").foreachBatch(save).option("checkpointLocation", checkpoint_dir)
    )


def read_daily_type_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    changes = read_batches(spark, f"{table_dir}/changes", DAILY_COUNTS_SCHEMA)
    return latest_emission(changes, ["export_day", "type"])
