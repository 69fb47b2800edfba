"""Streaming repair of export lines into a repaired-records table.

Lines of each export file arrive over time, in any order.  A stored record is keyed by its
file and its start line, which later lines do not shift; the lines before a file's first
start form the record with start line -1.  Each micro-batch:

1. stores its lines in ``lines/batch_id=N``;
2. finds the records that its lines touch: the record that each line falls into, and for a
   new start line also the record that it cuts in two;
3. rebuilds only those from the stored lines and appends them to ``records/batch_id=N``.

``read_repaired`` takes the newest version of every record and numbers the records, which
gives exactly the rows of a batch repair of all lines that have arrived.

Batch N reads the lines of batches up to N and writes only its own folders, so a replay after
a failure rewrites them with identical content: no record is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.operators.repair import START_PREFIX, assemble_records, number_lines
from reelhouse.sources.tables import EXPORT_LINES_SCHEMA
from reelhouse.streaming.common import (
    batch_folder,
    latest_emission,
    read_batches,
    read_table_stream,
    run_until_caught_up,
)

HEADER_START = -1
RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("start_line", T.LongType()),
        T.StructField("record", T.StringType()),
        T.StructField("n_lines", T.IntegerType()),
    ]
)


def process_batch(spark: SparkSession, lines: DataFrame, table_dir: str, batch_id: int) -> None:
    """Store one micro-batch of lines and rebuild the records that it touches."""
    lines.select("file_name", "line_no", "line").write.mode("overwrite").parquet(batch_folder(f"{table_dir}/lines", batch_id))
    stored = read_batches(spark, f"{table_dir}/lines", EXPORT_LINES_SCHEMA).where(F.col("batch_id") <= batch_id)
    changed_files = stored.where(F.col("batch_id") == batch_id).select("file_name").distinct()
    numbered = number_lines(stored.join(changed_files, "file_name", "left_semi"), START_PREFIX)
    arrived = numbered.where(F.col("batch_id") == batch_id)
    cut = F.when(F.col("is_start"), F.array(F.col("record_no"), F.col("record_no") - 1)).otherwise(F.array("record_no"))
    touched = arrived.select("file_name", F.explode(cut).alias("record_no")).distinct()
    rebuilt = numbered.join(touched, ["file_name", "record_no"], "left_semi")
    starts = rebuilt.groupBy("file_name", "record_no").agg(F.min("line_no").alias("first_line"))
    start_line = F.when(F.col("record_no") > 0, F.col("first_line")).otherwise(F.lit(HEADER_START))
    # A touched record without lines is a header that an earlier start line has taken over.
    records = (
        touched.join(starts, ["file_name", "record_no"], "left")
        .join(assemble_records(rebuilt), ["file_name", "record_no"], "left")
        .select(
            "file_name",
            start_line.cast("long").alias("start_line"),
            F.coalesce("record", F.lit("")).alias("record"),
            F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        )
    )
    records.write.mode("overwrite").parquet(batch_folder(f"{table_dir}/records", batch_id))


def start_export_ingest(
    spark: SparkSession, base_dir: str, table_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> None:
    """Run the ingest stream over the export lines of ``base_dir`` until caught up."""
    lines = read_table_stream(spark, base_dir, "export_lines", max_files_per_trigger)

    def fold(batch: DataFrame, batch_id: int) -> None:
        process_batch(spark, batch, table_dir, batch_id)

    run_until_caught_up(lines.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint_dir))


def read_repaired(spark: SparkSession, table_dir: str) -> DataFrame:
    """``file_name, record_no, record, n_lines`` of every non-empty record so far."""
    records = latest_emission(read_batches(spark, f"{table_dir}/records", RECORDS_SCHEMA), ["file_name", "start_line"])
    # Numbering needs one line per record, a start line for all but the header.
    marker = F.when(F.col("start_line") != HEADER_START, F.lit("tm")).otherwise(F.lit(""))
    numbered = number_lines(records.withColumn("line", marker), START_PREFIX, order_col="start_line")
    return numbered.where(F.col("record") != "").select("file_name", "record_no", "record", "n_lines")
