"""The current-catalog table: newest version per title id, merged batch by batch.

Merging a batch writes its newest row per id to a folder of changes.  ``compact`` folds the
changes into a new snapshot that holds one row per id, and later changes go to a folder of
the next generation.  Reading takes the newest row per id over the snapshot and the changes
made since.  Because "newest per id" is associative, commutative and idempotent:

* batches may arrive in any order, and older exports arriving late never win;
* merging a batch again changes nothing, before or after a compaction;
* the cost of a merge grows with the batch, not with the table.

A compaction counts once it is recorded in the folder ``compactions``; one that stopped
halfway is simply run again.  Earlier snapshots stay, so running readers are not disturbed.
Merges and compactions belong to one writer, which runs them one after the other.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.operators.catalog import latest_versions
from reelhouse.sources.tables import TITLE_RECORDS_SCHEMA


class CurrentCatalogTable:
    """A title table keyed by id where the newest export of each title wins."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType = TITLE_RECORDS_SCHEMA):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _stored(self, folder: str, schema: T.StructType | str) -> DataFrame:
        """The rows of a folder of the table; none when nothing was written there."""
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/{folder}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def generation(self) -> int:
        """How many compactions are complete."""
        return self._stored("compactions", "generation long").agg(F.max("generation")).first()[0] or 0

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Merge one batch of title rows; safe to repeat with the same ``batch_id``."""
        latest_versions(rows.select(*self.schema.fieldNames())).write.mode("overwrite").parquet(
            f"{self.path}/changes/generation={self.generation()}/batch_id={batch_id}"
        )

    def snapshot(self) -> DataFrame:
        """The table as of the last compaction: one stored row per id."""
        return self._stored(f"snapshots/generation={self.generation()}", self.schema)

    def changes(self) -> DataFrame:
        """The rows merged since the last compaction."""
        return self._stored(f"changes/generation={self.generation()}", self.schema).select(*self.schema.fieldNames())

    def read(self) -> DataFrame:
        """The current table: one row per id, its newest version."""
        return latest_versions(self.snapshot().union(self.changes()))

    def compact(self) -> None:
        """Store the current table as a new snapshot, which readers use from then on."""
        following = self.generation() + 1
        self.read().write.mode("overwrite").parquet(f"{self.path}/snapshots/generation={following}")
        done = self.spark.range(following, following + 1, numPartitions=1).toDF("generation")
        done.write.mode("append").parquet(f"{self.path}/compactions")
