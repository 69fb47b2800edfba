"""Inputs shared by the named jobs: the current catalog of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators.catalog import current_catalog
from reelhouse.sources.tables import read_title_records


def load_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current catalog (newest version per id) with typed feature columns."""
    return current_catalog(read_title_records(spark, base_dir))
