"""Sorts, top-k and per-group top-k.

Top-k is written as ``row_number() <= k``.  Spark plans it with a partial
``WindowGroupLimit`` before the exchange, so each task ships at most ``k`` rows per
group and a hot group (one genre holding a third of all titles) cannot overload a task.

``with_global_position`` numbers rows in a total order without pulling them into one
partition: a range-partitioned sort, a per-partition count, and a prefix sum over the
(few) partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import materialize


def score_order() -> list[Column]:
    """Best score first, unknown scores last, then id."""
    return [F.col("score").desc_nulls_last(), F.col("id").asc()]


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered from 1."""
    w = Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k_per_group(
    df: DataFrame, group: Sequence[str | Column], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group, numbered from 1."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def with_global_position(df: DataFrame, order: Sequence[Column], col: str = "position") -> DataFrame:
    """Add a 1-based position in a total ``order`` (which must have no ties).

    Rows are range-partitioned and sorted, tagged with their partition and local index,
    and written once to the shared folder; the per-partition counts and the final
    numbering both read that one copy, so they always agree.
    """
    ranged = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")),
        "global-position",
    )
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    # One row per partition: a bounded, safe broadcast.
    local_index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(col, F.col("_offset") + local_index + 1)
        .drop("_pid", "_mid", "_offset")
    )


def top_by_score(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-scored rows, unknown scores last, ties by id."""
    return top_k(df, score_order(), k)


def top_by_match(df: DataFrame, k: int = 10) -> DataFrame:
    """Most matched genres first (``nb_genre``), then best score, then id."""
    return top_k(df, [F.col("nb_genre").desc()] + score_order(), k)


def first_n(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows with the smallest ids: the unranked list or a preview."""
    return top_k(df, [F.col("id").asc()], k)
