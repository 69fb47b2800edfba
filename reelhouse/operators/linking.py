"""Linking title ids that are the same work listed more than once.

Two ids are linked when rows of each carry the same IMDb id; groups are the connected
components of those links, however long the chains.

Each IMDb id first links its titles to the smallest of them (a star per IMDb id, so
an IMDb id shared by very many titles never produces all its pairs).  Components of
that id graph are then found with the alternating *large-star* and *small-star*
operations (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014):

* large-star: every node u links each larger neighbour to m(u), the smallest of u and
  its neighbours;
* small-star: every node u links each smaller neighbour, and itself, to m(u).

Both keep the components and shrink every component towards a star around its
smallest id; the number of rounds grows with the logarithm of the component size, not
with the length of the longest chain.  Each step is one aggregate (the minimum
neighbour, combined map-side) and one join, and each round ends in a reliable
checkpoint to the shared folder, which cuts the lineage and survives executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import ensure_checkpoint_dir


def _both_ways(pairs: DataFrame) -> DataFrame:
    """Undirected edges as (u, v) rows in both directions, no self-loops, distinct."""
    forward = pairs.select(F.col("a").alias("u"), F.col("b").alias("v"))
    backward = pairs.select(F.col("b").alias("u"), F.col("a").alias("v"))
    return forward.unionByName(backward).where(F.col("u") != F.col("v")).distinct()


def _min_neighbour(edges: DataFrame) -> DataFrame:
    """m(u) = the smallest of u and its neighbours."""
    return edges.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    m = _min_neighbour(edges)
    linked = edges.join(m, "u").where(F.col("v") > F.col("u"))
    return _both_ways(linked.select(F.col("v").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    m = _min_neighbour(edges)
    smaller = edges.join(m, "u").where(F.col("v") < F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b"))
    itself = m.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return _both_ways(smaller.unionByName(itself))


def link_ids(records: DataFrame) -> DataFrame:
    """``id, group_id, group_size`` for every distinct id of the records."""
    spark = records.sparkSession
    ensure_checkpoint_dir(spark)
    nodes = records.select("id").distinct()
    pairs = records.where(F.col("imdb_id").isNotNull()).select("id", "imdb_id").distinct()
    hubs = pairs.groupBy("imdb_id").agg(F.min("id").alias("hub"))
    edges = _both_ways(pairs.join(hubs, "imdb_id").select(F.col("id").alias("a"), F.col("hub").alias("b"))).checkpoint()
    while True:
        updated = _small_star(_large_star(edges)).checkpoint()
        # Both edge sets are distinct rows; they are equal when a full outer join on the
        # whole edge finds no row missing on either side (one job, stops at the first).
        old = edges.select("u", "v", F.lit(True).alias("_old"))
        new = updated.select("u", "v", F.lit(True).alias("_new"))
        differs = old.join(new, ["u", "v"], "full_outer").where(F.col("_old").isNull() | F.col("_new").isNull())
        same = differs.limit(1).count() == 0
        edges = updated
        if same:
            break
    labels = nodes.join(_min_neighbour(edges).withColumnRenamed("u", "id"), "id", "left").select(
        "id", F.coalesce("m", "id").alias("group_id")
    )
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "group_id").select("id", "group_id", "group_size")
