"""Titles with similar genre sets (Jaccard similarity), top five per title.

Comparing every title with every other title, or every pair of titles sharing a genre,
grows with the square of the catalog and of its biggest genre.  This job works on
*distinct genre sets* instead, which the genre vocabulary bounds, not the catalog size:

1. each title's set is its distinct lenient genre elements, '' excluded; distinct sets
   get a numeric id and are written once to the shared folder;
2. per set, only its best six titles (score desc, nulls last, id) can ever be chosen
   (six, because a title may have to skip itself);
3. a set A holding at least six titles needs no other set: its own titles have
   similarity 1 and every other set less, so its best six titles are its candidates;
4. a smaller set first meets the sets that differ from it by one genre, or by one swapped
   genre, through equal keys.  Where those hold six titles, their similarity is a lower
   bound for all that can still be chosen;
5. a set B that reaches the bound t shares at least t * |A| genres with A, so it has one of
   A's |A| - ceil(t * |A|) + 1 rarest genres.  Only these are joined, and pairs below the
   bound are dropped in the join;
6. candidate sets B are taken in falling similarity until they hold six titles (ties at
   the boundary kept), and only those sets' best titles are ranked;
7. every title takes its set's six best candidates, drops itself and keeps five.

Step 3 removes the popular genre sets, the ones that would pair with the most other
sets, from the pair steps entirely.

Step 7 joins titles to a table with one short row per set; a set held by a third of all
titles is a skewed key there, which AQE splits.  Each title's output is five rows at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.lists import parse_lenient, token_set
from reelhouse.operators.ranking import top_k_per_group
from reelhouse.session import materialize


def genre_sets(catalog: DataFrame) -> DataFrame:
    """``id, score, gset`` for titles with a non-empty genre set (sorted, distinct)."""
    gset = F.array_sort(token_set(parse_lenient(F.col("genres"))))
    return catalog.select("id", "score", gset.alias("gset")).where(F.size("gset") > 0)


def _jaccard(shared: Column, size: Column, other_size: Column) -> Column:
    return shared.cast("double") / (size + other_size - shared).cast("double")


def _bounds(small: DataFrame, sets: DataFrame, need: int) -> DataFrame:
    """``a_id, bound``: the similarity down to which near sets of a set hold ``need`` titles, else 0."""
    gset = F.col("gset")
    keys = F.explode(F.concat(F.array(gset), F.transform(gset, lambda g: F.filter(gset, lambda x: x != g))))
    keyed = lambda side, name: side.select(
        F.col("set_id").alias(f"{name}_id"), F.col("set_size").alias(f"{name}_size"), "take", keys.alias("key")
    ).where(F.size("key") > 0)
    near = (
        keyed(small, "a").drop("take").join(keyed(sets, "b"), "key")
        .groupBy("a_id", "b_id", "a_size", "b_size", "take")
        .agg(F.max(F.size("key")).alias("shared"))
        .withColumn("similarity", _jaccard(F.col("shared"), F.col("a_size"), F.col("b_size")))
    )
    held = F.sum("take").over(Window.partitionBy("a_id").orderBy(F.col("similarity").desc(), "b_id"))
    reached = F.max(F.when(F.col("held") >= need, F.col("similarity")))
    return near.withColumn("held", held).groupBy("a_id").agg(F.coalesce(reached, F.lit(0.0)).alias("bound"))


def _similar_sets(small: DataFrame, sets: DataFrame, need: int) -> DataFrame:
    """``a_id, b_id, b_take, similarity`` of all set pairs that reach the bound of ``a_id``."""
    members = sets.select("set_id", "set_size", "gset", "take", F.explode("gset").alias("genre"))
    spread = members.groupBy("genre").agg(F.count(F.lit(1)).alias("n_sets"))
    rarest = Window.partitionBy("set_id").orderBy("n_sets", "genre")
    must_share = F.greatest(F.ceil(F.col("bound") * F.col("set_size") - 1e-9), F.lit(1))
    a = (
        members.join(_bounds(small, sets, need).withColumnRenamed("a_id", "set_id"), "set_id")
        .join(spread, "genre")
        .withColumn("place", F.row_number().over(rarest))
        .where(F.col("place") <= F.col("set_size") - must_share + 1)
        .select(F.col("set_id").alias("a_id"), F.col("set_size").alias("a_size"), F.col("gset").alias("a_set"), "bound", "genre")
    )
    b = members.select(
        F.col("set_id").alias("b_id"), F.col("set_size").alias("b_size"), F.col("gset").alias("b_set"), F.col("take").alias("b_take"), "genre"
    )
    shared = F.size(F.array_intersect("a_set", "b_set"))
    return (
        a.join(b, "genre")
        .where(F.least("a_size", "b_size") >= F.col("bound") * F.greatest("a_size", "b_size") - 1e-9)
        .withColumn("similarity", _jaccard(shared, F.col("a_size"), F.col("b_size")))
        .where("similarity >= bound")
        .select("a_id", "b_id", "b_take", "similarity")
        .distinct()
    )


def similar_titles(catalog: DataFrame, k: int = 5) -> DataFrame:
    """``id, rank, other_id, similarity`` for the ``k`` most similar other titles."""
    need = k + 1
    titles = genre_sets(catalog)
    sets = materialize(
        titles.groupBy("gset")
        .agg(F.count(F.lit(1)).alias("n_titles"))
        .select("gset", F.size("gset").alias("set_size"), "n_titles", F.monotonically_increasing_id().alias("set_id")),
        "similar-sets",
    )
    titles = materialize(titles.join(sets.select("gset", "set_id"), "gset").select("id", "score", "set_id"), "similar-titles")

    best = top_k_per_group(titles, ["set_id"], [F.col("score").desc_nulls_last(), F.col("id")], need, "_r").select(
        F.col("set_id").alias("b_id"), F.col("id").alias("other_id"), F.col("score").alias("other_score"), "_r"
    )
    self_sufficient = F.col("n_titles") >= need
    own = (
        best.join(sets.where(self_sufficient).select(F.col("set_id").alias("b_id")), "b_id")
        .select(F.col("b_id").alias("a_id"), "_r", "other_id", F.lit(1.0).alias("similarity"))
    )
    sized = sets.withColumn("take", F.least("n_titles", F.lit(need)))
    pairs = _similar_sets(sized.where(~self_sufficient), sized, need)
    by_sim = Window.partitionBy("a_id").orderBy(F.col("similarity").desc(), F.col("b_id"))
    before = F.sum("b_take").over(by_sim.rowsBetween(Window.unboundedPreceding, -1))
    flagged = pairs.withColumn("_before", F.coalesce(before, F.lit(0)))
    threshold = F.min(F.when(F.col("_before") < need, F.col("similarity"))).over(Window.partitionBy("a_id"))
    useful = flagged.withColumn("_thr", threshold).where(F.col("similarity") >= F.col("_thr"))
    ranked = top_k_per_group(
        useful.join(best.drop("_r"), "b_id"),
        ["a_id"],
        [F.col("similarity").desc(), F.col("other_score").desc_nulls_last(), F.col("other_id")],
        need,
        "_r",
    )
    per_set = ranked.select("a_id", "_r", "other_id", "similarity").unionByName(own).groupBy("a_id").agg(
        F.array_sort(F.collect_list(F.struct("_r", "other_id", "similarity"))).alias("cands")
    )
    joined = titles.join(per_set, titles["set_id"] == per_set["a_id"])
    others = F.slice(F.filter("cands", lambda c: c["other_id"] != F.col("id")), 1, k)
    return joined.select("id", F.posexplode(others).alias("pos", "c")).select(
        "id",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("c.other_id").alias("other_id"),
        F.col("c.similarity").alias("similarity"),
    )
