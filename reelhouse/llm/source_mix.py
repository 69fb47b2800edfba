"""Mixing documents from several sources to target weights.

The mix holds 1.5 times the words of the corpus.  Each source's share follows its weight,
but no source gives more than ``max_epochs`` times its own words; what it cannot give goes
to the others by weight (water filling, so the order of the sources has no influence).

A source that owes more than its size first gives every document once, for each complete
epoch.  The rest of its target is drawn without replacement by Efraimidis-Spirakis
sampling: a document of quality weight w gets the key -ln(u) / w, with u drawn from a hash
of the document, and documents are taken in key order until their running word count
reaches the target.  The draw is a function of the rows and the seed alone, so reruns
and retried tasks agree.

A source may hold a third of all rows, so no task sorts a whole source.  Keys fall into
``BINS`` bins in key order; word counts per bin give each bin's place in its source, and
rows are sorted inside their bin only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARE = 1.5
MAX_EPOCHS = 2.0
WEIGHTS = (3.0, 1.0, 2.0)
BINS = 65536


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for a null text."""
    runs = F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")
    return F.size(F.array_remove(runs, "")).cast("long")


def source_targets(
    sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, max_epochs: float = MAX_EPOCHS
) -> DataFrame:
    """``source, source_size, target`` from rows with ``source`` and ``size``.

    Sources in code point order (null last) take the weights in turn.  With cap c and
    weight w, a target is min(c, level * w) for the one level at which the targets add up.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weighed = sources.select(
        "source",
        "source_size",
        F.get(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("weight"),
        (F.col("source_size") * max_epochs).alias("cap"),
        (F.sum("source_size").over(everything) * share).alias("total"),
    )
    # In order of cap per unit of weight, the sources that reach their cap come first.
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    levels = weighed.withColumn(
        "level",
        (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))),
    )
    open_level = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    level = F.first(open_level, ignorenulls=True).over(
        fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return levels.withColumn("_level", level).select(
        "source",
        "source_size",
        F.coalesce(F.least("cap", F.col("_level") * F.col("weight")), F.col("cap")).alias("target"),
    )


def label_weights(labels: DataFrame) -> DataFrame:
    """``doc_id, weight`` from quality labels: 1 for good documents, 0.1 for bad ones.

    Several labels of one document are averaged.
    """
    rated = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
    return rated.groupBy("doc_id").agg((0.1 + 0.9 * F.avg("quality")).alias("weight"))


def mix_sources(
    docs: DataFrame,
    quality: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 17,
) -> DataFrame:
    """The columns of ``docs`` and how often the mix takes each row.

    ``quality`` holds one positive ``weight`` per ``doc_id``; other documents weigh 0.5.
    Adds ``size`` (words), ``source_size``, ``target`` (of the row's source, in words),
    ``copies`` and ``taken`` (size times copies); columns of ``docs`` with these names are
    replaced.  Documents are taken whole: a source ends within half a document of its
    target.  A null text has size 0, null sources form one source that comes last,
    repeated rows are drawn one by one, and an empty table gives an empty result.
    """
    added = ["size", "source_size", "target", "copies", "taken"]
    identity = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    uniform = (F.pmod(identity, F.lit(1 << 52)) + 0.5) / float(1 << 52)
    docs = docs.drop(*added)
    # Plain columns, unlike a struct of them, are left out of the shuffles when nobody reads them.
    carried = {f"row_{name}": name for name in docs.columns}
    quoted = lambda name: F.col("`" + name.replace("`", "``") + "`")
    rows = (
        docs.select(
            *[quoted(name).alias(as_name) for as_name, name in carried.items()],
            "doc_id",
            "source",
            word_count(F.col("text")).alias("size"),
            identity.alias("identity"),
            uniform.alias("uniform"),
        )
        .join(quality.select("doc_id", "weight"), "doc_id", "left")
        .withColumn("key", -F.log("uniform") / F.coalesce("weight", F.lit(0.5)))
        .withColumn("bin", F.floor((1 - F.exp(-F.col("key"))) * BINS).cast("int"))
    )
    bins = rows.groupBy("source", "bin").agg(F.sum("size").alias("size"))
    earlier = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(bins, weights, share, max_epochs).withColumnRenamed("source", "of_source")
    placed = (
        bins.withColumn("bin_start", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
        .join(targets, F.col("source").eqNullSafe(F.col("of_source")))
        .select(F.col("source").alias("of_source"), F.col("bin").alias("of_bin"), "bin_start", "source_size", "target")
    )
    in_bin = Window.partitionBy("source", "bin").orderBy("key", "identity", "size")
    before = F.coalesce(F.sum("size").over(in_bin.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    complete = F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    rest = F.col("target") - complete * F.col("source_size")
    once_more = (F.col("size") > 0) & (F.col("bin_start") + F.col("before") + F.col("size") / 2 <= rest)
    return (
        rows.withColumn("before", before)
        .join(placed, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("bin") == F.col("of_bin")))
        .withColumn("copies", complete + once_more.cast("long"))
        .withColumn("taken", F.col("size") * F.col("copies"))
        .select(*[quoted(as_name).alias(name) for as_name, name in carried.items()], *added)
    )
