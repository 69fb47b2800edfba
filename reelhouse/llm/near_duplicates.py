"""Groups of documents with nearly the same words, by b-bit MinHash.

A document is the set of its distinct word shingles.  Two documents are linked when the
Jaccard similarity of their sets reaches a threshold; groups are the connected components.

1. Equal sets fold into one node, so exact copies cost nothing below.
2. Each node gets ``HASHES`` minima.  Bands of ``ROWS`` minima propose candidates: at a
   similarity of 0.8 a pair shares no band with a probability of 3e-6.
3. Of every minimum two mixed bits are kept, packed into sixteen longs.  Counting equal
   bit pairs, corrected for chance, estimates the similarity; pairs more than four standard
   deviations below the threshold are dropped.
4. The remaining pairs are confirmed on their full sets.

No step lists all pairs of a group.  First each node meets only the ends of its buckets and
confirms its two most similar partners.  That joins most copies.  The buckets that still
hold several components form families, one for each main component.  A family's common
shingles are those that a fair share of its nodes have.  The node closest to them meets all
others.  What is then still apart is compared in full, except for pairs that cannot be
similar enough: two nodes share at most the smaller of their counts of common shingles,
and the rare shingles that they really have in common, found by a join on these.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import materialize

SHINGLE_WORDS = 5
MIN_PERCENT = 80
HASHES = 512
BANDS, ROWS = 42, 6
DEVIATIONS = 4
COMMON_PART = 16  # a shingle is common when one in so many nodes of a family has it
_MIX = 0x9E3779B97F4A7C15
_EVEN_BITS = 0x5555555555555555


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        self[word] = code = xxhash.xxh3_64_intdigest(word)
        return code


def shingle_set(text: str | None, size: int, hashes: dict[bytes, int]) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; fewer words than ``size`` form one shingle."""
    words = (text or "").encode().lower().split()  # as bytes: ASCII letters and white space only
    if not words:
        return np.empty(0, np.uint64)
    code = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    count = len(words) - size + 1
    shingles = np.full(count, size, np.uint64)
    for i in range(size):
        shingles = shingles * np.uint64(_MIX) + code[i : i + count]
        shingles ^= shingles >> np.uint64(29)
    return np.unique(shingles)


def _node(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def _minima(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Minimum of each hash function over the set; odd factors permute the 32-bit integers."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    minima = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(values), 1024):
        np.minimum(minima, np.multiply.outer(values[start : start + 1024], factors).min(axis=0), out=minima)
    return minima


def _two_bits(minima: np.ndarray) -> np.ndarray:
    """Two bits of each minimum, mixed with its function's number.

    The low bits of ``x * odd`` agree for two given shingles under every function or under
    none; mixed, they agree by chance for each function on its own.
    """
    mixed = (minima + (np.arange(len(minima), dtype=np.uint64) << np.uint64(32))) * np.uint64(_MIX)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed >> np.uint64(62)


def sketch(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, text_hash, n_shingles, node, bands, bits``; ``node`` is a hash of the whole set, null if empty."""
    ints = pa.list_(pa.int64())
    longs = [(name, pa.int64()) for name in ("doc_id", "text_hash", "n_shingles", "node")]
    schema = pa.schema(longs + [("bands", ints), ("bits", ints)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, random = _WordHashes(), np.random.default_rng(7)
        factors = random.integers(0, 1 << 31, HASHES).astype(np.uint32) * np.uint32(2) + np.uint32(1)
        powers = random.integers(0, 1 << 63, (BANDS, ROWS)).astype(np.uint64) * np.uint64(2) + np.uint64(1)
        places = np.arange(0, 64, 2, dtype=np.uint64)
        for batch in batches:
            rows = []
            for doc_id, text_hash, text in zip(*(batch[name].to_pylist() for name in ("doc_id", "text_hash", "text"))):
                shingles = shingle_set(text, shingle_words, hashes)
                if not len(shingles):
                    rows.append((doc_id, text_hash, 0, None, None, None))
                    continue
                minima = _minima(shingles, factors).astype(np.uint64)
                bands = (minima[: BANDS * ROWS].reshape(BANDS, ROWS) * powers).sum(axis=1, dtype=np.uint64)
                bits = (_two_bits(minima).reshape(-1, 32) << places).sum(axis=1, dtype=np.uint64)
                sketched = len(shingles), _node(shingles), bands.view(np.int64), bits.view(np.int64)
                rows.append((doc_id, text_hash, *sketched))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        run, "doc_id long, text_hash long, n_shingles long, node long, bands array<long>, bits array<long>"
    )


def _shingle_sets(docs: DataFrame, sketches: DataFrame, nodes: DataFrame, shingle_words: int) -> DataFrame:
    """``node, shingles`` (packed) for the given nodes, each from its document with the smallest id."""
    schema = pa.schema([("node", pa.int64()), ("shingles", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            sets = [shingle_set(text, shingle_words, hashes) for text in batch["text"].to_pylist()]
            columns = [_node(s) for s in sets], [s.tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)

    wanted = nodes.join(sketches, "node").groupBy("node").agg(F.min("doc_id").alias("wanted_id"))
    texts = docs.select("doc_id", "text").join(
        wanted.select("wanted_id").distinct(), F.col("doc_id").eqNullSafe(F.col("wanted_id")), "left_semi"
    )
    return texts.select("text").mapInArrow(run, "node long, shingles binary").dropDuplicates(["node"])


def _bit_columns(prefix: str) -> list[str]:
    return [f"{prefix}{i}" for i in range(HASHES // 32)]


def _equal_minima(a: str, b: str) -> Column:
    """How many minima agree in their two bits, from the columns of two packed signatures.

    Plain columns keep the generated code of a join on them small enough to be compiled.
    """
    equal = F.lit(HASHES)
    for x, y in zip(_bit_columns(a), _bit_columns(b)):
        differ = F.col(x).bitwiseXOR(F.col(y))
        equal = equal - F.bit_count(differ.bitwiseOR(F.shiftrightunsigned(differ, 1)).bitwiseAND(F.lit(_EVEN_BITS)))
    return equal


def _fewest_equal(min_percent: int) -> float:
    """Sets with the similarity asked for have more equal minima than this, but for bad luck."""
    share = 0.25 + 0.75 * min_percent / 100  # two bits agree by chance in a quarter of all cases
    return HASHES * share - DEVIATIONS * (HASHES * share * (1 - share)) ** 0.5


def _confirmed(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b, x, y in zip(*(batch[name].to_pylist() for name in ("a", "b", "a_set", "b_set"))):
                one, other = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                if min(len(one), len(other)) * 100 < min_percent * max(len(one), len(other)):
                    continue
                both = np.concatenate((one, other))
                both.sort(kind="stable")  # merges two sorted runs
                common = int((both[1:] == both[:-1]).sum())
                if 100 * common >= min_percent * (len(both) - common):
                    linked.append((a, b))
            if linked:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*linked), schema.types)], schema=schema)

    side = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"{name}_set"))
    return pairs.select("a", "b").join(side("b"), "b").join(side("a"), "a").mapInArrow(run, "a long, b long")


def _family_shingles(family: DataFrame, sets: DataFrame) -> DataFrame:
    """``main, node, shingle`` for every shingle of the nodes in ``family`` (``main, node``)."""
    schema = pa.schema([("main", pa.int64()), ("node", pa.int64()), ("shingle", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for main, node, packed in zip(*(batch[name].to_pylist() for name in ("main", "node", "shingles"))):
                shingles = np.frombuffer(packed, np.int64)
                columns = np.full(len(shingles), main), np.full(len(shingles), node), shingles
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=schema)

    return family.join(sets, "node").select("main", "node", "shingles").mapInArrow(run, "main long, node long, shingle long")


def _can_link(shared: Column, size: Column, other_size: Column, min_percent: int) -> Column:
    return 100 * shared >= min_percent * (size + other_size - shared)


def _with_components(places: DataFrame, labels: DataFrame) -> DataFrame:
    """``places`` with the ``component`` of each node; a node without links is its own."""
    return places.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))


def _main_components(labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """``key, main``: the largest component of every bucket that holds several."""
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    largest = F.max(F.struct(F.coalesce("members", F.lit(1)), "component"))["component"]
    return (
        labelled.join(sizes, "component", "left")
        .groupBy("key")
        .agg(largest.alias("main"), F.min("component").alias("x"), F.max("component").alias("y"))
        .where("x < y")
        .select("key", "main")
    )


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for the nodes of the links ``a, b``; the component is its smallest node.

    Every round gives each node the smallest label around it and then that label's label,
    so the number of rounds grows with the logarithm of the longest path.
    """
    both = links.select("a", "b").union(links.select("b", "a")).toDF("node", "other").distinct()
    both = materialize(both, "near-duplicates")
    labels = materialize(both.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), "near-duplicates")
    while True:
        around = both.join(labels.toDF("other", "near"), "other").groupBy("node").agg(F.min("near").alias("near"))
        nearest = labels.join(around, "node").select("node", F.least("component", "near").alias("next"), "component")
        jump = labels.toDF("next", "beyond")
        moved = nearest.join(jump, "next").select(
            "node", F.least("next", "beyond").alias("component"), (F.least("next", "beyond") != F.col("component")).alias("moved")
        )
        moved = materialize(moved, "near-duplicates")
        labels = moved.select("node", "component")
        if moved.where("moved").isEmpty():
            return labels


def _grouped(docs: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """``doc_id, text_hash, n_shingles, component`` of every row; no component without shingles."""
    sketches = materialize(sketch(docs, shingle_words), "near-duplicates")
    nodes = sketches.where(F.col("node").isNotNull()).dropDuplicates(["node"]).select("node", "bands", "bits")
    nodes = materialize(nodes, "near-duplicates")
    members = nodes.select("node", F.posexplode("bands").alias("band", "key")).select("node", F.xxhash64("band", "key").alias("key"))
    ends = members.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last"))
    buckets = materialize(members.join(ends.where(F.col("first") < F.col("last")), "key"), "near-duplicates")
    bits = nodes.select("node", *[F.get("bits", F.lit(i)) for i in range(HASHES // 32)])
    sets = materialize(_shingle_sets(docs, sketches, buckets.select("node").distinct(), shingle_words), "near-duplicates")

    ordered = lambda x, y: (F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))
    met = buckets.select(*ordered("node", "first")).union(buckets.select(*ordered("node", "last"))).where("a < b").distinct()
    equal_bits = met.join(bits.toDF("a", *_bit_columns("a_")), "a").join(bits.toDF("b", *_bit_columns("b_")), "b")
    likely = equal_bits.select("a", "b", _equal_minima("a_", "b_").alias("equal")).where(
        F.col("equal") >= _fewest_equal(min_percent)
    )
    closest = Window.partitionBy("b").orderBy(F.desc("equal"), "a")
    tried = likely.withColumn("place", F.row_number().over(closest)).where("place <= 2").select("a", "b")
    tried = materialize(tried, "near-duplicates")
    links = materialize(_confirmed(tried, sets, min_percent), "near-duplicates")
    labels = components(links)

    labelled = _with_components(buckets.select("key", "node"), labels)
    places = materialize(labelled.join(_main_components(labelled, labels), "key").select("key", "main", "node"), "near-duplicates")
    family = places.select("main", "node").distinct()
    shingles = _family_shingles(family, sets)
    nodes_in = family.groupBy("main").agg(F.count(F.lit(1)).alias("family_nodes"))
    common = materialize(
        shingles.groupBy("main", "shingle").agg(F.count(F.lit(1)).alias("nodes")).join(nodes_in, "main")
        .where(COMMON_PART * F.col("nodes") >= F.col("family_nodes")).select("main", "shingle"),
        "near-duplicates",
    )
    counted = shingles.join(common, ["main", "shingle"]).groupBy("main", "node").agg(F.count(F.lit(1)).alias("common"))
    sized = family.join(sets.select("node", (F.length("shingles") / 8).cast("long").alias("size")), "node")
    sized = materialize(sized.join(counted, ["main", "node"], "left").na.fill(0, ["common"]), "near-duplicates")

    closeness = F.col("common") / (F.col("size") + F.col("all_common") - F.col("common"))
    hubs = (
        sized.join(common.groupBy("main").agg(F.count(F.lit(1)).alias("all_common")), "main")
        .groupBy("main")
        .agg(F.max(F.struct(closeness, "node"))["node"].alias("hub"))
    )
    apart = _with_components(sized, labels).join(hubs, "main")
    apart = apart.join(labels.toDF("hub", "hub_component"), "hub", "left").where(F.col("component") != F.coalesce("hub_component", "hub"))
    to_hub = apart.select(*ordered("node", "hub")).distinct().join(tried, ["a", "b"], "left_anti")
    tried = materialize(tried.union(to_hub), "near-duplicates")
    links = materialize(links.union(_confirmed(to_hub, sets, min_percent)), "near-duplicates")
    labels = components(links)

    labelled = _with_components(places.withColumnRenamed("main", "family"), labels)
    mixed = labelled.join(_main_components(labelled, labels), "key").join(sized.withColumnRenamed("main", "family"), ["family", "node"])
    mixed = materialize(mixed.join(bits.toDF("node", *_bit_columns("bits_")), "node"), "near-duplicates")
    columns = ["node", "component", "size", "common"]
    outside = mixed.where(F.col("component") != F.col("main"))
    others = outside.select(
        "key", *[F.col(c).alias(f"other_{c}") for c in columns], *[F.col(f"bits_{i}").alias(f"other_{i}") for i in range(HASHES // 32)]
    )
    both_common = F.least("common", "other_common")
    across = mixed.join(others, "key").where(
        (F.col("component") != F.col("other_component"))
        & ((F.col("component") == F.col("main")) | (F.col("node") < F.col("other_node")))
        & _can_link(both_common, F.col("size"), F.col("other_size"), min_percent)
        & (_equal_minima("bits_", "other_") >= _fewest_equal(min_percent))
    )
    rare = _family_shingles(mixed.select(F.col("family").alias("main"), "node").distinct(), sets).join(common, ["main", "shingle"], "left_anti")
    loose = outside.select(F.col("family").alias("main"), "node").distinct()
    in_family = mixed.select(F.col("family").alias("main"), *columns).distinct()
    rarely = (
        rare.join(rare.join(loose, ["main", "node"]).withColumnRenamed("node", "other_node"), ["main", "shingle"])
        .where("node != other_node")
        .groupBy("main", "node", "other_node")
        .agg(F.count(F.lit(1)).alias("rare"))
        .join(in_family, ["main", "node"])
        .join(in_family.toDF("main", *[f"other_{c}" for c in columns]), ["main", "other_node"])
        .where(F.col("component") != F.col("other_component"))
        .where(_can_link(both_common + F.col("rare"), F.col("size"), F.col("other_size"), min_percent))
    )
    left = across.select(*ordered("node", "other_node")).union(rarely.select(*ordered("node", "other_node"))).distinct()
    more = _confirmed(left.join(tried, ["a", "b"], "left_anti"), sets, min_percent)
    labels = components(links.union(more))

    grouped = sketches.select("doc_id", "text_hash", "n_shingles", "node").join(labels, "node", "left")
    return grouped.select("doc_id", "text_hash", "n_shingles", F.coalesce("component", "node").alias("component"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` of the row's group and ``kept`` marks the row
    that has it.  Texts without words, null included, have no shingles and are groups of
    their own.  Repeated rows are exact copies and share their flag.  Rows without
    ``doc_id`` belong to the groups of their texts but never name them, and are kept only when
    no row of their group has an id.  An empty table gives an empty result.
    """
    grouped = _grouped(docs, shingle_words, min_percent)
    names = grouped.where(F.col("component").isNotNull()).groupBy("component").agg(F.min("doc_id").alias("smallest"))
    named = grouped.join(names, "component", "left").withColumn(
        "component_id", F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("smallest"))
    )
    return named.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """The rows of ``docs`` with one row left of each group, that with the smallest ``doc_id``.

    Rows without words stay, repeated ones once.  Rows without ``doc_id`` give way to others.
    """
    grouped = _grouped(docs, shingle_words, min_percent)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash"))
    group = F.coalesce("component", F.xxhash64("doc_id", "text_hash"))
    stay = grouped.groupBy(group.alias("group")).agg(first.alias("row")).select(
        F.col("row.doc_id").alias("stay_id"), F.col("row.text_hash").alias("stay_hash")
    )
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("stay_id")) & (F.col("text_hash") == F.col("stay_hash"))
    return rows.join(stay, same, "left_semi").dropDuplicates(["doc_id", "text_hash"]).select("row.*")
