"""Rule-based and statistical quality decisions for every document.

Two plain rules reject a document: fewer than 50 words, or more than half of its words
inside three-word windows that the text repeats.  The others are judged by how they are
written: every token (a run of letters and digits, or of other signs) and every pair of
neighbouring tokens is hashed into a fixed number of buckets, and the document's score is the mean log-likelihood ratio of those n-grams
between two multinomials, one fitted on trusted documents and one on the whole corpus.  Text like the trusted documents scores near 0, in any language that they
cover; markup debris, symbol noise or shouting scores far below.  One fixed threshold
applies to every document.

The main path uses DataFrame functions only.  The corpus counts are one aggregate with
``buckets`` groups, combined on the map side, and reach the scoring pass as one array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
TOKEN = r"[\p{L}\p{M}\p{N}_]+|[^\p{L}\p{M}\p{N}_\s]+"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
BUCKETS = 8192
TRUSTED_SAMPLE = 20_000
MIN_SCORE = -0.5


def _words(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, v: total + v)


def _windows(hashes: Column) -> Column:
    """(hash, position) of every three-word window, from the hashes of the words."""
    starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0)))
    return F.transform(
        starts,
        lambda h, i: F.struct(F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)).alias("h"), i.alias("p")),
    )


def _repeated_starts(windows: Column) -> Column:
    """Positions of the windows (sorted by hash) whose hash a neighbour shares, in text order."""
    same = F.filter(
        windows,
        lambda x, i: F.coalesce(x["h"] == F.get(windows, i + 1)["h"], F.lit(False))
        | F.coalesce(x["h"] == F.get(windows, i - 1)["h"], F.lit(False)),
    )
    return F.sort_array(F.transform(same, lambda x: x["p"]))


def _covered_words(starts: Column) -> Column:
    """Number of words inside at least one of the three-word windows at ``starts``."""
    return _total(F.transform(starts, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - p, F.lit(3)))))


def _token_hashes(text: Column) -> Column:
    """Hashes of the lower-cased tokens of a text: runs of letters and digits, and runs of other signs."""
    tokens = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN), F.lit(0))
    return F.transform(tokens, lambda token: F.xxhash64(token))


def _gram_buckets(hashes: Column, buckets: int) -> Column:
    """Hashed n-grams of a document: every token, and every two tokens in a row.

    ``hashes``, the hashes of the tokens, must be a plain column, or it is computed for each token.
    """
    pairs = F.transform(F.slice(hashes, 2, F.greatest(F.size(hashes), F.lit(1))), lambda h, i: F.xxhash64(F.get(hashes, i), h))
    return F.transform(F.concat(hashes, pairs), lambda h: F.pmod(h, F.lit(buckets)).cast("int"))


def trusted_ids(labels: DataFrame, sample: int = TRUSTED_SAMPLE) -> DataFrame:
    """``doc_id`` of up to ``sample`` documents labelled good and not toxic, chosen by hash.

    The bound keeps the table small enough to broadcast at any corpus size.
    """
    good = labels.where((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0) & F.col("doc_id").isNotNull())
    return good.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)


def log_ratios(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """One row with ``ratios``: per bucket, log P(bucket | trusted) - log P(bucket | corpus).

    Counts cover all documents and start at one.  Without trusted text every ratio is 0.
    """
    marked = docs.select("doc_id", "text").join(
        F.broadcast(trusted.select("doc_id", F.lit(1).alias("is_trusted"))), "doc_id", "left"
    )
    hashed = marked.select("is_trusted", _token_hashes(F.col("text")).alias("tokens"))
    grams = hashed.select("is_trusted", F.explode(_gram_buckets(F.col("tokens"), buckets)).alias("bucket"))
    counts = grams.groupBy("bucket").agg(F.count(F.lit(1)).alias("corpus"), F.count("is_trusted").alias("trusted"))
    every = docs.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    full = every.join(counts, "bucket", "left").na.fill(0, ["corpus", "trusted"])
    sums = full.agg(
        F.sum("corpus").alias("all_corpus"),
        F.sum("trusted").alias("all_trusted"),
        F.sort_array(F.collect_list(F.struct("bucket", "corpus", "trusted"))).alias("rows"),
    )
    ratio = lambda r: F.log((r["trusted"] + 1) / (F.col("all_trusted") + buckets)) - F.log(
        (r["corpus"] + 1) / (F.col("all_corpus") + buckets)
    )
    flat = F.array_repeat(F.lit(0.0), buckets)
    return sums.select(F.when(F.col("all_trusted") > 0, F.transform("rows", ratio)).otherwise(flat).cast("array<float>").alias("ratios"))


def judge_quality(
    docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS, min_score: float = MIN_SCORE
) -> DataFrame:
    """The columns of ``docs`` and the figures and decisions for each row.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed``, ``score`` and ``kept``; columns of ``docs`` with these names are
    replaced.  A null text counts as empty: no words, score 0, rejected.  Repeated rows
    are judged alike, each on its own, and an empty table gives an empty result.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "score", "kept"]
    ratios = log_ratios(docs, trusted, buckets).scalar()
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    row = docs.drop(*added).select(F.struct("*").alias("row"), text.alias("text"), _words(F.col("text")).alias("words"))
    counted = row.select(
        "row",
        ratios.alias("ratios"),
        "words",
        F.size("words").cast("long").alias("n_words"),
        _total(F.transform("words", F.length)).alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
        _token_hashes(F.col("text")).alias("tokens"),
    )
    grams = _gram_buckets(F.col("tokens"), buckets)
    measured = counted.withColumns({"windows": F.sort_array(_windows(F.col("hashes"))), "grams": grams}).select(
        "row",
        "n_words",
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_starts(F.col("windows")).alias("starts"),
        F.aggregate("grams", F.lit(0.0), lambda total, g: total + F.get(F.col("ratios"), g)).alias("sum"),
        F.size("grams").alias("n_grams"),
    ).withColumn("n_repeat_words", _covered_words(F.col("starts")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    scored = measured.withColumn("base_failed", failed).withColumn(
        "score", F.when(F.col("n_words") > 0, F.col("sum") / F.col("n_grams")).otherwise(0.0)
    )
    judged = scored.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_score))
    # One generated row per row: a caller's filter on these columns stays above this step, where
    # pushing it down would evaluate the arrays again for each of their elements.
    once = judged.select(F.explode(F.array(F.struct("row", *added))).alias("judged"))
    return once.select("judged.row.*", *[F.col("judged")[name].alias(name) for name in added])
