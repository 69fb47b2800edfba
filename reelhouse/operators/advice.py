"""What to tell viewers about their recommendations.

``answers_to_relax`` helps viewers whose answers leave too few titles: it counts what they
would find if they took back one answer.  ``recommendation_changes`` tells viewers how the
newest export changed their list.

Both work on distinct sets of answers (signatures), as the batch recommender does, and meet
the profiles last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.catalog import current_catalog, latest_versions
from reelhouse.operators.recommend import (
    count_matches,
    index_titles,
    number_signatures,
    prepare,
    profile_signatures,
    ranked_titles,
    with_mean_minutes,
)
from reelhouse.session import materialize

# Each answer with the fields of a signature that go when it is taken back, its own first.
ANSWERS = {
    "type": ["type", "duration"],
    "duration": ["duration"],
    "decades": ["years"],
    "countries": ["countries"],
    "genres": ["genres"],
}


def answers_to_relax(catalog: DataFrame, profiles: DataFrame, enough: int = 10) -> DataFrame:
    """``profile_id, answer, n_now, n_without`` for viewers who match fewer than ``enough`` titles.

    One row per answer given: ``n_now`` titles pass all of the viewer's filters, ``n_without``
    would pass without that answer.  A duration means nothing without a type, so taking back
    the type takes it back too.  The age always applies.

    A set of answers without one of them is itself a set of answers, often one that several
    viewers arrive at.  All of them are counted in one further pass, each once.
    """
    index = index_titles(catalog, ranked=False)
    sigs, signed = prepare(index, profiles)
    short = sigs.join(count_matches(index, sigs), "sig_id").where(F.col("n_titles") < enough)
    given = [
        F.when(F.col("sig")[fields[0]].isNotNull(), F.struct(F.lit(answer).alias("answer"), _without(fields).alias("sig")))
        for answer, fields in ANSWERS.items()
    ]
    relaxed = short.select("sig_id", F.col("n_titles").alias("n_now"), F.explode(F.array_compact(F.array(*given))).alias("relaxed"))
    wider, asked = number_signatures(relaxed.select(F.col("sig_id").alias("short_id"), "n_now", "relaxed.answer", "relaxed.sig"))
    wider = materialize(with_mean_minutes(index, wider), "relaxed-signature-means")
    counted = asked.join(count_matches(index, wider), "sig_id").select(
        F.col("short_id").alias("sig_id"), "answer", "n_now", F.col("n_titles").alias("n_without")
    )
    return signed.join(counted, "sig_id").select("profile_id", "answer", "n_now", "n_without")


def _without(fields: list[str]) -> F.Column:
    """The signature with the fields set to null, their types kept."""
    sig = F.col("sig")
    for field in fields:
        sig = sig.withField(field, F.when(F.lit(False), F.col("sig")[field]))
    return sig


def recommendation_changes(records: DataFrame, profiles: DataFrame, k: int = 10) -> DataFrame:
    """``profile_id, id, title, old_rank, new_rank`` of titles that the newest export moved.

    ``records`` are loaded title records.  The new lists follow from all of them, the old ones
    from those exported before the newest export time, with the catalog versions, scores and
    mean runtimes of that state.  Titles on one list only have no rank on the other; equal
    lists give no rows.  ``title`` is the text of the newest version.
    """
    newest = records.agg(F.max("exported_at").alias("newest")).scalar()
    before = records.withColumn("_newest", newest).where(F.col("exported_at") < F.col("_newest")).drop("_newest")
    sigs, signed = number_signatures(profile_signatures(profiles))
    lists = []
    for state, rank in ((before, "old_rank"), (records, "new_rank")):
        index = index_titles(current_catalog(state))
        own = materialize(with_mean_minutes(index, sigs), "recommend-signature-means")
        lists.append(ranked_titles(index, own, k).select("sig_id", "id", F.col("rank").alias(rank)))
    changed = lists[0].join(lists[1], ["sig_id", "id"], "full").where(~F.col("old_rank").eqNullSafe(F.col("new_rank")))
    titles = latest_versions(records.select("id", "title", "exported_at", "source_file")).select("id", "title")
    return signed.join(changed.join(titles, "id"), "sig_id").select("profile_id", "id", "title", "old_rank", "new_rank")
