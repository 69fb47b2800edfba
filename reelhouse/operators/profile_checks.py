"""Checking submitted viewer profiles as the questionnaire would.

The questionnaire refuses viewers under seven, unknown types and durations, a duration
without a type, and choices that its menus do not offer.  Profiles collected elsewhere skip
those dialogs, so the same rules are applied to the table here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.facets import facet_menus

MIN_AGE = 7
TYPES = ("MOVIE", "SHOW")
DURATIONS = ("shorter", "longer")
# Profile columns and the menu that offers their choices.
MENUS = {"genres": "genre", "decades": "decade", "countries": "country"}


def refused_answers(catalog: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row ``profile_id, field, value`` per answer that the questionnaire refuses.

    ``value`` is the answer as text.  ``profiles`` has one row per ``profile_id``.  Null arrays
    and null, empty or open types and durations are no answers and pass; a null age and null
    elements of arrays are refused.  Menus are those of ``catalog``, compared exactly.
    """
    typed = F.coalesce(F.col("type") != "", F.lit(False))
    age_ok = F.coalesce(F.col("age") >= MIN_AGE, F.lit(False))
    type_ok = ~typed | F.col("type").isin(*TYPES)
    duration_ok = F.col("duration").isNull() | (F.col("duration") == "any") | (F.col("duration").isin(*DURATIONS) & typed)

    def answer(field: str) -> F.Column:
        return F.struct(F.lit(field).alias("field"), F.col(field).cast("string").alias("value"))

    plain = F.array_compact(
        F.array(*[F.when(~ok, answer(field)) for field, ok in (("age", age_ok), ("type", type_ok), ("duration", duration_ok))])
    )
    refused = profiles.select("profile_id", F.explode(plain).alias("answer")).select("profile_id", "answer.*")

    def choices(field: str) -> F.Column:
        chosen = F.coalesce(F.array_distinct(field).cast("array<string>"), F.array().cast("array<string>"))
        return F.transform(chosen, lambda value: F.struct(F.lit(field).alias("field"), value.alias("value")))

    chosen = profiles.select("profile_id", F.explode(F.concat(*map(choices, MENUS))).alias("answer")).select("profile_id", "answer.*")
    field_of = F.create_map(*[F.lit(x) for field, facet in MENUS.items() for x in (facet, field)])
    offered = facet_menus(catalog).select(field_of[F.col("facet")].alias("field"), "value")
    # An equality on the value never holds for null, which no menu offers.
    return refused.unionByName(chosen.join(offered, ["field", "value"], "left_anti").select("profile_id", "field", "value"))
