"""Clustering and imputation: properties that hold for any correct fit."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelhouse.operators.modeling import cluster_titles, impute_scores
from reelhouse.plans import analytics
from reelhouse.plans.common import load_catalog


def test_every_title_gets_one_cluster(spark, sf001):
    catalog = load_catalog(spark, sf001)
    clusters = analytics.title_clusters(spark, sf001)
    assert clusters.count() == catalog.count()
    assert clusters.select("id").distinct().count() == catalog.count()
    n = clusters.select("cluster").distinct().count()
    assert 2 <= n <= analytics.TITLE_CLUSTERS


def test_clusters_separate_made_up_groups(spark):
    # Made-up titles in two obvious groups: short, low-scored comedies and long,
    # high-scored dramas.
    rows = [(f"a{i}", 3.0 + (i % 3) * 0.1, 30 + i % 5, 1.0, "['comedy']") for i in range(30)] + [
        (f"b{i}", 8.5 + (i % 3) * 0.1, 150 + i % 5, 50.0, "['drama']") for i in range(30)
    ]
    df = spark.createDataFrame(rows, "id string, score double, minutes int, tmdb_popularity double, genres string")
    got = {r["id"]: r["cluster"] for r in cluster_titles(df, k=2).collect()}
    assert len({got[f"a{i}"] for i in range(30)}) == 1
    assert len({got[f"b{i}"] for i in range(30)}) == 1
    assert got["a0"] != got["b0"]


def test_imputation_recovers_an_exact_line(spark):
    # Made-up scores on the line score = 1 + 0.5 * tmdb; rows without a score get it back.
    rows = [(f"t{i}", 1.0 + 0.5 * i, float(i)) for i in range(10)] + [("x1", None, 4.0), ("x2", None, float("nan"))]
    df = spark.createDataFrame(rows, "id string, score double, tmdb_score double")
    got = {r["id"]: r["predicted_score"] for r in impute_scores(df).collect()}
    assert set(got) == {"x1"}
    assert abs(got["x1"] - 3.0) < 1e-9


def test_imputation_held_out_accuracy(spark, sf001):
    # Hide a fifth of the known scores and predict them; the fit must beat the mean.
    catalog = load_catalog(spark, sf001).where(F.col("score").isNotNull() & ~F.isnan("tmdb_score"))
    held = catalog.where(F.abs(F.hash("id")) % 5 == 0)
    train = catalog.where(F.abs(F.hash("id")) % 5 != 0)
    masked = held.withColumn("truth", F.col("score")).withColumn("score", F.lit(None).cast("double"))
    mean = train.agg(F.avg("score")).first()[0]
    fitted = impute_scores(train.unionByName(masked.drop("truth")))
    joined = fitted.join(masked.select("id", "truth"), "id")
    errors = joined.agg(
        F.avg((F.col("predicted_score") - F.col("truth")) ** 2).alias("model"),
        F.avg((F.lit(mean) - F.col("truth")) ** 2).alias("baseline"),
    ).first()
    assert errors["model"] < errors["baseline"]


def test_imputation_without_a_line_to_fit_predicts_null(spark):
    rows = [("tm1", 7.0, 5.0), ("tm2", 6.0, 5.0), ("tm3", None, 5.0)]
    predicted = impute_scores(spark.createDataFrame(rows, "id string, score double, tmdb_score double")).collect()
    assert [(r["id"], r["predicted_score"]) for r in predicted] == [("tm3", None)]
