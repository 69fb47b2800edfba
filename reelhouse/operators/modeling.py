"""Statistical models over the catalog: score imputation, clustering and sketches.

* ``impute_scores`` fits ``score = a + b * tmdb_score`` by ordinary least squares with
  one aggregate, then predicts with the coefficients as scalar subqueries; no row ever
  leaves the executors.  When all TMDB scores are equal no line fits and predictions are NULL.
* ``cluster_titles`` groups titles with Spark ML's k-means over standardised score,
  runtime, log popularity and a multi-hot genre vector.
* ``approx_*`` are the catalog's sketch-based statistics: HyperLogLog distinct counts
  and Greenwald-Khanna quantiles, both mergeable, so they aggregate partially on every
  task and a hot key costs no more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.lists import parse_lenient
from reelhouse.operators.reports import country_tokens_of
from reelhouse.session import materialize

# Relative accuracy: HLL++ standard error, and 1/accuracy rank error for quantiles.
DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def impute_scores(catalog: DataFrame) -> DataFrame:
    """Predicted IMDb score from the TMDB score for titles lacking one."""
    has_tmdb = F.col("tmdb_score").isNotNull() & ~F.isnan("tmdb_score")
    train = catalog.where(F.col("score").isNotNull() & has_tmdb)
    fit = train.agg(
        F.regr_slope(F.col("score"), F.col("tmdb_score")).alias("b"),
        F.regr_intercept(F.col("score"), F.col("tmdb_score")).alias("a"),
    )
    a = fit.select("a").scalar()
    b = fit.select("b").scalar()
    return catalog.where(F.col("score").isNull() & has_tmdb).select(
        "id", "tmdb_score", (a + b * F.col("tmdb_score")).alias("predicted_score")
    )


def approx_distinct_ids_by_country(records: DataFrame) -> DataFrame:
    """Per country token, an HLL estimate of the distinct ids that ever listed it."""
    return (
        records.select("id", F.explode(country_tokens_of(F.col("production_countries"))).alias("country"))
        .groupBy("country")
        .agg(F.approx_count_distinct("id", rsd=DISTINCT_RSD).alias("n_ids"))
    )


def approx_score_quantiles_by_type(catalog: DataFrame) -> DataFrame:
    """Per type, approximate median and 90th percentile of the score."""
    q = F.percentile_approx("score", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        catalog.where(F.col("score").isNotNull())
        .groupBy("type")
        .agg(q.alias("_q"))
        .select("type", F.col("_q")[0].alias("p50_score"), F.col("_q")[1].alias("p90_score"))
    )


def approx_median_runtime_by_genre(catalog: DataFrame) -> DataFrame:
    """Per exact genre element (each title once), approximate median runtime."""
    return (
        catalog.where(F.col("minutes").isNotNull())
        .select("minutes", F.explode(F.array_distinct(parse_lenient(F.col("genres")))).alias("genre"))
        .groupBy("genre")
        .agg(F.percentile_approx("minutes", 0.5, QUANTILE_ACCURACY).cast("int").alias("median_minutes"))
    )


def cluster_titles(catalog: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 20) -> DataFrame:
    """``id, cluster`` from k-means over score, runtime, popularity and genres.

    Missing numbers are filled with the catalog mean (Spark ML's ``Imputer``) before
    standardising, so every title gets a cluster.  Genres enter as a binary bag of
    elements.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import CountVectorizer, Imputer, StandardScaler, VectorAssembler

    numeric = ["score", "minutes", "log_popularity"]
    base = catalog.select(
        "id",
        F.col("score").cast("double").alias("score"),
        F.col("minutes").cast("double").alias("minutes"),
        F.log1p(F.when(~F.isnan("tmdb_popularity") & (F.col("tmdb_popularity") >= 0), F.col("tmdb_popularity"))).alias(
            "log_popularity"
        ),
        F.coalesce(F.array_distinct(parse_lenient(F.col("genres"))), F.array().cast("array<string>")).alias("genre_bag"),
    )
    # The features feed several passes (imputer, scaler, vocabulary, every k-means
    # iteration), so they are written once to the shared folder.
    filled = materialize(base, "cluster-features")
    filled_cols = [f"{c}_filled" for c in numeric]
    genres = filled.select(F.explode("genre_bag")).distinct().count()
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=numeric, outputCols=filled_cols, strategy="mean"),
            VectorAssembler(inputCols=filled_cols, outputCol="_num"),
            StandardScaler(inputCol="_num", outputCol="_num_std", withMean=True, withStd=True),
            CountVectorizer(inputCol="genre_bag", outputCol="_genres", binary=True, vocabSize=max(1, genres)),
            VectorAssembler(inputCols=["_num_std", "_genres"], outputCol="features"),
            KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster"),
        ]
    )
    model = pipeline.fit(filled)
    return model.transform(filled).select("id", F.col("cluster").cast("int").alias("cluster"))
