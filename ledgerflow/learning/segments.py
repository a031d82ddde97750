"""Cluster households into segments by the distribution of their spending across categories."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from ledgerflow.operators.relational import skew_join
from ledgerflow.session import run_concurrently, materialize

# K-means converges to a local optimum, so keep the best of several random initializations.
STARTS = 6
MAX_ITERATIONS = 50

_DISTANCE_EXPR = (
    "sqrt(aggregate(zip_with(profile, mean_profile, (own, mean) -> pow(own - mean, 2)), "
    "0D, (total, square) -> total + square))"
)


def build_spending_profiles(report: DataFrame) -> DataFrame:
    """Compute each household's total ``spending`` and its ``profile`` of parent category shares.

    ``categories`` holds the category ID for each position in ``profile`` and is the same in every
    row.
    """
    by_category = materialize(
        report.filter("is_expense")
        .groupBy("owner_id", expr("struct(parent_category_id AS id) AS category"))
        .agg(F.sum("amount").alias("spent"))
    )
    categories = by_category.agg(expr("sort_array(collect_set(category))")).scalar()
    return (
        by_category.groupBy("owner_id")
        .agg(
            expr("sum(spent)::decimal(24,2) AS spending"),
            expr(
                "map_from_entries(collect_list(struct(category, spent * 100))) AS cents"
            ),
        )
        .filter("spending > 0")
        .withColumn("categories", categories)
        .selectExpr(
            "owner_id",
            "spending",
            "categories.id AS categories",
            "transform(categories, it -> "
            "DOUBLE(coalesce(try_element_at(cents, it), 0)) / DOUBLE(spending * 100)) AS profile",
        )
    )


def _with_centroid_distances(clustered: DataFrame) -> DataFrame:
    """Number the clusters by lowest ``owner_id`` and add each row's distance to its centroid."""
    centroids = (
        clustered.groupBy("cluster")
        .agg(
            vector_to_array(Summarizer.mean(col("features"))).alias("mean_profile"),
            F.min("owner_id").alias("first_owner"),
        )
        .agg(
            expr(
                "sort_array(collect_list(struct(first_owner, cluster, mean_profile))) AS few"
            )
        )
        .selectExpr("posexplode(few) AS (index, mean)")
        .selectExpr("index + 1 AS segment", "mean.cluster", "mean.mean_profile")
    )
    return skew_join(clustered, centroids, ["cluster"]).withColumn(
        "distance", expr(_DISTANCE_EXPR)
    )


def _fit(points: DataFrame, segments: int, seed: int) -> KMeansModel:
    kmeans = KMeans(
        k=segments, seed=seed, maxIter=MAX_ITERATIONS, predictionCol="cluster"
    )
    return kmeans.fit(points)


def segment_households(profiles: DataFrame, segments: int = 5) -> DataFrame:
    """Add each household's ``segment``, its centroid (``mean_profile``) and ``distance`` to it.

    Produces ``segments`` clusters, or fewer if there are not enough distinct profiles.
    """
    points = materialize(
        profiles.withColumn("features", array_to_vector(col("profile")))
    )
    segments = points.select("profile").distinct().limit(segments).count()
    if segments < 2:
        return _with_centroid_distances(points.withColumn("cluster", lit(0)))
    fit_tasks = (partial(_fit, points, segments, seed) for seed in range(STARTS))
    models = run_concurrently(points.sparkSession, *fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    segmented = materialize(_with_centroid_distances(best_model.transform(points)))
    num_nonempty = sum(size > 0 for size in best_model.summary.clusterSizes)
    for offset in range(segments - num_nonempty):
        # K-means left a cluster empty, so seed a new one with the point farthest from its centroid.
        outlier = segmented.agg(expr("max_by(profile, distance)")).scalar()
        cluster = when(col("profile") == outlier, segments + offset).otherwise(
            col("cluster")
        )
        reassigned = segmented.select(*points.columns, cluster.alias("cluster"))
        segmented = materialize(_with_centroid_distances(reassigned))
    return segmented


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Return each segment's size and its mean ``share`` of spending per parent category."""
    return (
        segmented.groupBy("segment", "categories", "mean_profile")
        .agg(expr("count(*) AS households"))
        .selectExpr(
            "segment",
            "households",
            "inline(arrays_zip(categories, mean_profile)) AS (parent_category_id, share)",
        )
    )
