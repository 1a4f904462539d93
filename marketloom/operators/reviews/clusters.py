"""Cluster semantically similar reviews by running k-means on their stored embeddings."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions.expressions import computed_once, aliased_columns
from marketloom.operators.ranking import list_by_place, top_per_group
from marketloom.operators.reviews.groupings import (
    Grouping,
    collect_daily_volumes,
    with_day_volume,
)
from marketloom.runtime import checkpoint, materialize

MIN_TEXT_LENGTH = 8
EMBEDDING_SIZE = 16
SAMPLES, SAMPLE_LENGTH = 3, 600
SEED = 42
MAX_ITERATIONS = 300

CLUSTER_ASSIGNMENT_SCHEMA = (
    "row_id bigint, day date, cluster int, day_volume bigint, is_sample boolean"
)
CLUSTER_SUMMARY_SCHEMA = "cluster int, samples array<string>, volumes array<struct<day: date, reviews: bigint>>"

_MIN_TASKS = 8
_VECTORS_PER_TASK = 500_000


def find_clusters(
    reviews: DataFrame,
    num_clusters: int = 10,
    embedding_size: int = EMBEDDING_SIZE,
    tolerance: float = 1e-4,
) -> Grouping:
    """Assign a ``cluster`` to every review with a valid embedding, and flag each cluster's latest reviews as samples.

    The fit converges when no centroid moves further than ``tolerance``.
    """
    points = materialize(_normalize_embeddings(reviews, embedding_size))
    num_points = points.count()
    min_points = max(60, 6 * num_clusters)
    if num_points < min_points:
        reason = (
            f"There are {num_points} usable reviews, and clusters need {min_points}"
        )
        return Grouping.skipped(
            reviews.sparkSession,
            reason,
            CLUSTER_ASSIGNMENT_SCHEMA,
            CLUSTER_SUMMARY_SCHEMA,
        )

    features = points.withColumn("features", array_to_vector("vector"))
    model = _fit_kmeans(features, num_points, num_clusters, tolerance)
    assignments = materialize(
        model.transform(features).select("row_id", "day", "cluster")
    )
    samples = top_per_group(assignments, ["cluster"], ["day DESC", "row_id"], SAMPLES)
    enriched = with_day_volume(assignments, "cluster").join(
        F.broadcast(samples.select("row_id", "place")), "row_id", "left"
    )
    sample_texts = (
        reviews.select("row_id", "text")
        .join(
            F.broadcast(samples), "row_id"
        )  # Safe to broadcast: a few rows per cluster
        .groupBy("cluster")
        .agg(*aliased_columns(samples=list_by_place(f"left(text, {SAMPLE_LENGTH})")))
    )
    return Grouping(
        enriched.selectExpr(
            "row_id", "day", "cluster", "day_volume", "place IS NOT NULL AS is_sample"
        ),
        sample_texts.join(collect_daily_volumes(assignments, "cluster"), "cluster"),
    )


def _normalize_embeddings(reviews: DataFrame, embedding_size: int) -> DataFrame:
    # The range check on the norm also drops embeddings with null, NaN or infinite elements.
    candidates = reviews.filter(
        f"length(text) >= {MIN_TEXT_LENGTH} AND array_size(embedding) = {embedding_size}"
    )
    with_norm = candidates.selectExpr(
        "row_id",
        "day",
        "embedding",
        "sqrt(aggregate(embedding, 0D, (total, x) -> total + double(x) * x)) AS norm",
    )
    return (
        computed_once(with_norm, "norm")
        .filter("norm > 0 AND norm < double('infinity')")
        .selectExpr("row_id", "day", "transform(embedding, x -> x / norm) AS vector")
    )


def _fit_kmeans(
    points: DataFrame, num_points: int, num_clusters: int, tolerance: float
) -> KMeansModel:
    """Fit k-means deterministically, regardless of the input's file layout or partitioning."""
    num_partitions = max(_MIN_TASKS, num_points // _VECTORS_PER_TASK)
    # MLlib evaluates its input four times, so checkpoint to avoid repeating the scan, shuffle and sort.
    training_data = checkpoint(
        points.repartition(num_partitions, "row_id")
        .sortWithinPartitions("row_id")
        .select("features")
    )
    estimator = KMeans(
        k=num_clusters,
        seed=SEED,
        maxIter=MAX_ITERATIONS,
        tol=tolerance,
        predictionCol="cluster",
    )
    model = estimator.fit(training_data)
    if len(model.clusterCenters()) < num_clusters:
        # When a few vectors are heavily duplicated, the default two initialisation steps can miss rare ones.
        model = estimator.setInitSteps(2 * num_clusters).fit(training_data)
    return model
