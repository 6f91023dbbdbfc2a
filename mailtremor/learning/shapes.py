"""Cluster tokens by the shape of their monthly frequency time series."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    expr,
    lit,
    size,
    sqrt,
    transform,
    zeroifnull,
    zip_with,
)

from mailtremor.functions.arrays import evaluate_once
from mailtremor.operators.trends import month_totals
from mailtremor.sources.scratch import materialize

MIN_STABLE_FRACTION = 0.99

_SEEDS = range(20)


def compute_token_shapes(counts: DataFrame, min_months: int = 6) -> DataFrame:
    """Return the `shape` (L2-normalised monthly shares) of each `token` seen in at least `min_months` months."""
    counts = materialize(counts)
    months = month_totals(counts).orderBy("month").collect()
    # Divide by the token's total first so that proportional series yield identical floating-point values.
    shares = zip_with(
        lit(np.array([row.month for row in months], dtype=str)),
        lit(np.array([row.month_tokens for row in months], dtype=float)),
        lambda month, month_total: zeroifnull(col("series")[month])
        / col("total")
        / month_total,
    )
    return (
        counts.groupBy("token")
        .agg(
            expr("map_from_entries(collect_list(struct(month, freq))) AS series"),
            F.sum("freq").alias("total"),
        )
        .filter(size("series") >= min_months)
        .select("token", evaluate_once(shares, _l2_normalize).alias("shape"))
    )


def cluster_shapes(shapes: DataFrame, k: int = 8, iterations: int = 200) -> DataFrame:
    """Return each `token` with its k-means `cluster` and its `distance` from the cluster centroid.

    All `k` clusters are non-empty; there are fewer only if there are fewer distinct shapes. At least
    `MIN_STABLE_FRACTION` of the tokens are assigned to their nearest centroid, even if that takes more
    than `iterations`.
    """
    points = materialize(shapes).withColumn("features", array_to_vector(col("shape")))
    distinct_points = points.select("features").distinct()
    k = distinct_points.limit(k).count()
    if k == 0:
        return points.selectExpr("token", "0 AS cluster", "0D AS distance")
    for seed in _SEEDS:
        if k == 1:
            assignments = points.withColumn("cluster", lit(0))
        else:
            # Heavily duplicated shapes can leave initialisation with too few centroids, so retries deduplicate.
            kmeans = KMeans(
                k=k, seed=seed, maxIter=iterations, tol=1e-3, predictionCol="cluster"
            )
            assignments = kmeans.fit(distinct_points if seed else points).transform(
                points
            )
        if (converged_df := _run_lloyd_iterations(points, assignments, k)) is not None:
            return converged_df
    raise RuntimeError(f"k-means left a cluster empty with each of {len(_SEEDS)} seeds")


def _run_lloyd_iterations(
    points: DataFrame, assignments: DataFrame, k: int
) -> DataFrame | None:
    """Reassign tokens to their nearest centroid until enough are stable. Return None if a cluster is empty."""
    while True:
        centroid_rows = sorted(
            assignments.groupBy("cluster")
            .agg(vector_to_array(Summarizer.mean(col("features"))))
            .collect()
        )
        if len(centroid_rows) < k:
            return None
        centroids = array(*(lit(np.array(centroid)) for _, centroid in centroid_rows))
        distances = transform(
            centroids,
            lambda centroid: _l2_norm(zip_with("shape", centroid, lambda a, b: a - b)),
        )
        assigned_distance = distances[col("cluster")]
        if (
            assignments.agg(
                avg((assigned_distance <= array_min(distances)).cast("int"))
            ).first()[0]
            >= MIN_STABLE_FRACTION
        ):
            return assignments.select(
                "token", "cluster", assigned_distance.alias("distance")
            )
        assignments = points.withColumn(
            "cluster", (array_position(distances, array_min(distances)) - 1).cast("int")
        )


def _l2_norm(vector: Column) -> Column:
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))


def _l2_normalize(vector: Column) -> Column:
    return evaluate_once(
        _l2_norm(vector), lambda norm: transform(vector, lambda x: x / norm)
    )
