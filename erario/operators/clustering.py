"""K-means on standardised columns, with a guarantee that no cluster is empty."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# If MLlib has not converged after this many iterations, ``_refine_centres`` continues from its centres.
_MLLIB_ITERATIONS = 100
_TOLERANCE = 0.005


def _standardise_features(rows: DataFrame, features: Sequence[str]) -> Column:
    """Return the features as an array, each scaled to zero mean and unit variance. Constant features become 0."""
    stats = rows.agg(
        *(
            F.array(
                F.avg(value), F.when(F.min(value) < F.max(value), F.stddev_pop(value))
            )
            for value in (F.col(name).cast("double") for name in features)
        )
    ).first()
    scaled = (
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(features, stats)
    )
    return F.array(*scaled)


def _find_nearest_centre(centres: Sequence[Sequence[float]]) -> Column:
    """Return the squared ``distance`` from ``point`` to its nearest centre, and that centre's index as ``group``."""
    candidates = (
        F.struct(
            sum(
                (F.col("point")[axis] - value) ** 2 for axis, value in enumerate(centre)
            ).alias("distance"),
            F.lit(cluster_id).alias("group"),
        )
        for cluster_id, centre in enumerate(centres)
    )
    return F.array_min(F.array(*candidates))


def _refine_centres(
    points: DataFrame, centres: list[list[float]], k: int
) -> list[list[float]]:
    """Run Lloyd's algorithm until it converges with ``k`` clusters, or fewer if there are too few distinct points.

    MLlib may return fewer centres than requested, or empty clusters. Each missing centre is reseeded with the
    point farthest from its assigned centre. Every iteration lowers the total distance, so the loop terminates.
    """
    axes = range(len(centres[0]))
    while True:
        clusters = (
            points.select("point", _find_nearest_centre(centres).alias("nearest"))
            .groupBy("nearest.group")
            .agg(
                F.array(*(F.avg(F.col("point")[axis]) for axis in axes)).alias("mean"),
                F.max("nearest.distance").alias("reach"),
                F.array(
                    *(
                        F.max_by(F.col("point")[axis], "nearest.distance")
                        for axis in axes
                    )
                ).alias("farthest"),
                F.array(
                    *(
                        F.min(F.col("point")[axis]) < F.max(F.col("point")[axis])
                        for axis in axes
                    )
                ).alias("varies"),
            )
            .collect()
        )
        splittable = (
            [cluster for cluster in clusters if any(cluster.varies)]
            if len(clusters) < k
            else []
        )
        max_shift = max(
            abs(cluster.mean[axis] - centres[cluster.group][axis])
            for cluster in clusters
            for axis in axes
        )
        if not splittable and len(clusters) == len(centres) and max_shift <= _TOLERANCE:
            return centres
        centres = [cluster.mean for cluster in sorted(clusters)]
        if splittable:
            centres.append(max(splittable, key=lambda cluster: cluster.reach).farthest)


def with_clusters(
    rows: DataFrame, name: str, features: Sequence[str], k: int, seed: int = 1
) -> DataFrame:
    """Add a cluster id in ``[0, k)`` as column ``name``. ``rows`` is read several times and must have no null features."""
    if rows.isEmpty():
        return rows.withColumn(name, F.lit(0))
    points = rows.withColumn("point", _standardise_features(rows, features))
    kmeans = KMeans(k=k, seed=seed, maxIter=_MLLIB_ITERATIONS, tol=_TOLERANCE)
    model = kmeans.fit(points.select(array_to_vector("point").alias("features")))
    centres = _refine_centres(
        points, sorted(centre.tolist() for centre in model.clusterCenters()), k
    )
    return points.select(
        *rows.columns, _find_nearest_centre(centres)["group"].alias(name)
    )
