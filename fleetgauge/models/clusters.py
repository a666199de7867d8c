"""Unsupervised clustering of flagged readings into fault patterns by sensor deviation."""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    avg,
    col,
    count,
    hypot,
    lit,
    struct,
)

from fleetgauge.models.features import DELTAS, compute_deviations_with_flags
from fleetgauge.schema import DEVICE_HOUR_KEYS
from fleetgauge.scratch import checkpoint_to_parquet

DEFAULT_NUM_CLUSTERS = 3
CENTER_COLUMNS = ("center_a", "center_b", "center_c")

_TOLERANCE = 1e-3
_MAX_ITERATIONS = 500
_SEED = 7

# A broken sensor may report the largest double. Dividing by a power of two loses no precision,
# and keeps sums of such values from overflowing.
_HEADROOM = 2.0**64

Point = Sequence[float]


def cluster_anomalies(readings: DataFrame, k: int = DEFAULT_NUM_CLUSTERS) -> DataFrame:
    """Return flagged readings with their deviations, k-means `cluster` and cluster center.

    Clusters are numbered by descending size and are never empty. There are fewer than `k` clusters
    only if there are fewer than `k` distinct points.
    """
    flagged = compute_deviations_with_flags(readings).filter("flagged")
    points = checkpoint_to_parquet(
        flagged.select(*DEVICE_HOUR_KEYS, "timestamp", *DELTAS), "flagged-points"
    )
    origin = [0.0] * len(DELTAS)
    centers = (
        [origin]
        if points.isEmpty()
        else refine_centers(points, _fit_kmeans(points, k), k)
    )
    center = lit([list(point) for point in centers])[col("cluster")]
    assigned = points.withColumn("cluster", _nearest_cluster(centers))
    return assigned.withColumns(
        {name: center[axis] for axis, name in enumerate(CENTER_COLUMNS)}
    )


def refine_centers(points: DataFrame, centers: Sequence[Point], k: int) -> list[Point]:
    """Run Lloyd's algorithm to convergence and return the centers by descending cluster size.

    After a k-means fit, this usually takes one pass to confirm convergence. However, the fit may
    hit its iteration limit or leave a cluster empty. An empty cluster is replaced by splitting the
    largest cluster that has at least two distinct points.
    """
    point = array(*DELTAS)
    mean = array(*(avg(col(name) / _HEADROOM) * _HEADROOM for name in DELTAS))
    for _ in range(_MAX_ITERATIONS):
        summary = points.groupBy(_nearest_cluster(centers).alias("cluster")).agg(
            count("*").alias("size"),
            mean.alias("mean"),
            array_distinct(array(F.min(point), F.max(point))).alias("ends"),
        )
        clusters = sorted(summary.collect(), key=lambda row: (-row.size, row.mean))
        splittable = [row for row in clusters if len(row.ends) == 2]
        if len(clusters) < k and splittable:
            other_centers = [row.mean for row in clusters if row is not splittable[0]]
            centers = [*splittable[0].ends, *other_centers]
        elif all(_has_converged(centers[row.cluster], row.mean) for row in clusters):
            return [centers[row.cluster] for row in clusters]
        else:
            centers = [row.mean for row in clusters]
    raise ArithmeticError(f"The centres did not settle in {_MAX_ITERATIONS} passes")


def _fit_kmeans(points: DataFrame, k: int) -> list[Point]:
    vectors = points.select(array_to_vector(array(*DELTAS)).alias("features"))
    model = KMeans(k=k, seed=_SEED, tol=_TOLERANCE, maxIter=100).fit(vectors)
    return [np.nan_to_num(center).tolist() for center in model.clusterCenters()]


def _nearest_cluster(centers: Sequence[Point]) -> Column:
    def distance_to(center: Point) -> Column:
        diffs = (
            col(name) / _HEADROOM - value / _HEADROOM
            for name, value in zip(DELTAS, center)
        )
        return reduce(hypot, diffs)

    candidates = (
        struct(distance_to(center).alias("distance"), lit(cluster_id).alias("number"))
        for cluster_id, center in enumerate(centers)
    )
    return array_min(array(*candidates))["number"]


def _has_converged(center: Point, mean: Point) -> bool:
    return all(math.isclose(a, b, abs_tol=_TOLERANCE) for a, b in zip(center, mean))
