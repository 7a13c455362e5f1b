"""Deterministic k-means whose clusters depend only on the data, not on its partitioning.

MLlib's initialisation samples per partition and may leave a cluster empty. Here, several runs are
initialised over all rows with k-means++, using id hashes instead of random numbers. The runs share their
first iterations, then the one with the lowest total squared error continues. Each pass is one aggregation.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    avg,
    coalesce,
    col,
    expr,
    from_json,
    get,
    lit,
    log,
    min_by,
    posexplode,
    shiftrightunsigned,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

STARTS = 16
SHARED_PASSES = 3
MAX_PASSES = 200
# Stop iterating once at most this fraction of rows is closer to another cluster's centroid.
CONVERGENCE_FRACTION = 0.005
# Vectors whose squared distance is below this differ only by rounding error.
_DISTANCE_EPSILON = 1e-20

Centres = list[list[float]]


def _array_literal(values: Sequence, depth: int) -> Column:
    return from_json(lit(json.dumps(values)), "array<" * depth + "double" + ">" * depth)


def _squared_distances(centroids: Column, features_col: str) -> Column:
    """Return an array of the row's squared distances to each centroid."""

    def squared_distance(centroid: Column) -> Column:
        squared_diffs = zip_with(features_col, centroid, lambda a, b: (a - b) * (a - b))
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    return transform(centroids, squared_distance)


def _nearest_centre(centroids: Column, features_col: str) -> Column:
    """Return the nearest centroid's squared distance (``gap``) and index (``place``) as a struct."""
    sq_distances = _squared_distances(centroids, features_col)
    return array_min(
        transform(
            sq_distances,
            lambda sq_distance, index: struct(
                sq_distance.alias("gap"), index.alias("place")
            ),
        )
    )


def _mean(features_col: str, num_features: int) -> Column:
    return expr(
        f"array({', '.join(f'avg({features_col}[{index}])' for index in range(num_features))})"
    )


def _assign_per_start(
    df: DataFrame, features_col: str, run_centroids: Sequence[Centres]
) -> DataFrame:
    """Explode each row into one row per run (``start``), with its ``nearest`` centroid in that run."""
    nearest = transform(
        _array_literal(run_centroids, 3),
        lambda centroids: _nearest_centre(centroids, features_col),
    )
    return df.select("*", posexplode(nearest).alias("start", "nearest"))


def _init_kmeans_plus_plus(
    df: DataFrame, id_col: str, features_col: str, k: int
) -> list[Centres]:
    """Sample each centroid with probability proportional to squared distance, using exponential sort keys."""
    run_centroids: list[Centres] = [[] for _ in range(STARTS)]
    sq_distance = coalesce("nearest.gap", lit(1.0))
    for centroid_index in range(k):
        uniform = (
            shiftrightunsigned(xxhash64(id_col, "start", lit(centroid_index)), 12) + 0.5
        ) / 2.0**52
        candidates = _assign_per_start(df, features_col, run_centroids).filter(
            sq_distance > _DISTANCE_EPSILON
        )
        for run, centroid in (
            candidates.groupBy("start")
            .agg(min_by(features_col, -log(uniform) / sq_distance))
            .collect()
        ):
            run_centroids[run].append(centroid)
    return run_centroids


def _select_best_start(
    df: DataFrame, features_col: str, run_centroids: list[Centres]
) -> Centres:
    mean = _mean(features_col, len(run_centroids[0][0]))
    for _ in range(SHARED_PASSES):
        clusters = (
            _assign_per_start(df, features_col, run_centroids)
            .groupBy("start", "nearest.place")
            .agg(mean, F.sum("nearest.gap"))
        )
        run_centroids = [[] for _ in range(STARTS)]
        errors = np.zeros(STARTS)
        for run, _, centroid, error in sorted(clusters.collect()):
            run_centroids[run].append(centroid)
            errors[run] += error
    # Compare in single precision so that summation order cannot break ties between equivalent runs.
    return run_centroids[errors.astype(np.float32).round(9).argmin()]


def with_clusters(df: DataFrame, id_col: str, features_col: str, k: int) -> DataFrame:
    """Add a zero-based ``cluster_no`` and the ``distance`` from ``features_col`` to the cluster's centroid.

    All ``k`` clusters are non-empty unless there are fewer than ``k`` distinct vectors. ``df`` is scanned
    on every pass, so it should be checkpointed.
    """
    if df.isEmpty():
        return df.withColumns({"cluster_no": lit(0), "distance": lit(0.0)})
    centroids = _select_best_start(
        df, features_col, _init_kmeans_plus_plus(df, id_col, features_col, k)
    )

    for _ in range(MAX_PASSES):
        assigned = df.withColumn(
            "cluster_no",
            _nearest_centre(_array_literal(centroids, 2), features_col)["place"],
        )
        clusters = assigned.groupBy("cluster_no").agg(
            _mean(features_col, len(centroids[0]))
        )
        new_centroids = [mean for _, mean in sorted(clusters.collect())]
        reassigned_fraction, farthest = (
            assigned.withColumn(
                "nearest",
                _nearest_centre(_array_literal(new_centroids, 2), features_col),
            )
            .agg(
                avg((col("nearest.place") != col("cluster_no")).cast("int")),
                F.max(struct("nearest.gap", features_col)),
            )
            .first()
        )
        if len(new_centroids) < k and farthest[0] > _DISTANCE_EPSILON:
            new_centroids.append(farthest[1])
        elif (
            len(new_centroids) == len(centroids)
            and reassigned_fraction <= CONVERGENCE_FRACTION
        ):
            sq_distance = get(
                _squared_distances(_array_literal(new_centroids, 2), features_col),
                "cluster_no",
            )
            return assigned.withColumn("distance", sqrt(sq_distance))
        centroids = new_centroids
    raise RuntimeError(f"the groups did not settle in {MAX_PASSES} passes")
