"""Cluster engine speed, load and ground speed into operating regimes with k-means.

k-means needs many restarts to be reliable, and each would take dozens of passes over the per-second data. The
restarts therefore run on a histogram of bounded size, and only the best result is refined on the full dataset.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canlake.models.moments import compute_moments
from canlake.operators.points import second_levels
from canlake.workspace import checkpoint

SIGNALS = ("engine_speed", "engine_load", "ground_speed")
SCALED_COLUMNS = tuple(f"scaled_{signal}" for signal in SIGNALS)

# Histogram cells widen with distance from the mean and the outermost are unbounded, so there are at most 49^3 cells.
CELLS_PER_STDDEV = 6
MAX_CELL_INDEX = 24

NUM_RESTARTS = 20
MAX_ITERATIONS = 50
CONVERGENCE_TOLERANCE = 0.005


def cluster_operating_regimes(
    samples: DataFrame, num_regimes: int = 4, seed: int = 0
) -> DataFrame:
    """Return the signal medians and a zero-based `regime` for every second that has all three signals."""
    per_second = checkpoint(second_levels(samples, SIGNALS).dropna())
    moments = compute_moments(per_second, SIGNALS)
    scaling_matrix = np.diag((moments.covariance.diagonal() > 0) / moments.deviations)
    scaled = per_second.withColumns(
        dict(zip(SCALED_COLUMNS, map(moments.centred_sum, scaling_matrix)))
    )

    regime = F.lit(0)
    if moments.rows:
        regime = _nearest_centroid(
            _refine_centroids(
                scaled, _init_centroids(*_build_histogram(scaled), num_regimes, seed)
            )
        )
    return scaled.select("file_name", "epoch_second", *SIGNALS, regime.alias("regime"))


def _build_histogram(scaled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroid and row count of each non-empty histogram cell."""
    cell_indices = [
        F.expr(
            f"greatest(-{MAX_CELL_INDEX}, least(floor(asinh({column}) * {CELLS_PER_STDDEV}), {MAX_CELL_INDEX}))"
        )
        for column in SCALED_COLUMNS
    ]
    cells = np.array(
        sorted(
            scaled.groupBy(cell_indices)
            .agg(*map(F.avg, SCALED_COLUMNS), F.count("*"))
            .collect()
        )
    )
    return cells[:, len(SCALED_COLUMNS) : -1], cells[:, -1]


def _init_centroids(
    points: np.ndarray, weights: np.ndarray, num_regimes: int, seed: int
) -> np.ndarray:
    """Return the best centroids from several weighted k-means++ runs, sorted by engine speed."""
    rng = np.random.default_rng(seed)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids, sampling_weights = points[:0], weights
        while len(centroids) < num_regimes and sampling_weights.any():
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(MAX_ITERATIONS):
            membership = (
                squared_distances(centroids).argmin(axis=1)
                == np.arange(len(centroids))[:, None]
            ) * weights
            membership = membership[membership.any(axis=1)]
            centroids, previous_centroids = (
                membership @ points / membership.sum(axis=1, keepdims=True),
                centroids,
            )
            if np.array_equal(centroids, previous_centroids):
                break
        return centroids

    best = min(
        (run_kmeans() for _ in range(NUM_RESTARTS)),
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    )
    return np.resize(best[best[:, 0].argsort()], (num_regimes, len(SCALED_COLUMNS)))


def _refine_centroids(scaled: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm on the full dataset until the fraction of reassigned rows is within tolerance."""
    previous_centroids = None
    for _ in range(MAX_ITERATIONS):
        regime = _nearest_centroid(centroids)
        is_reassigned = (
            F.lit(True)
            if previous_centroids is None
            else regime != _nearest_centroid(previous_centroids)
        )
        clusters = (
            scaled.groupBy(regime.alias("regime"))
            .agg(
                F.array(*map(F.avg, SCALED_COLUMNS)).alias("mean"),
                F.count("*").alias("seconds"),
                F.count_if(is_reassigned).alias("moved"),
            )
            .collect()
        )
        means = centroids.copy()
        for cluster in clusters:
            means[cluster["regime"]] = cluster["mean"]

        if empty_clusters := set(range(len(centroids))) - {
            cluster["regime"] for cluster in clusters
        }:
            distance, *farthest_point = scaled.select(
                F.max(
                    F.struct(
                        F.array_min(_squared_distances(centroids)), *SCALED_COLUMNS
                    )
                )
            ).first()[0]
            if distance < np.finfo(float).eps ** 1.5:
                return centroids
            centroids = centroids.copy()
            previous_centroids = None
            centroids[min(empty_clusters)] = farthest_point
        elif sum(
            cluster["moved"] for cluster in clusters
        ) <= CONVERGENCE_TOLERANCE * sum(cluster["seconds"] for cluster in clusters):
            return previous_centroids
        else:
            centroids, previous_centroids = means, centroids
    return centroids


def _squared_distances(centroids: np.ndarray) -> Column:
    distance_exprs = [
        " + ".join(
            f"pow({column} - ({value!r}D), 2)"
            for column, value in zip(SCALED_COLUMNS, centroid)
        )
        for centroid in centroids.tolist()
    ]
    return F.array(*map(F.expr, distance_exprs))


def _nearest_centroid(centroids: np.ndarray) -> Column:
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
