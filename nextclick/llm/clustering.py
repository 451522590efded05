"""Exact k-means on integer vectors, using distance bounds to skip most full centroid searches.

Each iteration is one pass over the materialized vectors. Every vector keeps a lower bound on its
distance to all centroids other than its own. When centroids move, these bounds are relaxed by the
bounds from ``drift``, and only vectors whose assignment may have changed are compared with every
centroid. The result is identical to that of Lloyd's algorithm.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    count,
    floor,
    lit,
    posexplode,
    sha2,
    size,
    transform,
)

from nextclick.arrow_steps import Columns, create_local_df, map_batches
from nextclick.llm.drift import centroid_drift_bounds
from nextclick.llm.tasks import IterativeTable

# Up to this L2 norm, the squared distance between two vectors fits in 64 bits.
MAX_LENGTH = 2**30

# Safety margin for bounds, relative to the underlying distances. Far exceeds any rounding error.
_TOLERANCE = 1e-7
_BLOCK_CELLS = 2_000_000

_STATE_SCHEMA = "vec_id bigint, vector array<int>, cluster int, distance bigint, lower double, searches int"


@dataclass(frozen=True)
class ClusteringResult:
    """The result of :func:`cluster_vectors`.

    Attributes:
        assignments: One row per vector, with its ``vec_id``, ``cluster``, squared ``distance`` to
            the centroid, and ``searches``, the number of passes in which it needed a full search.
        centroids: One row per ``cluster``, with its ``centroid``, ``size`` and ``inertia`` (the sum
            of squared distances).
    """

    assignments: DataFrame
    centroids: DataFrame


def quantise(embeddings: DataFrame, dimensions: int, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector``, floor(``scale`` * x), per valid ``embedding``.

    Embeddings are dropped if they are null, don't match ``dimensions``, have a null or non-finite
    component, or have a scaled norm above ``MAX_LENGTH``. Extra columns are ignored.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale).alias("scaled")
    # A null component makes this null, and Spark treats NaN as greater than any number.
    squared_norm = aggregate("scaled", lit(0.0), lambda acc, x: acc + x * x)
    vector = transform("scaled", lambda x: floor(x).cast("int")).alias("vector")
    return (
        embeddings.filter(size("embedding") == dimensions)
        .select(F.col("vec_id").cast("bigint").alias("vec_id"), scaled)
        .filter(squared_norm <= float(MAX_LENGTH) ** 2)
        .select("vec_id", vector)
    )


def cluster_vectors(
    vectors: DataFrame, k: int, rounds: int, seed: int = 0
) -> ClusteringResult:
    """Cluster the output of :func:`quantise` around ``k`` centroids, using exact arithmetic.

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``. Each of
    up to ``rounds`` iterations assigns every vector to its nearest centroid and moves each centroid
    to the floor of its cluster's mean. Vectors are reassigned after the last iteration. The loop
    stops early once no centroid moves.

    Ties go to the lower cluster id, and the centroid of an empty cluster stays unchanged, so
    duplicate initial centroids leave clusters empty. Duplicate rows each count. Vectors with null
    ids are clustered too, but are picked last as initial centroids. With fewer than ``k`` vectors
    there are as many clusters as vectors, and empty input gives empty output. Only centroids are
    collected to the driver, so it is safe for one cluster to hold all vectors.
    """
    if k < 1 or rounds < 0:
        raise ValueError("k must be at least 1, and rounds at least 0")
    spark = vectors.sparkSession
    state_table = IterativeTable(vectors.sparkSession, "clusters")
    initial_columns = "0 AS cluster", "0L AS distance", "0D AS lower", "0 AS searches"
    state = state_table.store(vectors.selectExpr("vec_id", "vector", *initial_columns))
    sample_key = sha2(concat(lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    seeds = (
        state.orderBy(sample_key.asc_nulls_last(), "vector").select("vector").take(k)
    )
    centroids = np.array([row.vector for row in seeds], np.int64)

    def assign_clusters(step: _AssignmentStep) -> DataFrame:
        return state_table.store(map_batches(state, step.apply, _STATE_SCHEMA))

    if seeds:
        state = assign_clusters(
            _AssignmentStep(
                centroids, np.zeros(len(seeds)), _half_centroid_distances(centroids)
            )
        )
    for _ in range(rounds if seeds else 0):
        updated, radii = _compute_centroids_and_radii(state, centroids)
        if np.array_equal(updated, centroids):
            break
        state, centroids = (
            assign_clusters(_AssignmentStep.after_move(centroids, updated, radii)),
            updated,
        )

    centroids_df = create_local_df(
        spark, enumerate(centroids.tolist()), "cluster int, centroid array<int>"
    )
    inertia = F.sum(F.col("distance").cast("decimal(38)")).alias("inertia")
    totals = state.groupBy("cluster").agg(count("*").alias("size"), inertia)
    return ClusteringResult(
        state.select("vec_id", "cluster", "distance", "searches"),
        spark.createDataFrame(
            centroids_df.join(totals, "cluster", "left").fillna(0).toArrow()
        ),
    )


def _compute_centroids_and_radii(
    state: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the updated centroids and each old centroid's distance to its farthest vector."""
    exploded = state.select("cluster", "distance", posexplode("vector"))
    stats = exploded.groupBy("cluster", "pos").agg(
        F.sum("col"), count("*"), F.max("distance")
    )
    clusters, dims, totals, sizes, max_distances = (
        col.to_numpy() for col in stats.toArrow().columns
    )
    updated = centroids.copy()
    radii = np.zeros(len(centroids))
    updated[clusters, dims], radii[clusters] = totals // sizes, np.sqrt(max_distances)
    return updated, radii


@dataclass(frozen=True)
class _AssignmentStep:
    """One pass that assigns each vector to its nearest centroid.

    Attributes:
        centroids: The current centroids.
        approaches: Per cluster, an upper bound on how much closer any other centroid has moved to
            the cluster's vectors.
        half_gaps: Per cluster, half the distance to the nearest other centroid.
    """

    centroids: np.ndarray
    approaches: np.ndarray
    half_gaps: np.ndarray

    @classmethod
    def after_move(
        cls, before: np.ndarray, after: np.ndarray, radii: np.ndarray
    ) -> _AssignmentStep:
        slack = _TOLERANCE * np.linalg.norm(after - before, axis=1).max()
        spheres = zip(before, radii * (1 + _TOLERANCE))
        bounds = (centroid_drift_bounds(*sphere, before, after) for sphere in spheres)
        max_drifts = [
            np.delete(row, cluster).max(initial=-np.inf)
            for cluster, row in enumerate(bounds)
        ]
        return cls(after, np.array(max_drifts) + slack, _half_centroid_distances(after))

    def apply(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        block_size = _BLOCK_CELLS // sum(self.centroids.shape) + 1
        for batch in batches:
            for offset in range(0, len(batch), block_size):
                yield self._assign(batch.slice(offset, block_size))

    def _assign(self, block: pa.RecordBatch) -> Columns:
        vectors = (
            block["vector"]
            .flatten()
            .to_numpy()
            .astype(np.int64)
            .reshape(len(block), -1)
        )
        clusters = block["cluster"].to_numpy().copy()
        distances = _squared_norms(vectors - self.centroids[clusters])
        lower = block["lower"].to_numpy() - self.approaches[clusters]
        needs_search = np.sqrt(distances) * (1 + _TOLERANCE) >= np.maximum(
            lower, self.half_gaps[clusters]
        )

        nearest = _find_nearest_centroids(vectors[needs_search], self.centroids)
        clusters[needs_search], distances[needs_search], lower[needs_search] = nearest
        return {
            "vec_id": block["vec_id"],
            "vector": block["vector"],
            "cluster": clusters,
            "distance": distances,
            "lower": lower,
            "searches": block["searches"].to_numpy() + needs_search,
        }


def _find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each vector's nearest centroid, the squared distance to it, and a lower bound.

    The bound applies to the (unsquared) distance to the second-nearest centroid.
    """
    sq_distances = (
        _squared_norms(vectors)[:, None]
        - 2 * vectors @ centroids.T
        + _squared_norms(centroids)
    )
    rows = np.arange(len(vectors))
    nearest = sq_distances.argmin(axis=1)
    masked = sq_distances.astype(float)
    masked[rows, nearest] = np.inf
    return (
        nearest,
        sq_distances[rows, nearest],
        np.sqrt(masked.min(axis=1)) * (1 - _TOLERANCE),
    )


def _half_centroid_distances(centroids: np.ndarray) -> np.ndarray:
    blocks = np.array_split(centroids, len(centroids) ** 2 // _BLOCK_CELLS + 1)
    return (
        np.concatenate(
            [_find_nearest_centroids(block, centroids)[2] for block in blocks]
        )
        / 2
    )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
