"""Test bound-pruned k-means against a reference Lloyd's algorithm using integer arithmetic."""

import hashlib
import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from nextclick.llm import jobs
from nextclick.llm.clustering import cluster_vectors, quantise
from nextclick.llm.drift import centroid_drift_bounds
from tests.llm.corpora import to_sorted_tuples


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_kmeans(rows, k, rounds, seed):
    """Run Lloyd's algorithm; return (id, cluster, squared distance) per row, and the centroids."""
    shuffled = sorted(
        rows, key=lambda row: (row[0] is None, sha256(f"{seed}:{row[0]}"), row[1])
    )
    centroids = [vector for _, vector in shuffled[:k]]

    def find_nearest_centroid(vector):
        squared_distances = (
            sum((x - c) ** 2 for x, c in zip(vector, centroid))
            for centroid in centroids
        )
        return min(enumerate(squared_distances), key=lambda pair: pair[1])

    for _ in range(rounds):
        clusters = [find_nearest_centroid(vector)[0] for _, vector in rows]
        for cluster_id in set(clusters):
            members = [
                vector
                for (_, vector), cluster in zip(rows, clusters)
                if cluster == cluster_id
            ]
            centroids[cluster_id] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    return [
        (vec_id, *find_nearest_centroid(vector)) for vec_id, vector in rows
    ], centroids


def cluster_and_verify(spark, rows, k, rounds):
    """Run ``cluster_vectors``, assert that it matches the reference, and return the result."""
    vectors = spark.createDataFrame(rows, "vec_id bigint, vector array<int>")
    result = cluster_vectors(vectors.coalesce(3), k, rounds, seed=5)
    assignments, centroids = reference_kmeans(rows, k, rounds, seed=5)
    assert to_sorted_tuples(
        result.assignments.drop("searches").collect()
    ) == to_sorted_tuples(assignments)
    assert [tuple(row) for row in result.centroids.sort("cluster").collect()] == [
        (cluster_id, centroid, len(distances), sum(distances))
        for cluster_id, centroid in enumerate(centroids)
        for distances in [
            [distance for _, cluster, distance in assignments if cluster == cluster_id]
        ]
    ]
    return result


@pytest.mark.parametrize("dimensions", [1, 2, 3, 16])
def test_drift_bounds_hold_for_points_within_radius(dimensions):
    rng = np.random.default_rng(dimensions)
    bound_ratios = []
    for _ in range(200):
        centre = rng.integers(-30, 30, dimensions)
        radius = rng.choice([0, 2, 10, 60])
        old_centroids = np.vstack([centre, rng.integers(-30, 30, (7, dimensions))])
        new_centroids = old_centroids + rng.integers(
            -1, 2, old_centroids.shape
        ) * rng.choice([1, 5, 40])
        directions = rng.normal(size=(300, dimensions))
        lengths = radius * np.minimum(rng.uniform(0, 3, (300, 1)), 1)
        points = (
            centre
            + directions / np.linalg.norm(directions, axis=1, keepdims=True) * lengths
        )[:, None]
        distance_reductions = np.linalg.norm(
            points - old_centroids, axis=2
        ) - np.linalg.norm(points - new_centroids, axis=2)
        bounds = centroid_drift_bounds(centre, radius, old_centroids, new_centroids)
        drifts = np.linalg.norm(new_centroids - old_centroids, axis=1)
        assert (distance_reductions <= bounds + 1e-9).all() and (bounds <= drifts).all()
        bound_ratios += list(bounds[drifts > 0] / drifts[drifts > 0])
    assert np.mean(bound_ratios) < 0.6


def test_bounds_prune_most_searches_on_clustered_vectors(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(0, 300, (12, 4))
    points = rng.normal(centres[rng.integers(0, 12, 900)], 25)
    result = cluster_and_verify(
        spark, list(enumerate(points.astype(int).tolist())), k=12, rounds=6
    )
    assert 1 < result.assignments.groupBy().avg("searches").first()[0] < 3


def test_handles_ties_duplicates_null_ids_and_skew(spark):
    grid = np.random.default_rng(2).integers(-2, 3, (200, 2)).tolist()
    rows = [
        *enumerate(grid + [[1, 1]] * 150),
        (7, grid[7]),
        (7, [0, -2]),
        (None, [9, 9]),
    ]
    result = cluster_and_verify(spark, rows, k=9, rounds=4)
    assert result.centroids.filter("size = 0").count() > 0


@pytest.mark.parametrize(
    "n_rows, k, rounds", [(0, 3, 2), (2, 5, 2), (6, 1, 1), (6, 2, 0)]
)
def test_handles_few_vectors_clusters_or_rounds(spark, n_rows, k, rounds):
    cluster_and_verify(
        spark, [(n, [n * n - 7, -(2**29) * (n % 2)]) for n in range(n_rows)], k, rounds
    )


def test_quantise_drops_invalid_embeddings(spark):
    valid = [[-0.001, 0.5], [0.00390625, -0.00390625]]
    invalid = [
        None,
        [],
        [1.0],
        [1.0] * 3,
        [1.0, None],
        [math.nan, 0.0],
        [0.0, -math.inf],
        [1e30, 0.0],
    ]
    rows = [
        (vec_id, embedding, "mine", "mine")
        for vec_id, embedding in enumerate(valid + invalid)
    ]
    schema = "vec_id int, embedding array<float>, vector string, scaled string"
    actual = quantise(spark.createDataFrame(rows, schema), 2).collect()
    assert to_sorted_tuples(actual) == [(0, [-1, 128]), (1, [1, -1])]


def test_embedding_clusters_job_matches_reference_kmeans(spark, sample_dir, tmp_path):
    table = pq.read_table(
        f"{sample_dir}/embeddings.parquet", columns=["vec_id", "embedding"]
    )
    rows = [
        (vec_id, [math.floor(256 * x) for x in embedding])
        for vec_id, embedding in zip(*table.to_pydict().values())
    ]
    invalid = {"vec_id": [-1, -2, -3], "embedding": [None, [0.1] * 63, [math.inf] * 64]}
    input_table = pa.concat_tables([table, pa.table(invalid, table.schema)])
    pq.write_table(input_table, tmp_path / "embeddings.parquet")
    assignments, centroids = reference_kmeans(rows, 40, 5, seed=2)
    inertias = [
        sum(distance for _, cluster, distance in assignments if cluster == cluster_id)
        for cluster_id in range(40)
    ]
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    expected = [
        (*row, inertias[row[1]], sum(inertias), digests[row[1]]) for row in assignments
    ]
    actual = jobs.embedding_clusters(spark, str(tmp_path)).drop("searches")
    assert to_sorted_tuples(actual.collect()) == to_sorted_tuples(expected)
    assert [dtype for _, dtype in actual.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 3,
        "string",
    ]
