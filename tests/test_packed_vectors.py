"""Tests that the packed encoding of blocked dense vectors is compact and lossless."""

import numpy as np
import pyarrow as pa
import pytest

from basketlab import assign_nearest, squared_distance, update_centroids
from basketlab.operators.clustering.kmeans import find_nearest_neighbours
from basketlab.scaling.limits import create_local_df
from basketlab.scaling.packed_vectors import (
    pack_vectors,
    materialize_packed,
    iter_vectors,
)
from tests.helpers import assert_rows_equal

POINTS_SCHEMA = "entity long, block long, vector array<double>"


def create_blocked_points_df(spark, matrix):
    blocked_vectors = (
        enumerate(np.split(vector.astype(float), 2)) for vector in matrix
    )
    rows = [
        (n, block, values.tolist())
        for n, blocks in enumerate(blocked_vectors)
        for block, values in blocks
    ]
    return create_local_df(spark, rows, POINTS_SCHEMA)


def test_pack_vectors_round_trip():
    vectors = [
        [],
        [0, 255],
        [-1, 256],
        [40_000],
        [0.1, 1],
        [1e300, np.inf],
        None,
        [1, None],
    ]
    packed = pack_vectors(iter_vectors(pa.array(vectors, pa.list_(pa.float64()))))
    unpacked = [
        None if vector is None else vector.tolist() for vector in iter_vectors(packed)
    ]
    assert unpacked == [*vectors[:-1], None]


def test_binary_nearest_neighbours_store_under_three_bytes_per_coordinate(
    spark, stored_bytes
):
    bits = np.random.default_rng(0).integers(0, 2, (9, 2000))
    distances = np.square(bits[:, None] - bits).sum(axis=2) + np.diag(
        [np.inf] * len(bits)
    )
    assert_rows_equal(
        find_nearest_neighbours(create_blocked_points_df(spark, bits)),
        enumerate(distances.argmin(axis=1).tolist()),
    )
    assert stored_bytes() < 3 * bits.size


@pytest.mark.parametrize("offset", [0, 0.125, 10**12])
def test_centroid_distances_keep_precision_for_fractional_and_large_values(
    spark, offset
):
    matrix = np.random.default_rng(1).integers(0, 9, (4, 6))
    points = create_blocked_points_df(spark, matrix + offset)
    assignments = spark.range(4).selectExpr("id entity", "id div 2 cluster")
    actual_df = assign_nearest(
        points, update_centroids(materialize_packed(points), assignments), True
    )
    distances = np.square(matrix[:, None] - matrix.reshape(2, 2, 6).mean(axis=1)).sum(
        axis=2
    )
    assert_rows_equal(
        actual_df.select("entity", "distances"), enumerate(distances.tolist())
    )


def test_distance_is_null_for_incomplete_packed_vectors(spark):
    vectors = [[1.0, 2.0], [4.0, 2.5], [1.0], [1.0, None], None]
    points = materialize_packed(
        create_local_df(
            spark, [(n, 0, v) for n, v in enumerate(vectors)], POINTS_SCHEMA
        )
    )
    actual_df = squared_distance(
        points, spark.range(6).selectExpr("0L entity_a", "id entity_b")
    )
    assert_rows_equal(
        actual_df,
        [(0, n, distance) for n, distance in enumerate([0.0, 9.25, *[None] * 4])],
    )
