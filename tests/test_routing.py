"""Tests for k-means with centroids too large for one task, shuffled as packed sparse vectors."""

import numpy as np
import pytest

from basketlab.operators import routing
from basketlab.operators.clustering.routed import RoutedSpace
from basketlab.scaling.limits import create_local_df
from basketlab.scaling.parcels import pack_sparse_vector, unpack_sparse_vector
from tests.brute_force import BinaryMean, run_kmeans
from tests.helpers import assert_rows_equal


@pytest.mark.parametrize(
    "slots, counts", [([], []), ([0], [0]), ([3, 259, 2**40], [255, 2**53, 256])]
)
def test_pack_sparse_vector_round_trip(slots, counts):
    packed = pack_sparse_vector(
        (np.array(slots, np.int64), np.array(counts, np.float64))
    )
    assert [array.tolist() for array in unpack_sparse_vector(packed)] == [slots, counts]


def test_iteration_stores_under_four_bytes_per_feature(
    spark, stored_bytes, monkeypatch
):
    monkeypatch.setattr(routing, "ROUTES_PER_SHARD", 1000)
    sets = {
        n: {f"common {n % 3}", *(f"rare {7 * n + m}" for m in range(20))}
        for n in range(600)
    }
    rows = [(entity, sorted(features)) for entity, features in sets.items()]
    with RoutedSpace(
        create_local_df(spark, rows, "entity long, features array<string>")
    ) as space:
        seeds, _ = space.start([0, 1, 2])
        stored_bytes()
        ((centroids, _),) = space.step([(seeds, None)])
        assert stored_bytes() < 4 * sum(map(len, sets.values()))
        assert_rows_equal(
            space.assign(centroids),
            run_kmeans(sets, BinaryMean, [0, 1, 2], max_iter=2).rows(),
        )
