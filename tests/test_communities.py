"""Test the storage size and precision of the weights used to fit soft communities."""

import numpy as np
import pytest

from basketlab.operators.clustering import communities
from basketlab.scaling import parcels
from basketlab.scaling.limits import create_local_df

ITEMS, COMMUNITIES = 3000, 4


@pytest.fixture
def baskets(spark):
    rows = [
        (n, [f"common {n % 3}", *(f"rare {m}" for m in range(n, n + 15))])
        for n in range(0, ITEMS, 10)
    ]
    return create_local_df(spark, rows, "id long, items array<string>")


def test_iteration_stores_under_six_bytes_per_weight(baskets, stored_bytes):
    communities.fit_soft_communities(baskets, COMMUNITIES, seed=1, passes=1)
    baseline_bytes = stored_bytes()
    communities.fit_soft_communities(baskets, COMMUNITIES, seed=1, passes=2)
    assert stored_bytes() - baseline_bytes < 6 * COMMUNITIES * ITEMS


def test_packing_preserves_relative_precision_across_magnitudes():
    weights = np.pi * 10.0 ** np.arange(-300, 12)
    _, unpacked = parcels.unpack_sparse_vector(
        parcels.pack_sparse_vector((np.arange(len(weights)), weights))
    )
    assert unpacked == pytest.approx(weights, rel=1e-11, abs=0)


def test_quantized_weights_match_full_precision_mixtures(baskets, monkeypatch):
    def fit_mixtures():
        model = communities.fit_soft_communities(baskets, COMMUNITIES, seed=1)
        return np.array([row["mixture"] for row in sorted(model.mixtures.collect())])

    actual = fit_mixtures()
    monkeypatch.setattr(parcels, "DROPPED_BITS", 0)
    assert actual == pytest.approx(fit_mixtures(), abs=1e-7)
