"""Property-based tests for the NumPy code that runs inside Spark tasks. No Spark session is required."""

from collections import Counter
from fractions import Fraction
from itertools import combinations_with_replacement
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketlab.operators.clustering.binary import Clusters
from basketlab.operators.clustering.dense import distances_to, nearest_mean, reassign
from basketlab.operators.clustering.summary import Summary
from basketlab.operators.mining import blocks
from basketlab.operators.mining.blocks import Bitmaps, Block, encode_itemsets

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)
items = st.integers(0, 7)
nullable_baskets = st.none() | st.lists(st.none() | items, max_size=9)
basket_lists = st.lists(nullable_baskets, min_size=1, max_size=140)
points = st.lists(
    st.lists(st.integers(-3, 3), min_size=3, max_size=3), min_size=1, max_size=30
)


def create_block(baskets):
    return Block.of(pa.array([[99], *baskets], pa.list_(pa.int64()))[1:])


@hypothesis_settings
@given(basket_lists, st.lists(st.sets(items, max_size=3), min_size=1))
def test_bitmaps_count_baskets_containing_each_itemset(baskets, itemsets):
    bitmaps = Bitmaps(create_block(baskets), pa.array(range(8)))
    (chunk,) = encode_itemsets(itemsets, range(8))
    expected = [
        sum(itemset <= set(basket or ()) for basket in baskets) for itemset in itemsets
    ]
    assert np.bitwise_count(bitmaps.covers(chunk)).sum(axis=1).tolist() == expected


@hypothesis_settings
@given(basket_lists, st.sampled_from([0, 256]))
def test_both_pair_counting_strategies_match_brute_force(baskets, max_matrix_items):
    block, actual = create_block(baskets), Counter()
    with patch.multiple(
        blocks, MATRIX_PRODUCT_ITEMS=max_matrix_items, PAIRS_PER_CHUNK=20
    ):
        for a, b, counts in block.pair_counts():
            item_values = np.array(block.items)
            for *pair, count in zip(item_values[a], item_values[b], counts):
                actual[tuple(sorted(pair))] += count
    normalized_baskets = (sorted(set(basket or ()) - {None}) for basket in baskets)
    assert actual == Counter(
        p
        for basket in normalized_baskets
        for p in combinations_with_replacement(basket, 2)
    )


@hypothesis_settings
@given(points, points, st.sampled_from([0.0, 0.1, 1e9]))
def test_nearest_mean_by_matrix_product_matches_direct_distances(rows, means, offset):
    matrix = np.array(rows) + offset
    centroids = np.array(means) + offset
    assert (
        nearest_mean(matrix, centroids)
        == distances_to(matrix, centroids).argmin(axis=1)
    ).all()


@hypothesis_settings
@given(points, points, st.sampled_from([0.0, 0.05, 2.0]), st.sampled_from([0.0, 1e9]))
def test_reassignment_count_matches_full_recomputation(rows, means, drift, offset):
    matrix = np.array(rows) + offset
    centroids = np.array(means) + offset
    previous_centroids = centroids + drift * np.random.default_rng(0).integers(
        -1, 2, centroids.shape
    )
    assignments, num_reassigned = reassign(matrix, centroids, previous_centroids)
    assert (assignments == nearest_mean(matrix, centroids)).all()
    assert (
        num_reassigned
        == (assignments != nearest_mean(matrix, previous_centroids)).sum()
    )


@hypothesis_settings
@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(0, 3)), min_size=2, max_size=5)
)
def test_binary_distance_comparison_is_exact_for_trillions_of_points(deltas):
    sizes = [3 * 10**12 + delta for delta, _ in deltas]
    totals = [10**12 + delta for _, delta in deltas]
    clusters = Clusters(
        list(range(len(sizes))), "long", sizes, [total**2 for total in totals]
    )
    nearest, _ = clusters.measure(np.array([1]), np.array(totals)[:, None])
    exact_distances = [
        (1 - Fraction(total, size)) ** 2 for total, size in zip(totals, sizes)
    ]
    assert nearest[0] == exact_distances.index(min(exact_distances))


@hypothesis_settings
@given(points, st.integers(1, 6))
def test_summary_preserves_total_weight_and_mean(rows, max_size):
    matrix = np.array(rows, float)
    summary = Summary.merged([Summary(matrix, np.ones(len(rows)))], max_size, seed=0)
    assert len(summary.weights) == min(max_size, len(np.unique(matrix, axis=0)))
    assert summary.weights.sum() == len(rows)
    assert summary.weights @ summary.means == pytest.approx(matrix.sum(axis=0))
