"""Tests for basket transposition, item membership and vector distances."""

from itertools import combinations

import pytest

from basketlab import (
    contains_item,
    dense_vectors,
    distinct_items,
    incidence,
    item_distances,
    key_vectors,
    restrict_entities,
    restrict_items,
    squared_distance,
)
from basketlab.operators.baskets import relabel_items
from basketlab.operators.neighbours import neighbour_counts
from basketlab.scaling.limits import create_local_df
from tests.helpers import assert_rows_equal, create_baskets_df, create_single_column_df

PAIRS_SCHEMA = "entity_a string, entity_b string"
DISTANCES = [
    ("n1", "n2", 1),
    ("n3", "n1", 2),
    ("mid", "s1", 3),
    ("n1", "s2", 8),
    ("n1", "s2", 8),
    ("s1", "s1", 0),
    ("n1", "unknown", None),
    (None, "n1", None),
]


@pytest.fixture
def revised(spark):
    """Return baskets where key q is duplicated and item c appears only in its superseded row."""
    return create_baskets_df(spark, ["q,a,c", "p,a,a", "q,b"])


def test_duplicate_key_keeps_first_position_and_latest_items(revised):
    assert_rows_equal(distinct_items(revised), zip("abc"))
    assert_rows_equal(incidence(revised), [("a", "p"), ("b", "q"), ("c", None)])
    expected_vectors = [
        ("a", 0, [0.0, 1.0]),
        ("b", 0, [1.0, 0.0]),
        ("c", 0, [0.0, 0.0]),
    ]
    assert_rows_equal(dense_vectors(revised), expected_vectors)
    expected_maps = [
        (entity, 0, dict(zip("qp", bits))) for entity, _, bits in expected_vectors
    ]
    assert_rows_equal(incidence(revised, as_map=True), expected_maps)


def test_blocks_concatenate_to_full_vector(spark, trees):
    blocks_df = dense_vectors(
        trees,
        create_single_column_df(spark, ["mid", "unknown"], "entity string"),
        width=3,
    )
    expected = [[0.0, 0.0, 1.0], [0.0, 1.0, 1.0], [0.0, 0.0]]
    assert_rows_equal(
        blocks_df, [("mid", block, bits) for block, bits in enumerate(expected)]
    )


def test_contains_item_returns_false_for_unknown_keys_and_items(spark, revised):
    expected = [
        ("q", "b", True, True),
        ("q", "a", True, False),
        ("q", None, True, False),
        ("Q", "b", False, False),
        (None, "b", False, False),
    ]
    probes_df = create_local_df(spark, expected, "key string, item string")
    assert_rows_equal(contains_item(revised, probes_df), expected)


def test_restricting_and_relabelling_items(spark, revised, either_size):
    labels_df = create_local_df(
        spark, [("a", 1), ("c", 1), ("x", 2)], "entity string, cluster long"
    )
    assert_rows_equal(
        restrict_entities(incidence(revised), labels_df), [("a", "p"), ("c", None)]
    )
    expected_restricted = [(0, "q", ["a", "c"]), (1, "p", ["a", "a"]), (2, "q", [])]
    assert_rows_equal(restrict_items(revised, labels_df), expected_restricted)
    assert_rows_equal(
        relabel_items(revised, labels_df),
        [(0, "q", [1, 1]), (1, "p", [1, 1]), (2, "q", [])],
    )


def test_restrict_and_relabel_preserve_duplicate_baskets_without_id_column(
    spark, revised, either_size
):
    labels_df = create_local_df(spark, [("a", 1)], "entity string, cluster long")
    duplicated_df = revised.union(revised).drop("id")
    assert_rows_equal(
        restrict_items(duplicated_df, labels_df),
        [("q", ["a"]), ("p", ["a", "a"]), ("q", [])] * 2,
    )
    assert_rows_equal(
        relabel_items(duplicated_df, labels_df),
        [("q", [1]), ("p", [1, 1]), ("q", [])] * 2,
    )


def test_distances_match_across_vector_representations(spark, trees, either_size):
    pairs_df = create_local_df(spark, DISTANCES, PAIRS_SCHEMA)
    assert_rows_equal(
        item_distances(trees, pairs_df).select(*pairs_df.columns, "distance"), DISTANCES
    )
    sparse_df = incidence(trees)
    dense_df = dense_vectors(trees).drop("block")
    for points_df in (
        sparse_df.union(sparse_df),
        dense_df,
        dense_vectors(trees, width=3),
    ):
        distances_df = squared_distance(points_df, pairs_df)
        assert_rows_equal(
            distances_df.select(
                *pairs_df.columns, distances_df["distance"].cast("long")
            ),
            DISTANCES,
        )


def test_distances_between_keys(spark, trees):
    expected = [("alder", "hazel", 0), ("birch", "elm", 3), ("alder", "oak", None)]
    distances_df = squared_distance(
        key_vectors(trees), create_local_df(spark, expected, PAIRS_SCHEMA)
    )
    assert_rows_equal(distances_df.select("entity_a", "entity_b", "distance"), expected)


def test_distance_is_null_when_dense_vector_lengths_differ(spark):
    rows = [("a", [1.0]), ("b", [1.0, 2.0])]
    points_df = create_local_df(spark, rows, "entity string, vector array<double>")
    assert (
        squared_distance(
            points_df, create_local_df(spark, ["ab"], PAIRS_SCHEMA)
        ).first()["distance"]
        is None
    )


def test_distance_is_null_when_block_is_missing(spark, trees):
    blocks_df = dense_vectors(trees, width=3).where("entity <> 'n1' OR block < 2")
    pairs_df = create_local_df(spark, [("n1", "n2"), ("n2", "n1")], PAIRS_SCHEMA)
    assert_rows_equal(
        squared_distance(blocks_df, pairs_df), [("n1", "n2", None), ("n2", "n1", None)]
    )


def test_neighbour_counts_match_brute_force(spark, either_size):
    subsets = [
        set(combination)
        for size in range(7)
        for combination in combinations(range(6), size)
    ]
    feature_sets = subsets[::3] + subsets[::5] + [set()] * 3 + [{7, 8, 9}]
    rows = list(enumerate(map(list, feature_sets)))
    points_df = create_local_df(spark, rows, "entity long, features array<int>")
    expected = [
        (entity_id, distances.count(0) - 1, distances.count(1), distances.count(2))
        for entity_id, distances in enumerate(
            [len(a ^ b) for b in feature_sets] for a in feature_sets
        )
    ]
    assert_rows_equal(neighbour_counts(points_df), expected)
