"""Tests for k-means and its steps on every point format, below and above the size limits."""

from random import Random

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab import (
    assign_nearest,
    cluster_members,
    dense_vectors,
    first_assignment,
    incidence,
    item_kmeans,
    kmeans,
    kmeans_from,
    kmeans_restarts,
    sample_seeds,
    seed_centroids,
    update_centroids,
)
from basketlab.operators.clustering.centroids import as_pairs, item_centroids
from basketlab.operators.clustering.dense import DenseCentroids
from basketlab.operators.clustering.quality import (
    score_label_agreement,
    assign_leave_one_out,
    match_clusters,
    silhouette,
)
from basketlab.operators.clustering.quick import divisive_kmeans, quick_kmeans, refine
from basketlab.operators.clustering.seeds import farthest_first
from basketlab.scaling.limits import create_local_df
from basketlab.scaling.storage import materialize
from tests.brute_force import BinaryMean, sort_by_hash, group_by_cluster, run_kmeans
from tests.helpers import assert_rows_equal, create_single_column_df

NORTH = ["n1", "n2", "n3"]
SOUTH = ["mid", "s1", "s2"]


def names(spark, *entities):
    return create_single_column_df(spark, entities, "entity string")


def create_1d_points_df(spark, *values):
    """Create one-dimensional dense points, using each value as its entity ID."""
    return create_local_df(
        spark, [(x, [x]) for x in values], "entity long, vector array<double>"
    )


def create_binary_points_df(spark, feature_sets):
    rows = [(entity, sorted(features)) for entity, features in feature_sets.items()]
    return create_local_df(spark, rows, "entity long, features array<long>")


def generate_random_sets(count):
    rng = Random(count)
    return {
        entity: set(rng.sample(range(9), rng.randrange(5))) for entity in range(count)
    }


@pytest.fixture(scope="module", params=["pairs", "sets", "dense", "blocked"])
def points(request, trees):
    """Items from `trees` in each point format, minus the outlier. Some pairs are duplicated."""
    dfs_by_format = {
        "pairs": incidence(trees).union(incidence(trees).where("feature < 'd'")),
        "sets": incidence(trees)
        .groupBy("entity")
        .agg(F.collect_list("feature").alias("features")),
        "dense": dense_vectors(trees).drop("block"),
        "blocked": dense_vectors(trees, width=3),
    }
    return materialize(
        dfs_by_format[request.param].where("entity <> 'isle'").repartition(7)
    )


def test_seed_sampling_by_position_matches_random_sample(spark):
    entities = [f"c{i}" for i in range(25)]
    rows = [(10 * i + 3, entity) for i, entity in enumerate(entities)]
    candidates = create_local_df(spark, rows[::-1], "pos long, entity string")
    expected = enumerate(Random(123).sample(entities, 3))
    assert_rows_equal(sample_seeds(candidates, 3, 123, "pos"), expected)
    assert_rows_equal(
        sample_seeds(candidates, 30, 5), enumerate(sort_by_hash(entities, 5))
    )
    for k in (0, 26):
        with pytest.raises(ValueError, match="k must"):
            sample_seeds(candidates, k, 123, "pos")


def test_seed_point_can_move_to_another_cluster(spark, points, either_size):
    result = kmeans(points, 2, 0, seeds=names(spark, "n2", "n1"))
    assert_rows_equal(
        cluster_members(result.assignments), [("n1", SOUTH), ("n2", NORTH)]
    )
    assert [entry.moved for entry in result.run.log] == [6, 1, 1, 0]
    assert result.converged and result.cost == pytest.approx(4)


def test_assign_and_update_steps_match_kmeans_iteration(spark, points):
    seeds = names(spark, "n2", "n3")
    expected_initial = [("n2", ["n1", "n2"]), ("n3", ["mid", "n3", "s1", "s2"])]
    assert_rows_equal(first_assignment(points, 2, 0, seeds=seeds), expected_initial)
    assigned_df = assign_nearest(points, seed_centroids(points, seeds))
    assert_rows_equal(cluster_members(assigned_df), expected_initial)
    reassigned_df = assign_nearest(points, update_centroids(points, assigned_df))
    result = kmeans(points, 2, 0, seeds=seeds, max_iter=2)
    assert_rows_equal(reassigned_df, result.assignments.collect())
    assert_rows_equal(cluster_members(reassigned_df), [("n2", NORTH), ("n3", SOUTH)])
    assert not result.converged


def test_missing_seed_raises_unless_skipped(spark, points):
    seeds = names(spark, "n1", "nowhere")
    for func in (
        lambda: kmeans(points, 2, 0, seeds=seeds),
        lambda: seed_centroids(points, seeds),
    ):
        with pytest.raises(ValueError, match="nowhere"):
            func()
    result = kmeans(points, 2, 0, seeds=seeds, skip_missing=True)
    assert (result.missing_seeds, result.clusters) == (["nowhere"], 1)


def test_candidates_filter_points_and_provide_seeds(spark, trees, either_size):
    rows = list(enumerate([*NORTH, *SOUTH, "unnamed"]))
    candidates = create_local_df(spark, rows, "pos long, entity string")
    assert Random(0).sample(range(7), 3) == [6, 3, 5]
    (result,) = item_kmeans(trees, candidates, [(3, 0)])
    assert result.missing_seeds == ["unnamed"]
    expected = [("mid", ["mid", *NORTH]), ("s2", ["s1", "s2"])]
    assert_rows_equal(cluster_members(result.assignments), expected)
    assert_rows_equal(
        result.centroids, item_centroids(trees, result.assignments).collect()
    )


@pytest.mark.parametrize("width", [2, 5])
def test_blocked_and_sparse_vectors_break_ties_identically(spark, width):
    sets = generate_random_sets(60)
    rows = [
        (
            entity,
            start // width,
            [float(n in features) for n in range(start, min(start + width, 9))],
        )
        for entity, features in sets.items()
        for start in range(0, 9, width)
    ]
    points = create_local_df(
        spark, rows, "entity long, block long, vector array<double>"
    )
    result = kmeans(points, 5, 1)
    expected = run_kmeans(sets, BinaryMean, sort_by_hash(sets, 1)[:5])
    assert_rows_equal(result.assignments, expected.rows())
    coordinates = result.centroids.select(
        "cluster", "size", "block", F.posexplode("centroid")
    )
    assert_rows_equal(
        coordinates,
        [
            (label, mean.size, *divmod(n, width), mean.totals[n] / mean.size)
            for label, mean in expected.means.items()
            for n in range(9)
        ],
    )
    with pytest.raises(PythonException, match="same blocks"):
        assign_nearest(points.where("block > 0"), result.centroids).collect()


def test_assignments_preserve_extra_columns(spark, either_size):
    base_df = create_binary_points_df(spark, {1: {1}, 2: {1, 2}, 3: {7}})
    points = base_df.select(
        F.array("entity").alias("a note"), "*", F.lit("x").alias("ones")
    )
    assigned_df = kmeans(
        points, 2, 0, seeds=base_df.where("entity <> 2"), max_iter=1
    ).assignments
    assert assigned_df.columns == ["a note", "entity", "ones", "cluster", "distance"]
    assert_rows_equal(
        assigned_df,
        [([1], 1, "x", 1, 0.0), ([2], 2, "x", 1, 1.0), ([3], 3, "x", 3, 0.0)],
    )


def test_assign_nearest_supports_many_centroids(spark):
    centroids = spark.range(2100).selectExpr(
        "id cluster", "1 size", "array(2D * id) centroid"
    )
    assigned_df = assign_nearest(
        create_1d_points_df(spark, -3, 1999, 4100), centroids, all_distances=True
    )
    expected = [(-3, 0, 9.0), (1999, 999, 1.0), (4100, 2050, 0.0)]
    assert_rows_equal(
        assigned_df,
        [(*r, [(r[0] - 2.0 * n) ** 2 for n in range(2100)]) for r in expected],
    )


def test_match_clusters_ignores_label_permutation(spark):
    rows = list(zip(range(6), "aabbba", [*"bbaab", None]))
    labels = create_local_df(spark, rows, "entity int, cluster string, was string")
    matched_df = match_clusters(labels, "was")
    assert_rows_equal(
        matched_df,
        [(*row, agrees) for row, agrees in zip(rows, [True] * 4 + [False, None])],
    )


def test_mislabelled_points_have_largest_margins(spark):
    rng, mislabelled = Random(0), {4, 50, 99}
    rows = [
        (
            n,
            rng.sample(range(8 * (n % 3), 8 * (n % 3) + 10), 5),
            (n + (n in mislabelled)) % 3,
        )
        for n in range(120)
    ]
    points = create_local_df(
        spark, rows, "entity long, features array<long>, cluster long"
    )
    top_rows = assign_leave_one_out(points).orderBy(F.desc("margin")).take(3)
    assert {(row["entity"], row["nearest"]) for row in top_rows} == {
        (n, n % 3) for n in mislabelled
    }


def test_ties_resolve_to_smallest_label(spark):
    points = create_1d_points_df(spark, 0, 1, 2)
    assert_rows_equal(
        first_assignment(points, 2, 0, seeds=create_1d_points_df(spark, 2, 0)),
        [(0, [0, 1]), (2, [2])],
    )


def test_identical_seeds_merge_and_empty_points_are_assigned(spark, either_size):
    points = create_binary_points_df(
        spark, {1: set(), 2: set(), 3: {7, 8}, 4: {7, 8}, 5: {7, 8, 9}}
    )
    single_cluster = kmeans(points, 1, 0, seeds=points.where("entity = 1"))
    assert_rows_equal(
        single_cluster.centroids, [(1, 7, 3, 5), (1, 8, 3, 5), (1, 9, 1, 5)]
    )
    result = kmeans(points, 4, 0, seeds=points.where("entity < 5"))
    assert_rows_equal(
        cluster_members(result.assignments), [(1, [1, 2]), (3, [3, 4, 5])]
    )
    assert_rows_equal(
        result.centroids, [(1, None, 0, 2), (3, 7, 3, 3), (3, 8, 3, 3), (3, 9, 1, 3)]
    )


def test_restarts_match_independent_brute_force_runs(spark):
    sets = generate_random_sets(400)
    for seed, result in zip(
        (1, 2, 3), kmeans_restarts(create_binary_points_df(spark, sets), 6, (1, 2, 3))
    ):
        expected = run_kmeans(sets, BinaryMean, sort_by_hash(sets, seed)[:6])
        assert_rows_equal(result.assignments, expected.rows())
        assert [entry.moved for entry in result.run.log] == [
            entry[0] for entry in expected.log
        ]


def test_stored_centroids_allow_features_absent_from_points(spark, either_size):
    old_sets = {1: {0, 1, 50}, 2: {4, 5}}
    new_sets = generate_random_sets(12)
    centroids = seed_centroids(
        create_binary_points_df(spark, old_sets),
        create_binary_points_df(spark, old_sets),
    )
    expected = run_kmeans(
        new_sets,
        BinaryMean,
        start={label: BinaryMean([old_sets[label]]) for label in old_sets},
    )
    assert_rows_equal(
        kmeans_from(create_binary_points_df(spark, new_sets), centroids).assignments,
        expected.rows(),
    )


def test_resume_skips_completed_passes_and_ignores_partial_checkpoint(
    spark, tmp_path, either_size
):
    sets = generate_random_sets(50)
    state_dir = str(tmp_path)
    expected = run_kmeans(sets, BinaryMean, sort_by_hash(sets, 1)[:2])
    assert (
        kmeans(
            create_binary_points_df(spark, sets),
            2,
            1,
            max_iter=2,
            state_folder=state_dir,
        ).passes
        == 2
    )
    checkpoint_paths = sorted((tmp_path / "pass-2").rglob("*"))
    # Simulate a crash while writing the checkpoint for pass 3.
    (tmp_path / "pass-3/version-1/centroids").mkdir(parents=True)
    (tmp_path / "pass-3/version-1/centroids/part-00000.parquet").write_text("torn")
    (tmp_path / "pass-3/version-1/log.json").write_text('{"seeds": [')
    result = kmeans(create_binary_points_df(spark, sets), 2, 1, state_folder=state_dir)
    assert (
        result.passes > 2
        and sorted((tmp_path / "pass-2").rglob("*")) == checkpoint_paths
    )
    assert [entry.moved for entry in result.run.log] == [
        entry[0] for entry in expected.log
    ]
    assert_rows_equal(result.assignments, expected.rows())
    with pytest.raises(ValueError, match="other seeds"):
        kmeans(create_binary_points_df(spark, sets), 2, 99, state_folder=state_dir)


def test_invalid_vectors_are_rejected(spark):
    points = create_local_df(
        spark, [(1, [1.0]), (2, [None])], "entity long, vector array<double>"
    )
    with pytest.raises(ValueError, match="finite numbers"):
        kmeans(points, 2, 0)


def test_kmeans_unpersists_cached_data(spark):
    spark.catalog.clearCache()
    kmeans(create_1d_points_df(spark, 0, 1, 2, 10, 11, 19), 2, 0)
    kmeans(create_binary_points_df(spark, generate_random_sets(12)), 2, 0)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_farthest_first_stops_when_no_distinct_points_remain(spark):
    points = create_binary_points_df(spark, {1: {1, 2}, 2: {1, 2}, 3: set(), 4: set()})
    assert [row["distance"] for row in farthest_first(points, 10, 0).collect()] == [
        None,
        2,
    ]


@pytest.mark.parametrize(
    "method, labels", [(quick_kmeans, {0, 1}), (divisive_kmeans, {"r0", "r1"})]
)
def test_large_k_yields_one_cluster_per_distinct_vector(spark, method, labels):
    rows = [(i, [0.1 + i % 2]) for i in range(500)]
    result = method(
        create_local_df(spark, rows, "entity long, vector array<double>"), 10
    )
    parity_labels = {
        (row["entity"] % 2, row["cluster"]) for row in result.assignments.collect()
    }
    assert len(parity_labels) == 2 and {label for _, label in parity_labels} == labels


def test_refine_reseeds_empty_cluster(spark):
    initial_centroids = DenseCentroids(
        [0, 1], "int", np.ones(2), np.array([[-50.0], [1.0]])
    )
    result = refine(create_1d_points_df(spark, 0, 1, 2, 30), initial_centroids)
    assert_rows_equal(cluster_members(result.assignments), [(0, [30]), (1, [0, 1, 2])])


@pytest.mark.parametrize("form", [as_pairs, DataFrame.distinct], ids=["pairs", "sets"])
def test_silhouette_of_unconverged_run_matches_brute_force(spark, either_size, form):
    sets = generate_random_sets(15) | {0: set(range(100, 120))}
    points = create_binary_points_df(spark, sets)
    result = kmeans(form(points), 3, 0, seeds=points.where("entity < 3"), max_iter=1)
    members = group_by_cluster(
        run_kmeans(sets, BinaryMean, range(3), max_iter=1).cluster
    )

    def mean_distance(entity, cluster):
        return np.mean(
            [
                len(sets[entity] ^ sets[other])
                for other in members[cluster]
                if other != entity
            ]
        )

    def silhouette_score(entity, own_cluster):
        if members[own_cluster] == [entity]:
            return 0.0
        a = mean_distance(entity, own_cluster)
        b = min(
            mean_distance(entity, other) for other in members if other != own_cluster
        )
        return (b - a) / max(a, b)

    expected = [
        (c, len(members[c]), np.mean([silhouette_score(e, c) for e in members[c]]))
        for c in members
    ]
    assert_rows_equal(silhouette(result), expected)


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([(1, "a"), (1, "a"), (2, "b"), (2, "b"), (2, None)], (4, 1.0, 1.0)),
        ([(1, "a"), (1, "b"), (2, "a"), (2, "b")], (4, 0.5, -0.5)),
        ([(1, "a"), (1, "a")], (2, 1.0, None)),
        ([(1, None)], (0, None, None)),
    ],
)
def test_score_label_agreement(spark, rows, expected):
    assignments = create_local_df(spark, rows, "cluster long, kind string")
    assert_rows_equal(score_label_agreement(assignments, "kind"), [expected])
