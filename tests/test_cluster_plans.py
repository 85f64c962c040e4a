"""Test the clustering analyses against brute force, using exact fractions for binary points."""

import json
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import combinations
from math import ceil, comb
from statistics import fmean

import numpy as np
import pytest

from basketlab.plans import basket_clusters, specimen_clusters, state_clusters, streams
from basketlab.plans.sales_patterns_sql import RETURNED_PARTS
from tests.brute_force import (
    BinaryMean,
    DenseMean,
    sort_by_hash,
    group_by_cluster,
    count_frequent_itemsets,
    run_kmeans,
    means_of,
    find_nearest_centroid,
)
from tests.helpers import assert_rows_equal

# Indices that Python's seeded sampling selects from a 68-element list, keyed by (k, seed).
EXPECTED_SAMPLE_INDICES = {
    (3, 124): [35, 0, 22],
    (3, 123): [6, 34, 11],
    (2, 7070): [45, 14],
    (10, 123): [6, 34, 11, 52, 66, 67, 53, 57, 55, 2],
    (14, 28447): [30, 15, 24, 56, 51, 54, 66, 49, 22, 55, 0, 28, 42, 52],
}


def get_listed_state_vectors(tables):
    return {
        s: plants
        for s, plants in tables.state_vectors.items()
        if s in tables.state_list
    }


@cache
def state_run(tables, k, seed, max_iter=300):
    seeds = [tables.state_list[index] for index in EXPECTED_SAMPLE_INDICES[k, seed]]
    return run_kmeans(
        get_listed_state_vectors(tables), BinaryMean, seeds, max_iter=max_iter
    )


@cache
def plant_run(tables, k, seed):
    return run_kmeans(tables.ranges, BinaryMean, sort_by_hash(tables.ranges, seed)[:k])


@cache
def specimen_run(tables, seed=123, max_iter=300, where="true"):
    ids = {
        row[0]
        for row in tables.rows(f"SELECT specimen_id FROM specimens WHERE {where}")
    }
    points = {
        specimen: traits
        for specimen, traits in tables.traits.items()
        if specimen in ids
    }
    return run_kmeans(
        points, DenseMean, sort_by_hash(points, seed)[:10], max_iter=max_iter
    )


def cluster_historical_specimens(tables):
    return specimen_run(tables, where="year(measured_at) < 2024")


def classes(run):
    return [
        (label, ",".join(states), len(states))
        for label, states in group_by_cluster(run.cluster).items()
    ]


def assert_binary_centroids(centroids_df, run):
    expected = [
        (label, feature, total, centroid.size)
        for label, centroid in run.means.items()
        for feature, total in centroid.totals.items() or [(None, 0)]
    ]
    assert_rows_equal(centroids_df, expected)


def test_initial_state_draw(spark, tables):
    expected = [
        (k, seed, draw, index, tables.state_list[index])
        for (k, seed), indices in EXPECTED_SAMPLE_INDICES.items()
        for draw, index in enumerate(indices)
    ]
    assert_rows_equal(state_clusters.initial_state_draw(spark, tables.folder), expected)


def test_first_state_assignment(spark, tables):
    expected = classes(state_run(tables, 3, 123, max_iter=1))
    assert_rows_equal(
        state_clusters.first_state_assignment(spark, tables.folder), expected
    )


def test_state_kmeans(spark, tables, tmp_path):
    run = state_run(tables, 10, 123)
    expected = [(*row, len(run.log), True) for row in classes(run)]
    assert_rows_equal(
        state_clusters.state_kmeans(spark, tables.folder, str(tmp_path)), expected
    )
    assert_binary_centroids(spark.read.parquet(f"{tmp_path}/centroids"), run)


def test_dense_state_clustering(spark, tables, tmp_path):
    vectors = get_listed_state_vectors(tables)
    first_iter = state_run(tables, 14, 28447, max_iter=1)
    run = state_run(tables, 14, 28447)
    expected = []
    for state, *final in run.rows():
        distance, neighbor = min(
            (len(v ^ vectors[state]), s) for s, v in vectors.items() if s != state
        )
        initial = first_iter.cluster[state], int(first_iter.distance[state])
        expected.append((state, neighbor, distance, *initial, *final, len(run.log)))
    result_df = state_clusters.dense_state_clustering(
        spark, tables.folder, str(tmp_path)
    )
    assert_rows_equal(result_df, expected)
    stored_centroids = defaultdict(list)
    for label, _, _, block in sorted(
        spark.read.parquet(f"{tmp_path}/centroids").collect()
    ):
        stored_centroids[label] += block
    assert stored_centroids == {
        label: [centroid.totals[plant] / centroid.size for plant in tables.ranges]
        for label, centroid in run.means.items()
    }


def test_state_ordination_map(spark, tables):
    vectors = dict(sorted(get_listed_state_vectors(tables).items()))
    matrix = np.array(
        [[plant in plants for plant in tables.ranges] for plants in vectors.values()]
    )
    left_vectors, singular_values, _ = np.linalg.svd(
        matrix - matrix.mean(axis=0), full_matrices=False
    )
    scores = left_vectors[:, :2] * singular_values[:2]
    scores *= np.sign(scores[np.abs(scores).argmax(axis=0), [0, 1]])
    expected = [
        (
            state,
            axis + 1,
            scores[index, axis],
            singular_values[axis] ** 2 / (singular_values**2).sum(),
        )
        for index, state in enumerate(vectors)
        for axis in (0, 1)
    ]
    assert_rows_equal(
        state_clusters.state_ordination_map(spark, tables.folder), expected
    )


def test_state_kmeans_k_comparison(spark, tables):
    logs = {
        k: state_run(tables, k, seed).log
        for k, seed in [(2, 7070), (10, 123), (14, 28447)]
    }
    expected = [(k, log[-1][1], len(log), log[-1][2]) for k, log in logs.items()]
    assert_rows_equal(
        state_clusters.state_kmeans_k_comparison(spark, tables.folder), expected
    )


def test_state_cluster_signature_plants(spark, tables):
    run, expected = state_run(tables, 3, 123), []
    total_counts = sum((centroid.totals for centroid in run.means.values()), Counter())
    for label, centroid in run.means.items():
        num_outside = max(len(run.cluster) - centroid.size, 1)
        counts = [
            (plant, n, total_counts[plant] - n)
            for plant, n in sorted(centroid.totals.items())
        ]
        counts.sort(
            key=lambda row: Fraction(row[2], num_outside)
            - Fraction(row[1], centroid.size)
        )
        expected += [(label, rank, *row) for rank, row in enumerate(counts[:15], 1)]
    assert_rows_equal(
        state_clusters.state_cluster_signature_plants(spark, tables.folder), expected
    )


def test_state_cluster_placement(spark, tables):
    centroids = state_run(tables, 3, 123).means
    assignments = {
        state: find_nearest_centroid(plants, centroids)
        for state, plants in tables.state_vectors.items()
    }
    expected = [
        (s, s in tables.state_list, label, float(d))
        for s, (d, label) in assignments.items()
    ]
    assert_rows_equal(
        state_clusters.state_cluster_placement(spark, tables.folder), expected
    )


def test_rules_between_state_clusters(spark, tables):
    cluster_by_state = state_run(tables, 10, 123).cluster
    baskets = [
        [cluster_by_state.get(state) for state in states]
        for states in tables.ranges.values()
    ]
    counts = count_frequent_itemsets(baskets, ceil(Fraction(len(baskets), 10)))
    expected = [
        (
            ",".join(antecedent),
            *(set(items) - set(antecedent)),
            freq / counts[antecedent],
        )
        for items, freq in counts.items()
        for antecedent in combinations(items, len(items) - 1)
        if antecedent and freq / counts[antecedent] >= 0.3
    ]
    assert_rows_equal(
        state_clusters.rules_between_state_clusters(spark, tables.folder), expected
    )


def test_sighted_state_kmeans(spark, tables):
    plants = defaultdict(set)
    for state, plant in tables.rows(
        "SELECT state, plant FROM sightings WHERE plant <> ''"
    ):
        if state in tables.state_list:
            plants[state].add(plant)
    run = run_kmeans(
        plants,
        BinaryMean,
        [tables.state_list[index] for index in EXPECTED_SAMPLE_INDICES[10, 123]],
    )
    baseline = state_run(tables, 10, 123).cluster
    overlaps = defaultdict(list)
    for state in sorted(run.cluster.keys() & baseline.keys()):
        overlaps[run.cluster[state], baseline[state]].append(state)
    ranked = sorted(overlaps, key=lambda pair: (-len(overlaps[pair]), overlaps[pair]))
    agreement = {
        state: all(
            pair == next(p for p in ranked if p[side] == pair[side]) for side in (0, 1)
        )
        for pair, states in overlaps.items()
        for state in states
    }
    expected = [
        (*row, baseline.get(row[0]), agreement.get(row[0])) for row in run.rows()
    ]
    assert_rows_equal(
        state_clusters.sighted_state_kmeans(spark, tables.folder), expected
    )


def test_state_merge_tree(spark, tables):
    vectors = get_listed_state_vectors(tables)
    pairwise_distances = {
        (a, b): len(vectors[a] ^ vectors[b]) for a in vectors for b in vectors
    }
    members = {state: [state] for state in sorted(vectors)}
    expected = []

    def compute_average_linkage(a, b):
        distances = [pairwise_distances[x, y] for x in members[a] for y in members[b]]
        return Fraction(sum(distances), len(distances))

    while len(members) > 1:
        distance, a, b = min(
            (compute_average_linkage(a, b), a, b) for a, b in combinations(members, 2)
        )
        members[a] += members.pop(b)
        expected.append((len(expected) + 1, a, b, float(distance), len(members[a])))
    assert_rows_equal(state_clusters.state_merge_tree(spark, tables.folder), expected)


def test_farthest_first_seeds(spark, tables):
    ranges = tables.ranges
    expected = [(0, sort_by_hash(ranges, 123)[0], None)]
    for draw in range(1, 10):
        distances = {
            p: min(len(r ^ ranges[seed]) for _, seed, _ in expected)
            for p, r in ranges.items()
        }
        plant = min(distances, key=lambda name: (-distances[name], name))
        expected.append((draw, plant, distances[plant]))
    assert_rows_equal(
        basket_clusters.farthest_first_seeds(spark, tables.folder), expected
    )


def test_plant_range_kmeans(spark, tables, tmp_path):
    run = plant_run(tables, 3, 123)
    result_df = basket_clusters.plant_range_kmeans(spark, tables.folder, str(tmp_path))
    assert_rows_equal(result_df, [(*row, len(run.log)) for row in run.rows()])
    assert_binary_centroids(spark.read.parquet(f"{tmp_path}/centroids"), run)


def test_resumed_run_log_matches_uninterrupted_run(spark, tables):
    expected = [
        (iteration, *entry)
        for iteration, entry in enumerate(plant_run(tables, 2, 7070).log, 1)
    ]
    assert_rows_equal(
        basket_clusters.plant_kmeans_resume(spark, tables.folder), expected
    )


def test_plant_cluster_silhouette(spark, tables):
    run = plant_run(tables, 3, 123)

    def compute_silhouette(plant, own_label):
        states = tables.ranges[plant]
        distance_sums = {
            label: centroid.totals.total()
            + sum(centroid.size - 2 * centroid.totals[s] for s in states)
            for label, centroid in run.means.items()
        }
        other_distances = [
            total / run.means[label].size
            for label, total in distance_sums.items()
            if label != own_label
        ]
        if run.means[own_label].size == 1 or not other_distances:
            return 0.0
        a = distance_sums[own_label] / (run.means[own_label].size - 1)
        b = min(other_distances)
        return (b - a) / max(a, b)

    expected = [
        (
            label,
            len(plants),
            fmean(compute_silhouette(plant, label) for plant in plants),
        )
        for label, plants in group_by_cluster(run.cluster).items()
    ]
    assert_rows_equal(
        basket_clusters.plant_cluster_silhouette(spark, tables.folder), expected
    )


def test_survey_kmeans(spark, tables):
    run = run_kmeans(tables.surveys, BinaryMean, sort_by_hash(tables.surveys, 123)[:10])
    expected = [(*row, len(run.log)) for row in run.rows()]
    assert_rows_equal(basket_clusters.survey_kmeans(spark, tables.folder), expected)


def test_survey_state_placement(spark, tables):
    states = dict(tables.rows("SELECT survey_id, state FROM surveys"))
    listed = {
        survey: state for survey, state in states.items() if state in tables.state_list
    }
    centroids = means_of(tables.surveys, listed, BinaryMean)
    rows = basket_clusters.survey_state_placement(spark, tables.folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(states.items())
    for survey, state, nearest_state, distance, margin in rows:
        plants = tables.surveys[survey]
        other_distances = {
            label: centroid.distance(plants)
            for label, centroid in centroids.items()
            if label != state
        }
        same_state_surveys = [
            tables.surveys[s]
            for s, label in listed.items()
            if label == state and s != survey
        ]
        distances = other_distances | (
            {state: BinaryMean(same_state_surveys).distance(plants)}
            if same_state_surveys
            else {}
        )
        assert distances[nearest_state] == min(distances.values())
        assert distance == pytest.approx(float(distances[nearest_state]))
        expected_margin = (
            float(distances[state] - min(other_distances.values()))
            if same_state_surveys
            else None
        )
        assert margin == pytest.approx(expected_margin)


def test_returned_part_kmeans(spark, tables):
    parts = {part: nations for _, part, nations in tables.rows(RETURNED_PARTS)}
    run = run_kmeans(parts, BinaryMean, sort_by_hash(parts, 123)[:3])
    expected = [(*row, len(run.log)) for row in run.rows()]
    assert_rows_equal(
        basket_clusters.returned_part_kmeans(spark, tables.folder), expected
    )


def test_specimen_nearest_seed(spark, tables):
    expected = specimen_run(tables, max_iter=1).rows()
    assert_rows_equal(
        specimen_clusters.specimen_nearest_seed(spark, tables.folder), expected
    )


def test_specimen_kmeans(spark, tables, tmp_path):
    run = specimen_run(tables)
    assert_rows_equal(
        specimen_clusters.specimen_kmeans(spark, tables.folder, str(tmp_path)),
        run.rows(),
    )
    centroids = [
        (label, centroid.size, centroid.vector) for label, centroid in run.means.items()
    ]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/centroids"), centroids)
    invalid_ids = set(tables.rows("SELECT specimen_id FROM specimens")) - set(
        zip(run.cluster)
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/quarantine").select("specimen_id"), invalid_ids
    )
    metadata = json.loads((tmp_path / "run.json").read_text())
    assert (metadata["passes"], metadata["converged"]) == (len(run.log), True)


def test_specimen_kmeans_warm_start(spark, tables):
    before = cluster_historical_specimens(tables)
    after = run_kmeans(tables.traits, DenseMean, start=before.means)
    unchanged_counts = Counter(
        label for _, label in before.cluster.items() & after.cluster.items()
    )
    expected = [
        (
            label,
            old.size,
            new.size if new else 0,
            unchanged_counts[label],
            new and old.distance(new.vector),
        )
        for label, old in before.means.items()
        for new in [after.means.get(label)]
    ]
    assert_rows_equal(
        specimen_clusters.specimen_kmeans_warm_start(spark, tables.folder), expected
    )


def test_specimen_kmeans_best_start(spark, tables, tmp_path):
    runs = {seed: specimen_run(tables, seed) for seed in (123, 7070, 28447)}
    best_seed = min(runs, key=lambda seed: runs[seed].log[-1][2])
    expected = [
        (seed, *run.log[-1][1:], seed == best_seed) for seed, run in runs.items()
    ]
    result_df = specimen_clusters.specimen_kmeans_best_start(
        spark, tables.folder, str(tmp_path)
    )
    assert_rows_equal(result_df, expected)
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/assignments"), runs[best_seed].rows()
    )


def test_specimen_cluster_habit_agreement(spark, tables):
    assignments = specimen_run(tables).cluster
    habits = tables.rows("SELECT specimen_id, habit FROM specimens WHERE habit NOTNULL")
    labeled = [
        (assignments[specimen], habit)
        for specimen, habit in habits
        if specimen in assignments
    ]
    joint_pairs, cluster_pairs, habit_pairs = (
        sum(comb(count, 2) for count in Counter(values).values())
        for values in (labeled, *zip(*labeled))
    )
    chance_pairs = cluster_pairs * habit_pairs / comb(len(labeled), 2)
    majority_counts = {
        label: count for (label, _), count in reversed(Counter(labeled).most_common())
    }
    purity = sum(majority_counts.values()) / len(labeled)
    expected = [
        (
            len(labeled),
            purity,
            (joint_pairs - chance_pairs)
            / ((cluster_pairs + habit_pairs) / 2 - chance_pairs),
        )
    ]
    assert_rows_equal(
        specimen_clusters.specimen_cluster_habit_agreement(spark, tables.folder),
        expected,
    )


def test_specimen_cluster_outliers(spark, tables):
    run, expected = specimen_run(tables), []
    for label, members in group_by_cluster(run.cluster).items():
        mean_distance = fmean(run.distance[point] for point in members)
        outliers = sorted(members, key=lambda point: -run.distance[point])[:15]
        expected += [
            (label, rank, p, run.distance[p], mean_distance)
            for rank, p in enumerate(outliers, 1)
        ]
    assert_rows_equal(
        specimen_clusters.specimen_cluster_outliers(spark, tables.folder), expected
    )


def test_stream_cluster_drift(spark, tables):
    centroids = cluster_historical_specimens(tables).means
    distances = defaultdict(list)
    months = dict(
        tables.rows("SELECT specimen_id, strftime(measured_at, '%Y-%m') FROM specimens")
    )
    for specimen, traits in tables.traits.items():
        distance, label = find_nearest_centroid(traits, centroids)
        distances[months[specimen] or "unknown", label].append(distance)
    expected = [(*key, len(values), fmean(values)) for key, values in distances.items()]
    assert_rows_equal(streams.stream_cluster_drift(spark, tables.folder), expected)
