"""Test the error bounds and holdout accuracy of the approximate and model-based analyses."""

import json
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations
from random import Random
from statistics import fmean

import numpy as np
import pytest

from basketlab.operators.clustering.communities import fit_soft_communities
from basketlab.operators.mining.sampling import sample_size
from basketlab.plans import (
    basket_clusters,
    plant_patterns,
    specimen_clusters,
    state_patterns,
    streams,
    vectors,
)
from basketlab.plans.plant_patterns_sql import PAIR_COUNTS
from basketlab.plans.shared_sql import CHECKLIST, build_itemsets_cte
from basketlab.scaling.limits import create_local_df
from tests.awkward_tables import write_tables
from tests.brute_force import (
    DenseMean,
    sort_by_hash,
    compute_dense_cost,
    run_kmeans,
    means_of,
    find_nearest_centroid,
)
from tests.helpers import assert_rows_equal

VALID_SIGHTINGS_SQL = """
SELECT state, year(observed_at), plant FROM sightings WHERE plant <> '' AND state <> ''"""


@cache
def seeded_run(tables):
    """Run k-means to convergence from the default seeds."""
    return run_kmeans(tables.traits, DenseMean, sort_by_hash(tables.traits, 123)[:10])


def compute_seeded_kmeans_cost(tables):
    return seeded_run(tables).log[-1][2]


def test_richness_is_within_five_percent(spark, tables):
    plants = defaultdict(set)
    for state, year, plant in tables.rows(VALID_SIGHTINGS_SQL):
        for period in ["all"] if year is None else ["all", str(year)]:
            plants[state, period].add(plant)
    rows = vectors.approx_state_richness(spark, tables.folder).collect()
    assert sorted((state, period) for state, period, _ in rows) == sorted(plants)
    for state, period, richness in rows:
        assert richness == pytest.approx(len(plants[state, period]), rel=0.05, abs=2)


def test_sketched_distances_are_within_error_bound(spark, tables):
    plants = defaultdict(set)
    query = f"{VALID_SIGHTINGS_SQL} AND state IN (SELECT state FROM state_list)"
    for state, _, plant in tables.rows(query):
        plants[state].add(plant)
    rows = vectors.approx_state_distances(spark, tables.folder).collect()
    assert sorted((a, b) for a, b, _ in rows) == list(combinations(sorted(plants), 2))
    for a, b, distance in rows:
        tolerance = 2 + 0.05 * (len(plants[a]) + len(plants[b]))
        assert distance >= 0 and abs(distance - len(plants[a] ^ plants[b])) <= tolerance


def test_sampled_supports_are_within_error_bound(spark, tables):
    itemsets_cte = build_itemsets_cte(
        "SELECT 0, line_pos, items FROM lines", "0.09 * n"
    )
    select_sql = "SELECT array_to_string(items, ','), freq / n FROM itemsets"
    exact = dict(
        tables.rows(f"WITH RECURSIVE {CHECKLIST}, {itemsets_cte} {select_sql}")
    )
    estimated = dict(
        state_patterns.sampled_frequent_itemsets(spark, tables.folder).collect()
    )
    assert {
        items for items, support in exact.items() if support >= 0.11
    } <= estimated.keys()
    assert all(
        abs(support - exact[items]) <= 0.01 for items, support in estimated.items()
    )


def test_heavy_hitter_pairs_are_within_error_bound(spark, tables):
    num_surveys = len(tables.surveys)
    eligible_pairs = tables.rows(f"{PAIR_COUNTS} AND freq >= 0.008 * {num_surveys}")
    exact = {(a, b): freq for a, b, freq in eligible_pairs}
    rows = plant_patterns.approx_heavy_plant_pairs(spark, tables.folder).collect()
    assert {pair for pair, freq in exact.items() if freq >= 0.01 * num_surveys} <= {
        r[:2] for r in rows
    }
    assert all(abs(freq - exact[a, b]) <= 0.002 * num_surveys for a, b, freq in rows)


def test_supports_are_within_error_bound_when_input_exceeds_sample_size(
    spark, tmp_path
):
    num_lines = 3 * sample_size(0.01)
    lines = [
        (n, "p,a" + ",b" * (n % 2) + ",c" * (n < num_lines / 3))
        for n in range(num_lines)
    ]
    write_tables(tmp_path, {"plant_lines": lines})
    estimated = dict(
        state_patterns.sampled_frequent_itemsets(spark, str(tmp_path)).collect()
    )
    exact = {"b": 1 / 2, "c": 1 / 3, "b,c": 1 / 6}
    exact |= {"a": 1} | {f"a,{items}": support for items, support in exact.items()}
    assert estimated == pytest.approx(exact, abs=0.01) and estimated[
        "c"
    ] != pytest.approx(exact["c"])


def compute_weighted_log_densities(matrix, weights, means, covariances):
    """Return the weighted log density of each Gaussian component at each point."""
    residuals = matrix - means[:, None]
    mahalanobis_sq = (
        (residuals * np.linalg.solve(covariances, residuals.mT).mT).sum(axis=2).T
    )
    return (
        np.log(weights)
        - (np.linalg.slogdet(2 * np.pi * covariances)[1] + mahalanobis_sq) / 2
    )


def compute_mean_log_likelihood(matrix, memberships):
    """Return the mean log-likelihood of the Gaussian mixture estimated from the memberships."""
    means = memberships.T @ matrix / memberships.sum(axis=0)[:, None]
    covariances = [
        np.cov(matrix.T, aweights=weights, bias=True) + 0.01 * np.eye(12)
        for weights in memberships.T
    ]
    log_densities = compute_weighted_log_densities(
        matrix, memberships.mean(axis=0), means, np.array(covariances)
    )
    return np.logaddexp.reduce(log_densities, axis=1).mean()


def test_gaussian_mixture_converges_with_likelihood_comparable_to_kmeans(
    spark, tables, tmp_path
):
    result_df = specimen_clusters.specimen_gaussian_mixture(
        spark, tables.folder, str(tmp_path)
    )
    component_ids, weights, means, flat_covariances, sizes = map(
        np.array, zip(*sorted(result_df.collect()))
    )
    matrix = np.array(list(tables.traits.values()))
    covariances = flat_covariances.reshape(-1, 12, 12)
    assert list(component_ids) == list(
        range(len(component_ids))
    ) and weights.sum() == pytest.approx(1)
    assert (covariances == covariances.mT).all() and np.linalg.eigvalsh(
        covariances
    ).min() >= 0.01
    log_densities = compute_weighted_log_densities(matrix, weights, means, covariances)
    log_likelihoods = np.logaddexp.reduce(log_densities, axis=1, keepdims=True)
    assert list(sizes) == list(
        np.bincount(log_densities.argmax(axis=1), minlength=len(component_ids))
    )
    stored_memberships = dict(
        spark.read.parquet(f"{tmp_path}/memberships").drop("component").collect()
    )
    memberships = np.array([stored_memberships[specimen] for specimen in tables.traits])
    assert np.allclose(memberships, np.exp(log_densities - log_likelihoods))
    assert (
        log_likelihoods.mean()
        >= compute_mean_log_likelihood(matrix, memberships) - 0.005
    )
    labels = np.array(
        [seeded_run(tables).cluster[specimen] for specimen in tables.traits]
    )
    hard_memberships = (labels[:, None] == np.unique(labels)).astype(float)
    assert (
        log_likelihoods.mean()
        >= compute_mean_log_likelihood(matrix, hard_memberships) - 1.5
    )


def test_free_start_cost_is_comparable_to_seeded_kmeans(spark, tables):
    assignments = dict(
        specimen_clusters.specimen_kmeans_free_start(spark, tables.folder).collect()
    )
    assert assignments.keys() == tables.traits.keys()
    assert set(assignments.values()) == set(range(10))
    assert compute_dense_cost(
        tables.traits, assignments
    ) <= 1.2 * compute_seeded_kmeans_cost(tables)


def test_divisive_clusters_form_a_full_binary_tree(spark, tables, tmp_path):
    result_df = specimen_clusters.specimen_divisive_clusters(
        spark, tables.folder, str(tmp_path)
    )
    path_by_specimen = dict(result_df.collect())
    assert path_by_specimen.keys() == tables.traits.keys()
    assert compute_dense_cost(
        tables.traits, path_by_specimen
    ) <= 1.3 * compute_seeded_kmeans_cost(tables)
    leaves = set(path_by_specimen.values())
    internal_nodes = {path[:depth] for path in leaves for depth in range(1, len(path))}
    assert len(leaves) == 10 and not leaves & internal_nodes
    assert {path + side for path in internal_nodes for side in "01"} | {
        "r"
    } == leaves | internal_nodes
    centroids = {
        node: DenseMean(
            [
                tables.traits[p]
                for p, path in path_by_specimen.items()
                if path.startswith(node)
            ]
        )
        for node in leaves | internal_nodes
    }
    expected = [
        (node, centroid.size, centroid.vector) for node, centroid in centroids.items()
    ]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/nodes"), expected)


def test_online_kmeans_cost_is_comparable_to_batch_kmeans(spark, tables):
    result_df = streams.stream_online_kmeans(spark, tables.folder)
    centroids = {
        row["cluster"]: DenseMean([row["centroid"]]) for row in result_df.collect()
    }
    assert centroids.keys() <= set(range(10))
    distances = defaultdict(list)
    for traits in tables.traits.values():
        distance, label = find_nearest_centroid(traits, centroids)
        distances[label].append(distance)
    assert_rows_equal(
        result_df,
        [(c, centroids[c].vector, len(d), sum(d)) for c, d in distances.items()],
    )
    assert sum(map(sum, distances.values())) <= 1.35 * compute_seeded_kmeans_cost(
        tables
    )


def test_habits_are_predicted_by_nearest_training_centroid(spark, tables, tmp_path):
    habits = dict(
        tables.rows("SELECT specimen_id, habit FROM specimens WHERE habit NOTNULL")
    )
    train_labels = {p: habits[p] for p in tables.traits if p in habits and p % 5}
    centroids = means_of(tables.traits, train_labels, DenseMean)
    prediction_ids = tables.traits.keys() - train_labels.keys()
    predictions = {
        point: find_nearest_centroid(tables.traits[point], centroids)[1]
        for point in prediction_ids
    }
    result_df = specimen_clusters.specimen_habit_prediction(
        spark, tables.folder, str(tmp_path)
    )
    assert_rows_equal(
        result_df,
        [(point, point in habits, pred) for point, pred in predictions.items()],
    )
    accuracy = fmean(
        pred == habits[point] for point, pred in predictions.items() if point in habits
    )
    assert json.loads((tmp_path / "run.json").read_text())["accuracy"] == pytest.approx(
        accuracy
    )


def test_missing_state_prediction_outperforms_popularity_baseline(
    spark, tables, tmp_path
):
    counts = Counter(
        state for pos, _, states in tables.lines if pos % 5 for state in states
    )
    states_by_popularity = sorted(counts, key=lambda state: (-counts[state], state))
    holdout = {
        pos: states
        for pos, _, states in tables.lines
        if pos % 5 == 0 and len(states) > 1
    }
    rows = state_patterns.missing_state_prediction(
        spark, tables.folder, str(tmp_path)
    ).collect()
    assert sorted(row["line_pos"] for row in rows) == sorted(holdout)
    suggestions_by_input, baseline_hits = {}, []
    for pos, masked_state, suggestions, hit in rows:
        assert masked_state == sort_by_hash(holdout[pos], pos)[0]
        remaining, predictions = holdout[pos] - {masked_state}, set(
            suggestions.split(",")
        )
        candidates = [state for state in states_by_popularity if state not in remaining]
        assert (
            len(predictions) == 3
            and predictions <= set(candidates)
            and hit == (masked_state in predictions)
        )
        assert suggestions_by_input.setdefault(remaining, suggestions) == suggestions
        baseline_hits.append(masked_state in candidates[:3])
    hit_rate = fmean(row["hit"] for row in rows)
    assert hit_rate >= min(0.9, fmean(baseline_hits) + 0.15)
    assert json.loads((tmp_path / "run.json").read_text())[
        "hit_share"
    ] == pytest.approx(hit_rate)


def test_mixture_likelihood_exceeds_single_community_baseline(spark, tables, tmp_path):
    rows = basket_clusters.survey_soft_communities(
        spark, tables.folder, str(tmp_path)
    ).collect()
    assert sorted(row["survey_id"] for row in rows) == sorted(tables.surveys)
    assert all(sum(row["mixture"]) == pytest.approx(1) for row in rows)
    assert max(Counter(row["community"] for row in rows).values()) < len(rows) / 2
    assert all(
        (row["community"] is None) == (not tables.surveys[row[0]]) for row in rows
    )
    profiles = dict(spark.read.parquet(f"{tmp_path}/profiles").collect())
    observations = [(row, p) for row in rows for p in tables.surveys[row["survey_id"]]]
    counts = Counter(plant for _, plant in observations)
    log_likelihood = fmean(
        np.log(np.dot(row["mixture"], profiles[plant])) for row, plant in observations
    )
    assert (
        log_likelihood
        > fmean(np.log(counts[plant] / len(observations)) for _, plant in observations)
        + 0.3
    )


def test_rare_plants_are_assigned_to_their_survey_community(spark):
    rng = Random(0)
    rows = [
        (n, [*rng.sample(range(-8 - n % 2 * 8, n % 2 * -8), 5), n]) for n in range(6000)
    ]
    model = fit_soft_communities(
        create_local_df(spark, rows, "id long, items array<long>"), 2, seed=1
    )
    label_pairs = {
        (row["id"] % 2, row["community"]) for row in model.mixtures.collect()
    }
    assert label_pairs in ({(0, 0), (1, 1)}, {(0, 1), (1, 0)})
    profiles = dict(model.profiles.collect())
    assert profiles.keys() == set(range(-16, 6000))
    assert np.sum(list(profiles.values()), axis=0) == pytest.approx([1, 1])
    assert {(n % 2, np.argmax(profiles[n])) for n in range(6000)} == label_pairs
