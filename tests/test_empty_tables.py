"""Test that every job type returns an empty result for empty input tables."""

import pytest

from basketlab.plans import (
    basket_clusters,
    basket_tables,
    plant_patterns,
    specimen_clusters,
    state_clusters,
    state_patterns,
    streams,
    vectors,
)
from tests.awkward_tables import LISTED_STATES, write_tables

PLANS = [
    basket_tables.basket_revision_merge,
    state_patterns.top_rule_interests,
    state_patterns.missing_state_prediction,
    plant_patterns.survey_top_itemsets,
    plant_patterns.sighting_sequence_patterns,
    vectors.state_dense_vectors,
    vectors.state_distance_matrix,
    state_clusters.state_kmeans,
    state_clusters.dense_state_clustering,
    state_clusters.state_ordination_map,
    basket_clusters.plant_range_kmeans,
    basket_clusters.survey_state_placement,
    basket_clusters.survey_soft_communities,
    specimen_clusters.specimen_divisive_clusters,
    specimen_clusters.specimen_gaussian_mixture,
    streams.stream_frequent_itemsets,
    streams.stream_online_kmeans,
]


@pytest.mark.parametrize("plan", PLANS, ids=lambda plan: plan.__name__)
def test_empty_input_returns_empty_result(spark, tmp_path, plan):
    write_tables(tmp_path, {"state_list": list(enumerate(LISTED_STATES))})
    assert plan(spark, str(tmp_path)).collect() == []
