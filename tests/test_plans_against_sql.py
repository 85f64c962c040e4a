"""Tests that every analysis expressible in SQL matches its DuckDB reference query."""

import pytest

from basketlab.plans import (
    basket_clusters,
    basket_clusters_sql,
    basket_tables,
    basket_tables_sql,
    plant_patterns,
    plant_patterns_sql,
    sales_patterns,
    sales_patterns_sql,
    state_patterns,
    state_patterns_sql,
    streams,
    streams_sql,
    vectors,
    vectors_sql,
)
from tests.helpers import assert_matches_sql

SQL_BY_PLAN = {
    basket_tables.basket_file_head: basket_tables_sql.FIRST_BASKETS,
    basket_tables.basket_table_load: basket_tables_sql.NUMBERED_BASKETS,
    basket_tables.basket_text_export: basket_tables_sql.REPORT_LINES,
    basket_tables.basket_line_validation: basket_tables_sql.LINE_PROBLEMS,
    basket_tables.state_code_coverage: basket_tables_sql.CODE_COVERAGE,
    basket_tables.listed_state_baskets: basket_tables_sql.LISTED_BASKETS,
    basket_tables.baskets_from_sightings: basket_tables_sql.SIGHTED_BASKETS,
    basket_tables.basket_revision_merge: basket_tables_sql.MERGED_BASKETS,
    state_patterns.top_frequent_itemsets: state_patterns_sql.LARGEST_ITEMSETS,
    state_patterns.top_association_rules: state_patterns_sql.LONGEST_RULES,
    state_patterns.top_rule_interests: state_patterns_sql.LONGEST_RULE_INTERESTS,
    state_patterns.state_support: state_patterns_sql.STATE_SUPPORT,
    state_patterns.all_frequent_itemsets: state_patterns_sql.ITEMSETS,
    state_patterns.all_association_rules: state_patterns_sql.CONFIDENT_RULES,
    state_patterns.all_rule_interests: state_patterns_sql.RULE_INTERESTS,
    state_patterns.closed_and_maximal_itemsets: state_patterns_sql.CLOSED_ITEMSETS,
    state_patterns.productive_rules: state_patterns_sql.PRODUCTIVE_RULES,
    state_patterns.repelling_state_pairs: state_patterns_sql.NEGATIVELY_CORRELATED_PAIRS,
    state_patterns.threshold_sweep: state_patterns_sql.THRESHOLD_SWEEP,
    state_patterns.watched_itemset_support: state_patterns_sql.WATCHED_SUPPORT,
    state_patterns.best_short_rules_per_state: state_patterns_sql.BEST_SHORT_RULES,
    state_patterns.rule_state_suggestions: state_patterns_sql.STATE_SUGGESTIONS,
    state_patterns.itemset_refresh_after_revisions: state_patterns_sql.REFRESHED_ITEMSETS,
    plant_patterns.survey_plant_rules: plant_patterns_sql.PLANT_RULES,
    plant_patterns.rule_holdout_check: plant_patterns_sql.HOLDOUT_RULES,
    plant_patterns.survey_top_itemsets: plant_patterns_sql.TOP_FREQUENT_ITEMSETS,
    plant_patterns.survey_itemsets_per_state: plant_patterns_sql.ITEMSETS_PER_STATE,
    plant_patterns.genus_level_rules: plant_patterns_sql.GENUS_RULES,
    plant_patterns.emerging_survey_itemsets: plant_patterns_sql.EMERGING_ITEMSETS,
    plant_patterns.plant_top_companions: plant_patterns_sql.TOP_COOCCURRING_PLANTS,
    sales_patterns.returned_part_nation_interests: sales_patterns_sql.RETURN_INTERESTS,
    sales_patterns.order_type_rules: sales_patterns_sql.TYPE_RULES,
    vectors.plant_presence_lookup: vectors_sql.PRESENCE,
    vectors.state_pair_distances: vectors_sql.PROBED_DISTANCES,
    vectors.state_incidence_pairs: vectors_sql.INCIDENCE_PAIRS,
    vectors.state_presence_maps: vectors_sql.PRESENCE_MAPS,
    vectors.state_dense_vectors: vectors_sql.DENSE_VECTORS,
    vectors.state_distance_matrix: vectors_sql.DISTANCE_MATRIX,
    vectors.specimen_pair_distances: vectors_sql.SPECIMEN_DISTANCES,
    vectors.plant_range_neighbours: vectors_sql.RANGE_NEIGHBOURS,
    vectors.sightings_outside_checklist: vectors_sql.UNLISTED_SIGHTINGS,
    vectors.country_centroids: vectors_sql.COUNTRY_CENTROIDS,
    vectors.habit_centroids: vectors_sql.HABIT_CENTROIDS,
    basket_clusters.plant_seed_sample: basket_clusters_sql.SEED_SAMPLE,
    streams.stream_state_support: state_patterns_sql.STATE_SUPPORT,
    streams.stream_frequent_itemsets: streams_sql.RECENT_ITEMSETS,
    streams.stream_basket_upserts: streams_sql.LATEST_REVISIONS,
    streams.stream_incidence_pairs: streams_sql.SIGHTED_PAIRS,
    streams.stream_monthly_plant_pairs: streams_sql.MONTHLY_PAIRS,
    streams.stream_outing_baskets: streams_sql.OUTINGS,
    streams.stream_rule_suggestions: streams_sql.BEST_SUGGESTIONS,
}
FILE_JOBS = [
    basket_tables.basket_file_head,
    state_patterns.top_frequent_itemsets,
    state_patterns.top_association_rules,
    state_patterns.top_rule_interests,
    vectors.plant_presence_lookup,
    vectors.state_pair_distances,
]


@pytest.mark.parametrize("plan", SQL_BY_PLAN, ids=lambda plan: plan.__name__)
def test_plan_matches_reference_sql(spark, tables, plan):
    assert_matches_sql(plan(spark, tables.folder), tables, SQL_BY_PLAN[plan])


@pytest.mark.parametrize("plan", FILE_JOBS, ids=lambda plan: plan.__name__)
def test_file_job_matches_reference_sql_on_smallest_dataset(spark, smallest, plan):
    assert_matches_sql(plan(spark, smallest.folder), smallest, SQL_BY_PLAN[plan])
