"""Tests for closed itemsets, rule pruning and evaluation, trends and sequential patterns."""

from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from basketlab import association_rules, frequent_itemsets, rules_from, score_rules
from basketlab.operators.completion import complete_baskets, train_completion
from basketlab.operators.mining.changes import emerging_itemsets
from basketlab.operators.mining.itemsets import Threshold, closed_itemsets
from basketlab.operators.mining.pairs import negatively_correlated_pairs
from basketlab.operators.mining.rules import (
    evaluate_rules,
    mine_productive_rules,
    sweep_thresholds,
)
from basketlab.operators.mining.sequences import frequent_sequences
from basketlab.plans import plant_patterns
from basketlab.scaling.limits import create_local_df
from tests.brute_force import count_frequent_itemsets, count_frequent_sequences
from tests.helpers import TREES, assert_rows_equal, create_single_column_df


def baskets(spark, *basket_strings):
    """Create a DataFrame with one basket per string and one item per character."""
    return create_single_column_df(
        spark, map(list, basket_strings), "items array<string>"
    )


def test_closed_and_maximal_itemsets(spark):
    itemsets = frequent_itemsets(
        baskets(spark, "abc", "abc", "ab", "a", "d", "d", "e"), 0.25
    )
    expected = [
        (["a"], 4, False),
        (["a", "b"], 3, False),
        (list("abc"), 2, True),
        (["d"], 2, True),
    ]
    assert_rows_equal(closed_itemsets(itemsets).drop("baskets"), expected)


def test_productive_rule_has_higher_confidence_than_all_subrules(spark):
    itemsets = frequent_itemsets(
        baskets(spark, "aby", "aby", "a", "b", "by", "", "", ""), 0.25
    )
    rules = mine_productive_rules(itemsets, 0.6).where(
        F.col("consequent").isin("b", "y")
    )
    # The rule a, y => b is pruned because its confidence does not exceed that of y => b.
    expected = [(["a"], "y", 2 / 3, 3 / 8), (["b"], "y", 3 / 4, 3 / 8)]
    expected += [(["a", "b"], "y", 1.0, 3 / 4)]
    assert_rows_equal(
        rules, [*expected, (["a"], "b", 2 / 3, 1 / 2), (["y"], "b", 1.0, 1 / 2)]
    )


def test_negative_correlation_includes_disjoint_and_excludes_independent_pairs(spark):
    # a and b never co-occur, and c is statistically independent of each.
    actual_df = negatively_correlated_pairs(baskets(spark, "ac", "a", "bc", "bz"), 0.5)
    assert_rows_equal(actual_df, [("a", "b", 0, 0.0, -0.5), ("b", "a", 0, 0.0, -0.5)])


def test_threshold_sweep_matches_independent_runs(trees):
    expected = []
    for support in (25, 50, 90):
        counts = count_frequent_itemsets(
            [line.split(",")[1:] for line in TREES], Fraction(support * 8, 100)
        )
        confidences = [
            Fraction(100 * freq, counts[antecedent])
            for items, freq in counts.items()
            for antecedent in combinations(items, len(items) - 1)
            if antecedent
        ]
        itemset_stats = len(counts), max(map(len, counts), default=0)
        expected += [
            (support, c, *itemset_stats, sum(x >= c for x in confidences))
            for c in (75, 100)
        ]
    assert_rows_equal(sweep_thresholds(trees, (25, 50, 90), (75, 100)), expected)


def test_emerging_itemsets_compare_support_with_exact_counts_below_threshold(spark):
    earlier_df = baskets(spark, "ab", "ab", "bc", "")
    later_df = baskets(spark, "abc", "bc", "bc", "c", "d", "d", "d", "d")
    expected = [
        (["a"], 2, 1, "fading"),
        (["b"], 3, 3, "fading"),
        (["a", "b"], 2, 1, "fading"),
    ]
    expected += [(["c"], 1, 4, "rising"), (["d"], 0, 4, "rising")]
    assert_rows_equal(emerging_itemsets(earlier_df, later_df, Threshold(0.5)), expected)


def test_holdout_evaluation_includes_unmatched_rules(spark):
    rules = association_rules(baskets(spark, "ab", "cd"), 0.5, 1)
    evaluated_df = evaluate_rules(rules, baskets(spark, "ab", "a", "a", "c", ""))
    expected = [
        (["a"], 3, 1, 1 / 3),
        (["b"], 1, 1, 1.0),
        (["c"], 1, 0, 0.0),
        (["d"], 0, 0, None),
    ]
    assert_rows_equal(
        evaluated_df["antecedent", "test_matches", "test_hits", "test_confidence"],
        expected,
    )


def scored_rules(itemsets):
    return score_rules(rules_from(itemsets, 0.3), itemsets)


def productive_rules(itemsets):
    return mine_productive_rules(itemsets, 0)


@pytest.mark.parametrize("derive", [scored_rules, closed_itemsets, productive_rules])
def test_grouped_results_match_per_group_runs(spark, derive):
    shops = {
        "x": baskets(spark, *["ab"] * 4, "a", "abc", ""),
        "y": baskets(spark, "ab", "bc", "c"),
    }
    x_df, y_df = (df.withColumn("shop", F.lit(shop)) for shop, df in shops.items())
    expected = [
        (shop, *row)
        for shop, df in shops.items()
        for row in derive(frequent_itemsets(df, 0.1)).collect()
    ]
    assert_rows_equal(
        derive(frequent_itemsets(x_df.union(y_df), 0.1, group="shop")), expected
    )


def test_sequences_require_strictly_increasing_times_and_allow_repeated_items(
    spark, either_size
):
    steps = [(1, "a"), (1, "b"), (2, "a"), (2, "a"), (3, None), (None, "b")]
    rows = [(sequence, *step) for sequence in (1, 2) for step in steps] + [
        (3, 1, "b"),
        (3, 2, "c"),
    ]
    events = create_local_df(spark, rows, "sequence int, time int, item string")
    expected = [(["a"], 2), (["b"], 3), (["a", "a"], 2), (["b", "a"], 2)]
    assert_rows_equal(frequent_sequences(events, Threshold(0.5)), expected)


def test_sighting_sequence_patterns(spark, tables):
    observer_days = tables.rows("""SELECT list((observed_at, plant)) FROM sightings
        WHERE plant <> '' AND observer_id NOTNULL AND observed_at NOTNULL
        GROUP BY observer_id, observed_at::DATE""")
    counts = dict(
        count_frequent_sequences(
            [events for (events,) in observer_days], max(len(observer_days) / 100, 5)
        )
    )
    expected = [
        (",".join(pattern), len(pattern), freq) for pattern, freq in counts.items()
    ]
    assert_rows_equal(
        plant_patterns.sighting_sequence_patterns(spark, tables.folder), expected
    )


def test_completion_model_covers_full_item_vocabulary(spark, either_size):
    # 3,000 items that each occur once, in a two-item basket, plus two popular items.
    pairs = spark.range(1500).select(F.array("id", F.col("id") + 1500).alias("items"))
    popular_df = create_single_column_df(
        spark, [[-1]] * 3 + [[-2]] * 2, "items array<long>"
    )
    model = train_completion(pairs.union(popular_df))
    item_lists = [[1499], [2999, 2999, None], [-1, 9999], None, [7, 1507]]
    query_df = create_local_df(
        spark, list(enumerate(item_lists)), "id int, items array<long>"
    )
    expected = [[2999, -1], [1499, -1], [-2, 0], [-1, -2], [-1, -2]]
    assert_rows_equal(complete_baskets(query_df, model, 2), enumerate(expected))
