"""Tests for itemset and rule mining against hand-computed and brute-force results."""

from itertools import combinations
from math import ceil
from random import Random

import pytest
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import functions as F

from basketlab import (
    association_rules,
    frequent_itemsets,
    item_support,
    itemset_support,
    rule_interest,
    top_interests,
    top_itemsets,
    top_rules,
)
from basketlab.operators.mining import counting, itemsets, pairs
from basketlab.operators.mining.sampling import sample_with_error_bound, sample_size
from basketlab.operators.mining.suggestions import RuleMatcher
from basketlab.scaling.limits import MAX_LOCAL_ROWS, create_local_df, session_settings
from tests.brute_force import count_frequent_itemsets
from tests.helpers import assert_rows_equal, create_single_column_df

ITEMS_SCHEMA = "items array<string>"


def generate_random_baskets(seed, count, items):
    """Generate random baskets, including duplicate items, null items and null baskets."""
    rng = Random(seed)
    return [
        rng.choices([*items, None], k=rng.randrange(9)) or None for _ in range(count)
    ]


def counts_to_rows(counts, *extra_values):
    return [(list(items), freq, *extra_values) for items, freq in counts.items()]


def test_top_itemsets_order_by_size_then_count_then_name(trees):
    ranked = top_itemsets(frequent_itemsets(trees, 0.3), 7).collect()
    assert [(row["rank"], " ".join(row["items"]), row["freq"]) for row in ranked] == [
        (1, "n1 n2 n3", 3),
        (2, "n1 n2", 4),
        (3, "n1 n3", 3),
        (4, "n2 n3", 3),
        (5, "s1 s2", 3),
        (6, "n1", 5),
        (7, "n2", 4),
    ]


def test_rules_use_inclusive_min_confidence_and_break_ties_by_name(trees):
    scored_df = top_interests(rule_interest(trees, 0.3, 0.75), 20)
    columns = "antecedent", "consequent", "confidence", "consequent_freq", "interest"
    assert list(map(tuple, scored_df.select(*columns).collect())) == [
        (["n1", "n3"], "n2", 1.0, 4, 0.5),
        (["n1", "n2"], "n3", 0.75, 3, 0.375),
        (["n2", "n3"], "n1", 1.0, 5, 0.375),
        (["n3"], "n2", 1.0, 4, 0.5),
        (["s2"], "s1", 1.0, 4, 0.5),
        (["n2"], "n1", 1.0, 5, 0.375),
        (["n2"], "n3", 0.75, 3, 0.375),
        (["n3"], "n1", 1.0, 5, 0.375),
        (["s1"], "s2", 0.75, 3, 0.375),
        (["n1"], "n2", 0.8, 4, 0.8 - 0.5),
    ]
    by_confidence = top_rules(association_rules(trees, 0.3, 0.75), 3).collect()
    assert [row["consequent"] for row in by_confidence] == ["n2", "n1", "n3"]


def test_interest_is_an_absolute_value(spark):
    scored_df = rule_interest(
        create_single_column_df(spark, [["a", "b"], ["a"], ["b"], ["b"]], ITEMS_SCHEMA),
        0.25,
        0.5,
    )
    assert_rows_equal(
        scored_df.select("antecedent", "consequent", "interest"), [(["a"], "b", 0.25)]
    )


def test_support_counts_null_baskets_and_deduplicates_items(spark):
    baskets = create_single_column_df(
        spark, [["b", "a", "b"], ["a", None], None, None], ITEMS_SCHEMA
    )
    assert_rows_equal(frequent_itemsets(baskets, 0.5), [(["a"], 2, 4)])
    assert_rows_equal(item_support(baskets), [("a", 2, 0.5), ("b", 1, 0.25)])


def test_results_match_fp_growth(spark):
    # In floating point, 0.07 of 100 baskets is just over 7, so "rare" is not frequent.
    item_lists = [
        sorted(set(basket or ()) - {None})
        for basket in generate_random_baskets(1, 93, "abcdefg")
    ]
    baskets = create_single_column_df(spark, item_lists + [["rare"]] * 7, ITEMS_SCHEMA)
    model = FPGrowth(minSupport=0.07, minConfidence=0.6).fit(baskets)
    expected = model.freqItemsets.select(F.sort_array("items"), "freq").collect()
    assert_rows_equal(frequent_itemsets(baskets, 0.07).drop("baskets"), expected)
    rule_cols = F.sort_array("antecedent"), F.get("consequent", 0), "confidence"
    actual_df = association_rules(baskets, 0.07, 0.6).select(
        "antecedent", "consequent", "confidence"
    )
    assert_rows_equal(actual_df, model.associationRules.select(*rule_cols).collect())


@pytest.mark.parametrize(
    "support, confidence", [(-0.1, 0.5), (1.1, 0.5), (0.5, float("nan"))]
)
def test_thresholds_outside_zero_to_one_are_rejected(trees, support, confidence):
    with pytest.raises(ValueError, match="between 0 and 1"):
        association_rules(trees, support, confidence)


@pytest.mark.parametrize("partitions, max_size", [(1, None), (7, 3)])
def test_integer_items_match_brute_force(spark, either_size, partitions, max_size):
    baskets = generate_random_baskets(partitions, 400, range(-2, 6))
    df = create_single_column_df(spark, baskets, "items array<int>").repartition(
        partitions
    )
    expected = counts_to_rows(count_frequent_itemsets(baskets, 20, max_size), 400)
    assert_rows_equal(frequent_itemsets(df, 0.05, max_size=max_size), expected)


def test_one_scan_per_level_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(itemsets, "CANDIDATES_PER_SCAN", 1)
    baskets = generate_random_baskets(2, 300, "abcdefg")
    expected = counts_to_rows(count_frequent_itemsets(baskets, 3), 300)
    assert_rows_equal(
        frequent_itemsets(create_single_column_df(spark, baskets, ITEMS_SCHEMA), 0.01),
        expected,
    )


def test_mining_falls_back_to_joins_when_later_level_exceeds_limit(spark):
    baskets = [list("abcde"), list("abcd"), ["f"]]
    with session_settings(spark, {MAX_LOCAL_ROWS: 18}):
        actual_df = frequent_itemsets(
            create_single_column_df(spark, baskets, ITEMS_SCHEMA), 0
        )
        assert_rows_equal(
            actual_df, counts_to_rows(count_frequent_itemsets(baskets, 1), 3)
        )


def test_min_support_is_relative_to_group_size(spark, either_size):
    by_group = {
        name: generate_random_baskets(size, size, "abcde")
        for name, size in [("x", 400), ("", 9)]
    }
    rows = [(name, basket) for name, baskets in by_group.items() for basket in baskets]
    df = create_local_df(
        spark, [*rows, (None, ["a"]), ("tiny", ["a"])], f"shop string, {ITEMS_SCHEMA}"
    )
    expected = [
        (name, *row)
        for name, baskets in by_group.items()
        for row in counts_to_rows(
            count_frequent_itemsets(baskets, max(ceil(len(baskets) / 5), 2)),
            len(baskets),
        )
    ]
    assert_rows_equal(frequent_itemsets(df, 0.2, min_count=2, group="shop"), expected)


def test_itemset_support_counts_infrequent_itemsets(spark, trees, either_size):
    query_df = create_single_column_df(
        spark, [["s2", "isle", "s2"], ["n1", "s2"], ["x"], [None], None], ITEMS_SCHEMA
    )
    expected = [
        (["isle", "s2"], 1, 8),
        (["n1", "s2"], 0, 8),
        (["x"], 0, 8),
        ([], 8, 8),
        ([], 8, 8),
    ]
    assert_rows_equal(itemset_support(trees, query_df), expected)


def test_suggest_selects_best_matching_rule(spark, either_size):
    rules = create_local_df(
        spark,
        [
            (["a", "b"], "y", 0.9),
            (["b"], "y", 0.9),
            (["a"], "y", 0.5),
            (["a"], "x", 0.5),
        ],
        "antecedent array<string>, consequent string, confidence double",
    )
    item_lists = [["b", "a"], ["a", None], ["a", "x", "y"], None]
    baskets = create_local_df(
        spark, list(enumerate(item_lists)), f"id long, {ITEMS_SCHEMA}"
    )
    assert_rows_equal(
        RuleMatcher(rules, per_item=True).suggest(baskets),
        [
            (0, "b", "y", 0.9),
            (0, "a", "x", 0.5),
            (1, "a", "y", 0.5),
            (1, "a", "x", 0.5),
        ],
    )
    assert_rows_equal(
        RuleMatcher(rules, per_item=False).suggest(baskets, keep_unmatched=True),
        [
            (0, "b", "y", 0.9),
            (1, "a", "x", 0.5),
            (2, None, None, None),
            (3, None, None, None),
        ],
    )


def test_top_frequent_itemsets_handles_duplicate_long_baskets(spark):
    items = [f"i{i:02d}" for i in range(60)]
    actual_df = itemsets.top_frequent_itemsets(
        create_single_column_df(spark, [items] * 3 + [items[:3]], ITEMS_SCHEMA), 6
    )
    expected_itemsets = [
        *combinations(items[:3], 2),
        items[:3],
        ("i00", "i03"),
        ("i00", "i04"),
    ]
    counts = [4, 4, 4, 4, 3, 3]
    assert_rows_equal(actual_df, zip(range(1, 7), map(list, expected_itemsets), counts))


def test_pair_counts_are_exact_without_expanding_long_baskets(
    spark, either_size, monkeypatch
):
    monkeypatch.setattr(pairs, "SHORT_BASKET", 3)
    rng = Random(3)
    baskets = [rng.sample(range(60), rng.choice([2, 3, 8, 8, 25])) for _ in range(40)]
    df = create_local_df(spark, list(enumerate(baskets)), "id long, items array<long>")
    counts = count_frequent_itemsets(baskets, 2, max_size=2)
    expected = [(*items, freq) for items, freq in counts.items() if len(items) == 2]
    assert_rows_equal(pairs.repeated_pairs(df), expected)


def test_chunked_pair_counting_handles_overlapping_long_baskets(spark, monkeypatch):
    monkeypatch.setattr(pairs, "SHORT_BASKET", 3)
    monkeypatch.setattr(counting, "CHUNK_ITEMS", 7)
    rng = Random(4)
    baskets = [rng.sample(range(90), length) for length in (80, 50, 49, 50, 8, 7, 2)]
    baskets += baskets[1:2]
    df = create_local_df(spark, list(enumerate(baskets)), "id long, items array<long>")
    counts = count_frequent_itemsets(baskets, 2, max_size=2)
    expected = [(*items, freq) for items, freq in counts.items() if len(items) == 2]
    assert_rows_equal(pairs.repeated_pairs(df), expected)
    assert_rows_equal(
        frequent_itemsets(df, 0.25, max_size=2), counts_to_rows(counts, len(baskets))
    )


def test_long_basket_pairs_are_balanced_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(counting, "CHUNK_ITEMS", 20)
    basket = create_local_df(
        spark, [(0, list(range(600)))], "group int, items array<int>"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": 16}):
        counts_df = (
            counting.count_pairs_by_chunk(basket)
            .groupBy(F.spark_partition_id())
            .count()
        )
        partition_sizes = [count for _, count in counts_df.collect()]
    assert (
        sum(partition_sizes) == 600 * 601 / 2
        and max(partition_sizes) < sum(partition_sizes) / 8
    )


def test_single_very_long_basket_avoids_pair_explosion(spark):
    baskets = create_single_column_df(
        spark, [list(range(100_000)), [5, 99_999], [7]], "items array<long>"
    )
    assert_rows_equal(
        pairs.top_cooccurring_items(baskets, 3),
        [(5, 1, 99_999, 2, 1.0), (99_999, 1, 5, 2, 1.0)],
    )


def test_sample_is_deterministic_and_sized_by_error_bound(spark):
    sample_df = sample_with_error_bound(spark.range(400_000), "id", 400_000, error=0.05)
    resampled_df = sample_with_error_bound(
        spark.range(400_000).repartition(3), "id", 400_000, error=0.05
    )
    ids = [row["id"] for row in sample_df.collect()]
    assert_rows_equal(resampled_df, zip(ids))
    assert len(ids) == pytest.approx(sample_size(0.05), rel=0.05)
    assert sum(row_id % 10 == 0 for row_id in ids) / len(ids) == pytest.approx(
        0.1, abs=0.05
    )
