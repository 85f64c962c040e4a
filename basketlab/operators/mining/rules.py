"""Association rules with single-item consequents, derived from frequent itemsets using joins."""

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.functions.items import join_sorted_items
from basketlab.functions.values import nested_literal
from basketlab.operators.mining.counting import BasketCounter, itemset_support
from basketlab.operators.mining.itemsets import (
    validate_fraction,
    frequent_itemsets,
    group_columns,
)
from basketlab.scaling.joins import lookup_join
from basketlab.scaling.limits import create_local_df
from basketlab.scaling.ordering import top_per_group, top_ranked
from basketlab.scaling.storage import materialize


def rules_from(itemsets: DataFrame, min_confidence: float) -> DataFrame:
    """Generate rules with a confidence of at least `min_confidence` from frequent itemsets.

    Columns: `antecedent`, `consequent`, `confidence`, `freq` (baskets containing both sides),
    `antecedent_freq` and `baskets`. Use this to get itemsets and rules from a single mining run.
    Itemsets mined by group produce per-group rules, with the group columns first.
    """
    validate_fraction("confidence", min_confidence)
    join_keys = [*group_columns(itemsets), "antecedent"]
    candidate_rules = (
        itemsets.where(F.size("items") > 1)
        .withColumn("consequent", F.explode("items"))
        .withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    )
    antecedents = itemsets.select(*join_keys[:-1], "items", "freq").toDF(
        *join_keys, "antecedent_freq"
    )
    confidence = (F.col("freq") / F.col("antecedent_freq")).alias("confidence")
    return (
        candidate_rules.join(antecedents, join_keys)
        .select(
            *join_keys, "consequent", confidence, "freq", "antecedent_freq", "baskets"
        )
        .where(F.col("confidence") >= min_confidence)
    )


def score_rules(rules: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Add `consequent_freq`, plus `interest` and `lift` relative to the consequent's support."""
    group_cols = group_columns(itemsets)
    item_counts = itemsets.where(F.size("items") == 1).select(
        *group_cols,
        F.get("items", 0).alias("consequent"),
        F.col("freq").alias("consequent_freq")
    )
    confidence = F.col("confidence")
    support = F.col("consequent_freq") / F.col("baskets")
    scores = {"interest": F.abs(confidence - support), "lift": confidence / support}
    return lookup_join(rules, item_counts, [*group_cols, "consequent"]).withColumns(
        scores
    )


def association_rules(
    baskets: DataFrame, min_support: float, min_confidence: float, *, min_count: int = 1
) -> DataFrame:
    """Mine association rules. Both thresholds are inclusive; see `rules_from` for the columns."""
    validate_fraction("confidence", min_confidence)
    return rules_from(
        frequent_itemsets(baskets, min_support, min_count=min_count), min_confidence
    )


def rule_interest(
    baskets: DataFrame, min_support: float, min_confidence: float, *, min_count: int = 1
) -> DataFrame:
    """Mine association rules and score them with `score_rules`."""
    validate_fraction("confidence", min_confidence)
    itemsets = frequent_itemsets(baskets, min_support, min_count=min_count)
    return score_rules(rules_from(itemsets, min_confidence), itemsets)


def top_rules(rules: DataFrame, n: int) -> DataFrame:
    """Return the top `n` rules by antecedent length, then confidence, with a `rank`."""
    return _rank_longest_rules(rules, n, "confidence")


def top_interests(scored_rules: DataFrame, n: int) -> DataFrame:
    """Return the top `n` rules by antecedent length, then interest, with a `rank`."""
    return _rank_longest_rules(scored_rules, n, "interest")


def _rank_longest_rules(rules: DataFrame, n: int, score_col: str) -> DataFrame:
    size_desc = F.size("antecedent").desc()
    return top_ranked(
        rules,
        n,
        size_desc,
        F.desc(score_col),
        join_sorted_items("antecedent"),
        "consequent",
    )


def best_rules_per_consequent(rules: DataFrame, n: int) -> DataFrame:
    """Return the top `n` rules per consequent by confidence, then frequency, with a `rank`."""
    sort_cols = F.desc("confidence"), F.desc("freq"), join_sorted_items("antecedent")
    return top_per_group(rules, "consequent", n, *sort_cols)


def mine_productive_rules(itemsets: DataFrame, min_confidence: float) -> DataFrame:
    """Return rules with strictly higher confidence than all simpler rules for their consequent.

    `best_simpler` is the maximum confidence over the antecedent's proper subsets, where the empty
    subset's confidence is the consequent's support. The maximum is propagated one antecedent size
    at a time, so each rule is only joined to rules with one fewer item.
    """
    group_cols = group_columns(itemsets)
    key_cols = [*group_cols, "antecedent", "consequent"]
    confidence_key = _confidence_sort_key("freq", "antecedent_freq").alias("own")
    rules = materialize(rules_from(itemsets, 0).select(*key_cols, confidence_key))
    max_confidences = itemsets.where(F.size("items") == 1).select(
        *group_cols,
        F.slice("items", 1, 0),
        F.get("items", 0),
        _confidence_sort_key("freq", "baskets")
    )
    immediate_subset = F.explode(
        F.transform("antecedent", lambda item: F.array_remove("antecedent", item))
    )
    (max_size,) = rules.agg(F.max(F.size("antecedent"))).first()
    levels = []
    for size in range(1, (max_size or 1) + 1):
        subsets = rules.where(F.size("antecedent") == size).withColumn(
            "subset", immediate_subset
        )
        previous_level = max_confidences.toDF(
            *group_cols, "subset", "consequent", "best"
        )
        by_rule = subsets.join(previous_level, previous_level.columns[:-1]).groupBy(
            *key_cols, "own"
        )
        levels.append(materialize(by_rule.agg(F.max("best").alias("simpler"))))
        max_confidences = levels[-1].select(*key_cols, F.greatest("own", "simpler"))
    return (
        reduce(DataFrame.union, levels)
        .where(F.col("own.exact") > F.col("simpler.exact"))
        .select(
            *key_cols,
            "own.confidence",
            F.col("simpler.confidence").alias("best_simpler")
        )
        .where(F.col("confidence") >= min_confidence)
    )


def _confidence_sort_key(freq_col: str, total_col: str) -> Column:
    """Build a confidence sort key whose 30 digits distinguish all ratios of 13-digit counts."""
    numerator, denominator = (
        F.col(name).cast("decimal(13,0)") for name in (freq_col, total_col)
    )
    scaled_ratio = numerator * F.lit(Decimal(10**24)) / denominator
    return F.struct(
        scaled_ratio.alias("exact"),
        (F.col(freq_col) / F.col(total_col)).alias("confidence"),
    )


def sweep_thresholds(
    baskets: DataFrame, support_pcts: Sequence[int], confidence_pcts: Sequence[int]
) -> DataFrame:
    """Return `support_pct, confidence_pct, itemsets, largest, rules` for each threshold pair.

    Mines once at the lowest support and reuses the result. Percentages are compared exactly.
    """
    # Mine just below the lowest support, since floating-point error could raise the cutoff.
    itemsets = frequent_itemsets(baskets, min(support_pcts) / 100 * (1 - 1e-12))
    schema = "support_pct int, confidence_pct int"
    grid = create_local_df(
        baskets.sparkSession, list(product(support_pcts, confidence_pcts)), schema
    )

    def apply_thresholds(
        df: DataFrame, pct_col: str, pcts: Sequence[int], total_col: str
    ) -> DataFrame:
        exploded_df = df.withColumn(
            pct_col, F.explode(nested_literal(list(pcts), "array<int>"))
        )
        return exploded_df.where(
            F.col("freq") * 100 >= F.col(pct_col) * F.col(total_col)
        )

    itemset_counts = (
        apply_thresholds(itemsets, "support_pct", support_pcts, "baskets")
        .groupBy("support_pct")
        .agg(F.count("*").alias("itemsets"), F.max(F.size("items")).alias("largest"))
    )
    frequent_rules = apply_thresholds(
        rules_from(itemsets, 0), "support_pct", support_pcts, "baskets"
    )
    rule_counts = (
        apply_thresholds(
            frequent_rules, "confidence_pct", confidence_pcts, "antecedent_freq"
        )
        .groupBy(*grid.columns)
        .agg(F.count("*").alias("rules"))
    )
    result_df = grid.join(itemset_counts, "support_pct", "left").join(
        rule_counts, grid.columns, "left"
    )
    return result_df.fillna(0)


def evaluate_rules(rules: DataFrame, baskets: DataFrame | BasketCounter) -> DataFrame:
    """Evaluate rules on test baskets, adding `test_matches`, `test_hits` and `test_confidence`."""
    rule_items = F.sort_array(F.array_append("antecedent", F.col("consequent")))
    itemsets = rules.select(
        F.explode(F.array("antecedent", rule_items)).alias("items")
    ).distinct()
    counts = itemset_support(baskets, itemsets).select("items", "freq")
    return (
        rules.withColumn("both", rule_items)
        .join(counts.toDF("antecedent", "test_matches"), "antecedent")
        .join(counts.toDF("both", "test_hits"), "both")
        .withColumn("test_confidence", F.try_divide("test_hits", "test_matches"))
        .drop("both")
    )
