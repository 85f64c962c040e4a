"""State co-occurrence analyses: itemsets and association rules, one basket per checklist line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.functions.items import distinct_names, seeded_hash
from basketlab.jobs.reports import interest_report, itemset_report, rule_report
from basketlab.operators.baskets import item_support
from basketlab.operators.completion import complete_baskets, train_completion
from basketlab.operators.mining.changes import refresh_itemsets
from basketlab.operators.mining.counting import BasketCounter, itemset_support
from basketlab.operators.mining.itemsets import (
    Threshold,
    closed_itemsets,
    frequent_itemsets,
    mine,
)
from basketlab.operators.mining.pairs import negatively_correlated_pairs
from basketlab.operators.mining.rules import (
    best_rules_per_consequent,
    mine_productive_rules,
    rules_from,
    score_rules,
    sweep_thresholds,
)
from basketlab.operators.mining.sampling import sample_with_error_bound
from basketlab.operators.mining.suggestions import RuleMatcher
from basketlab.operators.revisions import (
    baskets_to_versions,
    latest_versions,
    drop_tombstones,
    revisions_to_versions,
)
from basketlab.plans.models import mine_state_rules
from basketlab.plans.settings import (
    MIN_CONFIDENCE,
    REPORT_ROWS,
    STATE_SUPPORT,
    format_itemset,
    interest_columns,
    itemset_columns,
    rule_columns,
)
from basketlab.scaling.storage import (
    materialize,
    new_scratch_path,
    new_version,
    publish_table,
    write_metadata,
    write_table,
)
from basketlab.sources import flora
from basketlab.sources.tables import read_table

SWEPT_SUPPORT_PCTS = (8, 10, 15, 20, 30)
SWEPT_CONFIDENCE_PCTS = (30, 50, 70, 90)


def top_frequent_itemsets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the top frequent state itemsets, ranked by size, then frequency."""
    output = output or new_scratch_path(spark, "itemsets")
    path = flora.export_checklist(spark, data_dir, output)
    report = itemset_report(
        spark, path, REPORT_ROWS, STATE_SUPPORT, MIN_CONFIDENCE, output
    )
    return report.select("rank", *itemset_columns())


def top_association_rules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the top association rules between states, ranked by length, then confidence."""
    output = output or new_scratch_path(spark, "rules")
    path = flora.export_checklist(spark, data_dir, output)
    report = rule_report(
        spark, path, REPORT_ROWS, STATE_SUPPORT, MIN_CONFIDENCE, output
    )
    return report.select("rank", *rule_columns("confidence"))


def top_rule_interests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the top association rules between states, ranked by length, then interest."""
    output = output or new_scratch_path(spark, "interests")
    path = flora.export_checklist(spark, data_dir, output)
    report = interest_report(
        spark, path, REPORT_ROWS, STATE_SUPPORT, MIN_CONFIDENCE, output
    )
    return report.select("rank", *interest_columns())


def state_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the basket count and support for each state."""
    return item_support(flora.checklist(spark, data_dir)).withColumnRenamed(
        "item", "state"
    )


def all_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all frequent state itemsets, with no size limit."""
    return _state_itemsets(spark, data_dir).select(*itemset_columns())


def all_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all association rules with a single state as the consequent."""
    return mine_state_rules(spark, data_dir).select(*rule_columns("confidence"))


def all_rule_interests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score all rules by interest, atomically replacing the previous run's three output tables."""
    basket_count = read_table(spark, data_dir, "plant_lines").count()
    run_metadata = {
        "baskets": basket_count,
        "support": STATE_SUPPORT,
        "confidence": MIN_CONFIDENCE,
    }
    with new_version(spark, output or new_scratch_path(spark, "mining")) as run_dir:
        itemsets = write_table(_state_itemsets(spark, data_dir), f"{run_dir}/itemsets")
        rules = write_table(rules_from(itemsets, MIN_CONFIDENCE), f"{run_dir}/rules")
        scored_rules = write_table(
            score_rules(rules, itemsets), f"{run_dir}/scored_rules"
        )
        write_metadata(spark, f"{run_dir}/run.json", run_metadata)
    return scored_rules.select(*interest_columns())


def closed_and_maximal_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed itemsets, a lossless summary of frequent itemsets, and flag maximal ones."""
    closed = closed_itemsets(_state_itemsets(spark, data_dir))
    return closed.select(format_itemset("items"), "freq", "maximal")


def productive_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rules in which every state in the antecedent increases confidence."""
    rules = mine_productive_rules(_state_itemsets(spark, data_dir), MIN_CONFIDENCE)
    return rules.select(*rule_columns("confidence", "best_simpler"))


def repelling_state_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of frequent states that share fewer plants than expected under independence."""
    return negatively_correlated_pairs(flora.checklist(spark, data_dir), STATE_SUPPORT)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count itemsets and rules over a grid of support and confidence thresholds for tuning."""
    baskets = flora.checklist(spark, data_dir)
    return sweep_thresholds(baskets, SWEPT_SUPPORT_PCTS, SWEPT_CONFIDENCE_PCTS)


def watched_itemset_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute support for every state itemset on the watchlist, including infrequent ones."""
    watchlist = read_table(spark, data_dir, "watched_itemsets")
    watched_itemsets = watchlist.select(
        "watch_id", distinct_names("states").alias("items")
    )
    itemset_counts = itemset_support(flora.checklist(spark, data_dir), watched_itemsets)
    support = F.try_divide("freq", "baskets").alias("support")
    return itemset_counts.select(
        "watch_id", F.size("items").alias("size"), "freq", support
    )


def best_short_rules_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three short rules per consequent, using low support to cover rare states."""
    itemsets = frequent_itemsets(
        flora.checklist(spark, data_dir), min_support=0.01, max_size=3
    )
    top_rules = best_rules_per_consequent(rules_from(itemsets, MIN_CONFIDENCE), n=3)
    return top_rules.select(
        "consequent", "rank", format_itemset("antecedent"), "freq", "confidence"
    )


def rule_state_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply association rules to suggest states missing from each checklist line."""
    matcher = RuleMatcher(mine_state_rules(spark, data_dir), per_item=True)
    matches = matcher.suggest(flora.checklist(spark, data_dir).select("id", "items"))
    suggestions = matches.select("id", "consequent", "antecedent", "confidence")
    return suggestions.toDF("line_pos", "state", "antecedent", "confidence")


def sampled_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate frequent state itemsets from a sample, with a support error bound of 0.01."""
    basket_count = read_table(spark, data_dir, "plant_lines").count()
    sample = sample_with_error_bound(
        flora.checklist(spark, data_dir), "id", basket_count, error=0.01
    )
    support = (F.col("freq") / F.col("baskets")).alias("support")
    return frequent_itemsets(sample, STATE_SUPPORT).select(
        format_itemset("items"), support
    )


def itemset_refresh_after_revisions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the saved itemsets after applying revisions, flagging those added or removed."""
    path = f"{output or new_scratch_path(spark, 'refresh')}/itemsets"
    original_baskets = materialize(
        baskets_to_versions(flora.checklist(spark, data_dir))
    )
    counter = BasketCounter(original_baskets)
    saved_itemsets = publish_table(
        mine(counter, Threshold(STATE_SUPPORT)).select("items", "freq"), path
    )

    revisions = flora.as_revisions(read_table(spark, data_dir, "plant_revisions"))
    revised_baskets = drop_tombstones(
        latest_versions(original_baskets.union(revisions_to_versions(revisions)))
    )
    changes = materialize(
        refresh_itemsets(saved_itemsets, counter, revised_baskets, STATE_SUPPORT)
    )
    current_itemsets = changes.where(F.col("status") != "left")
    publish_table(
        current_itemsets.select("items", F.col("freq_after").alias("freq")), path
    )
    return changes.withColumn("items", format_itemset("items"))


def missing_state_prediction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Mask one state in each holdout basket and return the top three predictions for it."""
    output = output or new_scratch_path(spark, "completion")
    baskets = flora.checklist(spark, data_dir)
    is_held_out = F.col("id") % 5 == 0
    model = train_completion(baskets.where(~is_held_out)).save(f"{output}/model")

    hashed_states = F.transform(
        "items", lambda state: F.struct(seeded_hash(F.col("id"), state), state)
    )
    masked_state = F.array_min(hashed_states).cast("struct<hash string, state string>")[
        "state"
    ]
    test_baskets = (
        baskets.where(is_held_out & (F.size(F.array_distinct("items")) > 1))
        .select(F.col("id").alias("line_pos"), masked_state.alias("hidden"), "items")
        .withColumn("items", F.array_remove("items", F.col("hidden")))
    )
    result_cols = {
        "suggestions": F.array_join("suggestions", ","),
        "hit": F.array_contains("suggestions", F.col("hidden")),
    }
    predictions = materialize(
        complete_baskets(test_baskets, model, n=3).withColumns(result_cols)
    )
    test_count, hit_rate = predictions.agg(
        F.count("*"), F.avg(F.col("hit").cast("int"))
    ).first()
    write_metadata(
        spark, f"{output}/run.json", {"tested": test_count, "hit_share": hit_rate}
    )
    return predictions


def _state_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequent_itemsets(flora.checklist(spark, data_dir), STATE_SUPPORT)
