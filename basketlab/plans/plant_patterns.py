"""Plant co-occurrence analyses: frequent itemsets and association rules from plot surveys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.functions.values import year_start
from basketlab.operators.mining.changes import emerging_itemsets
from basketlab.operators.mining.itemsets import top_frequent_itemsets, frequent_itemsets
from basketlab.operators.mining.pairs import top_cooccurring_items
from basketlab.operators.mining.rules import evaluate_rules, rules_from, score_rules
from basketlab.operators.mining.sequences import frequent_sequences
from basketlab.plans.settings import (
    MIN_CONFIDENCE,
    HOLDOUT_YEAR,
    PLANT_THRESHOLD,
    format_itemset,
    itemset_columns,
    rule_columns,
)
from basketlab.sources import flora
from basketlab.sources.tables import read_table

LATE_PERIOD_YEAR = 2023
HEAVY_PAIR_SUPPORT = 0.01


def survey_plant_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between plants and compute their interest and lift."""
    itemsets = _mine_plant_itemsets(flora.survey_baskets(spark, data_dir))
    scored_rules = score_rules(rules_from(itemsets, MIN_CONFIDENCE), itemsets)
    return scored_rules.select(*rule_columns("freq", "confidence", "interest", "lift"))


def rule_holdout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules on surveys before `HOLDOUT_YEAR` and evaluate them on the later surveys."""
    train_baskets, test_baskets = _split_baskets_at_year(spark, data_dir, HOLDOUT_YEAR)
    evaluated_rules = evaluate_rules(
        rules_from(_mine_plant_itemsets(train_baskets), MIN_CONFIDENCE), test_baskets
    )
    metric_cols = "confidence", "test_matches", "test_hits", "test_confidence"
    return evaluated_rules.select(*rule_columns(*metric_cols))


def survey_top_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent plant combinations, without requiring a support threshold."""
    top_itemsets = top_frequent_itemsets(flora.survey_baskets(spark, data_dir), n=100)
    return top_itemsets.select("rank", *itemset_columns())


def survey_itemsets_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent plant itemsets per state, computing support within each state's surveys."""
    baskets = flora.survey_baskets(spark, data_dir, where=F.col("state") != "")
    itemsets = frequent_itemsets(
        baskets, 0.1, min_count=PLANT_THRESHOLD.count, group="state"
    )
    return itemsets.withColumn("items", format_itemset("items"))


def genus_level_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine genus-level rules to find associations that lack support at the species level."""
    genera = F.transform("items", lambda plant: F.substring_index(plant, " ", 1))
    baskets = flora.survey_baskets(spark, data_dir).withColumn(
        "items", F.array_remove(genera, "")
    )
    return rules_from(_mine_plant_itemsets(baskets), MIN_CONFIDENCE).select(
        *rule_columns("freq", "confidence")
    )


def emerging_survey_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plant itemsets whose support at least doubled or halved between the two periods."""
    early_baskets, late_baskets = _split_baskets_at_year(
        spark, data_dir, LATE_PERIOD_YEAR
    )
    return emerging_itemsets(early_baskets, late_baskets, PLANT_THRESHOLD).withColumn(
        "items", format_itemset("items")
    )


def plant_top_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three co-occurring plants for each plant, including rare ones."""
    cooccurrences = top_cooccurring_items(flora.survey_baskets(spark, data_dir), n=3)
    return cooccurrences.withColumnRenamed("item", "plant")


def approx_heavy_plant_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plant pairs that occur in at least 1% of surveys, without counting every pair.

    Both plants in a frequent pair must be frequent themselves, so all other pairs are pruned.
    All surveys are scanned, and the counts are exact.
    """
    baskets = flora.survey_baskets(spark, data_dir)
    pairs = frequent_itemsets(baskets, HEAVY_PAIR_SUPPORT, max_size=2).where(
        F.size("items") == 2
    )
    plant_cols = F.get("items", 0).alias("plant_a"), F.get("items", 1).alias("plant_b")
    return pairs.select(*plant_cols, "freq")


def sighting_sequence_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent sequences of plant sightings, with one sequence per observer and day."""
    sightings = read_table(spark, data_dir, "sightings").where(F.col("plant") != "")
    events = sightings.dropna(subset=["observer_id", "observed_at"]).select(
        F.struct("observer_id", F.col("observed_at").cast("date").alias("day")).alias(
            "sequence"
        ),
        F.col("observed_at").alias("time"),
        F.col("plant").alias("item"),
    )
    return frequent_sequences(events, PLANT_THRESHOLD).select(
        F.array_join("pattern", ",").alias("pattern"),
        F.size("pattern").alias("length"),
        "freq",
    )


def _mine_plant_itemsets(baskets: DataFrame) -> DataFrame:
    return frequent_itemsets(
        baskets, PLANT_THRESHOLD.support, min_count=PLANT_THRESHOLD.count
    )


def _split_baskets_at_year(
    spark: SparkSession, data_dir: str, year: int
) -> tuple[DataFrame, DataFrame]:
    """Split survey baskets into those before `year` and those from `year` onward."""
    is_before_cutoff = F.col("surveyed_at") < year_start(year)
    return (
        flora.survey_baskets(spark, data_dir, where=is_before_cutoff),
        flora.survey_baskets(spark, data_dir, where=~is_before_cutoff),
    )
