"""Compare frequent itemsets between two periods, or before and after revisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.functions.values import exact_product
from basketlab.operators.mining.counting import BasketCounter, itemset_support
from basketlab.operators.mining.itemsets import Threshold, mine


def emerging_itemsets(
    early_baskets: DataFrame,
    late_baskets: DataFrame,
    threshold: Threshold,
    factor: int = 2,
) -> DataFrame:
    """Find the itemsets whose support changed by `factor` or more.

    Returns `items, freq_early, freq_late, trend`. An itemset must be frequent in at least one
    period; its count in the other is exact even when below the threshold.
    """
    counters = BasketCounter(early_baskets), BasketCounter(late_baskets)
    early_itemsets, late_itemsets = (
        mine(counter, threshold).select("items") for counter in counters
    )
    candidates = early_itemsets.union(late_itemsets).distinct()
    early_counts, late_counts = (
        itemset_support(counter, candidates) for counter in counters
    )
    counts = early_counts.toDF("items", "freq_early", "early").join(
        late_counts.toDF("items", "freq_late", "late"), "items"
    )
    # Scale both supports to a common denominator. A period without baskets has support 0.
    scaled_early = exact_product("freq_early", F.greatest("late", F.lit(1)))
    scaled_late = exact_product("freq_late", F.greatest("early", F.lit(1)))
    trend = (
        F.when(scaled_late > scaled_early, "rising").otherwise("fading").alias("trend")
    )
    changed = counts.where(
        (scaled_late >= scaled_early * factor) | (scaled_early >= scaled_late * factor)
    )
    return changed.select("items", "freq_early", "freq_late", trend)


def refresh_itemsets(
    stored_itemsets: DataFrame,
    old_baskets: DataFrame | BasketCounter,
    new_baskets: DataFrame,
    min_support: float,
) -> DataFrame:
    """Compare the itemsets that are frequent before or after a change.

    `stored_itemsets` holds the frequent itemsets of `old_baskets`. Returns
    `items, freq_before, freq_after, status`, where the status is `kept`, `entered` or `left`.
    Both counts are exact, even when below the support threshold.
    """
    counter = BasketCounter(new_baskets)
    old_itemsets = stored_itemsets.select("items", F.col("freq").alias("freq_before"))
    new_itemsets = mine(counter, Threshold(min_support)).select(
        "items", F.col("freq").alias("freq_after")
    )
    added = itemset_support(
        old_baskets, new_itemsets.join(old_itemsets, "items", "left_anti")
    )
    removed = itemset_support(
        counter, old_itemsets.join(new_itemsets, "items", "left_anti")
    )
    return (
        old_itemsets.join(new_itemsets, "items")
        .withColumn("status", F.lit("kept"))
        .union(added.select("items", "freq", "freq_after", F.lit("entered")))
        .union(removed.select("items", "freq_before", "freq", F.lit("left")))
    )
