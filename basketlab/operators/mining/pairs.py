"""Item pair analyses that cannot rely on a minimum support threshold for pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.functions.items import item_set
from basketlab.functions.values import exact_product
from basketlab.operators.mining.counting import BasketCounter
from basketlab.operators.mining.itemsets import Threshold
from basketlab.scaling.joins import repartition_by_key, self_cross_join, stored_join
from basketlab.scaling.ordering import top_per_group
from basketlab.scaling.storage import materialize

# Pairs are generated directly for baskets up to this length; longer ones are prefix-filtered first.
SHORT_BASKET = 64


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each `item_a, item_b` pair in both directions, excluding self-pairs."""
    forward = F.struct("item_a", "item_b")
    backward = F.struct(
        F.col("item_b").alias("item_a"), F.col("item_a").alias("item_b")
    )
    other_cols = pairs.drop("item_a", "item_b").columns
    non_self_pairs = pairs.where(F.col("item_a") != F.col("item_b"))
    return non_self_pairs.select(F.inline(F.array(forward, backward)), *other_cols)


def negatively_correlated_pairs(baskets: DataFrame, min_support: float) -> DataFrame:
    """Return pairs of frequent items that co-occur less often than expected under independence.

    Includes pairs that never co-occur.
    Columns: `antecedent, consequent, freq, confidence` and the negative `signed_interest`.
    """
    counter = BasketCounter(baskets)
    item_counts = counter.with_sizes(counter.items()).where(
        Threshold(min_support).is_met()
    )
    frequent_items = materialize(item_counts.select("item", "freq", "baskets"))
    pair_counts = symmetrize_pairs(
        counter.pairs_of(frequent_items.select("item")).drop("group")
    )
    confidence = F.col("freq") / F.col("freq_a")
    return (
        self_cross_join(frequent_items, "item")
        .join(pair_counts, ["item_a", "item_b"], "left")
        .fillna({"freq": 0})
        .where(exact_product("freq", "baskets_a") < exact_product("freq_a", "freq_b"))
        .select(
            F.col("item_a").alias("antecedent"),
            F.col("item_b").alias("consequent"),
            "freq",
            confidence.alias("confidence"),
            (confidence - F.col("freq_b") / F.col("baskets_a")).alias(
                "signed_interest"
            ),
        )
    )


def repeated_pairs(baskets: DataFrame) -> DataFrame:
    """Return `item_a, item_b, freq` for every pair `item_a < item_b` in two or more baskets.

    `baskets` must be materialized, with a unique `id` and deduplicated `items`. Long baskets are
    pruned before pair generation: each item is removed from its home basket, defined as the
    longest long basket containing it. A pair loses at most one occurrence this way, so repeated
    pairs are still found and their counts are corrected afterwards. Baskets that remain long are
    processed in chunks.
    """
    is_long = F.size("items") > SHORT_BASKET
    basket_key = F.struct(F.size("items").alias("length"), "id").alias("basket")
    exploded_df = baskets.where(is_long).select(
        basket_key, F.explode("items").alias("item")
    )
    home_baskets = materialize(
        exploded_df.groupBy("item").agg(F.max("basket").alias("home"))
    )
    non_home_df = stored_join(exploded_df, home_baskets, ["item"]).where(
        F.col("basket") != F.col("home")
    )
    retained_items = materialize(non_home_df.select("basket.id", "item"))
    pruned_baskets = (
        repartition_by_key(retained_items, "id")
        .groupBy("id")
        .agg(F.collect_list("item").alias("items"))
    )
    combined_baskets = (
        baskets.where(~is_long).select("items").union(pruned_baskets.select("items"))
    )
    pair_counts = (
        BasketCounter(combined_baskets).pairs().where(F.col("item_a") < F.col("item_b"))
    )
    return _add_home_basket_counts(pair_counts, home_baskets, retained_items).where(
        F.col("freq") > 1
    )


def _add_home_basket_counts(
    pair_counts: DataFrame, home_baskets: DataFrame, retained_items: DataFrame
) -> DataFrame:
    """Increment `freq` if a pair occurs in whichever of its items' home baskets sorts first."""
    for side in "ab":
        home_lookup = home_baskets.toDF(f"item_{side}", f"home_{side}")
        pair_counts = stored_join(pair_counts, home_lookup, [f"item_{side}"], "left")
    home_a, home_b = F.col("home_a"), F.col("home_b")
    non_home_item = F.when(home_a < home_b, F.col("item_b")).when(
        home_b < home_a, F.col("item_a")
    )
    keyed_pairs = pair_counts.withColumns(
        {"id": F.least(home_a, home_b)["id"], "item": non_home_item}
    )
    flagged_items = retained_items.withColumn("visited", F.lit(True))
    joined_df = stored_join(keyed_pairs, flagged_items, ["id", "item"], "left")
    correction = F.coalesce("visited", home_a == home_b, F.lit(False)).cast("long")
    return joined_df.select(
        "item_a", "item_b", (F.col("freq") + correction).alias("freq")
    )


def top_cooccurring_items(baskets: DataFrame, n: int) -> DataFrame:
    """Return each item's top `n` co-occurring items as `item, rank, companion, freq, confidence`.

    No support threshold is applied to items, but a pair must occur in at least two baskets.
    """
    sets = baskets.select(F.monotonically_increasing_id(), item_set("items")).toDF(
        "id", "items"
    )
    materialized_df = materialize(sets)
    pairs = symmetrize_pairs(repeated_pairs(materialized_df)).toDF(
        "item", "companion", "freq"
    )
    item_counts = (
        materialized_df.select(F.explode("items").alias("item")).groupBy("item").count()
    )
    confidence = (F.col("freq") / F.col("count")).alias("confidence")
    top_pairs = top_per_group(pairs, "item", n, F.desc("freq"), "companion")
    return top_pairs.join(item_counts, "item").select(
        "item", "rank", "companion", "freq", confidence
    )
