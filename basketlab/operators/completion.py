"""Basket completion with a sparse item-to-item model (Deshpande and Karypis, 2004).

Each item casts weighted votes for its most similar items. The model is two tables covering every
item seen in training. Baskets are scored by joining to them, so results do not depend on scale.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.functions.items import item_set
from basketlab.operators.mining.counting import BasketCounter
from basketlab.operators.mining.pairs import symmetrize_pairs
from basketlab.scaling.joins import (
    choose_join_strategy,
    lookup_join,
    repartition_by_key,
)
from basketlab.scaling.ordering import add_row_index, top_per_group
from basketlab.scaling.storage import materialize, write_table

# Weight of an item's nearest neighbour. Integer weights sum exactly in any order.
MAX_VOTE_WEIGHT = 100
# Similarity is raised to this power so that a few strong matches outweigh many weak ones.
SIMILARITY_EXPONENT = 4


@dataclass(frozen=True)
class Completion:
    """Model tables: `votes` (`item, suggestion, weight`) and `popularity` (`suggestion, place`)."""

    votes: DataFrame
    popularity: DataFrame

    def save(self, path: str) -> "Completion":
        """Write both tables and return a model backed by the saved data."""
        votes = write_table(self.votes, f"{path}/votes")
        return Completion(votes, write_table(self.popularity, f"{path}/popularity"))


def train_completion(baskets: DataFrame) -> Completion:
    """Weight co-occurring item pairs by Jaccard similarity and rank all items by popularity."""
    counter = BasketCounter(baskets)
    sort_key = F.struct(-F.col("freq"), "item").alias("order")
    items = counter.items().select("item", "freq", sort_key)
    ranked = materialize(add_row_index(items, "order", "place").drop("order"))
    counts = ranked.select("item", "freq")
    join = choose_join_strategy(ranked)
    pairs = materialize(counter.pairs().drop("group"))
    for side in "ab":
        pairs = join(
            pairs,
            counts.toDF(f"item_{side}", f"freq_{side}"),
            [f"item_{side}"],
            "inner",
        )
    similarity = F.col("freq") / (F.col("freq_a") + F.col("freq_b") - F.col("freq"))
    similarities = symmetrize_pairs(
        pairs.select("item_a", "item_b", similarity.alias("similarity"))
    )
    max_similarities = materialize(
        similarities.groupBy("item_a").agg(F.max("similarity").alias("closest"))
    )
    weight = F.round(
        MAX_VOTE_WEIGHT
        * (F.col("similarity") / F.col("closest")) ** SIMILARITY_EXPONENT
    ).cast("long")
    votes = lookup_join(similarities, max_similarities, ["item_a"]).select(
        "item_a", "item_b", weight
    )
    return Completion(
        votes.toDF("item", "suggestion", "weight").where(F.col("weight") > 0),
        ranked.select(F.col("item").alias("suggestion"), "place"),
    )


def complete_baskets(baskets: DataFrame, model: Completion, n: int) -> DataFrame:
    """Replace `items` with `suggestions`: the top `n` items not in the basket, best first.

    Popularity breaks ties and is the fallback when too few items have votes.
    """
    normalized = materialize(
        baskets.withColumn("items", F.sort_array(item_set("items")))
    )
    deduplicated = repartition_by_key(normalized.select("items").distinct(), "items")
    itemsets = materialize(
        deduplicated.withColumn("set", F.monotonically_increasing_id())
    )
    existing_items = itemsets.select("set", F.explode("items").alias("item"))
    # Take enough of the most popular items that at least n are not already in the itemset.
    popularity_ranks = itemsets.select(
        "set", F.explode(F.sequence(F.lit(0), F.size("items") + n)).alias("place")
    )
    popular_items = lookup_join(popularity_ranks, model.popularity, ["place"])
    # A null weight marks items that are already in the itemset.
    votes = (
        lookup_join(existing_items, model.votes, ["item"])
        .select("set", "suggestion", "weight")
        .union(popular_items.select("set", "suggestion", F.lit(0)))
        .union(existing_items.withColumn("weight", F.lit(None)))
    )
    scores = votes.groupBy("set", "suggestion").agg(
        F.sum("weight").alias("votes"), F.bool_or(F.isnull("weight")).alias("held")
    )
    candidates = lookup_join(
        scores.where(~F.col("held")), model.popularity, ["suggestion"]
    )
    sorted_suggestions = F.sort_array(F.collect_list(F.struct("rank", "suggestion")))[
        "suggestion"
    ]
    top_candidates = top_per_group(candidates, "set", n, F.desc("votes"), "place")
    suggestion_lists = top_candidates.groupBy("set").agg(
        sorted_suggestions.alias("suggestions")
    )
    itemset_suggestions = materialize(
        itemsets.join(suggestion_lists, "set").drop("set")
    )
    completed = lookup_join(normalized, itemset_suggestions, ["items"], "left").drop(
        "items"
    )
    return completed.withColumn("suggestions", F.coalesce("suggestions", F.array()))
