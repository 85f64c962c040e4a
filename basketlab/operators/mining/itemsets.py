"""Frequent itemset mining by count distribution (Agrawal and Shafer, 1996).

Baskets stay in their partitions and only counts are shuffled, so the cost of a level does not
depend on item skew. Mining falls back to joins when a level has too many candidates to send to
every task.
"""

import math
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, groupby, islice
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.functions.items import item_set, join_sorted_items
from basketlab.operators.mining.counting import (
    GLOBAL_GROUP,
    BasketCounter,
    Counts,
    Itemset,
)
from basketlab.scaling.joins import stored_join
from basketlab.scaling.limits import collect_rows, create_local_df, max_local_rows
from basketlab.scaling.ordering import top_ranked
from basketlab.scaling.storage import materialize

# Later levels are batched into the same scan while the candidate count stays within this limit.
CANDIDATES_PER_SCAN = 10_000


@dataclass(frozen=True)
class Threshold:
    """Minimum support: a frequent itemset has `freq >= max(ceil(support * baskets), count)`."""

    support: float
    count: int = 1

    def __post_init__(self):
        validate_fraction("support", self.support)

    def of(self, baskets: int) -> int:
        """Return the minimum support count for the given number of baskets."""
        return max(math.ceil(self.support * baskets), self.count, 1)

    def is_met(self) -> Column:
        """Return a predicate that checks `freq` against the threshold for the row's `baskets`."""
        support_count = F.ceil(F.lit(float(self.support)) * F.col("baskets"))
        return F.col("freq") >= F.greatest(support_count, F.lit(self.count))


def validate_fraction(name: str, value: float) -> None:
    """Raise ValueError if a support or confidence value is outside [0, 1]."""
    if not 0 <= value <= 1:
        raise ValueError(f"{name} must be between 0 and 1, got {value}")


def frequent_itemsets(
    baskets: DataFrame,
    min_support: float,
    *,
    min_count: int = 1,
    max_size: int | None = None,
    group: str | None = None,
) -> DataFrame:
    """Return `items, freq, baskets` for every non-empty itemset that meets both thresholds.

    `items` is sorted, and `baskets` counts all baskets, including empty and null ones. Null and
    duplicate items are ignored. With `group`, support is relative to each group's basket count
    and the group column comes first.
    """
    threshold = Threshold(min_support, min_count)
    itemsets = mine(BasketCounter(baskets, group), threshold, max_size)
    return (
        itemsets.drop("group")
        if group is None
        else itemsets.withColumnRenamed("group", group)
    )


def group_columns(itemsets: DataFrame) -> list[str]:
    """Return the grouping columns, which are those that precede `items`."""
    return itemsets.columns[: itemsets.columns.index("items")]


def mine(
    counter: BasketCounter, threshold: Threshold, max_size: int | None = None
) -> DataFrame:
    """Mine frequent itemsets from packed baskets, returning `group, items, freq, baskets`."""
    if max_size is not None and max_size < 1:
        raise ValueError(f"max_size must be at least 1, got {max_size}")
    itemsets = _mine_by_counting(counter, threshold, max_size or math.inf)
    if itemsets is None:
        itemsets = _mine_by_joining(counter, threshold, max_size or math.inf)
    return itemsets.select("group", "items", "freq", "baskets")


def _mine_by_counting(
    counter: BasketCounter, threshold: Threshold, max_size: float
) -> DataFrame | None:
    """Mine level-wise by count distribution, or return None once a level exceeds the size limit."""
    group_sizes = counter.local_sizes
    if group_sizes is None:
        return None
    schema = f"group {counter.group_type}, items array<{counter.item_type}>, freq long, baskets long"

    def filter_frequent(counts: DataFrame, *item_cols: str) -> DataFrame:
        frequent_df = counter.with_sizes(counts).where(threshold.is_met())
        return frequent_df.select(
            "group", F.array(*item_cols).alias("items"), "freq", "baskets"
        )

    frequent_rows = collect_rows(filter_frequent(counter.items(), "item"))
    if frequent_rows is None:
        return None
    if max_size == 1:
        return create_local_df(counter.spark, frequent_rows, schema)

    item_filter = {
        group: [item for (item,) in level]
        for group, level in _counts_by_group(frequent_rows).items()
    }
    pair_counts = counter.pairs(item_filter).where(F.col("item_a") < F.col("item_b"))
    pairs = filter_frequent(pair_counts, "item_a", "item_b")
    if max_size == 2:
        return create_local_df(counter.spark, frequent_rows, schema).unionByName(pairs)

    level_rows, size = collect_rows(pairs), 2
    if level_rows is None:
        return None
    frequent_rows += level_rows
    while level_rows and size < max_size:
        max_candidates = max_local_rows(counter.spark) - len(frequent_rows)
        scan_plan = _plan_scan(
            _counts_by_group(level_rows), size, max_size, max_candidates
        )
        if scan_plan is None:
            return None
        candidates, size = scan_plan
        new_rows = [
            (group, items, freq, group_sizes[group])
            for group, counts in counter.count(candidates).items()
            for items, freq in counts.items()
            if freq >= threshold.of(group_sizes[group])
        ]
        frequent_rows += new_rows
        level_rows = [row for row in new_rows if len(row[1]) == size]
    return create_local_df(counter.spark, frequent_rows, schema)


def _counts_by_group(rows: list[tuple]) -> Counts:
    counts: Counts = defaultdict(dict)
    for group, items, freq, _ in rows:
        counts[group][tuple(items)] = freq
    return counts


def _plan_scan(
    level: Counts, size: int, max_size: float, max_candidates: int
) -> tuple[dict[Any, list[Itemset]], int] | None:
    """Return the candidates for one scan and their largest itemset size.

    Returns None if the next level alone exceeds `max_candidates`. Later levels are batched into
    the same scan, generated as if all earlier candidates were frequent.
    """
    candidates, num_planned = defaultdict(list), 0
    while size < max_size:
        limit = max(
            (
                min(max_candidates, CANDIDATES_PER_SCAN) - num_planned
                if num_planned
                else max_candidates
            ),
            0,
        )
        extensions = (
            (group, items)
            for group, itemsets in level.items()
            for items in extend(itemsets)
        )
        new_candidates = list(islice(extensions, limit + 1))
        if len(new_candidates) > limit:
            return (candidates, size) if num_planned else None
        level, size, num_planned = (
            defaultdict(dict),
            size + 1,
            num_planned + len(new_candidates),
        )
        for group, items in new_candidates:
            level[group][items] = 0
            candidates[group].append(items)
        if not new_candidates:
            break
    return candidates, size


def extend(level: Collection[Itemset]) -> Iterator[Itemset]:
    """Generate Apriori candidates: sorted (k+1)-itemsets whose k-subsets are all in `level`."""
    for prefix, prefix_group in groupby(sorted(level), key=lambda items: items[:-1]):
        prefix_subsets = [prefix[:i] + prefix[i + 1 :] for i in range(len(prefix))]
        for suffix in combinations([items[-1] for items in prefix_group], 2):
            if all(subset + suffix in level for subset in prefix_subsets):
                yield prefix + suffix


def _mine_by_joining(
    counter: BasketCounter, threshold: Threshold, max_size: float
) -> DataFrame:
    """Extend itemsets by one item per level using joins, without collecting them to the driver.

    A projection is a frequent `prefix` plus the remaining basket items that may extend it.
    Identical projections are merged at every level, so duplicate baskets are processed only once.
    """
    empty_prefix = F.array().cast(f"array<{counter.item_type}>")
    projections = counter.baskets.select(
        "group", empty_prefix, F.sort_array(item_set("items")), F.lit(1)
    )
    extended_prefix = F.array_append("prefix", F.col("item"))
    suffix = F.slice("rest", F.col("place") + 2, F.size("rest"))
    levels = []
    while True:
        merged_df = (
            projections.toDF("group", "prefix", "rest", "weight")
            .where(F.size("rest") > 0)
            .groupBy("group", "prefix", "rest")
            .agg(F.sum("weight").alias("weight"))
            .withColumn("path", F.monotonically_increasing_id())
        )
        exploded_df = materialize(merged_df).withColumn("item", F.explode("rest"))
        candidates = exploded_df.withColumn("items", extended_prefix).drop("rest")
        counts = candidates.groupBy("group", "items").agg(F.sum("weight").alias("freq"))
        levels.append(materialize(counter.with_sizes(counts).where(threshold.is_met())))
        if len(levels) >= max_size or levels[-1].isEmpty():
            return reduce(DataFrame.unionByName, levels)
        projections = (
            stored_join(
                candidates,
                levels[-1].select("group", "items"),
                ["group", "items"],
                "left_semi",
            )
            .groupBy("path", "group", "prefix", "weight")
            .agg(F.sort_array(F.collect_list("item")).alias("rest"))
            .select("*", F.posexplode("rest").alias("place", "item"))
            .select("group", extended_prefix, suffix, "weight")
        )


def top_itemsets(itemsets: DataFrame, n: int) -> DataFrame:
    """Return the `n` largest itemsets with a `rank`, breaking ties by higher `freq`, then name."""
    return top_ranked(
        itemsets, n, F.size("items").desc(), F.desc("freq"), join_sorted_items("items")
    )


def top_frequent_itemsets(baskets: DataFrame, n: int) -> DataFrame:
    """Return `rank, items, freq` for the `n` most frequent itemsets with two or more items.

    No support threshold is needed. Ties are broken by smaller size, then by name, so an itemset
    ranks below all its subsets and each level only has to extend the current top `n`.
    """
    counter = BasketCounter(baskets)

    def get_top_pairs(min_count: int) -> dict[Itemset, int]:
        pairs = mine(counter, Threshold(0, min_count), 2).where(F.size("items") == 2)
        top_pairs = pairs.orderBy(
            F.desc("freq"), join_sorted_items("items"), "items"
        ).limit(n)
        return {tuple(row["items"]): row["freq"] for row in top_pairs.collect()}

    def sort_key(entry: tuple[Itemset, int]) -> tuple:
        items, freq = entry
        return -freq, len(items), ",".join(map(str, items)), items

    # The n-th highest pair count among the top items is a lower bound for every ranked itemset.
    top_items = counter.items().orderBy(F.desc("freq"), "item").limit(n + 1).collect()
    seed_pairs = counter.pairs({GLOBAL_GROUP: [row["item"] for row in top_items]})
    top_seed_pairs = (
        seed_pairs.where(F.col("item_a") < F.col("item_b"))
        .orderBy(F.desc("freq"))
        .take(n)
    )
    ranked = get_top_pairs(
        top_seed_pairs[-1]["freq"] if 0 < n == len(top_seed_pairs) else 1
    )

    size = 2
    while candidates := list(extend({items for items in ranked if len(items) == size})):
        counts = counter.count({GLOBAL_GROUP: candidates})[GLOBAL_GROUP]
        ranked |= {items: freq for items, freq in counts.items() if freq}
        ranked, size = dict(sorted(ranked.items(), key=sort_key)[:n]), size + 1
    rows = [
        (rank, *entry)
        for rank, entry in enumerate(sorted(ranked.items(), key=sort_key), 1)
    ]
    schema = f"rank int, items array<{counter.item_type}>, freq long"
    return create_local_df(counter.spark, rows, schema)


def closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return the closed itemsets, flagging those with no frequent superset as `maximal`.

    An itemset is closed if no superset has the same `freq`. Support is anti-monotone, so both
    checks only need supersets with one more item. Itemsets mined by group are only compared
    within their group.
    """
    group_cols = group_columns(itemsets)
    superset_counts = (
        itemsets.where(F.size("items") > 1)
        .select(*group_cols, "items", "freq", F.explode("items").alias("extra"))
        .groupBy(*group_cols, F.array_remove("items", F.col("extra")).alias("items"))
        .agg(F.max("freq").alias("above"))
    )
    joined_df = itemsets.join(superset_counts, [*group_cols, "items"], "left")
    is_maximal = F.isnull("above")
    closed_df = joined_df.where(is_maximal | (F.col("above") < F.col("freq")))
    return closed_df.withColumn("maximal", is_maximal).drop("above")
