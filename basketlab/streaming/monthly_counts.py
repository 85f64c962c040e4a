"""Incremental frequent itemset mining that avoids rescanning the basket history for every batch.

Support counts are stored by month for all items, and for the pairs and larger candidates from the
last mining run. Each batch increments these counts. Historical baskets are only scanned when a
candidate has no stored count (Cheung et al., 1996).
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.operators.baskets import count_items
from basketlab.operators.mining.counting import (
    GLOBAL_GROUP,
    BasketCounter,
    Counts,
    Itemset,
)
from basketlab.operators.mining.itemsets import Threshold, mine
from basketlab.scaling.limits import collect_rows, create_local_df
from basketlab.scaling.storage import materialize
from basketlab.sources.month_table import MonthPartitionedTable

# Single-item rows mark tracked items. All pairs of tracked items are counted, so zero-count pairs
# can be omitted. A row with no items only marks its month as written.
COUNTS_SCHEMA = "month int, items array<string>, freq long"


class MonthlyCounts:
    """Stores a stream's `month, items` baskets and their monthly support counts."""

    def __init__(self, spark: SparkSession, folder: str):
        self.baskets = MonthPartitionedTable(
            spark, f"{folder}/baskets", "month int, items array<string>"
        )
        table_schema = "month int, item string, freq long"
        self.tallies = MonthPartitionedTable(
            spark, f"{folder}/tallies", table_schema, merge=_sum_counts
        )
        self.candidates = MonthPartitionedTable(
            spark, f"{folder}/candidates", COUNTS_SCHEMA
        )

    def add(self, batch_id: int, baskets: DataFrame) -> list[int]:
        """Append a batch and its item counts, and return the affected months."""
        self.baskets.append(batch_id, baskets)
        months, batch_df = self.baskets.batch(batch_id)
        self.tallies.append(batch_id, count_items(batch_df, "month"))
        return months

    def mine(
        self,
        batch_id: int,
        months: list[int],
        threshold: Threshold,
        *,
        pooled: bool,
        max_size: int | None = None,
    ) -> DataFrame:
        """Mine frequent itemsets across `months` if `pooled`, otherwise with one `group` per month.

        Call once per batch after `add`, including every affected month that may be mined again.
        """
        counter = _IncrementalCounter(self, batch_id, months, pooled)
        itemsets = mine(counter, threshold, max_size)
        self.candidates.replace(batch_id, reduce(DataFrame.union, counter.learned))
        return itemsets


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(counts.drop("freq").columns).agg(F.sum("freq").alias("freq"))


class _IncrementalCounter(BasketCounter):
    """Reuses counts from earlier batches and accumulates the counts to persist in `learned`."""

    def __init__(
        self, store: MonthlyCounts, batch_id: int, months: list[int], pooled: bool
    ):
        super().__init__(
            store.baskets.read(months), None if pooled else "month", reuse=False
        )
        self._history, (_, self._arrived) = store.baskets, store.baskets.batch(batch_id)
        self._groups = {month: GLOBAL_GROUP if pooled else month for month in months}
        self._group = (F.lit(GLOBAL_GROUP) if pooled else F.col("month")).alias("group")
        self._tallies = store.tallies.read(months).select(self._group, "item", "freq")
        self._known = store.candidates.read(months, before=batch_id)
        self.learned = [
            create_local_df(
                self.spark, [(month, [], None) for month in months], COUNTS_SCHEMA
            )
        ]

    def sizes(self) -> DataFrame:
        return _sum_counts(self._tallies.where(F.isnull("item")).drop("item")).toDF(
            "group", "baskets"
        )

    def items(self) -> DataFrame:
        return _sum_counts(self._tallies.where(F.isnotnull("item")))

    def pairs(self, items_by_group: Mapping[Any, Sequence]) -> DataFrame:
        """Count pairs over the given items and each month's previously tracked items."""
        tracked, stale_months = defaultdict(set), []
        for month, (item,), _ in self._known_rows(1, 1):
            tracked[month].add(item)
        for month, group in self._groups.items():
            if not tracked[month].issuperset(items_by_group.get(group, ())):
                tracked[month].update(items_by_group[group])
                stale_months.append(month)

        is_current = ~F.col("month").isin(stale_months)
        baskets_to_count = self._arrived.where(is_current).union(
            self._history.read(stale_months)
        )
        items_by_month = {month: list(items) for month, items in tracked.items()}
        pair_counts = BasketCounter(baskets_to_count, "month", reuse=False).pairs(
            items_by_month
        )
        distinct_pairs = pair_counts.where(F.col("item_a") < F.col("item_b"))
        new_counts = distinct_pairs.select("group", F.array("item_a", "item_b"), "freq")
        stored_counts = self._known.where(is_current & (F.size("items") == 2))
        monthly_counts = materialize(_sum_counts(stored_counts.union(new_counts)))
        marker_rows = [
            (month, [item], None) for month, items in tracked.items() for item in items
        ]
        self.learned += [
            monthly_counts,
            create_local_df(self.spark, marker_rows, COUNTS_SCHEMA),
        ]
        pair_cols = F.get("items", 0).alias("item_a"), F.get("items", 1).alias("item_b")
        return _sum_counts(monthly_counts.select(self._group, *pair_cols, "freq"))

    def count(self, candidates: Mapping[Any, Sequence[Itemset]]) -> Counts:
        sizes = {len(items) for itemsets in candidates.values() for items in itemsets}
        rows = self._known_rows(min(sizes), max(sizes)) if sizes else []
        stored_counts = {(month, tuple(items)): freq for month, items, freq in rows}
        tracked = defaultdict(list)
        untracked = defaultdict(list)
        for month, group in self._groups.items():
            for items in candidates.get(group, ()):
                (tracked if (month, items) in stored_counts else untracked)[
                    month
                ].append(items)

        monthly_counts = [
            (month, items, freq + stored_counts.get((month, items), 0))
            for baskets, to_count in [
                (self._arrived, tracked),
                (self._history.read(untracked), untracked),
            ]
            if to_count
            for month, counts in BasketCounter(baskets, "month", reuse=False)
            .count(to_count)
            .items()
            for items, freq in counts.items()
        ]
        self.learned.append(create_local_df(self.spark, monthly_counts, COUNTS_SCHEMA))
        totals = {
            group: dict.fromkeys(itemsets, 0) for group, itemsets in candidates.items()
        }
        for month, items, freq in monthly_counts:
            totals[self._groups[month]][items] += freq
        return totals

    def _known_rows(self, min_size: int, max_size: int) -> list[tuple]:
        """Collect the stored counts for itemsets in the given size range.

        If they exceed the driver's collect limit, return an empty list to force a recount.
        """
        return (
            collect_rows(self._known.where(F.size("items").between(min_size, max_size)))
            or []
        )
