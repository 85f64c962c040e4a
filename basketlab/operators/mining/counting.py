"""Count items, pairs and candidate itemsets by aggregating per-block partial counts in Spark."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property
from itertools import accumulate
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.functions.items import item_set
from basketlab.functions.values import get_element_type, get_column_type
from basketlab.operators.mining.blocks import (
    Bitmaps,
    Block,
    blocks_of,
    encode_itemsets,
    pack_blocks,
    unpack_blocks,
)
from basketlab.scaling.batches import (
    SparseVector,
    count_tasks,
    from_dense,
    sum_over_batches,
    to_dense,
)
from basketlab.scaling.joins import salted_join, repartition_by_key, stored_join
from basketlab.scaling.limits import collect_rows, create_local_df
from basketlab.scaling.storage import materialize

# Group key assigned to every basket when no group column is specified.
GLOBAL_GROUP = 0
# Longer baskets are split into chunks of this size to distribute pair generation across tasks.
CHUNK_ITEMS = 256

Itemset = tuple
Counts = dict[Any, dict[Itemset, int]]


class BasketCounter:
    """Compute item, pair and itemset counts per group. Baskets with a null group are dropped.

    Packed baskets are materialized so the input is read only once across queries. Pass
    `reuse=False` for a single query, and `keyed=True` to keep each basket's `key` in its block.
    """

    def __init__(
        self,
        baskets: DataFrame,
        group: str | None = None,
        *,
        reuse: bool = True,
        keyed: bool = False,
    ):
        self.spark = baskets.sparkSession
        group_col = (F.lit(GLOBAL_GROUP) if group is None else F.col(group)).alias(
            "group"
        )
        value_cols = ["items", "key"] if keyed else ["items"]
        self.baskets = baskets.select(group_col, *value_cols).dropna(subset="group")
        self.group_type = get_column_type(self.baskets, "group")
        self.item_type = get_element_type(self.baskets, "items")
        sorted_df = (
            self.baskets
            if group is None
            else self.baskets.sortWithinPartitions("group")
        )
        self.blocks = (
            materialize(pack_blocks(sorted_df)) if reuse else pack_blocks(sorted_df)
        )
        self._tasks = count_tasks(self.blocks) if reuse else None
        # A separate packing step would keep a second Python worker alive for every task.
        self._scanned = self.blocks if reuse else sorted_df
        self._read = unpack_blocks if reuse else blocks_of
        self._longest = F.col("longest") if reuse else F.size("items")

    def sizes(self) -> DataFrame:
        """Return the basket count per group as `group, baskets`."""
        return self.blocks.groupBy("group").agg(F.sum("size").alias("baskets"))

    @cached_property
    def local_sizes(self) -> dict[Any, int] | None:
        """The number of baskets by group, or None if there are too many groups to collect."""
        rows = collect_rows(self.sizes())
        return None if rows is None else dict(rows)

    def with_sizes(self, df: DataFrame) -> DataFrame:
        """Add a `baskets` column with the basket count of each row's `group`."""
        sizes = self.local_sizes
        if sizes is None:
            return salted_join(df, self.sizes(), ["group"])
        if len(sizes) <= 1:
            return df.withColumn("baskets", F.lit(sum(sizes.values())).cast("long"))
        schema = f"group {self.group_type}, baskets long"
        sizes_df = create_local_df(self.spark, list(sizes.items()), schema)
        return df.join(F.broadcast(sizes_df), "group")

    def items(self) -> DataFrame:
        """Return the frequency of every item as `group, item, freq`."""
        block_counts = self.blocks.select(
            "group", F.inline(F.arrays_zip("items", "counts"))
        )
        by_item = block_counts.groupBy("group", F.col("items").alias("item"))
        return by_item.agg(F.sum("counts").alias("freq"))

    def pairs(self, item_filter: Mapping[Any, Sequence] | None = None) -> DataFrame:
        """Return `group, item_a, item_b, freq` for co-occurring items with `item_a <= item_b`.

        `item_filter` restricts each group to the given items and must be within the size limit.
        Short baskets are counted within their partition; long ones are spread across the cluster.
        """
        allowed = (
            None
            if item_filter is None
            else {key: pa.array(items) for key, items in item_filter.items()}
        )
        read_blocks = self._read

        def filter_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[pa.Scalar, Block]]:
            for batch in batches:
                for group, block in read_blocks(batch):
                    if allowed is not None:
                        block = block.only(allowed.get(group, pa.array([])))
                    yield pa.scalar(group, batch["group"].type), block

        def count_short_basket_pairs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for group, block in filter_blocks(batches):
                for a, b, counts in block.without_longer(CHUNK_ITEMS).pair_counts():
                    columns = [
                        pa.repeat(group, len(a)),
                        block.items.take(a),
                        block.items.take(b),
                    ]
                    yield pa.record_batch(
                        [*columns, counts], ["group", "a", "b", "freq"]
                    )

        def extract_long_baskets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for group, block in filter_blocks(batches):
                items = block.to_lists().filter(block.lengths() > CHUNK_ITEMS)
                yield pa.record_batch(
                    {"group": pa.repeat(group, len(items)), "items": items}
                )

        group_field = f"group {self.group_type}"
        item_type = self.item_type
        partial_counts = self._scanned.mapInArrow(
            count_short_basket_pairs,
            f"{group_field}, a {item_type}, b {item_type}, freq long",
        )
        if item_filter is None or any(
            len(items) > CHUNK_ITEMS for items in item_filter.values()
        ):
            oversized_df = self._scanned.where(self._longest > CHUNK_ITEMS)
            long_baskets = oversized_df.mapInArrow(
                extract_long_baskets, f"{group_field}, items array<{item_type}>"
            )
            partial_counts = partial_counts.union(count_pairs_by_chunk(long_baskets))
        pair_cols = F.least("a", "b").alias("item_a"), F.greatest("a", "b").alias(
            "item_b"
        )
        return partial_counts.groupBy("group", *pair_cols).agg(
            F.sum("freq").alias("freq")
        )

    def pairs_of(self, items: DataFrame) -> DataFrame:
        """Count ungrouped pairs for a column of items, or all pairs if it is too big to collect."""
        rows = collect_rows(items)
        return self.pairs(
            None if rows is None else {GLOBAL_GROUP: [item for (item,) in rows]}
        )

    def pair_matrix(self, items: Sequence) -> np.ndarray:
        """Return the co-occurrence matrix over all groups. `items` must fit the size limit."""
        vocabulary = pa.array(items)
        num_items = len(items)
        read_blocks = self._read

        def count_batch(batch: pa.RecordBatch) -> Iterator[SparseVector]:
            for _, full_block in read_blocks(batch):
                block = full_block.only(vocabulary)
                indices = block.places_in(vocabulary)
                for a, b, counts in block.pair_counts():
                    yield indices[a].astype(np.int64) * num_items + indices[b], counts

        directed_counts = self._sum(count_batch, num_items * num_items).reshape(
            num_items, num_items
        )
        return directed_counts + directed_counts.T - np.diag(directed_counts.diagonal())

    def count(self, candidates: Mapping[Any, Sequence[Itemset]]) -> Counts:
        """Count each group's candidates in one scan. `candidates` must fit the size limit."""
        *offsets, num_slots = accumulate(map(len, candidates.values()), initial=0)
        encoded, read_blocks = {}, self._read
        for (group, itemsets), offset in zip(candidates.items(), offsets):
            if itemsets:
                vocabulary = list({item for items in itemsets for item in items})
                encoded[group] = (
                    offset,
                    pa.array(vocabulary),
                    encode_itemsets(itemsets, vocabulary),
                )

        def count_batch(batch: pa.RecordBatch) -> Iterator[SparseVector]:
            for group, block in read_blocks(batch):
                if group in encoded:
                    offset, vocabulary, chunks = encoded[group]
                    bitmaps = Bitmaps(block, vocabulary)
                    counts = [
                        np.bitwise_count(bitmaps.covers(chunk)).sum(axis=1)
                        for chunk in chunks
                    ]
                    yield from_dense(np.concatenate(counts), offset)

        totals = iter(self._sum(count_batch, num_slots).tolist())
        return {
            group: dict(zip(itemsets, totals)) for group, itemsets in candidates.items()
        }

    def _sum(
        self,
        count_batch: Callable[[pa.RecordBatch], Iterator[SparseVector]],
        num_slots: int,
    ) -> np.ndarray:
        if num_slots == 0:
            return np.zeros(0, np.int64)
        max_rows = None if self._tasks is None else self._tasks * num_slots
        sums = sum_over_batches(self._scanned, count_batch, max_rows)
        return to_dense(sums, num_slots).astype(np.int64)


def count_pairs_by_chunk(baskets: DataFrame) -> DataFrame:
    """Return partial pair counts `group, a, b, freq`, with `a <= b`, for baskets `group, items`.

    Each pair of chunks in a basket forms a tile. Tiles are repartitioned and duplicates are
    aggregated, so no single task has to generate all the pairs of a long basket.
    """
    start = F.explode(F.sequence(F.lit(1), F.size("items"), F.lit(CHUNK_ITEMS)))
    chunk = F.slice("items", F.col("start"), CHUNK_ITEMS)
    suffix = F.slice("items", F.col("start"), F.size("items"))
    distinct_baskets = baskets.groupBy(
        "group", F.sort_array("items").alias("items")
    ).count()
    left_chunks = distinct_baskets.withColumn("start", start).withColumns(
        {"left": chunk, "items": suffix}
    )
    tiles = (
        repartition_by_key(left_chunks, "left")
        .withColumn("start", start)
        .select("group", "count", F.struct("left", chunk.alias("right")).alias("tile"))
    )
    return (
        repartition_by_key(tiles, "tile")
        .groupBy("group", "tile")
        .agg(F.sum("count").alias("freq"))
        .select("group", F.explode("tile.left").alias("a"), "tile.right", "freq")
        .select("group", "a", F.explode("right").alias("b"), "freq")
        .where(F.col("a") <= F.col("b"))
    )


def itemset_support(
    baskets: DataFrame | BasketCounter, itemsets: DataFrame
) -> DataFrame:
    """Add the support count (`freq`) and total basket count (`baskets`) to each itemset row.

    `items` is returned sorted and deduplicated. Every basket contains the empty set. Falls back
    to a join with the baskets when there are too many itemsets to send to the tasks.
    """
    counter = (
        baskets
        if isinstance(baskets, BasketCounter)
        else BasketCounter(baskets, reuse=False)
    )
    normalized_df = itemsets.withColumn("items", F.sort_array(item_set("items")))
    distinct_itemsets = normalized_df.select("items").distinct()
    rows = collect_rows(distinct_itemsets)
    if rows is None:
        sets = distinct_sets(counter.baskets)
        (total,) = sets.agg(F.zeroifnull(F.sum("copies"))).first()
        matches = containment_join(sets, distinct_itemsets.toDF("subset"), "subset")
        counts_df = matches.groupBy(F.col("subset").alias("items")).agg(
            F.sum("copies").alias("freq")
        )
        default_freq = F.when(F.size("items") == 0, total).otherwise(0)
        result_df = salted_join(normalized_df, counts_df, ["items"], "left")
        result_df = result_df.withColumn("freq", F.coalesce("freq", default_freq))
    else:
        counts = counter.count(
            {GLOBAL_GROUP: sorted({(), *(tuple(items) for (items,) in rows)}, key=len)}
        )
        total = counts[GLOBAL_GROUP][()]
        schema = f"items array<{counter.item_type}>, freq long"
        lookup_df = create_local_df(
            counter.spark, list(counts[GLOBAL_GROUP].items()), schema
        )
        result_df = normalized_df.join(F.broadcast(lookup_df), "items")
    return result_df.withColumn("baskets", F.lit(total).cast("long"))


def distinct_sets(baskets: DataFrame) -> DataFrame:
    """Materialize each distinct basket as a sorted set (`items`) with its count (`copies`)."""
    by_set = baskets.groupBy(F.sort_array(item_set("items")).alias("items"))
    return materialize(by_set.agg(F.count("*").alias("copies")))


def containment_join(sets: DataFrame, subsets: DataFrame, subset_col: str) -> DataFrame:
    """Join each `distinct_sets` row to the `subsets` rows whose non-empty `subset_col` it contains.

    Each subset uses its least frequent item as the join key. Neither side has to be small.
    """
    set_items = sets.withColumn("_anchor", F.explode("items"))
    item_counts = materialize(
        set_items.groupBy("_anchor").agg(F.count("*").alias("_sets"))
    )
    subset_items = (
        subsets.select(subset_col)
        .distinct()
        .withColumn("_anchor", F.explode(subset_col))
    )
    join_keys = (
        stored_join(subset_items, item_counts, ["_anchor"])
        .groupBy(subset_col)
        .agg(F.min(F.struct("_sets", "_anchor"))["_anchor"].alias("_anchor"))
    )
    candidates = salted_join(
        set_items, subsets.join(join_keys, subset_col), ["_anchor"]
    )
    is_subset = F.forall(subset_col, lambda item: F.array_contains("items", item))
    return candidates.where(is_subset).drop("_anchor")
