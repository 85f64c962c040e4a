"""Join baskets with an item model that is too large to broadcast.

Baskets stay in their blocks, while items are hash-partitioned into shards and indexed once. In each
iteration, a shard and a block exchange one packed payload with the counts of only their shared
items. Item names are never shuffled again, and skew is bounded because even a very frequent item is
sent at most once per block.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketlab.functions.values import get_column_type
from basketlab.operators.mining.blocks import pack_blocks
from basketlab.scaling.batches import (
    SparseVector,
    sum_sparse_vectors,
    to_single_row_list,
    from_dense,
    ragged_range,
)
from basketlab.scaling.joins import repartition_by_key
from basketlab.scaling.parcels import pack_sparse_vector, unpack_sparse_vector
from basketlab.scaling.storage import materialize

# A route is one (block, item) pair.
ROUTES_PER_SHARD = 500_000
CELLS_SCHEMA = "shard int, cells binary"
PAYLOADS_SCHEMA = f"block long, parcels array<struct<{CELLS_SCHEMA}>>"


@dataclass(frozen=True)
class ShardedItemModel:
    """A model with `width` counts per item, stored as one `shard, cells` row per shard.

    A count's index is `position * width + component`, where `position` locates its item in the
    shard.
    """

    table: DataFrame
    width: int

    def totals(self, agg_func: Callable[[np.ndarray], float], data_type: str) -> list:
        """Apply `agg_func` to each component's counts in each shard, then sum across shards."""
        width = self.width
        schema = StructType.fromDDL(f"number long, part {data_type}")
        arrow_schema = to_arrow_schema(schema)

        def aggregate_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for cells in (cells for batch in batches for cells in batch["cells"]):
                indices, counts = unpack_sparse_vector(cells.as_py())
                components = indices % width
                subtotals = [
                    agg_func(counts[components == component])
                    for component in range(width)
                ]
                yield pa.record_batch(
                    [np.arange(width), subtotals], schema=arrow_schema
                )

        by_component = self.table.mapInArrow(aggregate_shards, schema).groupBy("number")
        sums = dict(by_component.sum("part").collect())
        return [sums.get(component, 0) for component in range(width)]


@dataclass(frozen=True)
class ServedBlock:
    """A block of baskets joined with its slice of a model.

    Basket `rows[i]` contains an item with the counts `counts[:, codes[i]]`. Item codes are grouped
    by shard in the order of `shards`, at the offsets in `starts`. `stored` is the block's row.
    """

    stored: pa.Table
    lengths: np.ndarray
    rows: np.ndarray
    codes: np.ndarray
    counts: np.ndarray
    shards: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, stored: pa.Table, parcels: pa.Table, width: int) -> "ServedBlock":
        """Deserialize a block and the payloads it received."""
        order, shards, starts = _sort_by_shard(stored["shards"][0])
        lengths, codes = (
            _decode_integers(stored[name][0]) for name in ("lengths", "codes")
        )
        counts = np.zeros((len(order), width))
        code_mapping = np.empty_like(order)
        code_mapping[order] = np.arange(len(order))
        shard_offsets = dict(zip(shards.tolist(), starts.tolist()))
        for shard, cells in zip(parcels["shard"].to_pylist(), parcels["cells"]):
            indices, values = unpack_sparse_vector(cells.as_py())
            counts.put(shard_offsets[shard] * width + indices, values)
        rows = np.repeat(np.arange(len(lengths)), lengths)
        return cls(stored, lengths, rows, code_mapping[codes], counts.T, shards, starts)

    def parcels(self, cells: SparseVector) -> list:
        """Split new counts, indexed by `code * width + component`, into one payload per shard.

        Returns the columns of `PAYLOADS_SCHEMA`.
        """
        (indices, values), offsets = cells, self.starts * len(self.counts)
        spans = pairwise([*np.searchsorted(indices, offsets), len(indices)])
        packed = [
            pack_sparse_vector((indices[a:b] - offset, values[a:b]))
            for offset, (a, b) in zip(offsets, spans)
        ]
        payloads = pa.record_batch(
            {"shard": self.shards, "cells": pa.array(packed, pa.binary())}
        )
        return [self.stored["block"], to_single_row_list(payloads.to_struct_array())]


class RoutedBlocks:
    """Materialized blocks of one array column. The other columns form each block's `keys`."""

    def __init__(self, baskets: DataFrame, column: str):
        self._others = baskets.drop(column).columns
        key = F.struct(F.lit(0), *(F.col(f"`{name}`") for name in self._others))
        field_types = [
            "int",
            *(get_column_type(baskets, name) for name in self._others),
        ]
        self.key_type = f"struct<{', '.join(f'c{n} {data_type}' for n, data_type in enumerate(field_types))}>"
        keyed = baskets.select(F.lit(0), column, key.cast(self.key_type))
        packed = pack_blocks(keyed.toDF("group", "items", "key")).drop(
            "group", "counts", "longest"
        )
        blocks = materialize(
            packed.withColumn("block", F.monotonically_increasing_id())
        )

        (num_routes,) = blocks.agg(F.zeroifnull(F.sum(F.size("items")))).first()
        parallelism = baskets.sparkSession.sparkContext.defaultParallelism
        num_shards = F.lit(max(num_routes // ROUTES_PER_SHARD + 1, parallelism))
        shard_ids = F.transform(
            "items", lambda item: F.pmod(F.xxhash64(item), num_shards).cast("int")
        )
        blocks_with_shards = blocks.withColumn("shards", shard_ids)
        self._shards = materialize(_build_shard_index(blocks_with_shards))
        self._blocks = repartition_by_key(blocks_with_shards.drop("items"), "block")
        self._routes = repartition_by_key(self._shards.drop("items"), "shard")

    def cache(self) -> None:
        """Persist blocks and routes across iterations, so that only the payloads are shuffled."""
        if not self._blocks.is_cached:
            self._blocks.persist()
            self._routes.persist()

    def release(self) -> None:
        """Unpersist blocks and routes. Existing results remain valid."""
        self._blocks.unpersist()
        self._routes.unpersist()

    def fill(self, counts: Callable[[Column], Column], width: int) -> ShardedItemModel:
        """Initialize a model with the array that `counts` returns for each item."""

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cells = [
                    pack_sparse_vector(from_dense(np.asarray(row.values)))
                    for row in batch["counts"]
                ]
                yield pa.record_batch({"shard": batch["shard"], "cells": cells})

        shard_counts = self._shards.select(
            "shard", F.flatten(F.transform("items", counts)).alias("counts")
        )
        return ShardedItemModel(
            materialize(shard_counts.mapInArrow(pack, CELLS_SCHEMA)), width
        )

    def load(self, counts: DataFrame, width: int) -> ShardedItemModel:
        """Build a model from `item, number, count` rows, ignoring items absent from the baskets."""

        def pack(rows: pa.Table) -> pa.Table:
            cells = sum_sparse_vectors(
                [(rows["slot"].to_numpy(), rows["count"].to_numpy())]
            )
            return pa.table(
                {"shard": rows["shard"][:1], "cells": [pack_sparse_vector(cells)]}
            )

        items = self._shards.select(
            "shard", F.posexplode("items").alias("place", "item")
        )
        index = F.col("place").cast("long") * width + F.col("number")
        indexed_counts = items.join(counts, "item").select(
            "shard", index.alias("slot"), "count"
        )
        return ShardedItemModel(
            materialize(
                indexed_counts.groupBy("shard").applyInArrow(pack, CELLS_SCHEMA)
            ),
            width,
        )

    def add_up(self, block_results: DataFrame, width: int) -> ShardedItemModel:
        """Build a model by summing the payloads that the blocks returned in `PAYLOADS_SCHEMA`."""
        payloads = block_results.select("block", F.inline("parcels"))
        sums = _cogroup_apply(
            "shard", self._routes, payloads, partial(_sum_payloads, width), CELLS_SCHEMA
        )
        return ShardedItemModel(materialize(sums), width)

    def map_blocks(
        self,
        model: ShardedItemModel,
        func: Callable[[ServedBlock], list],
        schema: str,
        *,
        keyed: bool = False,
        more: DataFrame | None = None,
    ) -> DataFrame:
        """Apply `func` to each block and its slice of the model to produce the output columns.

        The block's row includes its `keys` if `keyed` is set, plus any columns joined from `more`.
        """
        width = model.width
        blocks = self._blocks if keyed else self._blocks.drop("keys")
        if more is not None:
            # Force a sort-merge join: these rows compress so well that Spark would underestimate
            # their size and broadcast them.
            blocks = blocks.join(more.hint("merge"), "block", "left")

        def process_block(stored: pa.Table, parcels: pa.Table) -> list:
            return func(ServedBlock.of(stored, parcels, width))

        scatter = partial(_scatter_payloads, width)
        payloads = _cogroup_apply(
            "shard", self._routes, model.table, scatter, f"block long, {CELLS_SCHEMA}"
        )
        return _cogroup_apply("block", blocks, payloads, process_block, schema)

    def map_items(
        self,
        model: ShardedItemModel,
        func: Callable[[pa.Array, SparseVector], list],
        schema: str,
    ) -> DataFrame:
        """Apply `func` to each shard's items and their counts to produce the output columns."""

        def process_shard(shard: pa.Table, stored: pa.Table) -> list:
            return func(shard["items"][0].values, _unpack_cells(stored))

        return _cogroup_apply(
            "shard",
            self._shards.select("shard", "items"),
            model.table,
            process_shard,
            schema,
        )

    def with_other_columns(self, df: DataFrame) -> DataFrame:
        """Expand the `key` struct, taken from a block's `keys`, back into the original columns."""
        key_columns = (
            F.col(f"key.c{n}").alias(name) for n, name in enumerate(self._others, 1)
        )
        return df.select(*key_columns, *df.drop("key").columns)


def _cogroup_apply(
    key: str,
    left: DataFrame,
    right: DataFrame,
    func: Callable[[pa.Table, pa.Table], list],
    schema: str,
) -> DataFrame:
    """Cogroup both sides by `key` and apply `func` to each group to produce the output columns."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_group(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return pa.table(func(left_group, right_group), names=arrow_schema.names).cast(
            arrow_schema
        )

    return (
        left.groupBy(key)
        .cogroup(right.groupBy(key))
        .applyInArrow(process_group, spark_schema)
    )


def _build_shard_index(blocks: DataFrame) -> DataFrame:
    """Return each shard's distinct `items` and the positions (`places`) used by its `blocks`."""

    def split_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, items, shard_ids in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            order, shards, starts = _sort_by_shard(shard_ids)
            item_lists = pa.ListArray.from_arrays(
                [*starts, len(order)], items.values.take(order)
            )
            columns = [shards, pa.repeat(block, len(shards)), item_lists]
            yield pa.record_batch(columns, ["shard", "block", "items"])

    def index_items(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("block")
        item_lists = rows["items"].combine_chunks()
        encoded = item_lists.flatten().dictionary_encode()
        block_positions = np.split(
            encoded.indices.to_numpy(), np.cumsum(item_lists.value_lengths())[:-1]
        )
        columns = {
            "shard": rows["shard"][:1],
            "items": to_single_row_list(encoded.dictionary),
            "size": [len(encoded.dictionary)],
            "blocks": to_single_row_list(rows["block"].combine_chunks()),
            "places": [[positions.tobytes() for positions in block_positions]],
        }
        return pa.table(columns)

    items_field = f"items {get_column_type(blocks, 'items')}"
    non_empty = blocks.where(F.size("items") > 0).select("block", "items", "shards")
    by_shard = non_empty.mapInArrow(
        split_by_shard, f"shard int, block long, {items_field}"
    ).groupBy("shard")
    schema = (
        f"shard int, {items_field}, size long, blocks array<long>, places array<binary>"
    )
    return by_shard.applyInArrow(index_items, schema)


def _sort_by_shard(
    shard_ids: pa.ListScalar,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort items by shard, the distinct shards and their start offsets."""
    shards = np.asarray(shard_ids.values)
    order = np.argsort(shards, kind="stable")
    return order, *np.unique(shards[order], return_index=True)


def _decode_integers(stored: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(stored.as_buffer(), np.int32).astype(np.int64)


def _positions_by_block(route: pa.Table) -> dict[int, np.ndarray]:
    return dict(
        zip(
            route["blocks"][0].as_py(), map(_decode_integers, route["places"][0].values)
        )
    )


def _unpack_cells(stored: pa.Table) -> SparseVector:
    return (
        unpack_sparse_vector(stored["cells"][0].as_py())
        if len(stored)
        else sum_sparse_vectors([])
    )


def _scatter_payloads(width: int, route: pa.Table, stored: pa.Table) -> list:
    (indices, counts), block_positions, payloads = (
        _unpack_cells(stored),
        _positions_by_block(route),
        [],
    )
    starts = np.searchsorted(indices, np.arange(route["size"][0].as_py() + 1) * width)
    for positions in block_positions.values():
        lengths = starts[positions + 1] - starts[positions]
        selected = ragged_range(starts[positions], lengths)
        shifts = np.repeat((np.arange(len(positions)) - positions) * width, lengths)
        payloads.append(
            pack_sparse_vector((indices[selected] + shifts, counts[selected]))
        )
    return [
        list(block_positions),
        pa.repeat(route["shard"][0], len(payloads)),
        payloads,
    ]


def _sum_payloads(width: int, route: pa.Table, parcels: pa.Table) -> list:
    block_positions = _positions_by_block(route)

    def reindex_payload(block: pa.Scalar, cells: pa.BinaryScalar) -> SparseVector:
        indices, counts = unpack_sparse_vector(cells.as_py())
        code, component = np.divmod(indices, width)
        return block_positions[block.as_py()][code] * width + component, counts

    total = sum_sparse_vectors(map(reindex_payload, parcels["block"], parcels["cells"]))
    return [route["shard"], [pack_sparse_vector(total)]]
