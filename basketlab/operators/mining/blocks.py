"""Baskets packed into blocks, the unit of work for itemset counting.

A block holds a bounded number of baskets and has its own dictionary encoding, so packing needs no
shuffle or global vocabulary. A skewed item or group is spread over many blocks, each of which
pre-aggregates it to a single count.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from basketlab.functions.values import get_column_type
from basketlab.scaling.batches import to_single_row_list, ragged_range

BASKETS_PER_BLOCK = 16_384
ITEMSETS_PER_CHUNK = 256
PAIRS_PER_CHUNK = 1_000_000
MATRIX_PRODUCT_ITEMS = 256


@dataclass(frozen=True)
class Block:
    """A sparse 0/1 matrix: basket `rows[i]` holds `items[codes[i]]`, sorted by row, then code."""

    size: int
    items: pa.Array
    rows: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, baskets: pa.Array) -> "Block":
        """Pack item lists, dropping null and duplicate items. A null list is treated as empty."""
        lengths = pc.list_value_length(baskets).fill_null(0).to_numpy()
        encoded = pc.list_flatten(baskets).dictionary_encode()
        codes = encoded.indices.fill_null(-1).to_numpy()
        rows = np.repeat(np.arange(len(baskets)), lengths)
        cells = np.sort((rows << 32 | codes)[codes >= 0])
        cells = cells[np.diff(cells, prepend=-1) > 0]
        return cls(
            len(baskets), encoded.dictionary, cells >> 32, cells.astype(np.int32)
        )

    def lengths(self) -> np.ndarray:
        """Return the number of items in each basket."""
        return np.bincount(self.rows, minlength=self.size)

    def places_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the index in `vocabulary` of each of the block's items, or -1 if absent."""
        return (
            pc.index_in(self.items, vocabulary.cast(self.items.type))
            .fill_null(-1)
            .to_numpy()
        )

    def only(self, selected_items: pa.Array) -> "Block":
        """Return a block with each basket filtered to `selected_items`."""
        item_mask = self.places_in(selected_items) >= 0
        entry_mask = item_mask[self.codes]
        codes = (item_mask.cumsum() - 1)[self.codes[entry_mask]]
        return Block(
            self.size, self.items.filter(item_mask), self.rows[entry_mask], codes
        )

    def without_longer(self, length: int) -> "Block":
        """Return a block in which baskets with more than `length` items are emptied."""
        entry_mask = (self.lengths() <= length)[self.rows]
        return Block(
            self.size, self.items, self.rows[entry_mask], self.codes[entry_mask]
        )

    def to_lists(self) -> pa.ListArray:
        """Decode the block into one item list per basket."""
        offsets = np.append(0, self.lengths().cumsum()).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, self.items.take(self.codes))

    def to_matrix(self, items: pa.Array) -> np.ndarray:
        """Return a boolean membership matrix with a row per basket and a column per given item."""
        col_idx = self.places_in(items)[self.codes]
        matrix = np.zeros((self.size, len(items)), bool)
        matrix[self.rows[col_idx >= 0], col_idx[col_idx >= 0]] = True
        return matrix

    def pair_counts(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield partial co-occurrence counts `a, b, count` for item codes `a <= b`."""
        num_items = len(self.items)
        if num_items <= MATRIX_PRODUCT_ITEMS:
            matrix = np.zeros((self.size, num_items), np.float32)
            matrix[self.rows, self.codes] = 1
            cooccurrences = np.triu(matrix.T @ matrix)
            a, b = np.nonzero(cooccurrences)
            yield a, b, cooccurrences[a, b].astype(np.int64)
            return
        entries = np.arange(len(self.rows))
        pairs_per_entry = self.lengths().cumsum()[self.rows] - entries
        boundaries = (
            np.flatnonzero(np.diff(pairs_per_entry.cumsum() // PAIRS_PER_CHUNK)) + 1
        )
        for chunk in np.split(entries, boundaries):
            a = np.repeat(self.codes[chunk].astype(np.int64), pairs_per_entry[chunk])
            b = self.codes[ragged_range(chunk, pairs_per_entry[chunk])]
            pair_keys, counts = np.unique(a * num_items + b, return_counts=True)
            yield pair_keys // num_items, pair_keys % num_items, counts


class Bitmaps:
    """A block's bitmap index (one bit per basket and item), for testing 64 baskets at a time."""

    def __init__(self, block: Block, vocabulary: pa.Array):
        block = block.only(vocabulary)
        num_words = -(-block.size // 64)
        zeros_row = len(block.items)
        ones_row = len(block.items) + 1
        rows = np.append(block.rows, np.arange(block.size))
        codes = np.append(block.codes, np.full(block.size, ones_row))
        bits = np.zeros((ones_row + 1) * num_words, np.uint64)
        np.add.at(
            bits,
            codes * num_words + (rows >> 6),
            np.uint64(1) << (rows & 63).astype(np.uint64),
        )
        self.bits = bits.reshape(ones_row + 1, num_words)
        item_codes = pc.index_in(vocabulary.cast(block.items.type), block.items)
        self.place = np.append(item_codes.fill_null(zeros_row).to_numpy(), ones_row)

    def covers(self, itemsets: np.ndarray) -> np.ndarray:
        """Return a bitmap of the baskets containing each itemset (a row of vocabulary indices)."""
        bitmap_rows = self.place[itemsets.T]
        covered = self.bits[bitmap_rows[0]]
        for item_rows in bitmap_rows[1:]:
            covered &= self.bits[item_rows]
        return covered


def encode_itemsets(
    itemsets: Sequence[Sequence], vocabulary: Sequence
) -> list[np.ndarray]:
    """Encode itemsets in chunks, as rows of vocabulary indices.

    Rows are padded with -1, which matches every basket.
    """
    item_to_index = {item: i for i, item in enumerate(vocabulary)}
    chunks = []
    for chunk in batched(itemsets, ITEMSETS_PER_CHUNK):
        lengths = np.array([len(items) for items in chunk])
        matrix = np.full((len(chunk), max(lengths.max(), 1)), -1, np.int32)
        item_mask = np.arange(matrix.shape[1]) < lengths[:, None]
        matrix[item_mask] = [item_to_index[item] for items in chunk for item in items]
        chunks.append(matrix)
    return chunks


def pack_blocks(baskets: DataFrame) -> DataFrame:
    """Pack `group, items` baskets into one row per block of consecutive same-group baskets.

    `items` and `counts` expose the block's item counts as plain arrays that Spark can aggregate.
    An optional `key` column is preserved as the array `keys`.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(_stored, _split_into_blocks(batch))

    schema = (
        f"group {get_column_type(baskets, 'group')}, size long, items {get_column_type(baskets, 'items')}, "
        "counts array<long>, longest long, lengths binary, codes binary"
    )
    if "key" in baskets.columns:
        schema += f", keys array<{get_column_type(baskets, 'key')}>"
    return baskets.mapInArrow(pack_batches, schema)


def _split_into_blocks(baskets: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    group_codes = baskets["group"].dictionary_encode().indices.to_numpy()
    boundaries = np.flatnonzero(np.diff(group_codes, prepend=-1, append=-1))
    for group_start, group_end in pairwise(boundaries):
        for start in range(group_start, group_end, BASKETS_PER_BLOCK):
            yield baskets[start : min(start + BASKETS_PER_BLOCK, group_end)]


def blocks_of(baskets: pa.RecordBatch) -> Iterator[tuple[Any, Block]]:
    """Yield `(group, block)` like `unpack_blocks`, but directly from `group, items` baskets."""
    for chunk in _split_into_blocks(baskets):
        yield chunk["group"][0].as_py(), Block.of(chunk["items"])


def _stored(baskets: pa.RecordBatch) -> pa.RecordBatch:
    block = Block.of(baskets["items"])
    columns = {
        "group": baskets["group"][:1],
        "size": [block.size],
        "items": to_single_row_list(block.items),
        "counts": to_single_row_list(
            np.bincount(block.codes, minlength=len(block.items))
        ),
        "longest": [block.lengths().max()],
        "lengths": [block.lengths().astype(np.int32).tobytes()],
        "codes": [block.codes.tobytes()],
    }
    if "key" in baskets.column_names:
        columns["keys"] = to_single_row_list(baskets["key"])
    return pa.record_batch(columns)


def unpack_blocks(batch: pa.RecordBatch) -> Iterator[tuple[Any, Block]]:
    """Deserialize each row produced by `pack_blocks` into `(group, block)`."""
    columns = (batch[name] for name in ("group", "items", "lengths", "codes"))
    for group, items, packed_lengths, packed_codes in zip(*columns):
        lengths = np.frombuffer(packed_lengths.as_buffer(), np.int32)
        rows = np.repeat(np.arange(len(lengths)), lengths)
        codes = np.frombuffer(packed_codes.as_buffer(), np.int32)
        yield group.as_py(), Block(len(lengths), items.values, rows, codes)
