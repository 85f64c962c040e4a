"""Transpose baskets so that each item becomes an entity: a binary vector with one feature per key.

Duplicate keys share one coordinate, taking the position of the first line and the items of the
last. An item that appears only on superseded lines therefore has an all-zero vector.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.functions.items import item_set
from basketlab.functions.values import get_element_type, get_column_type
from basketlab.operators.baskets import (
    distinct_items,
    latest_baskets,
    restrict_entities,
)
from basketlab.operators.mining.blocks import Block
from basketlab.scaling.batches import matrix_to_lists
from basketlab.scaling.joins import salted_join, repartition_by_key
from basketlab.scaling.limits import collect_bounded
from basketlab.scaling.ordering import add_row_index
from basketlab.scaling.storage import materialize

BLOCK_WIDTH = 4096
CELLS_PER_BATCH = 100_000
# Dense storage grows as the number of keys times the number of entities. Beyond this many entities
# only the sparse representation is practical.
MAX_DENSE_ENTITIES = 100_000


def incidence(baskets: DataFrame, as_map: bool = False) -> DataFrame:
    """Return the sparse incidence matrix as one `entity, feature` row per nonzero entry.

    An all-zero vector gets one row with a null feature. If `as_map` is set, return the result of
    `presence_maps` instead.
    """
    if as_map:
        return presence_maps(baskets)
    latest = materialize(latest_baskets(baskets).select("key", "items"))
    nonzero_entries = latest.select(
        F.explode(item_set("items")).alias("entity"), F.col("key").alias("feature")
    )
    zero_vectors = distinct_items(baskets).join(
        distinct_items(latest), "entity", "left_anti"
    )
    return nonzero_entries.unionByName(zero_vectors, allowMissingColumns=True)


def key_vectors(baskets: DataFrame) -> DataFrame:
    """Return the untransposed `entity, features` view, with each key as a vector over the items."""
    latest = latest_baskets(baskets)
    return latest.select(
        F.col("key").alias("entity"), item_set("items").alias("features")
    )


def contains_item(baskets: DataFrame, queries: DataFrame) -> DataFrame:
    """Add `known` (the key exists) and `present` (its basket has the item) to `key, item` rows.

    Neither flag is ever null, so one invalid query does not fail the batch.
    """
    items_by_key = latest_baskets(baskets).select(
        "key", F.coalesce("items", F.array()).alias("_held")
    )
    flags = {
        "known": F.col("_held").isNotNull(),
        "present": F.coalesce(F.array_contains("_held", F.col("item")), F.lit(False)),
    }
    return (
        salted_join(queries, items_by_key, ["key"], "left")
        .withColumns(flags)
        .drop("_held")
    )


def index_keys(baskets: DataFrame) -> DataFrame:
    """Return `coordinate, key, items`, indexing distinct keys from 0 by first occurrence."""
    indexed = add_row_index(latest_baskets(baskets), "id", "coordinate")
    return indexed.select("coordinate", "key", "items")


def presence_maps(
    baskets: DataFrame, candidates: DataFrame | None = None, width: int = BLOCK_WIDTH
) -> DataFrame:
    """Return `entity, block, presence`, mapping every key to 0 or 1 in blocks of `width` keys."""
    field = f"presence map<{get_column_type(baskets, 'key')}, int>"
    return _build_dense_blocks(
        index_keys(baskets),
        _collect_entities(baskets, candidates),
        width,
        field,
        _encode_maps,
    )


def dense_vectors(
    baskets: DataFrame,
    candidates: DataFrame | None = None,
    width: int = BLOCK_WIDTH,
    coordinates: DataFrame | None = None,
) -> DataFrame:
    """Return dense vectors as `entity, block, vector`, in blocks of `width` keys in file order.

    Callers that also need the key index can pass the result of `index_keys` as `coordinates`.
    """
    coordinates = index_keys(baskets) if coordinates is None else coordinates
    field = "vector array<double>"
    return _build_dense_blocks(
        coordinates,
        _collect_entities(baskets, candidates),
        width,
        field,
        _encode_vectors,
    )


def _collect_entities(baskets: DataFrame, candidates: DataFrame | None) -> pa.Array:
    entities = distinct_items(baskets)
    if candidates is not None:
        entities = restrict_entities(entities, candidates)
    table = collect_bounded(entities, MAX_DENSE_ENTITIES)
    if table is None:
        raise ValueError(f"zeros are stored for at most {MAX_DENSE_ENTITIES} entities")
    return table["entity"].combine_chunks()


def _build_dense_blocks(
    coordinates: DataFrame,
    entities: pa.Array,
    width: int,
    field: str,
    encode: Callable[[np.ndarray, pa.Array], pa.Array],
) -> DataFrame:
    """Return `entity, block` and a `field` built by `encode` from each block's bits and keys."""
    column_names = ["entity", "block", field.split()[0]]
    batch_size = CELLS_PER_BATCH // width + 1

    def transpose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.concat_batches(list(batches)).sort_by("coordinate")
        block = Block.of(rows["items"])
        for start in range(0, len(entities), batch_size):
            entity_batch = entities[start : start + batch_size]
            values = encode(block.to_matrix(entity_batch).T, rows["key"])
            yield pa.record_batch(
                [entity_batch, pa.repeat(rows["block"][0], len(entity_batch)), values],
                column_names,
            )

    schema = f"entity {get_element_type(coordinates, 'items')}, block long, {field}"
    with_block_ids = coordinates.withColumn(
        "block", F.floor(F.col("coordinate") / width)
    )
    return (
        repartition_by_key(with_block_ids, "block")
        .groupBy("block")
        .applyInArrow(transpose, schema)
    )


def _encode_vectors(bits: np.ndarray, _: pa.Array) -> pa.Array:
    return matrix_to_lists(bits.astype(np.float64))


def _encode_maps(bits: np.ndarray, keys: pa.Array) -> pa.Array:
    values = matrix_to_lists(bits.astype(np.int32))
    keys_per_row = pa.concat_arrays([keys] * len(bits))
    return pa.MapArray.from_arrays(values.offsets, keys_per_row, values.values)
