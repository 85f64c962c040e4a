"""Deterministic seed selection for cluster initialization."""

from collections.abc import Iterator
from functools import partial
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.functions.items import seeded_hash
from basketlab.functions.values import nested_literal, get_column_type
from basketlab.operators.clustering.space import MAX_CLUSTERS
from basketlab.operators.mining.blocks import pack_blocks, unpack_blocks
from basketlab.scaling.batches import CachedBlocks, to_single_row_list
from basketlab.scaling.limits import create_local_df
from basketlab.scaling.ordering import add_row_index, top_ranked
from basketlab.scaling.storage import materialize


def sample_seeds(
    candidates: DataFrame, k: int, seed: int, position_col: str | None = None
) -> DataFrame:
    """Sample `k` candidates without replacement as `draw, entity`. Candidates must be unique.

    With `position_col`, the result matches Python's `random.sample` on the candidates in that
    order, and `k` must not exceed their count. Otherwise, it is the candidates with the `k`
    smallest MD5 hashes of `<seed>:<entity>`, or all candidates if there are fewer.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    if position_col is not None:
        return _sample_by_position(candidates.select(position_col, "entity"), k, seed)
    sampled_df = top_ranked(
        candidates.select("entity"), k, seeded_hash(seed, "entity"), "entity"
    )
    return sampled_df.select((F.col("rank") - 1).alias("draw"), "entity")


def draw_seeds(candidates: DataFrame, k: int, seed: int) -> list:
    """Collect the entities from `sample_seeds`, sampling by position if a `pos` column exists."""
    if k > MAX_CLUSTERS:
        raise ValueError(f"k must not exceed {MAX_CLUSTERS}, got {k}")
    sampled_df = sample_seeds(
        candidates, k, seed, "pos" if "pos" in candidates.columns else None
    )
    return [entity for _, entity in sorted(sampled_df.collect())]


def _sample_by_position(candidates: DataFrame, k: int, seed: int) -> DataFrame:
    positions_df = candidates.toDF("pos", "entity")
    count, min_pos, max_pos = positions_df.agg(
        F.count("*"), F.min("pos"), F.max("pos")
    ).first()
    if k > count:
        raise ValueError(f"k must not exceed the {count} candidates, got {k}")
    if (min_pos, max_pos) == (0, count - 1):
        indexed_df = positions_df.withColumnRenamed("pos", "place")
    else:
        indexed_df = add_row_index(positions_df, "pos", "place")
    sampled_indices = nested_literal(
        Random(seed).sample(range(count), k), "array<long>"
    )
    draw = (
        (F.array_position(sampled_indices, F.col("place")) - 1)
        .cast("int")
        .alias("draw")
    )
    return indexed_df.select(draw, "entity").where(F.col("draw") >= 0)


def farthest_first(points: DataFrame, k: int, seed: int) -> DataFrame:
    """Select up to `k` seeds by farthest-first traversal (Gonzalez, 1985).

    Takes `entity, features` and returns `draw, entity, distance`. The first seed is chosen by hash.
    Each later one is the point farthest from its nearest seed, with ties broken by the smallest
    entity. Selection stops early once every point is identical to a seed.
    """
    points_df = materialize(points.select("entity", "features").toDF("key", "items"))
    schema = f"key {get_column_type(points_df, 'key')}, items {get_column_type(points_df, 'items')}, gap long"
    seed_rows = (
        points_df.withColumn("gap", F.lit(None))
        .orderBy(seeded_hash(seed, "key"), "key")
        .take(1)
    )
    blocks = CachedBlocks(pack_blocks(points_df.withColumn("group", F.lit(0))))
    try:
        while 0 < len(seed_rows) < k:
            seed_features = [pa.array(row["items"]) for row in seed_rows]
            candidates_df = blocks.frame().mapInArrow(
                partial(_farthest_point_per_block, seed_features), schema
            )
            farthest = candidates_df.orderBy(F.desc("gap"), "key").head()
            if farthest["gap"] == 0:
                break
            seed_rows.append(farthest)
    finally:
        blocks.release()
    rows = [(draw, row["key"], row["gap"]) for draw, row in enumerate(seed_rows)]
    output_schema = (
        f"draw int, entity {get_column_type(points_df, 'key')}, distance long"
    )
    return create_local_df(points.sparkSession, rows, output_schema)


def _farthest_point_per_block(
    chosen: list[pa.Array], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for (_, block), keys in zip(unpack_blocks(batch), batch["keys"]):
            partial_distances = [
                len(features) - 2 * block.only(features).lengths()
                for features in chosen
            ]
            min_distances = block.lengths() + np.min(partial_distances, axis=0)
            key = pc.min(keys.values.filter(min_distances == min_distances.max()))
            row_idx = keys.values.index(key).as_py()
            items = to_single_row_list(
                block.items.take(block.codes[block.rows == row_idx])
            )
            yield pa.record_batch(
                {"key": [key], "items": items, "gap": [min_distances[row_idx]]}
            )
