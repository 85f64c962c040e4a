"""Squared Euclidean distances. For binary vectors, these equal Hamming distances."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlab.functions.items import item_set
from basketlab.functions.vectors import dense_distance, is_blocked, set_distance
from basketlab.operators.baskets import distinct_items, latest_baskets
from basketlab.operators.mining.counting import BasketCounter
from basketlab.operators.mining.pairs import symmetrize_pairs
from basketlab.scaling.joins import (
    choose_join_strategy,
    lookup_join,
    salted_join,
    self_cross_join,
)
from basketlab.scaling.packed_vectors import iter_vectors
from basketlab.scaling.storage import materialize

PAIR_COLUMNS = ["entity_a", "entity_b"]


def squared_distance(points: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add `distance` to each `entity_a, entity_b` row of `pairs`; null if either is unknown.

    Points are `entity, vector` or `entity, block, vector` (dense), or `entity, features` or
    `entity, feature` (binary). Dense vectors of different lengths have a null distance. For the
    items of a basket table, `item_distances` does the same without transposing it.
    """
    if "feature" in points.columns:
        return _distances_from_overlaps(pairs, _overlaps_for_pairs(points, pairs))
    if is_blocked(points):
        with_distances = salted_join(
            pairs, _distances_by_block(points, pairs), PAIR_COLUMNS, "left"
        )
        return with_distances.select(*pairs.columns, "distance")
    is_dense = "vector" in points.columns
    vectors = points.select("entity", "vector" if is_dense else item_set("features"))
    joined = pairs
    for join_key, vector_col in zip(PAIR_COLUMNS, ["_a", "_b"]):
        joined = salted_join(
            joined, vectors.toDF(join_key, vector_col), [join_key], "left"
        )
    distance_fn = dense_distance if is_dense else set_distance
    return joined.select(*pairs.columns, distance_fn("_a", "_b").alias("distance"))


def _distances_by_block(points: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute each distinct pair's distance by summing the distances between matching blocks."""
    distinct_pairs = materialize(pairs.select(*PAIR_COLUMNS).distinct())
    blocks = points["entity", "block", "vector"]
    join = choose_join_strategy(distinct_pairs)
    a, b = (
        join(blocks.toDF(key, "block", f"_{key}"), distinct_pairs, [key], "inner")
        for key in PAIR_COLUMNS
    )
    joined = a.join(b.hint("merge"), [*PAIR_COLUMNS, "block"], "full")
    schema = joined.select(
        *PAIR_COLUMNS, F.lit(None).cast("double").alias("part")
    ).schema
    partial_distances = joined.mapInArrow(_block_distances, schema)
    total_distance = F.when(F.count("part") == F.count("*"), F.sum("part"))
    return partial_distances.groupBy(*PAIR_COLUMNS).agg(
        total_distance.alias("distance")
    )


def _block_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        distances = [
            (
                None
                if a is None or b is None or len(a) != len(b)
                else np.square(a - b).sum()
            )
            for a, b in zip(
                iter_vectors(batch["_entity_a"]), iter_vectors(batch["_entity_b"])
            )
        ]
        yield batch.select(PAIR_COLUMNS).append_column(
            "part", pa.array(distances, pa.float64())
        )


def _overlaps_for_pairs(points: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute overlaps as in `item_overlaps`, for the given pairs of `entity, feature` points."""
    features = points.select("entity", "feature").distinct()
    sizes = features.groupBy("entity").agg(F.count("feature").alias("size"))
    canonical_pairs = pairs.select(
        F.least(*PAIR_COLUMNS), F.greatest(*PAIR_COLUMNS)
    ).toDF(*PAIR_COLUMNS)
    distinct_pairs = canonical_pairs.where(
        F.col("entity_a") < F.col("entity_b")
    ).distinct()
    features_a = lookup_join(
        features.toDF("entity_a", "feature"), distinct_pairs, ["entity_a"]
    )
    shared_features = features_a.join(
        features.toDF("entity_b", "feature"), ["entity_b", "feature"]
    )
    return (
        shared_features.groupBy(*PAIR_COLUMNS)
        .count()
        .union(sizes.select("entity", "entity", "size"))
    )


def _distances_from_overlaps(pairs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Compute each distance from three dot products looked up in one materialized table."""
    dot_products = materialize(overlaps.toDF("_low", "_high", "_dot"))
    join = choose_join_strategy(dot_products)
    joined = pairs
    a, b = map(F.col, PAIR_COLUMNS)
    for name, entity_cols in {"_aa": (a, a), "_bb": (b, b), "_ab": (a, b)}.items():
        keyed = joined.withColumns(
            {"_low": F.least(*entity_cols), "_high": F.greatest(*entity_cols)}
        )
        joined = join(keyed, dot_products, ["_low", "_high"], "left").withColumnRenamed(
            "_dot", name
        )
    distance = F.col("_aa") + F.col("_bb") - 2 * F.zeroifnull("_ab")
    return joined.select(*pairs.columns, distance.alias("distance"))


def item_overlaps(
    baskets: DataFrame, selected_items: DataFrame | None = None
) -> DataFrame:
    """Count the keys containing both items, as `item_a, item_b, shared` with `item_a <= item_b`.

    These are the dot products of the transposed vectors, computed without transposing. Pairs with
    no overlap are omitted, and pairs with items outside `selected_items` may be too. Every item in
    any input row is paired with itself.
    """
    counter = BasketCounter(latest_baskets(baskets), reuse=selected_items is None)
    pair_counts = (
        counter.pairs() if selected_items is None else counter.pairs_of(selected_items)
    )
    self_pairs = distinct_items(baskets).select("entity", "entity", F.lit(0))
    by_pair = pair_counts.drop("group").union(self_pairs).groupBy("item_a", "item_b")
    return by_pair.agg(F.sum("freq").alias("shared"))


def _item_sizes(overlaps: DataFrame) -> DataFrame:
    diagonal = overlaps.where(F.col("item_a") == F.col("item_b"))
    return diagonal.select("item_a", "shared").toDF("item", "size")


def item_distances(baskets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add the `distance` between the items `entity_a` and `entity_b`; null if either is unknown."""
    selected_items = pairs.select(
        F.explode(F.array(*PAIR_COLUMNS)).alias("entity")
    ).distinct()
    return _distances_from_overlaps(pairs, item_overlaps(baskets, selected_items))


def distance_matrix(baskets: DataFrame) -> DataFrame:
    """Return `item_a, item_b, shared, distance, neighbour_rank` for all pairs of distinct items."""
    overlaps = materialize(item_overlaps(baskets))
    distance = F.col("size_a") + F.col("size_b") - 2 * F.col("shared")
    rank_window = Window.partitionBy("item_a").orderBy("distance", "item_b")
    return (
        self_cross_join(_item_sizes(overlaps), "item")
        .join(symmetrize_pairs(overlaps), ["item_a", "item_b"], "left")
        .fillna({"shared": 0})
        .select("item_a", "item_b", "shared", distance.alias("distance"))
        .withColumn("neighbour_rank", F.row_number().over(rank_window))
    )
