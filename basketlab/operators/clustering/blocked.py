"""K-means space for dense vectors that are too long for one row and are split into blocks.

Points are packed into tiles within their partitions, each holding one block of a few entities.
Centroids are also stored by block. Each tile is joined to only the matching centroid block, and
Spark sums the partial distances.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.functions.values import get_column_type
from basketlab.operators.clustering.centroids import update_centroids
from basketlab.operators.clustering.dense import squared_norms
from basketlab.operators.clustering.joined import StoredCentroidSpace, TableCentroids
from basketlab.operators.clustering.space import MAX_CLUSTERS
from basketlab.scaling.batches import to_single_row_list, matrix_to_lists
from basketlab.scaling.joins import salted_join
from basketlab.scaling.limits import collect_rows_or_raise
from basketlab.scaling.packed_vectors import (
    pack_column,
    stack_vectors,
    materialize_packed,
    iter_vectors,
)
from basketlab.scaling.storage import materialize

ENTITIES_PER_TILE = 256
MAX_EXACT_SUM = 2**53


@dataclass(frozen=True)
class BlockedClusters:
    """Sorted cluster labels, with each cluster's size and the number of blocks per vector."""

    labels: list
    label_type: str
    sizes: list[int]
    blocks: int

    def measure(
        self, block_counts: np.ndarray, scaled_distances: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest cluster index and its squared distances to all clusters.

        Ties go to the first cluster. `scaled_distances` has one row per cluster, holding the
        squared distances multiplied by the squared cluster size.
        """
        if (block_counts != self.blocks).any():
            raise ValueError("vectors and centroids must have the same blocks")
        distances = scaled_distances.T / np.square(self.sizes, dtype=np.float64)
        return distances.argmin(axis=1), distances


class BlockedSpace(StoredCentroidSpace):
    """Space for points `entity, block, vector` and centroids `cluster, block, size, centroid`.

    For integer coordinates, distances are summed as integers and divided once, so ties are exact
    and results do not depend on the block width.
    """

    centroid_columns = ("cluster", "block", "size", "centroid")

    def __init__(self, points: DataFrame):
        super().__init__(materialize_packed(points))
        block_type = get_column_type(points, "block")
        entity_type = get_column_type(points, "entity")
        sorted_points = self.points.sortWithinPartitions("block")
        schema = (
            f"block {block_type}, entities array<{entity_type}>, cells array<binary>"
        )
        self._tiles = materialize(sorted_points.mapInArrow(_pack_tiles, schema))

    def _summary(self, centroids: DataFrame) -> BlockedClusters:
        by_cluster = centroids.groupBy("cluster").agg(F.max("size"), F.count("*"))
        rows = sorted(collect_rows_or_raise(by_cluster, MAX_CLUSTERS, "clusters"))
        return BlockedClusters(
            labels=[label for label, _, _ in rows],
            label_type=get_column_type(centroids, "cluster"),
            sizes=[size for _, size, _ in rows],
            blocks=max((num_blocks for _, _, num_blocks in rows), default=0),
        )

    def _point_sums(self, centroids: TableCentroids) -> DataFrame:
        sizes = centroids.clusters.sizes

        def compute_partial_distances(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                zip(batch["entities"], batch["cells"], batch["means"])
                for batch in batches
            )
            for entities, vectors, means in chain.from_iterable(rows):
                if sizes:
                    tile = stack_vectors(iter_vectors(vectors.values))
                    scaled_distances = matrix_to_lists(
                        _scaled_distances(tile, means.values, sizes)
                    )
                    yield pa.record_batch(
                        {"entity": entities.values, "scaled": scaled_distances}
                    )

        ordered_centroids = F.sort_array(
            F.collect_list(F.struct("cluster", "centroid"))
        )["centroid"]
        packed = pack_column(
            centroids.table.select("cluster", "block", "centroid"), "centroid"
        )
        by_block = packed.groupBy("block").agg(ordered_centroids.alias("means"))
        # These rows compress so well that Spark would underestimate their size and broadcast them.
        joined = salted_join(self._tiles, by_block.hint("merge"), ["block"], "left")
        schema = (
            f"entity {get_column_type(self.points, 'entity')}, scaled array<double>"
        )
        sums = F.array(*(F.sum(F.get("scaled", i)) for i in range(len(sizes))))
        by_entity = joined.mapInArrow(compute_partial_distances, schema).groupBy(
            "entity"
        )
        return by_entity.agg(
            F.count("*").alias("_extent"), sums.cast("array<double>").alias("_sums")
        )

    def _means(self, assignments: DataFrame) -> DataFrame:
        return update_centroids(self.points, assignments)


def _pack_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = batch["block"].to_pylist()
        for _, block_rows in groupby(range(len(batch)), key=blocks.__getitem__):
            for tile_rows in batched(block_rows, ENTITIES_PER_TILE):
                tile = batch[tile_rows[0] : tile_rows[-1] + 1]
                vectors = to_single_row_list(tile["vector"])
                columns = [
                    tile["block"][:1],
                    to_single_row_list(tile["entity"]),
                    vectors,
                ]
                yield pa.record_batch(columns, ["block", "entities", "cells"])


def _scaled_distances(
    tile: np.ndarray, centroids: pa.Array | None, sizes: list[int]
) -> np.ndarray:
    """Return the squared norm of `size * point - sum of members` for each point and cluster."""
    means = None if centroids is None else stack_vectors(iter_vectors(centroids))
    if means is None or means.shape != (len(sizes), tile.shape[1]):
        raise ValueError("vectors and centroids must have the same blocks")
    n = np.array(sizes, np.float64)
    sums = n[:, None] * means
    rounded_sums = np.rint(sums)
    is_integral = rounded_sums / n[:, None] == means
    max_abs_diff = n.max() * np.abs(tile).max(initial=0) + np.abs(rounded_sums).max(
        initial=0
    )
    in_exact_range = max_abs_diff**2 * tile.shape[1] < MAX_EXACT_SUM
    # Expanding the square leaves a single matrix product, which is exact for small integers.
    if in_exact_range and is_integral.all() and (np.rint(tile) == tile).all():
        dot_products = tile @ rounded_sums.T
        return (
            np.outer(squared_norms(tile), n * n)
            - 2 * n * dot_products
            + squared_norms(rounded_sums)
        )
    totals = np.where(is_integral, rounded_sums, sums)
    return np.stack(
        [squared_norms(size * tile - total) for size, total in zip(n, totals)], axis=1
    )
