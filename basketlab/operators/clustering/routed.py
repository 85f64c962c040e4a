"""Clustering space for many binary points, with sharded centroids too large to broadcast."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.functions.values import nested_literal, get_element_type
from basketlab.operators.clustering.binary import Clusters, sum_of_squares
from basketlab.operators.clustering.centroids import singleton_centroids
from basketlab.operators.clustering.space import IterationStats, CentroidTableSpace
from basketlab.operators.routing import (
    PAYLOADS_SCHEMA,
    ShardedItemModel,
    RoutedBlocks,
    ServedBlock,
)
from basketlab.scaling.batches import SparseVector, to_single_row_list, matrix_to_lists
from basketlab.scaling.limits import create_local_df
from basketlab.scaling.storage import materialize


@dataclass(frozen=True)
class RoutedCentroids:
    """Per-cluster feature `totals`, indexed by `numbers` that stay stable as clusters are dropped.

    Built from either a centroid `table` or an iteration's per-block assignments (`members`).
    """

    clusters: Clusters
    totals: ShardedItemModel
    numbers: np.ndarray
    table: DataFrame | None = None
    members: DataFrame | None = None


class RoutedSpace(CentroidTableSpace[RoutedCentroids]):
    """A space of `entity, features` points. Other columns pass through to the assignments."""

    def __init__(self, points: DataFrame):
        self.points = points
        self._blocks = RoutedBlocks(points, "features")

    def start(self, seeds: Sequence) -> tuple[RoutedCentroids, list]:
        centroids = self.from_table(
            materialize(singleton_centroids(self.points, seeds))
        )
        return centroids, centroids.clusters.labels

    def from_table(self, centroids: DataFrame) -> RoutedCentroids:
        clusters = Clusters.of(centroids)
        k = len(clusters.labels)
        cluster_id = F.array_position(_labels_literal(clusters), F.col("cluster")) - 1
        counts_df = centroids.select("feature", cluster_id, "total").toDF(
            "item", "number", "count"
        )
        return RoutedCentroids(
            clusters, self._blocks.load(counts_df, k), np.arange(k), centroids
        )

    def to_table(self, centroids: RoutedCentroids) -> DataFrame:
        if centroids.table is not None:
            return centroids.table.select("cluster", "feature", "total", "size")
        clusters = centroids.clusters
        numbers = centroids.numbers
        width = centroids.totals.width

        def decode_totals(features: pa.Array, cells: SparseVector) -> list:
            feature_idx, cluster_id = np.divmod(cells[0], width)
            cluster_idx = np.searchsorted(numbers, cluster_id)
            return [
                cluster_idx,
                features.take(feature_idx),
                cells[1],
                np.array(clusters.sizes)[cluster_idx],
            ]

        common_fields = f"feature {get_element_type(self.points, 'features')}, total long, size long"
        totals_df = self._blocks.map_items(
            centroids.totals, decode_totals, f"cluster int, {common_fields}"
        )
        stats = zip(clusters.labels, clusters.sizes, clusters.squares)
        zero_centroid_rows = [
            (label, None, 0, size) for label, size, sum_sq in stats if not sum_sq
        ]
        zero_centroids_df = create_local_df(
            totals_df.sparkSession,
            zero_centroid_rows,
            f"cluster {clusters.label_type}, {common_fields}",
        )
        return totals_df.withColumn(
            "cluster", F.get(_labels_literal(clusters), "cluster")
        ).union(zero_centroids_df)

    def assign(
        self, centroids: RoutedCentroids, all_distances: bool = False
    ) -> DataFrame:
        clusters = centroids.clusters
        schema = f"key {self._blocks.key_type}, cluster int, distance double"
        if all_distances:
            schema += ", distances array<double>"
        assign_points = partial(
            _assign_block_points, clusters, centroids.numbers, all_distances
        )
        assignments_df = self._blocks.map_blocks(
            centroids.totals, assign_points, schema, keyed=True
        )
        labelled_df = assignments_df.withColumn(
            "cluster", F.get(_labels_literal(clusters), "cluster")
        )
        return self._blocks.with_other_columns(
            labelled_df if clusters.labels else labelled_df.limit(0)
        )

    def step(
        self, runs: Sequence[tuple[RoutedCentroids, RoutedCentroids | None]]
    ) -> list[tuple[RoutedCentroids, IterationStats]]:
        self._blocks.cache()
        return [self._step(current, previous) for current, previous in runs]

    def close(self) -> None:
        self._blocks.release()

    def _step(
        self, current: RoutedCentroids, previous: RoutedCentroids | None
    ) -> tuple[RoutedCentroids, IterationStats]:
        results_df = materialize(self._outcome(current, previous))
        stats_df = (
            results_df.select(F.inline("shares"))
            .groupBy("place")
            .sum("size", "moved", "cost")
        )
        indices, sizes, moved_counts, costs = map(
            list, zip(*sorted(stats_df.collect()))
        )
        totals = self._blocks.add_up(results_df, current.totals.width)
        numbers = current.numbers[indices]
        sums_of_squares = totals.totals(sum_of_squares, "decimal(38,0)")
        clusters = Clusters(
            labels=[current.clusters.labels[idx] for idx in indices],
            label_type=current.clusters.label_type,
            sizes=sizes,
            squares=[int(sums_of_squares[cluster_id]) for cluster_id in numbers],
        )
        updated = RoutedCentroids(clusters, totals, numbers, members=results_df)
        return updated, IterationStats(sum(moved_counts), len(indices), sum(costs))

    def _outcome(
        self, current: RoutedCentroids, previous: RoutedCentroids | None
    ) -> DataFrame:
        """Compute each block's partial cluster totals and statistics, and its point assignments."""
        prev_assignments_df = prev_indices = None
        if previous is not None:
            members_df = (
                self._outcome(previous, None)
                if current.members is None
                else current.members
            )
            prev_assignments_df = members_df.select("block", "nearest")
            prev_indices = np.array(
                list(map(previous.clusters.labels.index, current.clusters.labels))
            )
        schema = f"""
            {PAYLOADS_SCHEMA},
            shares array<struct<place long, size long, moved long, cost double>>,
            nearest binary"""
        summarize = partial(
            _summarize_block, current.clusters, current.numbers, prev_indices
        )
        return self._blocks.map_blocks(
            current.totals, summarize, schema, more=prev_assignments_df
        )


def _labels_literal(clusters: Clusters) -> Column:
    return nested_literal(clusters.labels, f"array<{clusters.label_type}>")


def _measure(
    clusters: Clusters, numbers: np.ndarray, block: ServedBlock
) -> tuple[np.ndarray, np.ndarray]:
    totals = np.ascontiguousarray(block.counts[numbers])
    dots = [
        np.bincount(block.rows, row[block.codes], len(block.lengths)) for row in totals
    ]
    return clusters.measure(block.lengths, np.array(dots, np.float64))


def _assign_block_points(
    clusters: Clusters, numbers: np.ndarray, all_distances: bool, block: ServedBlock
) -> list:
    nearest, distances = _measure(clusters, numbers, block)
    columns = [
        block.stored["keys"][0].values,
        nearest,
        distances[np.arange(len(nearest)), nearest],
    ]
    return [*columns, matrix_to_lists(distances)] if all_distances else columns


def _summarize_block(
    clusters: Clusters,
    numbers: np.ndarray,
    places_before: np.ndarray | None,
    block: ServedBlock,
) -> list:
    nearest, distances = _measure(clusters, numbers, block)
    changed_assignments = nearest
    if places_before is not None:
        prev_assignments = np.frombuffer(
            block.stored["nearest"][0].as_buffer(), np.int16
        )
        changed_assignments = nearest[places_before[nearest] != prev_assignments]
    cluster_indices, sizes = np.unique(nearest, return_counts=True)
    partial_stats = {
        "place": cluster_indices,
        "size": sizes,
        "moved": np.bincount(changed_assignments, minlength=len(numbers))[
            cluster_indices
        ],
        "cost": np.bincount(nearest, distances.min(axis=1))[cluster_indices],
    }
    cells = block.codes * len(block.counts) + numbers[nearest][block.rows]
    return [
        *block.parcels(np.unique(cells, return_counts=True)),
        to_single_row_list(pa.record_batch(partial_stats).to_struct_array()),
        [nearest.astype(np.int16).tobytes()],
    ]
