"""k-means on dense vectors. Each pass computes per-cluster sums in one scan, without a shuffle."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from basketlab.functions.values import get_column_type
from basketlab.operators.clustering.centroids import singleton_centroids
from basketlab.operators.clustering.space import (
    MAX_CLUSTERS,
    IterationStats,
    CentroidTableSpace,
    argmin_with_margin,
    assign_cluster_labels,
)
from basketlab.scaling.batches import (
    CachedBlocks,
    PrepickledFunction,
    SparseVector,
    lists_to_matrix,
    from_dense,
    to_dense,
)
from basketlab.scaling.limits import create_local_df, collect_rows_or_raise

BLOCK_SCHEMA = "size long, cells binary"
# Tolerance relative to the squared norms. The matrix product cannot reliably rank closer scores.
PRODUCT_PRECISION = 1e-12


@dataclass(frozen=True)
class DenseCentroids:
    """In-memory centroids with one row of `means` per label, in label order."""

    labels: list
    label_type: str
    sizes: np.ndarray
    means: np.ndarray

    def means_of(self, labels: list) -> np.ndarray:
        """Return the means for the given cluster labels."""
        return self.means[[self.labels.index(label) for label in labels]]


class DenseSpace(CentroidTableSpace[DenseCentroids]):
    """Clustering space for `entity, vector` points. Other columns pass through to assignments."""

    def __init__(self, points: DataFrame):
        self.points = points
        self._blocks = CachedBlocks(
            points.select("vector").mapInArrow(_pack_batches, BLOCK_SCHEMA)
        )
        self._tally = PrepickledFunction(_tally)

    def start(self, seeds: Sequence) -> tuple[DenseCentroids, list]:
        centroids = self.from_table(singleton_centroids(self.points, seeds))
        return centroids, centroids.labels

    @staticmethod
    def from_table(centroids: DataFrame) -> DenseCentroids:
        selected = centroids.select("cluster", "size", "centroid")
        rows = sorted(collect_rows_or_raise(selected, MAX_CLUSTERS, "clusters"))
        return DenseCentroids(
            labels=[label for label, _, _ in rows],
            label_type=get_column_type(centroids, "cluster"),
            sizes=np.array([size for _, size, _ in rows]),
            means=lists_to_matrix(
                pa.array([mean for _, _, mean in rows], pa.list_(pa.float64()))
            ),
        )

    def to_table(self, centroids: DenseCentroids) -> DataFrame:
        rows = zip(
            centroids.labels, map(int, centroids.sizes), centroids.means.tolist()
        )
        schema = f"cluster {centroids.label_type}, size long, centroid array<double>"
        return create_local_df(self.points.sparkSession, list(rows), schema).coalesce(1)

    def assign(
        self, centroids: DenseCentroids, all_distances: bool = False
    ) -> DataFrame:
        means = centroids.means

        def score_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            distances = distances_to(lists_to_matrix(batch["vector"]), means)
            return distances.argmin(axis=1), distances

        return assign_cluster_labels(
            self.points,
            ["vector"],
            centroids.labels,
            centroids.label_type,
            score_batch,
            all_distances,
        )

    def step(
        self, runs: Sequence[tuple[DenseCentroids, DenseCentroids | None]]
    ) -> list[tuple[DenseCentroids, IterationStats]]:
        # Dropped clusters were empty, so the remaining ones reproduce the previous assignment.
        means = [
            (curr.means, prev and prev.means_of(curr.labels)) for curr, prev in runs
        ]
        *offsets, num_stats = accumulate(
            (2 + len(curr) + curr.size for curr, _ in means), initial=0
        )
        compute_run_stats = self._tally

        def compute_stats(matrix: np.ndarray) -> np.ndarray:
            return np.concatenate([compute_run_stats(matrix, *run) for run in means])

        run_stats = np.split(
            self.sum_over_points(compute_stats, num_stats), offsets[1:]
        )
        return [
            _update_centroids(curr, stats) for (curr, _), stats in zip(runs, run_stats)
        ]

    def sum_over_points(
        self, stats_fn: Callable[[np.ndarray], np.ndarray], num_stats: int
    ) -> np.ndarray:
        """Sum the `num_stats` values from `stats_fn` element-wise over all blocks, in one scan."""

        def compute_partials(batch: pa.RecordBatch) -> Iterator[SparseVector]:
            for size, cells in zip(batch["size"], batch["cells"]):
                matrix = np.frombuffer(cells.as_buffer()).reshape(
                    size.as_py(), -1, order="F"
                )
                yield from_dense(stats_fn(matrix))

        return to_dense(self._blocks.sum(compute_partials, num_stats), num_stats)

    def close(self) -> None:
        self._blocks.release()


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", matrix, matrix)


def distances_to(matrix: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Compute the squared distance from each row to each mean directly from their differences."""
    if matrix.shape[1] != means.shape[1]:
        raise ValueError("vectors and centroids must be of one length")
    rows = np.ascontiguousarray(matrix)
    return np.stack([squared_norms(rows - mean) for mean in means], axis=1)


def nearest_mean(matrix: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Find each row's nearest mean (first on ties) by matrix product, rechecking near ties."""
    mean_norms = squared_norms(means)
    scores = (-2 * means) @ matrix.T
    scores += mean_norms[:, None]
    margin = PRODUCT_PRECISION * (squared_norms(matrix) + mean_norms.max())
    nearest, ambiguous = argmin_with_margin(scores, margin)
    if len(ambiguous):
        nearest[ambiguous] = distances_to(matrix[ambiguous], means).argmin(axis=1)
    return nearest


def reassign(
    matrix: np.ndarray, means: np.ndarray, before: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return each row's nearest mean and the number of rows reassigned relative to `before`.

    By the triangle inequality, an assignment is unchanged if all other means are farther by more
    than twice the maximum centroid shift. Only the remaining rows are checked against `before`.
    """
    mean_norms = squared_norms(means)
    row_norms = squared_norms(matrix)
    scores = (-2 * means) @ matrix.T
    scores += mean_norms[:, None]
    error = PRODUCT_PRECISION * (row_norms + mean_norms.max())
    max_shift = np.sqrt(squared_norms(means - before).max())
    min_dist = np.sqrt(np.maximum(scores.min(axis=0) + row_norms, 0) + error)
    nearest, ambiguous = argmin_with_margin(
        scores, 4 * max_shift * (min_dist + max_shift) + error
    )
    rows = matrix.T.take(ambiguous, axis=1).T
    nearest[ambiguous] = nearest_mean(rows, means)
    return nearest, np.count_nonzero(nearest[ambiguous] != nearest_mean(rows, before))


def cluster_sums(matrix: np.ndarray, clusters: np.ndarray, k: int) -> np.ndarray:
    """Sum the rows assigned to each of the `k` clusters."""
    sums = [np.bincount(clusters, column, k) for column in matrix.T]
    return np.reshape(sums, (matrix.shape[1], k)).T


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each batch as raw matrix bytes that NumPy can read without conversion."""
    for batch in batches:
        cells = lists_to_matrix(batch["vector"]).tobytes(order="F")
        yield pa.record_batch({"size": [len(batch)], "cells": [cells]})


def _tally(
    matrix: np.ndarray, means: np.ndarray, before: np.ndarray | None
) -> np.ndarray:
    """Return a block's partial aggregates: reassignment count, cost, cluster sizes and sums."""
    if before is None:
        nearest = nearest_mean(matrix, means)
        moved = len(matrix)
    else:
        nearest, moved = reassign(matrix, means, before)
    cost = squared_norms(matrix.T - means.T.take(nearest, axis=1)).sum()
    sizes = np.bincount(nearest, minlength=len(means))
    return np.concatenate(
        [[moved, cost], sizes, cluster_sums(matrix, nearest, len(means)).ravel()]
    )


def _update_centroids(
    current: DenseCentroids, stats: np.ndarray
) -> tuple[DenseCentroids, IterationStats]:
    (moved, cost), sizes, sums = np.split(stats, [2, 2 + len(current.labels)])
    non_empty = np.flatnonzero(sizes)
    means = sums.reshape(current.means.shape)[non_empty] / sizes[non_empty, None]
    labels = [current.labels[index] for index in non_empty]
    updated = replace(current, labels=labels, sizes=sizes[non_empty], means=means)
    return updated, IterationStats(int(moved), len(non_empty), float(cost))
