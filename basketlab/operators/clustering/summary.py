"""A fixed-size, mergeable summary of dense points (after Guha et al., 2003).

Each block of points is reduced to a few weighted means, which are merged by tree reduction.
Clustering the summary gives good centroids after a single scan of a table or stream.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.operators.clustering.dense import (
    cluster_sums,
    nearest_mean,
    squared_norms,
)
from basketlab.scaling.batches import lists_to_matrix, count_tasks, matrix_to_lists

SUMMARY_POINTS = 200
FAN_IN = 64
RESTARTS = 12
MAX_LOCAL_ITERATIONS = 50


@dataclass(frozen=True)
class Summary:
    """Weighted means, where `weights[i]` is the number of points that `means[i]` represents."""

    means: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch) -> "Summary":
        """Build a summary from `vector, weight` rows."""
        return cls(lists_to_matrix(rows["vector"]), rows["weight"].to_numpy())

    @classmethod
    def merged(cls, summaries: Sequence["Summary"], size: int, seed: int) -> "Summary":
        """Merge summaries into one with at most `size` means, using k-means++ seeding."""
        non_empty = [
            summary for summary in summaries if len(summary.weights)
        ] or summaries[:1]
        combined = cls(
            *(
                np.concatenate(arrays)
                for arrays in zip(*map(_summary_to_arrays, non_empty))
            )
        )
        return combined.grouped(combined._spread(size, np.random.default_rng(seed)))

    def grouped(self, groups: np.ndarray) -> "Summary":
        """Return the weighted mean of each non-empty group, in group order."""
        _, first_idx, groups = np.unique(groups, return_index=True, return_inverse=True)
        weights = np.bincount(groups, self.weights).astype(np.float64)
        # Sum offsets from a group member so the mean of identical vectors has no rounding error.
        offsets = (self.means - self.means[first_idx][groups]) * self.weights[:, None]
        mean_offsets = cluster_sums(offsets, groups, len(first_idx)) / weights[:, None]
        return Summary(self.means[first_idx] + mean_offsets, weights)

    def cost(self, centroids: np.ndarray) -> float:
        """Return the weighted sum of squared distances to the nearest centroids."""
        return self.weights @ squared_norms(
            self.means - centroids[nearest_mean(self.means, centroids)]
        )

    def clustered(self, k: int, seed: int) -> "Summary":
        """Return the best of several weighted k-means runs, with at most `k` means."""
        if len(self.weights) == 0:
            return self
        rng = np.random.default_rng(seed)
        runs = (self._settled(self._spread(k, rng)) for _ in range(RESTARTS))
        return min(runs, key=lambda run: (-len(run.weights), self.cost(run.means)))

    def _spread(self, k: int, rng: np.random.Generator) -> np.ndarray:
        """Sample up to `k` seeds with weighted k-means++ and assign each mean to the nearest."""
        groups = np.zeros(len(self.weights), np.int64)
        min_distances = np.full(len(self.weights), np.inf)
        sampling_weights = self.weights
        for group in range(k):
            if not sampling_weights.any():
                break
            cumulative = sampling_weights.cumsum()
            sampled_idx = np.searchsorted(
                cumulative, (1 - rng.random()) * cumulative[-1]
            )
            distances = squared_norms(self.means - self.means[sampled_idx])
            groups[distances < min_distances] = group
            min_distances = np.minimum(min_distances, distances)
            sampling_weights = self.weights * min_distances
        return groups

    def _settled(self, groups: np.ndarray) -> "Summary":
        for _ in range(MAX_LOCAL_ITERATIONS):
            centroids = self.grouped(groups)
            previous_groups = groups
            groups = nearest_mean(self.means, centroids.means)
            if (groups == previous_groups).all():
                break
        return centroids


def _summary_to_arrays(summary: Summary) -> tuple[np.ndarray, np.ndarray]:
    return summary.means, summary.weights


def summary_size(k: int) -> int:
    """Return the number of means a summary needs for `k` clusters."""
    return max(SUMMARY_POINTS, 4 * k)


def summarise_points(points: DataFrame, size: int, seed: int) -> Summary:
    """Reduce the points' vectors to at most `size` weighted means."""

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries = []
        for batch in batches:
            summaries.append(Summary.merged([Summary.of(batch)], size, seed))
            if len(summaries) == FAN_IN:
                summaries = [Summary.merged(summaries, size, seed)]
        if summaries:
            means, weights = _summary_to_arrays(Summary.merged(summaries, size, seed))
            yield pa.record_batch(
                [matrix_to_lists(means), weights], ["vector", "weight"]
            )

    schema = "vector array<double>, weight double"
    partials = points.select("vector", F.lit(1.0).alias("weight")).mapInArrow(
        reduce_partition, schema
    )
    num_partitions = count_tasks(partials)
    while num_partitions > FAN_IN:
        num_partitions = -(-num_partitions // FAN_IN)
        partials = partials.repartition(num_partitions).mapInArrow(
            reduce_partition, schema
        )
    return Summary.merged([Summary.of(partials.toArrow())], size, seed)
