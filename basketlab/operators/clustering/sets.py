"""Clustering of sparse binary points whose centroids are small enough to send to every task.

Each iteration is one scan of the cached blocks. Tasks return feature totals as deltas from the
reassigned points only, so later iterations return very little data.
"""

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.functions.values import get_element_type, get_column_type
from basketlab.operators.clustering.binary import Clusters, sum_of_squares
from basketlab.operators.clustering.centroids import singleton_centroids
from basketlab.operators.clustering.space import (
    IterationStats,
    CentroidTableSpace,
    assign_cluster_labels,
    find_boundary_points,
)
from basketlab.operators.mining.blocks import Block
from basketlab.scaling.batches import (
    CachedBlocks,
    PrepickledFunction,
    SparseVector,
    sum_sparse_vectors,
    from_dense,
    ragged_range,
    to_dense,
)
from basketlab.scaling.limits import (
    MAX_LOCAL_BYTES,
    max_model_cells,
    estimate_row_bytes,
)
from basketlab.scaling.storage import materialize


@dataclass(frozen=True)
class SetCentroids:
    """Centroids as sparse feature totals, indexed by `feature index * k + cluster index`."""

    clusters: Clusters
    totals: SparseVector

    @classmethod
    def of(
        cls, labels: list, label_type: str, sizes: np.ndarray, totals: SparseVector
    ) -> "SetCentroids":
        """Build centroids from feature totals, dropping empty clusters."""
        non_empty = np.flatnonzero(sizes)
        feature_idx, cluster_idx = np.divmod(totals[0], max(len(labels), 1))
        clusters = Clusters(
            labels=[labels[i] for i in non_empty],
            label_type=label_type,
            sizes=[int(sizes[i]) for i in non_empty],
            squares=[sum_of_squares(totals[1][cluster_idx == i]) for i in non_empty],
        )
        return cls(
            clusters,
            (
                feature_idx * len(non_empty) + np.searchsorted(non_empty, cluster_idx),
                totals[1],
            ),
        )

    def drift_from(self, previous: "SetCentroids") -> float:
        """Return the largest distance any centroid moved. Dropped clusters had no points."""
        k = len(previous.clusters.labels)

        def to_coordinates(centroids: SetCentroids, sign: int) -> SparseVector:
            clusters, (indices, totals) = centroids.clusters, centroids.totals
            feature_idx, cluster_idx = np.divmod(indices, len(clusters.labels))
            previous_idx = np.array(
                [previous.clusters.labels.index(label) for label in clusters.labels]
            )
            return (
                feature_idx * k + previous_idx[cluster_idx],
                sign * totals / np.array(clusters.sizes)[cluster_idx],
            )

        indices, deltas = sum_sparse_vectors(
            [to_coordinates(self, 1), to_coordinates(previous, -1)]
        )
        return float(np.sqrt(np.bincount(indices % k, deltas * deltas, k).max()))


@dataclass(frozen=True)
class PointBlock:
    """Points stored contiguously: point `i` has `lengths[i]` codes, which index into `features`."""

    features: np.ndarray
    lengths: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, hashed_features: pa.Array, hashes: np.ndarray) -> "PointBlock":
        """Pack lists of feature hashes, encoding each feature as its index in `hashes`."""
        block = Block.of(hashed_features)
        return cls(
            np.searchsorted(hashes, block.items.to_numpy()),
            block.lengths(),
            block.codes,
        )

    def measure(self, centroids: SetCentroids) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest cluster and its distances to all clusters."""
        k, (indices, totals) = len(centroids.clusters.labels), centroids.totals
        feature_offsets = self.features * np.int64(k)
        first = np.searchsorted(indices, feature_offsets)
        end = np.searchsorted(indices, feature_offsets + k)
        matches = ragged_range(first, end - first)
        local_totals = np.zeros((k, len(self.features)))
        local_totals[
            indices[matches] % k, np.repeat(np.arange(len(first)), end - first)
        ] = totals[matches]
        non_empty = np.flatnonzero(self.lengths)
        starts = self._starts()[non_empty]
        codes = self.codes.astype(np.intp)
        dot_products = np.zeros((k, len(self.lengths)))
        dot_products[:, non_empty] = [
            np.add.reduceat(row[codes], starts) for row in local_totals
        ]
        return centroids.clusters.measure(self.lengths, dot_products)

    def take(self, point_indices: np.ndarray) -> "PointBlock":
        """Return a block containing the points at the given indices."""
        entries = ragged_range(
            self._starts()[point_indices], self.lengths[point_indices]
        )
        return PointBlock(
            self.features, self.lengths[point_indices], self.codes[entries]
        )

    def cells(
        self, point_indices: np.ndarray, assignments: np.ndarray, k: int
    ) -> np.ndarray:
        """Return the flat (feature, assigned cluster) index of each feature of the given points."""
        subset = self.take(point_indices)
        return self.features[subset.codes] * np.int64(k) + np.repeat(
            assignments[point_indices], subset.lengths
        )

    def _starts(self) -> np.ndarray:
        return self.lengths.cumsum() - self.lengths


class SetSpace(CentroidTableSpace[SetCentroids]):
    """Clustering space for `entity, features` rows. Other columns pass through to the assignments.

    Tasks see features only as 64-bit hashes, which `within_limit` has checked for collisions.
    """

    def __init__(self, points: DataFrame, features: pa.Array, hashes: np.ndarray):
        self.points = points
        self.features = features
        self.hashes = hashes
        self._hashed = points.withColumn(
            "features", F.transform("features", _hash_feature)
        )
        self._blocks = CachedBlocks(_pack_point_blocks(self._hashed, hashes))
        self._tallies = PrepickledFunction(_tallies)

    @classmethod
    def within_limit(
        cls, points: DataFrame, k: int, centroids: DataFrame | None = None
    ) -> "SetSpace | None":
        """Return a space for `k` clusters and any given centroids, or None if they may not fit.

        A feature cannot occur in more clusters than points, which bounds the model size in every
        iteration. Spark computes that bound, and features are collected only if all of them fit.
        Also returns None if feature hashes collide.
        """
        occurrences = points.select(
            F.explode("features").alias("feature"), F.lit(True).alias("in_point")
        )
        if centroids is not None:
            occurrences = occurrences.union(centroids.select("feature", F.lit(False)))
        cells = F.least(F.count_if("in_point"), F.lit(k)) + F.count_if(
            ~F.col("in_point")
        )
        by_feature = occurrences.dropna().groupBy("feature")
        feature_hash = F.xxhash64("feature").alias("hash")
        vocabulary = materialize(by_feature.agg(cells.alias("cells"), feature_hash))
        aggregates = (
            F.count("*"),
            F.sum("cells"),
            F.sum(estimate_row_bytes(vocabulary.schema)),
        )
        num_features, num_cells, size_bytes = vocabulary.agg(
            *map(F.zeroifnull, aggregates)
        ).first()
        if (
            max(num_features, num_cells) > max_model_cells(points.sparkSession)
            or size_bytes > MAX_LOCAL_BYTES
        ):
            return None
        table = vocabulary.drop("cells").toArrow().sort_by("hash")
        hashes = table["hash"].to_numpy()
        if (hashes[1:] == hashes[:-1]).any():
            return None
        return cls(points, table["feature"].combine_chunks(), hashes)

    def start(self, seeds: Sequence) -> tuple[SetCentroids, list]:
        centroids = self.from_table(singleton_centroids(self.points, seeds))
        return centroids, centroids.clusters.labels

    def from_table(self, centroids: DataFrame) -> SetCentroids:
        table = centroids.select("cluster", "feature", "total", "size").toArrow()
        labels = table["cluster"].unique().sort()
        cluster_idx = pc.index_in(table["cluster"], labels).to_numpy()
        feature_idx = (
            pc.index_in(table["feature"], self.features).fill_null(-1).to_numpy()
        )
        has_feature = feature_idx >= 0
        indices = feature_idx.astype(np.int64) * len(labels) + cluster_idx
        return SetCentroids.of(
            labels.to_pylist(),
            get_column_type(centroids, "cluster"),
            to_dense((cluster_idx, table["size"].to_numpy()), len(labels)),
            sum_sparse_vectors(
                [(indices[has_feature], table["total"].to_numpy()[has_feature])]
            ),
        )

    def to_table(self, centroids: SetCentroids) -> DataFrame:
        clusters, (indices, totals) = centroids.clusters, centroids.totals
        feature_idx, cluster_idx = np.divmod(indices, max(len(clusters.labels), 1))
        zero_centroids = np.setdiff1d(np.arange(len(clusters.labels)), cluster_idx)
        cluster_idx = np.append(cluster_idx, zero_centroids)
        null_features = pa.nulls(len(zero_centroids), self.features.type)
        columns = {
            "cluster": pa.array(clusters.labels).take(cluster_idx),
            "feature": pa.concat_arrays(
                [self.features.take(feature_idx), null_features]
            ),
            "total": np.append(totals, np.zeros(len(zero_centroids))).astype(np.int64),
            "size": np.array(clusters.sizes, np.int64)[cluster_idx],
        }
        feature_type = get_element_type(self.points, "features")
        schema = f"cluster {clusters.label_type}, feature {feature_type}, total long, size long"
        return self.points.sparkSession.createDataFrame(
            pa.table(columns), schema
        ).coalesce(1)

    def assign(self, centroids: SetCentroids, all_distances: bool = False) -> DataFrame:
        hashes, clusters = self.hashes, centroids.clusters

        def compute_distances(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            return PointBlock.of(batch["features"], hashes).measure(centroids)

        return assign_cluster_labels(
            self._hashed,
            ["features"],
            clusters.labels,
            clusters.label_type,
            compute_distances,
            all_distances,
        )

    def step(
        self, runs: Sequence[tuple[SetCentroids, SetCentroids | None]]
    ) -> list[tuple[SetCentroids, IterationStats]]:
        widths = (
            2 + len(current.clusters.labels) * (1 + len(self.hashes))
            for current, _ in runs
        )
        *offsets, total_width = accumulate(widths, initial=0)
        run_args = [
            (
                astuple(current),
                previous and astuple(previous),
                previous and current.drift_from(previous),
                offset,
            )
            for (current, previous), offset in zip(runs, offsets)
        ]
        compute_partials = self._tallies
        indices, values = self._blocks.sum(
            lambda batch: compute_partials(batch, run_args), total_width
        )
        boundaries = np.searchsorted(indices, offsets[1:])
        aggregates = zip(np.split(indices, boundaries), np.split(values, boundaries))
        return [
            _update_centroids(*run, (run_indices - offset, run_values))
            for run, offset, (run_indices, run_values) in zip(runs, offsets, aggregates)
        ]

    def close(self) -> None:
        self._blocks.release()


def _hash_feature(feature: Column) -> Column:
    return F.when(feature.isNotNull(), F.xxhash64(feature))


def _pack_point_blocks(hashed_points: DataFrame, hashes: np.ndarray) -> DataFrame:
    """Serialize each batch of points as the raw arrays of a `PointBlock`."""
    names = ["features", "lengths", "codes"]

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = PointBlock.of(batch["features"], hashes)
            arrays = block.features, block.lengths, block.codes
            yield pa.record_batch(
                [[array.astype(np.int32).tobytes()] for array in arrays], names
            )

    return hashed_points.select("features").mapInArrow(
        pack_batches, ", ".join(f"{n} binary" for n in names)
    )


def _tallies(batch: pa.RecordBatch, runs: list[tuple]) -> Iterator[SparseVector]:
    """Apply `_tally` to each serialized block and run. Centroids are passed as plain tuples."""
    for row in zip(*batch.columns):
        block = PointBlock(
            *(np.frombuffer(value.as_buffer(), np.int32) for value in row)
        )
        for *centroid_tuples, drift, offset in runs:
            current, previous = (
                c and SetCentroids(Clusters(*c[0]), c[1]) for c in centroid_tuples
            )
            yield from _tally(block, current, previous, drift, offset)


def _tally(
    block: PointBlock,
    current: SetCentroids,
    previous: SetCentroids | None,
    drift: float | None,
    offset: int,
) -> Iterator[SparseVector]:
    """Yield a block's partial aggregates for one iteration.

    The layout from `offset` is: reassigned point count, cost, cluster sizes, feature total deltas.
    """
    labels = current.clusters.labels
    k = len(labels)
    totals_offset = offset + 2 + len(labels)
    nearest, distances = block.measure(current)
    reassigned = np.arange(len(nearest))
    if previous is not None:
        previous_to_current = (
            np.cumsum([label in labels for label in previous.clusters.labels]) - 1
        )
        previous_nearest = nearest.copy()
        boundary_points = find_boundary_points(distances.T, drift)
        previous_nearest[boundary_points] = previous_to_current[
            block.take(boundary_points).measure(previous)[0]
        ]
        reassigned = np.flatnonzero(nearest != previous_nearest)
        removed_cells = block.cells(reassigned, previous_nearest, k)
        yield totals_offset + removed_cells, np.full(len(removed_cells), -1.0)
    added_cells, counts = np.unique(
        block.cells(reassigned, nearest, k), return_counts=True
    )
    yield totals_offset + added_cells, counts
    cost = distances.min(axis=1).sum()
    yield from_dense(
        np.append([len(reassigned), cost], np.bincount(nearest, minlength=k)), offset
    )


def _update_centroids(
    current: SetCentroids, previous: SetCentroids | None, aggregates: SparseVector
) -> tuple[SetCentroids, IterationStats]:
    clusters, (indices, values) = current.clusters, aggregates
    totals_offset = 2 + len(clusters.labels)
    is_header = indices < totals_offset
    (num_reassigned, cost), sizes = np.split(
        to_dense((indices[is_header], values[is_header]), totals_offset), [2]
    )
    deltas = indices[~is_header] - totals_offset, values[~is_header]
    totals = (
        deltas if previous is None else sum_sparse_vectors([current.totals, deltas])
    )
    updated = SetCentroids.of(clusters.labels, clusters.label_type, sizes, totals)
    return updated, IterationStats(
        int(num_reassigned), len(updated.clusters.labels), float(cost)
    )
