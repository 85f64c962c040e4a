"""Storage-independent interfaces and helpers for running Lloyd's algorithm on a set of points."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.functions.values import nested_literal, get_column_type
from basketlab.scaling.batches import matrix_to_lists

# Capped because the labels and sizes of all clusters are sent to every task.
MAX_CLUSTERS = 1_000
ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class IterationStats:
    """Per-iteration metrics: reassigned points, cluster count and total distance to centroids."""

    moved: int
    clusters: int
    cost: float


class ClusteringSpace[Centroids](ABC):
    """A set of points with operations to initialize, apply and update their centroids.

    Centroids are sorted by label, so distance ties resolve to the smaller label. Use a space as a
    context manager to release its cached data on exit.
    """

    @abstractmethod
    def start(self, seeds: Sequence) -> tuple[Centroids, list]:
        """Return initial centroids at the seed vectors, and the sorted seeds found in the data."""

    @abstractmethod
    def step(
        self, runs: Sequence[tuple[Centroids, Centroids | None]]
    ) -> list[tuple[Centroids, IterationStats]]:
        """Advance each run by one iteration, given its current and previous centroids."""

    @abstractmethod
    def assign(self, centroids: Centroids, all_distances: bool = False) -> DataFrame:
        """Assign each point to its nearest centroid, returning `entity, cluster, distance`.

        With `all_distances`, also return the array `distances` to all centroids, in label order.
        """

    @abstractmethod
    def to_table(self, centroids: Centroids) -> DataFrame:
        """Return the centroids of the non-empty clusters as a DataFrame."""

    def close(self) -> None:
        """Release cached data. Results stay valid."""

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.close()


class CentroidTableSpace[Centroids](ClusteringSpace[Centroids]):
    """A space that can load arbitrary stored centroids, not only means of its own points."""

    @abstractmethod
    def from_table(self, centroids: DataFrame) -> Centroids:
        """Load centroids from a DataFrame. Inverse of `to_table`."""


def argmin_with_margin(
    scores: np.ndarray, margin: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row with the lowest score in each column, and the indices of ambiguous columns.

    A column is ambiguous, and its row invalid, if another score is within `margin` of the minimum.
    """
    within_margin = ~(scores > scores.min(axis=0) + margin)
    rows = np.arange(len(scores), dtype=np.int16)[:, None]
    min_rows = (within_margin * rows).max(axis=0).astype(np.intp)
    return min_rows, np.flatnonzero(within_margin.sum(axis=0, dtype=np.int16) > 1)


def find_boundary_points(distances: np.ndarray, drift: float) -> np.ndarray:
    """Find points whose nearest centroid may have changed when centroids moved by up to `drift`.

    `distances` are squared, with a row per centroid. By the triangle inequality, a point kept its
    cluster if all other centroids are farther than its own by more than twice the drift.
    """
    upper_bound = np.square(np.sqrt(np.maximum(distances.min(axis=0), 0)) + 2 * drift)
    is_candidate = distances <= upper_bound + ROUNDING_TOLERANCE * distances.max(axis=0)
    return np.flatnonzero(is_candidate.sum(axis=0, dtype=np.int16) > 1)


def assign_cluster_labels(
    points: DataFrame,
    input_cols: list[str],
    labels: list,
    label_type: str,
    compute_distances: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    all_distances: bool,
) -> DataFrame:
    """Replace `input_cols` with `cluster, distance`, plus `distances` if `all_distances` is set.

    `compute_distances` returns each row's nearest centroid and its distances to all centroids.
    """
    passthrough_cols = points.drop(*input_cols).columns
    added_fields = {"cluster": "long", "distance": "double"}
    if all_distances:
        added_fields["distances"] = "array<double>"

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if labels:
                nearest, distances = compute_distances(batch)
                added_arrays = [nearest, distances[np.arange(len(batch)), nearest]]
                if all_distances:
                    added_arrays.append(matrix_to_lists(distances))
                yield pa.record_batch(
                    batch.select(passthrough_cols).columns + added_arrays,
                    [*passthrough_cols, *added_fields],
                )

    fields = {
        name: get_column_type(points, name) for name in passthrough_cols
    } | added_fields
    schema = ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())
    cluster_label = F.get(
        nested_literal(labels, f"array<{label_type}>"), F.col("cluster").cast("int")
    )
    return points.mapInArrow(label_batches, schema).withColumn("cluster", cluster_label)
