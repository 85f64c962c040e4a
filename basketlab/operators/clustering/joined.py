"""Join-based k-means for binary points. Centroids remain DataFrames, so they can be any size."""

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.functions.items import item_set
from basketlab.operators.baskets import distinct_items, latest_baskets
from basketlab.operators.clustering.binary import Clusters
from basketlab.operators.clustering.centroids import (
    binary_centroids,
    singleton_centroids,
)
from basketlab.operators.clustering.space import (
    IterationStats,
    CentroidTableSpace,
    assign_cluster_labels,
)
from basketlab.scaling.batches import lists_to_matrix
from basketlab.scaling.joins import lookup_join, salted_join
from basketlab.scaling.storage import materialize


class ClusterSummary(Protocol):
    """Per-cluster statistics needed to compute distances from a point's aggregated sums."""

    labels: list
    label_type: str
    sizes: list[int]

    def measure(
        self, extents: np.ndarray, sums: np.ndarray, /
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest cluster (first on ties) and its distances to all clusters."""


@dataclass(frozen=True)
class TableCentroids:
    """A centroid table and, if available, the assignments it was computed from."""

    clusters: ClusterSummary
    table: DataFrame
    members: DataFrame | None = None


class StoredCentroidSpace(CentroidTableSpace[TableCentroids]):
    """Clustering space that materializes centroids after every pass, truncating their lineage."""

    centroid_columns = ("cluster", "feature", "total", "size")

    def __init__(self, points: DataFrame):
        self.points = points

    def start(self, seeds: Sequence) -> tuple[TableCentroids, list]:
        centroids = self.from_table(
            materialize(singleton_centroids(self.points, seeds))
        )
        return centroids, centroids.clusters.labels

    def from_table(self, centroids: DataFrame) -> TableCentroids:
        return TableCentroids(self._summary(centroids), centroids)

    def to_table(self, centroids: TableCentroids) -> DataFrame:
        return centroids.table.select(*self.centroid_columns)

    def assign(
        self, centroids: TableCentroids, all_distances: bool = False
    ) -> DataFrame:
        clusters = centroids.clusters
        sums = self._point_sums(centroids)

        def score_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            return clusters.measure(
                batch["_extent"].to_numpy(), lists_to_matrix(batch["_sums"]).T
            )

        return assign_cluster_labels(
            sums,
            ["_extent", "_sums"],
            clusters.labels,
            clusters.label_type,
            score_batch,
            all_distances,
        )

    def step(
        self, runs: Sequence[tuple[TableCentroids, TableCentroids | None]]
    ) -> list[tuple[TableCentroids, IterationStats]]:
        return [self._step(curr, prev) for curr, prev in runs]

    @abstractmethod
    def _point_sums(self, centroids: TableCentroids) -> DataFrame:
        """Return `entity, _extent, _sums`, the per-point inputs to `ClusterSummary.measure`.

        For a binary point, these are its feature count and those features' totals in each cluster.
        """

    def _summary(self, centroids: DataFrame) -> ClusterSummary:
        return Clusters.of(centroids)

    def _means(self, assignments: DataFrame) -> DataFrame:
        """Compute centroids from materialized `entity, cluster` assignments."""
        sizes = assignments.groupBy("cluster").agg(F.count("*").alias("size"))
        return binary_centroids(
            lookup_join(self.points, assignments, ["entity"]), sizes
        )

    def _step(
        self, curr: TableCentroids, prev: TableCentroids | None
    ) -> tuple[TableCentroids, IterationStats]:
        """Perform one Lloyd iteration for a single run."""
        assignments = materialize(self.assign(curr))
        reassigned = assignments.select("entity", "cluster")
        table = materialize(self._means(reassigned))
        if prev is not None:
            prev_assignments = (
                self.assign(prev) if curr.members is None else curr.members
            )
            reassigned = reassigned.join(
                prev_assignments, ["entity", "cluster"], "left_anti"
            )
        updated = TableCentroids(self._summary(table), table, assignments)
        (cost,) = assignments.agg(F.sum("distance")).first()
        return updated, IterationStats(
            reassigned.count(), len(updated.clusters.labels), cost
        )


class JoinedSpace(StoredCentroidSpace):
    """Clustering space for points of any dimensionality, given as `feature, entities` rows."""

    def __init__(self, inverted_index: DataFrame, one_row_per_feature: bool):
        super().__init__(
            inverted_index.select(F.explode("entities").alias("entity"), "feature")
        )
        self.columns = inverted_index
        self.one_row_per_feature = one_row_per_feature

    @classmethod
    def of_pairs(cls, points: DataFrame) -> "JoinedSpace":
        """Create a space from distinct `entity, feature` pairs."""
        inverted_index = points.select("feature", F.array("entity").alias("entities"))
        return cls(inverted_index, one_row_per_feature=False)

    @classmethod
    def of_items(cls, baskets: DataFrame) -> "JoinedSpace":
        """Create a space for a basket table's items. Baskets are joined before being exploded."""
        basket_items = latest_baskets(baskets).select("key", item_set("items"))
        all_items = distinct_items(baskets).select(F.lit(None), F.array("entity"))
        return cls(
            basket_items.union(all_items).toDF("feature", "entities"),
            one_row_per_feature=True,
        )

    def _point_sums(self, centroids: TableCentroids) -> DataFrame:
        labels = centroids.clusters.labels
        totals = (
            F.sum(F.when(F.col("cluster") == label, F.col("total"))) for label in labels
        )
        by_feature = centroids.table.groupBy("feature").agg(
            F.array(*totals).alias("totals")
        )
        if self.one_row_per_feature:
            joined = self.columns.join(by_feature, "feature", "left")
        else:
            joined = salted_join(self.columns, by_feature, ["feature"], "left")
        dot_products = (
            F.zeroifnull(F.sum(F.get("totals", index))) for index in range(len(labels))
        )
        sums = F.array(*dot_products).cast("array<long>").alias("_sums")
        by_entity = joined.withColumn("entity", F.explode("entities")).groupBy("entity")
        return by_entity.agg(F.count("feature").alias("_extent"), sums)
