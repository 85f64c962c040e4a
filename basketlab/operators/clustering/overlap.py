"""Clustering space for a small set of high-dimensional binary points, such as basket items.

The distance to a centroid depends only on the points' pairwise dot products. Spark computes these
in one scan, reused by all iterations and runs, so iterating never builds vectors or centroids.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.functions.values import get_column_type
from basketlab.operators.baskets import (
    distinct_items,
    latest_baskets,
    restrict_entities,
)
from basketlab.operators.clustering.binary import Clusters
from basketlab.operators.clustering.space import IterationStats, ClusteringSpace
from basketlab.operators.mining.blocks import unpack_blocks
from basketlab.operators.mining.counting import BasketCounter
from basketlab.scaling.limits import collect_rows, create_local_df, max_model_cells

# Maps each cluster label to its members' indices in the sorted entity list.
Membership = dict[object, np.ndarray]


class OverlapSpace(ClusteringSpace[Membership]):
    """Entities represented as binary vectors over the keys of `baskets`. Keys must be unique."""

    def __init__(self, baskets: DataFrame, entities: list):
        self.spark = baskets.sparkSession
        self.entities = sorted(entities)
        self.counter = BasketCounter(baskets, keyed=True)
        self.label_type = self.counter.item_type
        self.feature_type = get_column_type(baskets, "key")
        self.shared = self.counter.pair_matrix(self.entities)

    @classmethod
    def of_items(
        cls, baskets: DataFrame, candidates: DataFrame | None
    ) -> "OverlapSpace | None":
        """Build a space from basket items, or return None if the Gram matrix exceeds the limit.

        A small candidate set needs one scan of the baskets. A second scan only happens for
        candidates missing from the latest baskets, which still count as points if they appear in
        a superseded record.
        """
        items = distinct_items(baskets)
        candidate_ids = (
            None
            if candidates is None
            else _collect_entities_if_small(candidates.select("entity").dropna())
        )
        if candidate_ids is None:
            entities = _collect_entities_if_small(
                items if candidates is None else restrict_entities(items, candidates)
            )
            return None if entities is None else cls(latest_baskets(baskets), entities)
        space = cls(latest_baskets(baskets), list(set(candidate_ids)))
        if missing_ids := list(compress(space.entities, space.shared.diagonal() == 0)):
            superseded_items = items.where(F.col("entity").isin(missing_ids)).collect()
            space._leave_out(
                set(missing_ids) - {entity for (entity,) in superseded_items}
            )
        return space

    @classmethod
    def of_pairs(cls, points: DataFrame) -> "OverlapSpace | None":
        """Build a space from `entity, feature`, or return None if the Gram matrix is too large."""
        entities = _collect_entities_if_small(points.select("entity").distinct())
        if entities is None:
            return None
        by_feature = points.dropna(subset="feature").groupBy(
            F.col("feature").alias("key")
        )
        return cls(by_feature.agg(F.collect_set("entity").alias("items")), entities)

    def distances(self) -> np.ndarray:
        """Return the pairwise squared distances between entities."""
        squared_norms = self.shared.diagonal()
        return squared_norms[:, None] + squared_norms - 2 * self.shared

    def start(self, seeds: Sequence) -> tuple[Membership, list]:
        valid_seeds = sorted(set(self.entities) & set(seeds))
        return {
            seed: np.array([self.entities.index(seed)]) for seed in valid_seeds
        }, valid_seeds

    def step(
        self, runs: Sequence[tuple[Membership, Membership | None]]
    ) -> list[tuple[Membership, IterationStats]]:
        return [
            self._step(current, is_first=previous is None) for current, previous in runs
        ]

    def assign(self, centroids: Membership, all_distances: bool = False) -> DataFrame:
        labels = list(centroids)
        label_type = self.label_type
        results = zip(self.entities, *self._measure(centroids)) if labels else ()
        rows = [
            (entity, labels[idx], dists[idx], dists) for entity, idx, dists in results
        ]
        schema = f"entity {label_type}, cluster {label_type}, distance double, distances array<double>"
        assignments_df = create_local_df(self.spark, rows, schema).coalesce(1)
        return assignments_df if all_distances else assignments_df.drop("distances")

    def to_table(self, centroids: Membership) -> DataFrame:
        schema = f"cluster {self.label_type}, feature {self.feature_type}, total long, size long"
        labels = pa.array(list(centroids))
        sizes = np.array([len(indices) for indices in centroids.values()], np.int64)
        members = pa.array(
            [self.entities[i] for indices in centroids.values() for i in indices]
        )
        member_clusters = np.repeat(np.arange(len(labels)), sizes)

        def count_members(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for (_, full_block), keys in zip(unpack_blocks(batch), batch["keys"]):
                    block = full_block.only(members)
                    item_clusters = member_clusters[block.places_in(members)][
                        block.codes
                    ]
                    cells, totals = np.unique(
                        block.rows * len(labels) + item_clusters, return_counts=True
                    )
                    row_idx, cluster_idx = np.divmod(cells, len(labels))
                    columns = [
                        labels.take(cluster_idx),
                        keys.values.take(row_idx),
                        totals,
                        sizes[cluster_idx],
                    ]
                    if len(cells):
                        yield pa.record_batch(
                            columns, ["cluster", "feature", "total", "size"]
                        )

        zero_centroid_rows = [
            (label, None, 0, len(indices))
            for label, indices in centroids.items()
            if not self.shared[indices].any()
        ]
        totals_df = self.counter.blocks.mapInArrow(count_members, schema)
        return totals_df.union(create_local_df(self.spark, zero_centroid_rows, schema))

    def _leave_out(self, entities: set) -> None:
        keep_mask = np.array([entity not in entities for entity in self.entities])
        self.entities = list(compress(self.entities, keep_mask))
        self.shared = self.shared[keep_mask][:, keep_mask]

    def _measure(self, centroids: Membership) -> tuple[np.ndarray, np.ndarray]:
        dots = np.array(
            [self.shared[indices].sum(axis=0) for indices in centroids.values()]
        )
        clusters = Clusters(
            labels=list(centroids),
            label_type=self.label_type,
            sizes=[len(indices) for indices in centroids.values()],
            squares=[
                sum(dot[indices].tolist())
                for dot, indices in zip(dots, centroids.values())
            ],
        )
        return clusters.measure(self.shared.diagonal(), dots)

    def _step(
        self, current: Membership, is_first: bool
    ) -> tuple[Membership, IterationStats]:
        nearest, distances = self._measure(current)
        assigned = {
            label: np.flatnonzero(nearest == idx) for idx, label in enumerate(current)
        }
        num_unchanged = sum(
            len(np.intersect1d(assigned[label], current[label])) for label in current
        )
        updated = {
            label: indices for label, indices in assigned.items() if len(indices)
        }
        num_moved = len(nearest) - (0 if is_first else num_unchanged)
        return updated, IterationStats(
            num_moved, len(updated), float(distances.min(axis=1).sum())
        )


def _collect_entities_if_small(entities: DataFrame) -> list | None:
    rows = collect_rows(entities, math.isqrt(max_model_cells(entities.sparkSession)))
    return None if rows is None else [entity for (entity,) in rows]
