"""Exact squared distances from binary points to cluster centroids.

Ties are common on binary data, so integer arithmetic is used until the last step. For a cluster
of `n` members, of which `total[f]` have feature `f`, and a point with `z` features whose totals
sum to `dot`:

    distance = (n^2 * z - 2 * n * dot + sum(total^2)) / n^2
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.functions.values import exact_product, get_column_type
from basketlab.operators.clustering.space import MAX_CLUSTERS, argmin_with_margin
from basketlab.scaling.limits import collect_rows_or_raise

# Distances within this tolerance, relative to the squared norms, are compared as integers.
FLOAT_PRECISION = 1e-12


@dataclass(frozen=True)
class Clusters:
    """Sorted cluster labels, with each cluster's size and sum of squared feature totals."""

    labels: list
    label_type: str
    sizes: list[int]
    squares: list[int]

    @classmethod
    def of(cls, centroids: DataFrame) -> "Clusters":
        """Summarise a table of binary centroids."""
        summary = centroids.groupBy("cluster").agg(
            F.max("size"), F.sum(exact_product("total", "total"))
        )
        rows = sorted(collect_rows_or_raise(summary, MAX_CLUSTERS, "clusters"))
        return cls(
            labels=[label for label, _, _ in rows],
            label_type=get_column_type(centroids, "cluster"),
            sizes=[size for _, size, _ in rows],
            squares=[int(square_sum) for _, _, square_sum in rows],
        )

    def measure(
        self, feature_counts: np.ndarray, dot_products: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest cluster index and its squared distances to all clusters.

        Exact ties go to the first cluster. `feature_counts` holds each point's `z`, and
        `dot_products` has one row per cluster and one column per point.
        """
        n = np.array(self.sizes, np.float64)[:, None]
        square_sums = np.array(self.squares, np.float64)[:, None]
        distances = np.maximum(
            n * n * feature_counts - 2 * n * dot_products + square_sums, 0
        ) / (n * n)
        margin = FLOAT_PRECISION * (feature_counts + (square_sums / (n * n)).max())
        nearest, near_ties = argmin_with_margin(distances, margin)
        if len(near_ties):
            nearest[near_ties] = self._exactly_nearest(dot_products[:, near_ties])
        return nearest, distances.T

    def _exactly_nearest(self, dot_products: np.ndarray) -> np.ndarray:
        n = np.array(self.sizes, object)
        square_sums = np.array(self.squares, object)
        to_common_denominator = math.lcm(*n) ** 2 // (n * n)
        int_dot_products = dot_products.T.astype(np.int64).astype(object)
        return (
            (square_sums - 2 * n * int_dot_products) * to_common_denominator
        ).argmin(axis=1)


def sum_of_squares(totals: np.ndarray) -> int:
    """Return the exact sum of squared counts, without 64-bit overflow."""
    values, counts = np.unique(totals, return_counts=True)
    return sum(int(value) ** 2 * int(count) for value, count in zip(values, counts))
