"""Average-linkage hierarchical clustering of the items in a basket table."""

from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame

from basketlab.operators.clustering.overlap import OverlapSpace
from basketlab.scaling.limits import MAX_MODEL_CELLS, create_local_df


def build_dendrogram(
    baskets: DataFrame, candidates: DataFrame | None = None
) -> DataFrame:
    """Return the full item dendrogram as one `step, group_a, group_b, distance, size` row per merge.

    Groups are labelled by their smallest item and merged by mean pairwise item distance, compared
    exactly. Spark computes the item distance matrix in one scan of the baskets. Merging only reads
    that matrix, whose size does not depend on the number of baskets.
    """
    space = OverlapSpace.of_items(baskets, candidates)
    if space is None:
        raise ValueError(
            f"too many items for a hierarchy; list fewer or raise {MAX_MODEL_CELLS}"
        )
    labels = list(space.entities)
    sums = space.distances()
    sizes = np.ones(len(labels), np.int64)
    merges = []
    while len(labels) > 1:
        distance, a, b = _find_nearest_groups(sums, sizes)
        sizes[a] += sizes[b]
        merges.append(
            (len(merges) + 1, labels[a], labels.pop(b), float(distance), int(sizes[a]))
        )
        sums[a] = sums[:, a] = sums[a] + sums[b]
        sizes = np.delete(sizes, b)
        sums = np.delete(np.delete(sums, b, 0), b, 1)
    label_type = space.label_type
    schema = f"step int, group_a {label_type}, group_b {label_type}, distance double, size long"
    return create_local_df(baskets.sparkSession, merges, schema)


def _find_nearest_groups(
    sums: np.ndarray, sizes: np.ndarray
) -> tuple[Fraction, int, int]:
    pair_counts = np.outer(sizes, sizes)
    means = np.where(np.tri(len(sizes), dtype=bool), np.inf, sums / pair_counts)
    near_min = means <= means.min() * (1 + 1e-12)
    _, first_indices = np.unique(
        [sums[near_min], pair_counts[near_min]], axis=1, return_index=True
    )
    candidates = np.argwhere(near_min)[first_indices]
    return min(
        (Fraction(int(sums[a, b]), int(pair_counts[a, b])), a, b) for a, b in candidates
    )
