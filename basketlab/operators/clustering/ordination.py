"""Low-dimensional embedding of basket items using principal coordinates analysis (PCoA)."""

import numpy as np
from pyspark.sql import DataFrame

from basketlab.operators.clustering.overlap import OverlapSpace
from basketlab.scaling.limits import MAX_MODEL_CELLS, create_local_df

# Relative tolerance for comparing variances and magnitudes.
PRECISION = 1e-11


def compute_principal_coordinates(
    baskets: DataFrame, candidates: DataFrame | None = None, num_axes: int = 2
) -> DataFrame:
    """Return `entity, axis, score, explained` for each item on the leading principal axes.

    Axes are numbered from 1, and vectors are centred but not scaled. `explained` is the explained
    variance ratio. Each axis is oriented so that its largest-magnitude score is positive. An axis
    with zero variance is all zeros.

    Scores are derived from the items' dot products, which Spark computes in one scan, so no vector
    over all keys is ever materialized.
    """
    space = OverlapSpace.of_items(baskets, candidates)
    if space is None:
        raise ValueError(
            f"too many items for a map; list fewer or raise {MAX_MODEL_CELLS}"
        )
    scores, explained = _classical_mds(space.distances(), num_axes)
    rows = [
        (entity, axis + 1, scores[axis, idx], explained[axis])
        for idx, entity in enumerate(space.entities)
        for axis in range(num_axes)
    ]
    schema = f"entity {space.label_type}, axis int, score double, explained double"
    return create_local_df(baskets.sparkSession, rows, schema)


def _classical_mds(
    distances: np.ndarray, num_axes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return PCA scores and explained variance ratios via classical MDS on squared distances."""
    scores = np.zeros((num_axes, len(distances)))
    explained = np.zeros(num_axes)
    if not distances.any():
        return scores, explained
    centred = distances - distances.mean(axis=0)
    gram_matrix = (centred.mean(axis=1, keepdims=True) - centred) / 2
    eigvals, eigvecs = np.linalg.eigh(gram_matrix)
    first_identical_idx = distances.argmin(axis=1)
    for axis, eigval, eigvec in zip(range(num_axes), eigvals[::-1], eigvecs.T[::-1]):
        if eigval > PRECISION * gram_matrix.trace():
            coords = np.sqrt(eigval) * eigvec[first_identical_idx]
            max_abs_idx = np.argmax(
                np.abs(coords) >= np.abs(coords).max() * (1 - PRECISION)
            )
            scores[axis] = coords * np.sign(coords[max_abs_idx])
            explained[axis] = eigval / gram_matrix.trace()
    return scores, explained
