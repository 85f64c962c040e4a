"""Gaussian mixtures fitted by expectation-maximisation. Each pass computes moments in one scan."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from basketlab.functions.values import get_column_type
from basketlab.operators.clustering.dense import DenseSpace
from basketlab.operators.clustering.quick import quick_kmeans
from basketlab.scaling.batches import lists_to_matrix, matrix_to_lists
from basketlab.scaling.limits import create_local_df

# Added to every variance so that identical points cannot produce a singular covariance matrix.
VARIANCE_FLOOR = 0.01
# The model has converged once another pass would improve the mean log-likelihood by less than this.
TOLERANCE = 2e-3
MAX_PASSES = 300
NEGLIGIBLE_MASS = 1e-9


@dataclass(frozen=True)
class GaussianMixture:
    """A mixture model with a weight, a mean and a covariance matrix for each component."""

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    def memberships(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's posterior component probabilities and its log density."""
        variances, eigvecs = np.linalg.eigh(self.covariances)
        log_coeffs = (
            np.log(self.weights) - np.log(2 * np.pi * variances).sum(axis=1) / 2
        )
        whitening = eigvecs / np.sqrt(variances)[:, None]
        sq_dists = [
            np.square((matrix - m) @ w).sum(axis=1)
            for m, w in zip(self.means, whitening)
        ]
        log_probs = log_coeffs - np.transpose(sq_dists) / 2
        max_log_probs = log_probs.max(axis=1, keepdims=True)
        scaled_probs = np.exp(log_probs - max_log_probs)
        totals = scaled_probs.sum(axis=1, keepdims=True)
        return scaled_probs / totals, (max_log_probs + np.log(totals))[:, 0]

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return `component, weight, mean, covariance`, with the covariance flattened row-major."""
        columns = self.weights, self.means, map(np.ravel, self.covariances)
        schema = (
            "component int, weight double, mean array<double>, covariance array<double>"
        )
        return create_local_df(
            spark, list(zip(range(len(self.means)), *columns)), schema
        ).coalesce(1)


def fit_gaussian_mixture(points: DataFrame, k: int, seed: int = 0) -> GaussianMixture:
    """Fit at most `k` Gaussians to all `entity, vector` points, using k-means initialisation."""
    means = quick_kmeans(points, k, seed).run.current.means
    if not len(means):
        return GaussianMixture(np.zeros(0), np.zeros((0, 0)), np.zeros((0, 0, 0)))
    init_covs = np.tile(VARIANCE_FLOOR * np.eye(means.shape[1]), (len(means), 1, 1))
    with DenseSpace(points) as space:
        _, model = _run_em_step(
            space,
            GaussianMixture(np.full(len(means), 1 / len(means)), means, init_covs),
        )
        log_likelihood, next_model = _run_em_step(space, model)
        for _ in range(MAX_PASSES):
            next_log_likelihood, updated_model = _run_em_step(space, next_model)
            if next_log_likelihood - log_likelihood < TOLERANCE:
                break
            model, log_likelihood, next_model = (
                next_model,
                next_log_likelihood,
                updated_model,
            )
        return model


def assign_memberships(points: DataFrame, model: GaussianMixture) -> DataFrame:
    """Return `entity, probabilities` and the most probable `component` (the first on ties)."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probs, _ = model.memberships(lists_to_matrix(batch["vector"]))
            columns = [
                batch["entity"],
                matrix_to_lists(probs),
                probs.argmax(1).astype(np.int32),
            ]
            yield pa.record_batch(columns, ["entity", "probabilities", "component"])

    schema = f"entity {get_column_type(points, 'entity')}, probabilities array<double>, component int"
    return points.select("entity", "vector").mapInArrow(assign, schema)


def _run_em_step(
    space: DenseSpace, model: GaussianMixture
) -> tuple[float, GaussianMixture]:
    """Run one EM step, returning the mean log-likelihood under `model` and the updated model."""
    k, dim = model.means.shape

    def compute_moments(matrix: np.ndarray) -> np.ndarray:
        # Centre on each component's mean to avoid precision loss with large coordinates. With a
        # leading 1 in each row, one matrix product gives the zeroth, first and second moments.
        probs, log_densities = model.memberships(matrix)
        offsets = (
            np.column_stack([np.ones(len(matrix)), matrix - mean])
            for mean in model.means
        )
        moments = [(rows.T * weights) @ rows for rows, weights in zip(offsets, probs.T)]
        return np.append(log_densities.sum(), moments)

    stats = space.sum_over_points(compute_moments, 1 + k * (dim + 1) ** 2)
    moments = stats[1:].reshape(k, dim + 1, dim + 1)
    has_mass = moments[:, 0, 0] > NEGLIGIBLE_MASS
    masses = moments[has_mass, 0, 0]
    averages = moments[has_mass] / masses[:, None, None]
    shifts = averages[:, 0, 1:]
    variances, eigvecs = np.linalg.eigh(
        averages[:, 1:, 1:] - shifts[:, :, None] * shifts[:, None]
    )
    # Add a rounding margin so the variance floor still holds after reconstructing the matrix.
    floor = VARIANCE_FLOOR + 1e-13 * (1 + variances.max(axis=1, keepdims=True))
    regularized_covs = (
        eigvecs * (np.maximum(variances, 0) + floor)[:, None] @ eigvecs.mT
    )
    means = model.means[has_mass] + shifts
    covariances = (regularized_covs + regularized_covs.mT) / 2
    return stats[0] / masses.sum(), GaussianMixture(
        masses / masses.sum(), means, covariances
    )
