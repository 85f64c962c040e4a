"""The cube method for balanced sampling (Deville and Tillé, 2004), vectorized across strata.

Each unit has a size and an inclusion probability. Probabilities are rounded to 0 or 1 while keeping
two totals per stratum close to their expected values: the unit count and the total size.
"""

import numpy as np

from basketlab.llm.support.tasks import places_in, runs, mix64

MAX_LANDING_UNITS = 8
TOLERANCE = 1e-9


def run_flight_phase(
    strata: np.ndarray, sizes: np.ndarray, probs: np.ndarray, random_keys: np.ndarray
) -> np.ndarray:
    """Round all but a few probabilities per stratum to 0 or 1, preserving both totals.

    Each triple of undecided units has a direction that satisfies both balancing constraints. The
    triple steps forward or backward along it until one probability reaches 0 or 1, with the sign
    chosen randomly so that expected values are unchanged. Units in the same stratum must be
    contiguous, and `random_keys` holds one random number per unit.
    """
    probs = _snap_probabilities(probs)
    while len(triples := _find_undecided_triples(strata, probs)):
        random_keys = mix64(random_keys)
        current = probs[triples]
        direction = np.cross(sizes[triples], np.ones(3))
        direction[~direction.any(axis=1)] = (1, -1, 0)
        forward_step = _max_step_size(current, direction)
        backward_step = _max_step_size(current, -direction)
        is_forward = random_keys[triples[:, 0]] / 2.0**64 < backward_step / (
            forward_step + backward_step
        )
        probs[triples] = _snap_probabilities(
            current
            + np.where(is_forward, forward_step, -backward_step)[:, None] * direction
        )
    return probs


def run_landing_phase(
    strata: np.ndarray, sizes: np.ndarray, probs: np.ndarray
) -> np.ndarray:
    """Round the units left undecided by `run_flight_phase`, using exhaustive search per stratum.

    Among the roundings with a count error below two, choose the one with the smallest size error.
    """
    units, counts = _find_undecided_units(strata, probs)
    indices = (np.repeat(np.arange(len(counts)), counts), places_in(counts))
    ones, weights, expected = np.zeros((3, len(counts), MAX_LANDING_UNITS))
    ones[indices], weights[indices], expected[indices] = 1, sizes[units], probs[units]
    vertices = (
        np.arange(2**MAX_LANDING_UNITS)[:, None] >> np.arange(MAX_LANDING_UNITS) & 1
    )
    count_errors, size_errors = (
        np.abs(values @ vertices.T - (values * expected).sum(axis=1, keepdims=True))
        for values in (ones, weights)
    )
    rounded = probs.copy()
    rounded[units] = vertices[
        np.where(count_errors < 2, size_errors, np.inf).argmin(axis=1)
    ][indices]
    return rounded


def _snap_probabilities(probs: np.ndarray) -> np.ndarray:
    return np.where(np.abs(probs - probs.round()) < TOLERANCE, probs.round(), probs)


def _find_undecided_units(
    strata: np.ndarray, probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of undecided units and their count in each stratum that has any."""
    units = np.flatnonzero((probs > 0) & (probs < 1))
    return units, runs(strata[units])[1]


def _find_undecided_triples(strata: np.ndarray, probs: np.ndarray) -> np.ndarray:
    """Return disjoint triples of undecided units within each stratum still in the flight phase."""
    units, counts = _find_undecided_units(strata, probs)
    active_counts = np.where(counts > MAX_LANDING_UNITS, counts - counts % 3, 0)
    return units[places_in(counts) < np.repeat(active_counts, counts)].reshape(-1, 3)


def _max_step_size(probs: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return the largest step along `direction` that keeps each row within the unit cube."""
    boundary_distances = np.where(direction > 0, 1 - probs, probs)
    with np.errstate(divide="ignore"):
        return (boundary_distances / np.abs(direction)).min(axis=1)
