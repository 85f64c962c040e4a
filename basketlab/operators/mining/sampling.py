"""Sampling for estimating itemset support within a given error bound."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum probability that a single itemset's support estimate falls outside the error bound.
FAILURE_PROBABILITY = 1e-10
HASH_RANGE = 2**62


def sample_size(error: float) -> int:
    """Return the sample size needed to estimate support within `error` (Hoeffding's bound)."""
    if not 0 < error < 1:
        raise ValueError(f"error must be above 0 and below 1, got {error}")
    return math.ceil(math.log(2 / FAILURE_PROBABILITY) / (2 * error**2))


def sample_with_error_bound(
    df: DataFrame, key_col: str, population_size: int, error: float, seed: int = 0
) -> DataFrame:
    """Sample enough of the `population_size` keys to estimate support within `error`.

    The sample size does not grow with the data, and small inputs are returned unchanged. Sampling
    hashes the key, so it is deterministic and duplicate rows are kept or dropped together.
    """
    target_size = sample_size(error)
    if population_size <= target_size:
        return df
    key_hash = F.pmod(F.xxhash64(key_col, F.lit(seed)), F.lit(HASH_RANGE))
    return df.where(key_hash < HASH_RANGE * target_size // population_size)
