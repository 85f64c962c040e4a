"""Column expressions for dense vectors (numeric arrays) and binary vectors (feature sets)."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_blocked(points: DataFrame) -> bool:
    """Check whether the points use the blocked dense vector schema `entity, block, vector`."""
    return {"block", "vector"} <= set(points.columns)


def is_valid_vector(vector: Column | str, dim: int) -> Column:
    """Whether a list holds exactly `width` finite numbers. Never null."""
    # The NaN check also catches nulls: array_contains then returns null instead of false.
    all_numeric = ~F.array_contains(vector, math.nan)
    all_finite = (F.array_min(vector) > -math.inf) & (F.array_max(vector) < math.inf)
    return F.coalesce(
        (F.array_size(vector) == dim) & all_numeric & all_finite, F.lit(False)
    )


def dense_distance(a: Column | str, b: Column | str) -> Column:
    """Return the squared Euclidean distance between two arrays, or null if their lengths differ."""
    diffs = F.zip_with(a, b, lambda x, y: x.cast("double") - y.cast("double"))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)


def set_distance(a: Column | str, b: Column | str) -> Column:
    """Return the squared Euclidean distance between binary vectors (symmetric difference size)."""
    symmetric_diff_size = F.array_size(F.array_except(a, b)) + F.array_size(
        F.array_except(b, a)
    )
    return symmetric_diff_size.cast("long")
