"""Summarise binary vectors as fixed-size, mergeable HyperLogLog sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.scaling.joins import self_cross_join

# Sketches with 2**14 registers have a standard error of 0.8%. A distance combines three estimates,
# so it needs 2**16 registers to keep the same margin within a 5% error bound.
COUNT_PRECISION = 14
DISTANCE_PRECISION = 16


def sketch_features(df: DataFrame, keys: list[str], precision: int) -> DataFrame:
    """Build one `sketch` of the distinct `feature` values for each combination of keys."""
    return df.groupBy(*keys).agg(F.hll_sketch_agg("feature", precision).alias("sketch"))


def estimate_features(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """Merge sketches by `keys` and return the approximate distinct feature count as `estimate`."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches.groupBy(*keys).agg(estimate.alias("estimate"))


def estimate_distances(sketches: DataFrame) -> DataFrame:
    """Estimate pairwise Hamming distances from `entity, sketch` rows.

    Returns `entity_a, entity_b, distance` for all `entity_a < entity_b`.
    """
    with_sizes = sketches.withColumn("size", F.hll_sketch_estimate("sketch"))
    a, b = F.col("size_a"), F.col("size_b")
    union_size = F.hll_sketch_estimate(F.hll_union("sketch_a", "sketch_b"))
    distance = F.least(F.greatest(2 * union_size - a - b, F.abs(a - b)), a + b)
    pairs = self_cross_join(with_sizes, "entity").where(
        F.col("entity_a") < F.col("entity_b")
    )
    return pairs.select("entity_a", "entity_b", distance.alias("distance"))
