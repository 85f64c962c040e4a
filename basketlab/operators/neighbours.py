"""Count binary vectors within Hamming distance 2 of each other without pairwise comparisons.

Two sets are within distance 2 only if deleting up to two features makes them equal. The counts are
therefore computed by enumerating each distinct set's deletions and aggregating over equal subsets.
A set is identified by the 128-bit XOR of its feature hashes, so a deletion costs one more XOR.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlab.scaling.joins import salted_join
from basketlab.scaling.limits import max_local_rows
from basketlab.scaling.storage import materialize

SET_HASH_COLUMNS = ["high", "low"]
SUBSET_HASH_COLUMNS = ["sub_high", "sub_low"]
FILTER_WORDS_PER_SET = 2


def neighbour_counts(points: DataFrame) -> DataFrame:
    """Count each point's neighbours at distances 0, 1 and 2, excluding the point itself.

    Takes `entity, features` and returns `entity, at_0, at_1, at_2`.
    """
    hashed = points.select(
        "entity", *(_feature_hashes(half) for half in SET_HASH_COLUMNS)
    )
    members = materialize(
        hashed.withColumns({half: _xor_hashes(f"{half}s") for half in SET_HASH_COLUMNS})
    )
    hashes = (F.first(f"{half}s").alias(f"{half}s") for half in SET_HASH_COLUMNS)
    sets = materialize(
        members.groupBy(*SET_HASH_COLUMNS).agg(F.count("*").alias("weight"), *hashes)
    )
    subset_weights = sets.select(*SET_HASH_COLUMNS, "weight").toDF(
        *SUBSET_HASH_COLUMNS, "sub_weight"
    )

    exact_matches = _neighbour_contributions(
        sets, (SET_HASH_COLUMNS, 0, F.col("weight") - 1)
    )
    contributions = exact_matches.union(
        _count_one_deletion_neighbours(sets, subset_weights)
    )
    contributions = contributions.union(
        _count_two_deletion_neighbours(sets, subset_weights)
    )
    sums_by_distance = (
        F.sum(F.when(F.col("distance") == n, F.col("points")).otherwise(0)).alias(
            f"at_{n}"
        )
        for n in range(3)
    )
    counts = contributions.groupBy(*SET_HASH_COLUMNS).agg(*sums_by_distance)
    entity_counts = salted_join(
        members.select("entity", *SET_HASH_COLUMNS), counts, SET_HASH_COLUMNS, "left"
    )
    return entity_counts.drop(*SET_HASH_COLUMNS).fillna(0, ["at_0", "at_1", "at_2"])


def _count_one_deletion_neighbours(
    sets: DataFrame, subset_weights: DataFrame
) -> DataFrame:
    """Count the neighbours found by deleting one feature.

    A set is at distance 1 from the resulting subset, and 2 from other sets that produce it.
    """
    deletions = _add_subset_hashes(_explode_positions(sets), "first")
    # Each window partition holds the subset itself and at most one superset per feature,
    # regardless of how many points share those sets.
    subset_window = Window.partitionBy(*SUBSET_HASH_COLUMNS)
    matches = deletions.unionByName(
        subset_weights, allowMissingColumns=True
    ).withColumns(
        {
            "above": F.sum("weight").over(subset_window),
            "sub_weight": F.sum("sub_weight").over(subset_window),
        }
    )
    return _neighbour_contributions(
        matches.dropna(subset="weight"),
        (SET_HASH_COLUMNS, 1, F.col("sub_weight")),
        (SUBSET_HASH_COLUMNS, 1, F.when(F.isnotnull("sub_weight"), F.col("weight"))),
        (SET_HASH_COLUMNS, 2, F.col("above") - F.col("weight")),
    )


def _count_two_deletion_neighbours(
    sets: DataFrame, subset_weights: DataFrame
) -> DataFrame:
    """Count the neighbours at distance 2 found by deleting two features."""
    second_position = F.explode(F.sequence(F.lit(0), F.col("first") - 1))
    position_pairs = (
        _explode_positions(sets)
        .where(F.col("first") > 0)
        .withColumn("second", second_position)
    )
    matches = _apply_bloom_filter(
        _add_subset_hashes(position_pairs, "first", "second"), sets
    ).join(subset_weights, SUBSET_HASH_COLUMNS)
    return _neighbour_contributions(
        matches,
        (SET_HASH_COLUMNS, 2, F.col("sub_weight")),
        (SUBSET_HASH_COLUMNS, 2, F.col("weight")),
    )


def _apply_bloom_filter(deletions: DataFrame, sets: DataFrame) -> DataFrame:
    """Drop most subsets that have no match in `sets` before the shuffle.

    The Bloom filter's size is capped at the broadcast limit. Once the sets outgrow it, more false
    positives reach the join, but there are never false negatives.
    """
    num_words = min(
        max_local_rows(sets.sparkSession), sets.count() * FILTER_WORDS_PER_SET
    )
    if num_words == 0:
        return deletions
    by_word = sets.groupBy(F.pmod("high", num_words).alias("word"))
    bloom_filter = F.broadcast(by_word.agg(F.bit_or(_bloom_mask("low")).alias("bits")))
    probed = deletions.withColumn("word", F.pmod("sub_high", num_words)).join(
        bloom_filter, "word"
    )
    return probed.where(F.bitwise_not("bits").bitwiseAND(_bloom_mask("sub_low")) == 0)


def _bloom_mask(hash_column: str) -> Column:
    bit_positions = (
        F.pmod(F.shiftright(hash_column, shift), 64).cast("int") for shift in (0, 6)
    )
    first, second = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for pos in bit_positions
    )
    return first.bitwiseOR(second)


def _feature_hashes(half: str) -> Column:
    salt = F.lit(SET_HASH_COLUMNS.index(half))
    return F.transform("features", lambda feature: F.xxhash64(salt, feature)).alias(
        f"{half}s"
    )


def _xor_hashes(hashes: str) -> Column:
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x))


def _explode_positions(sets: DataFrame) -> DataFrame:
    return sets.select("*", F.posexplode("highs").alias("first", "_"))


def _add_subset_hashes(sets: DataFrame, *position_columns: str) -> DataFrame:
    """Pair each set with the hash of the subset left by deleting the given feature positions."""
    subset_hashes = []
    for half, name in zip(SET_HASH_COLUMNS, SUBSET_HASH_COLUMNS):
        subset_hash = F.col(half)
        for position in position_columns:
            subset_hash = subset_hash.bitwiseXOR(F.get(f"{half}s", position))
        subset_hashes.append(subset_hash.alias(name))
    return sets.select(*SET_HASH_COLUMNS, "weight", *subset_hashes)


def _neighbour_contributions(
    matches: DataFrame, *contributions: tuple[list[str], int, Column]
) -> DataFrame:
    """Return a `high, low, distance, points` row for each positive contribution of each match.

    A contribution is a tuple of the target set's hash columns, the distance and the point count.
    """
    struct_type = "struct<high long, low long, distance int, points long>"
    entries = (
        F.struct(*hash_columns, F.lit(distance), count).cast(struct_type)
        for hash_columns, distance, count in contributions
    )
    return matches.select(F.inline(F.array(*entries))).where(F.col("points") > 0)
