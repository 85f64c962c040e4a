"""Spark expressions for SimHash fingerprints and pigeonhole blocking of near-duplicates."""

from collections.abc import Iterator
from itertools import combinations
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FINGERPRINT_BITS = 64
WORDS_PER_PART = 32_000
EVERY_16TH_BIT = 0x0001_0001_0001_0001
EVERY_32ND_BIT = 0x0000_0001_0000_0001
LOW_16_OF_32_BITS = 0x0000_FFFF_0000_FFFF
# Approximate cost of shuffling and sorting one row, measured in fingerprint comparisons.
COMPARISONS_PER_ROW = 100


def compute_fingerprints(lines: DataFrame) -> DataFrame:
    """Compute `node, fingerprint` from `node, text` rows with words separated by single spaces.

    Each bit is the majority bit of the distinct word hashes. Bits are counted with plain sums in
    generated code, each packing four 16-bit counters. To avoid overflow, lines with many distinct
    words are split into parts, whose counts are added in 32-bit counters before taking the majority.
    """
    distinct_words = F.array_distinct(F.split("text", " "))
    word_hashes = lines.select(
        "node", F.posexplode(distinct_words).alias("place", "word")
    ).selectExpr(
        "node", f"place div {WORDS_PER_PART} AS part", "xxhash64(word) AS hash"
    )
    bit_counts = (
        F.expr(f"sum(hash >> {bit} & {EVERY_16TH_BIT}) AS votes_{bit}")
        for bit in range(16)
    )
    partial_counts = word_hashes.groupBy("node", "part").agg(
        F.count("*").alias("voters"), *bit_counts
    )
    totals = (
        F.expr(
            f"sum(votes_{bit % 16} >> {bit & 16} & {LOW_16_OF_32_BITS}) AS total_{bit}"
        )
        for bit in range(32)
    )
    # Bias each counter so bit 30 is set exactly when its count exceeds half the distinct words.
    bias = F.expr(f"({2**30 - 1} - sum(voters) div 2) * {EVERY_32ND_BIT} AS lead")
    majority_bits = (
        f"(total_{bit} + lead >> 30 & {EVERY_32ND_BIT}) << {bit}" for bit in range(32)
    )
    line_counts = partial_counts.groupBy("node").agg(bias, *totals)
    return line_counts.select(
        "node", F.expr(" | ".join(majority_bits)).alias("fingerprint")
    )


def within_distance(distance: int, a: Column, b: Column) -> Column:
    """Check whether the Hamming distance between two fingerprints is at most `distance`."""
    return F.bit_count(a.bitwiseXOR(b)) <= distance


def block_masks(distance: int, num_rows: int) -> list[int]:
    """Return bitmasks such that fingerprints within `distance` match under at least one of them.

    With the bits split into b blocks, at least b - `distance` blocks are identical. More blocks mean
    more masks but fewer random collisions per mask, so b is chosen based on `num_rows`
    (Manku, Jain and Das Sarma, 2007). This affects only the cost, not which pairs are found.
    """

    def estimate_cost(num_blocks: int) -> float:
        expected_collisions = num_rows / 2 ** (
            FINGERPRINT_BITS * (num_blocks - distance) / num_blocks
        )
        return comb(num_blocks, distance) * (COMPARISONS_PER_ROW + expected_collisions)

    num_blocks = min(range(distance + 1, FINGERPRINT_BITS + 1), key=estimate_cost)
    return list(_generate_masks(num_blocks, num_blocks - distance))


def _generate_masks(num_blocks: int, blocks_per_mask: int) -> Iterator[int]:
    for block_indices in combinations(range(num_blocks), blocks_per_mask):
        mask = sum(
            2**bit
            for bit in range(FINGERPRINT_BITS)
            if bit * num_blocks // FINGERPRINT_BITS in block_indices
        )
        yield (
            mask - 2**FINGERPRINT_BITS if mask >= 2 ** (FINGERPRINT_BITS - 1) else mask
        )


def with_buckets(df: DataFrame, masks: list[int]) -> DataFrame:
    """Explode each row once per mask, adding the hash of its masked `fingerprint` as `bucket`."""
    bucket_keys = (
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)) for mask in masks
    )
    return df.withColumn("bucket", F.explode(F.array(*bucket_keys)))
