"""Deterministically shuffle rows into equal shards, using a Feistel permutation of row indices."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.llm.support.columns import let
from basketlab.scaling.ordering import add_row_index

FEISTEL_DOUBLE_ROUNDS = 3


def assign_shards(
    df: DataFrame,
    num_shards: int,
    seed: int = 0,
    order: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Assign each row a zero-based `shard` and a contiguous `slot` in it, using a seeded shuffle.

    Rows are indexed by `order`, by default `doc_id` and a hash of `text`, and the indices are
    permuted. Position p maps to slot `p div num_shards` of shard `p mod num_shards`, so shard sizes
    differ by at most one row, and the result does not depend on how the input is partitioned.

    Nulls sort first. Ties, such as duplicate rows, are broken arbitrarily. Text length is ignored,
    and empty input gives empty output. Existing `shard` and `slot` columns are replaced, and all
    other columns are preserved.
    """
    if num_shards < 1:
        raise ValueError(f"shards must be at least 1, got {num_shards}")
    order = order or ["doc_id", F.xxhash64("text")]
    packed = df.drop("shard", "slot").select(
        F.struct("*").alias("row"), F.struct(*order).alias("order")
    )
    indexed = add_row_index(packed, "order", "number")
    position = permute_index(F.col("number"), indexed.count(), seed)
    return indexed.select("row", position.alias("place")).select(
        "row.*",
        (F.col("place") % num_shards).cast("int").alias("shard"),
        _integer_divide(F.col("place"), num_shards).alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write `assign_shards` output to a new Parquet directory, partitioned by shard, sorted by slot.

    A large shard is written by multiple tasks, with one contiguous range of slots per file.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def permute_index(index: Column, num_rows: int, seed: int = 0) -> Column:
    """Map `index` through a seeded permutation of 0 to `num_rows` - 1.

    The Feistel network permutes the cells of the smallest nearly square grid that holds all rows.
    Out-of-range results are permuted again (cycle walking). No unused cell is visited twice, so
    their count bounds the iterations, and fewer than one in sqrt(`num_rows`) rows needs any.
    """
    width = math.isqrt(max(num_rows - 1, 0)) + 1
    height = max(-(-num_rows // width), 1)

    def apply_double_round(cell: Column, round_number: Column) -> Column:
        y = (
            cell[0]
            + F.pmod(F.xxhash64(F.lit(seed), round_number, cell[1]), F.lit(height))
        ) % height
        x = (
            cell[1] + F.pmod(F.xxhash64(F.lit(seed), -round_number, y), F.lit(width))
        ) % width
        return F.array(y, x)

    def permute(value: Column) -> Column:
        cell = F.array(_integer_divide(value, width), value % width)
        rounds = F.sequence(F.lit(1), F.lit(FEISTEL_DOUBLE_ROUNDS))
        return F.aggregate(
            rounds, cell, apply_double_round, lambda acc: acc[0] * width + acc[1]
        )

    def cycle_walk(value: Column) -> Column:
        steps = F.array_repeat(F.lit(0), width * height - num_rows)
        in_range_index = F.aggregate(
            steps,
            value,
            lambda acc, _: F.when(acc < num_rows, acc).otherwise(permute(acc)),
        )
        return F.when(value < num_rows, value).otherwise(in_range_index)

    return let(permute(index.cast("long")), cycle_walk)


def _integer_divide(value: Column, divisor: int) -> Column:
    return F.call_function("div", value, F.lit(divisor))
