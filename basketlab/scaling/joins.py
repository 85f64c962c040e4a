"""Equi-joins that handle skewed join keys on the larger side."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.functions.values import nested_literal
from basketlab.scaling.limits import is_broadcastable
from basketlab.scaling.ordering import add_row_index
from basketlab.scaling.storage import materialize

MAX_HOT_KEYS = 200
MAX_TRACKED_KEYS = 3_000
MIN_ROWS_PER_SPLIT = 1_000


def salted_join(
    facts: DataFrame, table: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join `facts` to `table`, salting each hot key in `facts` to spread it across tasks.

    A fixed-size sketch detects, in one pass, the keys that would overload a shuffle partition.
    Only the rows of `table` with those keys are replicated. The salt hashes the fact row and its
    partition ID, which spreads out even duplicate rows and stays deterministic across task
    retries. `facts` is read twice. `how` must not preserve unmatched rows of `table`.
    """
    splits = _hot_key_splits(facts, keys)
    if not splits:
        return facts.join(table, keys, how)
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(facts.schema[key].dataType) for key in keys)
    )
    splits_by_hash = F.map_from_arrays(
        nested_literal(list(splits), "array<long>"),
        nested_literal(list(splits.values()), "array<long>"),
    )
    num_salts = F.coalesce(F.try_element_at(splits_by_hash, key_hash), F.lit(1))
    hashable_cols = [
        name
        for name, dtype in facts.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    row_hash = F.xxhash64(*hashable_cols, F.spark_partition_id())
    salted = facts.withColumn(
        "_salt", F.when(num_salts > 1, F.pmod(row_hash, num_salts)).otherwise(0)
    )
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    facts: DataFrame, table: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Broadcast join to a lookup table, falling back to a salted join if it is too large.

    The size check scans `table` first, so it should be materialized or cheap to compute.
    """
    return choose_join_strategy(table)(facts, table, keys, how)


def choose_join_strategy(
    table: DataFrame,
) -> Callable[[DataFrame, DataFrame, list[str], str], DataFrame]:
    """Check the size of `table` once and return a join function for it or any subset of it."""
    return _broadcast_join if is_broadcastable(table) else salted_join


def _broadcast_join(
    facts: DataFrame, table: DataFrame, keys: list[str], how: str
) -> DataFrame:
    return facts.join(F.broadcast(table), keys, how)


def stored_join(
    facts: DataFrame, table: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join expensive `facts`, evaluated once, to a materialized table that grows with the data.

    Broadcast `table` if it fits the limits. Otherwise, materialize `facts` and use a salted join.
    """
    if is_broadcastable(table):
        return _broadcast_join(facts, table, keys, how)
    return salted_join(materialize(facts), table, keys, how)


def self_cross_join(df: DataFrame, key: str) -> DataFrame:
    """Pair each row with every other row, suffixing the columns with `_a` and `_b`.

    Use only for pairwise matrix outputs, on input with one row per `key`. Both the cost and the
    output are quadratic in the row count. An equi-join on row indices distributes the work evenly
    and avoids an unchecked broadcast.
    """
    indexed = add_row_index(df, key, "_row")
    left, right = (
        indexed.withColumnsRenamed({name: name + suffix for name in indexed.columns})
        for suffix in ("_a", "_b")
    )
    other_indices = F.array_remove(
        F.sequence(F.lit(0), F.lit(indexed.count() - 1)), F.col("_row_a")
    )
    pairs = left.withColumn("_row_b", F.explode(other_indices))
    return pairs.join(right, "_row_b").drop("_row_a", "_row_b")


def repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small input by `key` across all shuffle partitions ahead of a fan-out.

    Without an explicit partition count, Spark would coalesce such a small shuffle into a few tasks.
    """
    return df.repartition(_get_shuffle_partitions(df), key)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _hot_key_splits(facts: DataFrame, keys: list[str]) -> dict[int, int]:
    """Map the hash of each hot key to its number of salt buckets."""
    row_count, top_keys = (
        facts.select(F.xxhash64(*keys).alias("key"))
        .agg(
            F.count("*"),
            F.expr(f"approx_top_k(key, {MAX_HOT_KEYS}, {MAX_TRACKED_KEYS})"),
        )
        .first()
    )
    rows_per_partition = row_count / _get_shuffle_partitions(facts)
    split_size = max(rows_per_partition / 2, MIN_ROWS_PER_SPLIT)
    return {
        key: math.ceil(count / split_size)
        for key, count in top_keys or []
        if count > split_size
    }
