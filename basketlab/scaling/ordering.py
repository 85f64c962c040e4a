"""Ranking and row numbering without moving a whole table into a single partition."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlab.scaling.limits import (
    collect_bounded,
    create_local_df,
    fits_broadcast_limits,
)
from basketlab.scaling.storage import materialize


def top_ranked(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the top `n` rows in the given order, with a 1-based `rank` as the first column."""
    if n < 0:
        raise ValueError(f"n must not be negative, got {n}")
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(rank.alias("rank"), "*")


def top_per_group(
    df: DataFrame, group_col: str, n: int, *order_by: Column | str
) -> DataFrame:
    """Return the top `n` rows of each group, with their `rank`.

    Spark applies the limit before and after the shuffle, so skewed groups are truncated map-side.
    """
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= n)


def assign_range_buckets(
    df: DataFrame, order_by: str, num_buckets: int
) -> tuple[Column, int]:
    """Return an expression assigning rows to roughly equal-sized buckets, and the total row count.

    Buckets are ranges of a numeric or time column, nulls first. One scan computes both results.
    """
    fractions = [i / num_buckets for i in range(num_buckets)]
    percentiles = F.percentile_approx(order_by, fractions, 100).cast("array<string>")
    row_count, starts = df.agg(F.count("*"), percentiles).first()
    bounds = (
        F.lit(start).cast(df.schema[order_by].dataType) for start in (starts or [])[1:]
    )
    return (
        sum(
            (F.when(F.col(order_by) > bound, 1).otherwise(0) for bound in bounds),
            F.lit(0),
        ),
        row_count,
    )


def split_by_range(df: DataFrame, order_by: str, num_buckets: int) -> list[DataFrame]:
    """Split `df` into one DataFrame per bucket from `assign_range_buckets`."""
    bucket, _ = assign_range_buckets(df, order_by, num_buckets)
    return [df.where(bucket == i) for i in range(num_buckets)]


def add_row_index(df: DataFrame, order_by: str, index_col: str) -> DataFrame:
    """Add a consecutive 0-based row index as `index_col`, ordered by the `order_by` column."""
    sorted_df = df.repartitionByRange(order_by).sortWithinPartitions(order_by)
    return add_row_index_by_run(
        sorted_df.withColumn("_range", F.spark_partition_id()), ["_range"], index_col
    )


def add_row_index_by_run(
    df: DataFrame, run_cols: list[str], index_col: str
) -> DataFrame:
    """Index rows that are already in sorted runs, such as file splits, without shuffling them.

    `run_cols` identify and order the runs and are dropped from the result. Each run must be
    contiguous within one partition. Only one row per run is sorted globally, which is no more
    than the metadata Spark holds to schedule the scan.
    """
    with_ids = materialize(df.withColumn("_serial", F.monotonically_increasing_id()))
    summary = with_ids.groupBy(*run_cols).agg(
        F.min("_serial").alias("_shift"), F.count("*").alias("rows")
    )
    row_index = F.col("_serial") + F.col("_shift")
    indexed = with_ids.join(
        _compute_run_offsets(summary, run_cols), run_cols
    ).withColumn(index_col, row_index)
    return indexed.drop("_serial", "_shift", *run_cols)


def _compute_run_offsets(summary: DataFrame, run_cols: list[str]) -> DataFrame:
    """Compute the offset to add to each run's row IDs, broadcast if small, else materialized."""
    spark = summary.sparkSession
    table = collect_bounded(summary)
    if table is None or not fits_broadcast_limits(spark, len(table), table.nbytes):
        start = F.sum("rows").over(Window.orderBy(*run_cols)) - F.col("rows")
        return materialize(
            summary.withColumn("_shift", start - F.col("_shift")).drop("rows")
        )
    runs = sorted(tuple(row.values()) for row in table.to_pylist())
    starts = accumulate((row_count for *_, row_count in runs), initial=0)
    offsets = [
        (*key, start - first_id) for (*key, first_id, _), start in zip(runs, starts)
    ]
    return F.broadcast(
        create_local_df(spark, offsets, summary.drop("rows").schema.toDDL())
    )
