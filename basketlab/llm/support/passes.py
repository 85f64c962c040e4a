"""Helpers for partitioning work across passes and tasks and combining the results."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.llm.support.workspace import Table


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def partition_predicates(num_partitions: int, *keys: Column | str) -> list[Column]:
    """Return one predicate per hash partition of `keys`. Each row matches exactly one."""
    return [
        F.pmod(F.xxhash64(*keys), F.lit(num_partitions)) == i
        for i in range(num_partitions)
    ]


def union(tables: list[Table]) -> Table:
    """Union `tables` by column name and sum their row count and size bounds."""
    df = reduce(DataFrame.unionByName, (table.frame for table in tables))
    return Table(
        df, sum(table.rows for table in tables), sum(table.size for table in tables)
    )
