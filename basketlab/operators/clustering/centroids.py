"""Compute centroid tables and member lists from cluster assignments."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.functions.items import item_set
from basketlab.functions.values import get_column_type
from basketlab.functions.vectors import is_blocked
from basketlab.operators.baskets import distinct_items, latest_baskets
from basketlab.operators.clustering.space import MAX_CLUSTERS
from basketlab.scaling.joins import lookup_join
from basketlab.scaling.limits import collect_rows_or_raise
from basketlab.scaling.packed_vectors import (
    is_packed,
    pack_vectors,
    stack_vectors,
    iter_vectors,
)
from basketlab.scaling.storage import materialize

SUMS_PER_BATCH = 64


def as_pairs(points: DataFrame) -> DataFrame:
    """Convert binary points to deduplicated `entity, feature` pairs."""
    if "feature" in points.columns:
        return points.dropDuplicates(["entity", "feature"])
    return points.withColumn("feature", F.explode_outer(item_set("features"))).drop(
        "features"
    )


def seed_centroids(points: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the seed vectors as centroids labelled by seed. Raise if a seed is not in `points`."""
    seed_ids = collect_seed_entities(seeds)
    centroids = materialize(singleton_centroids(points, seed_ids))
    present = {label for (label,) in centroids.select("cluster").distinct().collect()}
    if missing := [seed_id for seed_id in seed_ids if seed_id not in present]:
        raise ValueError(f"seeds {missing} are not among the points")
    return centroids


def collect_seed_entities(seeds: DataFrame) -> list:
    """Collect the seed entities to the driver."""
    return [
        entity
        for (entity,) in collect_rows_or_raise(
            seeds.select("entity"), MAX_CLUSTERS, "seeds"
        )
    ]


def singleton_centroids(points: DataFrame, entities: Sequence) -> DataFrame:
    """Return a singleton cluster centroid for each of `entities` found in `points`."""
    selected = points.where(F.col("entity").isin(list(entities)))
    cluster = F.col("entity").alias("cluster")
    size = F.lit(1).cast("long").alias("size")
    if is_blocked(points) and is_packed(points):
        return _block_means(selected.select(cluster, "block", "vector"))
    if "vector" in points.columns:
        block_cols = ["block"] if is_blocked(points) else []
        centroid = F.col("vector").cast("array<double>").alias("centroid")
        return selected.select(cluster, *block_cols, size, centroid)
    total = F.isnotnull("feature").cast("long").alias("total")
    return as_pairs(selected).select(cluster, "feature", total, size)


def update_centroids(points: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute cluster means and sizes from `entity, cluster` rows, ignoring unassigned points."""
    labels = assignments.select("entity", "cluster")
    return cluster_means(lookup_join(points, labels, ["entity"]))


def cluster_means(points: DataFrame) -> DataFrame:
    """Compute centroids from points with a `cluster` column, ignoring null clusters."""
    members = points.where(F.col("cluster").isNotNull())
    if is_blocked(points):
        return _block_means(members)
    if "vector" in points.columns:
        exploded = members.select(
            "cluster", F.posexplode("vector").alias("coordinate", "value")
        )
        by_coordinate = exploded.groupBy("cluster", "coordinate").agg(
            F.count("*").alias("size"), F.avg("value").alias("mean")
        )
        sorted_means = F.sort_array(F.collect_list(F.struct("coordinate", "mean")))
        return by_coordinate.groupBy("cluster").agg(
            F.max("size").alias("size"), sorted_means["mean"].alias("centroid")
        )
    sizes = members.groupBy("cluster").agg(F.count_distinct("entity").alias("size"))
    return binary_centroids(as_pairs(members), sizes)


def _block_means(members: DataFrame) -> DataFrame:
    """Average vectors by cluster and block, pre-aggregating each partition before the shuffle."""
    keys = ["cluster", "block"]
    base_schema = ", ".join(
        [*(f"{name} {get_column_type(members, name)}" for name in keys), "size long"]
    )
    singletons = members.select(*keys, F.lit(1).cast("long").alias("size"), "vector")
    sum_fn = partial(_sum_runs, _encode_sums)
    mean_fn = partial(_sum_runs, _encode_means)
    sums = singletons.sortWithinPartitions(*keys).mapInArrow(
        sum_fn, f"{base_schema}, vector binary"
    )
    shuffled = sums.repartition(*keys).sortWithinPartitions(*keys)
    means = shuffled.mapInArrow(mean_fn, f"{base_schema}, vector array<double>")
    return means.withColumnRenamed("vector", "centroid")


def _sum_runs(
    encode: Callable[[Sequence[int], Sequence[np.ndarray]], pa.Array],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(_iter_run_sums(batches), SUMS_PER_BATCH):
        *key_cols, sizes, totals = zip(*chunk)
        columns = [
            *(pa.array(col, col[0].type) for col in key_cols),
            sizes,
            encode(sizes, totals),
        ]
        yield pa.record_batch(columns, ["cluster", "block", "size", "vector"])


def _iter_run_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Group consecutive rows by cluster and block, yielding `(cluster, block, size, sum)`."""
    rows = (
        row
        for batch in batches
        for row in zip(*batch.columns[:3], iter_vectors(batch[3]))
    )
    for key, group in groupby(rows, key=lambda row: row[:2]):
        size = total = 0
        for _, _, member_count, vector in group:
            size = size + member_count.as_py()
            total = total + stack_vectors([vector])
        yield *key, size, total[0]


def _encode_sums(_: Sequence[int], totals: Sequence[np.ndarray]) -> pa.Array:
    return pack_vectors(totals)


def _encode_means(sizes: Sequence[int], totals: Sequence[np.ndarray]) -> pa.Array:
    return pa.array(
        [total / size for size, total in zip(sizes, totals)], pa.list_(pa.float64())
    )


def binary_centroids(member_features: DataFrame, sizes: DataFrame) -> DataFrame:
    """Build binary centroids from `cluster, feature` member rows and `cluster, size` counts."""
    totals = member_features.groupBy("cluster", "feature").agg(
        F.count("feature").alias("total"), F.count("*").alias("rows")
    )
    all_zero = F.col("rows") == F.col("size")
    with_sizes = lookup_join(totals, sizes, ["cluster"])
    return with_sizes.where(F.isnotnull("feature") | all_zero).drop("rows")


def item_centroids(baskets: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute the non-zero centroid coordinates, treating each item as a vector over basket keys.

    The latest baskets are already grouped by key, so with few items the totals need no shuffle.
    """
    labelled = assignments.dropna(subset="cluster").select("entity", "cluster")
    members = materialize(labelled.join(distinct_items(baskets), "entity"))
    pairs = latest_baskets(baskets).select(
        F.explode(item_set("items")).alias("entity"), F.col("key").alias("feature")
    )
    sizes = members.groupBy("cluster").agg(F.count("*").alias("size"))
    return binary_centroids(lookup_join(pairs, members, ["entity"]), sizes)


def cluster_members(assignments: DataFrame) -> DataFrame:
    """Return `cluster, members` with one sorted list per cluster. Intended for small reports."""
    members = F.sort_array(F.collect_list("entity")).alias("members")
    return assignments.groupBy("cluster").agg(members)
