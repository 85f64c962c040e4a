"""Run k-means to convergence, using the cheapest clustering space that the data size allows.

Clusters are labelled by their seed, ties go to the smallest label, and empty clusters are dropped.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.functions.vectors import is_blocked
from basketlab.operators.baskets import restrict_entities
from basketlab.operators.clustering.blocked import BlockedSpace
from basketlab.operators.clustering.centroids import (
    as_pairs,
    cluster_means,
    cluster_members,
    collect_seed_entities,
)
from basketlab.operators.clustering.dense import DenseSpace
from basketlab.operators.clustering.joined import JoinedSpace
from basketlab.operators.clustering.lloyd import (
    MAX_PASSES,
    Clustering,
    CheckpointStore,
    LloydRun,
    iterate,
)
from basketlab.operators.clustering.overlap import OverlapSpace
from basketlab.operators.clustering.routed import RoutedSpace
from basketlab.operators.clustering.seeds import draw_seeds
from basketlab.operators.clustering.sets import SetSpace
from basketlab.operators.clustering.space import (
    MAX_CLUSTERS,
    ClusteringSpace,
    CentroidTableSpace,
)
from basketlab.operators.vectors import incidence
from basketlab.scaling.joins import lookup_join
from basketlab.scaling.ordering import add_row_index
from basketlab.scaling.packed_vectors import materialize_packed
from basketlab.scaling.storage import materialize


def kmeans(
    points: DataFrame,
    k: int,
    seed: int,
    candidates: DataFrame | None = None,
    seeds: DataFrame | None = None,
    max_iter: int = MAX_PASSES,
    *,
    skip_missing: bool = False,
    state_folder: str | None = None,
) -> Clustering:
    """Cluster points in any supported format, starting from `k` sampled points.

    `candidates` filters the points and is the population for seed sampling, by position if it has
    a `pos` column. A `seeds` table overrides sampling. A seed missing from the points is an error
    unless `skip_missing` is set. With a `state_folder`, every pass is checkpointed there, and a
    later call on the same points resumes after the last completed pass.
    """
    if candidates is not None:
        points = restrict_entities(points, candidates)
    points = _materialize_if_binary(points)
    population = _select_entities(points) if candidates is None else candidates
    seed_ids = (
        draw_seeds(population, k, seed)
        if seeds is None
        else collect_seed_entities(seeds)
    )
    if state_folder is None:
        with _create_seeded_space(points, len(seed_ids)) as space:
            return fit(space, [seed_ids], max_iter, skip_missing)[0]
    with create_table_space(points, len(seed_ids)) as space:
        clustering = _init_clustering(space, seed_ids, skip_missing)
        store = CheckpointStore(
            points.sparkSession, state_folder, space, sorted(seed_ids)
        )
        clustering.run = store.resume(clustering.run)
        if len(clustering.missing_seeds) < len(seed_ids):
            iterate(space, [clustering.run], max_iter, after_pass=store.save)
        return clustering


def kmeans_restarts(
    points: DataFrame, k: int, seeds: Sequence[int], max_iter: int = MAX_PASSES
) -> list[Clustering]:
    """Run k-means independently for each random seed, sharing one scan per pass across runs."""
    points = _materialize_if_binary(points)
    seed_lists = [draw_seeds(_select_entities(points), k, seed) for seed in seeds]
    with _create_seeded_space(points, k) as space:
        return fit(space, seed_lists, max_iter)


def kmeans_from(
    points: DataFrame, centroids: DataFrame, max_iter: int = MAX_PASSES
) -> Clustering:
    """Warm-start k-means from stored centroids, preserving their cluster labels."""
    k = centroids.select("cluster").distinct().count()
    with create_table_space(_materialize_if_binary(points), k, centroids) as space:
        run = LloydRun(space.from_table(centroids))
        iterate(space, [run] if k else [], max_iter)
        return Clustering(space, run)


def item_kmeans(
    baskets: DataFrame,
    candidates: DataFrame,
    run_configs: Sequence[tuple[int, int]],
    max_iter: int = MAX_PASSES,
) -> list[Clustering]:
    """Cluster the candidate items using basket keys as features, once for each `(k, seed)`.

    Sampled candidates that appear in no basket are skipped and listed in `missing_seeds`.
    """
    seed_lists = [draw_seeds(candidates, k, seed) for k, seed in run_configs]
    space = OverlapSpace.of_items(baskets, candidates) or JoinedSpace.of_pairs(
        materialize(restrict_entities(incidence(baskets), candidates))
    )
    return fit(space, seed_lists, max_iter, skip_missing=True)


def first_assignment(
    points: DataFrame,
    k: int,
    seed: int,
    candidates: DataFrame | None = None,
    seeds: DataFrame | None = None,
    *,
    skip_missing: bool = False,
) -> DataFrame:
    """Return `cluster, members` after assigning every point once to its nearest seed."""
    clustering = kmeans(
        points, k, seed, candidates, seeds, max_iter=1, skip_missing=skip_missing
    )
    return cluster_members(clustering.assignments)


def assign_nearest(
    points: DataFrame, centroids: DataFrame, all_distances: bool = False
) -> DataFrame:
    """Assign each point to its nearest centroid, returning `entity, cluster, distance`.

    `all_distances` adds an array of `distances` to all centroids, in label order. Any number of
    centroids is supported; each batch of `MAX_CLUSTERS` requires one scan of the points.
    """
    labels = centroids.select("cluster").distinct()
    if labels.count() > MAX_CLUSTERS:
        return _assign_in_batches(points, centroids, labels, all_distances)
    space = create_table_space(_deduplicate_points(points), 0, centroids)
    return space.assign(space.from_table(centroids), all_distances)


def _assign_in_batches(
    points: DataFrame, centroids: DataFrame, labels: DataFrame, all_distances: bool
) -> DataFrame:
    indexed = add_row_index(labels, "cluster", "place")
    results = []
    for offset in range(0, indexed.count(), MAX_CLUSTERS):
        batch_labels = indexed.where(
            F.col("place").between(offset, offset + MAX_CLUSTERS - 1)
        )
        batch_centroids = lookup_join(centroids, batch_labels, ["cluster"], "left_semi")
        results.append(
            materialize(assign_nearest(points, batch_centroids, all_distances))
        )
    best = F.min_by(F.struct("*"), F.struct("distance", "cluster"))
    if all_distances:
        sorted_batches = F.sort_array(F.collect_list(F.struct("cluster", "distances")))
        best = best.withField("distances", F.flatten(sorted_batches["distances"]))
    return (
        reduce(DataFrame.union, results)
        .groupBy("entity")
        .agg(best.alias("best"))
        .select("best.*")
    )


def find_nearest_neighbours(points: DataFrame) -> DataFrame:
    """Return each point's nearest other point as `entity, neighbour`. Ties go to the smallest ID.

    Every point is treated as a centroid, so this only suits few points, of any dimensionality.
    """
    if is_blocked(points):
        points = materialize_packed(points)
        centroids = points.dropna(subset="entity").toDF("cluster", "block", "centroid")
        centroids = centroids.withColumn("size", F.lit(1))
    else:
        centroids = materialize(
            cluster_means(points.withColumn("cluster", F.col("entity")))
        )
    indexed = add_row_index(
        _select_entities(points).toDF("neighbour"), "neighbour", "place"
    )
    assignments = assign_nearest(points, centroids, all_distances=True)
    distances = assignments.select(
        "entity", F.posexplode("distances").alias("place", "distance")
    )
    pairs = lookup_join(distances, indexed, ["place"]).where(
        F.col("entity") != F.col("neighbour")
    )
    nearest = F.min(F.struct("distance", "neighbour"))["neighbour"]
    return pairs.groupBy("entity").agg(nearest.alias("neighbour"))


def assign_items(baskets: DataFrame, centroids: DataFrame) -> DataFrame:
    """Assign each item to its nearest stored centroid, returning `entity, cluster, distance`."""
    space = JoinedSpace.of_items(baskets)
    return space.assign(space.from_table(centroids))


def fit(
    space: ClusteringSpace,
    seed_lists: Sequence[list],
    max_iter: int = MAX_PASSES,
    skip_missing: bool = False,
) -> list[Clustering]:
    """Run k-means in `space` once for each list of seeds."""
    clusterings = [_init_clustering(space, seeds, skip_missing) for seeds in seed_lists]
    seeded_runs = [
        c.run
        for c, seeds in zip(clusterings, seed_lists)
        if len(c.missing_seeds) < len(seeds)
    ]
    iterate(space, seeded_runs, max_iter)
    return clusterings


def create_table_space(
    points: DataFrame, k: int, centroids: DataFrame | None = None
) -> CentroidTableSpace:
    """Create a space for fitting `k` clusters or assigning points to the given centroids."""
    if "vector" in points.columns:
        return BlockedSpace(points) if is_blocked(points) else DenseSpace(points)
    if "features" in points.columns:
        return SetSpace.within_limit(points, k, centroids) or RoutedSpace(points)
    return JoinedSpace.of_pairs(points)


def _create_seeded_space(points: DataFrame, k: int) -> ClusteringSpace:
    if "feature" in points.columns and (space := OverlapSpace.of_pairs(points)):
        return space
    return create_table_space(points, k)


def _init_clustering(
    space: ClusteringSpace, seeds: list, skip_missing: bool
) -> Clustering:
    centroids, present = space.start(seeds)
    missing = [seed for seed in seeds if seed not in present]
    if missing and not skip_missing:
        raise ValueError(f"seeds {missing} are not among the points")
    return Clustering(space, LloydRun(centroids), missing)


def _materialize_if_binary(points: DataFrame) -> DataFrame:
    """Materialize binary points to avoid repeating the shuffle that usually produces them."""
    return (
        points
        if "vector" in points.columns
        else materialize(_deduplicate_points(points))
    )


def _deduplicate_points(points: DataFrame) -> DataFrame:
    """Deduplicate pairs before choosing a space, so that every space gets the same points."""
    return (
        as_pairs(points.select("entity", "feature"))
        if "feature" in points.columns
        else points
    )


def _select_entities(points: DataFrame) -> DataFrame:
    entities = points.select("entity")
    return (
        entities.distinct()
        if "feature" in points.columns or is_blocked(points)
        else entities
    )
