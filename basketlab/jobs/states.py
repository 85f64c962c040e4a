"""Jobs that query and cluster the states in a plant checklist as plant presence vectors."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.functions.items import join_sorted_items
from basketlab.operators.baskets import restrict_entities
from basketlab.operators.clustering.centroids import cluster_members
from basketlab.operators.clustering.kmeans import (
    first_assignment,
    item_kmeans,
    kmeans,
    find_nearest_neighbours,
)
from basketlab.operators.clustering.lloyd import MAX_PASSES, Clustering
from basketlab.operators.clustering.seeds import sample_seeds
from basketlab.operators.distances import item_distances, squared_distance
from basketlab.operators.vectors import contains_item
from basketlab.scaling.packed_vectors import materialize_packed
from basketlab.scaling.storage import materialize, write_metadata, write_table
from basketlab.sources.text import ordered_baskets

logger = logging.getLogger(__name__)


def lookup_presence(spark: SparkSession, path: str, probes: DataFrame) -> DataFrame:
    """Add `present` to each `plant, state` row: whether the plant's last line lists the state."""
    queries = probes.withColumns({"key": F.col("plant"), "item": F.col("state")})
    return contains_item(ordered_baskets(spark, path), queries).select(
        *probes.columns, "present"
    )


def pair_distances(spark: SparkSession, path: str, pairs: DataFrame) -> DataFrame:
    """Add `distance` to each `state_a, state_b` pair: the number of plants in only one of them."""
    queries = pairs.withColumns(
        {"entity_a": F.col("state_a"), "entity_b": F.col("state_b")}
    )
    return item_distances(ordered_baskets(spark, path), queries).select(
        *pairs.columns, "distance"
    )


def sample_seed_states(state_list: DataFrame, k: int, seed: int) -> DataFrame:
    """Sample `k` seed states from the ordered `pos, state` list and return `draw, pos, state`."""
    seed_states = sample_seeds(_as_candidates(state_list), k, seed, "pos").toDF(
        "draw", "state"
    )
    return seed_states.join(state_list, "state").select("draw", "pos", "state")


def assign_initial_clusters(
    spark: SparkSession, path: str, state_list: DataFrame, k: int, seed: int
) -> DataFrame:
    """Assign each listed state to its nearest seed state and return `cluster, members, size`."""
    return _summarize_clusters(
        _cluster_states(spark, path, state_list, k, seed, max_iter=1)
    )


def final_classes(
    spark: SparkSession,
    path: str,
    state_list: DataFrame,
    k: int,
    seed: int,
    output: str,
) -> DataFrame:
    """Run k-means and write `cluster, members, size, passes, converged` and the centroids."""
    clustering = _cluster_states(spark, path, state_list, k, seed, MAX_PASSES)
    run_stats = {
        "passes": F.lit(clustering.passes),
        "converged": F.lit(clustering.converged),
    }
    write_table(clustering.centroids, f"{output}/centroids")
    write_metadata(spark, f"{output}/run.json", clustering.facts())
    return write_table(
        _summarize_clusters(clustering).withColumns(run_stats), f"{output}/classes"
    )


def cluster_dense_states(
    vectors: DataFrame, state_list: DataFrame, k: int, seed: int, output: str
) -> DataFrame:
    """Return each listed state's nearest neighbour, initial cluster and final cluster.

    `vectors` contains binary vectors as `state, block, vector`. The final centroids are written
    with the same block layout.
    """
    candidates = _as_candidates(state_list)
    candidate_vectors = restrict_entities(
        vectors.withColumnRenamed("state", "entity"), candidates
    )
    points = materialize_packed(candidate_vectors)
    initial_clusters = first_assignment(points, k, seed, candidates, skip_missing=True)
    initial_assignments = initial_clusters.select(F.explode("members"), "cluster")
    clustering = kmeans(points, k, seed, candidates, skip_missing=True)
    write_table(clustering.centroids, f"{output}/centroids")

    def add_distances(pairs: DataFrame, *col_names: str) -> DataFrame:
        distances = squared_distance(
            points, materialize(pairs.toDF("entity_a", "entity_b"))
        )
        return distances.withColumn("distance", F.floor("distance")).toDF(
            "entity", *col_names
        )

    return (
        points.select("entity")
        .distinct()
        .join(
            add_distances(
                find_nearest_neighbours(points), "neighbour", "neighbour_distance"
            ),
            "entity",
            "left",
        )
        .join(
            add_distances(initial_assignments, "first_cluster", "first_distance"),
            "entity",
            "left",
        )
        .join(clustering.assignments, "entity", "left")
        .withColumn("passes", F.lit(clustering.passes))
        .withColumnRenamed("entity", "state")
    )


def _cluster_states(
    spark: SparkSession,
    path: str,
    state_list: DataFrame,
    k: int,
    seed: int,
    max_iter: int,
) -> Clustering:
    baskets = ordered_baskets(spark, path)
    (clustering,) = item_kmeans(
        baskets, _as_candidates(state_list), [(k, seed)], max_iter
    )
    if clustering.missing_seeds:
        logger.warning("no line names the drawn states %s", clustering.missing_seeds)
    return clustering


def _as_candidates(state_list: DataFrame) -> DataFrame:
    return state_list.select(F.col("pos").cast("long"), F.col("state").alias("entity"))


def _summarize_clusters(clustering: Clustering) -> DataFrame:
    size = F.size("members").cast("long").alias("size")
    members = cluster_members(clustering.assignments)
    return members.select(
        "cluster", join_sorted_items("members").alias("members"), size
    )
