"""Clustering of the listed states into regions based on shared plants."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.jobs.states import (
    cluster_dense_states,
    sample_seed_states,
    final_classes,
    assign_initial_clusters,
)
from basketlab.operators.baskets import latest_baskets, relabel_items
from basketlab.operators.clustering.kmeans import item_kmeans, kmeans, assign_items
from basketlab.operators.clustering.linkage import build_dendrogram
from basketlab.operators.clustering.lloyd import Clustering
from basketlab.operators.clustering.ordination import compute_principal_coordinates
from basketlab.operators.clustering.quality import (
    match_clusters,
    find_distinctive_features,
)
from basketlab.operators.mining.rules import association_rules
from basketlab.operators.vectors import dense_vectors
from basketlab.plans.settings import (
    NUM_CLUSTERS,
    NUM_COARSE_CLUSTERS,
    MIN_CONFIDENCE,
    REPORT_ROWS,
    SEED,
    STATE_SUPPORT,
    rule_columns,
)
from basketlab.scaling.limits import create_local_df
from basketlab.scaling.storage import new_scratch_path, write_table
from basketlab.sources import flora
from basketlab.sources.tables import read_table
from basketlab.sources.text import ordered_baskets

# K-means initialization configs as (k, seed) pairs.
FINE_INIT_CONFIG = (14, 28447)
COMPARED_INIT_CONFIGS = ((2, 7070), (10, 123), FINE_INIT_CONFIG)
STANDARD_INIT_CONFIGS = ((3, 124), (3, 123), *COMPARED_INIT_CONFIGS)


def initial_state_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seed states for each standard (k, seed) config, in sampling order."""
    states = read_table(spark, data_dir, "state_list")
    samples = (
        sample_seed_states(states, k, seed).select(
            F.lit(k).alias("k"), F.lit(seed).alias("seed"), "*"
        )
        for k, seed in STANDARD_INIT_CONFIGS
    )
    return reduce(DataFrame.union, samples)


def first_state_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build initial clusters by assigning each listed state to the nearest of three seed states."""
    path = flora.export_checklist(spark, data_dir, new_scratch_path(spark, "classes"))
    states = read_table(spark, data_dir, "state_list")
    return assign_initial_clusters(spark, path, states, NUM_COARSE_CLUSTERS, SEED)


def state_kmeans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the state clusters after k-means converges."""
    output = output or new_scratch_path(spark, "regions")
    path = flora.export_checklist(spark, data_dir, output)
    states = read_table(spark, data_dir, "state_list")
    return final_classes(spark, path, states, NUM_CLUSTERS, SEED, output)


def dense_state_clustering(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find each state's neighbour and initial and final clusters using only saved dense vectors."""
    output = output or new_scratch_path(spark, "dense")
    baskets = ordered_baskets(spark, flora.export_checklist(spark, data_dir, output))
    vectors = dense_vectors(baskets, flora.listed_states(spark, data_dir))
    saved_vectors = write_table(
        vectors.withColumnRenamed("entity", "state"), f"{output}/vectors"
    )
    return cluster_dense_states(
        saved_vectors,
        read_table(spark, data_dir, "state_list"),
        *FINE_INIT_CONFIG,
        output,
    )


def state_ordination_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first two principal coordinates of the listed states to visualize clusters."""
    coordinates = compute_principal_coordinates(
        flora.checklist(spark, data_dir), flora.listed_states(spark, data_dir)
    )
    return coordinates.withColumnRenamed("entity", "state")


def state_kmeans_k_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare state clustering cost across values of k for tuning. All runs share one scan."""
    baskets = flora.checklist(spark, data_dir)
    listed_states = flora.listed_states(spark, data_dir)
    runs = zip(
        COMPARED_INIT_CONFIGS,
        item_kmeans(baskets, listed_states, COMPARED_INIT_CONFIGS),
    )
    rows = [(k, run.clusters, run.passes, run.cost) for (k, _), run in runs]
    return create_local_df(spark, rows, "k int, clusters int, passes int, cost double")


def state_cluster_signature_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most distinctive plants for each of three state clusters."""
    clustering = _cluster_states(spark, data_dir, NUM_COARSE_CLUSTERS)
    return find_distinctive_features(
        clustering.centroids, REPORT_ROWS
    ).withColumnRenamed("feature", "plant")


def state_cluster_placement(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign every state, including unlisted ones, to the nearest saved centroid."""
    output = output or new_scratch_path(spark, "placement")
    centroids = write_table(
        _cluster_states(spark, data_dir, NUM_COARSE_CLUSTERS).centroids,
        f"{output}/centroids",
    )
    assignments = assign_items(flora.checklist(spark, data_dir), centroids)
    return assignments.join(
        flora.listed_states(spark, data_dir), "entity", "left"
    ).select(
        F.col("entity").alias("state"),
        F.isnotnull("pos").alias("listed"),
        "cluster",
        "distance",
    )


def rules_between_state_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between state clusters, with one basket per plant."""
    assignments = _cluster_states(spark, data_dir, NUM_CLUSTERS).assignments
    baskets = relabel_items(
        latest_baskets(flora.checklist(spark, data_dir)), assignments
    )
    return association_rules(baskets, STATE_SUPPORT, MIN_CONFIDENCE).select(
        *rule_columns("confidence")
    )


def sighted_state_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the listed states by field sightings and compare with the checklist clustering.

    Clusters from the two runs are matched by membership rather than by label. `agrees` is
    false when the two sources assign a state to different clusters.
    """
    sightings = flora.filter_complete_sightings(
        read_table(spark, data_dir, "sightings")
    )
    binary_features = (
        sightings.select("state", "plant").distinct().toDF("entity", "feature")
    )
    sighting_clustering = kmeans(
        binary_features,
        NUM_CLUSTERS,
        SEED,
        flora.listed_states(spark, data_dir),
        skip_missing=True,
    )
    checklist_assignments = _cluster_states(spark, data_dir, NUM_CLUSTERS).assignments
    checklist_labels = checklist_assignments.select(
        "entity", F.col("cluster").alias("checklist_cluster")
    )
    joined_assignments = sighting_clustering.assignments.join(
        checklist_labels, "entity", "left"
    )
    return match_clusters(joined_assignments, "checklist_cluster").withColumnRenamed(
        "entity", "state"
    )


def state_merge_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dendrogram of the listed states, giving clusters for any k without a random seed."""
    return build_dendrogram(
        flora.checklist(spark, data_dir), flora.listed_states(spark, data_dir)
    )


def _cluster_states(spark: SparkSession, data_dir: str, k: int) -> Clustering:
    baskets = flora.checklist(spark, data_dir)
    listed_states = flora.listed_states(spark, data_dir)
    return item_kmeans(baskets, listed_states, [(k, SEED)])[0]
