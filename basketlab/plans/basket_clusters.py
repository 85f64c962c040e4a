"""Cluster baskets: plants by their states, surveys by their plants and parts by their returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.operators.clustering.communities import fit_soft_communities
from basketlab.operators.clustering.kmeans import kmeans
from basketlab.operators.clustering.lloyd import Clustering
from basketlab.operators.clustering.quality import assign_leave_one_out, silhouette
from basketlab.operators.clustering.seeds import farthest_first, sample_seeds
from basketlab.operators.vectors import key_vectors
from basketlab.plans.settings import NUM_CLUSTERS, NUM_COARSE_CLUSTERS, SEED
from basketlab.scaling.joins import lookup_join
from basketlab.scaling.limits import create_local_df
from basketlab.scaling.storage import materialize, new_scratch_path, write_table
from basketlab.sources import flora
from basketlab.sources.sales import returned_part_baskets
from basketlab.sources.tables import read_table


def plant_seed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducibly sample plants as initial centroids, from a population too large to collect."""
    plants = (
        flora.checklist(spark, data_dir).select(F.col("key").alias("entity")).distinct()
    )
    return sample_seeds(plants, k=14, seed=28447).withColumnRenamed("entity", "plant")


def farthest_first_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select plants as initial centroids by farthest-first traversal of their ranges."""
    seeds = farthest_first(_plant_ranges(spark, data_dir), NUM_CLUSTERS, SEED)
    return seeds.withColumnRenamed("entity", "plant")


def plant_range_kmeans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster plants by the states they grow in."""
    clustering = kmeans(_plant_ranges(spark, data_dir), NUM_COARSE_CLUSTERS, SEED)
    assignments = clustering.save(output or new_scratch_path(spark, "ranges"))
    return _with_iteration_count(assignments, "plant", clustering)


def plant_kmeans_resume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stop k-means after two iterations, resume from its checkpoint and return the run's log."""
    points = _plant_ranges(spark, data_dir)
    checkpoint_dir = output or new_scratch_path(spark, "passes")
    kmeans(points, k=2, seed=7070, max_iter=2, state_folder=checkpoint_dir)
    log = kmeans(points, k=2, seed=7070, state_folder=checkpoint_dir).run.log
    rows = [
        (iteration, stats.moved, stats.clusters, stats.cost)
        for iteration, stats in enumerate(log, start=1)
    ]
    return create_local_df(
        spark, rows, "pass_no int, moved long, clusters int, cost double"
    )


def plant_cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score of each plant cluster."""
    return silhouette(kmeans(_plant_ranges(spark, data_dir), NUM_COARSE_CLUSTERS, SEED))


def survey_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster surveys by their plants, where both points and features have high cardinality."""
    baskets = flora.survey_baskets(spark, data_dir).select("survey_id", "items")
    clustering = kmeans(baskets.toDF("entity", "features"), NUM_CLUSTERS, SEED)
    return _with_iteration_count(clustering.assignments, "survey_id", clustering)


def survey_state_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each survey to the listed state whose other surveys are most similar on average.

    This suggests a state where none was recorded. `margin` measures how much better the survey fits
    another state than its own, so the surveys with the largest margins may be mislabelled.
    """
    baskets = flora.survey_baskets(spark, data_dir).select(
        "survey_id", "state", "items"
    )
    listed_states = read_table(spark, data_dir, "state_list").withColumn(
        "cluster", F.col("state")
    )
    points = lookup_join(
        baskets.toDF("entity", "state", "features"), listed_states, ["state"], "left"
    )
    assignments = assign_leave_one_out(materialize(points.drop("pos")))
    result = assignments.select("entity", "state", "nearest", "distance", "margin")
    return result.toDF("survey_id", "state", "nearest_state", "distance", "margin")


def returned_part_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster returned parts by the nations that return them."""
    points = returned_part_baskets(spark, data_dir).toDF("entity", "features")
    clustering = kmeans(points, NUM_COARSE_CLUSTERS, SEED)
    return _with_iteration_count(clustering.assignments, "part", clustering)


def survey_soft_communities(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit overlapping plant communities, write their profiles and return each survey's mixture."""
    output = output or new_scratch_path(spark, "communities")
    baskets = flora.survey_baskets(spark, data_dir).select("survey_id", "items")
    model = fit_soft_communities(baskets, NUM_CLUSTERS, SEED)
    write_table(model.profiles.withColumnRenamed("item", "plant"), f"{output}/profiles")
    return model.mixtures


def _plant_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return key_vectors(flora.checklist(spark, data_dir))


def _with_iteration_count(
    assignments: DataFrame, entity: str, clustering: Clustering
) -> DataFrame:
    renamed = assignments.withColumnRenamed("entity", entity)
    return renamed.withColumn("passes", F.lit(clustering.passes))
