"""Clustering and classification of specimens by their measured traits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.operators.clustering.centroids import cluster_means, seed_centroids
from basketlab.operators.clustering.gaussians import (
    assign_memberships,
    fit_gaussian_mixture,
)
from basketlab.operators.clustering.kmeans import (
    assign_nearest,
    kmeans,
    kmeans_from,
    kmeans_restarts,
)
from basketlab.operators.clustering.quality import (
    score_label_agreement,
    cluster_changes,
    find_cluster_outliers,
)
from basketlab.operators.clustering.quick import (
    divisive_kmeans,
    quick_kmeans,
    tree_nodes,
)
from basketlab.operators.clustering.seeds import sample_seeds
from basketlab.plans.models import fit_pre_holdout_clustering
from basketlab.plans.settings import NUM_CLUSTERS, REPORT_ROWS, SEED, SEEDS
from basketlab.scaling.limits import create_local_df
from basketlab.scaling.storage import (
    materialize,
    new_scratch_path,
    write_metadata,
    write_table,
)
from basketlab.sources import flora
from basketlab.sources.tables import read_table

# Relative tolerance for comparing costs, since floating-point sums depend on row order.
COST_TOLERANCE = 1e-9


def specimen_nearest_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest sampled seed specimen and its distance for each specimen."""
    points = flora.specimen_points(spark, data_dir)
    centroids = seed_centroids(points, sample_seeds(points, NUM_CLUSTERS, SEED))
    return _rename_entity_to_specimen_id(assign_nearest(points, centroids))


def specimen_kmeans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each specimen's cluster after k-means converges. Invalid vectors are quarantined."""
    output = output or new_scratch_path(spark, "specimens")
    specimens = read_table(spark, data_dir, "specimens")
    write_table(specimens.where(~flora.has_valid_traits()), f"{output}/quarantine")
    return _rename_entity_to_specimen_id(
        kmeans(flora.as_specimen_points(specimens), NUM_CLUSTERS, SEED).save(output)
    )


def specimen_kmeans_warm_start(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Warm-start k-means on all specimens from pre-holdout centroids and report cluster changes."""
    output = output or new_scratch_path(spark, "refreshed")
    initial_clustering = fit_pre_holdout_clustering(spark, data_dir)
    initial_centroids = write_table(
        initial_clustering.centroids, f"{output}/first_centroids"
    )
    updated_clustering = kmeans_from(
        flora.specimen_points(spark, data_dir), initial_centroids
    )
    write_table(updated_clustering.centroids, f"{output}/centroids")
    return cluster_changes(initial_clustering, updated_clustering)


def specimen_kmeans_best_start(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare k-means cost across random seeds, flagging and saving the lowest-cost run."""
    points = flora.specimen_points(spark, data_dir)
    runs = dict(zip(SEEDS, kmeans_restarts(points, NUM_CLUSTERS, SEEDS)))
    cost_threshold = min(run.cost for run in runs.values()) * (1 + COST_TOLERANCE)
    best_seed = min(seed for seed, run in runs.items() if run.cost <= cost_threshold)
    runs[best_seed].save(output or new_scratch_path(spark, "best"))
    rows = [
        (seed, run.clusters, run.cost, seed == best_seed) for seed, run in runs.items()
    ]
    return create_local_df(
        spark, rows, "seed int, clusters int, cost double, best boolean"
    )


def specimen_cluster_habit_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the agreement between cluster assignments and manually labelled growth habits."""
    clustering = kmeans(
        flora.specimen_points(spark, data_dir, "habit"), NUM_CLUSTERS, SEED
    )
    return score_label_agreement(clustering.assignments, "habit")


def specimen_cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the specimens farthest from their centroid, which are likely measurement errors."""
    clustering = kmeans(flora.specimen_points(spark, data_dir), NUM_CLUSTERS, SEED)
    outliers = _rename_entity_to_specimen_id(
        find_cluster_outliers(clustering.assignments, REPORT_ROWS)
    )
    return outliers.select(
        "cluster", "rank", "specimen_id", "distance", "mean_distance"
    )


def specimen_kmeans_free_start(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster specimens in a few scans. Use when no specific initialization must be reproduced."""
    clustering = quick_kmeans(
        flora.specimen_points(spark, data_dir), NUM_CLUSTERS, SEED
    )
    write_table(
        clustering.centroids, f"{output or new_scratch_path(spark, 'quick')}/centroids"
    )
    return _rename_entity_to_specimen_id(clustering.assignments.drop("distance"))


def specimen_divisive_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each specimen's path in a divisive cluster tree. Prefixes identify its ancestors."""
    clustering = divisive_kmeans(
        flora.specimen_points(spark, data_dir), NUM_CLUSTERS, SEED
    )
    write_table(
        tree_nodes(clustering.centroids),
        f"{output or new_scratch_path(spark, 'tree')}/nodes",
    )
    return clustering.assignments.select("entity", "cluster").toDF(
        "specimen_id", "path"
    )


def specimen_gaussian_mixture(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a Gaussian mixture to model elongated, overlapping clusters, and save the memberships."""
    output = output or new_scratch_path(spark, "gaussians")
    points = flora.specimen_points(spark, data_dir)
    gmm = fit_gaussian_mixture(points, NUM_CLUSTERS, SEED)
    components = write_table(gmm.to_table(spark), f"{output}/model")
    memberships = write_table(
        _rename_entity_to_specimen_id(assign_memberships(points, gmm)),
        f"{output}/memberships",
    )
    component_sizes = memberships.groupBy("component").agg(F.count("*").alias("size"))
    return components.join(component_sizes, "component", "left").fillna({"size": 0})


def specimen_habit_prediction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict growth habit by nearest centroid for unlabelled specimens and a 20% holdout set."""
    output = output or new_scratch_path(spark, "habits")
    points = flora.specimen_points(spark, data_dir, "habit")
    is_training = F.col("habit").isNotNull() & (F.col("entity") % 5 != 0)
    train_points = points.where(is_training).withColumnRenamed("habit", "cluster")
    centroids = write_table(cluster_means(train_points), f"{output}/model")

    inference_points = points.where(~is_training)
    if centroids.isEmpty():
        predictions = inference_points.withColumn("cluster", F.lit(None).cast("string"))
    else:
        predictions = materialize(assign_nearest(inference_points, centroids))
    is_correct = (F.col("cluster") == F.col("habit")).cast("int")
    holdout_count, accuracy = predictions.agg(
        F.count("habit"), F.avg(is_correct)
    ).first()
    write_metadata(
        spark, f"{output}/run.json", {"held_out": holdout_count, "accuracy": accuracy}
    )
    labels = predictions.select("entity", F.isnotnull("habit"), "cluster")
    return labels.toDF("specimen_id", "held_out", "predicted")


def _rename_entity_to_specimen_id(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("entity", "specimen_id")
