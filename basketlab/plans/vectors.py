"""Vector analyses of the checklist: membership, distances and centroids of predefined groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.jobs.states import pair_distances, lookup_presence
from basketlab.operators import sketches
from basketlab.operators.baskets import restrict_entities
from basketlab.operators.clustering.centroids import cluster_means, item_centroids
from basketlab.operators.distances import distance_matrix, squared_distance
from basketlab.operators.neighbours import neighbour_counts
from basketlab.operators.vectors import (
    contains_item,
    dense_vectors,
    incidence,
    key_vectors,
    index_keys,
    presence_maps,
)
from basketlab.scaling.storage import new_scratch_path, write_table
from basketlab.sources import flora
from basketlab.sources.tables import read_table


def plant_presence_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up whether each requested (plant, state) pair appears in the checklist file."""
    path = flora.export_checklist(spark, data_dir, new_scratch_path(spark, "presence"))
    return lookup_presence(spark, path, read_table(spark, data_dir, "presence_probes"))


def state_pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the plants found in exactly one state of each requested pair (Hamming distance)."""
    path = flora.export_checklist(spark, data_dir, new_scratch_path(spark, "distances"))
    return pair_distances(spark, path, read_table(spark, data_dir, "distance_probes"))


def state_incidence_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write sparse state vectors as one row per recorded (state, plant) pair."""
    pairs = incidence(flora.checklist(spark, data_dir)).toDF("state", "plant")
    return write_table(pairs, f"{output or new_scratch_path(spark, 'incidence')}/pairs")


def state_presence_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every plant to a 0/1 presence flag for each listed state, split into blocks."""
    maps = presence_maps(
        flora.checklist(spark, data_dir), flora.listed_states(spark, data_dir)
    )
    return maps.withColumnRenamed("entity", "state")


def state_dense_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return dense vector blocks per listed state and write the coordinate-to-plant mapping."""
    output = output or new_scratch_path(spark, "vectors")
    baskets = flora.checklist(spark, data_dir)
    key_index = index_keys(baskets)
    write_table(
        key_index.select("coordinate", F.col("key").alias("plant")),
        f"{output}/dictionary",
    )
    vectors = dense_vectors(
        baskets, flora.listed_states(spark, data_dir), coordinates=key_index
    )
    return vectors.withColumnRenamed("entity", "state")


def state_distance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise state distances and rank each state's neighbours by distance."""
    matrix = distance_matrix(flora.checklist(spark, data_dir))
    return matrix.withColumnsRenamed({"item_a": "state_a", "item_b": "state_b"})


def specimen_pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the squared distance between trait vectors for each requested specimen pair."""
    pairs = read_table(spark, data_dir, "specimen_pairs")
    entity_pairs = pairs.toDF("pair_id", "entity_a", "entity_b")
    distances = squared_distance(flora.specimen_points(spark, data_dir), entity_pairs)
    return distances.select(*entity_pairs.columns, "distance").toDF(
        *pairs.columns, "distance"
    )


def plant_range_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each plant, count the other plants whose range differs by zero, one or two states."""
    counts = neighbour_counts(key_vectors(flora.checklist(spark, data_dir)))
    return counts.withColumnRenamed("entity", "plant")


def sightings_outside_checklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sightings whose (plant, state) pair is missing from the checklist."""
    sightings = flora.filter_complete_sightings(
        read_table(spark, data_dir, "sightings")
    )
    probes = sightings.select(
        "sighting_id",
        "observer_id",
        F.col("plant").alias("key"),
        F.col("state").alias("item"),
    )
    reason = F.when(F.col("known"), "outside_range").otherwise("unknown_plant")
    return (
        contains_item(flora.checklist(spark, data_dir), probes)
        .where(~F.col("present"))
        .distinct()
        .groupBy(
            F.col("key").alias("plant"),
            F.col("item").alias("state"),
            reason.alias("reason"),
        )
        .agg(
            F.count("*").alias("sighting_count"),
            F.count_distinct("observer_id").alias("observers"),
        )
    )


def country_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean plant vector of each country's states, omitting zero entries."""
    state_names = read_table(spark, data_dir, "state_names")
    countries = state_names.select("state", "country").toDF("entity", "cluster")
    centroids = item_centroids(flora.checklist(spark, data_dir), countries).dropna()
    means = centroids.select(
        "cluster", "feature", "total", "size", F.col("total") / F.col("size")
    )
    return means.toDF("country", "plant", "total", "size", "mean")


def habit_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean trait vector and specimen count per growth habit, one row per coordinate."""
    means = cluster_means(
        flora.specimen_points(spark, data_dir, F.col("habit").alias("cluster"))
    )
    exploded = means.select(
        "cluster", "size", F.posexplode("centroid").alias("coordinate", "mean")
    )
    return exploded.select(
        F.col("cluster").alias("habit"), "coordinate", "size", "mean"
    )


def approx_state_richness(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the number of distinct plants sighted in each state, per year and overall."""
    output = output or new_scratch_path(spark, "richness")
    sightings = flora.filter_complete_sightings(
        read_table(spark, data_dir, "sightings")
    ).select(
        "state", F.year("observed_at").alias("year"), F.col("plant").alias("feature")
    )
    yearly = sketches.sketch_features(
        sightings, ["state", "year"], sketches.COUNT_PRECISION
    )
    stored = write_table(yearly, f"{output}/sketches")
    year = F.when(F.col("year").isNotNull(), F.format_string("%04d", "year"))
    periods = stored.withColumn(
        "period", F.explode(F.array_compact(F.array(year, F.lit("all"))))
    )
    estimates = sketches.estimate_features(periods, ["state", "period"])
    return estimates.withColumnRenamed("estimate", "richness")


def approx_state_distances(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate pairwise Hamming distances between the listed states' sets of sighted plants."""
    output = output or new_scratch_path(spark, "sketched")
    sightings = flora.filter_complete_sightings(
        read_table(spark, data_dir, "sightings")
    )
    pairs = sightings.select("state", "plant").toDF("entity", "feature")
    listed_pairs = restrict_entities(pairs, flora.listed_states(spark, data_dir))
    state_sketches = sketches.sketch_features(
        listed_pairs, ["entity"], sketches.DISTANCE_PRECISION
    )
    stored = write_table(state_sketches, f"{output}/sketches")
    return sketches.estimate_distances(stored).toDF("state_a", "state_b", "distance")
