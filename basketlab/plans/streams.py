"""Streaming job backfills that replay stored tables in arrival order, with restarts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.functions.items import join_sorted_items
from basketlab.operators.clustering.kmeans import assign_nearest
from basketlab.operators.mining.itemsets import Threshold
from basketlab.plans.models import fit_pre_holdout_clustering, mine_state_rules
from basketlab.plans.settings import NUM_CLUSTERS, PLANT_THRESHOLD, SEED, format_itemset
from basketlab.scaling.storage import new_scratch_path, write_table
from basketlab.sources import flora
from basketlab.sources.tables import read_table
from basketlab.streaming.baskets import BasketUpserts, IncidencePairs, OutingBaskets
from basketlab.streaming.clusters import ClusterDrift, OnlineKMeans
from basketlab.streaming.job import StreamJob
from basketlab.streaming.patterns import (
    ItemSupport,
    MonthlyPairs,
    RecentItemsets,
    RuleSuggestions,
)

WINDOW_MONTHS = 12
MONTHLY_THRESHOLD = Threshold(support=0.01, count=2)
ALLOWED_LATENESS = timedelta(days=30)
SESSION_GAP = timedelta(minutes=30)


def stream_state_support(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each state's basket count and support as checklist files arrive."""
    job = ItemSupport(spark, output or new_scratch_path(spark, "support"))
    lines = read_table(spark, data_dir, "plant_lines").withColumnRenamed(
        "line", "value"
    )
    return job.replay(lines, "line_pos").withColumnRenamed("item", "state")


def stream_frequent_itemsets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Mine frequent plant itemsets over a sliding one-year window of surveys."""
    output = output or new_scratch_path(spark, "recent")
    job = RecentItemsets(spark, output, PLANT_THRESHOLD, WINDOW_MONTHS)
    return _replay_table(job, data_dir, "surveys").withColumn(
        "items", format_itemset("items")
    )


def stream_basket_upserts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest revision of each plant, keeping deletions as tombstones."""
    job = BasketUpserts(spark, output or new_scratch_path(spark, "upserts"))
    states = F.when(F.col("op") == "put", join_sorted_items("items")).alias("states")
    revisions = _replay_table(job, data_dir, "plant_revisions")
    return revisions.select(F.col("key").alias("plant"), "revision_id", "op", states)


def stream_incidence_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally build sparse state vectors, handling late and duplicate sightings."""
    job = IncidencePairs(spark, output or new_scratch_path(spark, "pairs"))
    return _replay_table(job, data_dir, "sightings")


def stream_monthly_plant_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Mine frequent plant pairs per month, excluding surveys beyond the allowed lateness."""
    output = output or new_scratch_path(spark, "monthly")
    job = MonthlyPairs(spark, output, MONTHLY_THRESHOLD, ALLOWED_LATENESS)
    plant_cols = F.get("items", 0).alias("plant_a"), F.get("items", 1).alias("plant_b")
    return _replay_table(job, data_dir, "surveys").select(
        "month", *plant_cols, "freq", "baskets"
    )


def stream_outing_baskets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize sightings into one plant basket per outing and write a basket table."""
    output = output or new_scratch_path(spark, "outings")
    outings = _replay_table(
        OutingBaskets(spark, output, SESSION_GAP), data_dir, "sightings"
    )
    baskets = write_table(outings, f"{output}/baskets").withColumn(
        "items", format_itemset("items")
    )
    return baskets.toDF(
        "observer_id", "started_at", "ended_at", "sighting_count", "plants"
    )


def stream_rule_suggestions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Suggest each incoming basket's most likely missing state using precomputed rules."""
    output = output or new_scratch_path(spark, "suggestions")
    rules = write_table(mine_state_rules(spark, data_dir), f"{output}/rules")
    return _replay_table(
        RuleSuggestions(spark, output, rules), data_dir, "plant_revisions"
    )


def stream_cluster_drift(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each saved cluster's monthly size and fit to detect when retraining is needed."""
    output = output or new_scratch_path(spark, "drift")
    centroids = write_table(
        fit_pre_holdout_clustering(spark, data_dir).centroids, f"{output}/centroids"
    )
    return _replay_table(
        ClusterDrift(spark, output, centroids), data_dir, "specimens", "measured_at"
    )


def stream_online_kmeans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit centroids in one streaming pass and report cluster size and cost over all specimens."""
    job = OnlineKMeans(
        spark, output or new_scratch_path(spark, "online"), NUM_CLUSTERS, SEED
    )
    centroids = _replay_table(job, data_dir, "specimens", "measured_at")
    points = flora.specimen_points(spark, data_dir)
    by_cluster = assign_nearest(points, centroids).groupBy("cluster")
    metrics = by_cluster.agg(
        F.count("*").alias("size"), F.sum("distance").alias("cost")
    )
    return centroids.select("cluster", "centroid").join(metrics, "cluster")


def _replay_table(
    job: StreamJob, data_dir: str, table: str, arrival_col: str = "received_at"
) -> DataFrame:
    return job.replay(read_table(job.spark, data_dir, table), arrival_col)
