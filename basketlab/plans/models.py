"""Initial models shared by the batch and streaming analyses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.functions.values import year_start
from basketlab.operators.clustering.kmeans import kmeans
from basketlab.operators.clustering.lloyd import Clustering
from basketlab.operators.mining.rules import association_rules
from basketlab.plans.settings import (
    NUM_CLUSTERS,
    MIN_CONFIDENCE,
    HOLDOUT_YEAR,
    SEED,
    STATE_SUPPORT,
)
from basketlab.sources import flora
from basketlab.sources.tables import read_table


def mine_state_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between states at the default support and confidence thresholds."""
    return association_rules(
        flora.checklist(spark, data_dir), STATE_SUPPORT, MIN_CONFIDENCE
    )


def fit_pre_holdout_clustering(spark: SparkSession, data_dir: str) -> Clustering:
    """Fit k-means on the specimens measured before the holdout year."""
    specimens = read_table(spark, data_dir, "specimens")
    training_specimens = specimens.where(
        F.col("measured_at") < year_start(HOLDOUT_YEAR)
    )
    return kmeans(flora.as_specimen_points(training_specimens), NUM_CLUSTERS, SEED)
