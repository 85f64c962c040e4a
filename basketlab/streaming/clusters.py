"""Streaming jobs for dense vectors: cluster drift monitoring and single-pass k-means."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.functions.values import month_label
from basketlab.operators.clustering.dense import DenseSpace
from basketlab.operators.clustering.summary import (
    Summary,
    summarise_points,
    summary_size,
)
from basketlab.scaling.limits import create_local_df
from basketlab.sources.batch_table import BatchTable
from basketlab.sources.flora import as_specimen_points
from basketlab.sources.tables import SCHEMAS
from basketlab.streaming.job import StreamJob


class ClusterDrift(StreamJob):
    """Assigns incoming specimens to fixed centroids to monitor cluster drift."""

    schema = SCHEMAS["specimens"]

    def __init__(self, spark: SparkSession, folder: str, centroids: DataFrame):
        super().__init__(spark, folder)
        self.centroids = DenseSpace.from_table(centroids)
        table_schema = f"entity long, month string, cluster {self.centroids.label_type}, distance double"
        self.assignments = BatchTable(spark, f"{folder}/assignments", table_schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        month = F.coalesce(month_label("measured_at"), F.lit("unknown")).alias("month")
        return DenseSpace(as_specimen_points(stream, month)).assign(self.centroids)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.assignments.apply(batch_id, batch_df)

    def result(self) -> DataFrame:
        """Return `month, cluster, size, mean_distance`."""
        by_month = self.assignments.read().groupBy("month", "cluster")
        return by_month.agg(
            F.count("*").alias("size"), F.avg("distance").alias("mean_distance")
        )


class OnlineKMeans(StreamJob):
    """Fits up to `k` centroids in a single pass over the specimen stream.

    Maintains a summary of many more than `k` micro-clusters and reclusters it after each batch, so
    late-emerging clusters can still get a centroid. Summary rows are stored with a null `cluster`.
    """

    schema = SCHEMAS["specimens"]

    def __init__(self, spark: SparkSession, folder: str, k: int, seed: int = 0):
        super().__init__(spark, folder)
        self.k, self.seed = k, seed
        table_schema = "cluster int, vector array<double>, weight double"
        self.models = BatchTable(spark, f"{folder}/models", table_schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return as_specimen_points(stream)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        size = summary_size(self.k)
        previous_df = self.models.last_batch(before=batch_id).where(
            F.col("cluster").isNull()
        )
        summaries = [
            Summary.of(previous_df.toArrow()),
            summarise_points(batch_df, size, self.seed),
        ]
        summary = Summary.merged(summaries, size, self.seed)
        centroids = summary.clustered(self.k, self.seed)
        rows = [
            *zip(np.arange(len(centroids.weights)), centroids.means, centroids.weights),
            *(
                (None, mean, weight)
                for mean, weight in zip(summary.means, summary.weights)
            ),
        ]
        self.models.apply(
            batch_id, create_local_df(self.spark, rows, self.models.schema).coalesce(1)
        )

    def result(self) -> DataFrame:
        """Return `cluster, size, centroid`, where `size` is the cluster's total summary weight."""
        centroids = self.models.last_batch().dropna(subset="cluster")
        size = F.col("weight").cast("long").alias("size")
        return centroids.select("cluster", size, F.col("vector").alias("centroid"))
