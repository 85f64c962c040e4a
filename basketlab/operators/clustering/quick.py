"""K-means variants for dense points, initialized from a summary to converge in few iterations."""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.operators.clustering.dense import (
    DenseCentroids,
    DenseSpace,
    nearest_mean,
)
from basketlab.operators.clustering.lloyd import Clustering, LloydRun, iterate
from basketlab.operators.clustering.summary import (
    Summary,
    summarise_points,
    summary_size,
)

ROOT_PATH = "r"
# Stop iterating once the relative cost decrease falls below this threshold.
TOLERANCE = 2e-3
MAX_PASSES = 20


def quick_kmeans(points: DataFrame, k: int, seed: int = 0) -> Clustering:
    """Run k-means with `k` clusters numbered from 0, capped at one per distinct vector."""
    initial = summarise_points(points, summary_size(k), seed).clustered(k, seed)
    labels = list(range(len(initial.weights)))
    return refine(points, DenseCentroids(labels, "int", initial.weights, initial.means))


def divisive_kmeans(points: DataFrame, k: int, seed: int = 0) -> Clustering:
    """Run bisecting k-means with `k` clusters, capped at one per distinct vector.

    Clusters are labelled by tree path: `r`, then `0` or `1` for each split. Each step picks the
    split that reduces the cost most. Lloyd iterations then reassign boundary points between leaves.
    """
    summary = summarise_points(points, summary_size(k), seed)
    leaves = {ROOT_PATH: _Split(summary, seed)} if len(summary.weights) else {}
    while len(leaves) < k and any(leaf.halves for leaf in leaves.values()):
        path = max(
            leaves, key=lambda name: (len(leaves[name].halves), leaves[name].gain)
        )
        for child_idx, child in enumerate(leaves.pop(path).halves):
            leaves[f"{path}{child_idx}"] = _Split(child, seed)
    paths = sorted(leaves)
    sizes = np.array([leaves[path].centre.weights[0] for path in paths])
    means = np.array([leaves[path].centre.means[0] for path in paths])
    return refine(points, DenseCentroids(paths, "string", sizes, means))


def tree_nodes(leaves: DataFrame) -> DataFrame:
    """Aggregate leaf centroids into `path, size, centroid` for every node of the tree."""
    prefix = F.col("cluster").substr(F.lit(1), F.col("depth")).alias("path")
    mean = (F.sum(F.col("value") * F.col("size")) / F.sum("size")).alias("mean")
    sorted_coords = F.sort_array(F.collect_list(F.struct("coordinate", "mean")))
    return (
        leaves.withColumn("depth", F.explode(F.sequence(F.lit(1), F.length("cluster"))))
        .select(prefix, "size", F.posexplode("centroid").alias("coordinate", "value"))
        .groupBy("path", "coordinate")
        .agg(F.sum("size").alias("size"), mean)
        .groupBy("path")
        .agg(F.max("size").alias("size"), sorted_coords["mean"].alias("centroid"))
    )


class _Split:
    """A summary subset's centroid, its best bisection if any, and the resulting cost reduction."""

    def __init__(self, part: Summary, seed: int):
        self.centre = part.grouped(np.zeros(len(part.weights), np.int64))
        centroids = part.clustered(2, seed).means
        labels = nearest_mean(part.means, centroids)
        children = [
            Summary(part.means[labels == i], part.weights[labels == i]) for i in (0, 1)
        ]
        self.halves = children if all(len(child.weights) for child in children) else []
        self.gain = part.cost(self.centre.means) - part.cost(centroids)


def refine(points: DataFrame, initial: DenseCentroids) -> Clustering:
    """Run Lloyd iterations on all points, reseeding empty clusters at the worst-fitting point."""
    with DenseSpace(points) as space:
        result, centroids = Clustering(space, LloydRun(initial)), initial
        for _ in initial.labels:
            result = Clustering(space, LloydRun(centroids))
            iterate(space, [result.run], MAX_PASSES, TOLERANCE)
            current = result.run.current
            empty_labels = [
                label for label in initial.labels if label not in current.labels
            ]
            if not empty_labels:
                break
            assignments_df = DenseSpace(
                points.withColumn("kept", F.col("vector"))
            ).assign(current)
            farthest = assignments_df.orderBy(F.desc("distance"), "entity").head()[
                "kept"
            ]
            labels = sorted([*current.labels, empty_labels[0]])
            idx = labels.index(empty_labels[0])
            means, sizes = np.insert(current.means, idx, farthest, 0), np.insert(
                current.sizes, idx, 1
            )
            centroids = replace(current, labels=labels, sizes=sizes, means=means)
        return result
