"""Clustering evaluation metrics and diagnostics that avoid pairwise point comparisons."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlab.functions.values import nested_literal, exact_product
from basketlab.functions.vectors import dense_distance
from basketlab.operators.clustering.centroids import cluster_means
from basketlab.operators.clustering.kmeans import assign_nearest
from basketlab.operators.clustering.lloyd import Clustering
from basketlab.operators.clustering.space import MAX_CLUSTERS
from basketlab.scaling.joins import lookup_join
from basketlab.scaling.limits import collect_rows_or_raise
from basketlab.scaling.ordering import add_row_index, top_per_group
from basketlab.scaling.storage import materialize


def silhouette(clustering: Clustering) -> DataFrame:
    """Return `cluster, size, silhouette` using squared distance. Singleton clusters score 0.

    A point's mean squared distance to a cluster's members is its distance to the centroid plus the
    within-cluster variance, so the exact score needs no pairwise distances.
    """
    distances_df = clustering.space.assign(clustering.run.current, all_distances=True)
    if not clustering.converged:
        distances_df = distances_df.drop("cluster").join(
            clustering.assignments, "entity"
        )
    labels = clustering.centroids.agg(F.sort_array(F.collect_set("cluster"))).scalar()
    cluster_idx = (
        (F.array_position(labels, F.col("cluster")) - 1).cast("int").alias("own")
    )
    members_df = materialize(distances_df.select("cluster", cluster_idx, "distances"))
    stats_df = members_df.groupBy("own").agg(
        F.count("*"), F.avg(F.get("distances", "own"))
    )
    stats = sorted(stats_df.collect())
    size = F.get(nested_literal([size for _, size, _ in stats], "array<long>"), "own")
    variances = nested_literal([variance for _, _, variance in stats], "array<double>")

    mean_distances = F.zip_with(
        "distances", variances, lambda dist, variance: dist + variance
    )
    terms_df = members_df.withColumn("means", mean_distances).select(
        "cluster",
        F.try_divide(F.get("means", "own") * size, size - 1).alias("a"),
        F.array_min(F.filter("means", lambda _, idx: idx != F.col("own"))).alias("b"),
    )
    score = F.coalesce(
        F.try_divide(F.col("b") - F.col("a"), F.greatest("a", "b")), F.lit(0.0)
    )
    return terms_df.groupBy("cluster").agg(
        F.count("*").alias("size"), F.avg(score).alias("silhouette")
    )


def score_label_agreement(assignments: DataFrame, label_col: str) -> DataFrame:
    """Score clusters against `label_col`, returning one `labelled, purity, adjusted_rand` row.

    Points with a null label are not scored, and a score whose denominator is 0 is null.
    """
    labelled_df = assignments.select(
        "cluster", F.col(label_col).alias("class")
    ).dropna()
    # The cube holds the contingency table (level 0), both marginals (1 and 2) and the total (3).
    cube = labelled_df.groupBy("cluster", "class").count().cube("cluster", "class")
    counts_df = cube.agg(
        F.grouping_id().alias("level"),
        F.sum("count").alias("n"),
        F.max("count").alias("commonest"),
    )

    def sum_at_level(level: int, value: Column) -> Column:
        return F.sum(F.when(F.col("level") == level, value))

    pairs = exact_product("n", F.col("n") - 1)
    joint, by_cluster, by_class, total = (
        sum_at_level(level, pairs).cast("double") for level in range(4)
    )
    num_labelled = sum_at_level(3, F.col("n"))
    chance_term = by_cluster * by_class
    denominator = by_cluster * (total - by_class) + by_class * (total - by_cluster)
    return counts_df.agg(
        F.coalesce(num_labelled, F.lit(0)).alias("labelled"),
        F.try_divide(sum_at_level(1, F.col("commonest")), num_labelled).alias("purity"),
        F.try_divide(2 * (joint * total - chance_term), denominator).alias(
            "adjusted_rand"
        ),
    )


def find_cluster_outliers(assignments: DataFrame, n: int) -> DataFrame:
    """Return each cluster's `n` farthest members, with `rank` and the cluster's `mean_distance`."""
    assignments_df = materialize(assignments)
    means_df = assignments_df.groupBy("cluster").agg(
        F.avg("distance").alias("mean_distance")
    )
    return top_per_group(
        assignments_df, "cluster", n, F.desc("distance"), "entity"
    ).join(means_df, "cluster")


def cluster_changes(before: Clustering, after: Clustering) -> DataFrame:
    """Return `cluster, size_before, size_after, stayed, shift` for each dense cluster of `before`.

    `shift` is the squared distance that the centroid moved, or null if the cluster was dropped.
    """
    join_keys = ["entity", "cluster"]
    retained_df = before.assignments.join(after.assignments, join_keys, "left_semi")
    retained_counts_df = retained_df.groupBy("cluster").agg(
        F.count("*").alias("stayed")
    )
    comparison_df = (
        before.centroids.toDF("cluster", "size_before", "old")
        .join(after.centroids.toDF("cluster", "size_after", "new"), "cluster", "left")
        .join(retained_counts_df, "cluster", "left")
        .fillna({"size_after": 0, "stayed": 0})
    )
    # Floating-point sums depend on order, so identical members can give slightly different means.
    is_unchanged = F.greatest("size_before", "size_after") == F.col("stayed")
    shift = (
        F.when(is_unchanged, 0.0).otherwise(dense_distance("old", "new")).alias("shift")
    )
    return comparison_df.select("cluster", "size_before", "size_after", "stayed", shift)


def find_distinctive_features(centroids: DataFrame, n: int) -> DataFrame:
    """Return `cluster, rank, feature, inside, outside` for each binary centroid's top `n` features.

    Features are ranked by their relative frequency inside the cluster minus that outside it.
    """
    centroids_df = materialize(centroids)
    sizes = collect_rows_or_raise(
        centroids_df.select("cluster", "size").distinct(), MAX_CLUSTERS, "clusters"
    )
    outside_size = F.greatest(sum(size for _, size in sizes) - F.col("size"), F.lit(1))
    feature_total = F.sum("total").over(Window.partitionBy("feature"))
    counts_df = centroids_df.dropna(subset="feature").select(
        "cluster",
        "feature",
        "size",
        F.col("total").alias("inside"),
        (feature_total - F.col("total")).alias("outside"),
    )
    # Both denominators are constant within a cluster, so cross-multiplying preserves the ranking.
    score = exact_product("inside", outside_size) - exact_product("outside", "size")
    ranked_df = top_per_group(counts_df, "cluster", n, score.desc(), "feature")
    return ranked_df.select("cluster", "rank", "feature", "inside", "outside")


def match_clusters(assignments: DataFrame, other_col: str) -> DataFrame:
    """Add `agrees`: whether a point's `cluster` matches its cluster in `other_col`.

    Two clusters match if each has its largest overlap with the other. Ties are broken by the
    smallest `entity` in the overlap, so the result is independent of the labels. `agrees` is null
    if either cluster is null.
    """
    join_keys = ["cluster", other_col]
    overlap_aggs = F.count("*").alias("shared"), F.min("entity").alias("first")
    overlaps_df = materialize(
        assignments.dropna(subset=join_keys).groupBy(join_keys).agg(*overlap_aggs)
    )
    left_df, right_df = (
        top_per_group(overlaps_df, key, 1, F.desc("shared"), "first")
        for key in join_keys
    )
    matched_df = left_df.join(right_df, join_keys, "left_semi").select(
        *join_keys, F.lit(True).alias("agrees")
    )
    both_assigned = F.isnotnull("cluster") & F.isnotnull(other_col)
    agrees = F.when(both_assigned, F.isnotnull("agrees")).alias("agrees")
    return lookup_join(assignments, matched_df, join_keys, "left").select(
        *assignments.columns, agrees
    )


def assign_leave_one_out(points: DataFrame) -> DataFrame:
    """Assign points with an existing `cluster` column to the nearest leave-one-out centroid.

    Adds the `nearest` cluster, its `distance`, and a `margin`: the distance to the point's own
    cluster minus that to the nearest other one. A larger margin suggests a mislabelled point. The
    margin is null for unassigned points and singleton clusters. Other columns are preserved.

    Removing a point from a cluster of size n scales its offset from the centroid by n / (n - 1),
    so centroids do not need to be recomputed.
    """
    centroids = materialize(cluster_means(points))
    sizes_df = centroids.groupBy(F.col("cluster").alias("nearest")).agg(
        F.max("size").alias("_size")
    )
    distances_df = assign_nearest(
        points.withColumnRenamed("cluster", "_own"), centroids, True
    )
    point_cols = distances_df.drop("cluster", "distance", "distances", "_own").columns
    exploded_df = distances_df.select(
        *point_cols, "_own", F.posexplode("distances").alias("_place", "distance")
    )
    candidates_df = lookup_join(
        exploded_df, add_row_index(sizes_df, "nearest", "_place"), ["_place"]
    )

    is_own_cluster = F.col("nearest").eqNullSafe(F.col("_own"))
    correction = F.when(
        is_own_cluster, F.try_divide("_size", F.col("_size") - 1) ** 2
    ).otherwise(1)
    distance = F.col("distance") * correction
    candidate = F.when(
        F.isnotnull(distance), F.struct(distance.alias("distance"), "nearest")
    )
    margin = F.min(F.when(is_own_cluster, distance)) - F.min(
        F.when(~is_own_cluster, distance)
    )
    nearest_df = candidates_df.groupBy(point_cols).agg(
        F.min(candidate).alias("_best"), margin.alias("margin")
    )
    return nearest_df.select(*point_cols, "_best.nearest", "_best.distance", "margin")
