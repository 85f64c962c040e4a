"""Market-basket mining and clustering on PySpark. See the README for an overview."""

import sys

from pyspark import cloudpickle

from basketlab.operators.baskets import (
    distinct_items,
    head_baskets,
    item_support,
    latest_baskets,
    restrict_entities,
    restrict_items,
)
from basketlab.operators.clustering.centroids import (
    cluster_members,
    seed_centroids,
    update_centroids,
)
from basketlab.operators.clustering.kmeans import (
    assign_nearest,
    first_assignment,
    item_kmeans,
    kmeans,
    kmeans_from,
    kmeans_restarts,
)
from basketlab.operators.clustering.lloyd import Clustering
from basketlab.operators.clustering.seeds import sample_seeds
from basketlab.operators.distances import item_distances, squared_distance
from basketlab.operators.mining.counting import itemset_support
from basketlab.operators.mining.itemsets import frequent_itemsets, top_itemsets
from basketlab.operators.mining.rules import (
    association_rules,
    rule_interest,
    rules_from,
    score_rules,
    top_interests,
    top_rules,
)
from basketlab.operators.vectors import (
    contains_item,
    dense_vectors,
    incidence,
    key_vectors,
)
from basketlab.scaling.storage import current_version
from basketlab.sources.text import (
    index_baskets,
    ordered_baskets,
    read_baskets,
    write_lines,
)

# Pickle the package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "Clustering",
    "assign_nearest",
    "association_rules",
    "cluster_members",
    "contains_item",
    "current_version",
    "dense_vectors",
    "distinct_items",
    "first_assignment",
    "frequent_itemsets",
    "head_baskets",
    "incidence",
    "index_baskets",
    "item_distances",
    "item_kmeans",
    "item_support",
    "itemset_support",
    "key_vectors",
    "kmeans",
    "kmeans_from",
    "kmeans_restarts",
    "latest_baskets",
    "ordered_baskets",
    "read_baskets",
    "restrict_entities",
    "restrict_items",
    "rule_interest",
    "rules_from",
    "sample_seeds",
    "score_rules",
    "seed_centroids",
    "squared_distance",
    "top_interests",
    "top_itemsets",
    "top_rules",
    "update_centroids",
    "write_lines",
]
