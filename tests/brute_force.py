"""Brute-force reference implementations used to verify the Spark jobs."""

import hashlib
from collections import Counter, defaultdict
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np


def count_frequent_itemsets(baskets, min_count, max_size=None):
    """Count every subset of every basket and keep those that occur at least `min_count` times."""
    counts = Counter()
    for basket in baskets:
        items = sorted(set(basket or ()) - {None})
        for size in range(1, (max_size or len(items)) + 1):
            counts.update(combinations(items, size))
    return {items: count for items, count in counts.items() if count >= min_count}


def count_frequent_sequences(sequences, min_count, prefix=()):
    """Yield each frequent sequential pattern and its count. Sequences are lists of `(time, item)`."""
    counts = Counter(
        item for events in sequences for item in {item for _, item in events}
    )
    for item, count in counts.items():
        if count >= min_count:
            yield (*prefix, item), count
            suffixes = [
                [event for event in events if event[0] > first_time]
                for events in sequences
                for first_time in sorted(
                    time for time, event_item in events if event_item == item
                )[:1]
            ]
            yield from count_frequent_sequences(suffixes, min_count, (*prefix, item))


def sort_by_hash(values, seed):
    return sorted(
        values, key=lambda value: hashlib.md5(f"{seed}:{value}".encode()).hexdigest()
    )


class BinaryMean:
    """Centroid of binary feature sets, with squared Euclidean distances as exact fractions."""

    def __init__(self, members):
        self.size = len(members)
        self.totals = Counter(feature for member in members for feature in member)
        self._from_zero = sum(total**2 for total in self.totals.values())

    def distance(self, point):
        delta = sum(
            (self.size - self.totals[f]) ** 2 - self.totals[f] ** 2 for f in point
        )
        return Fraction(self._from_zero + delta, self.size**2)


class DenseMean:
    """Centroid of dense numeric vectors."""

    def __init__(self, members):
        self.size = len(members)
        self.vector = np.mean(members, axis=0).tolist()

    def distance(self, point):
        return sum((x - mean) ** 2 for x, mean in zip(point, self.vector))


@dataclass
class KMeansResult:
    cluster: dict
    distance: dict
    means: dict
    log: list

    def rows(self):
        return [
            (point_id, self.cluster[point_id], float(distance))
            for point_id, distance in self.distance.items()
        ]


def group_by_cluster(assignments):
    """Return the sorted members of each cluster."""
    members = defaultdict(list)
    for point_id in sorted(assignments):
        members[assignments[point_id]].append(point_id)
    return dict(members)


def means_of(points, assignments, centroid_cls):
    members = group_by_cluster(assignments)
    return {
        label: centroid_cls([points[point_id] for point_id in members[label]])
        for label in members
    }


def find_nearest_centroid(point, centroids):
    """Return `(distance, label)` for the nearest centroid, breaking ties by smallest label."""
    return min(
        (centroid.distance(point), label) for label, centroid in centroids.items()
    )


def run_kmeans(points, centroid_cls, seeds=(), start=None, max_iter=300):
    """Run k-means from seed point ids or from the initial centroids in `start`.

    The log records `(reassigned points, cluster count, cost)` for each iteration.
    """
    centroids = start or {
        seed: centroid_cls([points[seed]]) for seed in seeds if seed in points
    }
    assignments, log = {}, []
    while len(log) < max_iter and (not log or log[-1][0]):
        nearest = {
            point_id: find_nearest_centroid(point, centroids)
            for point_id, point in points.items()
        }
        n_reassigned = sum(
            assignments.get(point_id) != label
            for point_id, (_, label) in nearest.items()
        )
        assignments = {point_id: label for point_id, (_, label) in nearest.items()}
        centroids = means_of(points, assignments, centroid_cls)
        log.append(
            (
                n_reassigned,
                len(centroids),
                sum(float(distance) for distance, _ in nearest.values()),
            )
        )
    return KMeansResult(
        assignments,
        {point_id: d for point_id, (d, _) in nearest.items()},
        centroids,
        log,
    )


def compute_dense_cost(points, assignments):
    """Return the sum of squared distances from each point to its cluster's centroid."""
    centroids = means_of(points, assignments, DenseMean)
    return sum(
        centroids[label].distance(points[point_id])
        for point_id, label in assignments.items()
    )
