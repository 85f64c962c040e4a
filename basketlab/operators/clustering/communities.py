"""Soft clustering of baskets into overlapping communities of items (Hofmann's aspect model, 1999).

The model covers all items, regardless of cardinality. In each expectation-maximisation (EM) pass,
every block of baskets receives the weights for its items and allocates their occurrences across
the communities. Spark sums these expected counts to produce the next model.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.functions.values import get_element_type
from basketlab.operators.routing import (
    PAYLOADS_SCHEMA,
    ShardedItemModel,
    RoutedBlocks,
    ServedBlock,
)
from basketlab.scaling.batches import (
    SparseVector,
    from_dense,
    matrix_to_lists,
    to_dense,
)

DEFAULT_PASSES = 6
STEPS_PER_PASS = 16
# Prior strength as a pseudocount: observed counts outweigh the prior beyond this many occurrences.
# Without smoothing, an item seen once would only reinforce its basket's initial assignment.
PRIOR_MENTIONS = 3.0
MIXTURE_PRIOR = 0.01


@dataclass(frozen=True)
class Communities:
    """The fitted community model, as two DataFrames.

    `profiles` is `item, shares`: each item's probability within each community. `mixtures` is the
    baskets with `mixture` (the basket's community proportions) and the dominant `community`.
    """

    profiles: DataFrame
    mixtures: DataFrame


def fit_soft_communities(
    baskets: DataFrame, k: int, seed: int, passes: int = DEFAULT_PASSES
) -> Communities:
    """Fit `k` communities to the `items` of all baskets. Other columns pass through to `mixtures`.

    An empty basket has a uniform mixture. `community` is null when the top weight is tied.
    """
    blocks = RoutedBlocks(baskets, "items")
    item_type = get_element_type(baskets, "items")

    def init_weights(item: Column) -> Column:
        hashes = (F.xxhash64(item, F.lit(seed), F.lit(n)) for n in range(k))
        return F.array(*(F.pmod(item_hash, F.lit(100)) + 1 for item_hash in hashes))

    weights = blocks.fill(init_weights, k)
    blocks.cache()
    try:
        for _ in range(passes):
            allocate = partial(_allocate_mentions, _community_totals(weights))
            weights = blocks.add_up(
                blocks.map_blocks(weights, allocate, PAYLOADS_SCHEMA), k
            )
    finally:
        blocks.release()

    totals = _community_totals(weights)
    normalize = partial(_normalize_weights, totals)
    infer = partial(_infer_mixtures, totals)
    profiles = blocks.map_items(
        weights, normalize, f"item {item_type}, shares array<double>"
    )
    schema = f"key {blocks.key_type}, mixture array<double>"
    inferred = blocks.map_blocks(weights, infer, schema, keyed=True)
    max_weight = F.array_max("mixture")
    has_unique_max = F.size(F.array_remove("mixture", max_weight)) == k - 1
    community = F.when(
        has_unique_max, F.array_position("mixture", max_weight) - 1
    ).cast("int")
    mixtures = blocks.with_other_columns(inferred).withColumn("community", community)
    return Communities(profiles, mixtures)


def _community_totals(weights: ShardedItemModel) -> np.ndarray:
    return np.maximum(weights.totals(np.sum, "double"), np.finfo(float).tiny)


def _normalize_weights(
    totals: np.ndarray, items: pa.Array, weights: SparseVector
) -> list:
    return [items, matrix_to_lists(to_dense(weights, len(items), len(totals)) / totals)]


class _BlockFit:
    """Local EM state for one block: basket mixtures and per-item community probabilities."""

    def __init__(self, block: ServedBlock, totals: np.ndarray):
        self.block = block
        self.sizes = (totals / totals.sum())[:, None]
        self.believed = self.leanings = _shrink_to_prior(block.counts, self.sizes)
        self.mixtures = np.full((len(totals), len(block.lengths)), 1 / len(totals))

    def step(self) -> np.ndarray:
        """Compute the posteriors, update the mixtures, and return the expected counts by item."""
        rows, codes = self.block.rows, self.block.codes
        posteriors = self.mixtures.take(rows, axis=1) * (
            self.leanings / self.sizes
        ).take(codes, axis=1)
        posteriors /= posteriors.sum(axis=0)
        self.mixtures = MIXTURE_PRIOR + _sums(posteriors, rows, len(self.block.lengths))
        self.mixtures /= self.mixtures.sum(axis=0)
        return _sums(posteriors, codes, self.block.counts.shape[1])


def _sums(values: np.ndarray, group_ids: np.ndarray, num_groups: int) -> np.ndarray:
    return np.array(
        [np.bincount(group_ids, row, num_groups) for row in values], np.float64
    )


def _shrink_to_prior(counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
    return (counts + PRIOR_MENTIONS * prior) / (counts.sum(axis=0) + PRIOR_MENTIONS)


def _allocate_mentions(totals: np.ndarray, block: ServedBlock) -> list:
    """Compute a block's expected counts. Running several local EM steps saves distributed passes."""
    fit = _BlockFit(block, totals)
    for step in range(STEPS_PER_PASS):
        expected_counts = fit.step()
        # Warm-up: the first steps only fit the mixtures to the current model.
        if step >= STEPS_PER_PASS // 4:
            fit.leanings = _shrink_to_prior(expected_counts, fit.believed)
    return block.parcels(from_dense(expected_counts.T))


def _infer_mixtures(totals: np.ndarray, block: ServedBlock) -> list:
    fit = _BlockFit(block, totals)
    for _ in range(STEPS_PER_PASS):
        fit.step()
    return [block.stored["keys"][0].values, matrix_to_lists(fit.mixtures.T)]
