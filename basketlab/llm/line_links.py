"""Verify candidate line pairs with lossless prefilters and a distributed edit distance check."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.llm import edit_screens
from basketlab.llm.edit_similarity import is_edit_similar
from basketlab.llm.support.passes import (
    get_shuffle_partitions,
    partition_predicates,
    union,
)
from basketlab.llm.support.workspace import MIN_TASK_BYTES, Table, Workspace
from basketlab.scaling.limits import SLOT_BYTES

# For dissimilar lines with fewer characters, the bound costs more than the edit distance itself.
# In longer lines, nearly every segment has a nearby match by chance, so count bigrams instead.
LONG_LINE_THRESHOLD = 2000


@dataclass(frozen=True)
class LinePairVerifier:
    """Verifies candidate pairs `a, b` against `lines`, which has the columns `node, text`.

    Tables are stored in `work`, and each step shuffles at most about `budget` bytes.
    """

    work: Workspace
    lines: DataFrame
    similarity: float
    budget: int

    def of_close_pairs(self, pairs: Table) -> Table:
        """Return the matching pairs without prefiltering, which saves little when most match."""
        return self._similar(pairs, self._texts(pairs), 0)

    def of_chance_pairs(self, pairs: Table) -> Table:
        """Return the matching pairs, prefiltering first because most candidates are dissimilar."""
        texts, text = self._texts(pairs), F.col("text")
        short_text = F.when(
            F.length(text) < LONG_LINE_THRESHOLD, edit_screens.last_bytes(text)
        )
        encoded = texts.select("node", short_text.alias("text"))
        prefilter = partial(edit_screens.with_enough_pieces, self.similarity)
        if texts.small:
            candidates = self._passing(pairs, encoded, prefilter)
        else:
            encoded = self.work.store(encoded.frame)
            self.work.discard(texts)
            candidates = self._passing(pairs, encoded, prefilter)
            self.work.discard(encoded)
            texts = self._texts(candidates)
        if candidates.rows:
            candidates = self._with_like_bigrams(candidates, texts)
        return (
            self._similar(candidates, texts, LONG_LINE_THRESHOLD)
            if candidates.rows
            else candidates
        )

    def _with_like_bigrams(self, pairs: Table, texts: Table) -> Table:
        """Drop pairs of long lines that have too few bigrams in common."""
        is_long = F.length("text") >= LONG_LINE_THRESHOLD * self.similarity
        counts = self.work.store(edit_screens.bigram_counts(texts.frame.where(is_long)))
        if not counts.rows:
            return pairs
        short_lines = texts.frame.where(~is_long).select(
            "node", F.lit(None).alias("bigrams")
        )
        num_short = texts.rows - counts.rows
        all_counts = union(
            [counts, Table(short_lines, num_short, 2 * SLOT_BYTES * num_short)]
        )
        may_match = edit_screens.passes_bigram_filter(
            F.col("bigrams_a"), F.col("bigrams_b"), self.similarity
        )
        return self._passing(pairs, all_counts, lambda df: df.where(may_match))

    def _similar(self, pairs: Table, texts: Table, min_bound_length: int) -> Table:
        """Return the pairs that meet the edit similarity threshold."""
        is_match = is_edit_similar(
            F.col("text_a"), F.col("text_b"), self.similarity, min_bound_length
        )
        # Spark would push a plain filter down below the shuffle that distributes the pairs.
        matched_pair = F.inline(F.when(is_match, F.array(F.struct("a", "b"))))
        return self._passing(
            pairs, texts, lambda df: df.select(matched_pair), costly=True
        )

    def _texts(self, pairs: Table) -> Table:
        """Return `node, text` for the lines referenced by `pairs`."""
        endpoints = pairs.frame.select(F.explode(F.array("a", "b")).alias("node"))
        nodes = Table(endpoints, 2 * pairs.rows, pairs.size)
        if not nodes.small:
            nodes = self.work.store(endpoints.distinct(), pairs)
        lines = self.lines.select("node", "text")
        return self.work.store(nodes.join_to(lines, ["node"], "left_semi"))

    def _passing(
        self,
        pairs: Table,
        values: Table,
        filter_fn: Callable[[DataFrame], DataFrame],
        costly: bool = False,
    ) -> Table:
        """Filter pairs with `filter_fn`, which gets both nodes' `values`, suffixed `_a` and `_b`.

        A `costly` filter may take seconds on a few kilobytes, so data size does not predict its
        runtime. Its pairs are repartitioned across all tasks, however few pairs there are.
        """
        _, value_col = values.frame.columns
        values_a, values_b = (
            values.select(
                F.col("node").alias(side), F.col(value_col).alias(f"{value_col}_{side}")
            )
            for side in ("a", "b")
        )

        def join_values(pairs_df: DataFrame, right_values: Table) -> DataFrame:
            return right_values.join_to(values_a.join_to(pairs_df, ["a"]), ["b"])

        def filter_and_store(df: DataFrame) -> Table:
            return self.work.store(filter_fn(df).select("a", "b"))

        size_bytes = pairs.rows * values.size / values.rows
        target_partitions = (
            pairs.rows if costly else math.ceil(size_bytes / MIN_TASK_BYTES)
        )
        num_partitions = min(target_partitions, get_shuffle_partitions(pairs.frame))
        if values.small:
            return filter_and_store(
                join_values(pairs.frame.repartition(num_partitions, "a", "b"), values_b)
            )
        results = []
        # The joins shuffle one value per pair, and repartitioning the pairs shuffles both.
        for predicate in partition_predicates(
            math.ceil((3 if costly else 1) * size_bytes / self.budget), "b"
        ):
            df = join_values(pairs.frame.where(predicate), values_b.where(predicate))
            results.append(
                filter_and_store(
                    df.repartition(num_partitions, "a", "b") if costly else df
                )
            )
        return union(results)
