"""Match association rules to baskets that contain the antecedent but not the consequent."""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketlab.functions.items import item_set, join_sorted_items
from basketlab.operators.mining.blocks import Bitmaps, Block, encode_itemsets
from basketlab.operators.mining.counting import containment_join, distinct_sets
from basketlab.scaling.joins import salted_join
from basketlab.scaling.limits import collect_bounded
from basketlab.scaling.storage import materialize

RULE_COLUMNS = ["antecedent", "consequent", "confidence"]

# A group of rules in priority order: the index of the first rule, followed by chunks of encoded
# antecedents and consequents.
RankedRules = tuple[int, list[tuple[np.ndarray, np.ndarray]]]


class RuleMatcher:
    """Find the best matching rule for each basket.

    Rules are ranked by highest confidence, then smallest consequent, then shortest antecedent, then
    smallest antecedent. With `per_item`, the best rule is selected for each consequent. Rule sets
    within the size limit are sent to every task; larger ones are joined to the baskets.
    """

    def __init__(self, rules: DataFrame, per_item: bool):
        self.per_item = per_item
        self.rules = rules.select(
            F.col("antecedent").alias("needed"),
            join_sorted_items("antecedent").alias("antecedent"),
            "consequent",
            "confidence",
            (-F.col("confidence")).alias("doubt"),
            F.size("antecedent").alias("length"),
        )
        leading_cols = ["consequent", "doubt"] if per_item else ["doubt", "consequent"]
        self._order = [*leading_cols, "length", "antecedent"]
        self._local = collect_bounded(self.rules)

    def suggest(self, baskets: DataFrame, keep_unmatched: bool = False) -> DataFrame:
        """Replace `items` with the best rule's `antecedent` (text), `consequent` and `confidence`.

        With `keep_unmatched`, baskets with no matching rule are kept with null rule columns.
        """
        if self._local is None:
            return self._by_joining(baskets, keep_unmatched)
        ranked_rules = self._local.sort_by(
            [(name, "ascending") for name in self._order]
        )
        rule_arrays = [ranked_rules[name].combine_chunks() for name in RULE_COLUMNS]
        vocabulary, rule_groups = self._contests(ranked_rules)
        passthrough_df = baskets.drop("items")
        output_cols = passthrough_df.columns + RULE_COLUMNS

        def apply_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bitmaps = Bitmaps(Block.of(batch["items"]), vocabulary)
                passthrough = batch.drop_columns("items")
                unmatched = np.full(len(batch), keep_unmatched)
                for rule_group in rule_groups:
                    for row_indices, rule_indices in _find_first_matching_rules(
                        bitmaps, rule_group
                    ):
                        unmatched[row_indices] = False
                        matched_arrays = [
                            column.take(rule_indices) for column in rule_arrays
                        ]
                        yield pa.record_batch(
                            passthrough.take(row_indices).columns + matched_arrays,
                            output_cols,
                        )
                null_arrays = [
                    pa.nulls(unmatched.sum(), column.type) for column in rule_arrays
                ]
                yield pa.record_batch(
                    passthrough.filter(unmatched).columns + null_arrays, output_cols
                )

        schema = StructType(
            [*passthrough_df.schema, *self.rules.select(*RULE_COLUMNS).schema]
        )
        return baskets.mapInArrow(apply_rules, schema.toNullable())

    def _contests(self, ranked_rules: pa.Table) -> tuple[pa.Array, list[RankedRules]]:
        antecedents = ranked_rules["needed"].to_pylist()
        consequents = ranked_rules["consequent"].to_pylist()
        vocabulary = list(
            {*consequents, *(item for items in antecedents for item in items)}
        )
        group_sizes = [len(consequents)]
        if self.per_item:
            group_sizes = [len(list(group)) for _, group in groupby(consequents)]
        rule_groups, offset = [], 0
        for group_size in group_sizes:
            span = slice(offset, offset + group_size)
            antecedent_chunks = encode_itemsets(antecedents[span], vocabulary)
            consequent_chunks = encode_itemsets(
                [[item] for item in consequents[span]], vocabulary
            )
            rule_groups.append(
                (offset, list(zip(antecedent_chunks, consequent_chunks)))
            )
            offset += group_size
        return pa.array(vocabulary), rule_groups

    def _by_joining(self, baskets: DataFrame, keep_unmatched: bool) -> DataFrame:
        normalized_df = materialize(
            baskets.withColumn("items", F.sort_array(item_set("items")))
        )
        best_rules = (
            containment_join(distinct_sets(normalized_df), self.rules, "needed")
            .where(~F.array_contains("items", F.col("consequent")))
            .groupBy("items", *(["consequent"] if self.per_item else []))
            .agg(
                F.min_by(F.struct(*RULE_COLUMNS), F.struct(*self._order)).alias("rule")
            )
            .select("items", "rule.*")
        )
        join_type = "left" if keep_unmatched else "inner"
        return salted_join(normalized_df, best_rules, ["items"], join_type).drop(
            "items"
        )


def _find_first_matching_rules(
    bitmaps: Bitmaps, rule_group: RankedRules
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of matched baskets and of the first rule in the group that matches each."""
    rule_offset, chunks = rule_group
    matched_mask = np.uint64(0)
    for antecedents, consequents in chunks:
        matches = bitmaps.covers(antecedents) & ~(
            bitmaps.covers(consequents) | matched_mask
        )
        cumulative_matches = np.bitwise_or.accumulate(matches, axis=0)
        matches[1:] &= ~cumulative_matches[:-1]
        matched_mask = matched_mask | cumulative_matches[-1]
        rule_indices, word_indices = np.nonzero(matches)
        bits = np.flatnonzero(
            np.unpackbits(
                matches[rule_indices, word_indices].view(np.uint8), bitorder="little"
            )
        )
        yield word_indices[bits >> 6] * 64 + (bits & 63), rule_offset + rule_indices[
            bits >> 6
        ]
        rule_offset += len(antecedents)
