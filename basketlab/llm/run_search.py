"""Find lines that share a run of characters, in passes that each fit a disk budget.

One join key per character takes many times the size of the text. Each pass therefore processes a
subset of the buckets, stores the colliding line pairs, and frees its shuffle files. Every bucket
belongs to exactly one pass: the budget only affects partitioning, and no run is skipped.

Nearly all candidates are false positives. Exact prefilters reject most of them before the edit
distance is computed.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate, chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.llm import edit_screens, shared_runs
from basketlab.llm.line_links import LinePairVerifier
from basketlab.llm.support import graph
from basketlab.llm.support.passes import (
    get_shuffle_partitions,
    partition_predicates,
    union,
)
from basketlab.llm.support.workspace import Table, Workspace

# At 256+ characters, lines in the same language have character counts too similar to filter on.
SHORT_LEVELS = 8
# Compressed shuffle bytes per run, and the extra bytes for its line's character counts.
RUN_BYTES = 30
CHAR_COUNT_BYTES = 24
# Approximate bucket collisions per byte of candidate pairs, since few pass the prefilters.
COLLISIONS_PER_BYTE = 2
NUM_SLOTS = 2**16
SAMPLING_INTERVAL = 64
MAX_PARTS = 8
GROUP_PARTNERS = 8
# Comparing runs is much cheaper than shuffling them, so each tile spans several slices.
TILE_SLICES = 4


def link_lines(
    workspace: Workspace,
    lines: Table,
    components: Table,
    similarity: float,
    budget_bytes: int,
    hot_threshold: int,
) -> Table:
    """Merge the `components` of similar lines that share a run of characters.

    `lines` has the columns `node, text, length`. Each step shuffles at most about `budget_bytes`,
    unless a single bucket needs more. Buckets with over `hot_threshold` runs use a tiled join.
    """
    lines_df = lines.frame.select("node", "text", "length")
    return _SharedRunSearch(
        workspace, lines_df, similarity, budget_bytes, hot_threshold
    ).extend(components)


@dataclass(frozen=True)
class _SharedRunSearch:
    """A shared-run similarity search over all `lines`."""

    work: Workspace
    lines: DataFrame
    similarity: float
    budget: int
    crowd: int

    def extend(self, components: Table) -> Table:
        """Merge components in hot buckets first, then check unconnected pairs from the rest."""
        is_short = F.col("level") < SHORT_LEVELS
        short_lines = shared_runs.explode_length_classes(
            self._tallied(), self.similarity
        ).where(is_short)
        long_lines = shared_runs.explode_length_classes(
            self.lines, self.similarity
        ).where(~is_short)
        classified_lines = short_lines.unionByName(
            long_lines.withColumns(
                dict.fromkeys(edit_screens.CHAR_COUNT_COLUMNS, F.lit(0))
            )
        )
        run_bytes = RUN_BYTES + is_short.cast("long") * CHAR_COUNT_BYTES
        shuffle_bytes = F.sum((F.col("length") - F.col("width") + 1) * run_bytes)
        level_bytes = dict(
            classified_lines.groupBy("level").agg(shuffle_bytes).collect()
        )
        if not level_bytes:
            return components
        all_runs = shared_runs.runs(classified_lines)
        bucket_stats = self.work.store(_estimate_bucket_stats(all_runs))
        is_hot = F.col("size") > self.crowd
        hot_buckets = self.work.store(
            bucket_stats.frame.where(is_hot).select("bucket", "size"), bucket_stats
        )
        for members in self._gathered(self._members(all_runs, hot_buckets)):
            components = self._connect(members, components)

        sparse_buckets = bucket_stats.frame.where(~is_hot)
        for level, collisions in (
            sparse_buckets.groupBy("level").sum("meetings").collect()
        ):
            level_bytes[level] += collisions // COLLISIONS_PER_BYTE
        short_level_bytes = {
            level: level_bytes.pop(level, 0) for level in range(SHORT_LEVELS)
        }
        passes = chain(
            _split_into_passes(short_lines, short_level_bytes, self.budget),
            _split_into_passes(long_lines, level_bytes, self.budget),
        )
        for pairs in self._gathered(
            _find_candidate_pairs(runs, hot_buckets) for runs in passes
        ):
            components = self._link(pairs, components)
        return components

    def _tallied(self) -> DataFrame:
        short_lines = self.lines.where(F.col("length") < 2**SHORT_LEVELS)
        char_counts = self.work.store(edit_screens.tallies(short_lines))
        return self.work.store(char_counts.join_to(short_lines, ["node"])).frame

    def _gathered(self, dfs: Iterator[DataFrame]) -> Iterator[Table]:
        """Materialize `dfs` in batches that fill the budget, deleting each before the next."""
        for first_df in dfs:
            batch = [self.work.store(first_df)]
            while sum(table.size for table in batch) < self.budget:
                if (df := next(dfs, None)) is None:
                    break
                batch.append(self.work.store(df))
            if any(table.rows for table in batch):
                yield union(batch)
            self.work.discard(*batch)

    def _members(self, runs: DataFrame, hot_buckets: Table) -> Iterator[DataFrame]:
        """Yield the members of `hot_buckets`, one DataFrame per pass."""
        if not hot_buckets.rows:
            return
        total_bytes = hot_buckets.frame.agg(F.sum("size")).first()[0] * (
            RUN_BYTES + CHAR_COUNT_BYTES
        )
        for predicate in partition_predicates(
            math.ceil(total_bytes / self.budget), "bucket"
        ):
            members = hot_buckets.join_to(
                _select_join_columns(runs.where(predicate)), ["bucket"], "left_semi"
            )
            yield shared_runs.build_run_sketches(members, _carried(runs))

    def _link(self, pairs: Table, components: Table) -> Table:
        """Verify a few pairs that connect most of each duplicate group, then all unconnected ones."""
        scratch = Workspace(self.work.spark, "line-links")
        merged = components
        for candidates in (_select_likely_pairs(pairs.frame), pairs.frame):
            unconnected = scratch.store(
                graph.filter_unconnected_pairs(candidates, merged), pairs
            )
            if unconnected.rows and (edges := self._confirm(scratch, unconnected)).rows:
                merged = graph.merge_components(scratch, merged, edges)
        return self._take_over(scratch, merged, components)

    def _connect(self, members: Table, components: Table, depth: int = 0) -> Table:
        """Merge components within buckets, partitioning recursively if the tiles exceed the budget.

        Each partition is sized just before it runs, so groups connected by then add no cost.
        """
        num_buckets, tiled_rows = _estimate_tiled_rows(
            graph.with_component(members.frame, components)
        ).first()
        if not num_buckets:
            return components
        num_parts = min(
            math.ceil(tiled_rows * members.size / members.rows / self.budget),
            num_buckets,
        )
        if num_parts > 1:
            for predicate in partition_predicates(
                min(num_parts, MAX_PARTS), "bucket", F.lit(depth)
            ):
                components = self._connect(
                    members.where(predicate), components, depth + 1
                )
            return components
        scratch = Workspace(self.work.spark, "line-links")

        def verify_pairs(pairs: Table) -> DataFrame:
            return self._confirm(scratch, pairs).frame

        merged = graph.connect_buckets(
            scratch,
            members,
            components,
            _is_candidate_pair,
            verify_pairs,
            _find_pairs_by_tile,
        )
        return self._take_over(scratch, merged, components)

    def _take_over(self, scratch: Workspace, merged: Table, previous: Table) -> Table:
        """Replace the `previous` components with the `merged` ones and clear `scratch`."""
        if merged is not previous:
            merged = self.work.store(merged.frame, merged)
            self.work.discard(previous)
        scratch.keep_only()
        return merged

    def _confirm(self, scratch: Workspace, pairs: Table) -> Table:
        return LinePairVerifier(
            scratch, self.lines, self.similarity, self.budget
        ).of_chance_pairs(pairs)


def _carried(runs: DataFrame) -> list[str]:
    """Return the names of the line-level columns present in `runs`."""
    return [
        name
        for name in ("length", "allowed", *edit_screens.CHAR_COUNT_COLUMNS)
        if name in runs.columns
    ]


def _select_join_columns(runs: DataFrame) -> DataFrame:
    return runs.select("bucket", "node", "place", "before", *_carried(runs))


def _is_candidate_pair(a: Column, b: Column, tallied: bool = True) -> Column:
    is_candidate = shared_runs.may_start_match(a, b) & shared_runs.within_edit_budget(
        a, b
    )
    return (
        is_candidate & edit_screens.passes_char_count_filter(a, b)
        if tallied
        else is_candidate
    )


def _find_candidate_pairs(runs: DataFrame, hot_buckets: Table) -> DataFrame:
    """Return pairs `a, b` with the `count` of their prefiltered collisions outside `hot_buckets`.

    Both sides of the self-join reuse the same shuffle.
    """

    def build_sketch(side: str) -> Column:
        positions = (F.col(f"{side}.place").alias(name) for name in ("first", "last"))
        return F.struct(
            *positions, *(f"{side}.{name}" for name in ("before", *_carried(runs)))
        )

    sparse_runs = hot_buckets.join_to(
        _select_join_columns(runs), ["bucket"], "left_anti"
    )
    join_condition = (F.col("a.bucket") == F.col("b.bucket")) & (
        F.col("a.node") < F.col("b.node")
    )
    is_candidate = _is_candidate_pair(
        build_sketch("a"),
        build_sketch("b"),
        edit_screens.CHAR_COUNT_COLUMNS[0] in runs.columns,
    )
    joined = sparse_runs.alias("a").join(
        sparse_runs.alias("b").hint("merge"), join_condition & is_candidate
    )
    return joined.select("a.node", "b.node").toDF("a", "b").groupBy("a", "b").count()


def _estimate_bucket_stats(runs: DataFrame) -> DataFrame:
    """Estimate `level, bucket, size, meetings` from a sample. Used only to plan the search."""
    sample = runs.where(
        F.pmod(F.xxhash64("node", "place"), F.lit(SAMPLING_INTERVAL)) == 0
    )
    count = F.col("count")
    bucket_counts = sample.groupBy("level", "bucket").count().where(count > 1)
    collisions = count * (count - 1) * (SAMPLING_INTERVAL**2 // 2)
    return bucket_counts.withColumns(
        {"size": count * SAMPLING_INTERVAL, "meetings": collisions}
    ).drop("count")


def _select_likely_pairs(pairs: DataFrame) -> DataFrame:
    """Select one pair per line that collides repeatedly with many others, which is rare by chance."""
    repeated_pairs = pairs.where(F.col("count") > 1).groupBy("b")
    first_pairs = repeated_pairs.agg(
        F.min("a").alias("a"), F.count("*").alias("partners")
    )
    return first_pairs.where(F.col("partners") >= GROUP_PARTNERS)


def _split_into_passes(
    classified_lines: DataFrame, level_bytes: dict[int, int], budget_bytes: int
) -> Iterator[DataFrame]:
    """Yield all runs in equally sized passes, given the size of each level in `level_bytes`.

    Each level's buckets are hashed into slots, and the concatenated levels are split into equal
    byte ranges. A pass therefore only generates runs for the levels that its range overlaps.
    """
    sizes = [
        level_bytes.get(level, 0) for level in range(shared_runs.NUM_LENGTH_CLASSES)
    ]
    *starts, total_bytes = accumulate(sizes, initial=0)
    num_passes = math.ceil(total_bytes / budget_bytes)
    if not num_passes:
        return

    def get_slot_boundary(pass_index: int) -> Column:
        byte_offset = pass_index * total_bytes // num_passes
        slots = (
            (byte_offset - start) * NUM_SLOTS // max(size, 1)
            for start, size in zip(starts, sizes)
        )
        return F.lit([min(max(slot, 0), NUM_SLOTS) for slot in slots])[F.col("level")]

    slot = F.col("bucket").bitwiseAND(NUM_SLOTS - 1)
    for low, high in pairwise(map(get_slot_boundary, range(num_passes + 1))):
        pass_lines = classified_lines.withColumns(
            {"low": low, "span": high - low}
        ).where(F.col("span") > 0)
        # Use one comparison instead of two, because each would recompute the run's hash.
        in_range = (slot - F.col("low")).bitwiseAND(NUM_SLOTS - 1) < F.col("span")
        yield shared_runs.runs(pass_lines).where(in_range)


def _find_pairs_by_tile(
    placed: DataFrame, near: Callable[[Column, Column], Column]
) -> DataFrame:
    """Pair each pivot with `near` members of other components in its bucket, using a tiled join.

    A small input produces many comparisons, so the join uses flat columns and all shuffle partitions.
    """
    join_keys = ["bucket", "pivot_slice", "other_slice"]

    def count_slices(side: str) -> Column:
        return F.ceil(F.col(f"{side}_slices") / TILE_SLICES)

    def replicate_to_tiles(df: DataFrame, side: str, opposite_side: str) -> DataFrame:
        own_slice = F.pmod(F.xxhash64("node"), count_slices(side)).alias(
            f"{side}_slice"
        )
        opposite_slices = F.explode(
            F.sequence(F.lit(0), count_slices(opposite_side) - 1)
        ).alias(f"{opposite_side}_slice")
        flattened = df.select(
            "bucket",
            own_slice,
            opposite_slices,
            "node",
            "component",
            "is_pivot",
            "sketch.*",
        )
        return flattened.repartition(
            get_shuffle_partitions(flattened), *join_keys
        ).alias(side)

    def build_sketch(side: str) -> Column:
        return F.struct(
            *(f"{side}.{name}" for name in placed.schema["sketch"].dataType.names)
        )

    pivots = replicate_to_tiles(placed.where("is_pivot"), "pivot", "other").hint(
        "merge"
    )
    joined = replicate_to_tiles(placed, "other", "pivot").join(pivots, join_keys)
    candidates = joined.where(
        (F.col("pivot.component") != F.col("other.component"))
        & (~F.col("other.is_pivot") | (F.col("pivot.node") < F.col("other.node")))
        & near(build_sketch("pivot"), build_sketch("other"))
    )
    return graph.distinct_pairs(
        candidates.select("pivot.node", "other.node").toDF("a", "b")
    )


def _estimate_tiled_rows(labelled_members: DataFrame) -> DataFrame:
    """Return one row: the number of multi-component buckets and the estimated rows in their tiles."""
    bucket_stats = labelled_members.groupBy("bucket").agg(
        F.count("*").alias("size"), F.count_distinct("component").alias("components")
    )
    tiled_rows = (
        2
        * F.col("size")
        * F.ceil(F.col("components") / (graph.TILE_SIDE * TILE_SLICES))
    )
    return bucket_stats.where(F.col("components") > 1).agg(
        F.count("*"), F.sum(tiled_rows)
    )
