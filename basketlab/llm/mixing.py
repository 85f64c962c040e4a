"""Mix sources to target weights by upsampling or downsampling documents with balanced sampling."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.functions.values import nested_literal
from basketlab.llm.cube import MAX_LANDING_UNITS, run_flight_phase, run_landing_phase
from basketlab.llm.support.columns import (
    doc_id_sort_key,
    text_or_empty,
    split_on_whitespace,
)
from basketlab.llm.support.tasks import map_groups, mix64
from basketlab.llm.support.workspace import Table, Workspace
from basketlab.scaling.ordering import add_row_index

CELLS_PER_SOURCE = 2**32


@dataclass(frozen=True)
class Recipe:
    """Configuration for a source mix.

    `weights` maps sources to weights, and unlisted sources default to 0. It may also be a sequence,
    which is cycled over the sources in code point order, nulls last. The word budget is `share`
    times the total word count and is allocated by weight. Each target is capped at `max_repeats`
    times the source size, and the excess is redistributed by weight. `cell_size` is the number of
    documents balanced together in the first round.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1,)
    share: float = 1.0
    max_repeats: int = 3
    seed: int = 0
    cell_size: int = 1024


def plan_mix(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns one row per input row: `doc_id`, `source`, `size` in words, the source's `source_size`
    and `target`, `copies`, and `taken` (the sampled word count). Each document gets its source's
    sampling rate, rounded up or down by the cube method. A source's word count then differs from
    the target by at most half its longest document, and its number of copies is within two of the
    expected value. The result depends on the seed but not on the partitioning.

    Null text has zero words. A null `source` or `doc_id` is treated as a regular value. A source
    with no words contributes nothing. Copies are split evenly across duplicate rows. Texts are
    never truncated, other columns are ignored, and empty input produces empty output.
    """
    units = _sample_units(docs, recipe).frame
    exploded = units.withColumn(
        "twin", F.explode(F.sequence(F.lit(0), F.col("twins") - 1))
    )
    copies = F.expr("(copies + twin) div twins")
    return exploded.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def mix_sources(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """Resample `docs` using the copy counts from `plan_mix`, leaving the columns unchanged.

    If rows share `doc_id`, `source` and `text`, an arbitrary one supplies the other columns.
    """
    copies = _sample_units(docs, recipe).select(
        doc_id_sort_key().alias("id"), "key", "twins", "copies"
    )
    keyed = docs.select(
        doc_id_sort_key().alias("id"),
        _document_key().alias("key"),
        F.struct("*").alias("row"),
    )
    sampled = copies.join_to(keyed, ["id", "key"]).where(F.col("copies") > 0)
    if not copies.frame.where(F.col("twins") > 1).isEmpty():
        deduplicated = sampled.where(F.col("twins") > 1).dropDuplicates(["id", "key"])
        sampled = sampled.where(F.col("twins") == 1).unionByName(deduplicated)
    return sampled.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _document_key() -> Column:
    return F.xxhash64("doc_id", F.isnull("source"), "source", F.isnull("text"), "text")


def _stratum_key() -> Column:
    """Build a null-safe join key for `source` that sorts nulls last."""
    name = F.coalesce("source", F.lit(""))
    return F.struct(F.isnull("source").alias("unknown"), name.alias("name")).alias(
        "stratum"
    )


def _sample_units(docs: DataFrame, recipe: Recipe) -> Table:
    """Return each distinct document with its input row count (`twins`) and total `copies`."""
    workspace = Workspace(docs.sparkSession, "mixing")
    word_count = F.size(split_on_whitespace(text_or_empty())).cast("long")
    doc_sizes = docs.select(
        "doc_id", "source", _document_key().alias("key"), word_count.alias("size")
    )
    units = workspace.store(
        doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("twins"))
    ).frame
    sources = workspace.store(_compute_source_targets(workspace, units, recipe))

    sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    expected_copies = F.least(sampling_rate, F.lit(recipe.max_repeats)) * F.col("twins")
    with_cells = sources.join_to(units.select("*", _stratum_key()), ["stratum"]).select(
        *units.columns,
        "source_size",
        "target",
        (F.col("rank") * CELLS_PER_SOURCE + F.pmod("key", "cells")).alias("cell"),
        F.floor(expected_copies).alias("copies"),
        (expected_copies - F.floor(expected_copies)).alias("chance"),
    )
    (max_cells,) = sources.frame.agg(F.max("cells")).first()
    rounded = _round_probabilities(workspace, with_cells, max_cells or 1, recipe)
    copies = F.col("copies") + F.col("chance").cast("long")
    sampled = workspace.store(
        rounded.withColumn("copies", copies).drop("cell", "chance")
    )
    workspace.keep_only(sampled)
    return sampled


def _compute_source_targets(
    workspace: Workspace, units: DataFrame, recipe: Recipe
) -> DataFrame:
    """Compute each source's size, rank, target and cell count without collecting the sources."""
    totals = units.groupBy(_stratum_key()).agg(
        F.sum(F.col("size") * F.col("twins")).alias("source_size"),
        F.ceil(F.count("*") / recipe.cell_size).alias("cells"),
    )
    ranked = add_row_index(totals, "stratum", "rank")
    sources = workspace.store(
        ranked.withColumn("weight", _source_weight(recipe.weights))
    ).frame
    cap = F.col("source_size") * float(recipe.max_repeats)

    # Water-filling: `level` is the words per unit of weight, and rises as sources reach their caps.
    level = 0.0
    while True:
        is_capped = cap <= F.col("weight") * level
        allocated = F.sum(F.when(is_capped, cap).otherwise(0))
        remaining = F.sum("source_size") * recipe.share - allocated
        (next_level,) = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()
        if next_level is None or next_level <= level:
            return sources.withColumn("target", F.least(cap, F.col("weight") * level))
        level = next_level


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if not isinstance(weights, Mapping):
        index = (F.col("rank") % len(weights)).cast("int")
        return nested_literal(list(weights), "array<double>")[index]
    named_weights = {
        source: weight for source, weight in weights.items() if source is not None
    }
    weight = F.try_element_at(
        nested_literal(named_weights, "map<string, double>"), F.col("stratum.name")
    )
    null_source_weight = F.when(F.col("stratum.unknown"), float(weights.get(None, 0)))
    return F.coalesce(null_source_weight, weight, F.lit(0.0))


def _round_probabilities(
    workspace: Workspace, units: DataFrame, num_cells: int, recipe: Recipe
) -> DataFrame:
    """Round inclusion probabilities to 0 or 1 with the cube method.

    Each round runs the flight phase per cell and merges the undecided units into fewer cells.
    The landing phase runs once per source, in the final round.
    """
    fan_in = max(recipe.cell_size // MAX_LANDING_UNITS, 2)
    is_undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
    cell_index = F.col("cell") % CELLS_PER_SOURCE
    decided_dfs = []
    while True:
        balance_fn = partial(
            _balance_batch, (recipe.seed, len(decided_dfs)), num_cells == 1
        )
        balanced = workspace.store(
            map_groups(units, "cell", balance_fn, units.schema)
        ).frame
        decided_dfs.append(balanced.where(~is_undecided))
        if num_cells == 1:
            return reduce(DataFrame.union, decided_dfs)
        merged_cell = F.col("cell") - cell_index + F.floor(cell_index / fan_in)
        units = balanced.where(is_undecided).withColumn("cell", merged_cell)
        num_cells = -(-num_cells // fan_in)


def _balance_batch(
    seed: tuple[int, int], last: bool, units: pa.RecordBatch
) -> pa.RecordBatch:
    units = units.sort_by([("cell", "ascending"), ("key", "ascending")])
    cells, sizes, probs, keys = (
        units[n].to_numpy() for n in ("cell", "size", "chance", "key")
    )
    salt = np.random.default_rng(seed).integers(2**63)
    probs = run_flight_phase(cells, sizes, probs, mix64(keys ^ salt))
    if last:
        probs = run_landing_phase(cells, sizes, probs)
    return units.set_column(
        units.schema.get_field_index("chance"), "chance", pa.array(probs)
    )
