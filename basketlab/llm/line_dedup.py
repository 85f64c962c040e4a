"""Corpus-wide fuzzy line deduplication using only DataFrame operations."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.llm import run_search, simhash
from basketlab.llm.line_links import LinePairVerifier
from basketlab.llm.support import graph
from basketlab.llm.support.columns import digest, doc_id_sort_key, let, text_or_empty
from basketlab.llm.support.workspace import Table, Workspace

CROWDED_BUCKET = 1000
# Each substring search pass shuffles the larger of this and half the size of the distinct lines.
PASS_BYTES = 256 * 2**20
LETTER_PATTERN = r"\p{IsAlphabetic}"
# Matches runs of non-alphanumeric characters, except a single space, which needs no replacement.
SEPARATOR_PATTERN = r"[^\p{IsAlphabetic}\p{N}](?:[^\p{IsAlphabetic}\p{N}]+|(?<! ))"
WHITESPACE_PATTERN = r"\p{IsWhite_Space}+"


def remove_repeated_lines(
    docs: DataFrame, max_distance: int = 3, min_similarity: float = 0.8
) -> DataFrame:
    """Keep only the first line, by `doc_id` and line number, of each near-duplicate cluster.

    Text is split on line feeds, and lines are normalised to lowercase words and numbers without
    punctuation. Lines with no letters have only their whitespace normalised. Blank lines are
    always kept.

    Clusters are connected components of matching lines. Two normalised lines match if one minus
    their edit distance over the longer length is at least `min_similarity`. Lines whose SimHash
    fingerprints differ in at most `max_distance` bits are compared first, followed by lines that
    are not yet connected and share a substring. There are no false positives. For a pair exactly
    at the threshold with randomly placed edits, the false negative rate is at most 1%, and it is
    lower with fewer or clustered edits. Edits spaced evenly across a whole line can hide a match.

    Returns the rows of `docs` with the remaining `text`, the original `n_lines`, and the zero-based
    indices of the `removed_lines`. A null text stays null and has no lines. A null `doc_id` sorts
    last. Rows with the same id are ordered by a hash of their text, and duplicate rows count as one
    document and get identical results. Lines are never truncated, and empty input gives empty
    output. Other columns are preserved, unless an output column has the same name.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(f"min_similarity must be in (0, 1], got {min_similarity}")
    workspace = Workspace(docs.sparkSession, "line-dedup")
    exploded = docs.select(
        *_document_key_columns(),
        F.posexplode(_normalized_lines()).alias("number", "text"),
    )
    non_blank = exploded.where(F.col("text") != "")
    lines = workspace.store(non_blank.withColumn("node", digest(F.col("text")))).frame
    components = _cluster_similar_lines(
        workspace, lines.select("node", "text"), max_distance, min_similarity
    )
    removals = workspace.store(
        _find_duplicate_lines(workspace, lines.drop("text"), components)
    )
    workspace.keep_only(removals)

    rows = docs.drop("n_lines", "removed_lines").select(
        *_document_key_columns(), F.struct("*").alias("row")
    )
    removed_indices = F.coalesce("removed", F.array().cast("array<int>"))
    raw_lines = F.split("row.text", "\n")
    return (
        removals.join_to(rows, ["id", "print"], "left")
        .select(
            F.col("row")
            .withField("text", _remove_lines(raw_lines, removed_indices))
            .alias("row"),
            F.coalesce(F.array_size(raw_lines), F.lit(0)).cast("long").alias("n_lines"),
            removed_indices.alias("removed_lines"),
        )
        .select("row.*", "n_lines", "removed_lines")
    )


def _document_key_columns() -> tuple[Column, Column]:
    return doc_id_sort_key().alias("id"), F.xxhash64("text").alias("print")


def _normalized_lines() -> Column:
    def normalize(line: Column) -> Column:
        words = F.when(
            line.rlike(LETTER_PATTERN),
            F.regexp_replace(F.lower(line), SEPARATOR_PATTERN, " "),
        )
        return F.trim(words.otherwise(F.regexp_replace(line, WHITESPACE_PATTERN, " ")))

    return F.transform(F.split(text_or_empty(), "\n"), normalize)


def _remove_lines(lines: Column, removed_indices: Column) -> Column:
    def join_remaining(all_lines: Column) -> Column:
        indices = F.array_except(
            F.sequence(F.lit(0), F.array_size(all_lines) - 1), removed_indices
        )
        return F.array_join(F.transform(indices, lambda i: all_lines[i]), "\n")

    return let(lines, join_remaining)


def _cluster_similar_lines(
    workspace: Workspace, lines: DataFrame, distance: int, similarity: float
) -> Table:
    """Return the connected components of the distinct lines, searching by compact numeric id."""
    # Partial aggregation deduplicates hot lines within each task before the only text shuffle.
    deduplicated = lines.dropDuplicates(["node"]).withColumnRenamed("node", "digest")
    distinct = workspace.store(
        deduplicated.withColumns(
            {"node": F.monotonically_increasing_id(), "length": F.length("text")}
        )
    )
    texts = distinct.frame.select("node", "text")
    budget = max(PASS_BYTES, distinct.size // 2)
    simhash_components = _link_fingerprints(
        workspace, texts, distance, similarity, budget
    )
    components = run_search.link_lines(
        workspace, distinct, simhash_components, similarity, budget, CROWDED_BUCKET
    )
    clustered = components.join_to(distinct.frame.select("node", "digest"), ["node"])
    # Component ids are at most eight bytes, so they cannot collide with a singleton line's digest.
    component_id = F.unhex(F.hex("component"))
    return workspace.store(
        clustered.select("digest", component_id).toDF("node", "component")
    )


def _link_fingerprints(
    workspace: Workspace,
    lines: DataFrame,
    distance: int,
    similarity: float,
    budget: int,
) -> Table:
    """Cluster near-identical lines cheaply to avoid searching their many shared substrings."""
    fingerprints = workspace.store(simhash.compute_fingerprints(lines))
    masks = simhash.block_masks(distance, fingerprints.rows)
    is_near = partial(simhash.within_distance, distance)
    members = workspace.store(
        _find_candidate_lines(workspace, fingerprints.frame, masks, is_near)
    )

    def verify_pairs(pairs: Table) -> DataFrame:
        return (
            LinePairVerifier(workspace, texts, similarity, budget)
            .of_close_pairs(pairs)
            .frame
        )

    candidate_nodes = workspace.store(members.frame.select("node").distinct(), members)
    texts = workspace.store(candidate_nodes.join_to(lines, ["node"], "left_semi")).frame
    return graph.connect_buckets(
        workspace, members, graph.singleton_components(lines), is_near, verify_pairs
    )


def _find_candidate_lines(
    workspace: Workspace,
    prints: DataFrame,
    masks: list[int],
    is_near: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return `bucket, node, sketch` for lines that may have a near-duplicate in that bucket.

    The self-join shuffles only fingerprints and stops at the first match. Oversized buckets skip
    the join, and all their members become candidates.
    """
    counts = workspace.store(prints.groupBy("fingerprint").count()).frame
    bucketed = simhash.with_buckets(counts.select("fingerprint"), masks)
    oversized = workspace.store(
        bucketed.groupBy("bucket").count().where(F.col("count") > CROWDED_BUCKET)
    )
    small_buckets = oversized.join_to(bucketed, ["bucket"], "left_anti")
    left = F.col("own.fingerprint")
    right = F.col("other.fingerprint")
    join_cond = (
        (F.col("own.bucket") == F.col("other.bucket"))
        & is_near(left, right)
        & (left != right)
    )
    exact_matches = simhash.with_buckets(
        counts.where(F.col("count") > 1).drop("count"), masks[:1]
    )
    candidates = (
        small_buckets.alias("own")
        .join(small_buckets.alias("other"), join_cond, "left_semi")
        .unionByName(oversized.join_to(bucketed, ["bucket"], "left_semi"))
        .unionByName(exact_matches)
    )
    members = workspace.store(candidates.distinct()).join_to(prints, ["fingerprint"])
    return members.withColumnRenamed("fingerprint", "sketch")


def _find_duplicate_lines(
    workspace: Workspace, lines: DataFrame, components: Table
) -> DataFrame:
    """Return the line indices to drop, as `removed`, for each document with duplicate lines."""
    position = F.struct("id", "print", "number")
    clustered = graph.with_component(lines, components)
    repeated = workspace.store(
        clustered.groupBy("component").count().where(F.col("count") > 1)
    )
    members = workspace.store(
        repeated.join_to(clustered.drop("node"), ["component"], "left_semi")
    ).frame
    first_lines = workspace.store(
        members.groupBy("component").agg(F.min(position).alias("first"))
    )
    duplicates = first_lines.join_to(members, ["component"]).where(
        position != F.col("first")
    )
    removed_indices = F.sort_array(F.collect_set("number")).alias("removed")
    return duplicates.groupBy("id", "print").agg(removed_indices)
