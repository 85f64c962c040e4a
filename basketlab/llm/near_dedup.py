"""Near-duplicate detection with a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

A signature has 32 bands of four values. Tree t of the forest sorts all texts by their signature
rotated to start at band t, so texts with a long common prefix are adjacent.

1. Compare each text with its longest-common-prefix neighbours. This connects almost all of a
   near-duplicate cluster of any size, using two comparisons per text.
2. Split each tree into buckets by a one-band prefix, using a longer prefix if a bucket has too many
   distinct connected components. Find all remaining edges within each bucket.
3. Search each split one-band bucket in full for edges between components that are still
   disconnected.

All edges are verified against the full shingle sets, so there are no false positives. A pair with
similarity s shares a first band in some tree with probability 1 - (1 - s**4)**32. At 0.8, that is
a false negative rate of 5 in 10**8, regardless of how many other texts share the band.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.llm import minhash
from basketlab.llm.support import graph
from basketlab.llm.support.columns import digest, doc_id_sort_key, text_or_empty
from basketlab.llm.support.tasks import map_text_batches
from basketlab.llm.support.workspace import Table, Workspace
from basketlab.scaling.batches import matrix_to_lists
from basketlab.scaling.ordering import top_per_group

NUM_TREES = 32
BAND_ROWS = 4
SIGNATURE_SIZE = NUM_TREES * BAND_ROWS
PREFIX_DEPTHS = (1, 2, 4, 8)
PREFIX_COLUMNS = [f"prefix_{depth}" for depth in PREFIX_DEPTHS]
NUM_NEIGHBOURS = 2
SKETCH_DEVIATIONS = 6
BATCH_BYTES = 2**20

SIGNATURE_SCHEMA = (
    "doc_id long, node binary, n_shingles long, "
    "bands array<long>, bits array<long>, parities array<long>"
)


@dataclass(frozen=True)
class Similarity:
    """Configuration for near-duplicate matching.

    Texts match if the Jaccard similarity of their `width`-word shingles is at least `threshold`.
    A bucket with more than `region_size` components is searched in sub-buckets before it is
    searched in full. This affects performance but not the result.
    """

    width: int = 5
    threshold: float = 0.8
    region_size: int = 2048
    seed: int = 0


def mark_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest `doc_id` in the connected component, and that document is `kept`.
    Text is split into words on ASCII whitespace, with A to Z lowercased. A text shorter than the
    shingle width forms a single shingle. Null text and text with no words never match.

    A null `doc_id` sorts last. Rows with the same id but different texts are separate documents,
    and duplicate rows get identical results. Texts are compared in full, other columns are ignored,
    and empty input produces empty output.
    """
    workspace = Workspace(docs.sparkSession, "near-dedup")
    grouped = _group_near_duplicates(workspace, docs, similarity)
    component_id = F.when(F.isnull("first"), F.col("doc_id")).otherwise(
        F.col("first.doc_id")
    )
    marked = grouped.select("doc_id", "n_shingles", component_id.alias("component_id"))
    return marked.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each `mark_near_duplicates` component.

    Columns are unchanged. Identical rows are also deduplicated, unless they have no words.
    """
    workspace = Workspace(docs.sparkSession, "near-dedup")
    members = _group_near_duplicates(workspace, docs, similarity).where(
        F.isnotnull("first")
    )
    is_canonical = (F.col("first.id") == doc_id_sort_key()) & (
        F.col("first.node") == F.col("node")
    )
    keep_flags = workspace.store(
        members.groupBy(
            doc_id_sort_key().alias("id"), "node", is_canonical.alias("stays")
        ).count()
    )
    workspace.keep_only(keep_flags)
    keyed = docs.select(
        doc_id_sort_key().alias("id"), _node_key(), F.struct("*").alias("row")
    )
    retained = keep_flags.join_to(keyed, ["id", "node"], "left").where(
        ~F.col("stays").eqNullSafe(False)
    )
    has_duplicates = F.coalesce(F.col("count") > 1, F.lit(False))
    if not keep_flags.frame.where(F.col("stays") & has_duplicates).isEmpty():
        retained = retained.where(~has_duplicates).unionByName(
            retained.where(has_duplicates).dropDuplicates(["node"])
        )
    return retained.select("row.*")


def _node_key() -> Column:
    """Hash the text so that identical texts map to the same graph node."""
    return digest(text_or_empty()).alias("node")


def _group_near_duplicates(
    workspace: Workspace, docs: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each row with its component's canonical row as `first` (null for singletons)."""
    if similarity.width < 1 or not 0 < similarity.threshold <= 1:
        raise ValueError(
            f"width must be positive and threshold in (0, 1], got {similarity}"
        )
    texts = docs.select(
        F.col("doc_id").cast("long"), _node_key(), text_or_empty().alias("text")
    )
    signatures = workspace.store(
        map_text_batches(
            texts,
            partial(_compute_signature_batch, similarity),
            SIGNATURE_SCHEMA,
            BATCH_BYTES,
        )
    )
    non_empty = signatures.frame.where(F.col("n_shingles") > 0)
    sketch = F.struct("n_shingles", "bits", "parities").alias("sketch")
    nodes = workspace.store(
        non_empty.select("node", "bands", sketch).dropDuplicates(["node"])
    ).frame
    components = _connect(workspace, nodes, texts.drop("doc_id"), similarity)

    shingle_counts = signatures.frame.select("doc_id", "node", "n_shingles")
    members = workspace.store(graph.with_component(shingle_counts, components))
    groups = members.frame.where(F.col("n_shingles") > 0).groupBy("component")
    canonical_row = F.min(
        F.struct(doc_id_sort_key().alias("id"), "node", "doc_id")
    ).alias("first")
    component_stats = groups.agg(canonical_row, F.count("*").alias("size"))
    canonical_rows = workspace.store(
        component_stats.where(F.col("size") > 1).drop("size")
    )
    workspace.keep_only(members, canonical_rows)
    return canonical_rows.join_to(members.frame, ["component"], "left")


def _connect(
    workspace: Workspace, nodes: DataFrame, texts: DataFrame, similarity: Similarity
) -> Table:
    is_candidate = partial(_may_be_similar, similarity.threshold)
    jaccard_filter = partial(
        minhash.keep_similar, similarity.width, Fraction(str(similarity.threshold))
    )

    def verify_pairs(pairs: Table) -> DataFrame:
        return graph.with_texts(workspace, pairs, texts).mapInArrow(
            jaccard_filter, "a binary, b binary"
        )

    forest = workspace.store(_build_lsh_forest(nodes)).frame
    neighbours = workspace.store(_find_nearest_neighbours(forest)).frame
    with_sketches = graph.join_node_column(neighbours, nodes, "sketch")
    candidates = with_sketches.where(
        is_candidate(F.col("sketch_a"), F.col("sketch_b"))
    ).select("a", "b")
    edges = workspace.store(verify_pairs(workspace.store(candidates)))
    components = graph.merge_components(
        workspace, graph.singleton_components(nodes), edges
    )

    def is_candidate_in_bucket(a: Column, b: Column) -> Column:
        """Compare a pair only in its first shared bucket, as similar texts collide in many trees."""
        first_bucket = F.array_min(F.array_intersect(a["regions"], b["regions"]))
        return F.when(first_bucket == F.col("bucket"), is_candidate(a, b)).otherwise(
            False
        )

    def search_buckets(leaves: DataFrame, known_components: Table) -> Table:
        node_buckets = leaves.groupBy("node").agg(
            F.collect_list("bucket").alias("regions")
        )
        sketch = F.col("sketch").withField("regions", F.col("regions")).alias("sketch")
        members = node_buckets.join(nodes, "node").select(
            F.explode("regions").alias("bucket"), "node", sketch
        )
        return graph.connect_buckets(
            workspace,
            workspace.store(members),
            known_components,
            is_candidate_in_bucket,
            verify_pairs,
        )

    leaves = forest.select(
        "node", F.col(PREFIX_COLUMNS[0]).alias("bucket"), *PREFIX_COLUMNS[1:]
    )
    oversized = _find_oversized_buckets(
        workspace, leaves, components, similarity.region_size
    )
    buckets = _assign_prefix_buckets(
        workspace, leaves, oversized, components, similarity.region_size
    )
    components = search_buckets(buckets, components)
    if not oversized.rows:
        return components
    oversized_members = oversized.join_to(
        leaves.select("node", "bucket"), ["bucket"], "left_semi"
    )
    return search_buckets(oversized_members, components)


def _compute_signature_batch(
    similarity: Similarity, batch: pa.RecordBatch
) -> pa.RecordBatch:
    hashes, counts = minhash.hash_shingles(batch["text"], similarity.width)
    signature = minhash.compute_signatures(
        hashes, counts, SIGNATURE_SIZE, similarity.seed
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "node": batch["node"],
            "n_shingles": counts,
            "bands": matrix_to_lists(minhash.hash_bands(signature, BAND_ROWS)),
            "bits": matrix_to_lists(minhash.compute_bit_sketches(signature)),
            "parities": minhash.compute_parity_bitmaps(hashes, counts),
        }
    )


def _build_lsh_forest(nodes: DataFrame) -> DataFrame:
    """Return leaves that share a first band, with the previous `neighbour` and common `depth`.

    The trees are range-partitioned and sorted, so a skewed prefix is spread across many tasks.
    """
    leaves = nodes.select(
        "node",
        F.concat("bands", "bands").alias("bands"),
        F.explode(F.sequence(F.lit(0), F.lit(NUM_TREES - 1))).alias("tree"),
    )
    bands = [
        F.col("bands")[F.col("tree") + offset] for offset in range(max(PREFIX_DEPTHS))
    ]
    prefix_hashes = (F.hash(*bands[:depth]) for depth in PREFIX_DEPTHS[1:])
    with_prefixes = leaves.select(
        "node", F.xxhash64("tree", bands[0]), *prefix_hashes
    ).toDF("node", *PREFIX_COLUMNS)
    sort_cols = [*PREFIX_COLUMNS, "node"]
    trees = with_prefixes.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    schema = (
        f"{with_prefixes.schema.toNullable().toDDL()}, neighbour binary, depth long"
    )
    return trees.mapInArrow(_with_neighbours, schema)


def _with_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each leaf's previous `neighbour` and common prefix `depth`, dropping singleton buckets.

    The first and last leaves of a batch are always kept, because their bucket may span batches.
    """
    for batch in batches:
        prefixes = np.array([batch[name].to_numpy() for name in PREFIX_COLUMNS])
        levels = np.logical_and.accumulate(prefixes[:, 1:] == prefixes[:, :-1]).sum(
            axis=0
        )
        depths = np.append(0, np.array([0, *PREFIX_DEPTHS])[levels])
        keep_mask = (depths > 0) | np.append(depths[1:] > 0, True)
        keep_mask[0] = True
        indices = np.flatnonzero(keep_mask)
        previous_nodes = batch["node"].take(np.maximum(indices - 1, 0))
        leaves = batch.take(indices).append_column("neighbour", previous_nodes)
        yield leaves.append_column("depth", pa.array(depths[indices]))


def _find_nearest_neighbours(forest: DataFrame) -> DataFrame:
    """Pair each text with its top neighbours by common prefix length, summed over all trees."""
    by_pair = forest.where(F.col("depth") > 0).groupBy("node", "neighbour")
    total_depths = by_pair.agg(F.sum("depth").alias("depth"))
    nearest = top_per_group(
        total_depths, "node", NUM_NEIGHBOURS, F.desc("depth"), "neighbour"
    )
    return graph.distinct_pairs(
        nearest.withColumnsRenamed({"node": "a", "neighbour": "b"})
    )


def _find_oversized_buckets(
    workspace: Workspace, leaves: DataFrame, components: Table, max_size: int
) -> Table:
    """Return `bucket, count` for buckets with more than `max_size` components."""
    bucket_components = (
        graph.with_component(leaves, components)
        .select("bucket", "component")
        .distinct()
    )
    return workspace.store(
        bucket_components.groupBy("bucket").count().where(F.col("count") > max_size)
    )


def _assign_prefix_buckets(
    workspace: Workspace,
    leaves: DataFrame,
    oversized: Table,
    components: Table,
    max_size: int,
) -> DataFrame:
    """Bucket each leaf by its shortest prefix with at most `max_size` components.

    Falls back to the longest prefix if none qualifies. Returns `node, bucket`.
    """
    for prefix in PREFIX_COLUMNS[1:]:
        if not oversized.rows:
            break
        new_bucket = F.when(F.isnull("count"), F.col("bucket")).otherwise(
            F.xxhash64("bucket", prefix)
        )
        rebucketed = oversized.join_to(leaves, ["bucket"], "left").withColumn(
            "bucket", new_bucket
        )
        leaves = workspace.store(rebucketed.drop("count")).frame
        if prefix != PREFIX_COLUMNS[-1]:
            oversized = _find_oversized_buckets(workspace, leaves, components, max_size)
    return leaves.select("node", "bucket")


def _may_be_similar(threshold: float, a: Column, b: Column) -> Column:
    """Prefilter a pair of sketches with three similarity checks, cheapest first.

    The size and parity checks are exact bounds. The signature check allows up to six standard
    deviations more mismatches than expected for a pair at the threshold.
    """
    size_a, size_b = a["n_shingles"], b["n_shingles"]
    max_shingle_diff = (size_a + size_b) * ((1 - threshold) / (1 + threshold)) + 0.5
    stddev = math.sqrt(SIGNATURE_SIZE * threshold * (1 - threshold))
    max_signature_diff = SIGNATURE_SIZE * (1 - threshold) + SKETCH_DEVIATIONS * stddev
    return F.when(
        (F.abs(size_a - size_b) <= max_shingle_diff)
        & (_count_differing_values(a["bits"], b["bits"]) <= max_signature_diff),
        _parity_hamming_distance(a["parities"], b["parities"]) <= max_shingle_diff,
    ).otherwise(False)


def _count_differing_values(a: Column, b: Column) -> Column:
    mismatches = F.lit(0)
    for offset in range(
        0, SIGNATURE_SIZE // 64 * minhash.SKETCH_BITS, minhash.SKETCH_BITS
    ):
        diffs = (
            a[offset + bit].bitwiseXOR(b[offset + bit])
            for bit in range(minhash.SKETCH_BITS)
        )
        mismatches += F.bit_count(reduce(lambda x, y: x.bitwiseOR(y), diffs))
    return mismatches


def _parity_hamming_distance(a: Column, b: Column) -> Column:
    """Compute the Hamming distance between two parity bitmaps, XOR-folding the larger one once.

    Returns 0 if one fold is not enough to make their sizes match.
    """
    size = F.least(F.size(a), F.size(b))

    def add_word_distance(acc: Column, index: Column) -> Column:
        x, y = (
            m[index].bitwiseXOR(F.coalesce(F.get(m, index + size), F.lit(0)))
            for m in (a, b)
        )
        return acc + F.bit_count(x.bitwiseXOR(y))

    distance = F.aggregate(F.sequence(F.lit(0), size - 1), F.lit(0), add_word_distance)
    return F.when(F.size(a) + F.size(b) <= 3 * size, distance).otherwise(0)
