"""Remove long substrings that already occur in an earlier document, using a distributed suffix sort.

A *window* is a substring of the minimum length at some byte offset. Its *anchor* (minimizer) is its
substring with the smallest hash, so equal windows have equal anchors, and adjacent windows usually
share one. A *passage* is the text covered by a run of consecutive windows with the same anchor.

1. Blocks of documents shuffle only anchor fingerprints to find anchors that occur more than once.
2. Distinct passages with those anchors are partitioned by anchor. Each task sorts their suffixes,
   which makes equal windows adjacent and identifies the earliest document for each window.
3. The duplicate windows are joined back to their blocks and removed from the text.

An anchor that occurs in many different contexts, such as at the edge of boilerplate, is a hot key
(`crowded`). Its windows are partitioned individually by their own hash to avoid skew.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.llm.suffix_sort import HASH_BASE, sort_suffixes
from basketlab.llm.support.blocks import (
    BLOCK_BYTES,
    map_blocks,
    store_blocks,
    join_block_results,
)
from basketlab.llm.support.columns import MAX_DOC_ID, doc_id_sort_key, text_or_empty
from basketlab.llm.support.tasks import (
    as_binary,
    as_lists,
    hash_strings,
    differs_from_previous,
    list_lengths,
    map_groups,
    places_in,
    raw_bytes,
    runs,
    mix64,
)
from basketlab.llm.support.workspace import Workspace
from basketlab.scaling.batches import ragged_range

HOT_ANCHOR_THRESHOLD = 500
BLOCKS_PER_BUCKET = 4
MAX_BUCKETS = 2**23
WINDOWS_PER_SCAN = 2**15
PASSAGES_PER_GATHER = 2**14
# A passage has at most 32 windows, so its duplicate flags fit in one bitmask.
MAX_WINDOWS = 32
ALL_WINDOWS_MASK = 2**MAX_WINDOWS - 1

ANCHORS_SCHEMA = "bucket long, block long, prints array<int>, forms array<byte>"
PASSAGES_SCHEMA = "key long, passage binary, first long, block long, number long"
RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, remaining binary"


def remove_repeated_spans(
    docs: DataFrame,
    min_length: int = 50,
    block_bytes: int = BLOCK_BYTES,
    crowd: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every `min_length`-byte substring that also occurs under a smaller `doc_id`.

    Returns one row per input row: `doc_id`, `n_bytes`, the maximal removed `spans` as byte offsets
    with exclusive ends, and the `remaining` bytes, which may be cut inside a UTF-8 character.
    The result is exact. Substrings are matched against the original input and never span documents.

    Null text is treated as empty and a null `doc_id` sorts last. Rows with the same id, including
    duplicate rows, are not deduplicated against each other. Texts are never truncated, other columns
    are ignored, and empty input gives empty output. `block_bytes` and the hot anchor threshold
    `crowd` only affect how the work is partitioned.
    """
    if min_length < 8:
        raise ValueError(f"min_length must be at least 8 bytes, got {min_length}")
    workspace = Workspace(docs.sparkSession, "repeated-spans")
    texts = docs.select(
        F.col("doc_id").cast("long"),
        doc_id_sort_key().alias("order"),
        text_or_empty().alias("text"),
    )
    blocks = store_blocks(workspace, texts, block_bytes)
    windows = WindowAnchoring(
        min_length, min(blocks.rows // BLOCKS_PER_BUCKET + 1, MAX_BUCKETS)
    )

    anchors = map_blocks(blocks.frame, partial(_list_anchors, windows), ANCHORS_SCHEMA)
    shared_schema = "block long, shared array<long>, crowded array<long>"
    shared_anchors = map_groups(
        anchors, "bucket", partial(_find_shared_anchors, crowd), shared_schema
    )
    agg_exprs = (
        F.flatten(F.collect_list(name)).alias(name) for name in ("shared", "crowded")
    )
    enriched_blocks = workspace.store(
        join_block_results(
            blocks.frame, shared_anchors.groupBy("block").agg(*agg_exprs)
        )
    ).frame
    workspace.discard(blocks)

    passages = map_blocks(
        enriched_blocks, partial(_list_passages, windows), PASSAGES_SCHEMA
    )
    duplicate_masks = map_groups(
        passages,
        "key",
        partial(_mark_duplicate_windows, min_length),
        "block long, verdict long",
    )
    masks_by_block = workspace.store(
        duplicate_masks.groupBy("block").agg(
            F.collect_list("verdict").alias("verdicts")
        )
    )
    return map_blocks(
        join_block_results(enriched_blocks, masks_by_block.frame),
        partial(_remove_duplicate_spans, windows),
        RESULT_SCHEMA,
    )


@dataclass(frozen=True)
class WindowAnchoring:
    """Anchor selection for `length`-byte windows. Codes pack a bucket and a 32-bit fingerprint."""

    length: int
    buckets: int

    def runs(self, data: np.ndarray, doc_ends: np.ndarray) -> np.ndarray:
        """Return a 4 x N array of window runs: start, window count, anchor code and 8-bit hash."""
        num_windows = len(data) - self.length + 1
        boundaries = np.union1d(doc_ends, doc_ends - self.length + 1)
        window_runs = [np.zeros((4, 0), np.int64)]
        for low in range(0, num_windows, WINDOWS_PER_SCAN):
            window_runs.append(
                self._scan(
                    data, boundaries, low, min(low + WINDOWS_PER_SCAN, num_windows)
                )
            )
        window_runs = np.concatenate(window_runs, axis=1)
        starts = window_runs[0]
        return window_runs[
            :,
            starts + self.length
            <= doc_ends[np.searchsorted(doc_ends, starts, "right")],
        ]

    def _scan(
        self, data: np.ndarray, boundaries: np.ndarray, low: int, high: int
    ) -> np.ndarray:
        anchor_bytes = 8 * max(1, (self.length - MAX_WINDOWS + 8) // 8)
        num_candidates = self.length - anchor_bytes + 1
        num_positions = high - low + num_candidates - 1
        words64 = np.ndarray(
            num_positions + anchor_bytes - 8, "<u8", data, low, (1,)
        ).copy()
        hashes = np.zeros(num_positions, np.uint64)
        for shift in range(0, anchor_bytes, 8):
            hashes ^= hashes >> 32
            hashes += words64[shift : shift + num_positions]
            hashes *= np.uint64(HASH_BASE)

        # Store the position in the low bits so a sliding minimum finds the leftmost smallest hash.
        minima = hashes >> 20 << 20 | np.arange(num_positions, dtype=np.uint64)
        covered = 1
        while covered < num_candidates:
            step = min(covered, num_candidates - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step

        is_run_start = differs_from_previous(minima)
        is_run_start[
            boundaries[slice(*np.searchsorted(boundaries, [low, high]))] - low
        ] = True
        starts = np.flatnonzero(is_run_start)
        counts = np.diff(starts, append=high - low)
        codes = mix64(hashes[minima[starts] % 2**20]) % (self.buckets << 32)
        passage_hashes = (
            mix64(hashes[starts] + 3 * hashes[starts + counts + num_candidates - 2])
            >> 56
        )
        return np.stack(
            [starts + low, counts, codes.view(np.int64), passage_hashes.view(np.int64)]
        )


class Passages:
    """The passages of one block that have a shared anchor, in text order.

    `starts`, `counts`, `documents` and `numbers` have one entry per occurrence. `numbers` indexes
    the deduplicated passages: their `texts`, partition `keys` and `first` document in the block.
    """

    def __init__(
        self,
        windows: WindowAnchoring,
        docs: pa.RecordBatch,
        shared: np.ndarray,
        crowded: np.ndarray,
    ):
        data, offsets = raw_bytes(docs["text"])
        window_runs = windows.runs(data, offsets[1:])
        starts, counts, codes, _ = window_runs[:, _isin_sorted(window_runs[2], shared)]
        is_hot = _isin_sorted(codes, crowded)
        num_splits = np.where(is_hot, counts, 1)
        self.starts = ragged_range(starts, num_splits)
        self.counts = np.repeat(np.where(is_hot, 1, counts), num_splits)
        self.documents = np.searchsorted(offsets[1:], self.starts, "right")
        self.texts, self.numbers = _deduplicate_substrings(
            data, self.starts, self.counts + windows.length - 1
        )

        self.keys = np.zeros(len(self.texts), np.int64)
        self.keys[self.numbers] = np.repeat(codes, num_splits)
        hot_passage_ids = np.unique(self.numbers[np.repeat(is_hot, num_splits)])
        self.keys[hot_passage_ids] = hash_strings(
            self.texts.take(hot_passage_ids)
        ).view(np.int64)
        self.orders = docs["order"].to_numpy()[self.documents]
        self.first = _min_by_group(self.numbers, self.orders, len(self.texts))


def _isin_sorted(codes: np.ndarray, lookup: np.ndarray) -> np.ndarray:
    lookup = np.append(np.sort(lookup), MAX_DOC_ID)
    return lookup[np.searchsorted(lookup, codes)] == codes


def _min_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    minima = np.full(num_groups, MAX_DOC_ID)
    np.minimum.at(minima, group_ids, values)
    return minima


def _deduplicate_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode the substrings, in chunks to limit memory use since they overlap."""
    encoded_chunks = []
    for low in range(0, max(len(starts), 1), PASSAGES_PER_GATHER):
        chunk = slice(low, low + PASSAGES_PER_GATHER)
        strings = as_binary(
            data[ragged_range(starts[chunk], lengths[chunk])], lengths[chunk]
        )
        encoded_chunks.append(strings.dictionary_encode())
    combined = pa.chunked_array(encoded_chunks).unify_dictionaries().combine_chunks()
    return combined.dictionary, combined.indices.to_numpy()


def _list_anchors(
    windows: WindowAnchoring, block: int, docs: pa.RecordBatch
) -> pa.RecordBatch:
    """List a block's distinct anchors by bucket, with passage variant counts for repeated ones."""
    data, offsets = raw_bytes(docs["text"])
    _, _, codes, passage_hashes = windows.runs(data, offsets[1:])
    packed = np.sort(codes << 8 | passage_hashes)
    anchor_starts, occurrences = runs(packed >> 8)
    variant_counts = np.add.reduceat(
        differs_from_previous(packed), anchor_starts, dtype=np.int64
    )
    variant_counts = np.where(
        occurrences > 1, np.minimum(variant_counts, 127), 0
    ).astype(np.int8)
    codes = packed[anchor_starts] >> 8
    bucket_starts, bucket_sizes = runs(codes >> 32)
    return pa.record_batch(
        {
            "bucket": codes[bucket_starts] >> 32,
            "block": np.full(len(bucket_starts), block),
            "prints": as_lists(codes.astype(np.int32), bucket_sizes),
            "forms": as_lists(variant_counts, bucket_sizes),
        }
    )


def _find_shared_anchors(crowd: int, rows: pa.RecordBatch) -> pa.RecordBatch:
    """For each block, find the anchors that repeat in the corpus and those that are hot keys."""
    row_indices = np.repeat(np.arange(len(rows)), list_lengths(rows["prints"]))
    fingerprints = rows["prints"].flatten().to_numpy().view(np.uint32)
    codes = rows["bucket"].to_numpy()[row_indices] << 32 | fingerprints
    variant_counts = rows["forms"].flatten().to_numpy()
    _, anchor_ids, block_counts = np.unique(
        codes, return_inverse=True, return_counts=True
    )
    masks = {
        "shared": (block_counts[anchor_ids] > 1) | (variant_counts > 0),
        "crowded": np.bincount(anchor_ids, np.maximum(variant_counts - 1, 0))[
            anchor_ids
        ]
        > crowd,
    }
    anchor_lists = {
        name: as_lists(codes[mask], np.bincount(row_indices[mask], minlength=len(rows)))
        for name, mask in masks.items()
    }
    return pa.record_batch({"block": rows["block"], **anchor_lists})


def _list_passages(
    windows: WindowAnchoring,
    block: int,
    docs: pa.RecordBatch,
    shared: np.ndarray,
    crowded: np.ndarray,
) -> pa.RecordBatch:
    passages = Passages(windows, docs, shared, crowded)
    return pa.record_batch(
        {
            "key": passages.keys,
            "passage": passages.texts,
            "first": passages.first,
            "block": np.full(len(passages.texts), block),
            "number": np.arange(len(passages.texts)),
        }
    )


def _mark_duplicate_windows(length: int, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Pack each passage's number with a bitmask of its windows that occur in an earlier document.

    Identical passages are sorted only once, and keys with a single distinct passage skip the sort.
    """
    encoded = rows["passage"].dictionary_encode()
    passage_ids = encoded.indices.to_numpy()
    block_first_doc = rows["first"].to_numpy()
    data, offsets = raw_bytes(encoded.dictionary)
    first_doc = _min_by_group(passage_ids, block_first_doc, len(encoded.dictionary))
    keys = np.zeros(len(first_doc), np.int64)
    keys[passage_ids] = rows["key"].to_numpy()

    _, passages_per_key = runs(keys)
    counts = np.where(
        np.repeat(passages_per_key, passages_per_key) > 1,
        np.diff(offsets) - length + 1,
        0,
    )
    _, group_sizes = runs(np.repeat(keys, counts))
    suffixes, is_new_window = sort_suffixes(
        data, ragged_range(offsets[:-1], counts), group_sizes, length
    )

    suffix_passages = np.searchsorted(offsets[1:], suffixes, "right")
    window_ids = np.cumsum(is_new_window) - 1
    is_duplicate = (
        first_doc[suffix_passages]
        > _min_by_group(window_ids, first_doc[suffix_passages], len(window_ids))[
            window_ids
        ]
    )
    masks = np.zeros(len(first_doc), np.int64)
    np.add.at(
        masks,
        suffix_passages[is_duplicate],
        1 << (suffixes - offsets[suffix_passages])[is_duplicate],
    )
    masks = np.where(
        block_first_doc > first_doc[passage_ids], ALL_WINDOWS_MASK, masks[passage_ids]
    )
    packed_masks = rows["number"].to_numpy() << MAX_WINDOWS | masks
    return pa.record_batch({"block": rows["block"], "verdict": packed_masks}).filter(
        masks > 0
    )


def _remove_duplicate_spans(
    windows: WindowAnchoring,
    block: int,
    docs: pa.RecordBatch,
    shared: np.ndarray,
    crowded: np.ndarray,
    verdicts: np.ndarray,
) -> pa.RecordBatch:
    """Merge a block's duplicate windows into spans and remove them from its texts."""
    passages = Passages(windows, docs, shared, crowded)
    masks = np.zeros(len(passages.texts), np.int64)
    masks[verdicts >> MAX_WINDOWS] = verdicts & ALL_WINDOWS_MASK
    is_duplicate_passage = passages.orders > passages.first[passages.numbers]
    masks = np.where(is_duplicate_passage, ALL_WINDOWS_MASK, masks[passages.numbers])

    counts = np.where(masks > 0, passages.counts, 0)
    is_duplicate = (np.repeat(masks, counts) >> places_in(counts)) % 2 == 1
    starts = ragged_range(passages.starts, counts)[is_duplicate]
    doc_indices = np.repeat(passages.documents, counts)[is_duplicate]
    is_span_start = differs_from_previous(doc_indices)
    is_span_start[1:] |= np.diff(starts) > windows.length
    starts, ends = (
        starts[is_span_start],
        starts[np.roll(is_span_start, -1)] + windows.length,
    )
    doc_indices = doc_indices[is_span_start]

    data, offsets = raw_bytes(docs["text"])
    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    removed_bytes = np.bincount(doc_indices, ends - starts, len(docs)).astype(np.int64)
    spans = pa.StructArray.from_arrays(
        [starts - offsets[doc_indices], ends - offsets[doc_indices]], ["start", "end"]
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "n_bytes": np.diff(offsets),
            "spans": as_lists(spans, np.bincount(doc_indices, minlength=len(docs))),
            "remaining": as_binary(data[keep_mask], np.diff(offsets) - removed_bytes),
        }
    )
