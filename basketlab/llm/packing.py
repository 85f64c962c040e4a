"""Pack tokenized documents into training sequences by bounded-space online best-fit."""

import os
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.llm.support.columns import text_or_empty
from basketlab.llm.support.tasks import as_binary, places_in, rebatch
from basketlab.llm.tokenizing import TextEncoder

LANE_BYTES = 48 * 2**20
WAVE_BYTES = 4 * 2**20
ROW_BYTES = 16
SEQUENCES_PER_LANE = 2**32

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


class BestFitPacker:
    """Online best-fit bin packer with at most `open_bins` open bins, evicting the fullest first.

    Bit f of an integer bitmask is set if an open bin has f free slots, so finding the best fit
    only takes a shift and a lowest-set-bit lookup.
    """

    def __init__(self, capacity: int, open_bins: int):
        self._capacity = capacity
        self._most_open = open_bins
        self._spaces = 0
        self._bins_with = defaultdict(list)
        self._open = self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to a bin, and return the bin id and the item's offset in it."""
        if fit_mask := self._spaces >> length << length:
            bin_id, free = self._take_fullest(fit_mask)
        else:
            bin_id, free = self._opened, self._capacity
            self._opened += 1
        if remaining := free - length:
            if self._open == self._most_open:
                self._take_fullest(self._spaces)
            self._bins_with[remaining].append(bin_id)
            self._spaces |= 1 << remaining
            self._open += 1
        return bin_id, self._capacity - free

    def _take_fullest(self, free_mask: int) -> tuple[int, int]:
        free = (free_mask & -free_mask).bit_length() - 1
        bin_id = self._bins_with[free].pop()
        if not self._bins_with[free]:
            self._spaces ^= 1 << free
        self._open -= 1
        return bin_id, free


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    open_bins: int = 1024,
    lane_bytes: int = LANE_BYTES,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and pack it into sequences of `capacity` tokens.

    Only documents longer than `capacity` are split, into full pieces and a remainder. Returns one
    row per piece: `doc_id`, `piece`, its `start` in the document, `length`, `ids`, `sequence_id`
    and `offset`. Pieces are contiguous within a sequence. `ids` holds little-endian uint32 bytes,
    the layout that a data loader memory-maps.

    Documents are distributed evenly into partitions of about `lane_bytes`, each packed by one task
    in bounded memory. A task packs batches of a few megabytes, longest piece first. No sequence
    spans two partitions, so a failed task can be retried independently.

    Null text is treated as empty and produces one piece containing `end_id`. A null `doc_id` is
    preserved, and duplicate rows are packed separately. Other columns are ignored, and empty input
    produces empty output.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("capacity and open_bins must be at least 1")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = TextEncoder(tokenizer_json)
        packer = BestFitPacker(capacity, open_bins)
        base_sequence_id = TaskContext.get().partitionId() * SEQUENCES_PER_LANE
        for batch in rebatch(batches, "text", WAVE_BYTES):
            token_ids, token_counts = encoder.encode(batch["text"])
            token_ids = np.insert(token_ids, np.cumsum(token_counts), end_id)
            pieces = _split_documents(
                batch["doc_id"], token_ids, token_counts + 1, capacity
            )
            bin_ids, offsets = _pack_longest_first(packer, pieces["length"])
            yield pa.record_batch(
                {**pieces, "sequence_id": base_sequence_id + bin_ids, "offset": offsets}
            )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    (total_bytes,) = texts.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()
    partitioned = texts.repartition(-(-(total_bytes or 1) // lane_bytes))
    ordered = partitioned.sortWithinPartitions(F.xxhash64("doc_id"), "text")
    return ordered.withColumn("text", F.make_valid_utf8("text")).mapInArrow(
        pack_partition, PIECES_SCHEMA
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` and its pieces' `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("placed")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "placed.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("placed.doc_id").alias("doc_ids"),
            F.col("placed.offset").alias("offsets"),
        )
    )


def _split_documents(
    doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray, capacity: int
) -> dict:
    piece_counts = -(-token_counts // capacity)
    doc_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
    piece_indices = places_in(piece_counts)
    lengths = np.minimum(token_counts[doc_indices] - piece_indices * capacity, capacity)
    return {
        "doc_id": doc_ids.take(doc_indices),
        "piece": piece_indices.astype(np.int32),
        "start": piece_indices * capacity,
        "length": lengths,
        "ids": as_binary(token_ids.astype("<u4"), 4 * lengths),
    }


def _pack_longest_first(packer: BestFitPacker, lengths: np.ndarray) -> np.ndarray:
    order = np.argsort(-lengths, kind="stable")
    placements = np.empty((2, len(lengths)), np.int64)
    placements[:, order] = np.transpose(
        [packer.place(length) for length in lengths[order].tolist()]
    )
    return placements
