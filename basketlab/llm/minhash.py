"""MinHash signatures of word shingles, and exact Jaccard verification of candidate pairs."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketlab.llm.support.tasks import (
    as_lists,
    hash_strings,
    differs_from_previous,
    lengths_to_offsets,
    runs,
    mix64,
    split_words,
)
from basketlab.scaling.batches import ragged_range

SKETCH_BITS = 4
MAX_PARITY_BITS = 2**16
HASH_BATCH_SIZE = 2**15


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated hashes of each text's distinct shingles, and the count per text.

    Shingles are deduplicated by their words rather than their hashes, so the counts are exact.
    """
    vocab, word_ids, lengths = split_words(pc.ascii_lower(texts))
    # Pad non-empty texts shorter than one shingle with an out-of-vocabulary word id.
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    word_ids = np.insert(word_ids, np.repeat(np.cumsum(lengths), padding), len(vocab))
    lengths = lengths + padding
    counts = np.maximum(lengths - width + 1, 0)
    starts = ragged_range(lengths_to_offsets(lengths)[:-1], counts)

    word_hashes = np.append(hash_strings(vocab), np.uint64(0))
    row_ids = np.repeat(np.arange(len(texts)), counts)
    shingle_keys = row_ids
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        next_word_ids = word_ids[starts + offset]
        if int(shingle_keys.max(initial=0)) >= 2**62 // len(word_hashes):
            _, shingle_keys = np.unique(shingle_keys, return_inverse=True)
        shingle_keys = shingle_keys * len(word_hashes) + next_word_ids
        hashes = mix64(hashes + word_hashes[next_word_ids])
    order = np.argsort(shingle_keys)
    distinct = order[differs_from_previous(shingle_keys[order])]
    return hashes[distinct], np.bincount(row_ids[distinct], minlength=len(texts))


def compute_signatures(
    hashes: np.ndarray, counts: np.ndarray, size: int, seed: int
) -> np.ndarray:
    """Compute one MinHash signature row per set, using `size` permutations of 32-bit integers."""
    factors, masks = np.random.default_rng(seed).integers(
        2**32, size=(2, size), dtype=np.uint32
    )
    min_hashes = np.full((size, len(counts)), 2**32 - 1, np.uint32)
    row_ids = np.repeat(np.arange(len(counts)), counts)
    for offset in range(0, len(hashes), HASH_BATCH_SIZE):
        values = hashes[offset : offset + HASH_BATCH_SIZE].astype(np.uint32)
        starts, _ = runs(row_ids[offset : offset + HASH_BATCH_SIZE])
        batch_mins = [
            np.minimum.reduceat((values ^ mask) * factor, starts)
            for factor, mask in zip(factors | 1, masks)
        ]
        batch_row_ids = row_ids[offset + starts]
        min_hashes[:, batch_row_ids] = np.minimum(
            min_hashes[:, batch_row_ids], batch_mins
        )
    return min_hashes.T


def hash_bands(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each LSH band of `rows_per_band` consecutive signature values."""
    bands = np.zeros((len(signatures), signatures.shape[1] // rows_per_band), np.uint64)
    for row in range(rows_per_band):
        bands = mix64(bands + signatures[:, row::rows_per_band])
    return bands.view(np.int64)


def compute_bit_sketches(signatures: np.ndarray) -> np.ndarray:
    """Compute 4-bit MinHash sketches, packing every 64 values into one integer per bit position."""
    mixed = mix64(signatures).reshape(len(signatures), -1, 1, 64)
    bits = (mixed >> np.arange(SKETCH_BITS, dtype=np.uint64)[:, None] & 1).astype(
        np.uint8
    )
    return np.packbits(bits.reshape(len(signatures), -1), axis=1).copy().view(np.int64)


def compute_parity_bitmaps(hashes: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Compute a bitmap per set, packed into 64-bit integers, in which each shingle flips one bit.

    Shared shingles cancel out, so the Hamming distance between two bitmaps is a lower bound on the
    size of the sets' symmetric difference (Sandes, Teodoro and Melo, 2020). A bitmap's length is a
    power of two, with two to four bits per shingle, and XORing its halves gives the half-size one.
    """
    sizes = 2 ** np.ceil(np.log2(np.clip(2 * counts, 64, MAX_PARITY_BITS))).astype(
        np.int64
    )
    bits = (hashes >> 32).view(np.int64) & np.repeat(sizes - 1, counts)
    flips = np.bincount(
        bits + np.repeat(lengths_to_offsets(sizes)[:-1], counts), minlength=sizes.sum()
    )
    return as_lists(np.packbits(flips.astype(np.uint8) & 1).view(np.int64), sizes // 64)


def keep_similar(
    width: int, threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the pairs `a, b` whose texts have a Jaccard similarity of at least `threshold`."""

    def extract_shingles(text: pa.Scalar) -> set[tuple[bytes, ...]]:
        words = text.as_buffer().to_pybytes().lower().split()
        return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))

    def is_similar(text_a: pa.Scalar, text_b: pa.Scalar) -> bool:
        set_a = extract_shingles(text_a)
        set_b = extract_shingles(text_b)
        intersection_size = len(set_a & set_b)
        return intersection_size >= threshold * (
            len(set_a) + len(set_b) - intersection_size
        )

    for batch in batches:
        mask = list(map(is_similar, batch["text_a"], batch["text_b"]))
        yield batch.select(["a", "b"]).filter(pa.array(mask, pa.bool_()))
