"""Arrow and NumPy helpers for code that runs inside Spark tasks, in batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from basketlab.scaling.batches import ragged_range

GROUP_BATCH_BYTES = 2 * 2**20


def rebatch(
    batches: Iterable[pa.RecordBatch], column: str, batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with about `batch_bytes` of `column`, without splitting a row."""
    pending, pending_bytes = [], 0
    for batch in batches:
        # A fixed per-row overhead also bounds the number of empty rows in a batch.
        end_offsets = np.cumsum(byte_lengths(batch[column]) + 64)
        start, consumed_bytes = 0, 0
        while start < len(batch):
            stop = min(
                np.searchsorted(
                    end_offsets, consumed_bytes + batch_bytes - pending_bytes
                )
                + 1,
                len(batch),
            )
            pending.append(batch[start:stop])
            pending_bytes += end_offsets[stop - 1] - consumed_bytes
            start = stop
            consumed_bytes = end_offsets[stop - 1]
            if pending_bytes >= batch_bytes:
                yield pa.concat_batches(pending)
                pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    batch_bytes: int,
) -> DataFrame:
    """Apply `func` to batches that hold about `batch_bytes` of the `text` column."""
    return df.mapInArrow(
        lambda batches: map(func, rebatch(batches, "text", batch_bytes)), schema
    )


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to batches of complete groups, sorted by the integer column `key`.

    The caller must bound the group size. A task holds one batch in memory at a time, rather than
    its whole partition.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            stride = max(1, len(batch) * GROUP_BATCH_BYTES // max(batch.nbytes, 1))
            for start in range(0, len(batch), stride):
                chunk = batch[start : start + stride]
                keys = chunk[key].to_numpy()
                last_group_start = np.searchsorted(keys, keys[-1])
                if last_group_start or (
                    pending and pending[-1][key][-1].as_py() != keys[0]
                ):
                    yield func(pa.concat_batches([*pending, chunk[:last_group_start]]))
                    pending = []
                pending.append(chunk[last_group_start:])
        if pending:
            yield func(pa.concat_batches(pending))

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


def byte_lengths(strings: pa.Array) -> np.ndarray:
    """Return the length of each string in bytes."""
    return pc.binary_length(strings).to_numpy().astype(np.int64)


def raw_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their zero-based boundary offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def as_binary(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split `data` into Arrow binary values of the given byte lengths."""
    buffers = [None, pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def as_lists(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split `values` into Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list."""
    return pc.list_value_length(lists).to_numpy().astype(np.int64)


def places_in(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment, given consecutive segment lengths."""
    return ragged_range(np.zeros_like(lengths), lengths)


def differs_from_previous(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and wherever the value changes."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(differs_from_previous(values))
    return starts, np.diff(starts, append=len(values))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and dictionary-encode the words.

    Return the distinct words, the dictionary index of each occurrence, and the word count per text.
    """
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = byte_lengths(words) > 0
    counts = np.diff(
        lengths_to_offsets(non_empty)[lengths_to_offsets(list_lengths(word_lists))]
    )
    encoded = words.filter(non_empty).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), counts


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across processes."""
    data, offsets = raw_bytes(strings)
    lengths = np.diff(offsets)
    weights = mix64(np.arange(lengths.max(initial=0)))
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(weights[places_in(lengths)] * (data + np.uint16(1)), out=prefix_sums[1:])
    return mix64(np.diff(prefix_sums[offsets]))
