"""Compressed encoding of sparse count vectors, so Spark transfers each as one binary value."""

import struct

import numpy as np
import pyarrow as pa

from basketlab.scaling.batches import SparseVector

# Entry count, byte widths of the largest index delta and value, and an all-integer flag.
HEADER_FORMAT = "<qBB?"
# Low mantissa bits do not compress. Dropping these keeps 11 significant digits at any magnitude.
DROPPED_BITS = 15


def pack_sparse_vector(vector: SparseVector) -> bytes:
    """Encode a non-negative vector, losslessly if all-integer, otherwise to 11 significant digits.

    Delta-encoded indices and the values are split into byte planes before compression.
    """
    indices, values = vector
    is_integral = bool((values == np.floor(values)).all())
    encoded = values.astype(np.int64) if is_integral else _quantize_floats(values)
    delta_planes = _split_byte_planes(np.diff(indices, prepend=0))
    value_planes = _split_byte_planes(encoded)
    header = struct.pack(
        HEADER_FORMAT, len(indices), len(delta_planes), len(value_planes), is_integral
    )
    return header + pa.compress(
        b"".join(delta_planes + value_planes), "zstd", asbytes=True
    )


def unpack_sparse_vector(packed: bytes) -> SparseVector:
    """Decode a sparse vector encoded by `pack_sparse_vector`."""
    size, delta_width, value_width, is_integral = struct.unpack_from(
        HEADER_FORMAT, packed
    )
    payload = pa.decompress(
        packed[struct.calcsize(HEADER_FORMAT) :],
        size * (delta_width + value_width),
        "zstd",
    )
    planes = np.frombuffer(payload, np.uint8).reshape(delta_width + value_width, size)
    indices = _join_byte_planes(planes[:delta_width]).cumsum()
    encoded = _join_byte_planes(planes[delta_width:])
    return indices, (
        encoded if is_integral else (encoded << DROPPED_BITS).view(np.float64)
    )


def _quantize_floats(values: np.ndarray) -> np.ndarray:
    return (values.view(np.int64) + 2**DROPPED_BITS // 2) >> DROPPED_BITS


def _split_byte_planes(values: np.ndarray) -> list[bytes]:
    shifts = range(0, int(values.max(initial=0)).bit_length(), 8)
    return [(values >> shift).astype(np.uint8).tobytes() for shift in shifts]


def _join_byte_planes(planes: np.ndarray) -> np.ndarray:
    values = np.zeros(planes.shape[1], np.int64)
    for plane in planes[::-1]:
        values <<= 8
        values |= plane
    return values
