"""Binary encoding of long dense vectors to avoid per-element serialization in Spark."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.functions.values import get_column_type
from basketlab.scaling.storage import materialize


def is_packed(df: DataFrame, column: str = "vector") -> bool:
    """Check whether a vector column is packed as binary."""
    return get_column_type(df, column) == "binary"


def pack_column(df: DataFrame, column: str) -> DataFrame:
    """Pack a vector column as binary. Vectors that contain a null become null."""
    if is_packed(df, column):
        return df
    column_index = df.columns.index(column)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(
                column_index, column, pack_vectors(iter_vectors(batch[column]))
            )

    return df.mapInArrow(
        pack_batches, df.withColumn(column, F.lit(None).cast("binary")).schema
    )


def materialize_packed(points: DataFrame) -> DataFrame:
    """Pack and materialize `entity, block, vector` for repeated scans, unless already packed."""
    blocks = points.select("entity", "block", "vector")
    return blocks if is_packed(blocks) else materialize(pack_column(blocks, "vector"))


def pack_vectors(vectors: Iterable[np.ndarray | None]) -> pa.Array:
    """Encode each vector in its narrowest lossless dtype, followed by the dtype character code."""

    def pack(vector: np.ndarray) -> bytes:
        downcasts = (vector.astype(dtype) for dtype in (np.uint8, np.int16))
        lossless = next(
            (downcast for downcast in downcasts if (downcast == vector).all()), vector
        )
        return lossless.tobytes() + lossless.dtype.char.encode()

    with np.errstate(invalid="ignore"):
        return pa.array(
            [None if vec is None else pack(vec) for vec in vectors], pa.binary()
        )


def iter_vectors(column: pa.Array) -> Iterator[np.ndarray | None]:
    """Yield each list or packed vector as a float64 array, or None if it is or contains null."""
    for value in column:
        if not value.is_valid:
            yield None
        elif isinstance(value, pa.BinaryScalar):
            packed = value.as_py()
            yield np.frombuffer(packed[:-1], chr(packed[-1])).astype(np.float64)
        else:
            elements = value.values.cast(pa.float64(), safe=False)
            yield None if elements.null_count else elements.to_numpy()


def stack_vectors(vectors: Iterable[np.ndarray | None]) -> np.ndarray:
    """Stack vectors as matrix rows. Vectors must be null-free, finite and of equal length."""
    rows = list(vectors)
    if any(
        row is None or len(row) != len(rows[0]) or not np.isfinite(row).all()
        for row in rows
    ):
        raise ValueError("vectors must hold finite numbers only and be of one length")
    return np.array(rows)
