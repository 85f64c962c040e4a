"""Aggregation over Arrow batches for NumPy inner loops that run inside Spark tasks."""

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.scaling.limits import max_model_cells

# A sparse vector as (indices, values), with indices in ascending order.
SparseVector = tuple[np.ndarray, np.ndarray]

MAX_PENDING_SLOTS = 2_000_000
BLOCKS_PER_TASK = 2


def sum_sparse_vectors(vectors: Iterable[SparseVector]) -> SparseVector:
    """Sum sparse vectors and drop zero entries. Counts are exact up to 2**53."""
    pending = [(np.empty(0, np.int64), np.empty(0))]
    pending_size = 0
    for vector in vectors:
        pending.append(vector)
        pending_size += len(vector[0])
        if pending_size > MAX_PENDING_SLOTS:
            pending = [_merge_sparse_vectors(pending)]
            pending_size = 0
    return _merge_sparse_vectors(pending)


def _merge_sparse_vectors(vectors: list[SparseVector]) -> SparseVector:
    indices, values = (np.concatenate(arrays) for arrays in zip(*vectors))
    unique_indices, inverse = np.unique(indices, return_inverse=True)
    sums = np.bincount(inverse, values, len(unique_indices)).astype(np.float64)
    return unique_indices[sums != 0], sums[sums != 0]


def from_dense(values: np.ndarray, start_index: int = 0) -> SparseVector:
    """Flatten a dense array into a sparse vector with consecutive indices from `start_index`."""
    return np.arange(start_index, start_index + values.size), values.ravel()


def to_dense(vector: SparseVector, *shape: int) -> np.ndarray:
    """Convert a sparse vector to a dense array of the given shape."""
    dense = np.zeros(shape)
    dense.put(*vector)
    return dense


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Iterable[SparseVector]],
    max_rows: int | None = None,
) -> SparseVector:
    """Sum the sparse vectors that `batch_fn` yields for each Arrow batch of `df`.

    The caller must bound the vector size. Each task computes a partial sum, and a shuffle merges
    them. The shuffle is skipped if `max_rows`, an upper bound on task count times vector size, is
    small enough to collect the partial sums directly.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum_sparse_vectors(
            vector for batch in batches for vector in batch_fn(batch)
        )
        yield pa.record_batch(list(total), ["slot", "value"])

    sums = df.mapInArrow(sum_partition, "slot long, value double")
    if max_rows is None or max_rows > max_model_cells(df.sparkSession):
        sums = sums.groupBy("slot").agg(F.sum("value").alias("value"))
    table = sums.toArrow()
    return sum_sparse_vectors([(table["slot"].to_numpy(), table["value"].to_numpy())])


class PrepickledFunction:
    """Wrapper that pickles a function once and unpickles as that function on executors.

    This package's code is pickled by value, so a loop would otherwise reserialize it on each pass.
    """

    def __init__(self, function: Callable):
        self._pickled = cloudpickle.dumps(function)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


class CachedBlocks:
    """Blocks of packed points, one block per row, cached from first use until `release`.

    Lineage is preserved, so losing an executor only requires repacking its partitions.
    """

    def __init__(self, blocks: DataFrame):
        self._source = blocks
        self._cached = []
        self._tasks = 0

    def frame(self) -> DataFrame:
        """Return the cached blocks, repartitioned if a small input would leave cores idle."""
        if not self._cached:
            self._cached, self._tasks = [self._source.persist()], count_tasks(
                self._source
            )
            cores = self._source.sparkSession.sparkContext.defaultParallelism
            if self._tasks < cores:
                target_partitions = min(cores, self._source.count() // BLOCKS_PER_TASK)
                if target_partitions > self._tasks:
                    self._cached.append(
                        self._source.repartition(target_partitions).persist()
                    )
                    self._tasks = target_partitions
        return self._cached[-1]

    def sum(
        self,
        batch_fn: Callable[[pa.RecordBatch], Iterable[SparseVector]],
        vector_size: int,
    ) -> SparseVector:
        """Run `sum_over_batches` on the blocks, for vectors of at most `vector_size` entries."""
        blocks = self.frame()
        return sum_over_batches(blocks, batch_fn, self._tasks * vector_size)

    def release(self) -> None:
        """Unpersist the cached blocks."""
        while self._cached:
            self._cached.pop().unpersist()


def count_tasks(df: DataFrame) -> int:
    """Return the number of tasks (partitions) in a scan of a materialized or cached DataFrame."""
    return df.rdd.getNumPartitions()


def ragged_range(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (lengths.cumsum() - lengths), lengths
    )


def lists_to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert Arrow lists to matrix rows. Lists must be null-free, finite and of equal length."""
    lengths = pc.list_value_length(vectors).fill_null(-1).to_numpy()
    width = lengths.max(initial=0)
    values = pc.list_flatten(vectors).cast(pa.float64()).to_numpy(zero_copy_only=False)
    if (lengths != width).any() or not np.isfinite(values).all():
        raise ValueError("vectors must hold finite numbers only and be of one length")
    return values.reshape(len(vectors), width)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_single_row_list(values: pa.Array | np.ndarray) -> pa.ListArray:
    """Wrap the values in a single-row Arrow list array."""
    return pa.ListArray.from_arrays([0, len(values)], values)
