"""Pack documents into compressed blocks, for operators that need a corpus-wide lookup per word.

Lookup keys are deduplicated within each block, however many documents share them. A hot word or
passage therefore costs one entry per block, and the results are joined back on the block id.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.llm.support.tasks import map_text_batches
from basketlab.llm.support.workspace import Table, Workspace

BLOCK_BYTES = 2 * 2**20


def store_blocks(workspace: Workspace, docs: DataFrame, block_bytes: int) -> Table:
    """Store `docs` as `block, payload` rows, with about `block_bytes` of `text` per block."""

    def serialize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        return pa.record_batch({"payload": [sink.getvalue().to_pybytes()]})

    payloads = map_text_batches(docs, serialize_batch, "payload binary", block_bytes)
    return workspace.store(
        payloads.select(F.monotonically_increasing_id().alias("block"), "payload")
    )


def join_block_results(blocks: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join the integer arrays in `results`, which must have at most one row per `block`."""
    return blocks.join(results.hint("merge"), "block", "left")


def map_blocks(
    blocks: DataFrame, func: Callable[..., pa.RecordBatch], schema: str
) -> DataFrame:
    """Call `func(block, documents, **results)` for every block.

    Joined result columns are passed by keyword as NumPy arrays, which are empty for unmatched blocks.
    """
    result_columns = blocks.columns[2:]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                documents = pa.ipc.open_stream(
                    batch["payload"][row].as_buffer()
                ).read_next_batch()
                results = {
                    name: np.asarray(batch[name][row : row + 1].flatten())
                    for name in result_columns
                }
                yield func(batch["block"][row].as_py(), documents, **results)

    return blocks.mapInArrow(process_batches, schema)
