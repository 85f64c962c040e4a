"""Base class and helpers for streaming jobs: file ingestion, checkpointing and backfills."""

from abc import ABC, abstractmethod
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from basketlab.scaling.limits import session_settings
from basketlab.scaling.ordering import assign_range_buckets
from basketlab.scaling.storage import is_mounted, move_folder

REPLAY_BATCHES = 3
ROWS_PER_STATE_PARTITION = 2_000_000

# Data can arrive arbitrarily late, so state never expires and must be stored on disk.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a mounted disk, Spark's default checkpoint file manager spawns several processes per rename,
# and Hadoop already writes a checksum alongside each file.
MOUNTED_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


def deduplicate_stream(stream: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate a stream by `id_col`, regardless of how late duplicates arrive.

    Spark's stateful deduplication shuffles every row, so each Arrow batch is first deduplicated
    map-side. Otherwise, a heavily duplicated record would skew the shuffle and overload one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[id_col], return_index=True)
            yield batch.take(first_indices)

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [id_col]
    )


class StreamJob(ABC):
    """Base class for file-source streaming jobs that store tables and a checkpoint in `folder`.

    A job recreated with the same folder resumes from its checkpoint. Spark may replay the last
    micro-batch after a failure, so `process` must be idempotent.
    """

    schema: str
    file_format = "parquet"
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply streaming transformations, which may keep state across micro-batches."""
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one prepared micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the latest committed batch."""

    def start(
        self,
        input_path: str,
        every: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Process available files and stop, or trigger at the interval `every`, e.g. `1 minute`."""
        reader = self.spark.readStream.format(self.file_format).schema(self.schema)
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        writer = (
            self.prepare(reader.load(input_path))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self.process)
        )
        storage_settings = (
            MOUNTED_DISK_SETTINGS if is_mounted(self.spark, self.folder) else {}
        )
        with session_settings(self.spark, STATE_SETTINGS | storage_settings):
            return writer.start()

    def replay(
        self, df: DataFrame, arrival_col: str, num_batches: int = REPLAY_BATCHES
    ) -> DataFrame:
        """Backfill a new job from a stored table and return the result.

        Rows are split into batches of roughly equal size, ordered by `arrival_col`, and staged in
        a single write. Batches are moved to the job's input directory one at a time; the job stops
        after each and resumes from its checkpoint for the next. As with any text input, a byte
        order mark at the start of a file is stripped on read.
        """
        bucket, row_count = assign_range_buckets(df, arrival_col, num_batches)
        bucketed = df.select(
            *StructType.fromDDL(self.schema).names, bucket.alias("delivery")
        )
        staging_dir = f"{self.folder}/staged"
        input_dir = f"{self.folder}/inbox"
        bucketed.write.partitionBy("delivery").save(staging_dir, self.file_format)
        cores = self.spark.sparkContext.defaultParallelism
        num_partitions = max(cores, row_count // ROWS_PER_STATE_PARTITION)
        for index in range(num_batches):
            move_folder(
                self.spark, f"{staging_dir}/delivery={index}", f"{input_dir}/{index}"
            )
            with session_settings(
                self.spark, {"spark.sql.shuffle.partitions": num_partitions}
            ):
                query = self.start(f"{input_dir}/*")
            query.awaitTermination()
        return self.result()
