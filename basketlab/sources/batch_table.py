"""A Parquet table that is updated incrementally in numbered batches."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from basketlab.scaling.storage import (
    current_version,
    list_folder_numbers,
    publish_table,
)


@dataclass(frozen=True)
class BatchTable:
    """A merge-on-read Parquet table whose appends and upserts scale with batch, not table, size.

    Each batch is committed to its own directory, so replayed or interrupted batches cause no
    duplicates or data loss. `merge` combines rows from multiple batches into the table state and
    must accept its own output as input; without it the table is append-only. Every `compact_every`
    batches, the merged rows are compacted into a snapshot to bound the merge cost on read.
    Directories older than the latest snapshot are ignored and left to retention policies.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    compact_every: int = 20

    def apply(self, batch_id: int, changes: DataFrame) -> None:
        """Commit a batch. Batch IDs must increase, except when replaying an earlier batch."""
        batch_dir = f"{self.path}/batch-{batch_id}"
        if current_version(self.spark, batch_dir) is not None:
            # A streaming query commits its state only if the replayed batch is fully consumed.
            changes.write.format("noop").mode("append").save()
            return
        publish_table(changes, batch_dir)
        if self.merge is not None and (batch_id + 1) % self.compact_every == 0:
            self.compact()

    def read(self) -> DataFrame:
        """Read the table as of the latest committed batch."""
        snapshot, batches = self._current()
        df = self._rows(*snapshot.values(), *batches.values())
        return self.merge(df) if self.merge is not None and batches else df

    def last_batch(self, before: float = math.inf) -> DataFrame:
        """Read only the latest committed batch with an ID less than `before`."""
        return self._rows(
            *dict(islice(self._newest_first("batch-", -1, before), 1)).values()
        )

    def compact(self) -> DataFrame:
        """Compact the table into a single snapshot and read it back."""
        _, batches = self._current()
        if not batches:
            return self.read()
        return publish_table(self.read(), f"{self.path}/snapshot-{max(batches)}")

    def _rows(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _current(self) -> tuple[dict[int, str], dict[int, str]]:
        """Return the paths of the latest snapshot, if any, and later batches, keyed by batch ID."""
        snapshot = dict(islice(self._newest_first("snapshot-", -1, math.inf), 1))
        return snapshot, dict(
            self._newest_first("batch-", max(snapshot, default=-1), math.inf)
        )

    def _newest_first(
        self, prefix: str, after: int, before: float
    ) -> Iterator[tuple[int, str]]:
        for batch_id in reversed(list_folder_numbers(self.spark, self.path, prefix)):
            if after < batch_id < before:
                version_dir = current_version(
                    self.spark, f"{self.path}/{prefix}{batch_id}"
                )
                if version_dir is not None:
                    yield batch_id, version_dir
