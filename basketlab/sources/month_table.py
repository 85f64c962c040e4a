"""A Parquet table that is partitioned by month and updated in numbered batches."""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.scaling.storage import (
    current_version,
    new_version,
    list_folder_numbers,
    read_metadata,
    write_metadata,
)

Manifest = dict[int, list[str]]


@dataclass(frozen=True)
class MonthPartitionedTable:
    """A table partitioned by an integer `month`, with independent reads and writes per partition.

    Each batch commits a manifest listing the directories of every partition. A partition that
    reaches `compact_at` directories is compacted into one, applying `merge` if provided. Replayed
    or interrupted batches cause no duplicates or data loss.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    compact_at: int = 20

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch. Batch IDs must increase, except when replaying the latest batch."""
        self._publish(batch_id, df, keep_earlier=True)

    def replace(self, batch_id: int, df: DataFrame) -> None:
        """Like `append`, but overwrite the month partitions present in `df`."""
        self._publish(batch_id, df, keep_earlier=False)

    def months(self) -> list[int]:
        """Return the months that contain data, in ascending order."""
        return sorted(self._manifest(math.inf))

    def read(
        self, months: Iterable[int] | None = None, before: float = math.inf
    ) -> DataFrame:
        """Read `months` (default: all) as of the latest committed batch ID less than `before`."""
        manifest = self._manifest(before)
        selected_months = manifest if months is None else months
        return self._rows(
            path for month in selected_months for path in manifest.get(month, ())
        )

    def batch(self, batch_id: int) -> tuple[list[int], DataFrame]:
        """Return the affected months and the rows of a committed batch."""
        partition_paths = self._months_in(f"{self._version(batch_id)}/rows")
        return list(partition_paths), self._rows(partition_paths.values())

    def _publish(self, batch_id: int, df: DataFrame, keep_earlier: bool) -> None:
        if self._version(batch_id) is not None:
            # A streaming query commits its state only if the replayed batch is fully consumed.
            df.write.format("noop").mode("append").save()
            return
        manifest = self._manifest(batch_id)
        with new_version(self.spark, f"{self.path}/batch-{batch_id}") as version_dir:
            for month, path in self._write(df, f"{version_dir}/rows").items():
                manifest[month] = (
                    [*manifest.get(month, ()), path] if keep_earlier else [path]
                )
            to_compact = [
                paths for paths in manifest.values() if len(paths) >= self.compact_at
            ]
            if to_compact:
                combined = self._rows(path for paths in to_compact for path in paths)
                merged = combined if self.merge is None else self.merge(combined)
                for month, path in self._write(
                    merged, f"{version_dir}/compacted"
                ).items():
                    manifest[month] = [path]
            write_metadata(self.spark, f"{version_dir}/manifest.json", manifest)

    def _write(self, df: DataFrame, path: str) -> dict[int, str]:
        rebalanced = df.withColumn("part", F.col("month")).hint("rebalance", "part")
        rebalanced.write.partitionBy("part").parquet(path)
        return self._months_in(path)

    def _months_in(self, path: str) -> dict[int, str]:
        """Map months to partition paths, relative to the table root so the table can be moved."""
        months = list_folder_numbers(self.spark, path, "part=")
        return {
            month: f"{path.removeprefix(self.path)}/part={month}" for month in months
        }

    def _rows(self, paths: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(self.path + path for path in paths)
        )

    def _version(self, batch_id: int) -> str | None:
        return current_version(self.spark, f"{self.path}/batch-{batch_id}")

    def _manifest(self, before: float) -> Manifest:
        for batch_id in reversed(list_folder_numbers(self.spark, self.path, "batch-")):
            if (
                batch_id < before
                and (version_dir := self._version(batch_id)) is not None
            ):
                raw_manifest = read_metadata(self.spark, f"{version_dir}/manifest.json")
                return {int(month): paths for month, paths in raw_manifest.items()}
        return {}
