"""Work tables in shared storage. They truncate lineage, so executor loss only reruns one step."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from basketlab.scaling.joins import salted_join
from basketlab.scaling.limits import (
    fits_broadcast_limits,
    estimate_row_bytes,
    session_settings,
)
from basketlab.scaling.storage import new_scratch_path

# Rows may hold megabytes each, so the writer checks its buffers early and keeps row groups small.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 2,
}
MIN_TASK_BYTES = 2**20
# Once a table is materialized, its upstream shuffle files are never read again.
FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_opened: ContextVar[list["Workspace"]] = ContextVar("workspaces")


@dataclass(frozen=True)
class Table:
    """A materialized table, with upper bounds on its row count and size recorded at write time."""

    frame: DataFrame
    rows: int
    size: int

    @property
    def small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return fits_broadcast_limits(self.frame.sparkSession, self.rows, self.size)

    def select(self, *columns: Column | str) -> "Table":
        """Select or alias columns, keeping the same size bounds."""
        return Table(self.frame.select(*columns), self.rows, self.size)

    def where(self, condition: Column) -> "Table":
        """Filter rows, keeping the same size bounds."""
        return Table(self.frame.where(condition), self.rows, self.size)

    def join_to(
        self, facts: DataFrame, keys: list[str], how: str = "inner"
    ) -> DataFrame:
        """Join `facts` to this table, broadcasting it if small and salting hot keys otherwise."""
        if self.small:
            return facts.join(F.broadcast(self.frame), keys, how)
        return salted_join(facts, self.frame, keys, how)


class Workspace:
    """A new folder below `spark.checkpoint.dir` for the tables of one run of an operator."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self._folder = new_scratch_path(spark, name)
        self._written: list[Table] = []
        _opened.get([]).append(self)

    def store(self, df: DataFrame, source: Table | None = None) -> Table:
        """Materialize `df` to Parquet and return the stored table.

        Pass `source` when the work is proportional to that table's size. The write is then coalesced
        to one task and file per megabyte of `source`, which keeps the last iterations of a loop
        over shrinking data cheap.
        """
        if source is not None:
            df = df.coalesce(source.size // MIN_TASK_BYTES + 1)
        path = self._path(len(self._written))
        observation = Observation()
        observed_df = df.observe(
            observation,
            F.count("*").alias("rows"),
            F.sum(estimate_row_bytes(df.schema)).alias("size"),
        )
        with session_settings(self.spark, FREE_SHUFFLES):
            observed_df.write.options(**PARQUET_OPTIONS).parquet(path)
        metrics = observation.get
        stored_df = self.spark.read.schema(df.schema).parquet(path)
        self._written.append(Table(stored_df, metrics["rows"], metrics["size"] or 0))
        return self._written[-1]

    def discard(self, *tables: Table) -> None:
        """Delete the given tables if this workspace wrote them. They must not be read again."""
        hadoop_path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")
        for number, written in enumerate(self._written):
            if any(written is table for table in tables):
                path = hadoop_path(self._path(number))
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(
                    path, True
                )

    def keep_only(self, *tables: Table) -> None:
        """Delete everything in this workspace except `tables`, which the result still reads."""
        self.discard(
            *(table for table in self._written if not any(table is t for t in tables))
        )

    def _path(self, number: int) -> str:
        return f"{self._folder}/table-{number}"


@contextmanager
def temporary_work_tables() -> Iterator[None]:
    """Delete the work tables that operators created inside the block, if it exits successfully.

    An operator's result may read its work tables, so write the result before the block ends.
    """
    workspaces = []
    token = _opened.set(workspaces)
    try:
        yield
    finally:
        _opened.reset(token)
    for workspace in workspaces:
        workspace.keep_only()
