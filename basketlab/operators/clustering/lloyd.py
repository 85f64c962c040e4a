"""Lloyd's algorithm over any clustering space, with optional checkpointing between iterations."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from basketlab.operators.clustering.space import (
    IterationStats,
    ClusteringSpace,
    CentroidTableSpace,
)
from basketlab.scaling.storage import (
    current_version,
    new_version,
    list_folder_numbers,
    read_metadata,
    write_metadata,
    write_table,
)

MAX_PASSES = 300


@dataclass
class LloydRun:
    """Run state: centroids for the next iteration, those used by the last, and iteration stats."""

    current: Any
    previous: Any = None
    log: list[IterationStats] = field(default_factory=list)

    def is_settled(self, tolerance: float = 0) -> bool:
        """Return whether no points moved or the relative cost decrease is below `tolerance`."""
        if len(self.log) < 2:
            return False
        prev, last = self.log[-2:]
        return last.moved == 0 or 0 <= prev.cost - last.cost < tolerance * prev.cost


@dataclass
class Clustering:
    """The result of a clustering run. Its DataFrames are built lazily."""

    space: ClusteringSpace
    run: LloydRun
    missing_seeds: list = field(default_factory=list)

    @cached_property
    def assignments(self) -> DataFrame:
        """The `entity, cluster, distance` assignments from the last iteration."""
        return self.space.assign(
            self.run.previous if self.run.log else self.run.current
        )

    @cached_property
    def centroids(self) -> DataFrame:
        """The means of the final clusters."""
        return self.space.to_table(self.run.current)

    @property
    def passes(self) -> int:
        """The number of iterations, including the final assignment step."""
        return len(self.run.log)

    @property
    def converged(self) -> bool:
        """Whether the last iteration left all assignments unchanged."""
        return self.run.is_settled()

    @property
    def clusters(self) -> int:
        """The number of remaining clusters. Empty clusters are dropped, not reseeded."""
        return self.run.log[-1].clusters if self.run.log else 0

    @property
    def cost(self) -> float:
        """The sum of point-to-centroid distances in the last iteration."""
        return self.run.log[-1].cost if self.run.log else 0.0

    def facts(self) -> dict[str, Any]:
        """Return the run metadata to store alongside the output tables."""
        names = "passes", "converged", "clusters", "cost", "missing_seeds"
        return {name: getattr(self, name) for name in names}

    def save(self, output_dir: str) -> DataFrame:
        """Write `assignments`, `centroids` and `run.json`, and return the stored assignments."""
        assignments_df = write_table(self.assignments, f"{output_dir}/assignments")
        write_table(self.centroids, f"{output_dir}/centroids")
        write_metadata(
            assignments_df.sparkSession, f"{output_dir}/run.json", self.facts()
        )
        return assignments_df


def iterate(
    space: ClusteringSpace,
    runs: Sequence[LloydRun],
    max_iter: int = MAX_PASSES,
    tolerance: float = 0,
    after_pass: Callable[[LloydRun], None] | None = None,
) -> None:
    """Iterate all runs together, sharing scans, until each converges or reaches `max_iter`."""
    if max_iter < 1:
        raise ValueError(f"max_iter must be at least 1, got {max_iter}")
    while active := [
        r for r in runs if len(r.log) < max_iter and not r.is_settled(tolerance)
    ]:
        results = space.step([(run.current, run.previous) for run in active])
        for run, (new_centroids, stats) in zip(active, results):
            run.previous, run.current = run.current, new_centroids
            run.log.append(stats)
            if after_pass is not None:
                after_pass(run)


@dataclass(frozen=True)
class CheckpointStore:
    """Per-iteration checkpoints of a run's centroids and log. Partial writes are ignored."""

    spark: SparkSession
    folder: str
    space: CentroidTableSpace
    seeds: list

    def save(self, run: LloydRun) -> None:
        """Write a checkpoint for the latest iteration of `run`."""
        metadata = {"seeds": self.seeds, "log": [asdict(entry) for entry in run.log]}
        with new_version(self.spark, f"{self.folder}/pass-{len(run.log)}") as path:
            self.space.to_table(run.current).write.parquet(f"{path}/centroids")
            write_metadata(self.spark, f"{path}/log.json", metadata)

    def resume(self, initial_run: LloydRun) -> LloydRun:
        """Restore the latest complete checkpoint, or return `initial_run` if there is none."""
        iterations = reversed(list_folder_numbers(self.spark, self.folder, "pass-"))
        latest = next(filter(self._stored, iterations), None)
        if latest is None:
            return initial_run
        metadata = read_metadata(self.spark, f"{self._stored(latest)}/log.json")
        if metadata["seeds"] != self.seeds:
            raise ValueError(f"{self.folder} holds a run from other seeds")
        previous = self._centroids(latest - 1) if latest > 1 else initial_run.current
        return LloydRun(
            self._centroids(latest),
            previous,
            [IterationStats(**entry) for entry in metadata["log"]],
        )

    def _stored(self, iteration: int) -> str | None:
        return current_version(self.spark, f"{self.folder}/pass-{iteration}")

    def _centroids(self, iteration: int) -> Any:
        return self.space.from_table(
            self.spark.read.parquet(f"{self._stored(iteration)}/centroids")
        )
