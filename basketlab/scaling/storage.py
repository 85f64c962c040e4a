"""Shared storage, checkpointing and metadata helpers for any Hadoop-compatible file system.

Nothing here deletes or overwrites. Output that has to be replaced is published as a new version.
"""

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

COMPLETE_MARKER = "_COMPLETE"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if folder is None:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="basketlab-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write `df` as a new Parquet table at `path` and read it back."""
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new version directory under `path` and commit it if the block succeeds.

    The commit is atomic for readers, and a failed write leaves the previous version current.
    """
    version = max(list_folder_numbers(spark, path, "version-"), default=0) + 1
    yield f"{path}/version-{version}"
    write_metadata(spark, f"{path}/version-{version}/{COMPLETE_MARKER}", {})


def current_version(spark: SparkSession, path: str) -> str | None:
    """Return the directory of the latest committed version of `path`, or None."""
    for version in reversed(list_folder_numbers(spark, path, "version-")):
        if exists(spark, f"{path}/version-{version}/{COMPLETE_MARKER}"):
            return f"{path}/version-{version}"
    return None


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Commit `df` as a new version of the table at `path` and read it back."""
    with new_version(df.sparkSession, path) as version_dir:
        return write_table(df, version_dir)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a staging directory to a new path. A missing source produces an empty target."""
    (fs, src_path), (_, dst_path) = _get_fs_and_path(spark, source), _get_fs_and_path(
        spark, target
    )
    fs.mkdirs(src_path)
    fs.mkdirs(dst_path.getParent())
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise OSError(f"could not move {source} to {target}")


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is on a mounted disk rather than HDFS or an object store."""
    fs, _ = _get_fs_and_path(spark, path)
    return fs.getUri().getScheme() == "file"


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the recursive size of a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_folder_numbers(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Return the sorted numeric suffixes of the `<prefix><number>` directories in `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    suffixes = (name.removeprefix(prefix) for name in names if name.startswith(prefix))
    return sorted(
        int(suffix) for suffix in suffixes if suffix.removeprefix("-").isdecimal()
    )


def write_metadata(spark: SparkSession, path: str, metadata: dict[str, Any]) -> None:
    """Write run metadata to a new JSON file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(json.dumps(metadata).encode())


def read_metadata(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a JSON file written by `write_metadata`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))
