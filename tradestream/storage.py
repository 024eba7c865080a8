"""Shared storage utilities: working directories, materialized results and small file operations."""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from functools import cache
from typing import Any
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tradestream.session import is_local

# Maps each DataFrame returned by `materialize` to its backing directory.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


class SharedPath:
    """A path on any Hadoop-compatible file system accessible to Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._as_path = self._hadoop_class("Path")
        self._path = self._as_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: str) -> None:
        destination = self._as_path(target)
        self._files.mkdirs(destination.getParent())
        if not self._files.rename(self._path, destination):
            raise OSError(f"could not move {self._path} to {target}")

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write a small file atomically, so readers never see a partial write."""
        temp_path = self._as_path(self._path.getParent(), f"_draft-{uuid.uuid4().hex}")
        with closing(self._files.create(temp_path)) as stream:
            stream.write(text.encode())
        self.replace_with(temp_path.toString())

    def replace_with(self, source: str) -> None:
        """Atomically move the ``source`` file to this path, overwriting any existing file."""
        if self._replaced_on_disk(self._as_path(source)):
            return
        rename_enum = self._hadoop_class("Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._hadoop_class("FileContext").getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        context.rename(self._as_path(source), self._path, options)

    def remember(self, default_factory: Callable[[], Any]) -> Any:
        """Return this file's JSON value, initializing it if missing so it persists across restarts."""
        if not self.exists():
            self.write_text(json.dumps(default_factory()))
        return json.loads(self.read_text())

    @contextmanager
    def staging(self, prefix: str) -> Iterator[str]:
        """Create a staging subdirectory, and delete it if the block exits without an error."""
        staging_dir = self._as_path(self._path, f"{prefix}.{uuid.uuid4().hex}")
        self._files.mkdirs(staging_dir)
        yield staging_dir.toString()
        self._files.delete(staging_dir, True)

    def matching(self, pattern: str) -> list[str]:
        """List the paths under this directory that match a glob pattern."""
        statuses = self._files.globStatus(self._as_path(self._path, pattern)) or []
        return [status.getPath().toString() for status in statuses]

    def partitions(self, column: str) -> list[str]:
        """Return the sorted partition values of the immediate ``column=value`` subdirectories."""
        return sorted(path.rpartition("=")[2] for path in self.matching(f"{column}=*"))

    def _replaced_on_disk(self, source: JavaObject) -> bool:
        """Try a direct local rename, since FileContext spawns several processes on a local disk."""
        gateway = self._spark.sparkContext._gateway
        if not is_instance_of(
            gateway, self._files, self._hadoop_class("LocalFileSystem")
        ):
            return False
        raw_fs = self._files.getRawFileSystem()
        get_checksum_file = self._files.getChecksumFile
        if not (
            raw_fs.exists(get_checksum_file(source))
            and raw_fs.rename(source, self._path)
        ):
            return False
        if not raw_fs.rename(get_checksum_file(source), get_checksum_file(self._path)):
            raise OSError(f"could not replace the checksum of {self._path}")
        return True

    def _remove(self) -> None:
        self._files.delete(self._path, True)

    def _hadoop_class(self, name: str) -> Any:
        return getattr(self._spark._jvm, f"org.apache.hadoop.fs.{name}")


def unique_folder_path(parent: str, prefix: str) -> str:
    """Return a directory path under ``parent`` that is unique across runs."""
    return f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def unique_work_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder below ``spark.checkpoint.dir``, which every executor can reach."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _local_root()
    return unique_folder_path(root, prefix)


@cache
def _local_root() -> str:
    return "file:" + tempfile.mkdtemp(prefix="tradestream-")


def write_and_count(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> int:
    """Write ``rows`` to a new directory and count them in the same pass."""
    observation = Observation()
    observed_df = rows.observe(observation, F.count("*").alias("rows"))
    observed_df.write.save(path, file_format, partitionBy=list(partition_by) or None)
    return observation.get["rows"]


def materialize(
    rows: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> tuple[DataFrame, int]:
    """Write ``rows`` to a working directory and return the reloaded DataFrame and its row count.

    This truncates the lineage of iterative jobs in a way that survives executor loss. Filters on
    the ``partition_by`` columns benefit from partition pruning.
    """
    spark = rows.sparkSession
    path = unique_work_path(spark, prefix)
    count = write_and_count(rows, path, partition_by=partition_by)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _FOLDERS[materialized_df] = path
    return materialized_df, count


def release(*dfs: DataFrame) -> None:
    """Delete the directories backing `materialize` results that will not be read again.

    Other DataFrames are ignored, so only directories created by this process can be deleted.
    """
    for df in dfs:
        if path := _FOLDERS.pop(df, None):
            SharedPath(df.sparkSession, path)._remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
