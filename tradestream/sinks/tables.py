"""Tables stored as plain files that any engine can read.

Data is stored in ``name=value`` directories under the table path, and only those are overwritten.
Like streaming checkpoints, these tables require a file system with atomic renames.
"""

import time
import zlib
from collections.abc import Collection, Sequence
from datetime import datetime, timedelta
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradestream.functions.clock import (
    MIN_EPOCH_MS,
    HOUR,
    SECOND,
    millis_to_date,
    is_valid_epoch,
    time_of_day,
)
from tradestream.session import get_shuffle_partitions
from tradestream.sources.streams import FileSource, StartingPosition
from tradestream.storage import SharedPath, cached, write_and_count


class Sink(Protocol):
    """An output that a job can write to."""

    def write(self, df: DataFrame, batch_id: str) -> int:
        """Write ``df`` and return its row count. A replayed batch has the same ``batch_id``."""


class Table(Sink, Protocol):
    """A sink that can be read back."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table's current contents."""


def day_partition(epoch_ms: Column) -> Column:
    """Return an expression that partitions by UTC day."""
    return F.when(
        is_valid_epoch(epoch_ms), millis_to_date(epoch_ms).cast("string")
    ).otherwise("undated")


def hour_partition(epoch_ms: Column) -> Column:
    """Return an expression that partitions by UTC hour."""
    return F.format_string(
        "%sT%02d", day_partition(epoch_ms), F.floor(time_of_day(epoch_ms) / HOUR)
    )


def hour_partition_name(epoch_ms: int) -> str:
    """Return the partition name that `hour_partition` produces for ``epoch_ms``."""
    timestamp = datetime(1970, 1, 1) + timedelta(
        milliseconds=max(epoch_ms, MIN_EPOCH_MS)
    )
    return timestamp.isoformat(timespec="hours")


def hash_partition(key: str, num_partitions: int) -> Column:
    """Hash ``key`` into a fixed number of partitions, for tables without a timestamp key."""
    return F.pmod(F.xxhash64(key), F.lit(num_partitions)).cast("string")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``."""
    return df.select(*(F.col(field.name).cast(field.dataType) for field in schema))


def read_folders(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    file_format: str = "parquet",
) -> DataFrame:
    """Read ``paths`` recursively without listing any other directories."""
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.load(list(paths), file_format, schema, recursiveFileLookup=True)


def replace_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a table with ``df`` and return a DataFrame backed by the written files."""
    snapshot_dir = f"{path}/snapshot=current"
    df.write.parquet(snapshot_dir, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(snapshot_dir)


class AppendTable(FileSource):
    """An append-only table of named batches that is also a streaming source.

    Batches are committed atomically and never rewritten, so consumers see each row once.
    They are partitioned by write hour, which lets readers skip hours they have already processed.
    """

    plain_folders = True

    def read(self, spark: SparkSession) -> DataFrame:
        SharedPath(spark, self.path).make_folder()
        return super().read(spark)

    def read_since(self, spark: SparkSession, start_hour: str) -> DataFrame:
        """Read the batches in partitions from ``start_hour`` onward."""
        paths = [
            f"{self.path}/hour={hour}"
            for hour in self.hours(spark)
            if hour >= start_hour
        ]
        return read_folders(spark, paths, self.schema, self.file_format)

    def read_batch(self, spark: SparkSession, batch_id: str) -> DataFrame | None:
        """Read one batch, or return None if no rows were committed for it."""
        batch_dir = self._folder(spark, batch_id)
        return batch_dir and read_folders(
            spark, [batch_dir], self.schema, self.file_format
        )

    def hours(self, spark: SparkSession) -> list[str]:
        """Return the sorted hour partitions. New batches always go to the last one or later."""
        return SharedPath(spark, self.path).partitions("hour")

    def stream(
        self, spark: SparkSession, starting: StartingPosition, metadata_dir: str
    ) -> DataFrame:
        SharedPath(spark, self.path).make_folder()
        return super().stream(spark, starting, metadata_dir)

    def write(self, df: DataFrame, batch_id: str, now: int | None = None) -> int:
        """Append a batch unless already committed. ``now`` overrides the clock, in epoch millis."""
        spark = df.sparkSession
        # Evaluate replays too: a stateful stream only commits state when its output is consumed.
        with SharedPath(spark, self.path).staging("_staging") as staging_dir:
            count = write_and_count(
                conform_to_schema(df, self.schema),
                f"{staging_dir}/rows",
                self.file_format,
            )
            if count and not self._folder(spark, batch_id):
                now = int(time.time() * SECOND) if now is None else now
                hour = max([hour_partition_name(now), *self.hours(spark)])
                self._entry(spark, batch_id).write_text(hour)
                batch_dir = f"{self.path}/hour={hour}/batch={batch_id}"
                SharedPath(spark, f"{staging_dir}/rows").move_to(batch_dir)
        return count

    def _entry(self, spark: SparkSession, batch_id: str) -> SharedPath:
        """Return the index file that records a batch's hour, used to detect replays without a scan."""
        return SharedPath(
            spark,
            f"{self.path}/_index/{zlib.crc32(batch_id.encode()) % 1024}/{batch_id}",
        )

    def _folder(self, spark: SparkSession, batch_id: str) -> str | None:
        index_file = self._entry(spark, batch_id)
        if not index_file.exists():
            return None
        batch_dir = f"{self.path}/hour={index_file.read_text()}/batch={batch_id}"
        return batch_dir if SharedPath(spark, batch_dir).exists() else None


class _BasePartitionedTable:
    """Base class for partitioned tables. ``partition_expr`` determines each row's directory."""

    def __init__(self, path: str, schema: StructType, partition_expr: Column):
        self.path = path
        self.schema = schema
        self.partition = partition_expr

    def read(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, self.partitions(spark))

    def partitions(self, spark: SparkSession) -> list[str]:
        """Return the sorted names of the existing partitions."""
        return SharedPath(spark, self.path).partitions("part")

    def _read(self, spark: SparkSession, partitions: Collection[str]) -> DataFrame:
        return read_folders(spark, list(map(self._folder, partitions)), self.schema)

    def _folder(self, name: str) -> str:
        return f"{self.path}/part={name}"


class PartitionedTable(_BasePartitionedTable):
    """A table updated by overwriting whole partitions."""

    def replace_partition(self, name: str, df: DataFrame) -> None:
        """Overwrite one partition with ``df``, even if ``df`` is empty."""
        df = conform_to_schema(df, self.schema).hint("rebalance")
        df.write.parquet(self._folder(name), mode="overwrite")

    def replace_partitions(self, df: DataFrame) -> set[str]:
        """Overwrite only the partitions present in ``df`` and return their names."""
        observation = Observation()
        (
            conform_to_schema(df, self.schema)
            .withColumn("part", self.partition)
            .hint("rebalance", "part")
            .observe(observation, F.collect_set("part").alias("names"))
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(self.path, mode="overwrite", partitionBy="part")
        )
        return set(observation.get["names"])

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``, truncating partitions that receive no rows."""
        existing_partitions = set(self.partitions(df.sparkSession))
        for name in existing_partitions - self.replace_partitions(df):
            self.replace_partition(name, df.limit(0))


class KeyedTable(_BasePartitionedTable):
    """A single-writer table with one row per key.

    ``partition_expr`` must depend only on the key columns. Each partition is a single file, which
    an upsert writes once and then moves into place atomically. After a crash, each partition is
    either unchanged or fully updated, and replaying the batch completes the upsert.
    """

    def __init__(
        self,
        path: str,
        schema: StructType,
        partition_expr: Column,
        key_columns: Sequence[str],
    ):
        super().__init__(path, schema, partition_expr)
        self.keys = list(key_columns)

    def write(self, df: DataFrame, batch_id: str) -> int:
        """Upsert ``df``, whose keys must be unique and non-null."""
        spark = df.sparkSession
        with cached(conform_to_schema(df, self.schema)) as updates:
            partition_counts = dict(updates.groupBy(self.partition).count().collect())
            if partition_counts:
                unchanged = self.read_partitions(spark, partition_counts).join(
                    updates, self.keys, "left_anti"
                )
                self._put(
                    unchanged.unionByName(updates),
                    self._destination(spark, partition_counts),
                )
        return sum(partition_counts.values())

    def read_partitions(
        self, spark: SparkSession, partitions: Collection[str]
    ) -> DataFrame:
        """Read the given partitions, skipping any that do not exist."""
        return self._read(spark, self._stored(spark, partitions))

    def _stored(self, spark: SparkSession, partitions: Collection[str]) -> set[str]:
        return set(self.partitions(spark)).intersection(partitions)

    def _destination(self, spark: SparkSession, partitions: Collection[str]) -> Column:
        return self.partition

    def _put(self, df: DataFrame, partition_expr: Column) -> None:
        spark = df.sparkSession
        df = conform_to_schema(df, self.schema).withColumn("part", partition_expr)
        writer = df.repartition(
            get_shuffle_partitions(spark), "part"
        ).write.partitionBy("part")
        with SharedPath(spark, self.path).staging("_staging") as staging_dir:
            writer.option("maxRecordsPerFile", 0).parquet(f"{staging_dir}/rows")
            staged_partitions = SharedPath(spark, f"{staging_dir}/rows").partitions(
                "part"
            )
            existing_partitions = self._stored(spark, staged_partitions)
            for name in staged_partitions:
                staged_path = SharedPath(spark, f"{staging_dir}/rows/part={name}")
                if name in existing_partitions:
                    (target_file,) = SharedPath(spark, self._folder(name)).matching(
                        "*.parquet"
                    )
                    SharedPath(spark, target_file).replace_with(
                        *staged_path.matching("*.parquet")
                    )
                else:
                    staged_path.move_to(self._folder(name))
