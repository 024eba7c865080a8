"""File-backed and database-backed tables of live minute bars."""

import threading
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradestream import schemas
from tradestream.analytics.bars import newest_start
from tradestream.functions.clock import HOUR, MINUTE
from tradestream.sinks.database import Database, DatabaseTable
from tradestream.sinks.tables import KeyedTable, hour_partition, hour_partition_name
from tradestream.storage import SharedPath


def _hour_partition() -> Column:
    return hour_partition(F.unix_millis("window_start"))


def _parse_hour_partition(name: str) -> str:
    return name.partition("m")[0]


class FileBarTable(KeyedTable):
    """Bars stored in hourly base partitions, with updates in per-minute delta partitions.

    The first write to an hour produces a single file, so backfills create few files. Later batches
    write only the minutes they change, and these deltas override the base partition on read.
    """

    def __init__(self, path: str):
        minute = F.floor(F.pmod(F.unix_millis("window_start"), F.lit(HOUR)) / MINUTE)
        partition_expr = F.format_string("%sm%02d", _hour_partition(), minute)
        super().__init__(path, schemas.STORED_BARS, partition_expr, schemas.BAR_KEY)
        self._turn = threading.Lock()

    def restore(self, stored_bars: DataFrame) -> None:
        """Load externally stored bars only once, since reloading would overwrite later upserts."""
        marker = SharedPath(stored_bars.sparkSession, f"{self.path}/_restored")
        with self._turn:
            if not marker.exists():
                super().write(stored_bars, "restored")
                marker.make_folder()

    def write(self, df: DataFrame, batch_id: str) -> int:
        with self._turn:
            return super().write(df, batch_id)

    def newest_start(self, spark: SparkSession) -> int:
        """Return the latest bar's start in epoch milliseconds, scanning only the latest hour."""
        with self._turn:
            return newest_start(
                self._read_since(spark, max(self.partitions(spark), default=""))
            )

    @contextmanager
    def snapshot(self, spark: SparkSession, start_ms: int) -> Iterator[DataFrame]:
        """Yield bars from the hour containing ``start_ms`` onward, blocking this instance's writes."""
        with self._turn:
            yield self._read_since(spark, hour_partition_name(start_ms))

    def read(self, spark: SparkSession) -> DataFrame:
        return self._read_since(spark, "")

    def read_partitions(
        self, spark: SparkSession, partitions: Collection[str]
    ) -> DataFrame:
        existing = self._stored(spark, partitions)
        minutes = [
            name for name in partitions if _parse_hour_partition(name) in existing
        ]
        source_partitions = {
            name if name in existing else _parse_hour_partition(name)
            for name in minutes
        }
        return self._read(spark, source_partitions).filter(self._is_in(minutes))

    def _read_since(self, spark: SparkSession, start_hour: str) -> DataFrame:
        hours = [name for name in self.partitions(spark) if name >= start_hour]
        return self._read(spark, self._with_minutes(spark, hours))

    def _stored(self, spark: SparkSession, partitions: Collection[str]) -> set[str]:
        return self._with_minutes(
            spark, super()._stored(spark, set(map(_parse_hour_partition, partitions)))
        )

    def _with_minutes(self, spark: SparkSession, hours: Collection[str]) -> set[str]:
        delta_partitions = (
            SharedPath(spark, self._changes(hour)).partitions("part") for hour in hours
        )
        return set(hours).union(*delta_partitions)

    def _changes(self, hour: str) -> str:
        """Return an hour's delta directory. One directory per hour avoids listing older deltas."""
        return f"{self.path}/changes/hour={hour}"

    def _folder(self, name: str) -> str:
        hour = _parse_hour_partition(name)
        return (
            super()._folder(name)
            if name == hour
            else f"{self._changes(hour)}/part={name}"
        )

    def _read(self, spark: SparkSession, partitions: Collection[str]) -> DataFrame:
        minutes = {name for name in partitions if name != _parse_hour_partition(name)}
        unchanged = (
            super()
            ._read(spark, set(partitions) - minutes)
            .filter(~self._is_in(minutes))
        )
        return unchanged.unionByName(super()._read(spark, minutes))

    def _destination(self, spark: SparkSession, partitions: Collection[str]) -> Column:
        existing_hours = super()._stored(
            spark, set(map(_parse_hour_partition, partitions))
        )
        return F.when(_hour_partition().isin(existing_hours), self.partition).otherwise(
            _hour_partition()
        )

    @staticmethod
    def _is_in(minutes: Collection[str]) -> Column:
        """Build the minute filter as one SQL string; creating thousands of literals takes seconds."""
        start_times = (
            datetime.fromisoformat(f"{name.replace('m', ':')}Z") for name in minutes
        )
        epoch_literals = ", ".join(f"{start.timestamp():.0f}L" for start in start_times)
        minute_sql = "unix_seconds(window_start) - pmod(unix_seconds(window_start), 60)"
        return (
            F.expr(f"{minute_sql} IN ({epoch_literals})") if minutes else F.lit(False)
        )


class DatabaseBarTable(DatabaseTable):
    """Bars stored in a relational database."""

    def __init__(self, database: Database, name: str):
        super().__init__(database, name, schemas.STORED_BARS, schemas.BAR_KEY)

    def newest_start(self, spark: SparkSession) -> int:
        """Return the latest bar's start in epoch milliseconds, aggregating in the database."""
        bounds = self.range_of(spark, "window_start")
        return newest_start(bounds.withColumnRenamed("high", "window_start"))

    @contextmanager
    def snapshot(self, spark: SparkSession, start_ms: int) -> Iterator[DataFrame]:
        """Yield bars from ``start_ms`` onward. The database handles read isolation and filtering."""
        lower_bound = self.as_stored(F.timestamp_millis(F.lit(start_ms)))
        yield self.read(spark, where=F.col("window_start") >= lower_bound)
