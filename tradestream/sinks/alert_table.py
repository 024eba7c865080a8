"""File-backed and database-backed tables for all alert types.

Alert IDs increase monotonically across batches, so consumers can track progress with a cursor.
Concurrent jobs must share one table instance, which serialises their writes with a lock.
"""

import threading
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradestream import schemas
from tradestream.session import get_shuffle_partitions
from tradestream.sinks.database import Database, DatabaseTable
from tradestream.sinks.tables import AppendTable, Sink, hour_partition_name
from tradestream.sources.streams import StartingPosition
from tradestream.storage import SharedPath

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33


def _with_ids(alerts_df: DataFrame, base_id: int) -> DataFrame:
    """Assign each row a unique ``alert_id`` greater than ``base_id``.

    IDs are interleaved across partitions to avoid a shuffle or a count. The ID range spans at most
    the number of alerts times the number of shuffle partitions.
    """
    num_partitions = get_shuffle_partitions(alerts_df.sparkSession)
    row_index = F.monotonically_increasing_id() % (1 << _ROW_BITS)
    alert_id = base_id + 1 + row_index * num_partitions + F.spark_partition_id()
    return alerts_df.coalesce(num_partitions).withColumn("alert_id", alert_id)


class FileAlertTable:
    """File-backed alert table that can also be read as a streaming source."""

    rate_limited = False

    def __init__(self, path: str):
        self._batches = AppendTable(path, schemas.STORED_ALERTS)
        self._turn = threading.Lock()
        self._id_bound: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return self._batches.read(spark)

    def read_recent(self, spark: SparkSession, bookmark: str) -> tuple[DataFrame, str]:
        """Return the alerts written since ``bookmark`` was issued, and the next bookmark.

        The result may also include earlier alerts.
        """
        last_hour = self._last_hour(spark)
        return self._batches.read_since(spark, bookmark), last_hour

    def stream(
        self,
        spark: SparkSession,
        starting_position: StartingPosition,
        metadata_path: str,
    ) -> DataFrame:
        return self._batches.stream(spark, starting_position, metadata_path)

    def restore(self, alerts_df: DataFrame) -> None:
        """Seed the table with alerts that already have IDs. Call once, before any other write."""
        with self._turn:
            self._id_bound = None
            self._batches.write(alerts_df, "restored")

    def write(self, df: DataFrame, batch_name: str) -> int:
        spark = df.sparkSession
        with self._turn:
            # Scan the latest hour partition for the max ID on the first write and after a failure.
            base_id, self._id_bound = self._id_bound, None
            if base_id is None:
                latest_df = self._batches.read_since(spark, self._last_hour(spark))
                base_id = latest_df.agg(F.max("alert_id")).first()[0] or 0
            row_count = self._batches.write(_with_ids(df, base_id), batch_name)
            self._id_bound = base_id + row_count * get_shuffle_partitions(spark)
        return row_count

    def _last_hour(self, spark: SparkSession) -> str:
        return max(self._batches.hours(spark), default="")


class DatabaseAlertTable:
    """Database-backed alert table that uses a ``batch`` column to detect replayed batches."""

    def __init__(self, database: Database, name: str):
        schema = schemas.record(schemas.STORED_ALERTS, batch=schemas.TEXT)
        self._table = DatabaseTable(
            database, name, schema, ["batch", "alert_id"], replace=False
        )
        self._turn = threading.Lock()

    def read(self, spark: SparkSession) -> DataFrame:
        return self._table.read(spark).drop("batch")

    def read_recent(self, spark: SparkSession, bookmark: str) -> tuple[DataFrame, str]:
        """Return all alerts and the same bookmark; the caller's ID filter is pushed down."""
        return self.read(spark), bookmark

    def write(self, df: DataFrame, batch_name: str) -> int:
        with self._turn:
            existing_df = self._table.read(df.sparkSession)
            if not existing_df.filter(F.col("batch") == batch_name).isEmpty():
                return df.count()
            max_id = self._table.range_of(df.sparkSession, "alert_id").first().high
            with_ids_df = _with_ids(df, max_id or 0)
            return self._table.write(
                with_ids_df.withColumn("batch", F.lit(batch_name)), batch_name
            )


class AlertLedger:
    """Write-ahead log that deduplicates bar alerts by ``keys`` and forwards them to an alert table.

    Alerts are logged here first, then copied to the sink under a unique batch name. The next call
    recovers from a crash between the two steps, so no alert is lost or duplicated.
    """

    def __init__(self, path: str, keys: Sequence[str] = schemas.BAR_KEY):
        self._entries = AppendTable(path, schemas.BAR_ALERTS)
        self._keys = list(keys)

    def pass_on(
        self, alerts_df: DataFrame, sink: Sink, as_of: int, lookback_millis: int
    ) -> int:
        """Write new alerts to ``sink`` and return their count.

        Alerts already logged at or after ``as_of - lookback_millis`` are skipped.
        """
        spark = alerts_df.sparkSession
        batch_name = f"check-{uuid.uuid4().hex}"
        pending_marker = SharedPath(spark, f"{self._entries.path}/_unfinished")
        if pending_marker.exists():
            self._copy(spark, pending_marker.read_text(), sink)
        existing_df = self._entries.read_since(
            spark, hour_partition_name(as_of - lookback_millis)
        )
        pending_marker.write_text(batch_name)
        row_count = self._entries.write(
            alerts_df.join(existing_df, self._keys, "left_anti"), batch_name, now=as_of
        )
        self._copy(spark, batch_name, sink)
        pending_marker.write_text("none")
        return row_count

    def _copy(self, spark: SparkSession, batch_name: str, sink: Sink) -> None:
        if (batch_df := self._entries.read_batch(spark, batch_name)) is not None:
            sink.write(batch_df, batch_name)
