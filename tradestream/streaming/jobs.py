"""Start and stop streaming queries that write to idempotent sinks."""

import logging
import threading
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import dataclass, replace
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tradestream.functions.clock import SECOND
from tradestream.session import is_local, get_shuffle_partitions, temporary_settings

log = logging.getLogger(__name__)

# Default trigger interval. Every micro-batch writes files, so avoid running them back to back.
BATCH_PERIOD = 10 * SECOND

# On a cluster, state can outgrow the executor heap, so store it on disk with RocksDB.
CLUSTER_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # An executor's state stores share one memory limit. Changelog checkpointing stays disabled
    # because it makes idle stores retain their write buffers and logs a backlog row by row.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Otherwise every state store preallocates megabytes of disk, regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# On local disk, the default checkpoint file manager spawns several processes per file, and
# Spark's file checksum duplicates the one the file system already keeps.
LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


def state_partitions(spark: SparkSession) -> int:
    """Return the number of state store partitions for a new query.

    Each partition writes files in every batch, so local mode caps this at the number of cores.
    """
    if is_local(spark):
        return min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    return get_shuffle_partitions(spark)


@dataclass(frozen=True)
class Flow:
    """A streaming query definition, checkpointed in the ``name`` subdirectory of ``checkpoint``.

    ``write`` writes a batch and returns the row count to log. It receives a batch ID that is stable
    across replays and unique across checkpoints. ``every`` is the trigger interval in live mode.
    """

    name: str
    rows: DataFrame
    write: Callable[[DataFrame, str], int | None]
    checkpoint: str
    mode: str = "append"
    every: int = BATCH_PERIOD

    def start(self, live: bool) -> StreamingQuery:
        query_id: Future[str] = Future()

        def write_batch(batch_df: DataFrame, batch_number: int) -> None:
            # Stateful queries disable adaptive execution; re-enable it for the sinks' batch queries.
            with temporary_settings(
                batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            ):
                row_count = self.write(batch_df, f"{query_id.result()}-{batch_number}")
            if row_count is not None:
                log.info("%s: batch %d has %d rows", self.name, batch_number, row_count)

        trigger_interval = f"{self.every} milliseconds"
        trigger = (
            {"processingTime": trigger_interval} if live else {"availableNow": True}
        )
        with temporary_settings(self.rows.sparkSession, self._settings()):
            query = (
                self.rows.writeStream.outputMode(self.mode)
                .foreachBatch(write_batch)
                .trigger(**trigger)
                .start(checkpointLocation=f"{self.checkpoint}/{self.name}")
            )
        query_id.set_result(query.id)
        return query

    def _settings(self) -> dict[str, str]:
        """Return the Spark config for this environment. Session settings override the defaults."""
        spark = self.rows.sparkSession
        defaults = CLUSTER_DEFAULTS
        if is_local(spark):
            on_local_disk = urlparse(self.checkpoint).scheme in ("", "file")
            defaults = LOCAL_DISK_DEFAULTS if on_local_disk else {}
        unset = {
            key: value
            for key, value in defaults.items()
            if not spark.conf.get(key, None)
        }
        return {**unset, "spark.sql.shuffle.partitions": str(state_partitions(spark))}


class Running:
    """A group of started queries. Stops them on exit when used as a context manager."""

    def __init__(self, flows: Sequence[Flow], live: bool):
        self.queries: list[StreamingQuery] = []
        try:
            for flow in flows:
                self.queries.append(flow.start(live))
        except BaseException:
            self.stop()
            raise

    def catch_up(self) -> None:
        """Block until all available input has been processed."""
        for query in self.queries:
            query.processAllAvailable()

    def wait(self) -> None:
        """Block until all queries terminate, raising as soon as any of them fails."""
        active = self.queries
        while active:
            active = [query for query in active if not query.awaitTermination(1)]

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def __enter__(self) -> "Running":
        return self

    def __exit__(self, *_: object) -> None:
        self.stop()


class Job:
    """A group of flows that run concurrently. A restarted job resumes from its checkpoint."""

    def __init__(self, *flows: Flow):
        self.flows = flows

    def __add__(self, other: "Job") -> "Job":
        return Job(*self.flows, *other.flows)

    def start(self, every: int | None = None) -> Running:
        """Start the flows to run until stopped. ``every`` overrides their trigger intervals."""
        return Running(
            [replace(flow, every=every or flow.every) for flow in self.flows], live=True
        )

    def drain(self) -> list[StreamingQuery]:
        """Process the currently available input, then stop and return the terminated queries."""
        with Running(self.flows, live=False) as running:
            running.wait()
        return running.queries


@contextmanager
def periodically(
    spark: SparkSession,
    name: str,
    every: int,
    action: Callable[[], object],
    checkpoint: str,
) -> Iterator[Running]:
    """Call ``action`` at a fixed interval within the context. Failures are logged, not raised."""
    lock = threading.Lock()

    def run_action(_batch_df: DataFrame, _batch_id: str) -> None:
        if not lock.acquire(blocking=False):
            return
        try:
            action()
        except Exception:
            log.exception("%s failed and will run again at its next turn", name)
        finally:
            lock.release()

    timer_df = spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)
    with Job(
        Flow(name, timer_df, run_action, checkpoint, every=every)
    ).start() as running:
        try:
            yield running
        finally:
            # Wait for any in-flight call to finish, then hold the lock so no new one can start.
            lock.acquire()
