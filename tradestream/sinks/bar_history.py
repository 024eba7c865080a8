"""SCD Type 2 history of minute bars, supporting point-in-time reads of the bar table."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradestream import schemas
from tradestream.analytics.bars import (
    bar_aggregates,
    bar_sort_key,
    trade_to_bar_columns,
)
from tradestream.analytics.trades import filter_valid_trades
from tradestream.functions.clock import (
    MAX_EPOCH_MS,
    MINUTE,
    SECOND,
    add_millis,
    window_start,
)
from tradestream.operators.combine import union_by_name
from tradestream.sinks.tables import KeyedTable, hour_partition
from tradestream.storage import cached

_KEY_COLUMNS = list(schemas.BAR_KEY)


class BarHistory:
    """Versioned minute bars. Each commit adds a version to every bar it has trades for.

    A message's commit time is the end of the ``interval_ms`` window containing its broker append
    time. Late trades are never dropped.
    """

    def __init__(self, path: str, interval_ms: int = 30 * SECOND):
        hour = hour_partition(F.unix_millis("window_start"))
        self._table = KeyedTable(
            path, schemas.BAR_VERSIONS, hour, [*_KEY_COLUMNS, "version"]
        )
        self._period = interval_ms

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all versions. ``valid_to`` is the next version's ``valid_from``, or null if current."""
        return self._table.read(spark).drop("opened", "closed")

    def as_of(self, spark: SparkSession, epoch_ms: int) -> DataFrame:
        """Return a snapshot of the bar table as of ``epoch_ms``."""
        as_of_time = F.timestamp_millis(F.lit(epoch_ms))
        return (
            self.read(spark)
            .filter(F.col("valid_from") <= as_of_time)
            .filter(F.isnull("valid_to") | (F.col("valid_to") > as_of_time))
            .withColumn("window_end", add_millis(F.col("window_start"), MINUTE))
            .select(*schemas.BARS.names)
        )

    def commit(self, trades: DataFrame, cutoff_ms: int = MAX_EPOCH_MS) -> None:
        """Merge decoded ``trades`` with a commit time at or before ``cutoff_ms`` into the history.

        ``trades`` must contain complete commits. Commits at or before a bar's current version are
        skipped, so replaying the same messages is idempotent.
        """
        commit_time = add_millis(
            window_start(F.unix_millis("appended_at"), self._period), self._period
        )
        bar_start = window_start(F.col("trade_timestamp"), MINUTE)
        updates = (
            filter_valid_trades(trades)
            .withColumns(
                {
                    **trade_to_bar_columns(),
                    "opened": bar_sort_key(),
                    "closed": bar_sort_key(),
                }
            )
            .filter(commit_time <= F.timestamp_millis(F.lit(cutoff_ms)))
            .groupBy(
                "ticker",
                bar_start.alias("window_start"),
                commit_time.alias("valid_from"),
            )
            .agg(
                *(
                    aggregate.alias(name)
                    for name, aggregate in _bar_merge_aggregates().items()
                )
            )
        )
        with cached(updates):
            hours = updates.select(self._table.partition).distinct().collect()
            existing = self._table.read_partitions(
                trades.sparkSession, {hour for (hour,) in hours}
            )
            self._table.write(
                _build_scd2_versions(existing.filter(F.isnull("valid_to")), updates),
                "commits",
            )


def _bar_merge_aggregates() -> dict[str, Column]:
    open_key = F.col("opened")
    close_key = F.col("closed")
    return bar_aggregates(open_key, close_key) | {
        "opened": F.min(open_key),
        "closed": F.max(close_key),
    }


def _build_scd2_versions(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Expire ``current`` versions superseded by ``updates`` and return them with the new versions."""
    bar_window = Window.partitionBy(*_KEY_COLUMNS)
    running_window = bar_window.orderBy("valid_from")
    is_existing = F.isnotnull("version")
    current_valid_from = F.max(F.when(is_existing, F.col("valid_from"))).over(
        bar_window
    )
    version = (
        F.coalesce(F.max("version").over(bar_window), F.lit(1))
        + F.row_number().over(running_window)
        - 1
    )
    return (
        union_by_name(current, updates)
        .withColumn(
            "is_new", F.coalesce(F.col("valid_from") > current_valid_from, F.lit(True))
        )
        .filter(is_existing | F.col("is_new"))
        .withColumns(
            {
                name: agg.over(running_window)
                for name, agg in _bar_merge_aggregates().items()
            }
        )
        .withColumns(
            {"version": version, "valid_to": F.lead("valid_from").over(running_window)}
        )
        .filter(F.col("is_new") | F.isnotnull("valid_to"))
    )
