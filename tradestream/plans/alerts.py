"""Plans for backfilling, monitoring and compacting the alert table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradestream.analytics import alerts, market
from tradestream.analytics.news import distinct_articles
from tradestream.functions.clock import HOUR, add_millis
from tradestream.sinks.notifications import Notifier
from tradestream.sinks.stores import Stores
from tradestream.sinks.tables import replace_snapshot
from tradestream.sources.tables import read_table, table_source
from tradestream.storage import unique_work_path
from tradestream.streaming.alerting import (
    alert_feed_job,
    deliver_new_alerts,
    poll_alerts,
)

log = logging.getLogger(__name__)


def market_alerts_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the alert table with both alert types from the trade and news archives."""
    out_dir = out_dir or unique_work_path(spark, "alert-backfill")
    trades = read_table(spark, data_dir, "trades")
    articles = distinct_articles(
        read_table(spark, data_dir, "news_articles"), "headline"
    )
    all_alerts = alerts.build_alerts_from_archives(trades, articles)
    return replace_snapshot(all_alerts, f"{out_dir}/tables/archived_alerts")


def alert_watch_poll(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    notifier: Notifier | None = None,
) -> DataFrame:
    """Initialize the watcher's cursor if needed, then send the 20 latest alerts, oldest first."""
    cursor = Stores(out_dir or unique_work_path(spark, "watcher")).cursor("watcher")
    stored_alerts = read_table(spark, data_dir, "stored_alerts")
    if cursor.load(spark) is None:
        poll_alerts(stored_alerts, cursor, notifier)
    return poll_alerts(stored_alerts, cursor, notifier)


def alerts_since_cursor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    after_id: int | None = None,
) -> DataFrame:
    """Deliver and return every alert stored after the cursor, without gaps or duplicates.

    The cursor is ``after_id``, falling back to the saved cursor, then to the first alert in the
    last hour of data.
    """
    stores = Stores(out_dir or unique_work_path(spark, "deliveries"))
    stored_alerts = read_table(spark, data_dir, "stored_alerts")
    cursor = stores.cursor("deliveries")
    if after_id is None and cursor.load(spark) is None:
        cutoff = stored_alerts.agg(add_millis(F.max("event_time"), -HOUR)).scalar()
        after_id = (
            stored_alerts.filter(F.col("event_time") >= cutoff)
            .agg(F.min("alert_id"))
            .first()[0]
        )
    if after_id is not None:
        cursor.save(spark, alert_id=after_id)
    return deliver_new_alerts(stored_alerts, cursor, stores.deliveries)


def stream_alert_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the alert table and write each alert's message to an outbox exactly once."""
    stores = Stores(out_dir or unique_work_path(spark, "alert-feed"))
    alert_source = table_source(data_dir, "stored_alerts")
    alert_feed_job(
        spark, alert_source, stores.outbox, stores.checkpoint("alert-feed")
    ).drain()
    return stores.outbox.read(spark)


def alert_store_compaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated copy of the alert table, with missing alert types filled in."""
    out_dir = out_dir or unique_work_path(spark, "alert-compaction")
    stored_alerts = read_table(spark, data_dir, "stored_alerts")
    compacted = replace_snapshot(
        alerts.compact_alerts(stored_alerts), f"{out_dir}/tables/compacted_alerts"
    )
    log.info("removed %d repeated alerts", stored_alerts.count() - compacted.count())
    return compacted


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize bursts of alerts into episodes per ticker and alert type."""
    return alerts.episodes(read_table(spark, data_dir, "stored_alerts"))


def alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle alerts to one per ticker and type in any 15 minutes, reporting those suppressed."""
    return alerts.throttle(read_table(spark, data_dir, "stored_alerts"))


def ticker_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each ticker's current state from the bar and alert tables."""
    tables = "stored_bars", "stored_alerts", "ticker_basket"
    return market.dashboard(*(read_table(spark, data_dir, name) for name in tables))
