"""Periodic tasks that check stored bars for anomalies and deliver alerts.

Each call runs once. The system schedules them with `jobs.periodically` at the intervals below.
"""

import logging
import math
import uuid
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradestream import schemas
from tradestream.analytics import alerts as alert_views
from tradestream.analytics.anomalies import (
    AnomalyRule,
    to_alerts,
    replay_checks,
    score_latest,
)
from tradestream.analytics.bars import newest_start, with_pct_move
from tradestream.functions.clock import SECOND
from tradestream.sinks.alert_table import (
    DatabaseAlertTable,
    FileAlertTable,
    AlertLedger,
)
from tradestream.sinks.notifications import Cursor, Notifier, notify
from tradestream.sinks.tables import Sink, Table
from tradestream.sources.streams import Source, StartingPosition
from tradestream.storage import materialize
from tradestream.streaming.jobs import Flow, Job

log = logging.getLogger(__name__)

CHECK_PERIOD = 60 * SECOND
POLL_PERIOD = 30 * SECOND

# Approximate number of backlog messages fetched to the driver at once, and packed into each row.
_MESSAGES_PER_FETCH = 100_000
_MESSAGES_PER_ROW = 1000


def check_anomalies(
    bars: DataFrame,
    alerts: Sink,
    ledger: AlertLedger,
    as_of: int | None = None,
    rule: AnomalyRule = AnomalyRule(),
) -> DataFrame:
    """Return an alert for each ticker whose latest bar is anomalous, and write the new alerts.

    ``as_of`` is in epoch milliseconds and defaults to the start of the latest bar. Alerts are
    deduplicated against ``ledger``, so a check can be rerun while its bars are still updating, and
    a ticker that stops trading need not trigger an alert on every check.
    """
    if as_of is None:
        as_of = newest_start(bars)
    anomalies = score_latest(with_pct_move(bars), as_of, rule).filter(rule.is_anomaly())
    anomaly_alerts = to_alerts(anomalies, F.timestamp_millis(F.lit(as_of)))
    new_count = ledger.pass_on(anomaly_alerts, alerts, as_of, rule.lookback)
    log.info("the check as of %d found %d new anomalies", as_of, new_count)
    return anomaly_alerts


def backfill_anomaly_checks(
    bars: DataFrame, flagged_table: Table, rule: AnomalyRule = AnomalyRule()
) -> int:
    """Replay the check for every minute in ``bars`` and write an alert for each newly flagged bar."""
    existing = flagged_table.read(bars.sparkSession)
    new_anomalies = replay_checks(with_pct_move(bars), rule).join(
        existing, list(schemas.BAR_KEY), "left_anti"
    )
    return flagged_table.write(
        to_alerts(new_anomalies, F.col("first_flagged_at")),
        f"catch-up-{uuid.uuid4().hex}",
    )


def poll_alerts(
    alerts: DataFrame,
    cursor: Cursor,
    notifier: Notifier | None = None,
    *,
    limit: int = 20,
    only_new: bool = False,
) -> DataFrame:
    """Send the latest alerts, oldest first, move the cursor to the newest, and return those sent.

    A consumer's first poll only initializes the cursor, to avoid sending historical alerts.
    With ``only_new``, later polls skip alerts at or before the cursor. This sends a digest of up to
    ``limit`` alerts; use `notify_new_alerts` to send them all.
    """
    spark = alerts.sparkSession
    event_micros = F.unix_micros("event_time").alias("event_micros")
    position = cursor.load(spark)
    if position and only_new:
        # Compare the stored columns directly so that predicate pushdown can skip old alerts.
        event_time = F.col("event_time")
        cursor_time = F.timestamp_micros(F.lit(position["event_micros"]))
        has_later_id = F.col("alert_id") > position["alert_id"]
        alerts = alerts.filter(
            (event_time > cursor_time) | ((event_time == cursor_time) & has_later_id)
        )

    latest_messages = alert_views.get_latest_messages(alerts, limit)
    rows = sorted(
        latest_messages.select(
            "send_order", "message", "alert_id", event_micros
        ).collect()
    )
    is_first_poll = position is None
    if not is_first_poll:
        notify((row.message for row in rows), notifier)
    if rows:
        cursor.save(
            spark, event_micros=rows[-1].event_micros, alert_id=rows[-1].alert_id
        )
    elif is_first_poll:
        cursor.save(spark)
    return latest_messages.limit(0) if is_first_poll else latest_messages


def notify_new_alerts(
    spark: SparkSession,
    table: FileAlertTable | DatabaseAlertTable,
    cursor: Cursor,
    notifier: Notifier | None = None,
    page_size: int = 5000,
) -> None:
    """Send all alerts written since the last call, in insertion order, one page at a time.

    The cursor tracks the alert ID, so late-arriving alerts are still sent. It is saved after each
    page, so a crash resends at most one page. The first call only initializes the cursor.
    """
    position = cursor.load(spark)
    alerts, bookmark = table.read_recent(spark, (position or {}).get("bookmark", ""))
    if position is None:
        position = {"alert_id": alerts.agg(F.max("alert_id")).first()[0]}
    else:
        messages = _iter_ordered_messages(
            alert_views.filter_after_id(alerts, position["alert_id"])
        )
        while page := list(islice(messages, page_size)):
            notify((message for _, message in page), notifier)
            position["alert_id"], _ = page[-1]
            cursor.save(spark, **position)
    cursor.save(spark, **position | {"bookmark": bookmark})


def _iter_ordered_messages(alerts: DataFrame) -> Iterator[tuple[int, str]]:
    """Yield ``(alert_id, message)`` pairs in ascending ID order.

    A single shuffle range-partitions the messages by ID, and partitions are fetched sequentially,
    so work scales with the alert count while driver memory stays bounded. Consecutive messages are
    packed into arrays because Python's overhead is much higher per row than per array element.
    """
    num_partitions = math.ceil(alerts.count() / _MESSAGES_PER_FETCH)
    if not num_partitions:
        return
    message_chunks = (
        alert_views.format_messages(alerts)
        .withColumn("bundle", F.expr(f"alert_id DIV {_MESSAGES_PER_ROW}"))
        .repartitionByRange(num_partitions, "bundle")
        .groupBy("bundle")
        .agg(
            F.sort_array(F.collect_list(F.struct("alert_id", "message"))).alias(
                "alerts"
            )
        )
        .sortWithinPartitions("bundle")
        .select("alerts.alert_id", "alerts.message")
    )
    for alert_ids, messages in message_chunks.toLocalIterator(prefetchPartitions=True):
        yield from zip(alert_ids, messages)


def deliver_new_alerts(alerts: DataFrame, cursor: Cursor, sink: Sink) -> DataFrame:
    """Write all alerts after the cursor to ``sink``, advance the cursor, and return those alerts.

    The batch's end ID is saved before writing. After a crash, the same batch is replayed and the
    sink deduplicates it, so each alert is delivered exactly once.
    """
    spark = alerts.sparkSession
    position = cursor.load(spark) or {}
    committed_id = position.get("alert_id")
    end_id = position.get("delivering")
    if end_id is None:
        end_id = alerts.agg(F.greatest(F.max("alert_id"), F.lit(committed_id))).first()[
            0
        ]
    bounded_alerts = alerts.filter(F.col("alert_id") <= F.lit(end_id))
    pending, _ = materialize(
        alert_views.get_alerts_after_cursor(bounded_alerts, committed_id), "due-alerts"
    )
    if end_id != committed_id:
        cursor.save(spark, alert_id=committed_id, delivering=end_id)
        sink.write(pending, f"after-{committed_id}-through-{end_id}")
        cursor.save(spark, alert_id=end_id)
    return pending


def alert_feed_job(
    spark: SparkSession,
    alerts: Source,
    outbox: Sink,
    checkpoint: str,
    *,
    starting: StartingPosition = "earliest",
    every: int = POLL_PERIOD,
) -> Job:
    """Build a job that streams the alert table and appends each message to an outbox exactly once."""
    messages = alert_views.format_messages(
        alerts.stream(spark, starting, f"{checkpoint}/alert-source")
    )
    return Job(Flow("alert-feed", messages, outbox.write, checkpoint, every=every))
