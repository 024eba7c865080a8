"""Rebuild, query, deduplicate and throttle alerts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradestream import schemas
from tradestream.analytics import anomalies, correlate
from tradestream.analytics.bars import build_bars_with_pct_move
from tradestream.analytics.trades import filter_priced_trades
from tradestream.functions.clock import MINUTE, floor_to, add_millis
from tradestream.functions.messages import format_notification
from tradestream.operators.firsts import first_per_key
from tradestream.operators.interval_join import interval_join
from tradestream.operators.running import SUM, with_running_aggregates_by_id
from tradestream.operators.spacing import throttle_events

_ALERT_PARTITION_KEYS = ["ticker", "alert_type"]
_MICROS_PER_MILLI = 1000


def _event_time_micros() -> Column:
    return F.unix_micros("event_time")


def build_alerts_from_archives(trades: DataFrame, articles: DataFrame) -> DataFrame:
    """Build news and anomaly alerts from archived trades and deduplicated articles."""
    news_alerts = correlate.news_alerts(filter_priced_trades(trades), articles)
    anomalous_bars = anomalies.score_history(build_bars_with_pct_move(trades)).filter(
        "is_anomaly"
    )
    anomaly_alerts = anomalies.to_alerts(
        anomalous_bars, add_millis(F.col("window_start"), MINUTE)
    )
    return news_alerts.unionByName(anomaly_alerts.select(*schemas.ALERTS.names))


def with_default_type(alerts: DataFrame) -> DataFrame:
    """Fill null ``alert_type`` values with the news alert type."""
    return alerts.fillna({"alert_type": schemas.NEWS_ALERT})


def format_messages(alerts: DataFrame) -> DataFrame:
    """Return each alert's id, ticker, event time and formatted notification ``message``."""
    return alerts.select(
        "alert_id", "ticker", "event_time", format_notification().alias("message")
    )


def get_latest_messages(alerts: DataFrame, limit: int = 20) -> DataFrame:
    """Return messages for the latest ``limit`` alerts, numbered oldest first in ``send_order``."""
    latest_alerts = alerts.orderBy(F.desc("event_time"), F.desc("alert_id")).limit(
        limit
    )
    send_order = F.row_number().over(Window.orderBy("event_time", "alert_id"))
    return format_messages(latest_alerts).select(send_order.alias("send_order"), "*")


def filter_after_id(alerts: DataFrame, alert_id: int | None) -> DataFrame:
    """Return alerts with an id greater than ``alert_id``, or all alerts if it is None."""
    return alerts if alert_id is None else alerts.filter(F.col("alert_id") > alert_id)


def get_alerts_after_cursor(alerts: DataFrame, cursor: int | None) -> DataFrame:
    """Return alerts with an id greater than ``cursor``, numbered from 1 in ``send_order``."""
    new_alerts = filter_after_id(alerts, cursor).withColumn("send_order", F.lit(1))
    numbered = with_running_aggregates_by_id(
        new_alerts, "alert_id", {"send_order": SUM}
    )
    return numbered.select("alert_id", "send_order", *schemas.ALERTS.names)


def compact_alerts(alerts: DataFrame, dedup_window: int = 35 * MINUTE) -> DataFrame:
    """Fill in missing alert types and deduplicate alerts.

    Alerts with the same content and event time are duplicates. An anomaly alert is also a
    duplicate if it follows one with the same content within ``dedup_window``, because successive
    checks can flag the same bar for that long.
    """
    dedup_keys = [*_ALERT_PARTITION_KEYS, "_price", "headline"]
    window_micros = dedup_window * _MICROS_PER_MILLI
    is_anomaly = F.col("alert_type") == schemas.ANOMALY_ALERT
    # Within each key and time bucket, every alert after the first is a duplicate.
    bucketed = with_default_type(alerts).withColumns(
        {
            "_price": F.col("price"),
            "_instant": F.when(~is_anomaly, _event_time_micros()),
            "_span": F.when(is_anomaly, floor_to(_event_time_micros(), window_micros)),
        }
    )
    first_per_bucket = first_per_key(
        bucketed,
        ["_instant", "_span", *dedup_keys],
        ["event_time", "alert_id"],
        _last=F.max(_event_time_micros()),
    )
    previous_time = F.lag("_last").over(
        Window.partitionBy("_instant", *dedup_keys).orderBy("_span")
    )
    return (
        first_per_bucket.withColumn("_pause", _event_time_micros() - previous_time)
        .filter(F.col("_pause").isNull() | (F.col("_pause") > window_micros))
        .select(*schemas.STORED_ALERTS.names)
    )


def episodes(alerts: DataFrame, pause: int = 5 * MINUTE) -> DataFrame:
    """Sessionize alerts into episodes by ticker and type, splitting on gaps over ``pause``."""
    gap_micros = pause * _MICROS_PER_MILLI
    bucketed = with_default_type(alerts).withColumn(
        "_bucket", floor_to(_event_time_micros(), gap_micros)
    )
    # A bucket never spans two episodes, so boundary detection needs only one row per bucket.
    bucket_bounds = bucketed.groupBy(*_ALERT_PARTITION_KEYS, "_bucket").agg(
        F.min(_event_time_micros()).alias("first"),
        F.max(_event_time_micros()).alias("last"),
    )
    bucket_window = Window.partitionBy(*_ALERT_PARTITION_KEYS).orderBy("_bucket")
    is_same_episode = F.col("first") - F.lag("last").over(bucket_window) <= gap_micros
    episode_starts = bucket_bounds.withColumn(
        "opened", F.when(is_same_episode, None).otherwise(F.col("first"))
    ).select(
        *_ALERT_PARTITION_KEYS,
        "_bucket",
        F.timestamp_micros(F.max("opened").over(bucket_window)).alias("started_at")
    )
    sort_key = F.struct("event_time", "alert_id")
    priced_sort_key = F.when(F.col("price").isNotNull(), sort_key)
    return (
        bucketed.join(episode_starts, [*_ALERT_PARTITION_KEYS, "_bucket"])
        .groupBy(*_ALERT_PARTITION_KEYS, "started_at")
        .agg(
            F.max("event_time").alias("ended_at"),
            F.count("*").alias("alerts"),
            F.count_distinct("headline").alias("headlines"),
            F.min_by("alert_id", sort_key).alias("first_alert_id"),
            F.min_by("price", priced_sort_key).alias("first_price"),
            F.max_by("price", priced_sort_key).alias("last_price"),
        )
    )


def throttle(alerts: DataFrame, cooldown: int = 15 * MINUTE) -> DataFrame:
    """Return the alerts to send, applying a ``cooldown`` per ticker and type after each one.

    ``suppressed`` counts the alerts dropped during the cooldown. They do not extend it.
    """
    cooldown_micros = cooldown * _MICROS_PER_MILLI
    per_timestamp = (
        with_default_type(alerts)
        .groupBy(*_ALERT_PARTITION_KEYS, _event_time_micros().alias("at"))
        .agg(F.min("alert_id").alias("alert_id"), F.count("*").alias("alerts"))
    )
    sent = throttle_events(
        per_timestamp, _ALERT_PARTITION_KEYS, "at", cooldown_micros
    ).withColumnRenamed("at", "sent_at")
    alerts_in_cooldown = interval_join(
        per_timestamp,
        sent,
        _ALERT_PARTITION_KEYS,
        at=F.timestamp_micros("at"),
        start=F.timestamp_micros("sent_at"),
        end=F.timestamp_micros(F.col("sent_at") + (cooldown_micros - 1)),
        bucket=cooldown,
    )
    return (
        alerts_in_cooldown.groupBy(
            *_ALERT_PARTITION_KEYS, F.timestamp_micros("sent_at").alias("event_time")
        )
        .agg(
            F.min_by("alert_id", "at").alias("alert_id"),
            (F.sum("alerts") - 1).alias("suppressed"),
        )
        .select("alert_id", *_ALERT_PARTITION_KEYS, "event_time", "suppressed")
    )
