"""Streaming jobs on the trade topic: bars, quotes, volatility and alerts on finalized bars."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradestream import schemas
from tradestream.analytics.anomalies import (
    AnomalyRule,
    to_alerts,
    baseline_aggregates,
    with_z_score,
)
from tradestream.analytics.bars import (
    aliased_bar_aggregates,
    bar_sort_key,
    trade_to_bar_columns,
    with_pct_move,
)
from tradestream.analytics.topics import TRADE_TOPIC, invalid_reason
from tradestream.analytics.trades import has_ticker_and_time, filter_priced_trades
from tradestream.functions.clock import DAY, MINUTE, add_millis
from tradestream.functions.numbers import exceeds_threshold, pct_change
from tradestream.sinks.tables import Sink
from tradestream.sources.streams import Source, StartingPosition
from tradestream.storage import cached
from tradestream.streaming.event_time import (
    TRADE_LATENESS,
    WatermarkedJob,
    event_time_window,
    window_bounds,
    with_watermark_time,
    with_end_marker,
)
from tradestream.streaming.inputs import read_trade_stream, trade_order
from tradestream.streaming.jobs import Flow, Job


def bar_job(
    spark: SparkSession,
    trades: Source,
    bars: Sink,
    checkpoint: str,
    *,
    quarantine: Sink | None = None,
    starting: StartingPosition = "earliest",
    lateness: int = TRADE_LATENESS,
    width: int = MINUTE,
    reject_lateness: int = DAY,
) -> Job:
    """Upsert the bars changed by each batch, with an ``updated_at`` timestamp.

    Trades are dropped once the watermark, ``lateness`` behind the latest trade, passes the end of
    their bar. Messages missing a ticker or timestamp go to ``quarantine``. Each rejected message
    passes through the aggregation as its own group, so the topic is read and parsed only once. It
    is late, and its state is evicted, once the watermark is ``reject_lateness`` past its arrival.
    """

    def write_batch(batch_df: DataFrame, batch_id: str) -> int:
        with cached(batch_df):
            if quarantine:
                quarantine.write(
                    batch_df.filter(F.isnotnull("reject")).select("reject.*"), batch_id
                )
            return bars.write(
                batch_df.filter(F.isnull("reject")).drop("reject"), batch_id
            )

    reject_struct = F.struct(
        *schemas.MESSAGES.names, invalid_reason(TRADE_TOPIC).alias("reason")
    )
    messages_df = (
        read_trade_stream(spark, trades, starting, checkpoint)
        .withColumn("reject", F.when(~has_ticker_and_time(), reject_struct))
        .withColumn("event_time", F.when(has_ticker_and_time(), F.col("event_time")))
    )
    reject_expiry = add_millis(
        F.coalesce("appended_at", F.current_timestamp()), reject_lateness
    )
    updates_df = (
        _bars(
            with_watermark_time(messages_df, "event_time", lateness, reject_expiry),
            width,
            "reject",
        )
        .select(*schemas.BARS.names, "reject")
        .withColumn("updated_at", F.current_timestamp())
    )
    return Job(Flow("bars", updates_df, write_batch, checkpoint, "update"))


def quote_job(
    spark: SparkSession,
    trades: Source,
    quotes: Sink,
    checkpoint: str,
    *,
    starting: StartingPosition = "earliest",
) -> Job:
    """Upsert each ticker's last price and running totals. The state is one row per ticker."""
    quotes_df = (
        filter_priced_trades(read_trade_stream(spark, trades, starting, checkpoint))
        .groupBy("ticker")
        .agg(
            F.max_by("price", trade_order()).alias("last_price"),
            F.max("event_time").alias("last_trade_at"),
            F.max_by("message_id", trade_order()).alias("last_message_id"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.count("*").alias("trade_count"),
            F.zeroifnull(F.sum("volume")).alias("total_volume"),
        )
    )
    return Job(Flow("quotes", quotes_df, quotes.write, checkpoint, "update"))


def sliding_volatility_job(
    spark: SparkSession,
    trades: Source,
    sink: Sink,
    checkpoint: str,
    *,
    starting: StartingPosition = "earliest",
    lateness: int = TRADE_LATENESS,
    width: int = 30 * MINUTE,
    slide: int = 5 * MINUTE,
) -> Job:
    """Upsert the mean price, standard deviation and VWAP per ticker and sliding window."""
    trades_df = filter_priced_trades(
        read_trade_stream(spark, trades, starting, checkpoint)
    )
    volume = F.col("volume").cast("double")
    updates_df = (
        with_watermark_time(
            trades_df.select("ticker", "price", "volume", "event_time"),
            "event_time",
            lateness,
        )
        .groupBy("ticker", event_time_window(width, slide))
        .agg(
            F.count("*").alias("trade_count"),
            F.avg("price").alias("avg_price"),
            F.stddev_samp("price").alias("stddev_price"),
            (F.sum(F.col("price") * volume) / F.sum(volume)).alias("vwap"),
        )
        .withColumns(window_bounds())
    )
    return Job(Flow("sliding-volatility", updates_df, sink.write, checkpoint, "update"))


def anomaly_job(
    spark: SparkSession,
    trades: Source,
    alerts: Sink,
    checkpoint: str,
    *,
    starting: StartingPosition = "earliest",
    lateness: int = TRADE_LATENESS,
    rule: AnomalyRule = AnomalyRule(),
) -> WatermarkedJob:
    """Evaluate each finalized one-minute bar once and append an alert if it is anomalous."""
    bars_df = _build_finalized_bars(
        read_trade_stream(spark, trades, starting, checkpoint), lateness, checkpoint
    )
    baseline_aggs = baseline_aggregates(
        F.when(rule.in_baseline(F.col("age")), F.col("pct_move"))
    )
    anomalies_df = with_z_score(
        _with_lookback_aggregates(bars_df, rule.lookback, baseline_aggs)
    ).filter(rule.is_anomaly())
    alerts_df = to_alerts(anomalies_df, add_millis(F.col("window_start"), MINUTE))
    return WatermarkedJob(
        Flow("anomalies", alerts_df, alerts.write, checkpoint), [trades]
    )


def price_change_job(
    spark: SparkSession,
    trades: Source,
    alerts: Sink,
    checkpoint: str,
    *,
    starting: StartingPosition = "earliest",
    lateness: int = TRADE_LATENESS,
    lag: int = 5 * MINUTE,
    lookback: int = 35 * MINUTE,
    threshold_pct: float = 1.0,
) -> WatermarkedJob:
    """Append finalized bars whose change in closing price exceeds ``threshold_pct``.

    Each bar is compared with the latest bar within ``lookback`` that is at least ``lag`` older.
    """
    bars_df = _build_finalized_bars(
        read_trade_stream(spark, trades, starting, checkpoint), lateness, checkpoint
    )
    lagged_start = F.when(F.col("age") >= lag, F.col("window_start"))
    prior_aggs = {
        "prior_start": F.max(lagged_start),
        "prior_close": F.max_by("close", lagged_start),
    }
    alerts_df = (
        _with_lookback_aggregates(bars_df, lookback, prior_aggs)
        .withColumn("change_pct", pct_change(F.col("prior_close"), F.col("close")))
        .filter(exceeds_threshold(F.col("change_pct"), threshold_pct))
    )
    return WatermarkedJob(
        Flow("price-changes", alerts_df, alerts.write, checkpoint), [trades]
    )


def _bars(watermarked_df: DataFrame, width: int, *extra_keys: str) -> DataFrame:
    return (
        watermarked_df.withColumns(
            {**trade_to_bar_columns(), "order": bar_sort_key(width)}
        )
        .groupBy("ticker", event_time_window(width), *extra_keys)
        .agg(*aliased_bar_aggregates(F.col("order"), F.col("order")))
        .withColumns(window_bounds())
    )


def _build_finalized_bars(
    messages_df: DataFrame, lateness: int, checkpoint: str
) -> DataFrame:
    trades_df = with_end_marker(
        filter_priced_trades(messages_df), "event_time", checkpoint
    )
    return with_pct_move(
        _bars(with_watermark_time(trades_df, "event_time", lateness), MINUTE)
    )


def _with_lookback_aggregates(
    bars_df: DataFrame, lookback: int, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add ``aggregates`` to each finalized bar, over same-ticker bars with ``age <= lookback``.

    Structured Streaming does not support analytic window functions, so this emulates one with a
    window that slides every minute. Its last minute is the current bar and the rest is history.
    """
    lookback_window = event_time_window(
        lookback // MINUTE * MINUTE + MINUTE, MINUTE, over="window"
    )
    current_bar_cols = [
        F.max(F.when(F.col("age") == 0, F.col(name))).alias(name)
        for name in ("window_start", "close", "pct_move")
    ]
    return (
        bars_df.select(
            *schemas.BAR_KEY,
            "close",
            "pct_move",
            "window.end",
            lookback_window.alias("span"),
        )
        .withColumn("age", F.unix_millis("span.end") - F.unix_millis("end"))
        .groupBy("ticker", "span")
        .agg(
            *current_bar_cols,
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .filter(F.col("window_start").isNotNull())
        .drop("span")
    )
