"""Streaming jobs that correlate the trade and news topics.

The global watermark is the minimum of the two, so state is only evicted while both topics advance.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradestream import schemas
from tradestream.analytics.bars import bar_sort_key, with_pct_move
from tradestream.analytics.news import (
    NEWS_LOOKBACK,
    filter_valid_news,
    published_millis,
)
from tradestream.analytics.trades import filter_valid_trades, filter_priced_trades
from tradestream.functions.clock import MINUTE, SECOND, floor_to, interval
from tradestream.functions.numbers import positive_or_null
from tradestream.operators.interval_join import Salt, interval_join
from tradestream.sinks.tables import Sink
from tradestream.sources.streams import Source, StartingPosition
from tradestream.storage import SharedPath
from tradestream.streaming.event_time import (
    NEWS_LATENESS,
    TRADE_LATENESS,
    WatermarkedJob,
    event_time_window,
    window_bounds,
    with_watermark_time,
    with_end_marker,
)
from tradestream.streaming.inputs import (
    read_news_stream,
    read_trade_stream,
    prefixed_position_columns,
)
from tradestream.streaming.jobs import Flow, Job, state_partitions


def news_alert_job(
    spark: SparkSession,
    trades: Source,
    news: Source,
    alerts: Sink,
    checkpoint: str,
    *,
    starting: StartingPosition = "earliest",
    news_starting: StartingPosition = "earliest",
    lateness: int = TRADE_LATENESS,
    news_lateness: int = NEWS_LATENESS,
    reach: int = NEWS_LOOKBACK,
    salt_ways: int | None = None,
) -> Job:
    """Append an alert per trade and same-ticker article published up to ``reach`` before it.

    News has its own starting position because the first trades must match earlier articles.

    Salting spreads a ticker's current trades over ``salt_ways`` tasks and replicates each article
    that many times in state. The default balances skew against replication for the available
    parallelism. State depends on the salt count, so a checkpoint always reuses its initial value.
    """
    parallelism = min(state_partitions(spark), spark.sparkContext.defaultParallelism)
    num_salts = SharedPath(spark, f"{checkpoint}/salt-ways").remember(
        lambda: salt_ways or math.isqrt(2 * parallelism)
    )
    trades_df = filter_valid_trades(
        read_trade_stream(spark, trades, starting, checkpoint)
    ).select(*prefixed_position_columns("trade"), "ticker", "price", "event_time")
    news_df = filter_valid_news(
        read_news_stream(spark, news, news_starting, checkpoint)
    ).select(*prefixed_position_columns("news"), "ticker", "headline", "news_time")
    joined_df = _join_trades_after_news(
        with_watermark_time(trades_df, "event_time", lateness),
        with_watermark_time(news_df, "news_time", news_lateness),
        reach,
        Salt(num_salts, ["trade_message_id", "trade_element_index"]),
    )
    alerts_df = joined_df.withColumn("alert_type", F.lit(schemas.NEWS_ALERT)).select(
        *schemas.PAIR_ALERTS.names
    )
    return Job(Flow("news-alerts", alerts_df, alerts.write, checkpoint))


def news_reaction_job(
    spark: SparkSession,
    trades: Source,
    news: Source,
    reactions: Sink,
    checkpoint: str,
    *,
    starting: StartingPosition = "earliest",
    news_starting: StartingPosition = "earliest",
    lateness: int = TRADE_LATENESS,
    news_lateness: int = NEWS_LATENESS,
    reach: int = NEWS_LOOKBACK,
) -> WatermarkedJob:
    """Append one row per article with trade totals (possibly zero) for the ``reach`` after it.

    Trades are pre-aggregated per second before the join, so an article matches at most two rows
    per second of ``reach``, even for a heavily traded ticker.
    """
    trades_df = filter_valid_trades(
        read_trade_stream(spark, trades, starting, checkpoint)
    ).select(
        "ticker",
        "event_time",
        positive_or_null(F.col("volume")).alias("volume"),
        # The inclusive upper bound is a whole second, so group trades on that boundary separately.
        (F.col("trade_timestamp") % SECOND == 0).alias("on_the_second"),
    )
    per_second_df = (
        with_watermark_time(
            with_end_marker(trades_df, "event_time", checkpoint), "event_time", lateness
        )
        .groupBy("ticker", "on_the_second", event_time_window(SECOND))
        .agg(
            F.count("*").alias("trades"),
            F.sum("volume").alias("volume"),
            F.min("event_time").alias("first_trade_at"),
        )
        .withColumn("clock", F.window_time("window"))
        .drop("window", "on_the_second")
    )
    news_df = filter_valid_news(
        read_news_stream(spark, news, news_starting, checkpoint)
    ).select(*prefixed_position_columns("news"), "ticker", "news_time")
    news_df = with_end_marker(news_df, "news_time", checkpoint)
    articles_df = with_watermark_time(news_df, "news_time", news_lateness)
    # window_time is the window's last microsecond, so widen the join interval by one second.
    joined_df = (
        _join_trades_after_news(per_second_df, articles_df, reach + SECOND)
        .filter(F.unix_millis("first_trade_at") <= F.unix_millis("news_time") + reach)
        .drop("clock")
        .withColumnRenamed("news_clock", "clock")
    )
    totals_df = (
        articles_df.unionByName(joined_df, allowMissingColumns=True)
        .groupBy(*articles_df.columns)
        .agg(
            F.zeroifnull(F.sum("trades")).alias("trade_count"),
            F.zeroifnull(F.sum("volume")).alias("total_volume"),
            F.min("first_trade_at").alias("first_trade_at"),
        )
    )
    return WatermarkedJob(
        Flow("news-reactions", totals_df, reactions.write, checkpoint), [trades, news]
    )


def sentiment_move_job(
    spark: SparkSession,
    trades: Source,
    scores: Source,
    moves: Sink,
    checkpoint: str,
    *,
    starting: StartingPosition = "earliest",
    news_starting: StartingPosition = "earliest",
    lateness: int = TRADE_LATENESS,
    news_lateness: int = NEWS_LATENESS,
    reach: int = NEWS_LOOKBACK,
) -> Job:
    """Upsert the price move and mean sentiment for each ticker-minute with trades and recent news.

    ``scores`` is the output table of the sentiment job. Each article is exploded into one row per
    minute within ``reach``, so a single aggregation replaces a join.
    """
    trades_df = filter_priced_trades(
        read_trade_stream(spark, trades, starting, checkpoint)
    ).select("ticker", "event_time", "price", bar_sort_key().alias("order"))
    published_ms = published_millis()
    minute_starts = F.sequence(
        floor_to(published_ms, MINUTE), published_ms + reach, F.lit(MINUTE)
    )
    scores_df = (
        filter_valid_news(
            scores.stream(spark, news_starting, f"{checkpoint}/score-source")
        )
        .select(
            "ticker", "sentiment_score", F.explode(minute_starts).alias("event_time")
        )
        .withColumn("event_time", F.timestamp_millis("event_time"))
    )
    scores_df = with_watermark_time(scores_df, "event_time", news_lateness + reach)
    updates_df = (
        with_watermark_time(trades_df, "event_time", lateness)
        .unionByName(scores_df, allowMissingColumns=True)
        .groupBy("ticker", event_time_window(MINUTE))
        .agg(
            F.min_by("price", "order").alias("open"),
            F.max_by("price", "order").alias("close"),
            F.count("sentiment_score").alias("news_count"),
            F.avg("sentiment_score").alias("avg_score"),
        )
        .filter(F.col("open").isNotNull() & (F.col("news_count") > 0))
        .withColumns(window_bounds())
    )
    return Job(
        Flow(
            "sentiment-moves",
            with_pct_move(updates_df),
            moves.write,
            checkpoint,
            "update",
        )
    )


def _join_trades_after_news(
    trades_df: DataFrame, articles: DataFrame, reach: int, salt: Salt | None = None
) -> DataFrame:
    """Interval-join watermarked streams on ticker, for trades up to ``reach`` after an article."""
    return interval_join(
        trades_df,
        articles.withColumnRenamed("clock", "news_clock"),
        ["ticker"],
        at=F.col("clock"),
        start=F.col("news_clock"),
        end=F.col("news_clock") + interval(reach),
        bucket=reach,
        salt=salt,
    )
