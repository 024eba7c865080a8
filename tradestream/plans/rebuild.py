"""Rebuild the output tables from cleaned trade and news archives."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradestream import schemas
from tradestream.analytics import alerts, bars, quality
from tradestream.analytics.news import distinct_articles, published_millis
from tradestream.analytics.sentiment import Lexicon
from tradestream.analytics.trades import filter_valid_trades
from tradestream.functions.clock import MINUTE, millis_to_date
from tradestream.sinks.tables import PartitionedTable, day_partition, replace_snapshot
from tradestream.sources.tables import read_table
from tradestream.storage import unique_work_path


def market_rebuild_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean both archives, rebuild bars, sentiment and alerts, and reconcile by ticker and day.

    Each trade is either written to the clean table or quarantined with a rejection reason. All
    tables are fully overwritten, so the rebuild is idempotent.
    """
    out_dir = out_dir or unique_work_path(spark, "rebuild")

    def write_snapshot(df: DataFrame, relative_path: str) -> DataFrame:
        return replace_snapshot(df, f"{out_dir}/{relative_path}")

    raw_trades = read_table(spark, data_dir, "trades")
    rejections = quality.find_rejected_trades(raw_trades)
    rejected_trades = write_snapshot(
        raw_trades.join(rejections, "trade_id"), "quarantine/removed_trades"
    )
    trades = write_snapshot(
        raw_trades.join(rejections, "trade_id", "left_anti"), "tables/clean_trades"
    )
    news = read_table(spark, data_dir, "news_articles")
    articles = distinct_articles(
        news, "headline", "summary", "source", "url", "received_at"
    )
    articles = write_snapshot(articles, "tables/kept_articles")

    partition_expr = day_partition(F.unix_millis("window_start"))
    bar_table = PartitionedTable(
        f"{out_dir}/tables/archived_bars", schemas.BARS, partition_expr
    )
    bar_table.replace_all(bars.build_ohlc_bars(trades))
    scored_news = Lexicon(read_table(spark, data_dir, "sentiment_lexicon")).score(
        articles
    )
    scored_news = scored_news.select("news_id", *schemas.SCORED_NEWS.names)
    scored_news = write_snapshot(scored_news, "tables/archived_sentiment")
    alerts_df = write_snapshot(
        alerts.build_alerts_from_archives(trades, articles), "tables/archived_alerts"
    )
    return _build_daily_reconciliation(
        trades, rejected_trades, bar_table.read(spark), scored_news, alerts_df
    )


def _build_daily_reconciliation(
    trades: DataFrame,
    rejected_trades: DataFrame,
    minute_bars: DataFrame,
    scored_news: DataFrame,
    alerts_df: DataFrame,
) -> DataFrame:
    def aggregate_daily(
        df: DataFrame, timestamp_millis: Column, **aggregations: Column
    ) -> DataFrame:
        grouped = df.groupBy(
            "ticker", millis_to_date(timestamp_millis).alias("trade_day")
        )
        return grouped.agg(*(expr.alias(name) for name, expr in aggregations.items()))

    trade_millis = F.col("trade_timestamp")
    is_duplicate = F.col("reason") == "repeated"
    is_anomaly = F.col("alert_type") == schemas.ANOMALY_ALERT
    # Anomaly alerts are timestamped at the end of their bar but count toward its start date.
    alert_millis = F.unix_millis("event_time") - F.when(is_anomaly, MINUTE).otherwise(0)
    daily_aggregates = (
        aggregate_daily(
            filter_valid_trades(rejected_trades),
            trade_millis,
            repeated_trades=F.count_if(is_duplicate),
            bad_trades=F.count_if(~is_duplicate),
        ),
        aggregate_daily(trades, trade_millis, clean_trades=F.count("*")),
        aggregate_daily(
            minute_bars,
            F.unix_millis("window_start"),
            bars=F.count("*"),
            last_close=F.max_by("close", "window_start"),
        ),
        aggregate_daily(
            scored_news,
            published_millis(),
            articles=F.count("*"),
            avg_sentiment=F.avg("sentiment_score"),
        ),
        aggregate_daily(
            alerts_df,
            alert_millis,
            news_alerts=F.count_if(~is_anomaly),
            anomaly_alerts=F.count_if(is_anomaly),
        ),
    )
    daily_df = reduce(
        lambda left, right: left.join(right, ["ticker", "trade_day"], "full"),
        daily_aggregates,
    )
    daily_df = daily_df.fillna(
        0, [name for name, dtype in daily_df.dtypes if dtype == "bigint"]
    )
    raw_trade_count = (
        F.col("repeated_trades") + F.col("bad_trades") + F.col("clean_trades")
    )
    return daily_df.select(
        *daily_df.columns[:2],
        raw_trade_count.alias("raw_trades"),
        *daily_df.columns[2:],
    )
