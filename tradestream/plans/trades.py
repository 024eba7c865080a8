"""Plans for filtering, reporting and data quality checks on the trade archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradestream.analytics import basket, market, quality, sketches
from tradestream.analytics.bars import build_bars_with_pct_move
from tradestream.analytics.news import filter_valid_news, published_millis
from tradestream.analytics.trades import (
    in_basket,
    filter_market_hours,
    filter_valid_trades,
    session_totals,
)
from tradestream.functions.clock import HOUR, MINUTE
from tradestream.sinks.tables import replace_snapshot
from tradestream.sources.tables import read_table
from tradestream.storage import unique_work_path


def basket_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trades for tickers in the configured basket."""
    trades_df = read_table(spark, data_dir, "trades")
    return in_basket(trades_df, read_table(spark, data_dir, "ticker_basket"))


def session_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trades executed during the fixed UTC market hours."""
    event_time = F.timestamp_millis("trade_timestamp").alias("event_time")
    trades_df = filter_market_hours(read_table(spark, data_dir, "trades"))
    return trades_df.select("trade_id", "ticker", "price", "volume", event_time)


def session_totals_new_york(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session totals in New York time and report mismatches with the fixed UTC hours."""
    return session_totals(read_table(spark, data_dir, "trades"))


def daily_ticker_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise prices, VWAP, price change and maximum drawdown per ticker and day."""
    return market.daily_summary(read_table(spark, data_dir, "trades"))


def top_movers_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five gainers and losers for each hour."""
    return market.top_movers(
        build_bars_with_pct_move(read_table(spark, data_dir, "trades"), HOUR)
    )


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes in which a ticker's volume far exceeds its trailing 30-minute baseline."""
    return market.volume_spikes(read_table(spark, data_dir, "trades"))


def basket_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a per-minute equal-weight index of the basket."""
    return basket.equal_weight_index(
        build_bars_with_pct_move(basket_trades(spark, data_dir))
    )


def basket_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between basket tickers from five-minute bars."""
    bars_df = build_bars_with_pct_move(basket_trades(spark, data_dir), 5 * MINUTE)
    return basket.pairwise_correlation(
        bars_df, read_table(spark, data_dir, "ticker_basket")
    )


def ticker_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's beta against the basket from five-minute returns."""
    bars_df = build_bars_with_pct_move(
        read_table(spark, data_dir, "trades"), 5 * MINUTE
    )
    return basket.betas(bars_df, read_table(spark, data_dir, "ticker_basket"))


def lateness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trades and articles at risk of being dropped as late for each watermark delay."""
    trades_df = filter_valid_trades(read_table(spark, data_dir, "trades"))
    news_df = filter_valid_news(read_table(spark, data_dir, "news_articles"))
    trade_lateness_df = quality.lateness(
        trades_df, "trade_id", F.col("trade_timestamp")
    )
    news_lateness_df = quality.lateness(news_df, "news_id", published_millis())
    return trade_lateness_df.select(F.lit("trades").alias("feed"), "*").unionByName(
        news_lateness_df.withColumn("feed", F.lit("news"))
    )


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each ticker's trades and distinguish them from feed-wide outages."""
    return quality.feed_gaps(read_table(spark, data_dir, "trades"))


def duplicate_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate trades and the excess volume they add to the bars."""
    return quality.duplicate_trades(read_table(spark, data_dir, "trades"))


def bad_price_prints(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine trades whose prices are invalid or outliers relative to neighbouring trades."""
    out_dir = out_dir or unique_work_path(spark, "bad-prints")
    bad_prints_df = quality.bad_prints(read_table(spark, data_dir, "trades"))
    return replace_snapshot(bad_prints_df, f"{out_dir}/quarantine/bad_prints")


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's typical and tail latency per hour."""
    return sketches.latency_quantiles(read_table(spark, data_dir, "trades"))


def approx_volume_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price band in which most of each ticker's daily volume traded."""
    return sketches.volume_price_bands(read_table(spark, data_dir, "trades"))


def approx_heavy_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter keys in each partition of the trade topic."""
    return sketches.heavy_keys(read_table(spark, data_dir, "trade_messages"))
