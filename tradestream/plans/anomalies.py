"""Plans for detecting anomalous price moves and computing their baselines."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradestream import schemas
from tradestream.analytics import anomalies, volatility
from tradestream.analytics.bars import (
    build_bars_with_pct_move,
    newest_start,
    with_pct_move,
)
from tradestream.analytics.news import distinct_articles
from tradestream.models import behaviour, forecast
from tradestream.sinks.stores import Stores
from tradestream.sources.tables import read_table, table_source
from tradestream.storage import unique_work_path
from tradestream.streaming import prices
from tradestream.streaming.alerting import backfill_anomaly_checks, check_anomalies

log = logging.getLogger(__name__)

_ALERT_COLUMNS = ("z_score", "headline", "event_time", "alert_type")


def _load_archive_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_bars_with_pct_move(read_table(spark, data_dir, "trades"))


def anomaly_check(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: int | None = None,
) -> DataFrame:
    """Check each ticker's latest stored bar, and add any alerts to a copy of the alert table."""
    stores = Stores(out_dir or unique_work_path(spark, "anomaly-check"))
    stores.alerts.restore(read_table(spark, data_dir, "stored_alerts"))
    bars = read_table(spark, data_dir, "stored_bars")
    anomalous_bars = check_anomalies(bars, stores.alerts, stores.alerted_checks, as_of)
    metric_columns = "price", "pct_move", "avg_move", "stddev_move"
    return anomalous_bars.select(*schemas.BAR_KEY, *metric_columns, *_ALERT_COLUMNS)


def latest_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active ticker's latest move, baseline and z-score, as in the anomaly check."""
    bars = read_table(spark, data_dir, "stored_bars")
    return anomalies.score_latest(with_pct_move(bars), newest_start(bars))


def anomaly_check_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the per-minute anomaly check over all stored bars, alerting once per flagged bar."""
    stores = Stores(out_dir or unique_work_path(spark, "anomaly-replay"))
    backfill_anomaly_checks(
        read_table(spark, data_dir, "stored_bars"), stores.flagged_bars
    )
    return stores.flagged_bars.read(spark).select(
        *schemas.BAR_KEY,
        F.col("price").alias("close"),
        "pct_move",
        F.col("event_time").alias("first_flagged_at"),
        "z_score",
        "times_flagged",
    )


def zscore_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every archived minute bar against its own trailing baseline."""
    return anomalies.score_history(_load_archive_bars(spark, data_dir))


def anomaly_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each lookback and threshold, counting the alerts raised and those following news."""
    news = read_table(spark, data_dir, "news_articles")
    return anomalies.backtest(_load_archive_bars(spark, data_dir), news)


def anomaly_news_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify historical anomalies by whether they have a plausible news cause."""
    articles = distinct_articles(read_table(spark, data_dir, "news_articles"))
    return anomalies.attribute_to_news(_load_archive_bars(spark, data_dir), articles)


def multivariate_bar_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each bar by multivariate distance from its ticker's typical move, range and volume."""
    return anomalies.multivariate_scores(_load_archive_bars(spark, data_dir))


def stream_anomaly_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream z-score alerts directly from the trade topic, scoring each finalized bar once."""
    stores = Stores(out_dir or unique_work_path(spark, "anomalies"))
    trades = table_source(data_dir, "trade_messages")
    prices.anomaly_job(
        spark, trades, stores.bar_alerts, stores.checkpoint("anomalies")
    ).finish()
    bar_alerts = stores.bar_alerts.read(spark)
    return bar_alerts.select(*schemas.BAR_KEY, "price", "pct_move", *_ALERT_COLUMNS)


def stream_price_change_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream alerts from the trade topic when a price moves more than 1% in five minutes."""
    stores = Stores(out_dir or unique_work_path(spark, "price-changes"))
    trades = table_source(data_dir, "trade_messages")
    checkpoint = stores.checkpoint("price-changes")
    prices.price_change_job(spark, trades, stores.price_alerts, checkpoint).finish()
    return stores.price_alerts.read(spark)


def bar_realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute and trailing 30-minute realized volatility from trade-to-trade returns."""
    return volatility.realized_volatility(read_table(spark, data_dir, "trades"))


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute EWMA volatility per ticker, a smoother baseline than a fixed lookback window."""
    return volatility.ewma_volatility(_load_archive_bars(spark, data_dir))


def intraday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's typical move, dispersion and volume per half hour of exchange time."""
    return volatility.intraday_profile(_load_archive_bars(spark, data_dir))


def clipped_move_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's sigma-clipped move baseline, so past anomalies do not mask new ones."""
    return volatility.clipped_baseline(_load_archive_bars(spark, data_dir))


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to forecast the next minute's move size, and evaluate it on the last day."""
    forecasts = forecast.forecast_last_day(_load_archive_bars(spark, data_dir))
    log.info(
        "mean absolute error on the last day: %s",
        forecast.mean_absolute_error(forecasts),
    )
    return forecasts


def ticker_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ticker-days into four groups by activity, trade size and volatility."""
    return behaviour.assign_clusters(
        behaviour.build_ticker_day_features(_load_archive_bars(spark, data_dir))
    )
