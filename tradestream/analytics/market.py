"""Daily and intraday market reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradestream import schemas
from tradestream.analytics.trades import filter_valid_trades
from tradestream.analytics.volatility import price_runs, daily_runs_window
from tradestream.functions.clock import MINUTE, millis_to_date, window_start
from tradestream.functions.numbers import EPSILON, pct_change
from tradestream.operators.trailing import TrailingAggregate, with_trailing_aggregates


def daily_summary(trades: DataFrame) -> DataFrame:
    """Compute OHLC, volume, VWAP, price change and maximum drawdown per ticker and UTC day."""
    # The maximum drawdown is either within one run or from an earlier run's high to a later low.
    prior_peak = F.max("high").over(
        daily_runs_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    sort_key = F.struct("trade_timestamp", "trade_id")
    daily_stats = (
        price_runs(trades)
        .withColumn(
            "drawdown",
            F.greatest("drawdown", (prior_peak - F.col("low")) / prior_peak * 100),
        )
        .groupBy("ticker", millis_to_date(F.col("trade_timestamp")).alias("trade_day"))
        .agg(
            F.min_by("open", sort_key).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", sort_key).alias("close"),
            F.sum("trade_count").alias("trade_count"),
            F.sum("total_volume").alias("total_volume"),
            F.try_divide(F.sum("turnover"), F.sum("total_volume")).alias("vwap"),
            F.max("drawdown").alias("max_drawdown_pct"),
        )
    )
    prior_close = F.lag("close").over(Window.partitionBy("ticker").orderBy("trade_day"))
    change_pct = pct_change(prior_close, F.col("close")).alias("change_pct")
    return daily_stats.select(
        *daily_stats.drop("max_drawdown_pct").columns, change_pct, "max_drawdown_pct"
    )


def top_movers(bars: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top gainers and losers per window, breaking ties at six decimals by ticker."""
    move = F.col("pct_move")
    rank_window = Window.partitionBy("window_start", "side").orderBy(
        F.round(F.abs(move), 6).desc(), "ticker"
    )
    return (
        bars.withColumn(
            "side", F.when(move > EPSILON, "gainer").when(move < -EPSILON, "loser")
        )
        .filter(F.col("side").isNotNull())
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "window_start",
            "side",
            "place",
            "ticker",
            "open",
            "close",
            move,
            "trade_count",
        )
    )


def volume_spikes(
    trades: DataFrame, lookback: int = 30 * MINUTE, factor: int = 3, min_bars: int = 5
) -> DataFrame:
    """Return minutes whose volume exceeds ``factor`` times the trailing mean of traded minutes."""
    minute_volumes = (
        filter_valid_trades(trades)
        .filter(F.col("volume") > 0)
        .groupBy(
            "ticker",
            window_start(F.col("trade_timestamp"), MINUTE).alias("window_start"),
        )
        .agg(F.sum("volume").alias("total_volume"))
    )
    # Decimals keep the comparison exact where doubles would round and longs overflow.
    volume = F.col("total_volume").cast("decimal(20, 0)")
    bar_count = F.col("baseline_bars")
    baseline = {
        "baseline_bars": TrailingAggregate(F.count("*"), lookback, MINUTE),
        "baseline_volume": TrailingAggregate(F.sum(volume), lookback, MINUTE),
    }
    avg_volume = F.col("baseline_volume").cast("double") / bar_count
    return (
        with_trailing_aggregates(minute_volumes, baseline)
        .filter(
            (bar_count >= min_bars)
            & (volume * bar_count > F.col("baseline_volume") * factor)
        )
        .select(
            *schemas.BAR_KEY,
            "total_volume",
            bar_count,
            avg_volume.alias("avg_volume"),
            (F.col("total_volume") / avg_volume).alias("ratio"),
        )
    )


def dashboard(bars: DataFrame, alerts: DataFrame, basket: DataFrame) -> DataFrame:
    """Return a current snapshot of each ticker, treating the latest bar's UTC date as today."""
    today = bars.agg(millis_to_date(F.unix_millis(F.max("window_start")))).scalar()
    start = F.col("window_start")
    bar_stats = (
        bars.withColumn("is_today", millis_to_date(F.unix_millis(start)) == today)
        .groupBy("ticker")
        .agg(
            F.max(start).alias("last_bar_at"),
            F.max_by("close", start).alias("last_close"),
            F.max_by(pct_change(F.col("open"), F.col("close")), start).alias(
                "last_move"
            ),
            F.sum(F.when(F.col("is_today"), F.col("total_volume"))).alias(
                "volume_today"
            ),
        )
    )
    is_anomaly = F.col("alert_type").eqNullSafe(schemas.ANOMALY_ALERT)
    alert_stats = (
        alerts.withColumn(
            "is_today", millis_to_date(F.unix_millis("event_time")) == today
        )
        .groupBy("ticker")
        .agg(
            F.count_if(F.col("is_today") & ~is_anomaly).alias("news_alerts_today"),
            F.count_if(F.col("is_today") & is_anomaly).alias("anomalies_today"),
            F.max_by("headline", F.struct("event_time", "alert_id")).alias(
                "last_headline"
            ),
        )
    )
    basket_tickers = basket.select("ticker", F.lit(True).alias("in_basket")).distinct()
    return (
        basket_tickers.join(bar_stats, "ticker", "full")
        .join(alert_stats, "ticker", "full")
        .fillna(False, "in_basket")
        .fillna(0, ["volume_today", "news_alerts_today", "anomalies_today"])
    )


def store_summary(
    bars: DataFrame, sentiment: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Summarize stored bars, sentiment and alerts for each ticker that has bars or scored news."""
    bar_stats = bars.groupBy("ticker").agg(
        F.count("*").alias("bars"),
        F.sum("trade_count").alias("trade_count"),
        F.sum("total_volume").alias("total_volume"),
        F.max_by("close", "window_start").alias("last_close"),
    )
    sentiment_stats = (
        sentiment.filter(F.col("ticker").isNotNull())
        .groupBy("ticker")
        .agg(
            F.count("*").alias("articles"),
            F.avg("sentiment_score").alias("avg_sentiment"),
        )
    )
    is_anomaly = F.col("alert_type").eqNullSafe(schemas.ANOMALY_ALERT)
    alert_stats = alerts.groupBy("ticker").agg(
        F.count_if(~is_anomaly).alias("news_alerts"),
        F.count_if(is_anomaly).alias("anomaly_alerts"),
    )
    count_columns = [
        "bars",
        "trade_count",
        "total_volume",
        "articles",
        "news_alerts",
        "anomaly_alerts",
    ]
    return (
        bar_stats.join(sentiment_stats, "ticker", "full")
        .join(alert_stats, "ticker", "left")
        .fillna(0, count_columns)
    )
