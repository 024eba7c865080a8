"""Correlate trades with preceding news and prices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradestream import schemas
from tradestream.analytics.news import (
    NEWS_LOOKBACK,
    filter_valid_news,
    published_millis,
    with_recent_news,
)
from tradestream.analytics.trades import filter_valid_trades, filter_priced_trades
from tradestream.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    floor_to,
    add_millis,
    epoch_to_timestamp,
)
from tradestream.functions.numbers import correlation, exceeds_threshold, pct_change
from tradestream.operators.combine import lookup_join
from tradestream.operators.interval_join import interval_join
from tradestream.operators.running import (
    LATEST,
    SUM,
    as_of_join,
    with_lagged_aggregates,
)


def trade_news_pairs(
    trades: DataFrame, news: DataFrame, lookback: int = NEWS_LOOKBACK
) -> DataFrame:
    """Join each trade to all news for its ticker published up to ``lookback`` before it."""
    trade_events = filter_valid_trades(trades).select(
        "trade_id",
        "ticker",
        "price",
        F.timestamp_millis("trade_timestamp").alias("event_time"),
    )
    news_events = filter_valid_news(news).select(
        "news_id",
        "ticker",
        "headline",
        F.timestamp_seconds("published_at").alias("news_time"),
    )
    pairs = interval_join(
        trade_events,
        news_events,
        ["ticker"],
        at=F.col("event_time"),
        start=F.col("news_time"),
        end=add_millis(F.col("news_time"), lookback),
        bucket=max(lookback // 3, SECOND),
    )
    age = F.unix_millis("event_time") - F.unix_millis("news_time")
    return pairs.select(
        "trade_id", "news_id", "ticker", "price", "headline", "event_time", "news_time"
    ).withColumn("news_age_ms", age)


def news_alerts(
    trades: DataFrame, news: DataFrame, lookback: int = NEWS_LOOKBACK
) -> DataFrame:
    """Build one news alert for each row of `trade_news_pairs`."""
    pairs = trade_news_pairs(trades, news, lookback)
    return pairs.withColumn("alert_type", F.lit(schemas.NEWS_ALERT)).select(
        *schemas.ALERTS.names
    )


def tag_with_latest_news(
    trades: DataFrame, scored_articles: DataFrame, lookback: int = NEWS_LOOKBACK
) -> DataFrame:
    """Return one row per trade with the recent article count and latest article's id and score."""
    trade_events = trades.select(
        "trade_id", "ticker", epoch_to_timestamp(F.col("trade_timestamp")).alias("_at")
    )
    tagged = interval_join(
        trade_events,
        _build_news_intervals(scored_articles, lookback),
        ["ticker"],
        at=F.col("_at"),
        start=F.timestamp_millis("_from"),
        end=F.timestamp_millis("_through"),
        bucket=MINUTE,
        how="left",
    )
    news_count = F.coalesce("news_count", F.lit(0)).alias("news_count")
    return tagged.select("trade_id", "ticker", news_count, "news_id", "sentiment_score")


def _build_news_intervals(scored_articles: DataFrame, lookback: int) -> DataFrame:
    """Build non-overlapping intervals per ticker, each with a constant set of recent articles.

    A trade therefore matches at most one interval. Each hour is computed independently.
    """
    latest = F.max(F.struct("published_at", "news_id", "sentiment_score"))
    per_second = scored_articles.groupBy("published_at", "ticker").agg(
        F.count("*").alias("articles"), latest.alias("latest")
    )
    start = published_millis()
    end = published_millis() + lookback
    hour = F.col("hour")
    hours = F.sequence(floor_to(start, HOUR), floor_to(end, HOUR), F.lit(HOUR))
    start_event = F.struct(
        F.greatest(start, hour).alias("_from"), F.col("articles").alias("change")
    )
    end_event = F.struct(
        F.least(end + 1, hour + HOUR).alias("_from"),
        (-F.col("articles")).alias("change"),
    )
    changes = per_second.withColumn("hour", F.explode(hours)).select(
        "ticker", "hour", "latest", F.inline(F.array(start_event, end_event))
    )
    running_window = Window.partitionBy("ticker", "hour").orderBy("_from")
    return (
        changes.select(
            "ticker",
            "_from",
            (F.lead("_from").over(running_window) - 1).alias("_through"),
            F.sum("change").over(running_window).alias("news_count"),
            F.max("latest").over(running_window).alias("latest"),
        )
        .filter(F.col("news_count") > 0)
        .select("ticker", "_from", "_through", "news_count", "latest.*")
    )


def price_changes(trades: DataFrame, lag: int = 5 * MINUTE) -> DataFrame:
    """Compare each priced trade with its ticker's latest trade at least ``lag`` earlier."""
    priced_trades = filter_priced_trades(trades)
    join_keys = ["trade_timestamp", "ticker"]
    last_per_timestamp = priced_trades.groupBy(*join_keys).agg(
        F.max("trade_id").alias("prior_trade_id"),
        F.max_by("price", "trade_id").alias("prior_price"),
    )
    aggregates = {"prior_trade_id": LATEST, "prior_price": LATEST}
    prior_trades = with_lagged_aggregates(
        last_per_timestamp,
        ["ticker"],
        F.col("trade_timestamp"),
        lag,
        aggregates,
        block=10 * MINUTE,
    )
    return priced_trades.join(prior_trades, join_keys, "left").select(
        "trade_id",
        "ticker",
        F.timestamp_millis("trade_timestamp").alias("event_time"),
        "price",
        *aggregates,
        pct_change(F.col("prior_price"), F.col("price")).alias("change_pct"),
    )


def news_driven_moves(
    bars: DataFrame,
    articles: DataFrame,
    lag: int = 5 * MINUTE,
    threshold_pct: float = 1.0,
) -> DataFrame:
    """Return bars with recent news whose close moved more than ``threshold_pct`` over ``lag``."""
    closes = bars.select(*schemas.BAR_KEY, "close", F.col("close").alias("prior_close"))
    large_moves = (
        with_lagged_aggregates(
            closes,
            ["ticker"],
            F.unix_millis("window_start"),
            lag,
            {"prior_close": LATEST},
            DAY,
        )
        .withColumn("change_pct", pct_change(F.col("prior_close"), F.col("close")))
        .filter(exceeds_threshold(F.col("change_pct"), threshold_pct))
    )
    return with_recent_news(large_moves, articles, ["headline"]).filter(
        F.col("news_count") > 0
    )


def price_impact(
    trades: DataFrame, articles: DataFrame, horizon: int = NEWS_LOOKBACK
) -> DataFrame:
    """Add price and volume metrics for the ``horizon`` before and after each article.

    To avoid joining articles to individual trades, this looks up the ticker's last price and
    running totals at three timestamps per article and takes differences. ``horizon`` is in
    milliseconds and must be a whole number of seconds.
    """
    # Article timestamps have second precision, so trades can be pre-aggregated per second.
    # Only trades exactly on a second boundary need a separate bucket.
    millis = F.col("trade_timestamp")
    second = floor_to(millis, SECOND)
    trade_buckets = (
        filter_priced_trades(trades)
        .groupBy(F.least(millis, second + 1).alias("_at"), "ticker")
        .agg(
            F.max_by("price", F.struct(millis, "trade_id")).alias("price"),
            F.count("*").alias("trades"),
            F.sum("volume").cast("decimal(28, 0)").alias("volume"),
        )
    )
    offsets = {"lead_in": -horizon - 1, "before": -1, "after": horizon}
    join_keys = ["ticker", "published_at"]
    lookup_times = (
        articles.select(*join_keys)
        .distinct()
        .withColumn("_edge", F.explode(F.lit(list(offsets.values()))))
        .withColumn("_at", published_millis() + F.col("_edge"))
    )
    aggregates = {"price": LATEST, "trades": SUM, "volume": SUM}
    snapshots = as_of_join(lookup_times, trade_buckets, ["ticker"], "_at", aggregates)

    def value_at(boundary: str, column: str) -> Column:
        return F.max(F.when(F.col("_edge") == offsets[boundary], F.col(column)))

    def delta_between(start: str, end: str, column: str) -> Column:
        return (
            F.zeroifnull(value_at(end, column)) - F.zeroifnull(value_at(start, column))
        ).cast("long")

    trades_after = delta_between("before", "after", "trades")
    price_after = F.when(trades_after > 0, value_at("after", "price"))
    impacts = snapshots.groupBy(*join_keys).agg(
        value_at("before", "price").alias("price_before"),
        price_after.alias("price_after"),
        pct_change(value_at("before", "price"), price_after).alias("return_pct"),
        trades_after.alias("trades_after"),
        delta_between("lead_in", "before", "volume").alias("volume_before"),
        delta_between("before", "after", "volume").alias("volume_after"),
    )
    metric_columns = impacts.drop(*join_keys).columns
    return lookup_join(articles, impacts, join_keys).select(
        *articles.columns, *metric_columns
    )


def sentiment_return_correlation(
    trades: DataFrame, scored_articles: DataFrame
) -> DataFrame:
    """Correlate article sentiment scores with subsequent returns for each ticker."""
    return (
        price_impact(trades, scored_articles)
        .filter(F.col("return_pct").isNotNull())
        .groupBy("ticker")
        .agg(
            F.count("*").alias("articles"),
            F.avg("return_pct").alias("avg_return"),
            correlation(F.col("sentiment_score"), F.col("return_pct")).alias(
                "correlation"
            ),
        )
    )
