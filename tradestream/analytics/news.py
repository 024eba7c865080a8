"""Clean and deduplicate the news archive, link related articles and enrich bars with news."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradestream.functions.clock import (
    DAY,
    MINUTE,
    SECOND,
    is_valid_epoch,
    window_start,
)
from tradestream.functions.text import base_url, has_text, normalise_headline
from tradestream.operators.centrality import shared_group_centrality
from tradestream.operators.combine import lookup_join, union_by_name
from tradestream.operators.components import connected_components
from tradestream.operators.firsts import first_per_key
from tradestream.operators.trailing import TrailingAggregate, with_trailing_aggregates
from tradestream.storage import materialize

# How long after publication an article is considered relevant to trading activity.
NEWS_LOOKBACK = 15 * MINUTE


def published_millis() -> Column:
    """Return ``published_at`` in epoch milliseconds."""
    return F.col("published_at") * SECOND


def filter_valid_news(news: DataFrame) -> DataFrame:
    """Keep records with a ticker and a valid publish time."""
    return news.filter(
        F.col("ticker").isNotNull() & is_valid_epoch(F.col("published_at"), SECOND)
    )


def deduplicate(news: DataFrame, keys: Sequence[str] = ("url",)) -> DataFrame:
    """Keep the first record per key and add a ``copies`` count. Drop records without a URL."""
    with_url = news.filter(has_text(F.col("url")))
    return first_per_key(with_url, keys, ["news_id"], copies=F.count("*"))


def distinct_articles(news: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate valid news by URL and ticker; select id, ticker, publish time and ``columns``."""
    output_columns = ["news_id", "ticker", "published_at", *columns]
    records = filter_valid_news(news).select(*dict.fromkeys(["url", *output_columns]))
    return deduplicate(records, ["url", "ticker"]).select(*output_columns)


def deduplicate_per_ticker(news: DataFrame) -> DataFrame:
    """Keep the first record per ticker and base URL, and flag each URL's first record overall."""
    records = news.select(
        "ticker",
        base_url(F.col("url")).alias("base_url"),
        "news_id",
        "headline",
        "published_at",
    ).filter(F.col("ticker").isNotNull() & has_text(F.col("base_url")))
    deduped = first_per_key(
        records, ["base_url", "ticker"], ["news_id"], copies=F.count("*")
    )
    # After deduplication, each URL has at most one row per ticker.
    url_window = Window.partitionBy("base_url")
    return deduped.select(
        *records.columns,
        "copies",
        F.count("*").over(url_window).alias("ticker_count"),
        (F.col("news_id") == F.min("news_id").over(url_window)).alias("first_for_url"),
    )


def with_recent_news(
    bars: DataFrame,
    news: DataFrame,
    columns: Sequence[str] = (),
    lookback: int = NEWS_LOOKBACK,
) -> DataFrame:
    """Enrich each minute bar with its ticker's news from ``lookback`` before its start to its end.

    Adds ``news_count``, plus the ``news_id`` and ``columns`` of the latest record. News is
    pre-aggregated by ticker and minute to avoid a many-to-many join between bars and records.
    """
    minute = window_start(published_millis(), MINUTE).alias("window_start")
    news_per_minute = (
        filter_valid_news(news)
        .groupBy(minute, "ticker")
        .agg(
            F.count("*").alias("_records"),
            F.max(F.struct("published_at", "news_id", *columns)).alias("_last"),
        )
    )
    trailing_aggs = {
        "news_count": TrailingAggregate(F.sum("_records"), lookback),
        "_latest": TrailingAggregate(F.max("_last"), lookback),
    }
    return (
        with_trailing_aggregates(union_by_name(bars, news_per_minute), trailing_aggs)
        .filter(F.col("_records").isNull())
        .select(
            *bars.columns,
            F.coalesce("news_count", F.lit(0)).alias("news_count"),
            *(f"_latest.{name}" for name in ("news_id", *columns)),
        )
    )


def stories(news: DataFrame) -> DataFrame:
    """Cluster records linked transitively by base URL, or by headline on the same UTC day."""
    url = base_url(F.col("url"))
    title = normalise_headline(F.col("headline"))
    day = F.floor(F.col("published_at") / (DAY // SECOND))
    link_keys = F.array(
        F.concat(F.lit("url "), F.nullif(url, F.lit(""))),
        F.concat(
            F.lit("title "), day.cast("string"), F.lit(" "), F.nullif(title, F.lit(""))
        ),
    )
    links = news.select("news_id", F.explode_outer(link_keys).alias("link")).dropna()
    # Connect each record to the lowest id with the same link key to avoid generating all pairs.
    min_ids = links.groupBy("link").agg(F.min("news_id").alias("b"))
    edges = lookup_join(links, min_ids, ["link"]).select(
        F.col("news_id").alias("a"), "b"
    )

    components, _ = materialize(connected_components(edges), "stories")
    sizes = components.groupBy("component").agg(
        F.min("node").alias("story_id"), F.count("*").alias("story_size")
    )
    assignments = lookup_join(components, sizes, ["component"]).withColumnRenamed(
        "node", "news_id"
    )
    return news.join(assignments, "news_id", "left").select(
        "news_id",
        F.coalesce("story_id", "news_id").alias("story_id"),
        F.coalesce("story_size", F.lit(1)).alias("story_size"),
    )


def comention_rank(news: DataFrame) -> DataFrame:
    """Compute weighted PageRank over the graph of tickers linked by shared URLs."""
    mentions = news.filter(F.col("ticker").isNotNull() & has_text(F.col("url")))
    memberships = mentions.select(
        F.col("ticker").alias("member"), F.col("url").alias("group")
    )
    return shared_group_centrality(memberships.distinct()).withColumnRenamed(
        "member", "ticker"
    )
