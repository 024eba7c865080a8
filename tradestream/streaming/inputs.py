"""Read the trade and news topics as typed streaming DataFrames."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradestream import schemas
from tradestream.analytics.topics import NEWS_TOPIC, TRADE_TOPIC, decode
from tradestream.sources.streams import Source, StartingPosition


def read_trade_stream(
    spark: SparkSession, topic: Source, starting: StartingPosition, checkpoint: str
) -> DataFrame:
    """Read the trade topic and decode every message with the declared schema."""
    return decode(
        topic.stream(spark, starting, f"{checkpoint}/trade-source"), TRADE_TOPIC
    )


def read_news_stream(
    spark: SparkSession, topic: Source, starting: StartingPosition, checkpoint: str
) -> DataFrame:
    """Read the news topic and decode every message with the declared schema."""
    return decode(
        topic.stream(spark, starting, f"{checkpoint}/news-source"), NEWS_TOPIC
    )


def trade_order() -> Column:
    """Return the trade sort key: millisecond timestamp, with ties broken by topic position."""
    return F.struct("trade_timestamp", *schemas.POSITION.names)


def prefixed_position_columns(prefix: str) -> list[Column]:
    """Return the message position columns, prefixed to avoid name collisions in joins."""
    return [F.col(name).alias(f"{prefix}_{name}") for name in schemas.POSITION.names]
