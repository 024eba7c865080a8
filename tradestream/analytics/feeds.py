"""Parse raw payloads from the market data provider."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tradestream import schemas
from tradestream.functions import json
from tradestream.functions.clock import SECOND, floor_to, epoch_to_timestamp
from tradestream.functions.text import has_text

_STRING_ARRAY = ArrayType(schemas.TEXT)


def _parse_frame_elements(text: Column) -> Column:
    return F.from_json(text, schemas.record(data=_STRING_ARRAY))["data"]


def _parse_poll_elements(text: Column) -> Column:
    return json.parse_strict(text, _STRING_ARRAY)


def unpack_frames(frames: DataFrame) -> DataFrame:
    """Explode trade frames into one row per element, plus one row per malformed frame.

    Rejected rows have a ``reason``, and malformed frames retain their raw ``frame_text``.
    Pings, other frame types and frames without data produce no rows.
    """
    text = F.col("frame_text")
    frame = F.col("frame")
    trade = F.col("trade")
    # A non-object element nulls the whole typed array, so fall back to slower per-element parsing.
    sanitized_text = json.blank_quoted_non_finite(text, schemas.PROVIDER_TRADE)
    fallback_data = json.parse_elements(
        sanitized_text, _parse_frame_elements, schemas.PROVIDER_TRADE
    )
    data = F.coalesce(frame["data"], fallback_data)
    reason = (
        F.when(F.col("unreadable"), "unreadable")
        .when(trade["s"].isNull(), "no_ticker")
        .when(trade["t"].isNull(), "no_time")
    )
    elements = F.posexplode_outer(F.when(frame["type"] == "trade", data))
    return (
        frames.withColumn("frame", json.parse_once(text, schemas.PROVIDER_FRAME))
        .withColumns(
            {"unreadable": frame.isNull(), "kept_text": F.when(frame.isNull(), text)}
        )
        .select("*", elements.alias("element_index", "trade"))
        .filter(F.col("unreadable") | F.col("element_index").isNotNull())
        .select(
            "frame_id",
            "element_index",
            trade["s"].alias("ticker"),
            trade["p"].alias("price"),
            trade["v"].alias("volume"),
            trade["t"].alias("trade_timestamp"),
            "received_at",
            reason.alias("reason"),
            F.col("kept_text").alias("frame_text"),
        )
    )


def trade_rates(unpacked_frames: DataFrame, period: int = 30 * SECOND) -> DataFrame:
    """Count valid messages and rejected rows per arrival-time window of length ``period``."""
    start = epoch_to_timestamp(floor_to(F.col("received_at"), period)).alias(
        "window_start"
    )
    return unpacked_frames.groupBy(start).agg(
        F.count_if(F.isnull("reason")).alias("messages"),
        F.count("reason").alias("rejected"),
    )


def unpack_polls(polls: DataFrame) -> DataFrame:
    """Explode polls into one row per article in the news schema, with a ``succeeded`` flag.

    A failed or empty poll produces a single row with a null ``element_index``.
    """
    body = F.col("body_text")
    # A non-object element nulls the whole typed array, so fall back to slower per-element parsing.
    articles = F.coalesce(
        json.parse_strict(body, ArrayType(schemas.PROVIDER_ARTICLE)),
        json.parse_elements(body, _parse_poll_elements, schemas.PROVIDER_ARTICLE),
    )
    poll_columns = [name for name in polls.columns if name != "body_text"]
    return (
        polls.withColumn("articles", F.when(F.col("http_status") < 400, articles))
        .withColumn("succeeded", F.col("articles").isNotNull())
        .select("*", F.posexplode_outer("articles").alias("element_index", "article"))
        .select(*poll_columns, "succeeded", "element_index", "article.*")
        .withColumnRenamed("datetime", "published_at")
    )


def _poll_aggregates() -> list[Column]:
    """Return aggregates that count requests, failures and articles in unpacked polls."""
    has_article = F.col("element_index").isNotNull()
    return [
        F.count_if(~has_article | (F.col("element_index") == 0)).alias("polls"),
        F.count_if(~F.col("succeeded")).alias("failed_polls"),
        F.count_if(has_article).alias("listed"),
        F.count_if(has_article & ~has_text(F.col("url"))).alias("without_url"),
    ]


def poll_counts(polls: DataFrame) -> DataFrame:
    """Count requests, failures, articles and first-seen URLs for each polling round."""
    per_url = (
        unpack_polls(polls)
        .groupBy("round_started_at", "url")
        .agg(*_poll_aggregates(), F.min("poll_id").alias("first_poll"))
    )
    # Each URL now has at most one row per polling round, which limits skew from popular URLs.
    is_first_seen = F.col("first_poll") == F.min("first_poll").over(
        Window.partitionBy("url")
    )
    count_columns = "polls", "failed_polls", "listed", "without_url", "new_headlines"
    return (
        per_url.withColumn(
            "new_headlines", (is_first_seen & has_text(F.col("url"))).cast("long")
        )
        .groupBy("round_started_at")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )
