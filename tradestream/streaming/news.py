"""Streaming jobs on the news topic: sentiment scoring and deduplication."""

from pyspark.sql import DataFrame, SparkSession

from tradestream import schemas
from tradestream.analytics.sentiment import Lexicon, ModelScorer
from tradestream.functions.clock import HOUR
from tradestream.sinks.tables import Sink
from tradestream.sources.streams import Source, StartingPosition
from tradestream.streaming import dedup
from tradestream.streaming.inputs import read_news_stream
from tradestream.streaming.jobs import Flow, Job


def sentiment_job(
    spark: SparkSession,
    news: Source,
    scores: Sink,
    checkpoint: str,
    *,
    scorer: Lexicon | ModelScorer,
    starting: StartingPosition = "earliest",
) -> Job:
    """Score and append every message, including duplicate, late and malformed ones."""
    messages_df = read_news_stream(spark, news, starting, checkpoint).select(
        *schemas.POSITION.names, "ticker", "headline", "summary", "published_at"
    )
    return Job(Flow("sentiment", scorer.score(messages_df), scores.write, checkpoint))


def news_dedup_job(
    spark: SparkSession,
    news: Source,
    sink: Sink,
    checkpoint: str,
    *,
    starting: StartingPosition = "earliest",
    retention: int = 48 * HOUR,
) -> Job:
    """Deduplicate news by URL, appending the first message for each.

    A URL stays in state for one to two times ``retention`` after its last message. The default
    matches the two days for which the provider keeps listing an article.
    """

    def write_batch(batch_df: DataFrame, batch_id: str) -> int:
        return sink.write(
            dedup.deduplicate_new_urls(batch_df, schemas.POSITION.names), batch_id
        )

    messages_df = read_news_stream(spark, news, starting, checkpoint)
    with_counts_df = dedup.with_url_count_rows(
        messages_df.select(*schemas.CLEAN_NEWS.names, "appended_at"), retention
    )
    return Job(Flow("news-dedup", with_counts_df, write_batch, checkpoint, "update"))
