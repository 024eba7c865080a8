"""Ingest the provider's feeds into the trade and news topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradestream.analytics.feeds import trade_rates, unpack_frames, unpack_polls
from tradestream.analytics.topics import NEWS_TOPIC, TRADE_TOPIC, encode
from tradestream.analytics.trades import in_basket
from tradestream.sinks.tables import Sink
from tradestream.sources.streams import Source, StartingPosition
from tradestream.storage import cached
from tradestream.streaming import dedup
from tradestream.streaming.jobs import Flow, Job


def trade_ingest_job(
    spark: SparkSession,
    frames: Source,
    topic: Sink,
    checkpoint: str,
    *,
    quarantine: Sink,
    report: Sink,
    starting: StartingPosition = "earliest",
    basket: DataFrame | None = None,
) -> Job:
    """Publish each trade in the provider's frames as a message keyed by ticker.

    Malformed frames and trades missing a ticker or timestamp go to ``quarantine``. Each batch
    writes sent and rejected counts per 30-second arrival window to ``report``. If given,
    ``basket`` filters the tickers.
    """

    def publish_batch(batch_df: DataFrame, batch_id: str) -> int:
        with cached(batch_df):
            valid_df = batch_df.filter(F.col("reason").isNull())
            if basket is not None:
                valid_df = in_basket(valid_df, basket)
            rejected_df = batch_df.filter(F.col("reason").isNotNull())
            quarantine.write(rejected_df, batch_id)
            report.write(trade_rates(valid_df.unionByName(rejected_df)), batch_id)
            return topic.write(encode(valid_df, TRADE_TOPIC, "frame_id"), batch_id)

    frames_df = frames.stream(spark, starting, f"{checkpoint}/frame-source")
    return Job(
        Flow("trade-ingest", unpack_frames(frames_df), publish_batch, checkpoint)
    )


def news_ingest_job(
    spark: SparkSession,
    polls: Source,
    topic: Sink,
    checkpoint: str,
    *,
    failures: Sink,
    report: Sink,
    starting: StartingPosition = "earliest",
    basket: DataFrame | None = None,
) -> Job:
    """Publish each URL in the provider's responses once, under the first ticker that listed it.

    Failed polls go to ``failures``. Each batch writes its count of new headlines per polling
    round to ``report``. If given, ``basket`` filters the tickers.
    """

    def publish_batch(batch_df: DataFrame, batch_id: str) -> int:
        new_articles_df = dedup.deduplicate_new_urls(
            batch_df, ["poll_id", "element_index"]
        )
        with cached(batch_df), cached(new_articles_df):
            polled_df = dedup.drop_url_count_rows(batch_df)
            failures.write(polled_df.filter(~F.col("succeeded")), batch_id)
            report.write(
                _count_headlines_per_polling_round(polled_df, new_articles_df), batch_id
            )
            return topic.write(encode(new_articles_df, NEWS_TOPIC, "poll_id"), batch_id)

    responses_df = polls.stream(spark, starting, f"{checkpoint}/poll-source")
    if basket is not None:
        responses_df = in_basket(responses_df, basket)
    with_counts_df = dedup.with_url_count_rows(unpack_polls(responses_df))
    return Job(Flow("news-ingest", with_counts_df, publish_batch, checkpoint, "update"))


def _count_headlines_per_polling_round(
    polled_df: DataFrame, new_articles_df: DataFrame
) -> DataFrame:
    return (
        polled_df.select("round_started_at")
        .unionByName(
            new_articles_df.select("round_started_at", "url"), allowMissingColumns=True
        )
        .groupBy("round_started_at")
        .agg(F.count("url").alias("new_headlines"))
    )
