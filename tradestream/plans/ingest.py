"""Plans for ingesting provider feeds and for decoding and validating topic messages."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tradestream import schemas
from tradestream.analytics import feeds, topics
from tradestream.analytics.topics import NEWS_TOPIC, TRADE_TOPIC, TopicSpec
from tradestream.sinks.stores import Stores
from tradestream.sinks.tables import AppendTable, replace_snapshot
from tradestream.sources.tables import read_table, table_source
from tradestream.storage import unique_work_path
from tradestream.streaming.ingest import news_ingest_job, trade_ingest_job
from tradestream.streaming.monitoring import throughput_job
from tradestream.streaming.replay import export_trades, trade_landing_job

log = logging.getLogger(__name__)


def trade_feed_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest provider frames into the trade topic and return the decoded messages."""
    stores = Stores(out_dir or unique_work_path(spark, "trade-ingest"))
    trade_ingest_job(
        spark,
        table_source(data_dir, "trade_frames"),
        stores.trade_topic,
        stores.checkpoint("trade-ingest"),
        quarantine=stores.rejected_frames,
        report=stores.trades_sent,
    ).drain()
    return topics.decode(stores.trade_topic.read(spark), TRADE_TOPIC).select(
        F.col("message_id").alias("frame_id"),
        "element_index",
        "msg_key",
        *schemas.TRADE.names,
    )


def news_feed_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest poll responses as news messages, deduplicated by URL, and return them decoded."""
    stores = Stores(out_dir or unique_work_path(spark, "news-ingest"))
    news_ingest_job(
        spark,
        table_source(data_dir, "news_polls"),
        stores.news_topic,
        stores.checkpoint("news-ingest"),
        failures=stores.failed_polls,
        report=stores.headlines_sent,
    ).drain()
    fields = [name for name in schemas.NEWS.names if name != "url"]
    return topics.decode(stores.news_topic.read(spark), NEWS_TOPIC).select(
        "url", F.col("message_id").alias("poll_id"), "msg_key", *fields
    )


def trade_feed_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trades and invalid records in the provider's frames per 30-second window."""
    return feeds.trade_rates(
        feeds.unpack_frames(read_table(spark, data_dir, "trade_frames"))
    )


def news_poll_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, failures and new headlines per polling round."""
    return feeds.poll_counts(read_table(spark, data_dir, "news_polls"))


def trades_decoded(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode the trade topic into a typed table with an event time column."""
    return _write_decoded_table(
        read_table(spark, data_dir, "trade_messages"), TRADE_TOPIC, out_dir
    )


def news_decoded(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode the news topic into a typed table with a publish time column."""
    return _write_decoded_table(
        read_table(spark, data_dir, "news_messages"), NEWS_TOPIC, out_dir
    )


def _write_decoded_table(
    messages: DataFrame, kind: TopicSpec, out_dir: str | None
) -> DataFrame:
    out_dir = out_dir or unique_work_path(messages.sparkSession, "decoded")
    decoded_df = topics.decode(messages, kind).select(
        "message_id", *kind.schema.names, kind.time_column
    )
    return replace_snapshot(decoded_df, f"{out_dir}/tables/decoded_{kind.name}")


def message_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine messages from both topics that fail schema validation, each with a reason."""
    out_dir = out_dir or unique_work_path(spark, "rejects")
    trades_df = topics.validate(
        read_table(spark, data_dir, "trade_messages"), TRADE_TOPIC
    )
    news_df = topics.validate(read_table(spark, data_dir, "news_messages"), NEWS_TOPIC)
    is_invalid = F.col("reason").isNotNull()
    count_exprs = [
        F.count_if((F.col("topic") == topic.name) & condition).alias(
            f"{topic.name}_{outcome}"
        )
        for topic in (TRADE_TOPIC, NEWS_TOPIC)
        for outcome, condition in (("passed", ~is_invalid), ("failed", is_invalid))
    ]
    observation = Observation()
    rejected_df = (
        trades_df.unionByName(news_df)
        .observe(observation, *count_exprs)
        .filter(is_invalid)
    )
    quarantined_df = replace_snapshot(rejected_df, f"{out_dir}/quarantine/messages")
    log.info("validated the topics: %s", observation.get)
    return quarantined_df


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each topic's observed fields and JSON types with its declared schema."""
    trade_fields_df = topics.count_field_types(
        read_table(spark, data_dir, "trade_messages"), TRADE_TOPIC
    )
    news_fields_df = topics.count_field_types(
        read_table(spark, data_dir, "news_messages"), NEWS_TOPIC
    )
    return trade_fields_df.unionByName(news_fields_df)


def trade_archive_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the trade archive as message files and replay them in place of the trade topic."""
    stores = Stores(out_dir or unique_work_path(spark, "replay"))
    export_table = AppendTable(
        f"{stores.root}/topics/archived_trades", schemas.MESSAGES, "json"
    )
    quarantine_table = AppendTable(
        f"{stores.root}/quarantine/keyless_trades", schemas.TRADES
    )
    export_trades(read_table(spark, data_dir, "trades"), export_table, quarantine_table)
    trade_landing_job(
        spark, export_table, stores.landed_trades, stores.checkpoint("replay")
    ).drain()
    return stores.landed_trades.read(spark).select(
        F.col("message_id").alias("trade_id"), "msg_key", *schemas.TRADE.names
    )


def stream_throughput_30s(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count both topics' messages and bytes per partition and 30 seconds."""
    stores = Stores(out_dir or unique_work_path(spark, "throughput"))
    sources = {
        TRADE_TOPIC.name: table_source(data_dir, "trade_messages"),
        NEWS_TOPIC.name: table_source(data_dir, "news_messages"),
    }
    throughput_job(
        spark, sources, stores.throughput, stores.checkpoint("throughput")
    ).drain()
    return stores.throughput.read(spark)
