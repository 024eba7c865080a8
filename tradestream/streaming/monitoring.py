"""Throughput monitoring for topics."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradestream.functions.clock import HOUR, SECOND
from tradestream.sinks.tables import Sink
from tradestream.sources.streams import Source, StartingPosition
from tradestream.streaming.event_time import (
    event_time_window,
    window_bounds,
    with_watermark_time,
)
from tradestream.streaming.jobs import Flow, Job


def throughput_job(
    spark: SparkSession,
    topics: Mapping[str, Source],
    metrics: Sink,
    checkpoint: str,
    *,
    starting: StartingPosition = "earliest",
    width: int = 30 * SECOND,
    lateness: int = HOUR,
) -> Job:
    """Upsert message and byte counts per topic, partition and ``appended_at`` window."""

    def read_message_sizes(name: str) -> DataFrame:
        messages_df = topics[name].stream(
            spark, starting, f"{checkpoint}/{name}-source"
        )
        size = F.zeroifnull(F.octet_length("msg_value")).alias("bytes")
        sizes_df = messages_df.select(
            F.lit(name).alias("topic"), "topic_partition", "appended_at", size
        )
        return with_watermark_time(sizes_df, "appended_at", lateness)

    counts_df = (
        reduce(DataFrame.unionByName, map(read_message_sizes, topics))
        .groupBy("topic", "topic_partition", event_time_window(width))
        .agg(F.count("*").alias("messages"), F.sum("bytes").alias("value_bytes"))
        .withColumns(window_bounds())
    )
    return Job(Flow("throughput", counts_df, metrics.write, checkpoint, "update"))
