"""Deduplicate a stream by URL, keeping the first row across micro-batches.

Spark's built-in deduplication keeps an arbitrary duplicate within a batch and shuffles all rows
for a URL to one task. Here the state only holds a count per URL, so partial aggregation reduces
hot keys before the shuffle. A URL is new if the current batch accounts for its entire count.

Queries that use these functions run in update output mode.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradestream.functions.text import has_text
from tradestream.operators.firsts import first_per_key
from tradestream.streaming.event_time import event_time_window, with_watermark_time


def with_url_count_rows(df: DataFrame, retention: int | None = None) -> DataFrame:
    """Add extra rows to each batch that hold the running counts of its URLs.

    State is kept for at least ``retention``, measured on ``appended_at``, or indefinitely if None.
    """
    with_url_df = df.filter(has_text(F.col("url")))
    if retention is None:
        counts_df = with_url_df.groupBy("url").agg(F.count("*").alias("_tally"))
    else:
        # Each row adds 0.5 to two sliding windows; the older one covers the retention period.
        counts_df = (
            with_watermark_time(
                with_url_df.select("url", "appended_at"), "appended_at", retention
            )
            .groupBy("url", event_time_window(2 * retention, retention))
            .agg((F.count("*") / 2).alias("_tally"))
            .drop("window")
        )
    return df.unionByName(counts_df, allowMissingColumns=True)


def drop_url_count_rows(batch_df: DataFrame) -> DataFrame:
    """Return the original rows of a `with_url_count_rows` batch."""
    return batch_df.filter(F.col("_tally").isNull()).drop("_tally")


def deduplicate_new_urls(batch_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the first row for each previously unseen URL in a `with_url_count_rows` batch."""
    df = batch_df.filter(has_text(F.col("url"))).withColumn(
        "_is_tally", F.isnotnull("_tally")
    )
    prior_count = F.sum(F.coalesce("_tally", F.lit(-1)))
    deduplicated_df = first_per_key(
        df, ["url"], ["_is_tally", *order_by], _earlier=prior_count
    )
    return deduplicated_df.filter(F.col("_earlier") <= 0).drop(
        "_tally", "_is_tally", "_earlier"
    )
