"""Watermarks and windows for arbitrarily old events, and end-of-input handling for bounded streams.

A new query's watermark starts at 1970-01-01, so even in the first batch Spark would drop rows at
or before the epoch as late, such as news with a publish time of 0. Queries therefore use a
``clock`` column shifted forward by exactly 2000 years. Progress reports also show shifted times.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradestream.functions.clock import DAY, MAX_EPOCH_MS, MINUTE, add_millis
from tradestream.sources.streams import Source
from tradestream.storage import SharedPath
from tradestream.streaming.jobs import Flow, Job

# Allowed lateness, relative to the latest event time seen in the stream.
TRADE_LATENESS = 2 * MINUTE
NEWS_LATENESS = 20 * MINUTE

_WATERMARK_TIME_OFFSET = 5 * 146_097 * DAY


def to_watermark_time(event_time: Column) -> Column:
    return add_millis(event_time, _WATERMARK_TIME_OFFSET)


def from_watermark_time(watermark_time: Column) -> Column:
    return add_millis(watermark_time, -_WATERMARK_TIME_OFFSET)


def with_watermark_time(
    df: DataFrame, time_col: str, lateness: int, fallback_time: Column | None = None
) -> DataFrame:
    """Add the watermarked ``clock`` column, derived from the timestamp column ``time_col``.

    Null timestamps are filled from ``fallback_time``, which never advances the watermark.
    """
    watermarked_df = df.withColumn("clock", to_watermark_time(F.col(time_col)))
    watermarked_df = watermarked_df.withWatermark("clock", f"{lateness} milliseconds")
    if fallback_time is None:
        return watermarked_df
    filled_df = watermarked_df.withColumn(
        "clock", F.coalesce("clock", to_watermark_time(fallback_time))
    )
    return filled_df.withMetadata("clock", watermarked_df.schema["clock"].metadata)


def event_time_window(
    width: int, slide: int | None = None, over: str = "clock"
) -> Column:
    """Return epoch-aligned windows over ``clock`` or an upstream aggregation's window column."""
    slide = slide or width
    return F.window(
        over,
        *(
            f"{millis} milliseconds"
            for millis in (width, slide, _WATERMARK_TIME_OFFSET % slide)
        ),
    )


def window_bounds() -> dict[str, Column]:
    """Return the start and end of an `event_time_window` in unshifted event time."""
    return {
        f"window_{bound}": from_watermark_time(F.col(f"window.{bound}"))
        for bound in ("start", "end")
    }


def with_end_marker(df: DataFrame, time_col: str, checkpoint: str) -> DataFrame:
    """Add the far-future marker row that `WatermarkedJob.finish` writes to advance the watermark.

    The watermark never passes the marker itself, so the marker never appears in the output.
    """
    spark = df.sparkSession
    marker_dir = _marker_folder(checkpoint)
    SharedPath(spark, marker_dir).make_folder()
    # Joins on ticker would filter out a null ticker before it reaches the watermark, and a null
    # in a non-nullable column would change the checkpointed state schema.
    placeholders = [
        F.lit(0).cast(field.dataType).alias(field.name)
        for field in df.schema
        if field.name == "ticker" or not field.nullable
    ]
    marker_df = spark.readStream.text(marker_dir).select(
        *placeholders, F.timestamp_millis(F.col("value").cast("long")).alias(time_col)
    )
    return df.unionByName(marker_df, allowMissingColumns=True)


def _marker_folder(checkpoint: str) -> str:
    return f"{checkpoint}/end-of-input"


class WatermarkedJob(Job):
    """A job that emits each result only after the watermark has finalized it."""

    def __init__(self, flow: Flow, sources: Sequence[Source]):
        super().__init__(flow)
        self._sources = sources

    def finish(self) -> list[StreamingQuery]:
        """Signal end of input, process the remaining data and flush all pending results.

        The checkpoint cannot be reused afterwards, since any new event would be late.
        """
        if any(source.rate_limited for source in self._sources):
            self.drain()
        (flow,) = self.flows
        marker_path = SharedPath(
            flow.rows.sparkSession, f"{_marker_folder(flow.checkpoint)}/marker"
        )
        marker_path.write_text(str(MAX_EPOCH_MS + 365 * DAY))
        return self.drain()
