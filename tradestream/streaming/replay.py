"""Replay recorded trades and messages through the streaming jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradestream import schemas
from tradestream.analytics.topics import TRADE_TOPIC, encode
from tradestream.functions.numbers import finite_or_null
from tradestream.sinks.tables import Sink
from tradestream.sources.streams import Source, StartingPosition
from tradestream.streaming.inputs import read_trade_stream
from tradestream.streaming.jobs import Flow, Job


def export_trades(
    trades_df: DataFrame, topic: Sink, quarantine: Sink, batch_id: str = "export"
) -> int:
    """Publish archived trades with their original IDs, nulling non-finite prices for valid JSON.

    Trades without a ticker have no message key and go to ``quarantine``.
    """
    quarantine.write(trades_df.filter(F.col("ticker").isNull()), batch_id)
    keyed_df = trades_df.filter(F.col("ticker").isNotNull())
    sanitized_df = keyed_df.withColumn("price", finite_or_null(F.col("price")))
    return topic.write(encode(sanitized_df, TRADE_TOPIC, "trade_id"), batch_id)


def trade_landing_job(
    spark: SparkSession,
    trades: Source,
    table: Sink,
    checkpoint: str,
    *,
    starting: StartingPosition = "earliest",
) -> Job:
    """Append every message from the trade topic as a typed row."""
    trades_df = read_trade_stream(spark, trades, starting, checkpoint).select(
        *schemas.LANDED_TRADES.names
    )
    return Job(Flow("trade-landing", trades_df, table.write, checkpoint))


def halfway(messages_df: DataFrame) -> int:
    """Return the midpoint of the ``appended_at`` range in epoch microseconds, or 0 if empty."""
    micros = F.unix_micros("appended_at")
    min_micros, max_micros = messages_df.agg(F.min(micros), F.max(micros)).first()
    return 0 if min_micros is None else (min_micros + max_micros) // 2


def cut(messages_df: DataFrame, cutoff_micros: int) -> dict[str, DataFrame]:
    """Split messages on ``appended_at`` into "early" (at or before the cutoff) and "late"."""
    is_early = F.col("appended_at") <= F.timestamp_micros(F.lit(cutoff_micros))
    return {
        "early": messages_df.filter(is_early),
        "late": messages_df.filter(~is_early),
    }
