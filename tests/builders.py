"""Test data builders for trades, articles, bars and alerts.

Times are given as offsets in seconds from `BASE_TIME_MS`.
"""

import json
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.awkward_data import FRIDAY
from tradestream import schemas
from tradestream.functions.clock import HOUR
from tradestream.sinks.tables import AppendTable, Sink

BASE_TIME_MS = FRIDAY + 14 * HOUR


def millis(offset_s: float) -> int:
    return BASE_TIME_MS + round(offset_s * 1000)


def micros(offset_s: float) -> int:
    return millis(offset_s) * 1000


def create_df(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from dicts, filling missing fields with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def trade(
    offset_s: float, price: float | None, ticker: str | None = "A", volume: int = 1
) -> dict:
    return {
        "ticker": ticker,
        "price": price,
        "volume": volume,
        "trade_timestamp": millis(offset_s),
    }


def article(
    offset_s: int, headline: str, ticker: str = "A", url: str | None = None
) -> dict:
    published_at = millis(offset_s) // 1000
    return {
        "ticker": ticker,
        "headline": headline,
        "url": url,
        "published_at": published_at,
    }


def bar(
    offset_s: int, close: float, ticker: str = "A", updated_offset_s: int = 0
) -> dict:
    return {
        "ticker": ticker,
        "window_start": micros(offset_s),
        "window_end": micros(offset_s + 60),
        "open": 100.0,
        "close": close,
        "trade_count": 1,
        "updated_at": micros(updated_offset_s),
    }


def alert(alert_id: int, offset_s: float) -> dict:
    return {
        "alert_id": alert_id,
        "ticker": "A",
        "price": 1.0,
        "headline": f"alert {alert_id}",
        "event_time": micros(offset_s),
    }


def build_messages(
    records: Iterable[dict], first_id: int = 1, appended: float = 0
) -> list[dict]:
    return [
        {
            "message_id": message_id,
            "topic_partition": 0,
            "msg_key": record.get("ticker"),
            "msg_value": json.dumps(record),
            "appended_at": micros(appended),
        }
        for message_id, record in enumerate(records, first_id)
    ]


class TopicPublisher:
    """Publishes records to a topic as messages with increasing ids, one file per call."""

    def __init__(self, spark: SparkSession, topic: AppendTable):
        self._spark = spark
        self._topic = topic
        self._sent = 0

    def __call__(self, *records: dict, appended: float = 0) -> None:
        messages = build_messages(records, self._sent + 1, appended)
        df = create_df(self._spark, schemas.MESSAGES, messages).coalesce(1)
        self._sent += self._topic.write(df, f"after-{self._sent}")


class FailAfterWriteSink:
    """A sink that writes its batch, then fails before the stream can commit it."""

    def __init__(self, sink: Sink):
        self._sink = sink

    def write(self, df: DataFrame, batch_id: str) -> int:
        self._sink.write(df, batch_id)
        raise OSError("made-up crash")
