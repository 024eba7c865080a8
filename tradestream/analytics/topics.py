"""Encode, decode and validate topic messages."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradestream import schemas
from tradestream.functions import json
from tradestream.functions.arrays import let
from tradestream.functions.clock import SECOND, is_valid_epoch, epoch_to_timestamp
from tradestream.functions.text import has_text


class TopicSpec(NamedTuple):
    """A topic's name, value schema, event-time field and partition count."""

    name: str
    schema: StructType
    time_field: str
    time_unit: int
    time_column: str
    partitions: int


TRADE_TOPIC = TopicSpec(
    "trades", schemas.TRADE, "trade_timestamp", 1, "event_time", partitions=4
)
NEWS_TOPIC = TopicSpec(
    "news", schemas.NEWS, "published_at", SECOND, "news_time", partitions=2
)


def encode(df: DataFrame, spec: TopicSpec, id_column: str) -> DataFrame:
    """Encode rows as JSON messages keyed by ticker, preserving ``element_index`` if present."""
    return df.select(
        F.col(id_column).alias("message_id"),
        (
            "element_index"
            if "element_index" in df.columns
            else F.lit(0).alias("element_index")
        ),
        F.pmod(F.hash("ticker"), F.lit(spec.partitions)).alias("topic_partition"),
        F.col("ticker").alias("msg_key"),
        json.encode(spec.schema).alias("msg_value"),
        F.current_timestamp().alias("appended_at"),
    )


def decode(messages: DataFrame, spec: TopicSpec) -> DataFrame:
    """Add the parsed fields, event time and a ``readable`` flag. Malformed messages are kept."""
    return (
        messages.withColumn("_value", json.parse_once(F.col("msg_value"), spec.schema))
        .select(
            *messages.columns, F.col("_value").isNotNull().alias("readable"), "_value.*"
        )
        .withColumn("element_index", F.coalesce("element_index", F.lit(0)))
        .withColumn(
            spec.time_column, epoch_to_timestamp(F.col(spec.time_field), spec.time_unit)
        )
    )


def invalid_reason(spec: TopicSpec) -> Column:
    """Return why a decoded message lacks a ticker or valid event time, or null if it has both."""
    return (
        F.when(~has_text(F.col("msg_value")), "empty")
        .when(~F.col("readable"), "unreadable")
        .when(F.col("ticker").isNull(), "no_ticker")
        .when(~is_valid_epoch(F.col(spec.time_field), spec.time_unit), "no_time")
    )


def validate(messages: DataFrame, spec: TopicSpec) -> DataFrame:
    """Return every message with its first validation failure as ``reason``, or null if valid."""
    numeric_fields = [
        field.name for field in spec.schema if field.dataType != schemas.TEXT
    ]
    # Any JSON value parses as a string, so a field that only parses as one has the wrong type.
    as_text = F.from_json(
        "msg_value", schemas.record(**dict.fromkeys(numeric_fields, schemas.TEXT))
    )

    def has_type_mismatch(raw: Column) -> Column:
        return F.greatest(
            *(F.isnull(name) & raw[name].isNotNull() for name in numeric_fields)
        )

    reason = (
        invalid_reason(spec)
        .when(
            F.greatest(*map(F.isnull, numeric_fields))
            & let(as_text, has_type_mismatch),
            "lost_value",
        )
        .when(~F.col("msg_key").eqNullSafe(F.col("ticker")), "key_mismatch")
    )
    return decode(messages, spec).select(
        F.lit(spec.name).alias("topic"),
        "message_id",
        reason.alias("reason"),
        "msg_value",
    )


def count_field_types(messages: DataFrame, spec: TopicSpec) -> DataFrame:
    """Count parseable messages by top-level field and JSON type.

    Fields declared in the schema but absent from a message are counted as 'missing'.
    """
    # Most messages share a few schemas, so aggregate by schema before exploding the fields.
    schema_counts = (
        messages.select(
            "appended_at", json.field_types(F.col("msg_value")).alias("shape")
        )
        .filter(F.col("shape").isNotNull())
        .groupBy("shape.names", "shape.types")
        .agg(
            F.count("*").alias("messages"),
            F.min("appended_at").alias("first_seen"),
            F.max("appended_at").alias("last_seen"),
        )
    )
    declared_fields = spec.schema.names
    reverse_index = F.array_position(F.reverse("names"), F.col("field_name")).cast(
        "int"
    )
    json_type = F.when(reverse_index > 0, F.element_at("types", -reverse_index))
    return (
        schema_counts.withColumn(
            "field_name", F.explode(F.array_union("names", F.lit(declared_fields)))
        )
        .groupBy(
            F.lit(spec.name).alias("topic"),
            "field_name",
            json_type.otherwise("missing").alias("json_type"),
            F.col("field_name").isin(declared_fields).alias("declared"),
        )
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
