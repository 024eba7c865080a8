"""Kafka source and sink. Requires the ``spark-sql-kafka`` connector on Spark's classpath."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tradestream.sources.streams import StartingPosition

_MAX_PARTITIONS = 1 << 16


def from_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. IDs are unique per topic and increase within a partition."""
    return records.select(
        (F.col("offset") * _MAX_PARTITIONS + F.col("partition")).alias("message_id"),
        F.lit(0).alias("element_index"),
        F.col("partition").alias("topic_partition"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("appended_at"),
    )


def to_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records. Kafka assigns their partitions and offsets."""
    return messages.select(
        F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic to consume from or publish to. Writes are at-least-once: a replay may add duplicates.

    ``options`` are passed through to the connector, for security settings and rate limits.
    """

    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def rate_limited(self) -> bool:
        return "maxoffsetspertrigger" in map(str.lower, self.options)

    def read_options(self, starting: StartingPosition) -> dict[str, str]:
        """Return connector options for reading the topic. The caller's ``options`` take precedence."""
        if starting not in ("earliest", "latest"):
            raise ValueError(
                "give Kafka offsets per partition, in the startingOffsets option"
            )
        return self._options(subscribe=self.topic, startingOffsets=starting)

    def write_options(self) -> dict[str, str]:
        """Return connector options for publishing to the topic."""
        return self._options(topic=self.topic)

    def stream(
        self, spark: SparkSession, starting: StartingPosition, metadata_dir: str
    ) -> DataFrame:
        return from_records(
            spark.readStream.load(format="kafka", **self.read_options(starting))
        )

    def write(self, df: DataFrame, batch_id: str) -> int:
        observation = Observation()
        records = to_records(df).observe(observation, F.count("*").alias("rows"))
        records.write.save(format="kafka", mode="append", **self.write_options())
        return observation.get["rows"]

    def _options(self, **defaults: str) -> dict[str, str]:
        defaults["kafka.bootstrap.servers"] = self.servers
        override_keys = set(map(str.lower, self.options))
        return {
            k: v for k, v in defaults.items() if k.lower() not in override_keys
        } | dict(self.options)
