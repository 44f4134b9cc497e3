"""The message topic between the feeds and the loader, backed by Kafka or a Parquet folder."""

import logging
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, lit

from chainlog.operators.groups import derive_columns
from chainlog.schemas import MESSAGE_SCHEMA
from chainlog.sources.folders import AppendTable

DEFAULT_TOPIC = "transaction"

logger = logging.getLogger(__name__)


class Topic(ABC):
    """A named stream of keyless UTF-8 JSON messages."""

    name: str

    @abstractmethod
    def read_stream(self) -> DataFrame:
        """Stream messages from the earliest offset, using ``MESSAGE_SCHEMA``."""

    @abstractmethod
    def _send(self, messages: DataFrame, label: str) -> bool:
        """Send the messages, or return ``False`` if a batch with this label was already delivered."""

    def publish(self, messages: DataFrame, label: str) -> int:
        """Publish each row's ``msg_value`` and return the number of messages delivered."""
        observation = Observation()
        encoded = derive_columns(messages, msg_value="CAST(msg_value AS BINARY)")
        if not self._send(
            encoded.observe(observation, expr("count(*) AS messages")), label
        ):
            return 0
        delivered_count = observation.get["messages"]
        logger.info("delivered %d messages to %s", delivered_count, self.name)
        return delivered_count


class KafkaTopic(Topic):
    """A Kafka topic; requires Spark's Kafka connector. Delivery is at-least-once, and the loader deduplicates."""

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str = DEFAULT_TOPIC,
        batch_limit: int | None = None,
    ):
        self.spark = spark
        self.servers = servers
        self.name = name
        self.batch_limit = batch_limit

    def source_options(self) -> dict[str, str]:
        """Return Kafka source options that start at the earliest offset and tolerate offsets removed by retention."""
        rate_limit_options = (
            {"maxOffsetsPerTrigger": str(self.batch_limit)} if self.batch_limit else {}
        )
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            **rate_limit_options,
        }

    def read_stream(self) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.load(format="kafka", **self.source_options())
        )

    def _send(self, messages: DataFrame, label: str) -> bool:
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        messages.selectExpr("msg_value AS value").write.save(
            format="kafka", mode="append", **options
        )
        return True


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map records from Spark's Kafka source to ``MESSAGE_SCHEMA``."""
    return records.selectExpr(
        "topic AS msg_topic",
        "partition AS msg_partition",
        "offset AS msg_offset",
        "timestamp AS msg_time",
        "value AS msg_value",
    )


class FolderTopic(Topic):
    """A Parquet-backed topic for replays and deployments without a broker. Delivery is exactly-once.

    Each published batch gets its own partition, with offsets that increase in row order but may have gaps.
    Extra columns are stored alongside each message, like message headers.
    """

    def __init__(self, spark: SparkSession, path: str, name: str = DEFAULT_TOPIC):
        self.table = AppendTable(spark, path, MESSAGE_SCHEMA)
        self.name = name

    def read_stream(self) -> DataFrame:
        return self.table.read_stream()

    def read(self, *headers: str) -> DataFrame:
        """Read the messages published so far, including any extra columns declared as ``"name TYPE"``."""
        return AppendTable(
            self.table.spark, self.table.path, ", ".join([MESSAGE_SCHEMA, *headers])
        ).read()

    def _send(self, messages: DataFrame, label: str) -> bool:
        if self.table.has(label):
            return False
        messages_with_metadata = derive_columns(
            messages.withColumn("msg_topic", lit(self.name)),
            msg_partition=str(self.table.next_number()),
            msg_offset="monotonically_increasing_id()",
            msg_time=(
                "msg_time" if "msg_time" in messages.columns else "current_timestamp()"
            ),
        )
        self.table.append(messages_with_metadata, label)
        return True
