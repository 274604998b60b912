"""Topics of keyed messages, backed by a Parquet directory or by Kafka.

An address is a path, or ``kafka://host:port[,host:port]/topic``. Kafka requires Spark's ``spark-sql-kafka``
package; settings under ``spark.orderwake.kafka.``, such as ``security.protocol``, are passed to the Kafka client.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.types import StructType

from orderwake.operators.timeline import reassign_seq
from orderwake.schemas import MESSAGE_SCHEMA
from orderwake.session import get_settings_by_prefix
from orderwake.sources.stores import SequencedLog
from orderwake.sources.tables import get_rate_limit_options

KAFKA_SCHEME = "kafka://"
KAFKA_OPTIONS_PREFIX = "spark.orderwake.kafka."
MAX_KAFKA_PARTITIONS = 65_536

# On-disk sizes: the minimum that justifies a task, and the size per core that guarantees enough row groups.
MIN_TASK_BYTES = 2**19
MAX_REPARTITION_BYTES_PER_CORE = 2**24


class FolderTopic(SequencedLog):
    """A topic backed by a Parquet directory.

    Decoding costs ten times as much as reading, and a small directory has too few row groups to use every core,
    so its messages are repartitioned first. Large directories are never shuffled.
    """

    def read(self) -> DataFrame:
        return self._spread(super().read())

    def stream(self, paced: bool = True) -> DataFrame:
        return self._spread(super().stream(paced))

    def _spread(self, messages: DataFrame) -> DataFrame:
        size_bytes = self._folder.size() if self.exists() else 0
        cores = self.spark.sparkContext.defaultParallelism
        if (
            not 2 * MIN_TASK_BYTES
            <= size_bytes
            < cores * MAX_REPARTITION_BYTES_PER_CORE
        ):
            return messages
        # A stream's partition count stays fixed as its directory grows, so use all cores from the start.
        return messages.repartition(
            cores if messages.isStreaming else min(size_bytes // MIN_TASK_BYTES, cores),
            "seq",
        )


class KafkaTopic:
    """A Kafka topic with the same read and write interface as ``FolderTopic``. Writes are at-least-once."""

    def __init__(self, spark: SparkSession, address: str):
        brokers, _, self.name = address.removeprefix(KAFKA_SCHEME).partition("/")
        if not brokers or not self.name:
            raise ValueError(f"expected {KAFKA_SCHEME}host:port/topic, not {address}")
        client_config = {
            "bootstrap.servers": brokers,
            **get_settings_by_prefix(spark, KAFKA_OPTIONS_PREFIX),
        }
        self.spark = spark
        self.options = {f"kafka.{name}": value for name, value in client_config.items()}

    def create(self) -> None:
        """Do nothing; topic creation is left to the brokers."""

    def read(self) -> DataFrame:
        """Read all messages that the topic retains."""
        return from_kafka(
            self.spark.read.format("kafka")
            .options(subscribe=self.name, **self.options)
            .load()
        )

    def stream(self, paced: bool = True) -> DataFrame:
        """Stream messages from the query's checkpointed offsets, or from the earliest offsets if it has none."""
        options = {
            "startingOffsets": "earliest",
            **self.options,
            **get_rate_limit_options(self.spark, paced),
        }
        return from_kafka(
            self.spark.readStream.format("kafka")
            .options(subscribe=self.name, **options)
            .load()
        )

    def append(self, messages: DataFrame, batch_id: str | None = None) -> DataFrame:
        """Write ``messages`` to the topic. Replaying a ``batch_id`` produces duplicates."""
        to_kafka(messages).write.format("kafka").options(
            topic=self.name, **self.options
        ).save()
        return messages

    def publish(self, messages: DataFrame, batch_id: str | None = None) -> DataFrame:
        """Delegate to ``append``, since the brokers assign offsets themselves."""
        return self.append(messages, batch_id)


Topic = FolderTopic | KafkaTopic


def open_topic(
    spark: SparkSession, address: str, message_schema: StructType = MESSAGE_SCHEMA
) -> Topic:
    """Open the topic at ``address``. A directory stores all of ``message_schema``, Kafka only the key and value."""
    address = str(address)
    return (
        KafkaTopic(spark, address)
        if address.startswith(KAFKA_SCHEME)
        else FolderTopic(spark, address, message_schema)
    )


def open_sink(
    spark: SparkSession, address: str, message_schema: StructType = MESSAGE_SCHEMA
) -> Topic:
    """Open a job's output topic, creating it eagerly so that consumers can start before the first message."""
    topic = open_topic(spark, address, message_schema)
    topic.create()
    return topic


def publish_messages(messages: DataFrame, address: str) -> DataFrame:
    """Publish messages with distinct keys, superseding earlier ones for those keys, and return them as published."""
    timestamped = messages.withColumn("arrived_at", current_timestamp())
    return open_topic(messages.sparkSession, address).publish(reassign_seq(timestamped))


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. ``seq`` is unique and preserves order per partition, and so per key."""
    return records.select(
        (col("offset") * MAX_KAFKA_PARTITIONS + col("partition")).alias("seq"),
        col("timestamp").alias("arrived_at"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records. Each key is written by one task in ``seq`` order, as the last write wins."""
    ordered = messages.repartition("msg_key").sortWithinPartitions("seq")
    return ordered.select(col("msg_key").alias("key"), col("msg_value").alias("value"))
