"""Services that process each message independently: intake, production and delivery.

All are stateless and shuffle only to assign sequence numbers to their output. Their five-second batches come from the
trigger interval of a continuous job. A service may write to the topic it reads from, so all services and the dispatcher
can share one order topic.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderwake.functions.orders import first_courier
from orderwake.operators.timeline import reassign_seq
from orderwake.plans import steps
from orderwake.schemas import (
    LONG,
    MESSAGE_SCHEMA,
    NEW,
    ORDER_INTAKE_SCHEMA,
    SHIPPED,
    TIMESTAMP,
    schema,
)
from orderwake.sources.messages import ORDER_FORMAT, encode_orders
from orderwake.sources.tables import stream_folder
from orderwake.sources.topics import open_sink, open_topic
from orderwake.streaming.ingest import decoded_stream, start_validated
from orderwake.streaming.runtime import BatchHandler, Job, start

# In a directory sink, each response also carries the seq and event time of its source message.
RESPONSES = schema(MESSAGE_SCHEMA, source_seq=LONG, source_time=TIMESTAMP)


def start_intake(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    continuous: bool = False,
) -> Job:
    """Publish each incoming customer order to the order topic, keyed by ID and with no courier assigned."""
    topic = open_sink(spark, sink)

    def publish_orders(intake_df: DataFrame, batch_id: str) -> None:
        topic.publish(ORDER_FORMAT.encode(steps.place_orders(intake_df)), batch_id)

    return start(
        stream_folder(spark, source, ORDER_INTAKE_SCHEMA).drop("bunny"),
        checkpoint,
        publish_orders,
        continuous,
    )


def start_factory(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    aside: str | None = None,
    continuous: bool = False,
) -> Job:
    """Emit an EggIsReady message for each New message, with its timestamp offset by the production delay."""
    handler = _make_response_handler(spark, sink, steps.produce)
    return start_validated(
        decoded_stream(spark, source, ORDER_FORMAT, NEW),
        checkpoint,
        aside,
        handler,
        continuous,
    )


def start_delivery(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    aside: str | None = None,
    continuous: bool = False,
) -> Job:
    """Emit a Delivered message for each Shipped message, with its timestamp offset by the distance-based travel time."""
    handler = _make_response_handler(spark, sink, steps.deliver)
    return start_validated(
        decoded_stream(spark, source, ORDER_FORMAT, SHIPPED),
        checkpoint,
        aside,
        handler,
        continuous,
    )


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read the orders in a service's dedicated output directory, each with its source message's ``seq`` and event time."""
    responses = ORDER_FORMAT.parse(open_topic(spark, path, RESPONSES).read())
    columns = (
        "id",
        "delivery_location",
        "source_time",
        "event_time",
        "status",
        first_courier().alias("bunny_name"),
        "distance",
    )
    return responses.select(col("source_seq").alias("seq"), *columns)


def _make_response_handler(
    spark: SparkSession, sink: str, transform: Callable[[DataFrame], DataFrame]
) -> BatchHandler:
    topic = open_sink(spark, sink, RESPONSES)

    def publish_responses(decoded: DataFrame, batch_id: str) -> None:
        orders = ORDER_FORMAT.records(decoded).withColumn(
            "source_time", col("event_time")
        )
        topic.publish(encode_orders(reassign_seq(transform(orders), "seq")), batch_id)

    return publish_responses
