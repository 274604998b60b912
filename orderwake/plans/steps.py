"""The four steps of the order lifecycle. Each status transition references its input row in ``source_seq``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, current_timestamp, lit, when, xxhash64

from orderwake.functions.orders import ready_time, shipped_time, trip_time
from orderwake.functions.times import timestamp_literal, shift_time
from orderwake.operators.timeline import reassign_seq
from orderwake.schemas import DELIVERED, READY, SHIPPED, STRING

# The maximum timestamp a message can represent: the last millisecond of the year 9999, in epoch microseconds.
MAX_MESSAGE_TIME_MICROS = 253_402_300_799_999_000


def place_orders(intake: DataFrame) -> DataFrame:
    """Prepare customer orders for publishing: assign ``seq`` by event time and add a null courier placeholder."""
    sequenced = reassign_seq(
        intake.withColumn("tiebreak", xxhash64("id")), "event_time", "tiebreak"
    ).drop("tiebreak")
    return sequenced.withColumns(
        {"arrived_at": current_timestamp(), "bunny": array(lit(None).cast(STRING))}
    )


def produce(new: DataFrame) -> DataFrame:
    """Mark new orders as ready at the time their production ends."""
    return _advance(new, READY, ready_time())


def ship_orders(ready: DataFrame) -> DataFrame:
    """Mark ready orders as shipped by the courier in ``bunny_name``. Each order must already have its ``distance``."""
    return _advance(ready, SHIPPED, shipped_time()).withColumn(
        "bunny", array("bunny_name")
    )


def deliver(shipped: DataFrame) -> DataFrame:
    """Mark shipped orders as delivered at the time their trip ends."""
    return _advance(shipped, DELIVERED, shift_time("event_time", trip_time()))


def clamp_event_time(event_time: Column) -> Column:
    """Clamp ``event_time`` to the maximum timestamp a message can represent."""
    return when(
        event_time > timestamp_literal(MAX_MESSAGE_TIME_MICROS),
        timestamp_literal(MAX_MESSAGE_TIME_MICROS),
    ).otherwise(event_time)


def _advance(orders: DataFrame, status: str, event_time: Column) -> DataFrame:
    metadata_cols = {"source_seq": col("seq"), "arrived_at": current_timestamp()}
    return orders.withColumns(
        {
            **metadata_cols,
            "status": lit(status),
            "event_time": clamp_event_time(event_time),
        }
    )
