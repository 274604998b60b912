"""Recover orders and couriers that stalled because a message was lost.

Both jobs only append messages to a topic. Idle time is measured up to the latest arrival in the corresponding log.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from orderwake.functions.orders import has_status, lifecycle_rank
from orderwake.functions.times import shift_time
from orderwake.operators.latest import latest_by_key
from orderwake.plans.couriers import stranded_couriers
from orderwake.plans.state import STUCK_AFTER
from orderwake.schemas import NEW, SHIPPED, STATUSES
from orderwake.sources.messages import COURIER_FORMAT, encode_orders
from orderwake.sources.topics import publish_messages


def find_stalled_orders(
    order_log: DataFrame, idle_for: timedelta = STUCK_AFTER
) -> DataFrame:
    """Return the latest message of each order that has been stalled in New or Shipped for at least ``idle_for``.

    The factory and the delivery service respond to every message immediately, so a stall implies a lost response.
    Each order's most advanced status is used, so a late duplicate can't regress it. Ready orders are excluded: they
    may be in the dispatcher's queue and would ship twice. Orders with any unknown status, such as Cancelled, are
    also excluded.
    """
    status_rank = when(has_status(*STATUSES), lifecycle_rank("status")).otherwise(
        len(STATUSES)
    )
    order_states = latest_by_key(
        order_log.withColumn("step", status_rank), ["id"], ["step", "seq"]
    ).drop("step")
    return order_states.where(
        has_status(NEW, SHIPPED)
        & (col("arrived_at") <= _idle_cutoff(order_log, idle_for))
    )


def resend_orders(
    order_log: DataFrame, topic: str, idle_for: timedelta = STUCK_AFTER
) -> DataFrame:
    """Republish the New and Shipped messages of stalled orders to the order topic, and return them.

    Messages require an event time, so a null ``event_time`` falls back to ``arrived_at``.
    """
    stalled_orders = find_stalled_orders(order_log, idle_for).withColumn(
        "event_time", coalesce("event_time", "arrived_at")
    )
    return publish_messages(encode_orders(stalled_orders), topic)


def release_couriers(
    courier_log: DataFrame,
    order_log: DataFrame,
    topic: str,
    idle_for: timedelta = STUCK_AFTER,
) -> DataFrame:
    """Release couriers with no order in transit to their assigned location, and return the published messages.

    Recent allocations are skipped, since their Shipped messages may still be in flight.
    """
    stale_allocations = stranded_couriers(courier_log, order_log).where(
        col("assigned_at") <= _idle_cutoff(courier_log, idle_for)
    )
    release_events = stale_allocations.withColumns(
        {"location": lit(""), "event_time": coalesce("event_time", "assigned_at")}
    )
    return publish_messages(COURIER_FORMAT.encode(release_events), topic)


def _idle_cutoff(log: DataFrame, idle_for: timedelta) -> Column:
    return log.agg(shift_time(F.max("arrived_at"), -idle_for)).scalar()
