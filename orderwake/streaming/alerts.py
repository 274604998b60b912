"""Alerts for orders that are not delivered on time, measured in arrival time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, unix_micros, when

from orderwake.functions.orders import has_status
from orderwake.functions.times import timestamp_literal, shift_time
from orderwake.operators.joins import union_by_name
from orderwake.plans.durations import DELIVERY_TIME_LIMIT
from orderwake.schemas import DELIVERED, NEW, STRING, TIMESTAMP, schema
from orderwake.session import cached, run_concurrently
from orderwake.sources.stores import TableSpec
from orderwake.streaming.runtime import (
    Job,
    create_heartbeat_stream,
    read_order_stream,
    start,
)
from orderwake.streaming.state import StateValue, open_state_table

ALERTS = TableSpec(
    schema(id=STRING),
    schema(delivery_location=STRING, deadline=TIMESTAMP, delivered_at=TIMESTAMP),
)


def start_overdue_alerts(
    spark: SparkSession,
    order_log: str,
    table: str,
    checkpoint: str,
    within: timedelta = DELIVERY_TIME_LIMIT,
    continuous: bool = False,
) -> Job:
    """Maintain a table of the orders not delivered ``within`` the given time of their first New message.

    Spark's aggregation state holds each order's first New and Delivered arrival times. Orders with a future
    deadline are stored in a state table that every batch checks, so an alert fires without another message for
    the order. If an on-time delivery is processed after its alert, the alert is retracted.
    """
    alerts = ALERTS.at(spark, table)
    clock = StateValue(spark, checkpoint, "clock")
    pending_orders = open_state_table(spark, checkpoint, "watched", alerts.schema, "id")

    def update_alerts(changed_orders: DataFrame, batch_id: str) -> None:
        with cached(changed_orders):
            now = clock.raise_to(changed_orders, unix_micros("heard_at"), batch_id)
            placed_orders = changed_orders.where(col("deadline").isNotNull())
            orders = union_by_name(
                placed_orders,
                pending_orders.read(batch_id).join(placed_orders, "id", "anti"),
            )
            deadline = col("deadline")
            is_on_time = (col("delivered_at") < deadline).eqNullSafe(True)
            needs_update = deadline <= when(
                is_on_time, timestamp_literal(clock.before(batch_id))
            ).otherwise(timestamp_literal(now))
            run_concurrently(
                spark,
                lambda: alerts.upsert(orders.where(needs_update), batch_id, is_on_time),
                lambda: pending_orders.replace(
                    orders.where(~is_on_time & (deadline > timestamp_literal(now))),
                    batch_id,
                ),
            )

    # Rows with other statuses only advance the clock, and share one state row under a null key.
    order_key = when(has_status(NEW, DELIVERED), col("id")).alias("id")
    first_new = F.min(
        when(has_status(NEW), struct("arrived_at", "seq", "delivery_location"))
    )
    events_by_order = union_by_name(
        read_order_stream(spark, order_log), create_heartbeat_stream(spark, continuous)
    ).groupBy(order_key)
    orders = events_by_order.agg(
        first_new["delivery_location"].alias("delivery_location"),
        shift_time(first_new["arrived_at"], within).alias("deadline"),
        F.min(when(has_status(DELIVERED), col("arrived_at"))).alias("delivered_at"),
        F.max("arrived_at").alias("heard_at"),
    )
    return start(orders, checkpoint, update_alerts, continuous)
