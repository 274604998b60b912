"""Evaluate the dispatcher's queues without iterating over messages.

A ready order is enqueued at its location and dequeued when one of the location's slots is free; a delivery
frees a slot. A location's *level*, its number of in-transit or queued orders, is therefore incremented by each ready
order and decremented by each delivery, clamped at 0. Any excess over the maximum load is the queue length. Prefix
sums give the level after each message, and hence every dispatch decision, regardless of a location's message count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from orderwake.functions.orders import has_status
from orderwake.operators.joins import union_by_name
from orderwake.operators.timeline import Timeline, group_min, group_sum, running_sum
from orderwake.plans.dispatch import (
    DISPATCHED,
    LOCATION_KEYS,
    LOCATION_FULL,
    NO_FREE_COURIER,
    NO_ROUTE,
)
from orderwake.schemas import DELIVERED, READY

QUEUE_COLUMNS = ["seq", "arrived_at", "id", "delivery_location", "event_time"]
WAIT_REASONS = (NO_ROUTE, NO_FREE_COURIER, LOCATION_FULL)


def compute_queue_counts(
    messages: DataFrame,
    waiting_orders: DataFrame,
    initial_loads: DataFrame,
    distances: DataFrame,
) -> DataFrame:
    """Compute queue counts for order ``messages``, starting from ``waiting_orders`` and ``initial_loads``.

    Returns the union of the inputs, with each location's ``distance`` if it has a route, and the sums and minima
    used by ``assign_dispatch_outcomes``. Requires one shuffle and no join. Waiting orders keep their ``held_in`` column.
    """
    order_events = messages.where(has_status(READY, DELIVERED))
    queue_events = union_by_name(
        _to_queue_events(distances, 0, lit(0), *LOCATION_KEYS, "distance"),
        _to_queue_events(initial_loads, 1, col("load"), *LOCATION_KEYS),
        _to_queue_events(waiting_orders, 2, lit(1), *QUEUE_COLUMNS, "held_in"),
        _to_queue_events(
            order_events, 3, when(has_status(READY), 1).otherwise(-1), *QUEUE_COLUMNS
        ),
    )
    timeline = Timeline(queue_events, LOCATION_KEYS, ["phase", "seq"]).scan(
        distance=group_min("distance"),
        place=running_sum(_is_ready().cast("int")),
        places=group_sum(_is_ready().cast("int")),
        balance=running_sum("step"),
        closing_balance=group_sum("step"),
    )
    return timeline.scan(closing_dip=group_min("balance")).rows()


def assign_dispatch_outcomes(
    queue_counts: DataFrame, max_load: int, has_couriers: bool
) -> DataFrame:
    """Add an ``outcome`` to each ready order in ``queue_counts``, and the location's ``closing_load`` to every row."""
    final_level = col("closing_balance") - least("closing_dip", lit(0))
    queue_length = least("places", greatest(final_level - max_load, lit(0)))
    wait_reason = when(col("distance").isNull(), NO_ROUTE).when(
        lit(not has_couriers), NO_FREE_COURIER
    )
    capacity_outcome = when(
        col("place") <= col("places") - queue_length, DISPATCHED
    ).otherwise(LOCATION_FULL)
    load_without_dispatch = greatest(col("closing_balance") - col("places"), lit(0))
    return queue_counts.select(
        *QUEUE_COLUMNS,
        "held_in",
        "distance",
        lit(False).alias("left_slot"),
        when(wait_reason.isNull(), final_level - queue_length)
        .otherwise(load_without_dispatch)
        .alias("closing_load"),
        when(_is_ready(), coalesce(wait_reason, capacity_outcome)).alias("outcome"),
    )


def apply_courier_cutoff(decisions: DataFrame, after: int | None) -> DataFrame:
    """Revise the result of ``assign_dispatch_outcomes`` when the courier pool is exhausted.

    Dispatched orders with ``seq`` greater than ``after`` (all of them if it is None) are marked ``NO_FREE_COURIER``
    and release their slot.
    """
    is_unassigned = (col("outcome") == DISPATCHED) & (
        lit(True) if after is None else col("seq") > after
    )
    outcome = when(is_unassigned, NO_FREE_COURIER).otherwise(col("outcome"))
    return decisions.withColumns({"left_slot": is_unassigned, "outcome": outcome})


def get_final_location_states(decisions: DataFrame) -> DataFrame:
    """Return each location's ``load`` after ``assign_dispatch_outcomes``, and any wait reason as ``obstacle``."""
    wait_reasons = [
        when(bool_or(col("outcome") == reason), reason) for reason in WAIT_REASONS
    ]
    load = F.max("closing_load") - count_if("left_slot")
    return decisions.groupBy(LOCATION_KEYS).agg(
        load.alias("load"), coalesce(*wait_reasons).alias("obstacle")
    )


def _is_ready() -> Column:
    return col("id").isNotNull() & (col("step") > 0)


def _to_queue_events(
    df: DataFrame, phase: int, delta: Column, *columns: Column | str
) -> DataFrame:
    return df.select(
        *columns, lit(phase).alias("phase"), delta.cast("long").alias("step")
    )
