"""Batch dispatch decisions.

A ready order can ship if its location has a route, the location's load is below the maximum, and a courier is
free. Orders are processed in arrival order, using ranks and counts instead of a sequential loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_replace,
    struct,
    when,
)

from orderwake.functions.orders import (
    first_courier,
    has_status,
    coalesce_zero,
    shipped_time,
)
from orderwake.operators.joins import lookup_join, union_by_name
from orderwake.operators.latest import top_n_by_key
from orderwake.operators.rationing import assign_rounds
from orderwake.operators.timeline import with_row_number
from orderwake.plans import steps
from orderwake.plans.fleet import CourierPool
from orderwake.plans.state import current_couriers, current_orders, current_routes
from orderwake.schemas import READY, SHIPPED
from orderwake.session import materialise, run_concurrently

MAX_LOAD = 2
LOCATION_KEYS = ["delivery_location"]

# Possible dispatch outcomes for a ready order.
DISPATCHED = "shipped"
NO_ROUTE = "no_route"
LOCATION_FULL = "location_full"
NO_FREE_COURIER = "no_free_courier"


def get_current_orders_by_status(order_log: DataFrame, *statuses: str) -> DataFrame:
    """Return the orders whose current status is in ``statuses``, materialised for downstream reuse."""
    orders = current_orders(order_log).where(has_status(*statuses))
    return materialise(
        orders.select("id", "seq", "delivery_location", "event_time", "status")
    )


def get_current_delivery_routes(route_log: DataFrame) -> DataFrame:
    """Return the current ``route`` and ``distance`` for each ``delivery_location``."""
    return current_routes(route_log).select(
        col("location").alias("delivery_location"), "route", "distance"
    )


def get_free_couriers(courier_log: DataFrame) -> DataFrame:
    """Return the latest record for each courier who is currently free."""
    return current_couriers(courier_log).where("is_free").drop("is_free")


def ready_order_routes(order_log: DataFrame, route_log: DataFrame) -> DataFrame:
    """Return routable ready orders with their route and distance."""
    routed_orders = lookup_join(
        get_current_orders_by_status(order_log, READY),
        get_current_delivery_routes(route_log),
        LOCATION_KEYS,
        "inner",
    )
    return routed_orders.select(
        "id", "delivery_location", "event_time", "route", "distance"
    )


def unroutable_orders(order_log: DataFrame, route_log: DataFrame) -> DataFrame:
    """Return ready orders that have no route, with their per-location ``queue_position``."""
    unrouted_orders = lookup_join(
        get_current_orders_by_status(order_log, READY),
        _routed_locations(route_log),
        LOCATION_KEYS,
        "anti",
    )
    ranked_orders = with_row_number(
        materialise(unrouted_orders), ["seq"], "queue_position", LOCATION_KEYS
    )
    return ranked_orders.select(
        "id", "seq", "delivery_location", "event_time", "queue_position"
    )


def suggest_location_spellings(order_log: DataFrame, route_log: DataFrame) -> DataFrame:
    """Match each unrouted location with ready orders to a routed location, ignoring case and whitespace.

    ``suggestion`` is the first of the ``candidate_count`` matches by name. It is null if nothing matches, which
    indicates a missing route. Both sides are aggregated to one row per spelling before the join.
    """
    normalised_name = lower(
        regexp_replace("delivery_location", r"[\p{Z}\t\n\r]", "")
    ).alias("spelling")
    routed_locations = _routed_locations(route_log)
    candidates = routed_locations.groupBy(normalised_name).agg(
        F.min("delivery_location").alias("suggestion"), count("*").alias("n")
    )
    ready_counts = (
        current_orders(order_log)
        .where(has_status(READY))
        .groupBy(LOCATION_KEYS)
        .agg(count("*").alias("order_count"))
    )
    unrouted_locations = materialise(
        ready_counts.join(routed_locations, LOCATION_KEYS, "anti").select(
            "*", normalised_name
        )
    )
    suggestions = lookup_join(unrouted_locations, candidates, ["spelling"])
    return suggestions.select(
        *LOCATION_KEYS,
        "order_count",
        "suggestion",
        coalesce_zero("n").alias("candidate_count"),
    )


def dispatch_pass(
    ready_orders: DataFrame, locations: DataFrame, pool: CourierPool, max_load: int
) -> DataFrame:
    """Dispatch ``ready_orders`` in ``seq`` order, using each courier in ``pool`` at most once.

    ``locations`` holds the ``distance`` and ``load`` of each routed location. The result adds ``outcome``
    and, for shipped orders, ``turn``, ``distance``, ``shipped_time`` and the courier. Both DataFrames are read
    several times, so they should be cached or materialised.
    """
    candidates = top_n_by_key(
        ready_orders, LOCATION_KEYS, ["seq"], max_load, "place"
    ).join(locations, LOCATION_KEYS)
    within_capacity = candidates.where(col("load") + col("place") <= max_load)
    dispatchable_orders = with_row_number(
        materialise(within_capacity), ["seq"], "turn"
    ).where(col("turn") <= pool.size)
    shipments = materialise(
        pool.assign_in_turn(dispatchable_orders, col("turn")).drop("place", "load")
    )

    # Shipments are a prefix of their location's queue, so all remaining orders there see the same load.
    shipment_stats = shipments.groupBy(LOCATION_KEYS).agg(
        count("*").alias("added"), F.max("seq").alias("last_served")
    )
    final_loads = locations.join(shipment_stats, LOCATION_KEYS, "left").select(
        *LOCATION_KEYS,
        "last_served",
        (col("load") + coalesce_zero("added")).alias("load"),
    )
    is_waiting = col("last_served").isNull() | (col("seq") > col("last_served"))
    wait_reason = (
        when(col("load").isNull(), NO_ROUTE)
        .when(col("load") >= max_load, LOCATION_FULL)
        .otherwise(NO_FREE_COURIER)
    )
    waiting_orders = (
        lookup_join(ready_orders, final_loads, LOCATION_KEYS)
        .where(is_waiting)
        .select(*ready_orders.columns, wait_reason.alias("outcome"))
    )
    shipped_orders = shipments.withColumns(
        {"outcome": lit(DISPATCHED), "shipped_time": shipped_time()}
    )
    return union_by_name(waiting_orders, shipped_orders)


def dispatch_round(
    order_log: DataFrame,
    courier_log: DataFrame,
    route_log: DataFrame,
    max_load: int = MAX_LOAD,
) -> DataFrame:
    """Run one ``dispatch_pass`` over the current state. A location's load is its number of Shipped orders."""
    orders, pool = run_concurrently(
        order_log.sparkSession,
        lambda: get_current_orders_by_status(order_log, READY, SHIPPED),
        lambda: CourierPool(materialise(get_free_couriers(courier_log))),
    )
    loads = orders.groupBy(LOCATION_KEYS).agg(
        count_if(has_status(SHIPPED)).alias("load")
    )
    locations = materialise(
        loads.join(get_current_delivery_routes(route_log).drop("route"), LOCATION_KEYS)
    )
    return dispatch_pass(
        orders.where(has_status(READY)).drop("status"), locations, pool, max_load
    )


def write_decisions(decisions: DataFrame, folder: str) -> None:
    """Write dispatch decisions to three new tables under ``folder``: ``shipped``, ``allocations`` and ``waiting``."""
    shipments = steps.ship_orders(decisions.where(col("outcome") == DISPATCHED))
    shipped_orders = shipments.select(
        "id", "delivery_location", "event_time", "status", "bunny", "distance"
    )
    allocations = shipments.select("bunny_name", *LOCATION_KEYS, "courier_time").toDF(
        "bunny_name", "location", "event_time"
    )
    waiting_orders = decisions.where(col("outcome") != DISPATCHED).select(
        "id", "seq", *LOCATION_KEYS, "event_time", "outcome"
    )
    run_concurrently(
        decisions.sparkSession,
        lambda: shipped_orders.write.parquet(f"{folder}/shipped"),
        lambda: allocations.write.parquet(f"{folder}/allocations"),
        lambda: waiting_orders.write.parquet(f"{folder}/waiting"),
    )


def run_dispatch_pass(
    order_log: DataFrame,
    courier_log: DataFrame,
    route_log: DataFrame,
    folder: str,
    max_load: int = MAX_LOAD,
) -> DataFrame:
    """Dispatch ready orders to free couriers, and write shipments, allocations and waiting orders to ``folder``."""
    write_decisions(dispatch_round(order_log, courier_log, route_log, max_load), folder)
    shipped_orders, waiting_orders = (
        order_log.sparkSession.read.parquet(f"{folder}/{name}")
        for name in ("shipped", "waiting")
    )
    trip_columns = (
        "distance",
        col("event_time").alias("shipped_time"),
        first_courier().alias("bunny_name"),
    )
    shipped_outcomes = shipped_orders.select(
        "id", *LOCATION_KEYS, lit(DISPATCHED).alias("outcome"), *trip_columns
    )
    return union_by_name(
        shipped_outcomes, waiting_orders.select("id", *LOCATION_KEYS, "outcome")
    )


def sweep_max_loads(
    order_log: DataFrame,
    courier_log: DataFrame,
    route_log: DataFrame,
    max_loads: Sequence[int] = range(1, 9),
) -> DataFrame:
    """Count the ready orders that would get a slot, and those that would ship, for each value in ``max_loads``."""
    in_progress_orders = current_orders(order_log).where(has_status(READY, SHIPPED))
    location_counts = in_progress_orders.groupBy(LOCATION_KEYS).agg(
        count_if(has_status(READY)).alias("ready"),
        count_if(has_status(SHIPPED)).alias("load"),
    )
    locations = location_counts.join(
        _routed_locations(route_log).withColumn("routed", lit(True)),
        LOCATION_KEYS,
        "left",
    )
    routable_count = when(col("routed"), col("ready")).otherwise(0)
    scenarios = [
        struct(
            lit(max_load).alias("max_load"),
            coalesce_zero(
                F.sum(least(routable_count, greatest(max_load - col("load"), lit(0))))
            ).alias("with_slot"),
        )
        for max_load in max_loads
    ]
    totals = locations.agg(
        coalesce_zero(F.sum(routable_count)).alias("routable"),
        coalesce_zero(F.sum(col("ready") - routable_count)).alias("no_route"),
        array(*scenarios).alias("options"),
    )
    pool_size = get_free_couriers(courier_log).agg(count("*")).scalar()
    return totals.select("*", inline("options")).select(
        "max_load",
        "no_route",
        "with_slot",
        (col("routable") - col("with_slot")).alias("without_slot"),
        least("with_slot", pool_size).alias("shipped"),
    )


def assign_backlog_rounds(
    order_log: DataFrame,
    courier_log: DataFrame,
    route_log: DataFrame,
    max_load: int = MAX_LOAD,
) -> DataFrame:
    """Compute the ``round_no`` in which each ready order would ship, or null if it never would.

    Assumes that all free couriers depart and return together in each round.
    """
    backlog, pool_size = run_concurrently(
        order_log.sparkSession,
        lambda: get_current_orders_by_status(order_log, READY).select(
            "id", "delivery_location", "seq"
        ),
        get_free_couriers(courier_log).count,
    )
    flagged_orders = materialise(
        lookup_join(
            backlog,
            _routed_locations(route_log).withColumn("routed", lit(True)),
            LOCATION_KEYS,
        )
    )
    scheduled_orders = assign_rounds(
        flagged_orders.where("routed"), "delivery_location", max_load, pool_size
    )
    return union_by_name(
        scheduled_orders, flagged_orders.where(col("routed").isNull())
    ).select("id", "delivery_location", "round_no")


def _routed_locations(route_log: DataFrame) -> DataFrame:
    return route_log.select(col("location").alias("delivery_location")).distinct()
