"""Current state of every order, courier and route, derived by compacting the logs by key.

The latest row is chosen by arrival order rather than event time, because a courier's release reuses the event time
of its allocation. That row replaces the whole record: nulls are not filled from earlier rows.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    lit,
    sort_array,
    struct,
)

from orderwake.functions.orders import (
    first_courier,
    has_status,
    is_courier_available,
    route_length,
    stage,
)
from orderwake.functions.times import MINUTE, SECOND, elapsed, int_div, to_micros
from orderwake.operators.latest import latest_by_key
from orderwake.schemas import DELIVERED

STUCK_AFTER = 5 * MINUTE


def current_orders(order_log: DataFrame) -> DataFrame:
    """Return the latest row per order, with its fulfilment ``stage`` and its courier as ``bunny_name``."""
    return latest_by_key(
        order_log.withColumn("bunny_name", first_courier()), ["id"]
    ).withColumn("stage", stage())


def current_couriers(courier_log: DataFrame) -> DataFrame:
    """Return the latest row per courier, with an ``is_free`` availability flag."""
    return latest_by_key(courier_log, ["bunny_name"]).withColumn(
        "is_free", is_courier_available()
    )


def current_routes(route_log: DataFrame) -> DataFrame:
    """Return the latest route per location, with its ``distance``."""
    return latest_by_key(route_log.withColumn("distance", route_length()), ["location"])


def count_couriers(courier_log: DataFrame) -> DataFrame:
    """Return a single row with the total, available and busy courier counts."""
    return current_couriers(courier_log).agg(
        count("*").alias("courier_count"),
        count_if("is_free").alias("free_count"),
        count_if(~col("is_free")).alias("busy_count"),
    )


def count_orders_per_status(order_log: DataFrame) -> DataFrame:
    """Count current orders per raw status, labelling each status with its stage as ``order_status``."""
    counts = (
        current_orders(order_log).groupBy("status").agg(count("*").alias("order_count"))
    )
    return counts.select("status", stage().alias("order_status"), "order_count")


def couriers_per_location(courier_log: DataFrame) -> DataFrame:
    """Return the sorted courier names per location. Null, empty and blank locations form separate groups."""
    names = sort_array(collect_list("bunny_name")).alias("bunny_names")
    return (
        current_couriers(courier_log)
        .groupBy("location")
        .agg(names, count("*").alias("bunnies_count"))
    )


def undelivered_aging(
    order_log: DataFrame, stuck_after: timedelta = STUCK_AFTER
) -> DataFrame:
    """Count undelivered orders and those idle for at least ``stuck_after`` per location, and report the oldest.

    Idle time runs from the arrival of an order's latest message to the latest arrival in the log.
    """
    latest_arrival = order_log.agg(F.max("arrived_at")).scalar()
    undelivered = (
        current_orders(order_log)
        .where(~has_status(DELIVERED))
        .withColumn("idle", elapsed("arrived_at", latest_arrival))
    )
    oldest = F.min(struct("arrived_at", "seq", "id", "status"))
    return undelivered.groupBy("delivery_location").agg(
        count("*").alias("order_count"),
        count_if(col("idle") >= to_micros(stuck_after)).alias("stuck_count"),
        oldest["id"].alias("oldest_id"),
        oldest["status"].alias("oldest_status"),
        int_div(F.max("idle"), to_micros(SECOND)).alias("oldest_idle_seconds"),
    )


def demand_vs_couriers(order_log: DataFrame, courier_log: DataFrame) -> DataFrame:
    """Count undelivered orders and assigned couriers per location, with the difference as ``shortfall``."""
    undelivered = current_orders(order_log).where(~has_status(DELIVERED))
    demand = undelivered.select(
        col("delivery_location").alias("location"), lit(True).alias("is_order")
    )
    supply = (
        current_couriers(courier_log)
        .where(~col("is_free"))
        .select("location", lit(False).alias("is_order"))
    )
    order_count = count_if("is_order")
    courier_count = count_if(~col("is_order"))
    by_location = demand.unionByName(supply).groupBy("location")
    return by_location.agg(
        order_count.alias("undelivered_orders"),
        courier_count.alias("bunnies_count"),
        (order_count - courier_count).alias("shortfall"),
    )
