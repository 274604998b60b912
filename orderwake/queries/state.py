"""Queries for the current state of orders, couriers and routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderwake.plans import state
from orderwake.queries.sql_terms import (
    LATEST_COURIERS,
    IS_FREE,
    LATEST_ORDERS,
    LATEST_ROUTES,
    STAGE,
    millis_between,
)
from orderwake.sources.tables import read_table, read_tables


def current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest message for each order, with its fulfilment stage and courier."""
    orders_df = state.current_orders(read_table(spark, data_dir, "order_log"))
    return orders_df.select(
        "id", "seq", "delivery_location", "event_time", "status", "stage", "bunny_name"
    )


CURRENT_ORDERS_SQL = f"""
SELECT id, seq, delivery_location, event_time, status, {STAGE} AS stage, bunny[1] AS bunny_name FROM {LATEST_ORDERS}"""


def current_couriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each courier's current location and availability."""
    couriers_df = state.current_couriers(read_table(spark, data_dir, "courier_log"))
    return couriers_df.select("bunny_name", "seq", "location", "event_time", "is_free")


CURRENT_COURIERS_SQL = f"SELECT bunny_name, seq, location, event_time, {IS_FREE} AS is_free FROM {LATEST_COURIERS}"


def current_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current route and its distance for each location."""
    return state.current_routes(read_table(spark, data_dir, "route_log")).select(
        "location", "seq", "route", "distance"
    )


CURRENT_ROUTES_SQL = (
    f"SELECT location, seq, route, len(route)::INTEGER AS distance FROM {LATEST_ROUTES}"
)


def courier_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, available and busy courier counts."""
    return state.count_couriers(read_table(spark, data_dir, "courier_log"))


COURIER_COUNT_SQL = f"""
SELECT count(*) AS courier_count, count(*) FILTER ({IS_FREE}) AS free_count, courier_count - free_count AS busy_count
FROM {LATEST_COURIERS}"""


def order_fulfilment_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current orders per raw status, exposing unknown statuses that the stage mapping hides."""
    return state.count_orders_per_status(read_table(spark, data_dir, "order_log"))


ORDER_FULFILMENT_BY_STATUS_SQL = f"""
SELECT status, {STAGE} AS order_status, count(*) AS order_count FROM {LATEST_ORDERS} GROUP BY status"""


def couriers_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the names of the couriers at each location."""
    return state.couriers_per_location(read_table(spark, data_dir, "courier_log"))


COURIERS_PER_LOCATION_SQL = f"""
SELECT location, list(bunny_name ORDER BY bunny_name) AS bunny_names, count(*) AS bunnies_count
FROM {LATEST_COURIERS} GROUP BY location"""


def undelivered_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the undelivered and stuck order counts and the longest-idle order for each location."""
    return state.undelivered_aging(read_table(spark, data_dir, "order_log"))


UNDELIVERED_AGING_SQL = f"""
SELECT delivery_location, count(*) AS order_count, count(*) FILTER (idle_ms >= 300000) AS stuck_count,
    first(id ORDER BY arrived_at, seq) AS oldest_id, first(status ORDER BY arrived_at, seq) AS oldest_status,
    max(idle_ms) // 1000 AS oldest_idle_seconds
FROM (SELECT *, {millis_between("arrived_at", "(SELECT max(arrived_at) FROM order_log)")} AS idle_ms FROM {LATEST_ORDERS})
WHERE status <> 'Delivered' GROUP BY delivery_location"""


def demand_vs_couriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare undelivered order counts with assigned courier counts per location."""
    return state.demand_vs_couriers(
        *read_tables(spark, data_dir, "order_log", "courier_log")
    )


DEMAND_VS_COURIERS_SQL = f"""
SELECT location, coalesce(o.n, 0) AS undelivered_orders, coalesce(c.n, 0) AS bunnies_count,
    undelivered_orders - bunnies_count AS shortfall
FROM (SELECT delivery_location AS location, count(*) AS n FROM {LATEST_ORDERS} WHERE status <> 'Delivered' GROUP BY 1) o
FULL JOIN (SELECT location, count(*) AS n FROM {LATEST_COURIERS} WHERE NOT {IS_FREE} GROUP BY 1) c USING (location)"""
