"""Queries for dispatchable orders, blocked orders, and location load over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderwake.plans import dispatch, loads
from orderwake.queries.sql_terms import LATEST_ORDERS, FREE_COURIER_COUNT, LATEST_ROUTES
from orderwake.session import new_work_folder
from orderwake.sources.tables import read_table, read_tables

_LOG_TABLES = ("order_log", "courier_log", "route_log")


def ready_order_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ready orders that have a route, along with the route and its distance."""
    return dispatch.ready_order_routes(
        *read_tables(spark, data_dir, "order_log", "route_log")
    )


READY_ORDER_ROUTES_SQL = f"""
SELECT id, delivery_location, event_time, route, len(route)::INTEGER AS distance
FROM {LATEST_ORDERS} o JOIN {LATEST_ROUTES} r ON r.location = o.delivery_location WHERE status = 'EggIsReady'"""


def unroutable_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ready orders that have no route, with their position in their location's queue."""
    return dispatch.unroutable_orders(
        *read_tables(spark, data_dir, "order_log", "route_log")
    )


UNROUTABLE_ORDERS_SQL = f"""
SELECT id, seq, delivery_location, event_time,
    row_number() OVER (PARTITION BY delivery_location ORDER BY seq) AS queue_position
FROM {LATEST_ORDERS} WHERE status = 'EggIsReady' AND delivery_location NOT IN (SELECT location FROM route_log)"""


def location_spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest spelling corrections for the locations of unroutable ready orders, using locations that have a route."""
    return dispatch.suggest_location_spellings(
        *read_tables(spark, data_dir, "order_log", "route_log")
    )


# Unicode lowercasing keeps the dot of a dotted capital I as a combining character, but DuckDB drops it.
_NORMALISE_NAME_SQL = (
    r"lower(replace(regexp_replace({}, '[\pZ\t\n\r]', '', 'g'), 'İ', 'i' || chr(775)))"
)

SPELLING_SUGGESTIONS_SQL = f"""
SELECT delivery_location, count(DISTINCT id) AS order_count, min(location) AS suggestion,
    count(DISTINCT location) AS candidate_count
FROM ({UNROUTABLE_ORDERS_SQL})
LEFT JOIN route_log ON {_NORMALISE_NAME_SQL.format("location")} = {_NORMALISE_NAME_SQL.format("delivery_location")}
GROUP BY delivery_location"""


def location_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's running load after every shipment and delivery."""
    running_load = loads.compute_running_load(read_table(spark, data_dir, "order_log"))
    return running_load.select(
        "seq", "delivery_location", "status", col("level").alias("load_after")
    )


LOCATION_LOAD_SQL = """
WITH moves AS (
    SELECT delivery_location, list(seq ORDER BY seq) AS seqs, list(status ORDER BY seq) AS statuses,
        list([CASE status WHEN 'Shipped' THEN 1 ELSE -1 END::BIGINT] ORDER BY seq) AS steps
    FROM order_log WHERE status IN ('Shipped', 'Delivered') GROUP BY delivery_location)
SELECT unnest(seqs) AS seq, delivery_location, unnest(statuses) AS status,
    unnest(list_reduce(steps, lambda loads, step: loads || [greatest(loads[-1] + step[1], 0)], [0::BIGINT])[2:])
        AS load_after
FROM moves"""


def location_overloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals when a location had more than two orders in transit, which the dispatcher should prevent."""
    return loads.find_overload_intervals(read_table(spark, data_dir, "order_log"))


LOCATION_OVERLOADS_SQL = f"""
WITH moves AS (
    SELECT t.*, arrived_at, lag(load_after, 1, 0) OVER (PARTITION BY t.delivery_location ORDER BY seq) AS found
    FROM ({LOCATION_LOAD_SQL}) t JOIN order_log USING (seq)),
spells AS (
    SELECT *, count(*) FILTER (found <= 2) OVER (PARTITION BY delivery_location ORDER BY seq) AS spell_no
    FROM moves WHERE greatest(found, load_after) > 2)
SELECT delivery_location, spell_no, min(arrived_at) FILTER (found <= 2) AS started_at,
    min(arrived_at) FILTER (load_after <= 2) AS ended_at, max(load_after) AS peak_load,
    count(*) FILTER (status = 'Shipped') AS excess_shipments
FROM spells GROUP BY ALL"""


def dispatch_round(spark: SparkSession, data_dir: str, max_load: int = 4) -> DataFrame:
    """Dispatch orders to available couriers, write the decisions, and report why the remaining orders are waiting."""
    output_dir = new_work_folder(spark, "dispatch-pass")
    return dispatch.run_dispatch_pass(
        *read_tables(spark, data_dir, *_LOG_TABLES), output_dir, max_load
    )


def dispatch_max_load_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders that one dispatch pass would ship for each maximum load from 1 to 8."""
    return dispatch.sweep_max_loads(*read_tables(spark, data_dir, *_LOG_TABLES))


DISPATCH_MAX_LOAD_SWEEP_SQL = f"""
WITH locations AS (
    SELECT delivery_location IN (SELECT location FROM route_log) AS routed,
        count(*) FILTER (status = 'EggIsReady') AS ready, count(*) FILTER (status = 'Shipped') AS under_way
    FROM {LATEST_ORDERS} GROUP BY delivery_location),
slots AS (
    SELECT m::INTEGER AS max_load,
        (SELECT coalesce(sum(ready), 0)::BIGINT FROM locations WHERE NOT routed) AS no_route,
        (SELECT coalesce(sum(least(ready, greatest(m - under_way, 0))), 0)::BIGINT FROM locations WHERE routed)
            AS with_slot
    FROM range(1, 9) t(m))
SELECT *, (SELECT coalesce(sum(ready), 0)::BIGINT FROM locations WHERE routed) - with_slot AS without_slot,
    least(with_slot, {FREE_COURIER_COUNT}) AS shipped
FROM slots"""


def dispatch_backlog_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dispatch round in which each ready order would ship, given the available couriers."""
    return dispatch.assign_backlog_rounds(*read_tables(spark, data_dir, *_LOG_TABLES))


DISPATCH_BACKLOG_ROUNDS_SQL = f"""
WITH RECURSIVE backlog AS (SELECT id, delivery_location, seq FROM {LATEST_ORDERS} WHERE status = 'EggIsReady'),
outings AS (
    SELECT *, {FREE_COURIER_COUNT} AS pool, 0::BIGINT AS round_no, false AS taken
    FROM backlog WHERE delivery_location IN (SELECT location FROM route_log)
    UNION ALL
    SELECT id, delivery_location, seq, pool, round_no + 1, fits AND count(*) FILTER (fits) OVER (ORDER BY seq) <= pool
    FROM (
        SELECT *, row_number() OVER (PARTITION BY delivery_location ORDER BY seq) <= 2 AS fits
        FROM outings WHERE NOT taken AND pool > 0))
SELECT id, backlog.delivery_location, round_no FROM backlog LEFT JOIN (FROM outings WHERE taken) USING (id)"""
