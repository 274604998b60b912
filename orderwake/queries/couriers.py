"""Queries for courier activity and inconsistencies between the courier and order logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderwake.plans import couriers
from orderwake.queries.sql_terms import (
    LATEST_COURIERS,
    IS_FREE,
    LATEST_ORDERS,
    utc_date,
    millis_between,
)
from orderwake.sources.tables import read_table, read_tables

_TRIPS_SQL = """(
    WITH starts AS (
        SELECT DISTINCT ON (id) id, seq, bunny[1] AS bunny_name, event_time AS start_time
        FROM order_log WHERE status = 'Shipped' AND event_time IS NOT NULL AND bunny[1] IS NOT NULL ORDER BY seq)
    SELECT s.*, min(d.event_time) AS end_time
    FROM starts s JOIN order_log d ON d.id = s.id AND d.status = 'Delivered' AND d.event_time >= s.start_time
    GROUP BY ALL)"""


def courier_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips assigned to a courier who still had another trip in progress."""
    return couriers.find_double_bookings(read_table(spark, data_dir, "order_log"))


COURIER_DOUBLE_BOOKINGS_SQL = f"""
WITH trips AS {_TRIPS_SQL}
SELECT t.id, t.bunny_name, t.start_time, t.end_time, count(*) AS open_trips
FROM trips t JOIN trips e
    ON e.bunny_name = t.bunny_name AND (e.start_time, e.seq) < (t.start_time, t.seq) AND e.end_time > t.start_time
GROUP BY ALL"""


def fleet_demand_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the couriers used and the minimum needed per hour, for fleet sizing."""
    return couriers.compute_fleet_demand(read_table(spark, data_dir, "order_log"))


FLEET_DEMAND_SQL = f"""
WITH trips AS {_TRIPS_SQL},
crowds AS (
    SELECT t.*, count(*) FILTER ((e.start_time, e.seq) < (t.start_time, t.seq)) + 1 AS under_way
    FROM trips t LEFT JOIN trips e ON e.start_time <= t.start_time AND e.end_time > t.start_time GROUP BY ALL),
hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(start_time)), max(end_time), INTERVAL 1 HOUR)) AS period_start
    FROM trips)
SELECT period_start, count(*) FILTER (start_time >= period_start) AS trip_count,
    count(DISTINCT bunny_name) AS couriers_used,
    greatest(max(under_way) FILTER (start_time >= period_start), count(*) FILTER (start_time < period_start))
        AS couriers_needed
FROM hours JOIN crowds
    ON start_time < period_start + INTERVAL 1 HOUR AND (start_time >= period_start OR end_time > period_start)
GROUP BY ALL"""


def stranded_couriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find assigned couriers who have no order in transit to their location and should be released."""
    return couriers.stranded_couriers(
        *read_tables(spark, data_dir, "courier_log", "order_log")
    ).drop("event_time")


STRANDED_COURIERS_SQL = f"""
WITH cargo AS (SELECT bunny[1] AS carrier, delivery_location FROM {LATEST_ORDERS} WHERE status = 'Shipped')
SELECT bunny_name, location, arrived_at AS assigned_at,
    (SELECT count(*) FROM cargo WHERE carrier = bunny_name) AS orders_elsewhere
FROM {LATEST_COURIERS}
WHERE NOT {IS_FREE} AND NOT EXISTS (FROM cargo WHERE carrier = bunny_name AND delivery_location = location)"""


def shipments_without_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipments with no matching allocation in the courier log within one minute."""
    return couriers.find_unconfirmed_shipments(
        *read_tables(spark, data_dir, "order_log", "courier_log")
    )


SHIPMENTS_WITHOUT_ALLOCATION_SQL = f"""
SELECT s.seq, s.id, s.bunny[1] AS bunny_name, s.delivery_location,
    min(abs({millis_between("c.arrived_at", "s.arrived_at")})) AS nearest_gap_ms
FROM order_log s LEFT JOIN courier_log c ON c.bunny_name = s.bunny[1] AND c.location = s.delivery_location
WHERE s.status = 'Shipped' AND s.bunny[1] IS NOT NULL
GROUP BY ALL HAVING nearest_gap_ms IS NULL OR nearest_gap_ms > 60000"""


def courier_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of time each courier was assigned."""
    return couriers.compute_utilisation(read_table(spark, data_dir, "courier_log"))


COURIER_UTILISATION_SQL = f"""
WITH spans AS (
    SELECT bunny_name, NOT {IS_FREE} AS busy, lag({IS_FREE}, 1, true) OVER w AS was_free,
        coalesce(lead(arrived_at) OVER w, max(arrived_at) OVER ()) AS until,
        greatest({millis_between("arrived_at", "until")}, 0) AS span
    FROM courier_log WINDOW w AS (PARTITION BY bunny_name ORDER BY seq))
SELECT bunny_name, coalesce(sum(span) FILTER (busy), 0)::BIGINT AS busy_ms,
    coalesce(sum(span) FILTER (NOT busy), 0)::BIGINT AS free_ms, count(*) FILTER (busy AND was_free) AS outings,
    busy_ms / nullif(busy_ms + free_ms, 0) AS utilisation
FROM spans GROUP BY bunny_name"""


def courier_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten couriers per day by number of delivered orders."""
    return couriers.build_leaderboard(read_table(spark, data_dir, "order_log"))


COURIER_LEADERBOARD_SQL = f"""
WITH deliveries AS (
    SELECT DISTINCT ON (id) {utc_date("event_time")} AS delivery_date, bunny[1] AS bunny_name, distance
    FROM order_log WHERE status = 'Delivered' AND event_time IS NOT NULL AND bunny[1] IS NOT NULL ORDER BY seq)
SELECT delivery_date,
    (row_number() OVER (PARTITION BY delivery_date ORDER BY count(*) DESC, bunny_name))::INTEGER AS day_rank,
    bunny_name, count(*) AS delivered_orders, coalesce(sum(distance), 0)::BIGINT AS total_distance
FROM deliveries GROUP BY delivery_date, bunny_name QUALIFY day_rank <= 10"""
