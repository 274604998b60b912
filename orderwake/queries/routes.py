"""Queries over route history, street traffic and the street network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderwake.plans import routes
from orderwake.queries.sql_terms import LATEST_ROUTES, utc_date
from orderwake.sources.tables import read_table, read_tables

_SHIPMENT_ROUTES_SQL = """(
    SELECT s.*, r.route FROM order_log s
    LEFT JOIN route_log r ON r.location = s.delivery_location AND r.arrived_at <= s.arrived_at
    WHERE s.status = 'Shipped'
    QUALIFY row_number() OVER (PARTITION BY s.seq ORDER BY r.arrived_at DESC, r.seq DESC) = 1)"""


def shipment_distance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipments whose recorded distance does not match the route as of shipment time."""
    return routes.find_distance_mismatches(
        *read_tables(spark, data_dir, "order_log", "route_log")
    )


SHIPMENT_DISTANCE_AUDIT_SQL = f"""
SELECT seq, id, delivery_location, distance AS recorded_distance, len(route)::INTEGER AS route_distance,
    CASE WHEN route IS NULL THEN 'no_route' WHEN distance IS NULL THEN 'no_distance' ELSE 'mismatch' END AS problem
FROM {_SHIPMENT_ROUTES_SQL} WHERE (distance = len(route)) IS NOT TRUE"""


def street_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shipments routed through each street per day."""
    return routes.compute_street_traffic(
        *read_tables(spark, data_dir, "order_log", "route_log")
    )


STREET_TRAFFIC_SQL = f"""
SELECT {utc_date("arrived_at")} AS ship_date, street, count(DISTINCT id) AS shipment_count,
    count(DISTINCT delivery_location) AS location_count
FROM (SELECT *, unnest(route) AS street FROM (SELECT DISTINCT ON (id) * FROM {_SHIPMENT_ROUTES_SQL} ORDER BY seq))
WHERE street IS NOT NULL GROUP BY ALL"""


def shortest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many streets each route would save by taking the shortest path through the graph of all routes."""
    return routes.compute_route_savings(read_table(spark, data_dir, "route_log"))


SHORTEST_ROUTES_SQL = f"""
WITH RECURSIVE routes AS (FROM {LATEST_ROUTES}),
links AS (SELECT DISTINCT unnest(route[:-2]) AS street, unnest(route[2:]) AS next FROM routes),
depths(street, depth) USING KEY (street) AS (
    SELECT DISTINCT route[1], 1 FROM routes WHERE route[1] IS NOT NULL
    UNION ALL
    SELECT DISTINCT next, d.depth + 1 FROM depths d JOIN links USING (street)
    WHERE next NOT IN (SELECT street FROM recurring.depths))
SELECT location, len(route)::INTEGER AS distance, depth AS shortest_distance, distance - depth AS saving
FROM routes LEFT JOIN depths ON street = route[-1]"""
