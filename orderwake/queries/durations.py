"""Queries for order stage and delivery durations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderwake.functions.times import MINUTE
from orderwake.plans import durations
from orderwake.queries.sql_terms import matches, millis_between
from orderwake.sources.tables import read_table

DELIVERY_DURATIONS_SQL = f"""(
    SELECT id, delivery_location AS location, bunny[1] AS bunny_name, event_time AS end_time,
        {millis_between("start_time", "event_time")} AS duration_ms
    FROM (SELECT id, min(event_time) AS start_time FROM order_log WHERE status = 'New' GROUP BY id)
    JOIN (SELECT DISTINCT ON (id) * FROM order_log WHERE status = 'Delivered' ORDER BY event_time, seq) USING (id)
    WHERE event_time >= start_time)"""


def delivery_matches_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uninterrupted New-to-Delivered event sequences that complete in under 15 minutes."""
    return durations.find_delivery_matches(
        read_table(spark, data_dir, "order_log"), 15 * MINUTE
    )


DELIVERY_MATCHES_15M_SQL = f"SELECT * FROM {matches('order_log', 15)}"


def unmatched_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find New messages that produced no row in the duration report, with the reason for each."""
    return durations.find_unmatched_starts(read_table(spark, data_dir, "order_log"))


UNMATCHED_STARTS_SQL = """
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY event_time, seq) AS n,
        count(*) OVER (PARTITION BY id) AS total
    FROM order_log WHERE event_time IS NOT NULL),
starts AS (
    SELECT *, (SELECT min(n) FROM placed e WHERE e.id = s.id AND e.n > s.n AND status NOT IN ('EggIsReady', 'Shipped'))
        AS end_n
    FROM placed s WHERE status = 'New')
SELECT s.seq, s.id, s.event_time AS start_time,
    CASE WHEN e.n IS NULL THEN 'open' WHEN e.status = 'Delivered' THEN 'too_slow' WHEN e.status = 'New' THEN 'restarted'
        ELSE 'broken' END AS reason,
    l.status AS last_status
FROM starts s
LEFT JOIN placed e ON e.id = s.id AND e.n = s.end_n
JOIN placed l ON l.id = s.id AND l.n = coalesce(s.end_n - 1, s.total)
WHERE (e.status = 'Delivered' AND e.event_time < s.event_time + INTERVAL 5 MINUTE) IS NOT TRUE"""


def delivery_time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest delivery timestamps."""
    return durations.delivery_time_bounds(read_table(spark, data_dir, "order_log"))


DELIVERY_TIME_BOUNDS_SQL = """
SELECT min(event_time) AS first_delivery, max(event_time) AS last_delivery FROM order_log WHERE status = 'Delivered'"""


def order_stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's production, waiting and trip durations."""
    return durations.compute_stage_durations(read_table(spark, data_dir, "order_log"))


ORDER_STAGE_DURATIONS_SQL = f"""
SELECT id,
    min(event_time) FILTER (status = 'New') AS new_time,
    min(event_time) FILTER (status = 'EggIsReady') AS ready_time,
    min(event_time) FILTER (status = 'Shipped') AS shipped_time,
    min(event_time) FILTER (status = 'Delivered') AS delivered_time,
    {millis_between("new_time", "ready_time")} AS production_ms,
    {millis_between("ready_time", "shipped_time")} AS waiting_ms,
    {millis_between("shipped_time", "delivered_time")} AS trip_ms
FROM order_log GROUP BY id"""


def delivery_duration_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact delivery duration statistics per location."""
    return durations.compute_duration_statistics(
        read_table(spark, data_dir, "order_log")
    )


DELIVERY_DURATION_BY_LOCATION_SQL = f"""
SELECT location, count(*) AS order_count, count(*) FILTER (duration_ms < 300000) AS within_5m_count,
    avg(duration_ms) AS mean_ms,
    list(duration_ms ORDER BY duration_ms)[ceil(count(*) / 2)::BIGINT] AS median_ms,
    list(duration_ms ORDER BY duration_ms)[ceil(95 * count(*) / 100)::BIGINT] AS p95_ms,
    max(duration_ms) AS max_ms
FROM {DELIVERY_DURATIONS_SQL} GROUP BY location"""


def slowest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three slowest deliveries per location."""
    return durations.slowest_deliveries(read_table(spark, data_dir, "order_log"))


SLOWEST_DELIVERIES_SQL = f"""
SELECT location, (row_number() OVER (PARTITION BY location ORDER BY duration_ms DESC, id))::INTEGER AS slow_rank,
    id, bunny_name, duration_ms
FROM {DELIVERY_DURATIONS_SQL} QUALIFY slow_rank <= 3"""


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile delivery durations, per day and for the whole log."""
    return durations.approx_duration_quantiles(read_table(spark, data_dir, "order_log"))
