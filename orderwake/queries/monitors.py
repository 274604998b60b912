"""Streaming metrics, windowed aggregations and alerts over the logs, each run until its input is exhausted."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderwake.queries.dispatch import LOCATION_LOAD_SQL
from orderwake.queries.sql_terms import STAGE, with_watermark
from orderwake.queries.workspace import Workspace
from orderwake.sources.stores import AppendLog, TableSpec
from orderwake.streaming import alerts, monitors, routing, windows
from orderwake.streaming.runtime import Job

_WINDOW_START = "time_bucket(INTERVAL 5 SECOND, arrived_at)"


def stream_log_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per status."""
    return _run_job_and_read_output(
        spark, data_dir, monitors.start_status_counts, monitors.STATUS_COUNTS
    )


STATUS_COUNTS_SQL = (
    "SELECT status, count(*) AS message_count FROM order_log GROUP BY status"
)


def stream_status_changes_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per order."""
    return _run_job_and_read_output(
        spark, data_dir, monitors.start_order_counts, monitors.ORDER_COUNTS
    )


ORDER_COUNTS_SQL = "SELECT id, count(*) AS order_statuses FROM order_log GROUP BY id"


def stream_fulfilment_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changelog of stage deltas that underlies the fulfilment report."""
    workspace = Workspace(spark, data_dir, "stage-deltas")
    monitors.start_stage_deltas(
        spark, workspace["order_log"], workspace.output, workspace.checkpoint
    ).wait()
    return AppendLog(spark, workspace.output, monitors.STAGE_DELTAS).read()


STAGE_DELTAS_SQL = f"""
WITH moves AS (
    SELECT seq, id, {STAGE} AS stage, lag(stage) OVER (PARTITION BY id ORDER BY seq) AS left_stage
    FROM order_log QUALIFY stage IS DISTINCT FROM left_stage)
SELECT seq, 1 AS delta, id, stage FROM moves
UNION ALL SELECT seq, -1, id, left_stage FROM moves WHERE left_stage IS NOT NULL"""


def stream_factory_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group New orders into five-second production batches."""
    return _run_job_and_read_output(
        spark, data_dir, windows.start_factory_batches, windows.FACTORY_BATCHES
    )


FACTORY_BATCHES_SQL = f"""
SELECT window_start, window_start + INTERVAL 5 SECOND AS window_end, count(*) AS order_count,
    list(id ORDER BY seq) AS ids
FROM (SELECT *, {_WINDOW_START} AS window_start FROM order_log WHERE status = 'New') GROUP BY window_start"""


def stream_delivery_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate Shipped orders into five-second delivery batches per location."""
    return _run_job_and_read_output(
        spark, data_dir, windows.start_delivery_batches, windows.DELIVERY_BATCHES
    )


DELIVERY_BATCHES_SQL = f"""
SELECT {_WINDOW_START} AS window_start, delivery_location, count(*) AS order_count,
    coalesce(sum(distance), 0)::BIGINT AS total_distance
FROM order_log WHERE status = 'Shipped' GROUP BY ALL"""


def stream_status_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late status changes per one-minute event-time window."""
    return _run_job_and_read_output(
        spark, data_dir, windows.start_throughput, windows.THROUGHPUT
    )


THROUGHPUT_SQL = f"""
SELECT date_trunc('minute', event_time) AS minute_start, status, count(*) FILTER (NOT is_late) AS on_time_count,
    count(*) FILTER (is_late) AS late_count
FROM {with_watermark("order_log", "1 SECOND")} GROUP BY ALL"""


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order and courier rows that arrived behind their watermark."""
    workspace = Workspace(spark, data_dir, "late-rows")
    windows.start_late_rows(
        spark,
        workspace["order_log"],
        workspace["courier_log"],
        workspace.output,
        workspace.checkpoint,
    ).wait()
    return AppendLog(spark, workspace.output, windows.LATE_ROWS).read()


LATE_ROWS_SQL = f"""
SELECT 'order' AS topic, seq, id AS record_key, event_time, watermark
FROM {with_watermark("order_log", "1 SECOND")} WHERE is_late
UNION ALL SELECT 'courier', seq, bunny_name, event_time, watermark
FROM {with_watermark("courier_log", "1 MINUTE")} WHERE is_late"""


def stream_overdue_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that were not delivered within five minutes of their arrival."""
    return _run_job_and_read_output(
        spark, data_dir, alerts.start_overdue_alerts, alerts.ALERTS
    )


OVERDUE_ORDERS_SQL = """
SELECT id, delivery_location, arrived_at + INTERVAL 5 MINUTE AS deadline, delivered_at
FROM (SELECT DISTINCT ON (id) * FROM order_log WHERE status = 'New' ORDER BY arrived_at, seq)
LEFT JOIN (SELECT id, min(arrived_at) AS delivered_at FROM order_log WHERE status = 'Delivered' GROUP BY id) USING (id)
WHERE (delivered_at < deadline) IS NOT TRUE AND deadline <= (SELECT max(arrived_at) FROM order_log)"""


def stream_route_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each EggIsReady message to a route, either immediately or on retry once one is available."""
    workspace = Workspace(spark, data_dir, "route-matching")
    routing.start_route_matching(
        spark,
        workspace["order_log"],
        workspace["route_log"],
        workspace.output,
        workspace.checkpoint,
    ).wait()
    return routing.ROUTED_ORDERS.at(spark, workspace.output).read().drop("arrived_at")


ROUTED_ORDERS_SQL = """
WITH versions AS (SELECT *, row_number() OVER (PARTITION BY location ORDER BY arrived_at, seq) AS n FROM route_log)
SELECT o.seq, o.id, o.delivery_location,
    CASE WHEN n IS NULL THEN 'waiting' WHEN r.arrived_at <= o.arrived_at THEN 'at_once' ELSE 'retried' END AS outcome,
    CASE outcome WHEN 'at_once' THEN o.arrived_at ELSE r.arrived_at END AS routed_at,
    r.seq AS route_seq, len(route)::INTEGER AS distance
FROM order_log o LEFT JOIN versions r ON r.location = o.delivery_location
WHERE o.status = 'EggIsReady'
QUALIFY row_number() OVER (PARTITION BY o.seq ORDER BY CASE outcome WHEN 'at_once' THEN -n ELSE n END) = 1"""


def stream_location_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current and peak load per location, with counts of over-limit shipments and deliveries at zero load."""
    return _run_job_and_read_output(
        spark, data_dir, monitors.start_location_loads, monitors.LOCATION_LOADS
    )


LOAD_METRICS_SQL = f"""
SELECT delivery_location, arg_max(load_after, seq) AS current_load, max(load_after) AS peak_load,
    count(*) FILTER (status = 'Shipped' AND found >= 2) AS over_limit_count,
    count(*) FILTER (status = 'Delivered' AND found = 0) AS ignored_count
FROM (
    SELECT *, lag(load_after, 1, 0) OVER (PARTITION BY delivery_location ORDER BY seq) AS found
    FROM ({LOCATION_LOAD_SQL}))
GROUP BY delivery_location"""


def stream_hot_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations that account for at least 1% of New messages."""
    return _run_job_and_read_output(
        spark, data_dir, monitors.start_hot_locations, monitors.HOT_LOCATIONS
    )


def _run_job_and_read_output(
    spark: SparkSession, data_dir: str, start_job: Callable[..., Job], layout: TableSpec
) -> DataFrame:
    workspace = Workspace(spark, data_dir, "monitor")
    start_job(
        spark, workspace["order_log"], workspace.output, workspace.checkpoint
    ).wait()
    return layout.at(spark, workspace.output).read()
