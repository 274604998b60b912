"""Streaming, rebuild and repair jobs for the five monitoring reports, plus a custom count report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderwake.plans import reports
from orderwake.plans.reports import (
    ASSIGNMENT_REPORT,
    DURATION_REPORT,
    FULFILMENT_REPORT,
    PER_COURIER_REPORT,
    UNDELIVERED_REPORT,
)
from orderwake.queries.sql_terms import (
    COURIER_MESSAGES,
    LATEST_COURIERS,
    ORDER_MESSAGES,
    LATEST_ORDERS,
    COURIER_LOCATION,
    STAGE,
    duration_report,
    on_time_rows,
    compacted_messages,
    valid_messages,
)
from orderwake.queries.topics import DECODED_ORDERS_SQL
from orderwake.queries.workspace import Workspace
from orderwake.sources.messages import ORDER_FORMAT
from orderwake.sources.tables import read_table, read_tables
from orderwake.streaming import reports as live
from orderwake.streaming.durations import start_duration_report
from orderwake.streaming.ingest import start_ingest


def fulfilment_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order log into the report of open, in-progress and delivered orders."""
    workspace = Workspace(spark, data_dir, "fulfilment-report")
    live.start_fulfilment_report(
        spark, workspace["order_log"], workspace.output, workspace.checkpoint
    ).wait()
    return (
        FULFILMENT_REPORT.open(spark, workspace.output)
        .read()
        .drop(FULFILMENT_REPORT.stamp)
    )


FULFILMENT_REPORT_SQL = f"SELECT {STAGE} AS order_status, count(*) AS order_count FROM {LATEST_ORDERS} GROUP BY 1"


def undelivered_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order log into the report of undelivered orders per location."""
    workspace = Workspace(spark, data_dir, "undelivered-report")
    live.start_undelivered_report(
        spark, workspace["order_log"], workspace.output, workspace.checkpoint
    ).wait()
    return (
        UNDELIVERED_REPORT.open(spark, workspace.output)
        .read()
        .drop(UNDELIVERED_REPORT.stamp)
    )


UNDELIVERED_REPORT_SQL = f"""
SELECT delivery_location, count(*) AS order_count FROM {LATEST_ORDERS} WHERE status <> 'Delivered' GROUP BY 1"""


def courier_assignment_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the courier log into the report of couriers per location."""
    workspace = Workspace(spark, data_dir, "assignment-report")
    live.start_assignment_report(
        spark, workspace["courier_log"], workspace.output, workspace.checkpoint
    ).wait()
    return ASSIGNMENT_REPORT.open(spark, workspace.output).read()


ASSIGNMENT_REPORT_SQL = f"""
SELECT {COURIER_LOCATION} AS current_location, count(*) AS bunnies_count FROM {LATEST_COURIERS} GROUP BY 1"""


def delivered_per_courier_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order log into the report of deliveries per courier."""
    workspace = Workspace(spark, data_dir, "deliveries-report")
    live.start_deliveries_report(
        spark,
        workspace["order_log"],
        workspace.output,
        workspace.checkpoint,
        workspace.aside,
    ).wait()
    return PER_COURIER_REPORT.open(spark, workspace.output).read()


DELIVERIES_REPORT_SQL = """
SELECT bunny[1] AS bunny_name, count(*) AS delivered_orders
FROM order_log WHERE status = 'Delivered' AND bunny[1] IS NOT NULL GROUP BY 1"""


def delivery_duration_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order log into the report of delivery durations under five minutes."""
    workspace = Workspace(spark, data_dir, "duration-report")
    start_duration_report(
        spark, workspace["order_log"], workspace.output, workspace.checkpoint
    ).wait()
    return DURATION_REPORT.open(spark, workspace.output).read()


DURATION_REPORT_SQL = f"SELECT * FROM {duration_report(on_time_rows('order_log'))}"


def duration_report_from_topic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the raw order topic into a log, then stream that log into the duration report in a second job."""
    workspace = Workspace(spark, data_dir, "topic-duration-report")
    log_path = workspace.path("log")
    start_ingest(
        spark,
        ORDER_FORMAT.topic,
        workspace["order_messages"],
        log_path,
        f"{workspace.checkpoint}/ingest",
        workspace.aside,
    ).wait()
    start_duration_report(
        spark, log_path, workspace.output, f"{workspace.checkpoint}/report"
    ).wait()
    return DURATION_REPORT.open(spark, workspace.output).read()


TOPIC_DURATION_REPORT_SQL = f"WITH log AS ({DECODED_ORDERS_SQL}) SELECT * FROM {duration_report(on_time_rows('log'))}"


def duration_report_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming duration report, correct it for dropped late rows, and return the corrections."""
    workspace = Workspace(spark, data_dir, "duration-repair")
    start_duration_report(
        spark, workspace["order_log"], workspace.output, workspace.checkpoint
    ).wait()
    return reports.repair_duration_report(
        read_table(spark, data_dir, "order_log"), workspace.output
    )


DURATION_CORRECTIONS_SQL = f"""
SELECT order_id,
    CASE WHEN live.location IS NULL THEN 'insert' WHEN whole.location IS NULL THEN 'delete' ELSE 'update' END AS action,
    whole.location, whole.duration_seconds, whole.delivery_timestamp
FROM {duration_report("order_log")} whole FULL JOIN {duration_report(on_time_rows("order_log"))} live USING (order_id)
WHERE (whole.location, whole.duration_seconds, whole.delivery_timestamp)
    IS DISTINCT FROM (live.location, live.duration_seconds, live.delivery_timestamp)"""


def report_reset_rebuild_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the five report tables, rebuild them from the full logs, and return their rows."""
    reports_dir = Workspace(spark, data_dir, "rebuilt-reports").output
    reports.reset_reports(spark, reports_dir)
    reports.rebuild_reports(
        *read_tables(spark, data_dir, "order_log", "courier_log"), reports_dir
    )
    return reports.read_report_rows(spark, reports_dir)


REBUILT_REPORTS_SQL = f"""
SELECT 'fulfilment' AS report, order_status AS report_key, order_count AS amount FROM ({FULFILMENT_REPORT_SQL})
UNION ALL SELECT 'undelivered', * FROM ({UNDELIVERED_REPORT_SQL})
UNION ALL SELECT 'assignment', * FROM ({ASSIGNMENT_REPORT_SQL})
UNION ALL SELECT 'per_courier', * FROM ({DELIVERIES_REPORT_SQL})
UNION ALL SELECT 'duration', order_id, duration_seconds FROM {duration_report("order_log")}"""


def monitoring_from_topics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw order and courier topics into the four count reports, and return their rows."""
    workspace = Workspace(spark, data_dir, "monitoring")
    topic_paths = workspace["order_messages"], workspace["courier_messages"]
    live.start_monitoring(
        spark, *topic_paths, workspace.output, workspace.checkpoint, workspace.aside
    ).wait()
    return reports.read_report_rows(spark, workspace.output, reports.COUNT_REPORTS)


MONITORED_REPORTS_SQL = f"""
WITH orders_now AS {compacted_messages(ORDER_MESSAGES, "id")}
SELECT 'fulfilment' AS report, {STAGE} AS report_key, count(*) AS amount FROM orders_now GROUP BY 2
UNION ALL SELECT 'undelivered', deliveryLocation, count(*) FROM orders_now WHERE status <> 'Delivered' GROUP BY 2
UNION ALL SELECT 'assignment', {COURIER_LOCATION}, count(*) FROM {compacted_messages(COURIER_MESSAGES, "bunnyName")} GROUP BY 2
UNION ALL SELECT 'per_courier', bunny[1], count(*) FROM {valid_messages(ORDER_MESSAGES)}
    WHERE status = 'Delivered' AND bunny[1] IS NOT NULL GROUP BY 2"""


def status_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw order topic into current order counts per status, distinguishing waiting from shipped orders."""
    workspace = Workspace(spark, data_dir, "status-report")
    paths = (
        workspace["order_messages"],
        workspace.output,
        workspace.checkpoint,
        workspace.aside,
    )
    live.start_count_report(spark, ORDER_FORMAT.topic, "status", *paths).wait()
    return (
        reports.build_custom_count_report("status")
        .open(spark, workspace.output)
        .read()
        .toDF("status", "order_count")
    )


STATUS_REPORT_SQL = f"SELECT status, count(*) AS order_count FROM {compacted_messages(ORDER_MESSAGES, 'id')} GROUP BY status"
