"""Historical queries over the order log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderwake.plans import history
from orderwake.plans.exports import export_by_time
from orderwake.queries.sql_terms import STAGE
from orderwake.session import new_work_folder
from orderwake.sources.tables import read_table


def order_status_multiset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the status of every message for each order, including duplicates."""
    return history.collect_order_statuses(read_table(spark, data_dir, "order_log"))


ORDER_STATUS_MULTISET_SQL = """
SELECT id, list(status ORDER BY status) AS statuses, count(*) AS message_count FROM order_log GROUP BY id"""


def log_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the order log sorted by event time, with row numbers in that order."""
    exported_df = export_by_time(
        read_table(spark, data_dir, "order_log"), new_work_folder(spark, "log-by-time")
    )
    return exported_df.select("seq", "time_rank", "id", "event_time", "status")


LOG_BY_TIME_SQL = """
SELECT seq, row_number() OVER (ORDER BY event_time NULLS FIRST, seq) AS time_rank, id, event_time, status
FROM order_log"""


def order_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the state history of each order with validity intervals (SCD Type 2)."""
    return history.build_state_history(read_table(spark, data_dir, "order_log"))


ORDER_STATE_HISTORY_SQL = """
WITH changes AS (
    FROM order_log WINDOW w AS (PARTITION BY id ORDER BY seq)
    QUALIFY status IS DISTINCT FROM lag(status) OVER w OR delivery_location <> lag(delivery_location) OVER w)
SELECT id, (row_number() OVER v)::INTEGER AS version, status, delivery_location, arrived_at AS valid_from,
    lead(arrived_at) OVER v AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW v AS (PARTITION BY id ORDER BY seq)"""


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status transitions to detect skipped, repeated and reversed steps."""
    return history.count_status_transitions(read_table(spark, data_dir, "order_log"))


STATUS_TRANSITIONS_SQL = """
SELECT from_status, to_status, count(*) AS transition_count, count(DISTINCT id) AS order_count,
    CASE WHEN from_status IS NULL THEN to_status = 'New'
        ELSE [from_status, to_status] IN (['New', 'EggIsReady'], ['EggIsReady', 'Shipped'], ['Shipped', 'Delivered'])
    END AS is_expected
FROM (SELECT id, lag(status) OVER (PARTITION BY id ORDER BY seq) AS from_status, status AS to_status FROM order_log)
GROUP BY from_status, to_status"""


def fulfilment_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per stage at the end of each minute, for a time-series chart."""
    return history.build_fulfilment_timeline(read_table(spark, data_dir, "order_log"))


FULFILMENT_TIMELINE_SQL = f"""
WITH reigns AS (
    SELECT {STAGE} AS stage, date_trunc('minute', arrived_at) AS since, min(since) OVER later AS until FROM order_log
    WINDOW later AS (PARTITION BY id ORDER BY seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)),
moves AS (
    SELECT since AS minute_start, stage, 1 AS delta FROM reigns WHERE until IS NULL OR since < until
    UNION ALL SELECT until, stage, -1 FROM reigns WHERE since < until
    UNION ALL SELECT since, unnest(['Open', 'In Progress', 'Delivered']), 0 FROM reigns)
SELECT minute_start, stage AS order_status,
    (sum(sum(delta)) OVER (PARTITION BY stage ORDER BY minute_start))::BIGINT AS order_count
FROM moves GROUP BY minute_start, stage"""


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order and courier counts per status, both daily and overall."""
    return history.estimate_activity(read_table(spark, data_dir, "order_log"))
