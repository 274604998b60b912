"""Recovery queries for stalled orders and stranded couriers, each publishing its messages to a new topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderwake.plans import recovery
from orderwake.queries.couriers import STRANDED_COURIERS_SQL
from orderwake.queries.sql_terms import LATEST_COURIERS, courier_message, order_message
from orderwake.session import new_work_folder
from orderwake.sources.tables import read_table, read_tables


def stalled_order_resend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resend the New and Shipped messages of orders that have not advanced for at least five minutes."""
    resent_df = recovery.resend_orders(
        read_table(spark, data_dir, "order_log"),
        new_work_folder(spark, "resent-orders"),
    )
    return resent_df.select("msg_key", "msg_value")


RESENT_ORDERS_SQL = f"""
WITH unanswered AS (
    SELECT DISTINCT ON (id) * FROM order_log o
    WHERE status IN ('New', 'Shipped') AND NOT EXISTS (
        FROM order_log other
        WHERE other.id = o.id AND other.status <> 'New'
            AND (o.status = 'New' OR other.status NOT IN ('EggIsReady', 'Shipped')))
    ORDER BY seq DESC)
SELECT {order_message("coalesce(event_time, arrived_at)")}
FROM unanswered WHERE arrived_at + INTERVAL 5 MINUTE <= (SELECT max(arrived_at) FROM order_log)"""


def stranded_courier_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release couriers assigned to a location for at least five minutes with no order to deliver there."""
    logs = read_tables(spark, data_dir, "courier_log", "order_log")
    return recovery.release_couriers(
        *logs, new_work_folder(spark, "released-couriers")
    ).select("msg_key", "msg_value")


RELEASED_COURIERS_SQL = f"""
SELECT {courier_message("coalesce(event_time, assigned_at)")}
FROM (
    SELECT bunny_name, '' AS location, event_time, assigned_at
    FROM ({STRANDED_COURIERS_SQL}) JOIN {LATEST_COURIERS} USING (bunny_name))
WHERE assigned_at + INTERVAL 5 MINUTE <= (SELECT max(arrived_at) FROM courier_log)"""
