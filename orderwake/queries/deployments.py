"""SQL deployments: statements that run as streaming jobs, and a catalog that persists across sessions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, get_json_object

from orderwake.operators.joins import union_by_name
from orderwake.plans.catalog import Catalog, declare_topics, list_view_records
from orderwake.queries.sql_terms import (
    COURIER_MESSAGES,
    ORDER_MESSAGES,
    ROUTE_MESSAGES,
    on_time_rows,
    compacted_messages,
    valid_messages,
)
from orderwake.queries.topics import TOPICS
from orderwake.queries.workspace import Workspace
from orderwake.schemas import (
    LONG,
    MESSAGE_SCHEMA,
    ORDER_INTAKE_SCHEMA,
    STRING,
    TIMESTAMP,
    schema,
)
from orderwake.session import materialise, run_concurrently, new_isolated_session
from orderwake.sources.messages import ORDER_FORMAT
from orderwake.sources.replay import halves
from orderwake.sources.stores import AppendLog, TableSpec
from orderwake.sources.tables import read_tables
from orderwake.sources.topics import open_topic
from orderwake.streaming.sql import start_sql_job
from orderwake.streaming.state_sql import start_state_feed, start_state_report

# Example Spark SQL reports, as a user would deploy them, and their output tables.
HOURLY_DELIVERIES_STATEMENT = """
SELECT window.start AS hour_start, deliveryLocation AS delivery_location, count(*) AS delivered_orders,
    sum(distance) AS total_distance
FROM orders_append WHERE status = 'Delivered' GROUP BY window(eventTime, '1 hour'), deliveryLocation"""
HOURLY_DELIVERIES_TABLE = TableSpec(
    schema(hour_start=TIMESTAMP, delivery_location=STRING),
    schema(delivered_orders=LONG, total_distance=LONG),
)

IN_TRANSIT_STATEMENT = """
SELECT deliveryLocation AS delivery_location, count(*) AS order_count, sum(distance) AS total_distance,
    min(eventTime) AS oldest_shipped_time
FROM orders WHERE status = 'Shipped' GROUP BY deliveryLocation"""
IN_TRANSIT_TABLE = TableSpec(
    schema(delivery_location=STRING),
    schema(order_count=LONG, total_distance=LONG, oldest_shipped_time=TIMESTAMP),
)

UNDELIVERED_STATEMENT = "SELECT id, deliveryLocation, eventTime, status, bunny FROM orders WHERE status <> 'Delivered'"


def hourly_deliveries_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy a SQL statement that counts deliveries per location and hour, with a one-second watermark."""
    workspace = Workspace(spark, data_dir, "hourly-deliveries")
    keys = HOURLY_DELIVERIES_TABLE.keys.names
    paths = workspace["order_messages"], workspace.output, workspace.checkpoint
    start_sql_job(
        spark,
        HOURLY_DELIVERIES_STATEMENT,
        ORDER_FORMAT.topic,
        *paths,
        keys,
        aside=workspace.aside,
    ).wait()
    return HOURLY_DELIVERIES_TABLE.at(spark, workspace.output).read()


HOURLY_DELIVERIES_SQL = f"""
SELECT date_trunc('hour', event_time) AS hour_start, deliveryLocation AS delivery_location,
    count(*) AS delivered_orders, coalesce(sum(distance), 0)::BIGINT AS total_distance
FROM {on_time_rows(valid_messages(ORDER_MESSAGES))} WHERE status = 'Delivered' GROUP BY ALL"""


def current_state_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy a SQL statement that maintains the count and total distance of in-transit orders per location."""
    workspace = Workspace(spark, data_dir, "in-transit")
    options = {
        "orders": workspace["order_messages"],
        "scope": ["deliveryLocation"],
        "aside": workspace.aside,
    }
    start_state_report(
        spark,
        IN_TRANSIT_STATEMENT,
        workspace.output,
        IN_TRANSIT_TABLE.keys.names,
        workspace.checkpoint,
        **options,
    ).wait()
    return IN_TRANSIT_TABLE.at(spark, workspace.output).read()


IN_TRANSIT_SQL = f"""
SELECT deliveryLocation AS delivery_location, count(*) AS order_count,
    coalesce(sum(distance), 0)::BIGINT AS total_distance, min(event_time) AS oldest_shipped_time
FROM {compacted_messages(ORDER_MESSAGES, "id")} WHERE status = 'Shipped' GROUP BY ALL"""


def sql_to_topic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy a SQL statement that publishes the undelivered orders to a keyed topic, and read that topic back."""
    workspace = Workspace(spark, data_dir, "undelivered-feed")
    options = {
        "orders": workspace["order_messages"],
        "scope": ["id"],
        "aside": workspace.aside,
    }
    start_state_feed(
        spark,
        UNDELIVERED_STATEMENT,
        workspace.output,
        ["id"],
        workspace.checkpoint,
        **options,
    ).wait()
    published = ORDER_FORMAT.decode(open_topic(spark, workspace.output).read())
    keyed = published.withColumn("key_id", get_json_object("msg_key", "$.id"))
    return ORDER_FORMAT.current(keyed, "key_id").select(
        "key_id", *ORDER_INTAKE_SCHEMA.names
    )


UNDELIVERED_ORDERS_SQL = f"""
SELECT id AS key_id, id, deliveryLocation AS delivery_location, event_time, status, bunny
FROM {compacted_messages(ORDER_MESSAGES, "id")} WHERE status <> 'Delivered'"""


def lasting_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register half-loaded topics in a persistent catalog, append the rest, and read them from a new session.

    Return each record's row count and maximum ``seq`` as read by each of the two sessions.
    """
    workspace = Workspace(spark, data_dir, "catalog")
    topic_logs = [
        AppendLog(spark, workspace.path(name), MESSAGE_SCHEMA) for name in TOPICS
    ]
    topic_batches = run_concurrently(
        spark,
        *[partial(halves, topic) for topic in read_tables(spark, data_dir, *TOPICS)],
    )

    def append_batch(index: int) -> None:
        run_concurrently(
            spark,
            *[
                partial(log.append, batches[index])
                for log, batches in zip(topic_logs, topic_batches, strict=True)
            ],
        )

    append_batch(0)
    declare_topics(
        first_session := new_isolated_session(spark),
        *[log.path for log in topic_logs],
        catalog=workspace.output,
    )
    before = materialise(
        list_view_records(first_session).withColumnRenamed("seq", "before")
    )
    append_batch(1)
    Catalog(second_session := new_isolated_session(spark), workspace.output).open()
    after = list_view_records(second_session).withColumnRenamed("seq", "after")

    by_record = union_by_name(after, before).groupBy("table_name", "record_key")
    counts = [
        count(snapshot).alias(f"rows_{snapshot}") for snapshot in ("before", "after")
    ]
    return by_record.agg(
        *counts,
        *[F.max(snapshot).alias(f"seq_{snapshot}") for snapshot in ("before", "after")],
    )


def _view_snapshots_sql(view: str, key: str, decoded: str, topic: str) -> str:
    first_half_seqs = f"(SELECT seq FROM {topic} QUALIFY 2 * row_number() OVER (ORDER BY seq) <= count(*) OVER ())"
    before_sql, after_sql = (
        (
            valid_messages(messages)
            if view == "orders_append"
            else compacted_messages(messages, key)
        )
        for messages in (f"(FROM {decoded} WHERE seq IN {first_half_seqs})", decoded)
    )
    return f"SELECT '{view}', {key}, seq, NULL FROM {before_sql} UNION ALL SELECT '{view}', {key}, NULL, seq FROM {after_sql}"


CATALOG_SNAPSHOTS_SQL = f"""
WITH readings(table_name, record_key, early, late) AS (
    {_view_snapshots_sql("orders_append", "id", ORDER_MESSAGES, "order_messages")}
    UNION ALL {_view_snapshots_sql("orders", "id", ORDER_MESSAGES, "order_messages")}
    UNION ALL {_view_snapshots_sql("bunny_location", "bunnyName", COURIER_MESSAGES, "courier_messages")}
    UNION ALL {_view_snapshots_sql("location_route", "location", ROUTE_MESSAGES, "route_messages")})
SELECT table_name, record_key, count(early) AS rows_before, count(late) AS rows_after, max(early) AS seq_before,
    max(late) AS seq_after
FROM readings GROUP BY ALL"""
