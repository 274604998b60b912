"""Queries that decode, encode and validate topic messages, and read topics as tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from orderwake.operators.joins import union_by_name
from orderwake.plans import catalog, exports, quality
from orderwake.queries.sql_terms import (
    COURIER_MESSAGES,
    IS_FREE,
    KNOWN_STATUSES,
    ORDER_MESSAGES,
    ROUTE_MESSAGES,
    courier_message,
    json_fields,
    json_text,
    order_message,
    compacted_messages,
    valid_messages,
    with_watermark,
)
from orderwake.queries.workspace import Workspace
from orderwake.schemas import ORDER_LOG_SCHEMA
from orderwake.session import run_concurrently
from orderwake.sources import messages
from orderwake.sources.messages import (
    COURIER_FORMAT,
    ORDER_FORMAT,
    REJECTS_SCHEMA,
    ROUTE_FORMAT,
)
from orderwake.sources.replay import equal_width_boundaries, split_by_boundaries
from orderwake.sources.stores import AppendLog
from orderwake.sources.tables import read_table, table_path
from orderwake.sources.topics import open_topic
from orderwake.streaming import ingest
from orderwake.streaming.runtime import start_all

TOPICS = {
    "order_messages": ORDER_FORMAT,
    "courier_messages": COURIER_FORMAT,
    "route_messages": ROUTE_FORMAT,
}


def catalog_setup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the topics as SQL views, and count the rows and distinct keys of each."""
    catalog.declare_topics(spark, *[table_path(data_dir, name) for name in TOPICS])
    return catalog.get_view_counts(spark)


CATALOG_SIZES_SQL = f"""
SELECT 'orders_append' AS table_name, count(*) AS row_count, count(DISTINCT id) AS key_count
FROM {valid_messages(ORDER_MESSAGES)}
UNION ALL SELECT 'orders', count(*), count(DISTINCT id) FROM {compacted_messages(ORDER_MESSAGES, "id")}
UNION ALL SELECT 'bunny_location', count(*), count(DISTINCT bunnyName) FROM {compacted_messages(COURIER_MESSAGES, "bunnyName")}
UNION ALL SELECT 'location_route', count(*), count(DISTINCT location) FROM {compacted_messages(ROUTE_MESSAGES, "location")}"""


def order_topic_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the order topic into a typed log."""
    workspace = Workspace(spark, data_dir, "order-ingest")
    ingest.start_ingest(
        spark,
        ORDER_FORMAT.topic,
        workspace["order_messages"],
        workspace.output,
        workspace.checkpoint,
        workspace.aside,
    ).wait()
    return AppendLog(spark, workspace.output, ORDER_LOG_SCHEMA).read()


DECODED_ORDERS_SQL = f"""
SELECT seq, arrived_at, id, deliveryLocation AS delivery_location, event_time, status, bunny,
    coalesce(distance, 0) AS distance
FROM {valid_messages(ORDER_MESSAGES)}"""


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages from all three topics, and return them with their rejection reasons."""
    rejected_dfs = [
        messages.get_rejected_messages(fmt.decode(_read_topic(spark, data_dir, name)))
        for name, fmt in TOPICS.items()
    ]
    quarantine = AppendLog(
        spark, Workspace(spark, data_dir, "rejects").aside, REJECTS_SCHEMA
    )
    return quarantine.append(union_by_name(*rejected_dfs)).select(
        "topic", "seq", "reason"
    )


MESSAGE_REJECTS_SQL = f"""
SELECT * FROM (
    SELECT 'order' AS topic, seq, reason FROM {ORDER_MESSAGES}
    UNION ALL SELECT 'courier', seq, reason FROM {COURIER_MESSAGES}
    UNION ALL SELECT 'route', seq, reason FROM {ROUTE_MESSAGES})
WHERE reason IS NOT NULL"""


def message_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid messages in all three topics whose message key does not match the record key in their payload."""
    return union_by_name(
        *[
            quality.find_key_mismatches(_read_topic(spark, data_dir, name), fmt)
            for name, fmt in TOPICS.items()
        ]
    )


MESSAGE_KEY_AUDIT_SQL = f"""
WITH sent AS (
    SELECT 'order' AS topic, seq, id AS value_key, 'id' AS field, msg_key FROM {valid_messages(ORDER_MESSAGES)}
    UNION ALL SELECT 'courier', seq, bunnyName, 'bunnyName', msg_key FROM {valid_messages(COURIER_MESSAGES)}
    UNION ALL SELECT 'route', seq, location, 'location', msg_key FROM {valid_messages(ROUTE_MESSAGES)})
SELECT topic, seq, value_key, {json_text("fields[field]")} AS sent_key,
    CASE WHEN msg_key IS NULL THEN 'no_key' WHEN sent_key IS NULL THEN 'bad_key' ELSE 'other_key' END AS problem
FROM (SELECT *, {json_fields("msg_key")} AS fields FROM sent) WHERE sent_key IS DISTINCT FROM value_key"""


def order_message_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the order log to a topic."""
    workspace = Workspace(spark, data_dir, "order-messages")
    return exports.republish_orders(
        read_table(spark, data_dir, "order_log"), workspace.output, workspace.aside
    ).drop("arrived_at")


ENCODED_ORDERS_SQL = f"""
SELECT seq, {order_message()} FROM order_log WHERE event_time IS NOT NULL AND status IN {KNOWN_STATUSES}"""


def courier_message_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the courier log to a topic."""
    workspace = Workspace(spark, data_dir, "courier-messages")
    published_df = exports.republish_couriers(
        read_table(spark, data_dir, "courier_log"), workspace.output, workspace.aside
    )
    return published_df.drop("arrived_at")


ENCODED_COURIERS_SQL = (
    f"SELECT seq, {courier_message()} FROM courier_log WHERE event_time IS NOT NULL"
)


def reference_events_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the courier and route topics into one DataFrame of typed events."""
    couriers_df = _read_topic(spark, data_dir, "courier_messages")
    routes_df = _read_topic(spark, data_dir, "route_messages")
    return messages.union_reference_events(couriers_df, routes_df)


REFERENCE_EVENTS_SQL = f"""
SELECT 'courier' AS kind, seq, arrived_at, bunnyName AS bunny_name, location, event_time FROM {valid_messages(COURIER_MESSAGES)}
UNION ALL BY NAME SELECT 'route' AS kind, seq, arrived_at, location, route FROM {valid_messages(ROUTE_MESSAGES)}"""


def stream_orders_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the order topic into a keyed table of current orders."""
    workspace = Workspace(spark, data_dir, "orders-table")
    ingest.start_orders_table(
        spark,
        workspace["order_messages"],
        workspace.output,
        workspace.checkpoint,
        workspace.aside,
    ).wait()
    orders_df = ingest.TopicTable(spark, workspace.output, ORDER_FORMAT).read()
    return orders_df.select(
        "id", "seq", "delivery_location", "event_time", "status", "bunny"
    )


ORDERS_TABLE_SQL = f"""
SELECT id, seq, deliveryLocation AS delivery_location, event_time, status, bunny
FROM {compacted_messages(ORDER_MESSAGES, "id")}"""


def stream_reference_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the courier and route topics into the dispatcher's two lookup tables."""
    workspace = Workspace(spark, data_dir, "lookups")
    topic_paths = workspace["courier_messages"], workspace["route_messages"]
    ingest.start_lookups(
        spark, *topic_paths, workspace.output, workspace.checkpoint, workspace.aside
    ).wait()
    return ingest.Lookups(spark, workspace.output).entries()


LOOKUP_TABLES_SQL = f"""
SELECT 'courier' AS kind, bunnyName AS name, seq, location, {IS_FREE} AS is_free
FROM {compacted_messages(COURIER_MESSAGES, "bunnyName")}
UNION ALL BY NAME SELECT 'route' AS kind, location AS name, seq, route FROM {compacted_messages(ROUTE_MESSAGES, "location")}"""


def stream_consumer_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a restart: the three service consumers stop midway through the order log and resume from checkpoints."""
    workspace = Workspace(spark, data_dir, "consumers")
    order_log_df = read_table(spark, data_dir, "order_log")
    source_log = AppendLog(spark, workspace.path("feed"), ORDER_LOG_SCHEMA)
    consumer_paths = {
        name: (f"{workspace.output}/{name}", f"{workspace.checkpoint}/{name}")
        for name in ingest.CONSUMERS
    }
    consumers = [
        partial(ingest.start_consumer, spark, name, source_log.path, *paths)
        for name, paths in consumer_paths.items()
    ]
    for batch_df in split_by_boundaries(
        order_log_df, col("seq"), equal_width_boundaries(order_log_df, col("seq"), 2)
    ):
        source_log.append(batch_df)
        start_all(*consumers).wait()
    consumed_dfs = [
        spark.read.schema(ORDER_LOG_SCHEMA)
        .parquet(output_dir)
        .select(lit(name).alias("consumer"), "seq", "id", "status")
        for name, (output_dir, _) in consumer_paths.items()
    ]
    return union_by_name(*consumed_dfs)


CONSUMED_ROWS_SQL = f"""
SELECT CASE status WHEN 'New' THEN 'factory' WHEN 'Shipped' THEN 'delivery' ELSE 'dispatcher' END AS consumer,
    seq, id, status
FROM order_log WHERE status IN {KNOWN_STATUSES}"""


def stream_order_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the order log, which can contain duplicates from at-least-once writers."""
    workspace = Workspace(spark, data_dir, "first-copies")
    ingest.start_deduplication(
        spark, workspace["order_log"], workspace.output, workspace.checkpoint
    ).wait()
    return AppendLog(spark, workspace.output, ORDER_LOG_SCHEMA).read()


DEDUPLICATED_ORDERS_SQL = """
SELECT * FROM order_log
QUALIFY seq = min(seq) OVER (PARTITION BY id, delivery_location, event_time, status, bunny, distance)"""


def order_log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the order log into valid and invalid rows, and return one row per validation error."""
    workspace = Workspace(spark, data_dir, "validation")
    invalid_df = quality.split_order_log(
        read_table(spark, data_dir, "order_log"), workspace.output, workspace.aside
    )
    return invalid_df.select("seq", "id", explode("problems").alias("problem"))


ORDER_VALIDATION_ERRORS_SQL = f"""
WITH gone AS (FROM order_log WHERE status IN ('Shipped', 'Delivered'))
SELECT seq, id, 'unknown_status' AS problem FROM order_log WHERE status NOT IN {KNOWN_STATUSES}
UNION ALL SELECT seq, id, 'no_time' FROM order_log WHERE event_time IS NULL
UNION ALL SELECT seq, id, 'no_courier' FROM gone WHERE bunny[1] IS NULL
UNION ALL SELECT seq, id, 'many_couriers' FROM order_log WHERE len(bunny) > 1
UNION ALL SELECT seq, id, 'bad_distance' FROM gone WHERE distance IS NULL OR distance <= 0"""


def topic_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact each of the three topics into a new topic, and return the retained messages."""
    workspace = Workspace(spark, data_dir, "compacted")

    def compact(table: str, topic: str) -> DataFrame:
        compacted_df = exports.compact_topic(
            spark, topic, workspace[table], workspace.path(topic)
        )
        return compacted_df.select(
            lit(topic).alias("topic"), "seq", "msg_key", "msg_value"
        )

    compactions = [partial(compact, table, fmt.topic) for table, fmt in TOPICS.items()]
    return union_by_name(*run_concurrently(spark, *compactions))


COMPACTED_TOPICS_SQL = f"""
SELECT 'order' AS topic, seq, json_object('id', id)::VARCHAR AS msg_key, msg_value
FROM {compacted_messages(ORDER_MESSAGES, "id")}
UNION ALL SELECT 'courier', seq, json_object('bunnyName', bunnyName)::VARCHAR, msg_value
FROM {compacted_messages(COURIER_MESSAGES, "bunnyName")}
UNION ALL SELECT 'route', seq, json_object('location', location)::VARCHAR, msg_value
FROM {compacted_messages(ROUTE_MESSAGES, "location")}"""


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the order rows an event-time job would drop at watermark delays from zero to one hour."""
    return quality.sweep_watermark_delays(read_table(spark, data_dir, "order_log"))


WATERMARK_SWEEP_SQL = f"""
WITH timed AS {with_watermark("order_log", "0 SECOND")}
SELECT delay_seconds,
    (SELECT count(*) FROM timed WHERE event_time < watermark - to_seconds(delay_seconds)) AS late_count,
    (SELECT count(*) FROM timed) AS timed_count
FROM unnest({list(quality.WATERMARK_DELAYS_SECONDS)}) t(delay_seconds)"""


def _read_topic(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return open_topic(spark, table_path(data_dir, name)).read()
