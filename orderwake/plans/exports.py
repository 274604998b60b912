"""Republish stored logs to topics, compact topics, and export logs to files sorted by event time."""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, isnull

from orderwake.functions.orders import has_status
from orderwake.operators.latest import latest_by_key
from orderwake.schemas import STATUSES
from orderwake.session import run_concurrently
from orderwake.sources.messages import COURIER_FORMAT, FORMATS, encode_orders
from orderwake.sources.stores import AppendLog
from orderwake.sources.tables import read_folder
from orderwake.sources.topics import open_topic

# Spark pads part file numbers to five digits, so more files than this wouldn't sort correctly by name.
MAX_SORTED_FILES = 100_000


def republish_orders(order_log: DataFrame, topic: str, aside: str) -> DataFrame:
    """Publish order rows to ``topic`` and return the messages.

    Rows with a null event time or an unknown status are quarantined in ``aside``.
    """
    is_publishable = col("event_time").isNotNull() & has_status(*STATUSES)
    return _republish(
        order_log,
        is_publishable,
        encode_orders(order_log.where(is_publishable)),
        topic,
        aside,
    )


def republish_couriers(courier_log: DataFrame, topic: str, aside: str) -> DataFrame:
    """Publish courier rows to ``topic`` and return the messages.

    Rows with a null event time are quarantined in ``aside``.
    """
    is_publishable = col("event_time").isNotNull()
    return _republish(
        courier_log,
        is_publishable,
        COURIER_FORMAT.encode(courier_log.where(is_publishable)),
        topic,
        aside,
    )


def compact_topic(spark: SparkSession, kind: str, topic: str, target: str) -> DataFrame:
    """Copy the latest valid message per key from an order, courier or route topic to ``target``, dropping deletes.

    Read as a keyed table, the copy equals the original, so a dispatcher that starts from the earliest message has
    far less to replay. Message values are unchanged; keys are regenerated from them.
    """
    message_format = FORMATS[kind]
    valid_messages = message_format.decode(open_topic(spark, topic).read()).where(
        isnull("reason")
    )
    compacted_messages = latest_by_key(
        valid_messages, [message_format.key.column]
    ).where(~col("is_delete"))
    return open_topic(spark, target).append(
        compacted_messages.withColumn("msg_key", message_format.encoded_key())
    )


def export_by_time(order_log: DataFrame, folder: str) -> DataFrame:
    """Write a log to a new ``folder``, globally sorted by ``event_time`` and ``seq`` across files in name order.

    Returns the written rows with a 1-based ``time_rank``. The log is sorted only once: a row's rank is its
    position in its file plus the row count of all preceding files. At most ``MAX_SORTED_FILES`` files are written.
    """
    spark = order_log.sparkSession
    sort_columns = ["event_time", "seq"]
    file_count = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_SORTED_FILES
    )
    sorted_log = order_log.repartitionByRange(
        file_count, *sort_columns
    ).sortWithinPartitions(*sort_columns)
    sorted_log.write.option("maxRecordsPerFile", 0).parquet(folder)

    exported_rows = read_folder(spark, folder, order_log.schema).select(
        "*", "_metadata.file_name", "_metadata.row_index"
    )
    row_counts = dict(sorted(exported_rows.groupBy("file_name").count().collect()))
    first_ranks = list(accumulate(row_counts.values(), initial=1))[:-1]
    file_offsets = pa.table(
        {
            "file_name": pa.array(row_counts, pa.string()),
            "first_rank": pa.array(first_ranks, pa.int64()),
        }
    )
    rows_with_offsets = exported_rows.join(
        broadcast(spark.createDataFrame(file_offsets)), "file_name"
    )
    return rows_with_offsets.select(
        *order_log.columns, (col("first_rank") + col("row_index")).alias("time_rank")
    )


def _republish(
    log: DataFrame, is_publishable: Column, messages: DataFrame, topic: str, aside: str
) -> DataFrame:
    spark = log.sparkSession
    published_messages, _ = run_concurrently(
        spark,
        lambda: open_topic(spark, topic).append(messages),
        lambda: AppendLog(spark, aside, log.schema).append(log.where(~is_publishable)),
    )
    return published_messages
