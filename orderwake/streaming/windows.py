"""Tumbling-window aggregations that retain late data, and a side output for rows behind the watermark.

A watermark would drop late rows and delay the latest windows, while without one Spark would keep every window
in state indefinitely. Instead, each batch is aggregated independently and merged into the stored windows it affects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    sort_array,
    struct,
    unix_micros,
    window,
)

from orderwake.functions.orders import has_status, coalesce_zero
from orderwake.operators.counters import with_watermark
from orderwake.schemas import (
    COURIER_WATERMARK_DELAY,
    LONG,
    NEW,
    ORDER_WATERMARK_DELAY,
    SHIPPED,
    STRING,
    STRING_ARRAY,
    TIMESTAMP,
    schema,
)
from orderwake.session import run_concurrently
from orderwake.sources.messages import COURIER_FORMAT, ORDER_FORMAT, MessageFormat
from orderwake.sources.stores import AppendLog, TableSpec
from orderwake.sources.tables import stream_folder
from orderwake.streaming.runtime import (
    DEFAULT_BATCH_INTERVAL,
    BatchHandler,
    Job,
    read_order_stream,
    start,
    start_all,
)
from orderwake.streaming.state import StateValue

FACTORY_BATCHES = TableSpec(
    schema(window_start=TIMESTAMP),
    schema(window_end=TIMESTAMP, order_count=LONG, ids=STRING_ARRAY),
)
DELIVERY_BATCHES = TableSpec(
    schema(window_start=TIMESTAMP, delivery_location=STRING),
    schema(order_count=LONG, total_distance=LONG),
)
THROUGHPUT = TableSpec(
    schema(minute_start=TIMESTAMP, status=STRING),
    schema(on_time_count=LONG, late_count=LONG),
)
LATE_ROWS = schema(
    topic=STRING, seq=LONG, record_key=STRING, event_time=TIMESTAMP, watermark=TIMESTAMP
)


def start_factory_batches(
    spark: SparkSession,
    order_log: str,
    table: str,
    checkpoint: str,
    continuous: bool = False,
) -> Job:
    """Maintain the IDs of New orders per five-second arrival window, in arrival order."""
    output_table = FACTORY_BATCHES.at(spark, table)

    def append_ids(windows: DataFrame) -> DataFrame:
        ids = coalesce(concat("stored.ids", "ids"), "ids")
        return windows.withColumns({"ids": ids, "order_count": array_size(ids)})

    def aggregate_batch(orders: DataFrame, batch_id: str) -> None:
        ids = sort_array(collect_list(struct("seq", "id")))["id"]
        windows = orders.groupBy(window("arrived_at", DEFAULT_BATCH_INTERVAL)).agg(
            ids.alias("ids")
        )
        output_table.merge(
            windows.select("window.*", "ids").toDF("window_start", "window_end", "ids"),
            append_ids,
            batch_id,
        )

    new_orders = (
        read_order_stream(spark, order_log)
        .where(has_status(NEW))
        .select("seq", "arrived_at", "id")
    )
    return start(new_orders, checkpoint, aggregate_batch, continuous)


def start_delivery_batches(
    spark: SparkSession,
    order_log: str,
    table: str,
    checkpoint: str,
    continuous: bool = False,
) -> Job:
    """Maintain the count and total distance of Shipped orders per five-second arrival window and location."""
    output_table = DELIVERY_BATCHES.at(spark, table)

    def aggregate_batch(orders: DataFrame, batch_id: str) -> None:
        window_start = window("arrived_at", DEFAULT_BATCH_INTERVAL).start.alias(
            "window_start"
        )
        aggregates = count("*").alias("order_count"), F.sum(
            coalesce_zero("distance")
        ).alias("total_distance")
        output_table.add(
            orders.groupBy(window_start, "delivery_location").agg(*aggregates), batch_id
        )

    shipped = read_order_stream(spark, order_log).where(has_status(SHIPPED))
    return start(
        shipped.select("arrived_at", "delivery_location", "distance"),
        checkpoint,
        aggregate_batch,
        continuous,
    )


def start_throughput(
    spark: SparkSession,
    order_log: str,
    table: str,
    checkpoint: str,
    continuous: bool = False,
) -> Job:
    """Maintain on-time and late counts of status changes per one-minute event-time window."""
    output_table = THROUGHPUT.at(spark, table)

    def aggregate_batch(watermarked: DataFrame, batch_id: str) -> None:
        windows = watermarked.groupBy(
            window("event_time", "1 minute").start.alias("minute_start"), "status"
        )
        aggregates = count_if(~col("is_late")).alias("on_time_count"), count_if(
            "is_late"
        ).alias("late_count")
        output_table.add(windows.agg(*aggregates), batch_id)

    changes = read_order_stream(spark, order_log, "seq", "event_time", "status")
    return _start_watermarked(
        changes, ORDER_WATERMARK_DELAY, checkpoint, aggregate_batch, continuous
    )


def start_late_rows(
    spark: SparkSession,
    order_log: str,
    courier_log: str,
    side_table: str,
    checkpoint: str,
    continuous: bool = False,
) -> Job:
    """Append the order and courier rows that arrive behind their log's watermark to a side table."""
    late_row_log = AppendLog(spark, side_table, LATE_ROWS)

    def start_late_row_query(
        log_path: str, message_format: MessageFormat, watermark_delay: int
    ) -> Job:
        def append_late_rows(watermarked: DataFrame, batch_id: str) -> None:
            late_row_log.append(
                watermarked.where("is_late").withColumn(
                    "topic", lit(message_format.topic)
                ),
                batch_id,
            )

        record_key = col(message_format.key.column).alias("record_key")
        stream = stream_folder(spark, log_path, message_format.log).select(
            "seq", record_key, "event_time"
        )
        return _start_watermarked(
            stream,
            watermark_delay,
            f"{checkpoint}/{message_format.topic}",
            append_late_rows,
            continuous,
        )

    return start_all(
        lambda: start_late_row_query(order_log, ORDER_FORMAT, ORDER_WATERMARK_DELAY),
        lambda: start_late_row_query(
            courier_log, COURIER_FORMAT, COURIER_WATERMARK_DELAY
        ),
    )


def _start_watermarked(
    stream: DataFrame,
    watermark_delay: int,
    checkpoint: str,
    handler: BatchHandler,
    continuous: bool,
) -> Job:
    spark = stream.sparkSession
    max_event_time = StateValue(spark, checkpoint, "high_water")

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        run_concurrently(
            spark,
            lambda: handler(
                with_watermark(
                    batch_df, watermark_delay, max_event_time.before(batch_id)
                ),
                batch_id,
            ),
            lambda: max_event_time.raise_to(
                batch_df, unix_micros("event_time"), batch_id
            ),
        )

    return start(
        stream.where(col("event_time").isNotNull()),
        checkpoint,
        process_batch,
        continuous,
    )
