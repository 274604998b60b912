"""Streaming metrics over the order log: message counts, stage changes, loads, and the busiest locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, isnull, lit

from orderwake.functions.orders import has_status, stage
from orderwake.operators.heavy_hitters import summarise
from orderwake.operators.joins import union_by_name
from orderwake.plans.dispatch import LOCATION_KEYS, MAX_LOAD
from orderwake.plans.history import compute_stage_deltas
from orderwake.plans.loads import compute_load_metrics
from orderwake.schemas import DELIVERED, INT, LONG, NEW, SHIPPED, STRING, schema
from orderwake.session import cached, materialise, run_concurrently
from orderwake.sources.messages import ORDER_FORMAT
from orderwake.sources.stores import AppendLog, TableSpec
from orderwake.streaming.runtime import Job, read_order_stream, start
from orderwake.streaming.stages import OrderStages, get_changed_orders
from orderwake.streaming.state import StateValue, open_state_table

STATUS_COUNTS = TableSpec(schema(status=STRING), schema(message_count=LONG))
ORDER_COUNTS = TableSpec(schema(id=STRING), schema(order_statuses=LONG))
LOCATION_LOADS = TableSpec(
    schema(delivery_location=STRING),
    schema(
        current_load=LONG, peak_load=LONG, over_limit_count=LONG, ignored_count=LONG
    ),
)
HOT_LOCATIONS = TableSpec(
    schema(delivery_location=STRING), schema(approx_orders=LONG, total_orders=LONG)
)
STAGE_DELTAS = schema(seq=LONG, delta=INT, id=STRING, stage=STRING)

HOT_LOCATION_MIN_SHARE = 0.01
SKETCH_COUNTERS = 2_000


def start_status_counts(
    spark: SparkSession,
    order_log: str,
    table: str,
    checkpoint: str,
    continuous: bool = False,
) -> Job:
    """Maintain a running count of an order log's messages per status."""
    counts = (
        read_order_stream(spark, order_log)
        .groupBy("status")
        .agg(count("*").alias("message_count"))
    )
    return start(counts, checkpoint, STATUS_COUNTS.at(spark, table).upsert, continuous)


def start_order_counts(
    spark: SparkSession,
    order_log: str,
    table: str,
    checkpoint: str,
    continuous: bool = False,
) -> Job:
    """Maintain a running count of status messages per order."""
    counts = (
        read_order_stream(spark, order_log)
        .groupBy("id")
        .agg(count("*").alias("order_statuses"))
    )
    return start(counts, checkpoint, ORDER_COUNTS.at(spark, table).upsert, continuous)


def start_stage_deltas(
    spark: SparkSession,
    order_log: str,
    changelog: str,
    checkpoint: str,
    continuous: bool = False,
) -> Job:
    """Append a retraction and an addition to a changelog whenever an order changes its fulfilment stage."""
    delta_log = AppendLog(spark, changelog, STAGE_DELTAS)
    stage_state = OrderStages(spark, checkpoint)

    def publish_deltas(batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df):
            events = batch_df.where(isnotnull("seq")).drop("was_known")
            changed_orders = batch_df.where(isnull("seq"))
            previous_stages = stage_state.before(changed_orders, batch_id)
            run_concurrently(
                spark,
                lambda: delta_log.append(
                    compute_stage_deltas(events, materialise(previous_stages)), batch_id
                ),
                lambda: stage_state.remember(changed_orders, batch_id),
            )

    # Each batch contains all of its messages, plus one row with a null seq per affected order.
    orders = ORDER_FORMAT.from_log(read_order_stream(spark, order_log))
    stage_events = orders.select("seq", "id", stage().alias("stage"))
    return start(
        union_by_name(stage_events, get_changed_orders(orders)),
        checkpoint,
        publish_deltas,
        continuous,
    )


def start_location_loads(
    spark: SparkSession,
    order_log: str,
    table: str,
    checkpoint: str,
    max_load: int = MAX_LOAD,
    continuous: bool = False,
) -> Job:
    """Maintain each location's current and peak load, and count the messages that arrive while it is full or empty."""
    loads = LOCATION_LOADS.at(spark, table)

    def update_loads(load_events: DataFrame, batch_id: str) -> None:
        with cached(
            loads.rows_for(load_events.select(LOCATION_KEYS).distinct(), batch_id)
        ) as previous_loads:
            loads.upsert(
                compute_load_metrics(load_events, previous_loads, max_load), batch_id
            )

    load_events = read_order_stream(
        spark, order_log, "seq", "delivery_location", "status"
    ).where(has_status(SHIPPED, DELIVERED))
    return start(load_events, checkpoint, update_loads, continuous)


def start_hot_locations(
    spark: SparkSession,
    order_log: str,
    table: str,
    checkpoint: str,
    share: float = HOT_LOCATION_MIN_SHARE,
    counters: int = SKETCH_COUNTERS,
    continuous: bool = False,
) -> Job:
    """Track the locations with at least ``share`` of all New messages, using a fixed-size heavy-hitters sketch.

    There are no false negatives, and each estimate undercounts by at most ``1 / counters`` of all messages.
    """
    hot_locations = HOT_LOCATIONS.at(spark, table)
    total_state = StateValue(spark, checkpoint, "total")
    sketch_table = open_state_table(
        spark,
        checkpoint,
        "summary",
        schema(delivery_location=STRING, count=LONG),
        *LOCATION_KEYS,
    )

    def update_hot_locations(orders: DataFrame, batch_id: str) -> None:
        counts = union_by_name(
            sketch_table.read(batch_id), orders.withColumn("count", lit(1))
        )
        sketch, total_orders = run_concurrently(
            spark,
            lambda: sketch_table.replace(
                summarise(counts, "delivery_location", counters), batch_id
            ),
            lambda: total_state.add(orders, batch_id),
        )
        heavy_hitters = sketch.where(
            col("count") >= total_orders * (share - 1 / counters)
        )
        hot_locations.replace(
            heavy_hitters.withColumns(
                {"approx_orders": col("count"), "total_orders": lit(total_orders)}
            ),
            batch_id,
        )

    return start(
        read_order_stream(spark, order_log)
        .where(has_status(NEW))
        .select(LOCATION_KEYS),
        checkpoint,
        update_hot_locations,
        continuous,
    )
