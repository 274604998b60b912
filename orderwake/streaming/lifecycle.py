"""The full order lifecycle as a pipeline of four streaming queries that share a single order log.

Each stage reads the log from its own offset, filters by status, and appends the next status to the same log. A row's
``source_seq`` references the row it was derived from. In this closed loop every shipment is delivered, which releases
its slot and its courier, and queueing does not change event times. So only a missing route or a fleet with no
available courier blocks an order permanently, regardless of the maximum load.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from orderwake.functions.orders import first_courier, has_status
from orderwake.operators.joins import union_by_name
from orderwake.operators.timeline import reassign_seq
from orderwake.plans import steps
from orderwake.plans.dispatch import LOCATION_FULL, MAX_LOAD
from orderwake.schemas import (
    DELIVERED,
    LONG,
    NEW,
    ORDER_INTAKE_SCHEMA,
    ORDER_LOG_SCHEMA,
    READY,
    SHIPPED,
    schema,
)
from orderwake.session import cached
from orderwake.sources.messages import COURIER_FORMAT, ORDER_FORMAT, ROUTE_FORMAT
from orderwake.sources.stores import SequencedLog
from orderwake.sources.tables import stream_folder
from orderwake.streaming.dispatcher import ReturningFleetDispatcher
from orderwake.streaming.queues import DispatcherState
from orderwake.streaming.runtime import Job, open_dead_letter_log, start, start_all
from orderwake.streaming.state import deduplicate_stream

LINKED_LOG = schema(ORDER_LOG_SCHEMA, source_seq=LONG)
NO_LIMIT = 2**62


def run_lifecycle(
    spark: SparkSession,
    intake: str,
    courier_log: str,
    route_log: str,
    order_log: str,
    checkpoint: str,
    aside: str | None = None,
    updates: str | None = None,
    max_load: int = MAX_LOAD,
    continuous: bool = False,
) -> None:
    """Run intake, production, dispatch and delivery until no order can progress, or continuously.

    A location's backlog drains by ``max_load`` orders per dispatch and delivery cycle. Allocations and releases are
    published to the ``updates`` topic, which defaults to ``<checkpoint>/updates``.
    """
    log = SequencedLog(spark, order_log, LINKED_LOG)
    dispatcher_checkpoint = f"{checkpoint}/dispatcher"
    log.create()
    service = ReturningFleetDispatcher(
        spark, log, updates or f"{checkpoint}/updates", dispatcher_checkpoint, max_load
    )
    start_intake = partial(
        _start_intake,
        intake,
        log,
        f"{checkpoint}/intake",
        aside or f"{checkpoint}/aside",
        continuous,
    )
    start_production = partial(
        _start_step, log, NEW, steps.produce, f"{checkpoint}/factory", continuous
    )
    start_dispatch = partial(
        _start_dispatch,
        service,
        log,
        courier_log,
        route_log,
        dispatcher_checkpoint,
        continuous,
    )
    start_delivery = partial(
        _start_step, log, SHIPPED, steps.deliver, f"{checkpoint}/delivery", continuous
    )
    if continuous:
        start_all(start_intake, start_production, start_dispatch, start_delivery).wait()
        return

    for start_stage in (start_intake, start_production, start_dispatch, start_delivery):
        start_stage().wait()
    is_waiting_for_slot = (col("obstacle") == LOCATION_FULL) & (col("load") > 0)
    while (
        not DispatcherState(spark, dispatcher_checkpoint)
        .locations.read()
        .where(is_waiting_for_slot)
        .isEmpty()
    ):
        start_dispatch().wait()
        start_delivery().wait()


def summarize_order_lifecycles(order_log: DataFrame) -> DataFrame:
    """Return one row per order in a ``run_lifecycle`` log, with its final status, courier and stage timestamps."""

    def join_next_status(
        orders: DataFrame, status: str, time_column: str, *extra_columns: Column | str
    ) -> DataFrame:
        next_columns = (
            col("source_seq").alias("seq"),
            col("seq").alias("answer"),
            col("event_time").alias(time_column),
        )
        joined = orders.join(
            order_log.where(has_status(status)).select(*next_columns, *extra_columns),
            "seq",
            "left",
        )
        latest_status = when(col("answer").isNotNull(), status).otherwise(col("status"))
        return joined.withColumns(
            {"status": latest_status, "seq": coalesce("answer", "seq")}
        ).drop("answer")

    lifecycles = order_log.where(has_status(NEW)).select(
        "seq", "id", "delivery_location", "event_time", "status"
    )
    lifecycles = join_next_status(lifecycles, READY, "ready_time")
    lifecycles = join_next_status(
        lifecycles,
        SHIPPED,
        "shipped_time",
        "distance",
        first_courier().alias("bunny_name"),
    )
    return join_next_status(lifecycles, DELIVERED, "delivered_time").select(
        "id",
        "delivery_location",
        col("event_time").alias("created_time"),
        col("status").alias("final_status"),
        *("distance", "bunny_name", "ready_time", "shipped_time", "delivered_time"),
    )


def _start_intake(
    intake: str, log: SequencedLog, checkpoint: str, aside: str, continuous: bool
) -> Job:
    intake_stream = stream_folder(log.spark, intake, ORDER_INTAKE_SCHEMA)
    is_valid = has_status(NEW) & col("event_time").isNotNull()

    def publish_new_orders(orders: DataFrame, batch_id: str) -> None:
        with cached(orders):
            log.publish(
                steps.place_orders(orders).withColumns(
                    {"distance": lit(0), "source_seq": lit(None)}
                ),
                batch_id,
            )

    dead_letter_log = open_dead_letter_log(
        log.spark, aside, checkpoint, ORDER_INTAKE_SCHEMA
    )
    return start_all(
        lambda: start(
            deduplicate_stream(intake_stream.where(is_valid).drop("bunny")),
            checkpoint,
            publish_new_orders,
            continuous,
        ),
        lambda: start(
            intake_stream.where(~is_valid),
            f"{checkpoint}/refusals",
            dead_letter_log.append,
            continuous,
        ),
    )


def _start_step(
    log: SequencedLog,
    status: str,
    step: Callable[[DataFrame], DataFrame],
    checkpoint: str,
    continuous: bool,
) -> Job:
    def process_batch(orders: DataFrame, batch_id: str) -> None:
        log.publish(reassign_seq(step(orders), "seq"), batch_id)

    return start(
        log.stream(paced=False).where(has_status(status)),
        checkpoint,
        process_batch,
        continuous,
    )


def _start_dispatch(
    service: ReturningFleetDispatcher,
    log: SequencedLog,
    courier_log: str,
    route_log: str,
    checkpoint: str,
    continuous: bool,
) -> Job:
    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df):
            service.dispatch(batch_df, batch_id)

    inputs = union_by_name(
        ORDER_FORMAT.from_log(
            log.stream(paced=False).where(has_status(READY, DELIVERED))
        ),
        COURIER_FORMAT.from_log(
            stream_folder(log.spark, courier_log, COURIER_FORMAT.log, paced=False)
        ),
        ROUTE_FORMAT.from_log(
            stream_folder(log.spark, route_log, ROUTE_FORMAT.log, paced=False)
        ),
    )
    return start(inputs, checkpoint, process_batch, continuous)
