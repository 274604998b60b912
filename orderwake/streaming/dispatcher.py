"""The dispatch service, which ships ready orders that have a route, a free slot at their location and a courier.

Each batch first updates the courier and route tables. It then applies the new messages to the per-location queues
and retries every queued order that may no longer be blocked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, unix_micros

from orderwake.functions.orders import (
    first_courier,
    has_status,
    is_courier_available,
    trip_time,
)
from orderwake.functions.times import timestamp_literal, shift_time
from orderwake.operators.joins import union_by_name
from orderwake.operators.timeline import unique_row_id, reassign_seq, with_row_number
from orderwake.plans import steps
from orderwake.plans.dispatch import DISPATCHED, MAX_LOAD
from orderwake.plans.fleet import CourierPool
from orderwake.plans.queues import apply_courier_cutoff
from orderwake.schemas import (
    DELIVERED,
    LONG,
    MESSAGE_SCHEMA,
    READY,
    SHIPPED,
    TIMESTAMP,
    schema,
)
from orderwake.session import materialise, run_concurrently
from orderwake.sources.messages import (
    COURIER_FORMAT,
    ORDER_FORMAT,
    ROUTE_FORMAT,
    encode_orders,
)
from orderwake.sources.stores import SequencedLog
from orderwake.sources.topics import Topic, open_sink, open_topic
from orderwake.streaming.ingest import decoded_stream, start_validated
from orderwake.streaming.queues import DispatcherState
from orderwake.streaming.releases import UPDATE_MESSAGES, ReleaseTimers, courier_updates
from orderwake.streaming.runtime import Job, create_heartbeat_stream
from orderwake.streaming.state import StateValue

# In a directory topic, a Shipped message also stores the ready message's seq and the trip's times, in arrival time.
SHIPMENTS = schema(
    MESSAGE_SCHEMA, source_seq=LONG, leaves_at=TIMESTAMP, returns_at=TIMESTAMP
)


def start_dispatcher(
    spark: SparkSession,
    orders: str,
    couriers: str,
    routes: str,
    shipped: str,
    updates: str,
    checkpoint: str,
    max_load: int = MAX_LOAD,
    aside: str | None = None,
    continuous: bool = False,
) -> Job:
    """Start a dispatcher with unlimited courier capacity: each courier is released right after its allocation.

    Only routes and loads block orders, so outcomes do not depend on batch boundaries.
    """
    dispatcher = ReturningFleetDispatcher(
        spark, open_sink(spark, shipped, SHIPMENTS), updates, checkpoint, max_load
    )
    return start_validated(
        _read_input_streams(spark, orders, couriers, routes),
        checkpoint,
        aside,
        dispatcher.dispatch,
        continuous,
    )


def start_live_dispatcher(
    spark: SparkSession,
    orders: str,
    couriers: str,
    routes: str,
    shipped: str,
    updates: str,
    checkpoint: str,
    max_load: int = MAX_LOAD,
    aside: str | None = None,
    continuous: bool = False,
) -> Job:
    """Start a dispatcher with a limited fleet: a courier is busy until its release timer fires, and orders wait.

    Each batch is a single dispatch decision: the earliest orders that have a slot are shipped, using the current
    routes and all available couriers. Courier updates are fed back as input, whether or not they are written to the
    courier topic itself. A courier's timer takes precedence over its latest message, so its trips never overlap.
    """
    dispatcher = LimitedFleetDispatcher(
        spark, open_sink(spark, shipped, SHIPMENTS), updates, checkpoint, max_load
    )
    inputs = union_by_name(
        _read_input_streams(spark, orders, couriers, routes),
        create_heartbeat_stream(spark, continuous),
    )
    inputs = inputs.withColumn("own", lit(False))
    if updates != couriers:
        inputs = union_by_name(
            inputs,
            decoded_stream(spark, updates, COURIER_FORMAT).withColumn("own", lit(True)),
        )
    return start_validated(inputs, checkpoint, aside, dispatcher.dispatch, continuous)


def read_dispatch_outcomes(
    spark: SparkSession, shipped: str, checkpoint: str
) -> DataFrame:
    """Return the current outcome of each ready message, from a dispatcher's Shipped directory and its queues."""
    shipment_messages = (
        open_topic(spark, shipped, SHIPMENTS)
        .read()
        .where(col("source_seq").isNotNull())
    )
    trips = ORDER_FORMAT.parse(shipment_messages).where(has_status(SHIPPED))
    outcomes = trips.select(
        col("source_seq").alias("seq"),
        "id",
        "delivery_location",
        lit(DISPATCHED).alias("outcome"),
        col("event_time").alias("shipped_time"),
        "distance",
        first_courier().alias("bunny_name"),
        "leaves_at",
        "returns_at",
    )
    return union_by_name(
        outcomes,
        DispatcherState(spark, checkpoint).unshipped().drop("arrived_at", "event_time"),
    )


class ReturningFleetDispatcher:
    """Micro-batch handler for ``start_dispatcher``."""

    def __init__(
        self,
        spark: SparkSession,
        shipped: Topic | SequencedLog,
        updates: str,
        checkpoint: str,
        max_load: int,
    ):
        self._queues = DispatcherState(spark, checkpoint)
        self._shipped = shipped
        self._updates = open_sink(spark, updates, UPDATE_MESSAGES)
        self._max_load = max_load

    def dispatch(self, decoded: DataFrame, batch_id: str) -> None:
        """Process one batch of order, courier and route messages."""
        state = self._queues
        state.lookups.refresh(decoded, batch_id)
        pool = CourierPool(state.lookups.couriers.read().where(is_courier_available()))
        if (
            outcomes := state.advance(
                decoded, batch_id, self._max_load, has_couriers=pool.size > 0
            )
        ) is None:
            return
        dispatched = outcomes.where(col("outcome") == DISPATCHED)
        with_trip_times = dispatched.withColumns(
            {"leaves_at": col("arrived_at"), "returns_at": col("arrived_at")}
        )
        trips = pool.assign_by_hash(with_trip_times)
        run_concurrently(
            decoded.sparkSession,
            lambda: self._shipped.publish(
                encode_orders(reassign_seq(steps.ship_orders(trips), "seq")), batch_id
            ),
            lambda: self._announce(trips, batch_id),
            lambda: state.save(outcomes, batch_id),
        )

    def _announce(self, trips: DataFrame, batch_id: str) -> None:
        """Publish each trip's allocation and release with consecutive ``seq`` values, so that nothing interleaves."""
        update_pairs = courier_updates(trips.withColumn("turn", unique_row_id()))
        sequenced = update_pairs.withColumns(
            {"seq": 2 * col("turn") + col("half"), "arrived_at": col("due_at")}
        )
        self._updates.publish(COURIER_FORMAT.encode(sequenced), batch_id)


class LimitedFleetDispatcher:
    """Micro-batch handler for ``start_live_dispatcher``. Its clock is the latest arrival time seen so far."""

    def __init__(
        self,
        spark: SparkSession,
        shipped: Topic,
        updates: str,
        checkpoint: str,
        max_load: int,
    ):
        self._queues = DispatcherState(spark, checkpoint)
        self._enrolled = self._queues.lookups.couriers
        self._shipped = shipped
        self._timers = ReleaseTimers(spark, updates, checkpoint)
        self._clock = StateValue(spark, checkpoint, "clock")
        self._max_load = max_load

    def dispatch(self, decoded: DataFrame, batch_id: str) -> None:
        """Process one batch: release the couriers that are due, and ship up to one order per available courier."""
        spark, state = decoded.sparkSession, self._queues
        latest_arrival, *_ = run_concurrently(
            spark,
            lambda: self._clock.raise_to(decoded, unix_micros("arrived_at"), batch_id),
            lambda: self._enrol(decoded, batch_id),
            lambda: state.lookups.routes.apply(decoded, batch_id),
        )
        now = timestamp_literal(latest_arrival)
        timers = materialise(self._standing_timers(now, batch_id))
        pool = self._pool(timers, now)
        if (
            outcomes := state.advance(
                decoded, batch_id, self._max_load, has_couriers=pool.size > 0
            )
        ) is None:
            if (
                not self._timers.pending.read(batch_id)
                .where(col("due_at") <= now)
                .isEmpty()
            ):
                self._timers.advance(timers, now, batch_id)
            return

        ranked_orders = with_row_number(
            outcomes.where(col("outcome") == DISPATCHED), ["seq"], "turn"
        )
        assigned_orders = pool.assign_in_turn(
            ranked_orders.where(col("turn") <= pool.size), col("turn")
        )
        trips = materialise(
            assigned_orders.withColumns(
                {"leaves_at": now, "returns_at": shift_time(now, trip_time())}
            )
        )
        run_concurrently(
            spark,
            lambda: self._shipped.publish(
                encode_orders(steps.ship_orders(trips)).withColumn("seq", col("turn")),
                batch_id,
            ),
            lambda: self._timers.advance(
                union_by_name(courier_updates(trips), timers), now, batch_id
            ),
            lambda: state.save(
                apply_courier_cutoff(
                    outcomes, after=trips.agg(F.max("seq")).first()[0]
                ),
                batch_id,
            ),
        )

    def _enrol(self, decoded: DataFrame, batch_id: str) -> None:
        """Apply a batch's courier messages. The job's own updates are treated as older, so they are applied first."""
        self._enrolled.apply(decoded.where("own"), f"{batch_id}-own")
        self._enrolled.apply(decoded.where(~col("own")), batch_id)

    def _standing_timers(self, now: Column, batch_id: str) -> DataFrame:
        """Return the pending release timers, dropping due ones whose courier has been deleted or reassigned."""
        state_columns = struct("location", "event_time").alias(
            "last"
        ), is_courier_available().alias("free")
        couriers = self._enrolled.read().select("bunny_name", *state_columns)
        timer_allocation = struct(col("sent_to").alias("location"), "event_time")
        is_valid = (
            (col("due_at") > now) | col("free") | (col("last") == timer_allocation)
        )
        return (
            self._timers.pending.read(batch_id)
            .join(couriers, "bunny_name", "left")
            .where(is_valid)
            .drop("last", "free")
        )

    def _pool(self, timers: DataFrame, now: Column) -> CourierPool:
        """Return the pool of couriers available at ``now``, longest idle first."""
        fleet = self._enrolled.read().join(
            timers.select("bunny_name", "due_at"), "bunny_name", "left"
        )
        available = fleet.where(coalesce(col("due_at") <= now, is_courier_available()))
        return CourierPool(
            available.withColumn("arrived_at", greatest("arrived_at", "due_at")).drop(
                "due_at"
            )
        )


def _read_input_streams(
    spark: SparkSession, orders: str, couriers: str, routes: str
) -> DataFrame:
    return union_by_name(
        decoded_stream(spark, orders, ORDER_FORMAT, READY, DELIVERED),
        decoded_stream(spark, couriers, COURIER_FORMAT),
        decoded_stream(spark, routes, ROUTE_FORMAT),
    )
