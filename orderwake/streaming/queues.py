"""Dispatcher state between batches, stored so that a batch's cost is proportional to what it changes.

A batch processes only the locations that it has messages for and those waiting for a courier. From their queues it
takes only the leading orders that could ship. It writes only the orders that are enqueued or dequeued, since the
blocking reason is stored once per location. Orders without a route, which may wait indefinitely, are read only when
a route arrives.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, isnull, lit, when

from orderwake.functions.orders import has_status, route_length
from orderwake.operators.joins import lookup_join, prefilter_by_keys, union_by_name
from orderwake.operators.latest import MAX_TOP_ROWS, top_n_by_key
from orderwake.plans.dispatch import (
    DISPATCHED,
    LOCATION_KEYS,
    NO_FREE_COURIER,
    NO_ROUTE,
)
from orderwake.plans.queues import (
    get_final_location_states,
    assign_dispatch_outcomes,
    compute_queue_counts,
)
from orderwake.schemas import ARRIVAL_SCHEMA, DELIVERED, LONG, STRING, TIMESTAMP, schema
from orderwake.session import materialise, run_concurrently
from orderwake.sources.messages import ORDER_FORMAT, ROUTE_FORMAT
from orderwake.streaming.ingest import Lookups
from orderwake.streaming.state import open_state_table

QUEUED_ORDERS = schema(
    ARRIVAL_SCHEMA, id=STRING, delivery_location=STRING, event_time=TIMESTAMP
)
LOCATION_STATES = schema(delivery_location=STRING, load=LONG, obstacle=STRING)

_WAITING = "waiting"
_UNROUTED = "unrouted"


class DispatcherState:
    """The couriers, routes, loads and queued orders stored in a dispatcher's checkpoint."""

    def __init__(self, spark: SparkSession, checkpoint: str):
        self.lookups = Lookups(spark, f"{checkpoint}/tables")
        self.locations = open_state_table(
            spark, checkpoint, "locations", LOCATION_STATES, *LOCATION_KEYS
        )
        self._orders = {
            queue_name: open_state_table(
                spark, checkpoint, queue_name, QUEUED_ORDERS, "seq"
            )
            for queue_name in (_WAITING, _UNROUTED)
        }

    def advance(
        self, decoded: DataFrame, batch_id: str, max_load: int, has_couriers: bool
    ) -> DataFrame | None:
        """Run ``assign_dispatch_outcomes`` for the locations that can change, or return None if there are none.

        The lookup tables must be up to date.
        """
        messages, states = ORDER_FORMAT.records(decoded), self.locations.read(batch_id)
        distances = (
            self.lookups.routes.read()
            .select("location", route_length())
            .toDF(*LOCATION_KEYS, "distance")
        )
        queued = self._held(_WAITING, batch_id)
        if self.locations.exists(batch_id):
            active_locations = self._active(decoded, states, has_couriers)
            max_deliveries, any_rerouted = active_locations.agg(
                F.max("deliveries"), bool_or("rerouted")
            ).first()
            if max_deliveries is None:
                return None
            states, distances, queued = (
                prefilter_by_keys(df, active_locations, LOCATION_KEYS)
                for df in (states, distances, queued)
            )
            # Take one more order than can ship: it represents the rest of the queue and keeps new orders behind it.
            if (head_size := max_load + max_deliveries + 1) <= MAX_TOP_ROWS:
                queued = top_n_by_key(
                    queued, LOCATION_KEYS, ["seq"], head_size, "_rank"
                ).drop("_rank")
            if any_rerouted:
                queued = queued.unionByName(
                    prefilter_by_keys(
                        self._held(_UNROUTED, batch_id),
                        active_locations.where("rerouted"),
                        LOCATION_KEYS,
                    )
                )
            materialise_tasks = [
                partial(materialise, df) for df in (states, distances, queued)
            ]
            states, distances, queued = run_concurrently(
                decoded.sparkSession, *materialise_tasks
            )
        return assign_dispatch_outcomes(
            materialise(compute_queue_counts(messages, queued, states, distances)),
            max_load,
            has_couriers,
        )

    def save(self, outcomes: DataFrame, batch_id: str) -> None:
        """Persist the location and queue changes from the result of ``advance``."""
        outcome = col("outcome")
        previous_queue = col("held_in")
        is_unrouted = (outcome == NO_ROUTE) & ~previous_queue.eqNullSafe(_WAITING)
        next_queue = when(
            outcome != DISPATCHED, when(is_unrouted, _UNROUTED).otherwise(_WAITING)
        )
        is_idle = (col("load") == 0) & isnull("obstacle")
        writes = [
            partial(
                self.locations.upsert,
                get_final_location_states(outcomes),
                batch_id,
                is_idle,
            )
        ]
        for queue_name, table in self._orders.items():
            membership_changed = previous_queue.eqNullSafe(
                queue_name
            ) != next_queue.eqNullSafe(queue_name)
            writes.append(
                partial(
                    table.upsert,
                    outcomes.where(membership_changed),
                    batch_id,
                    previous_queue == queue_name,
                )
            )
        run_concurrently(outcomes.sparkSession, *writes)

    def unshipped(self) -> DataFrame:
        """Return all queued orders, each with its blocking reason as ``outcome``."""
        reasons = self.locations.read().select(
            *LOCATION_KEYS, col("obstacle").alias("outcome")
        )
        unrouted = self._orders[_UNROUTED].read().withColumn("outcome", lit(NO_ROUTE))
        return unrouted.unionByName(
            lookup_join(self._orders[_WAITING].read(), reasons, LOCATION_KEYS)
        )

    def _held(self, queue_name: str, batch_id: str) -> DataFrame:
        return (
            self._orders[queue_name]
            .read(batch_id)
            .withColumn("held_in", lit(queue_name))
        )

    @staticmethod
    def _active(decoded: DataFrame, states: DataFrame, has_couriers: bool) -> DataFrame:
        """Return the locations to process, each with a ``deliveries`` count and a ``rerouted`` flag."""
        location_events = union_by_name(
            ORDER_FORMAT.records(decoded).select(
                *LOCATION_KEYS, has_status(DELIVERED).alias("delivered")
            ),
            ROUTE_FORMAT.changes(decoded)
            .select("location", lit(True))
            .toDF(*LOCATION_KEYS, "rerouted"),
            states.where(
                (col("obstacle") == NO_FREE_COURIER) & lit(has_couriers)
            ).select(LOCATION_KEYS),
        )
        aggregates = count_if("delivered").alias("deliveries"), bool_or(
            "rerouted"
        ).alias("rerouted")
        return materialise(location_events.groupBy(LOCATION_KEYS).agg(*aggregates))
