"""Assign couriers to orders by joining on row numbers, so that no single task needs the whole fleet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    octet_length,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from orderwake.operators.timeline import with_row_number

MAX_BROADCAST_BYTES = 32 * 2**20
POOL_ROW_BYTES = 64


class CourierPool:
    """A pool of couriers, each with a 1-based index (``seat``) sorted by ``order``; longest idle first by default.

    ``couriers`` is read several times, so it should be cached or materialised.
    """

    def __init__(
        self, couriers: DataFrame, order: Sequence[str] = ("arrived_at", "seq")
    ):
        self._couriers, self._order = couriers, order
        self.size, self._bytes = couriers.agg(
            count("*"), F.sum(octet_length("bunny_name") + POOL_ROW_BYTES)
        ).first()

    def assign_in_turn(self, orders: DataFrame, position: Column) -> DataFrame:
        """Assign couriers round-robin, using each order's 1-based ``position``.

        Adds ``bunny_name``, and the event time of that courier's latest message as ``courier_time``.
        """
        indexed_couriers = with_row_number(self._couriers, self._order, "seat")
        indexed_couriers = indexed_couriers.select(
            "seat", "bunny_name", col("event_time").alias("courier_time")
        )
        # A pool too large to broadcast has enough distinct join keys to shuffle without skew.
        courier_lookup = (
            broadcast(indexed_couriers)
            if (self._bytes or 0) <= MAX_BROADCAST_BYTES
            else indexed_couriers
        )
        keyed_orders = orders.withColumn(
            "seat", pmod(position - 1, lit(max(self.size, 1))) + 1
        )
        return keyed_orders.join(courier_lookup, "seat").drop("seat")

    def assign_by_hash(self, orders: DataFrame) -> DataFrame:
        """Assign couriers like ``assign_in_turn``, but by a hash of ``seq``, so orders don't need row numbers."""
        return self.assign_in_turn(orders, shiftrightunsigned(xxhash64("seq"), 1))
