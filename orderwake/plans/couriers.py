"""Courier activity metrics and reconciliation of the courier log against the order log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from orderwake.functions.orders import (
    first_courier,
    has_status,
    is_courier_available,
    coalesce_zero,
)
from orderwake.functions.times import (
    HOUR,
    MILLISECOND,
    MINUTE,
    elapsed,
    floor_time,
    to_micros,
    utc_date,
)
from orderwake.operators.joins import as_of_join, lookup_join
from orderwake.operators.latest import earliest_by_key, top_n_by_key
from orderwake.operators.timeline import (
    Timeline,
    next_non_null,
    previous_non_null,
    running_sum,
)
from orderwake.plans.state import current_couriers, current_orders
from orderwake.schemas import DELIVERED, SHIPPED
from orderwake.session import materialise

ALLOCATION_TOLERANCE = MINUTE


def filter_with_courier(order_log: DataFrame, status: str) -> DataFrame:
    """Keep the rows that have ``status`` and a courier, adding the courier as ``bunny_name``."""
    return order_log.where(has_status(status) & first_courier().isNotNull()).withColumn(
        "bunny_name", first_courier()
    )


def build_trips(order_log: DataFrame) -> DataFrame:
    """Build one trip per order, from its first timestamped Shipped message with a courier to the next delivery."""
    events = order_log.where(col("event_time").isNotNull())
    shipped = filter_with_courier(events, SHIPPED).select(
        "id", "seq", "bunny_name", col("event_time").alias("start_time")
    )
    delivered = events.where(has_status(DELIVERED)).select(
        "id", col("event_time").alias("end_time")
    )
    joined = lookup_join(delivered, earliest_by_key(shipped, ["id"]), ["id"], "inner")
    return earliest_by_key(
        joined.where(col("end_time") >= col("start_time")), ["id"], ["end_time"]
    )


def with_open_trips(trips: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``open_trips``, the number of earlier trips with the same ``keys`` still in progress when a trip starts.

    Uses a sweep line (+1 per start, -1 per end) to avoid comparing trips pairwise. Ends sort before starts at the
    same timestamp, so back-to-back trips don't overlap. Zero-duration trips never count as open.
    """
    delta = (col("end_time") > col("start_time")).cast("int")
    start_event = struct(
        col("start_time").alias("moment"), lit(1).alias("starts"), delta.alias("step")
    )
    end_event = struct(
        col("end_time").alias("moment"), lit(0).alias("starts"), (-delta).alias("step")
    )
    events = materialise(trips).select("*", inline(array(start_event, end_event)))
    running_counts = (
        Timeline(events, keys, ["moment", "starts", "seq"])
        .scan(out=running_sum("step"))
        .rows()
    )
    open_trips = (col("out") - col("step")).alias("open_trips")
    return running_counts.where(col("starts") == 1).select(*trips.columns, open_trips)


def find_double_bookings(order_log: DataFrame) -> DataFrame:
    """Return the trips that started while their courier was on another trip, with the ``open_trips`` count."""
    overlapping = with_open_trips(build_trips(order_log), ["bunny_name"]).where(
        col("open_trips") > 0
    )
    return overlapping.select(
        "id", "bunny_name", "start_time", "end_time", "open_trips"
    )


def compute_fleet_demand(order_log: DataFrame, period: timedelta = HOUR) -> DataFrame:
    """Count the trips started, couriers used and couriers needed in each period with an active trip.

    ``couriers_needed`` is the peak number of concurrent trips, which occurs at the start of the period or of a trip.
    A zero-duration trip is counted at its start time.
    """
    is_start = col("step") == 0
    first_period = unix_micros(floor_time("start_time", period))
    periods = sequence(
        first_period,
        greatest(first_period, unix_micros("end_time") - 1),
        lit(to_micros(period)),
    )
    trip_periods = with_open_trips(build_trips(order_log), []).select(
        "*", posexplode(periods).alias("step", "period")
    )
    peak_concurrency = greatest(
        count_if(~is_start), F.max(when(is_start, col("open_trips") + 1))
    )
    return trip_periods.groupBy(timestamp_micros("period").alias("period_start")).agg(
        count_if(is_start).alias("trip_count"),
        count_distinct("bunny_name").alias("couriers_used"),
        peak_concurrency.alias("couriers_needed"),
    )


def stranded_couriers(courier_log: DataFrame, order_log: DataFrame) -> DataFrame:
    """Return couriers with no shipped order for their assigned location, with their ``orders_elsewhere`` count."""
    shipped = current_orders(order_log).where(has_status(SHIPPED))
    order_counts = shipped.groupBy(
        "bunny_name", col("delivery_location").alias("location")
    ).count()
    totals = order_counts.groupBy("bunny_name").agg(F.sum("count").alias("orders"))
    assigned = current_couriers(courier_log).where(~col("is_free"))
    unmatched = assigned.join(totals, "bunny_name", "left").join(
        order_counts, ["bunny_name", "location"], "anti"
    )
    assigned_at = col("arrived_at").alias("assigned_at")
    orders_elsewhere = coalesce_zero("orders").alias("orders_elsewhere")
    return unmatched.select(
        "bunny_name", "location", "event_time", assigned_at, orders_elsewhere
    )


def find_unconfirmed_shipments(
    order_log: DataFrame,
    courier_log: DataFrame,
    tolerance: timedelta = ALLOCATION_TOLERANCE,
) -> DataFrame:
    """Return shipments with no allocation for the same courier and location within ``tolerance`` of ``arrived_at``."""
    shipments = filter_with_courier(order_log, SHIPPED).select(
        "seq", "id", "bunny_name", "delivery_location", "arrived_at"
    )
    allocations = courier_log.withColumnRenamed("location", "delivery_location")
    joined = as_of_join(
        shipments,
        allocations,
        ["bunny_name", "delivery_location"],
        "arrived_at",
        col("arrived_at"),
    )
    gap_ms = least(
        elapsed("earlier", "arrived_at", MILLISECOND),
        elapsed("arrived_at", "later", MILLISECOND),
    )
    unconfirmed = joined.where(gap_ms.isNull() | (gap_ms > tolerance // MILLISECOND))
    return unconfirmed.select(
        "seq", "id", "bunny_name", "delivery_location", gap_ms.alias("nearest_gap_ms")
    )


def compute_utilisation(courier_log: DataFrame) -> DataFrame:
    """Compute each courier's busy time, free time, number of busy intervals (``outings``) and utilisation.

    Durations are based on message arrival time and run up to the latest ``arrived_at`` in the log.
    """
    timeline = Timeline(
        courier_log.withColumn("busy", ~is_courier_available()), ["bunny_name"], ["seq"]
    )
    events = timeline.scan(
        until=next_non_null("arrived_at"), was_busy=previous_non_null("busy")
    ).rows()
    end_time = coalesce("until", courier_log.agg(F.max("arrived_at")).scalar())
    intervals = events.withColumn(
        "span", greatest(elapsed("arrived_at", end_time, MILLISECOND), lit(0))
    )
    busy_ms = F.sum(when(col("busy"), col("span")).otherwise(0))
    return intervals.groupBy("bunny_name").agg(
        busy_ms.alias("busy_ms"),
        (F.sum("span") - busy_ms).alias("free_ms"),
        count_if(col("busy") & ~col("was_busy").eqNullSafe(True)).alias("outings"),
        try_divide(busy_ms, F.sum("span")).alias("utilisation"),
    )


def build_leaderboard(order_log: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` couriers per day by delivered orders. Each order counts once; ties break by name."""
    delivered = earliest_by_key(
        filter_with_courier(order_log.where(col("event_time").isNotNull()), DELIVERED),
        ["id"],
    )
    daily_totals = delivered.groupBy(
        utc_date("event_time").alias("delivery_date"), "bunny_name"
    ).agg(
        count("*").alias("delivered_orders"),
        F.sum(coalesce_zero("distance")).alias("total_distance"),
    )
    top_couriers = top_n_by_key(
        daily_totals,
        ["delivery_date"],
        [desc("delivered_orders"), "bunny_name"],
        limit,
        "day_rank",
    )
    return top_couriers.select(
        "delivery_date", "day_rank", "bunny_name", "delivered_orders", "total_distance"
    )
