"""Order duration metrics, based on two definitions.

A *match* is a contiguous sequence of an order's rows in event time: New, any number of EggIsReady or Shipped, then
Delivered within a time limit. A *delivery* is less strict: it spans an order's first New to its first Delivered.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    percentile_approx,
    struct,
    when,
)

from orderwake.functions.orders import first_courier, first_event_time, has_status
from orderwake.functions.times import (
    MILLISECOND,
    MINUTE,
    SECOND,
    elapsed,
    to_micros,
    utc_date,
)
from orderwake.operators.latest import latest_by_key, top_n_by_key
from orderwake.operators.patterns import Pattern
from orderwake.operators.quantiles import frequency_distribution, percentile
from orderwake.operators.timeline import Timeline, next_non_null
from orderwake.plans.history import ALL_PERIODS
from orderwake.schemas import DELIVERED, NEW, READY, SHIPPED, IN_PROGRESS_STATUSES

DELIVERY_TIME_LIMIT = 5 * MINUTE
QUANTILE_ACCURACY = 2_000


def delivery_pattern(within: timedelta = DELIVERY_TIME_LIMIT) -> Pattern:
    """Build the event pattern for an order that is delivered in less than ``within``."""
    return Pattern(
        "id",
        has_status(NEW),
        has_status(*IN_PROGRESS_STATUSES),
        has_status(DELIVERED),
        within,
    )


def find_delivery_matches(
    order_log: DataFrame, within: timedelta = DELIVERY_TIME_LIMIT
) -> DataFrame:
    """Return every pattern match with details from its first and last row. An order may match more than once."""
    matches = delivery_pattern(within).matches(order_log, ["seq"])
    return matches.select(
        col("start.seq").alias("start_seq"),
        "id",
        col("seq").alias("end_seq"),
        col("delivery_location").alias("location"),
        col("start.event_time").alias("start_time"),
        col("event_time").alias("end_time"),
        elapsed("start.event_time", "event_time", SECOND).alias("duration_seconds"),
    )


def build_duration_report_rows(matches: DataFrame) -> DataFrame:
    """Build the duration report rows from each order's latest match."""
    latest_matches = latest_by_key(matches, ["id"], ["end_time", "end_seq"])
    return latest_matches.select(
        col("id").alias("order_id"),
        "location",
        "duration_seconds",
        col("end_time").alias("delivery_timestamp"),
    )


def find_unmatched_starts(
    order_log: DataFrame, within: timedelta = DELIVERY_TIME_LIMIT
) -> DataFrame:
    """Return New rows that don't start a match, with the ``reason`` and the ``last_status`` their sequence reached."""
    timestamped_events = order_log.where(col("event_time").isNotNull())
    timeline = Timeline(timestamped_events, ["id"], ["event_time", "seq"]).scan(
        next=next_non_null(struct("status", "event_time"))
    )
    is_run_end = col("next").isNull() | ~col("next.status").isin(*IN_PROGRESS_STATUSES)
    run_end_marker = when(is_run_end, struct("status", "next"))
    start_events = (
        timeline.scan(later=next_non_null(run_end_marker)).rows().where(has_status(NEW))
    )

    run_end = coalesce(run_end_marker, "later")
    terminating_event = run_end["next"]
    reason = (
        when(terminating_event.isNull(), "open")
        .when(terminating_event["status"] == NEW, "restarted")
        .when(terminating_event["status"] != DELIVERED, "broken")
        .when(
            elapsed("event_time", terminating_event["event_time"]) >= to_micros(within),
            "too_slow",
        )
    )
    classified_starts = start_events.withColumns(
        {
            "start_time": col("event_time"),
            "reason": reason,
            "last_status": run_end["status"],
        }
    )
    return classified_starts.where(col("reason").isNotNull()).select(
        "seq", "id", "start_time", "reason", "last_status"
    )


def delivery_time_bounds(order_log: DataFrame) -> DataFrame:
    """Return a single row with the earliest and latest Delivered event times."""
    delivered_events = order_log.where(has_status(DELIVERED))
    return delivered_events.agg(
        F.min("event_time").alias("first_delivery"),
        F.max("event_time").alias("last_delivery"),
    )


def compute_stage_durations(order_log: DataFrame) -> DataFrame:
    """Compute when each order first reached each status, and its production, waiting and trip durations."""
    status_by_column = {
        "new_time": NEW,
        "ready_time": READY,
        "shipped_time": SHIPPED,
        "delivered_time": DELIVERED,
    }
    status_times = order_log.groupBy("id").agg(
        *[
            first_event_time(status).alias(name)
            for name, status in status_by_column.items()
        ]
    )
    return status_times.withColumns(
        {
            "production_ms": elapsed("new_time", "ready_time", MILLISECOND),
            "waiting_ms": elapsed("ready_time", "shipped_time", MILLISECOND),
            "trip_ms": elapsed("shipped_time", "delivered_time", MILLISECOND),
        }
    )


def compute_delivery_durations(
    order_log: DataFrame, **extra_columns: Column
) -> DataFrame:
    """Compute ``end_time`` and ``duration_ms`` for each delivered order.

    ``extra_columns`` are taken from the order's first Delivered row. Orders with a negative duration are excluded.
    """
    events = order_log.where(
        has_status(NEW, DELIVERED) & col("event_time").isNotNull()
    ).withColumns(extra_columns)
    first_delivery = F.min(
        when(has_status(DELIVERED), struct("event_time", "seq", *extra_columns))
    )
    orders = events.groupBy("id").agg(
        first_event_time(NEW).alias("start_time"),
        first_event_time(DELIVERED).alias("end_time"),
        *[first_delivery[name].alias(name) for name in extra_columns],
    )
    delivered_orders = orders.where(col("end_time") >= col("start_time"))
    return delivered_orders.withColumn(
        "duration_ms", elapsed("start_time", "end_time", MILLISECOND)
    )


def compute_duration_statistics(order_log: DataFrame) -> DataFrame:
    """Compute the exact count, mean, median, 95th percentile and maximum of delivery durations per location."""
    distribution = frequency_distribution(
        compute_delivery_durations(order_log, location=col("delivery_location")),
        ["location"],
        "duration_ms",
    )
    duration = col("duration_ms")
    frequency = col("frequency")
    return distribution.groupBy("location").agg(
        F.sum(frequency).alias("order_count"),
        F.sum(
            when(duration < DELIVERY_TIME_LIMIT // MILLISECOND, frequency).otherwise(0)
        ).alias("within_5m_count"),
        (F.sum(duration.cast("double") * frequency) / F.sum(frequency)).alias(
            "mean_ms"
        ),
        percentile("duration_ms", 50).alias("median_ms"),
        percentile("duration_ms", 95).alias("p95_ms"),
        F.max(duration).alias("max_ms"),
    )


def slowest_deliveries(order_log: DataFrame, limit: int = 3) -> DataFrame:
    """Return the ``limit`` slowest deliveries per location, with their couriers. Ties are broken by order id."""
    durations = compute_delivery_durations(
        order_log, location=col("delivery_location"), bunny_name=first_courier()
    )
    slowest = top_n_by_key(
        durations, ["location"], [desc("duration_ms"), "id"], limit, "slow_rank"
    )
    return slowest.select("location", "slow_rank", "id", "bunny_name", "duration_ms")


def approx_duration_quantiles(order_log: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 delivery durations per delivery date and overall, within 0.05% rank error."""
    periods = explode(array(utc_date("end_time").cast("string"), lit(ALL_PERIODS)))
    percents = (50, 90, 99)
    quantiles = percentile_approx(
        "duration_ms", [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    estimates = [
        quantiles[index].alias(f"p{percent}_ms")
        for index, percent in enumerate(percents)
    ]
    durations = compute_delivery_durations(order_log).withColumn("period", periods)
    return durations.groupBy("period").agg(count("*").alias("order_count"), *estimates)
