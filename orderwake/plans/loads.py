"""Per-location load over time, incremented by each shipment and decremented by each delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, max_by, min_by, when

from orderwake.functions.orders import has_status
from orderwake.operators.counters import with_non_negative_counter
from orderwake.operators.joins import union_by_name
from orderwake.operators.timeline import Timeline, running_sum
from orderwake.plans.dispatch import LOCATION_KEYS, MAX_LOAD
from orderwake.schemas import DELIVERED, SHIPPED
from orderwake.session import materialise


def compute_running_load(
    order_log: DataFrame, initial_loads: DataFrame | None = None
) -> DataFrame:
    """Return Shipped and Delivered rows with their location's running load as ``level``, clamped at 0.

    ``absorbed`` is the running count of deliveries that occurred at zero load. ``initial_loads`` provides each
    location's starting ``current_load``; its rows are also returned, with null ``seq`` and ``status``.
    """
    delta = when(has_status(SHIPPED), 1).otherwise(-1)
    load_events = order_log.where(has_status(SHIPPED, DELIVERED)).withColumn(
        "step", delta
    )
    if initial_loads is not None:
        load_events = union_by_name(
            load_events,
            initial_loads.select(*LOCATION_KEYS, col("current_load").alias("step")),
        )
    return with_non_negative_counter(
        load_events, LOCATION_KEYS, ["seq"], col("step")
    ).drop("step")


def find_overload_intervals(
    order_log: DataFrame, max_load: int = MAX_LOAD
) -> DataFrame:
    """Return the intervals in which a location's load exceeded ``max_load``, numbered from 1 per location.

    An interval starts with the shipment that exceeds the limit and ends with the delivery that brings the load back
    to it, so ``ended_at`` is null for an ongoing interval. Both timestamps are arrival times.
    """
    load = col("level")
    is_shipment = has_status(SHIPPED)
    is_start = is_shipment & (load == max_load + 1)
    is_end = ~is_shipment & (load == max_load)
    overload_events = compute_running_load(order_log).where(
        (is_shipment & (load > max_load)) | is_end
    )
    timeline = Timeline(
        materialise(
            overload_events.select(
                *LOCATION_KEYS, "seq", "arrived_at", "status", "level"
            )
        ),
        LOCATION_KEYS,
        ["seq"],
    )
    interval_events = (
        timeline.scan(spell_no=running_sum(is_start.cast("int")))
        .rows()
        .where(col("spell_no") > 0)
    )
    return interval_events.groupBy(*LOCATION_KEYS, "spell_no").agg(
        min_by("arrived_at", "seq").alias("started_at"),
        min_by("arrived_at", when(is_end, col("seq"))).alias("ended_at"),
        F.max(load).alias("peak_load"),
        count_if(is_shipment).alias("excess_shipments"),
    )


def compute_load_metrics(
    order_log: DataFrame, previous_metrics: DataFrame, max_load: int = MAX_LOAD
) -> DataFrame:
    """Aggregate ``compute_running_load`` per location, continuing from a prior call's result, ``previous_metrics``.

    ``over_limit_count`` counts shipments made when the load was already at or above ``max_load``, and
    ``ignored_count`` counts deliveries that occurred at zero load.
    """
    loads_by_location = compute_running_load(order_log, previous_metrics).groupBy(
        LOCATION_KEYS
    )
    batch_metrics = loads_by_location.agg(
        max_by("level", "seq").alias("current_load"),
        F.max("level").alias("peak_load"),
        count_if(has_status(SHIPPED) & (col("level") > max_load)).alias(
            "over_limit_count"
        ),
        F.max("absorbed").alias("ignored_count"),
    )
    load_aggs = [F.max(name).alias(name) for name in ("current_load", "peak_load")]
    count_aggs = [
        F.sum(name).alias(name) for name in ("over_limit_count", "ignored_count")
    ]
    return (
        union_by_name(batch_metrics, previous_metrics.drop("current_load"))
        .groupBy(LOCATION_KEYS)
        .agg(*load_aggs, *count_aggs)
    )
