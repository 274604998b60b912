"""Forecast new orders per location and hour.

Each location's mean daily order count is distributed using an hourly profile. Most locations have too few orders to
estimate a profile reliably, so each is smoothed towards the global profile with a prior weight of ``PRIOR_ORDERS``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    explode,
    get,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from orderwake.functions.orders import has_status, coalesce_zero
from orderwake.functions.times import utc_date, utc_hour
from orderwake.models.holdout import last_arrival_date
from orderwake.operators.latest import earliest_by_key
from orderwake.schemas import NEW
from orderwake.session import materialise

PRIOR_ORDERS = 1_000
HOURS = range(24)


def hourly_demand(order_log: DataFrame) -> DataFrame:
    """Return the order ``count`` per location, ``day`` and ``hour``, using each order's earliest New event."""
    new_events = order_log.where(has_status(NEW) & col("event_time").isNotNull())
    orders = earliest_by_key(new_events, ["id"], ["event_time", "seq"])
    day = utc_date("event_time").alias("day")
    hour = utc_hour("event_time").alias("hour")
    return orders.groupBy("delivery_location", day, hour).count()


def forecast_last_day(order_log: DataFrame) -> DataFrame:
    """Return actual and forecast hourly order counts on the log's last day for each location with earlier orders."""
    test_day = last_arrival_date(order_log)
    count = col("count")
    split_counts = {
        "past": when(col("day") < test_day, count),
        "actual": when(col("day") == test_day, count),
    }
    demand = materialise(hourly_demand(order_log).withColumns(split_counts))

    history = (
        demand.where(col("past").isNotNull())
        .groupBy("day", "hour")
        .agg(F.sum("past").alias("past"))
    )
    hourly_aggs = [
        coalesce_zero(F.sum(when(col("hour") == hour, col("past")))) for hour in HOURS
    ]
    n_days, *hourly_totals = history.agg(count_distinct("day"), *hourly_aggs).first()
    global_profile = lit(
        [total / max(sum(hourly_totals), 1) for total in hourly_totals]
    )

    location_hours = demand.groupBy("delivery_location", "hour").agg(
        *[F.sum(name).alias(name) for name in split_counts]
    )
    by_hour = map_from_entries(collect_list(struct("hour", struct(*split_counts))))
    locations = location_hours.groupBy("delivery_location").agg(
        by_hour.alias("by_hour"), F.sum("past").alias("past")
    )
    grid = locations.where(col("past") > 0).withColumn(
        "hour_of_day", explode(lit(list(HOURS)))
    )

    hour_counts = try_element_at("by_hour", "hour_of_day")
    share = (
        coalesce_zero(hour_counts["past"])
        + PRIOR_ORDERS * get(global_profile, "hour_of_day")
    ) / (col("past") + PRIOR_ORDERS)
    forecast = (col("past") / max(n_days, 1) * share).alias("forecast_orders")
    return grid.select(
        "delivery_location",
        "hour_of_day",
        coalesce_zero(hour_counts["actual"]).alias("actual_orders"),
        forecast,
    )
