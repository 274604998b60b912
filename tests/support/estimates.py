"""Validate sketch estimates and model outputs against exact values computed row by row."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timedelta

from tests.support.models import MILLISECOND, courier_of
from tests.support.rows import load
from tests.support.rules import index_by_key


def get_earliest_rows(order_log, status):
    """Return each order's earliest row with ``status`` by event time, keyed by order ID."""
    timestamped_rows = [
        row for row in order_log if row["status"] == status and row["event_time"]
    ]
    return {
        row["id"]: row
        for row in sorted(
            timestamped_rows,
            key=lambda row: (row["event_time"], row["seq"]),
            reverse=True,
        )
    }


def get_last_arrival_date(order_log):
    return max((row["arrived_at"].date() for row in order_log), default=None)


def compute_trip_durations(order_log):
    """Return the start row of each completed trip, with its duration added as ``actual_ms``."""
    shipped_rows = [
        row
        for row in order_log
        if row["status"] == "Shipped"
        and row["event_time"]
        and (row["distance"] or 0) > 0
    ]
    starts = {row["id"]: row for row in reversed(shipped_rows)}
    ends = get_earliest_rows(order_log, "Delivered")
    durations = {
        order_id: ends[order_id]["event_time"] - starts[order_id]["event_time"]
        for order_id in starts.keys() & ends.keys()
    }
    return [
        starts[order_id] | {"actual_ms": duration // MILLISECOND}
        for order_id, duration in durations.items()
        if duration >= timedelta()
    ]


def check_hot_locations(rows, data_dir):
    counts = Counter(
        row["delivery_location"]
        for row in load(data_dir, "order_log")
        if row["status"] == "New"
    )
    estimates = index_by_key(rows, "delivery_location")
    total = counts.total()
    assert {
        location for location, count in counts.items() if count >= 0.01 * total
    } <= estimates.keys()
    for location, row in estimates.items():
        assert row["total_orders"] == total and counts[location] >= 0.008 * total
        assert abs(row["approx_orders"] - counts[location]) <= 0.001 * total


def check_distinct_counts(rows, data_dir):
    groups = defaultdict(list)
    estimates = index_by_key(rows, "period", "status")
    for row in load(data_dir, "order_log"):
        for period in (str(row["arrived_at"].date()), "all"):
            groups[period, row["status"]].append(row)
    assert estimates.keys() == groups.keys()
    for key, group in groups.items():
        order_ids = {row["id"] for row in group}
        couriers = set(map(courier_of, group)) - {None}
        assert estimates[key]["message_count"] == len(group)
        for column, exact_count in (
            ("approx_orders", len(order_ids)),
            ("approx_couriers", len(couriers)),
        ):
            assert abs(estimates[key][column] - exact_count) <= (
                exact_count and max(2, 0.05 * exact_count)
            )


def check_quantiles(rows, data_dir):
    order_log = load(data_dir, "order_log")
    durations_by_period = defaultdict(list)
    estimates = index_by_key(rows, "period")
    starts = get_earliest_rows(order_log, "New")
    for order_id, end in get_earliest_rows(order_log, "Delivered").items():
        if order_id in starts and end["event_time"] >= starts[order_id]["event_time"]:
            for period in (str(end["event_time"].date()), "all"):
                durations_by_period[period].append(
                    (end["event_time"] - starts[order_id]["event_time"]) // MILLISECOND
                )
    assert estimates.keys() == durations_by_period.keys()
    for period, durations in durations_by_period.items():
        durations.sort()
        assert estimates[period]["order_count"] == len(durations)
        for percentile in (50, 90, 99):
            min_rank = max(math.floor((percentile - 0.5) / 100 * len(durations)), 1)
            max_rank = min(
                math.ceil((percentile + 0.5) / 100 * len(durations)), len(durations)
            )
            assert (
                durations[min_rank - 1]
                <= estimates[period][f"p{percentile}_ms"]
                <= durations[max_rank - 1]
            )


def check_trip_times(rows, data_dir):
    order_log = load(data_dir, "order_log")
    cutoff_date = get_last_arrival_date(order_log)
    holdout_trips = [
        trip
        for trip in compute_trip_durations(order_log)
        if trip["event_time"].date() >= cutoff_date
    ]
    expected = {
        trip["id"]: (trip["distance"], trip["actual_ms"]) for trip in holdout_trips
    }
    assert {
        order_id: (row["distance"], row["actual_ms"])
        for order_id, row in index_by_key(rows, "id").items()
    } == expected
    assert all(0 <= row["predicted_ms"] < math.inf for row in rows)


def check_risks(rows, data_dir):
    order_log = load(data_dir, "order_log")
    cutoff_date = get_last_arrival_date(order_log)
    ends = get_earliest_rows(order_log, "Delivered")
    expected = {
        order_id: order_id not in ends
        or ends[order_id]["event_time"] - start["event_time"] >= timedelta(minutes=5)
        for order_id, start in get_earliest_rows(order_log, "New").items()
        if start["event_time"].date() >= cutoff_date
    }
    assert {
        order_id: row["is_late"] for order_id, row in index_by_key(rows, "id").items()
    } == expected
    assert all(0 <= row["risk"] <= 1 for row in rows)


def check_forecast(rows, data_dir):
    order_log = load(data_dir, "order_log")
    forecast_date = get_last_arrival_date(order_log)
    orders = [
        (row["delivery_location"], row["event_time"])
        for row in get_earliest_rows(order_log, "New").values()
    ]
    hourly_counts = Counter(
        (location, event_time.hour)
        for location, event_time in orders
        if event_time.date() == forecast_date
    )
    expected = {
        (location, hour): hourly_counts[location, hour]
        for location, event_time in orders
        if event_time.date() < forecast_date
        for hour in range(24)
    }
    forecasts = index_by_key(rows, "delivery_location", "hour_of_day")
    assert {key: row["actual_orders"] for key, row in forecasts.items()} == expected
    assert all(0 <= row["forecast_orders"] < math.inf for row in rows)
