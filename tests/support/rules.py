"""Invariant checks for results with more than one valid output, such as courier assignments or delays.

Each check takes the result rows and the data directory, and accepts any output the business rules allow.
"""

from __future__ import annotations

import json
from collections import Counter
from functools import cache

from orderwake.schemas import MESSAGE_SCHEMA
from orderwake.sources.messages import COURIER_FORMAT, ORDER_FORMAT, ROUTE_FORMAT
from orderwake.sources.stores import AppendLog
from tests.support import models
from tests.support.models import (
    MILLISECOND,
    courier_of,
    get_available_couriers,
    is_valid_delay,
    get_latest_by_key,
)
from tests.support.rows import collected, load


def index_by_key(rows, *columns):
    """Index rows by the given key columns, asserting that the keys are unique."""
    by_key = {
        (
            row[columns[0]]
            if len(columns) == 1
            else tuple(row[name] for name in columns)
        ): row
        for row in rows
    }
    assert len(by_key) == len(rows)
    return by_key


def read_published_messages(spark, topic, fmt):
    """Read and decode a topic's messages, asserting that each is valid, correctly keyed and has a unique ``seq``."""
    messages = collected(AppendLog(spark, topic, MESSAGE_SCHEMA).read())
    records = models.decode_valid_messages(messages, fmt)
    assert len(index_by_key(records, "seq")) == len(messages)
    assert all(
        json.loads(row["msg_key"]) == {fmt.key.name: row[fmt.key.column]}
        for row in records
    )
    return records


def check_production(rows, data_dir):
    _check_responses(rows, data_dir, "New", "EggIsReady", lambda source: 5)


def check_delivery(rows, data_dir):
    _check_responses(
        rows, data_dir, "Shipped", "Delivered", lambda source: source["distance"]
    )


def check_dispatcher(rows, data_dir, max_load=2):
    orders = models.records(data_dir, ORDER_FORMAT)
    routes = models.read_compacted_topic(data_dir, ROUTE_FORMAT)
    available_couriers = get_available_couriers(
        models.read_compacted_topic(data_dir, COURIER_FORMAT)
    )
    orders_by_seq = index_by_key(orders, "seq")
    outcomes = {seq: row["outcome"] for seq, row in index_by_key(rows, "seq").items()}
    assert outcomes == models.dispatch_messages(
        orders, routes, bool(available_couriers), max_load
    )
    for row in rows:
        _check_decision(row, orders_by_seq[row["seq"]], routes, available_couriers)


def check_dispatch_pass(rows, data_dir, max_load=4):
    orders = get_latest_by_key(load(data_dir, "order_log"), "id")
    routes = get_latest_by_key(load(data_dir, "route_log"), "location")
    available_couriers = get_available_couriers(
        get_latest_by_key(load(data_dir, "courier_log"), "bunny_name")
    )
    outcomes = {
        order_id: row["outcome"] for order_id, row in index_by_key(rows, "id").items()
    }
    assert outcomes == models.dispatch_once(
        orders.values(), routes, len(available_couriers), max_load
    )
    index_by_key([row for row in rows if row["outcome"] == "shipped"], "bunny_name")
    for row in rows:
        _check_decision(row, orders[row["id"]], routes, available_couriers)


def check_live_fleet(rows, data_dir, max_load=2):
    orders = models.records(data_dir, ORDER_FORMAT)
    ready_orders = {row["seq"]: row for row in orders if row["status"] == "EggIsReady"}
    assert index_by_key(rows, "seq").keys() == ready_orders.keys()

    trips = [row for row in rows if row["outcome"] == "shipped"]
    topics = {
        fmt: models.decode_valid_messages(load(data_dir, f"{fmt.topic}_messages"), fmt)
        for fmt in (ROUTE_FORMAT, COURIER_FORMAT)
    }

    @cache
    def get_state_as_of(fmt, time):
        latest = get_latest_by_key(
            [row for row in topics[fmt] if time is None or row["arrived_at"] <= time],
            fmt.key.column,
        )
        return {key: row for key, row in latest.items() if row["msg_value"] is not None}

    return_times = {}
    for trip in sorted(trips, key=lambda trip: (trip["leaves_at"], trip["returns_at"])):
        leaves_at = trip["leaves_at"]
        assert leaves_at >= ready_orders[trip["seq"]][
            "arrived_at"
        ] and leaves_at >= return_times.get(trip["bunny_name"], leaves_at)
        assert trip["distance"] == len(
            get_state_as_of(ROUTE_FORMAT, leaves_at)[trip["delivery_location"]]["route"]
        )
        assert trip["bunny_name"] in get_available_couriers(
            get_state_as_of(COURIER_FORMAT, leaves_at)
        )
        assert is_valid_delay(trip["returns_at"] - leaves_at, trip["distance"])
        return_times[trip["bunny_name"]] = trip["returns_at"]

    if any(row["outcome"] == "no_free_courier" for row in rows):
        latest_arrival = max(
            row["arrived_at"]
            for row in [
                *ready_orders.values(),
                *topics[COURIER_FORMAT],
                *topics[ROUTE_FORMAT],
            ]
        )
        assert all(
            return_times[name] >= latest_arrival
            for name in get_available_couriers(get_state_as_of(COURIER_FORMAT, None))
        )

    delivered_counts = Counter(
        row["delivery_location"] for row in orders if row["status"] == "Delivered"
    )
    for location, count in Counter(trip["delivery_location"] for trip in trips).items():
        assert count <= max_load + delivered_counts[location]


def check_releases(rows, data_dir):
    couriers = get_latest_by_key(load(data_dir, "courier_log"), "bunny_name")
    updates = index_by_key(rows, "seq", "kind")
    log = load(data_dir, "order_log")
    shipments = [
        row for row in log if row["status"] == "Shipped" and courier_of(row) in couriers
    ]
    assert len(updates) == 2 * len(shipments)
    for shipment in shipments:
        allocation = updates[shipment["seq"], "allocate"]
        release = updates[shipment["seq"], "release"]
        assert allocation["bunny_name"] == release["bunny_name"] == courier_of(shipment)
        assert (allocation["location"], release["location"]) == (
            shipment["delivery_location"],
            "",
        )
        assert (
            allocation["event_time"]
            == release["event_time"]
            == couriers[courier_of(shipment)]["event_time"]
        )
        assert allocation["due_at"] == shipment["arrived_at"]
        assert is_valid_delay(
            release["due_at"] - shipment["arrived_at"], shipment["distance"]
        )


def check_lifecycle(rows, data_dir):
    routes = get_latest_by_key(load(data_dir, "route_log"), "location")
    available_couriers = get_available_couriers(
        get_latest_by_key(load(data_dir, "courier_log"), "bunny_name")
    )
    new_orders = [
        row
        for row in load(data_dir, "order_intake")
        if row["status"] == "New" and row["event_time"]
    ]
    expected_keys = {
        (row["id"], row["delivery_location"], row["event_time"]) for row in new_orders
    }
    assert (
        index_by_key(rows, "id", "delivery_location", "created_time").keys()
        == expected_keys
    )
    for row in rows:
        assert is_valid_delay(row["ready_time"] - row["created_time"], 5)
        if available_couriers and row["delivery_location"] in routes:
            assert (
                row["final_status"] == "Delivered"
                and row["bunny_name"] in available_couriers
            )
            assert row["distance"] == len(routes[row["delivery_location"]]["route"])
            assert row["shipped_time"] == row["ready_time"] + MILLISECOND
            assert is_valid_delay(
                row["delivered_time"] - row["shipped_time"], row["distance"]
            )
        else:
            assert row["final_status"] == "EggIsReady"
            assert (
                row["distance"]
                is row["bunny_name"]
                is row["shipped_time"]
                is row["delivered_time"]
                is None
            )


def _check_responses(rows, data_dir, input_status, output_status, get_min_delay):
    sources = {
        row["seq"]: row
        for row in models.records(data_dir, ORDER_FORMAT)
        if row["status"] == input_status
    }
    assert index_by_key(rows, "seq").keys() == sources.keys()
    for row in rows:
        source = sources[row["seq"]]
        assert all(
            row[name] == source[name]
            for name in ("id", "delivery_location", "distance")
        )
        assert (row["status"], row["bunny_name"]) == (output_status, courier_of(source))
        assert row["source_time"] == source["event_time"]
        assert is_valid_delay(
            row["event_time"] - source["event_time"], get_min_delay(source)
        )


def _check_decision(row, source, routes, available_couriers):
    assert (row["id"], row["delivery_location"]) == (
        source["id"],
        source["delivery_location"],
    )
    if row["outcome"] == "shipped":
        assert row["bunny_name"] in available_couriers and row["distance"] == len(
            routes[row["delivery_location"]]["route"]
        )
        assert row["shipped_time"] == (
            source["event_time"] and source["event_time"] + MILLISECOND
        )
    else:
        assert row["bunny_name"] is row["distance"] is row["shipped_time"] is None
