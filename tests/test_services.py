"""Batch-level service tests: published messages, rejected and pending records, and shared topics."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

import pytest
from orderwake.plans import dispatch, seeds
from orderwake.plans.reports import DURATION_REPORT, read_report_rows
from orderwake.schemas import (
    COURIER_ROSTER_SCHEMA,
    ORDER_INTAKE_SCHEMA,
    ORDER_LOG_SCHEMA,
    ROUTE_SHEET_SCHEMA,
)
from orderwake.sources.messages import COURIER_FORMAT, ORDER_FORMAT, REJECTS_SCHEMA
from orderwake.sources.stores import AppendLog
from orderwake.sources.tables import read_table, read_tables, table_path
from orderwake.streaming import lifecycle, services
from orderwake.streaming.dispatcher import (
    read_dispatch_outcomes,
    start_dispatcher,
    start_live_dispatcher,
)
from orderwake.streaming.durations import start_duration_report
from orderwake.streaming.reports import start_monitoring
from tests.support import models
from tests.support.rows import (
    assert_same_rows,
    at,
    collected,
    courier_message,
    load,
    make_message,
    order_row,
    order_message,
    route_message,
    values,
    write_tables,
)
from tests.support.rules import read_published_messages

TOPICS = ("order_messages", "courier_messages", "route_messages")
ADA_COURIER = {
    "seq": 1,
    "arrived_at": at(0),
    "bunny_name": "Ada",
    "location": None,
    "event_time": at(0),
}
PIER_ROUTE = {
    "seq": 1,
    "arrived_at": at(0),
    "location": "Pier",
    "route": ["Ash", "Elm"],
}


def ready_message(seq, location="Pier"):
    return order_message(seq, "EggIsReady", f"o{seq}", location)


def outcomes_after(site, start, orders=(), couriers=(), routes=()):
    site.run(
        start,
        site.updates,
        **dict(zip(TOPICS, (orders, couriers, routes), strict=True)),
    )
    return dict(
        values(
            read_dispatch_outcomes(site.spark, site.output, site.checkpoint),
            "seq",
            "outcome",
        )
    )


def test_factory_publishes_valid_messages_and_rejects_invalid_ones(
    spark, site, data_dirs
):
    messages = load(data_dirs["awkward"], "order_messages")
    site.run(services.start_factory, order_messages=messages)
    assert {
        row["status"]
        for row in read_published_messages(spark, site.output, ORDER_FORMAT)
    } == {"EggIsReady"}
    decoded = [
        message | {"topic": "order"} | models.decode(message, ORDER_FORMAT)
        for message in messages
    ]
    assert_same_rows(
        site.set_aside(REJECTS_SCHEMA), [row for row in decoded if "reason" in row]
    )


def test_output_event_time_is_capped_at_year_9999(spark, site):
    fields = {
        "deliveryLocation": "Pier",
        "eventTime": "9999-12-31 23:59:58",
        "status": "New",
    }
    site.run(
        services.start_factory, order_messages=[make_message(1, {"id": "a"}, fields)]
    )
    assert read_published_messages(spark, site.output, ORDER_FORMAT)[0][
        "event_time"
    ] == datetime(9999, 12, 31, 23, 59, 59, 999_000, UTC)


def test_publishing_to_input_topic_continues_sequence_in_input_order(spark, site):
    site.output = table_path(site.feed, "order_messages")
    site.run(
        services.start_factory,
        order_messages=[order_message(seq, "New", f"o{seq}") for seq in range(1, 11)],
    )
    expected = enumerate(
        [
            (status, f"o{seq}")
            for status in ("New", "EggIsReady")
            for seq in range(1, 11)
        ],
        1,
    )
    assert [
        (row["seq"], (row["status"], row["id"]))
        for row in read_published_messages(spark, site.output, ORDER_FORMAT)
    ] == list(expected)


def test_consumers_can_start_on_empty_topics(spark, site):
    site.run(services.start_factory, order_messages=[])
    services.start_delivery(
        spark, site.updates, site.updates, f"{site.checkpoint}/delivery"
    ).wait()
    start_monitoring(
        spark,
        site.output,
        site.updates,
        f"{site.feed}/reports",
        f"{site.checkpoint}/monitoring",
    ).wait()
    assert read_report_rows(spark, f"{site.feed}/reports").isEmpty()


def test_pending_orders_ship_once_route_courier_and_capacity_are_available(site):
    run_batch = partial(outcomes_after, site, partial(start_dispatcher, max_load=1))
    assert run_batch(orders=[ready_message(1), ready_message(2)]) == {
        1: "no_route",
        2: "no_route",
    }
    assert run_batch(routes=[route_message(3, "Pier", [])]) == {
        1: "no_free_courier",
        2: "no_free_courier",
    }
    assert run_batch(couriers=[courier_message(4, "Ada", " ")]) == {
        1: "shipped",
        2: "location_full",
    }
    assert run_batch(orders=[order_message(5, "Delivered", "o1")]) == {
        1: "shipped",
        2: "shipped",
    }


def test_queue_order_is_preserved_when_route_is_deleted_and_restored(site):
    run_batch = partial(outcomes_after, site, partial(start_dispatcher, max_load=1))
    run_batch(
        [ready_message(seq) for seq in range(1, 8)],
        [courier_message(0, "Ada")],
        [route_message(0, "Pier", [])],
    )
    after_delete = run_batch(
        [ready_message(8), order_message(9, "Delivered", "o1")],
        routes=[make_message(1, {"location": "Pier"}, None)],
    )
    assert after_delete == {1: "shipped"} | dict.fromkeys(range(2, 9), "no_route")
    after_restore = run_batch(
        [ready_message(10), order_message(11, "Delivered", "o2")],
        routes=[route_message(2, "Pier", [])],
    )
    assert after_restore == dict.fromkeys([1, 2, 3], "shipped") | dict.fromkeys(
        [4, 5, 6, 7, 8, 10], "location_full"
    )


def test_every_allocation_is_released_before_the_next(spark, site, data_dirs):
    outcomes_after(
        site, start_dispatcher, *[load(data_dirs["awkward"], name) for name in TOPICS]
    )
    shipments = read_published_messages(spark, site.output, ORDER_FORMAT)
    updates = read_published_messages(spark, site.updates, COURIER_FORMAT)
    allocations = updates[::2]
    releases = updates[1::2]
    assert sorted(
        (row["bunny_name"], row["location"]) for row in allocations
    ) == sorted((row["bunny"][0], row["delivery_location"]) for row in shipments)
    assert [(row["bunny_name"], row["location"]) for row in releases] == [
        (a["bunny_name"], "") for a in allocations
    ]


@pytest.mark.parametrize(
    ("start", "moves"),
    [(start_dispatcher, ["Pier", ""]), (start_live_dispatcher, ["Pier"])],
)
def test_updates_published_to_courier_topic_supersede_existing_messages(
    spark, site, start, moves
):
    site.updates = table_path(site.feed, "courier_messages")
    enrolment = courier_message(0, "Ada") | {"seq": 2**40}
    outcomes_after(
        site,
        start,
        [ready_message(1)],
        [enrolment],
        [route_message(0, "Pier", ["Ash"])],
    )
    assert [
        row["location"]
        for row in read_published_messages(spark, site.updates, COURIER_FORMAT)
    ] == [None, *moves]


def test_lifecycle_resumes_pending_orders_when_route_arrives(spark, site):
    def run_and_get_statuses(**tables):
        write_tables(site.feed, **tables)
        input_paths = [
            table_path(site.feed, name)
            for name in ("order_intake", "courier_log", "route_log")
        ]
        lifecycle.run_lifecycle(spark, *input_paths, site.output, site.checkpoint)
        return [
            status
            for _, status in values(
                AppendLog(spark, site.output, ORDER_LOG_SCHEMA).read(), "seq", "status"
            )
        ]

    orders = [
        order_row(1, "New"),
        order_row(1, "New"),
        order_row(2, "Shipped", id="b"),
        order_row(3, "New", None, "c"),
    ]
    assert run_and_get_statuses(
        order_intake=orders, courier_log=[ADA_COURIER], route_log=[]
    ) == ["New", "EggIsReady"]
    assert run_and_get_statuses(route_log=[PIER_ROUTE]) == [
        "New",
        "EggIsReady",
        "Shipped",
        "Delivered",
    ]
    assert values(site.set_aside(ORDER_INTAKE_SCHEMA), "id") == [("b",), ("c",)]


def test_lifecycle_enforces_load_limit_and_publishes_courier_updates(spark, site):
    orders = [order_row(seq, "New", seq, f"o{seq}") for seq in range(3)]
    write_tables(
        site.feed,
        order_intake=orders,
        courier_log=[ADA_COURIER],
        route_log=[PIER_ROUTE],
    )
    input_paths = [
        table_path(site.feed, name)
        for name in ("order_intake", "courier_log", "route_log")
    ]
    lifecycle.run_lifecycle(
        spark, *input_paths, site.output, site.checkpoint, updates=site.updates
    )
    log = values(
        AppendLog(spark, site.output, ORDER_LOG_SCHEMA).read(), "seq", "status"
    )
    assert [(seq, status[0]) for seq, status in log] == list(
        enumerate("NNNEEESSDDSD", 1)
    )
    assert [
        row["location"]
        for row in read_published_messages(spark, site.updates, COURIER_FORMAT)
    ] == ["Pier", ""] * 3


@pytest.mark.parametrize(
    ("fleet", "expected"),
    [
        (1, ["shipped", "no_free_courier", "no_free_courier"]),
        (3, ["shipped", "shipped", "location_full"]),
    ],
)
def test_dispatch_round_writes_shipped_allocations_and_waiting_tables(
    spark, site, fleet, expected
):
    orders = [order_row(seq, "EggIsReady", id=f"o{seq}") for seq in range(3)] + [
        order_row(9, "Shipped")
    ]
    couriers = [
        ADA_COURIER | {"seq": seq, "bunny_name": f"c{seq}"} for seq in range(fleet)
    ]
    write_tables(
        site.feed, order_log=orders, courier_log=couriers, route_log=[PIER_ROUTE]
    )
    decisions_df = dispatch.dispatch_round(
        *read_tables(spark, site.feed, "order_log", "courier_log", "route_log"), 3
    )
    assert [outcome for _, outcome in values(decisions_df, "id", "outcome")] == expected

    dispatch.write_decisions(decisions_df, site.output)
    row_counts = [
        spark.read.parquet(f"{site.output}/{name}").count()
        for name in ("shipped", "allocations", "waiting")
    ]
    assert row_counts == [
        expected.count("shipped"),
        expected.count("shipped"),
        3 - expected.count("shipped"),
    ]


@pytest.mark.parametrize(
    ("source", "layout", "load_into", "table_at"),
    [
        (
            "courier_roster",
            COURIER_ROSTER_SCHEMA,
            seeds.enrol_couriers,
            seeds.courier_table,
        ),
        ("route_sheet", ROUTE_SHEET_SCHEMA, seeds.load_routes, seeds.route_table),
    ],
    ids=["couriers", "routes"],
)
def test_master_data_load_is_idempotent(
    spark, site, data_dirs, source, layout, load_into, table_at
):
    source_df = read_table(spark, data_dirs["awkward"], source)
    rejects_path = f"{site.checkpoint}/aside"
    load_into(source_df, site.output, rejects_path)
    first_load_rows = collected(table_at(spark, site.output).read())
    rejected_rows = collected(site.set_aside(layout))
    load_into(source_df, site.output, rejects_path)
    assert_same_rows(table_at(spark, site.output).read(), first_load_rows)
    assert_same_rows(
        rejected_rows,
        source_df.exceptAll(
            source_df.dropna(subset=source_df.drop("event_time").columns)
        ),
    )
