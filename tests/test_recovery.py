"""Tests that recovery unblocks orders and couriers stalled by lost messages without affecting other records."""

from __future__ import annotations

from orderwake.plans import recovery
from orderwake.schemas import COURIER_LOG_SCHEMA, ORDER_LOG_SCHEMA
from orderwake.sources.messages import COURIER_FORMAT, ORDER_FORMAT
from orderwake.sources.tables import table_path
from orderwake.sources.topics import open_topic
from orderwake.streaming.services import start_factory
from tests.support.rows import (
    at,
    create_dataframe,
    order_row,
    order_message,
    values,
    write_tables,
)


def test_only_timed_out_new_and_shipped_orders_are_stalled(spark):
    histories = {
        "new": ["New"],
        "shipped": ["New", "EggIsReady", "Shipped", "New"],
        "queued": ["New", "EggIsReady"],
        "repeated after delivery": ["Delivered", "Shipped"],
        "cancelled": ["New", "Cancelled"],
    }
    events = [
        (order_id, status)
        for order_id, statuses in histories.items()
        for status in statuses
    ]
    log = [
        order_row(seq, status, id=order_id, arrived=0)
        for seq, (order_id, status) in enumerate(events)
    ]
    log += [
        order_row(50, "New", id="recent", arrived=0.001),
        order_row(51, "Delivered", id="last", arrived=300),
    ]
    stalled_df = recovery.find_stalled_orders(
        create_dataframe(spark, log, ORDER_LOG_SCHEMA)
    )
    assert values(stalled_df, "id", "status") == [
        ("new", "New"),
        ("shipped", "Shipped"),
    ]


def test_resent_orders_are_processed_and_not_resent_again(spark, site):
    messages = [
        order_message(0, "New", "a"),
        order_message(4, "New", "b"),
        order_message(999, "Delivered", "c"),
    ]
    topic = table_path(
        write_tables(site.feed, order_messages=messages), "order_messages"
    )

    def read_order_log():
        return ORDER_FORMAT.records(
            ORDER_FORMAT.decode(open_topic(spark, topic).read())
        )

    start_factory(spark, topic, site.output, site.checkpoint).wait()
    assert recovery.resend_orders(read_order_log(), topic).count() == 2
    start_factory(spark, topic, topic, site.checkpoint).wait()

    current_df = ORDER_FORMAT.current(ORDER_FORMAT.from_log(read_order_log()))
    assert values(current_df, "id", "status") == [
        ("a", "EggIsReady"),
        ("b", "EggIsReady"),
        ("c", "Delivered"),
    ]
    assert read_order_log().select("seq").distinct().count() == 7
    assert recovery.resend_orders(read_order_log(), topic).isEmpty()


def test_courier_is_released_only_after_timeout_with_no_active_shipment(
    spark, tmp_path
):
    assignment_times = {"Ada": 0, "Bo": 0, "Cy": 300}
    couriers = [
        {
            "seq": seq,
            "arrived_at": at(assigned_at),
            "bunny_name": name,
            "location": "Pier",
            "event_time": None,
        }
        for seq, (name, assigned_at) in enumerate(assignment_times.items())
    ]
    orders_df = create_dataframe(
        spark, [order_row(1, "Shipped", bunny=["Bo"])], ORDER_LOG_SCHEMA
    )
    releases_df = recovery.release_couriers(
        create_dataframe(spark, couriers, COURIER_LOG_SCHEMA), orders_df, str(tmp_path)
    )
    assert values(
        COURIER_FORMAT.records(COURIER_FORMAT.decode(releases_df)),
        *COURIER_FORMAT.columns,
    ) == [("Ada", "", at(0))]
