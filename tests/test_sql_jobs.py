"""Tests for user-defined SQL reports."""

from __future__ import annotations

import json
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from orderwake.functions.times import HOUR
from orderwake.schemas import LONG, MESSAGE_SCHEMA, STRING, schema
from orderwake.sources.databases import open_table
from orderwake.sources.messages import REJECTS_SCHEMA
from orderwake.sources.stores import AppendLog, KeyedTable
from orderwake.streaming.reports import start_count_report
from orderwake.streaming.sql import start_sql_job
from orderwake.streaming.state_sql import start_state_feed, start_state_report
from tests.support.restarts import crash_before_commit
from tests.support.rows import (
    at,
    collected,
    courier_message,
    make_message,
    order_message,
    route_message,
    values,
)

COUNT_PER_MINUTE_SQL = "SELECT window.start AS minute, count(*) AS n FROM orders_append GROUP BY window(eventTime, '1 minute')"


def make_sql_job_starter(statement, kind="order", **options):
    return lambda spark, *paths: start_sql_job(
        spark, statement, kind, *paths, **options
    )


def read_output(site):
    return {
        key: amount
        for key, amount in map(
            dict.values, collected(KeyedTable.load(site.spark, site.output).read())
        )
    }


def new_order_message(seq, seconds):
    return order_message(seconds, "New", f"o{seq}") | {"seq": seq}


@pytest.mark.parametrize(("lateness", "late"), [(None, [4, 7]), (HOUR, [])])
def test_every_message_is_counted_or_rejected(site, lateness, late):
    start_job = make_sql_job_starter(
        COUNT_PER_MINUTE_SQL, keys=["minute"], lateness=lateness
    )
    pre_epoch_time = datetime(1969, 7, 20, tzinfo=UTC)
    pre_epoch_message = new_order_message(1, (pre_epoch_time - at(0)).total_seconds())
    malformed_message = new_order_message(5, 0) | {"msg_value": "["}
    site.run(
        start_job,
        order_messages=[
            pre_epoch_message,
            new_order_message(2, 10),
            new_order_message(3, 100),
            new_order_message(4, 20),
            malformed_message,
        ],
    )
    site.run(
        start_job,
        order_messages=[new_order_message(6, 99), new_order_message(7, 98.999)],
    )
    assert read_output(site) == {
        pre_epoch_time: 1,
        at(0): 2 - (4 in late),
        at(60): 3 - (7 in late),
    }
    rejected_rows = values(
        site.set_aside(REJECTS_SCHEMA).where("msg_value IS NOT NULL"), "reason", "seq"
    )
    assert rejected_rows == [*[("late", seq) for seq in late], ("not_object", 5)]


def test_null_is_a_valid_grouping_key(site):
    statement = (
        "SELECT location, count(*) AS n FROM bunny_location_append GROUP BY location"
    )
    start_job = make_sql_job_starter(statement, "courier", keys=["location"])
    site.run(
        start_job,
        courier_messages=[courier_message(1, "Ada"), courier_message(2, "Ada", "Pier")],
    )
    crash_before_commit(site.checkpoint)
    site.run(start_job, courier_messages=[courier_message(3, "Bo")])
    assert read_output(site) == {None: 2, "Pier": 1}


def test_statement_without_keys_appends_and_can_join_views(spark, site):
    site.spark = spark.newSession()
    site.spark.sql("VALUES ('Pier', 'coast') AS t(location, district)").createTempView(
        "districts"
    )
    statement = """
        WITH lengths AS (SELECT location, size(route) AS distance FROM location_route_append)
        SELECT '{' || district || '}' AS label, distance FROM lengths JOIN districts USING (location) -- a comment"""
    for seq, streets in enumerate([["Ash"], ["Ash", "Elm"]]):
        routes = [
            route_message(2 * seq, "Pier", streets),
            route_message(2 * seq + 1, "Moor", streets),
        ]
        site.run(make_sql_job_starter(statement, "route"), route_messages=routes)
    output_df = spark.read.parquet(site.output, recursiveFileLookup=True)
    assert values(output_df, "label", "distance") == [("{coast}", 1), ("{coast}", 2)]


def test_missing_key_column_raises(site):
    with pytest.raises(ValueError, match="no column hour"):
        site.run(
            make_sql_job_starter(COUNT_PER_MINUTE_SQL, keys=["hour"]), order_messages=[]
        )


def test_custom_count_reflects_updates_and_deletes(site):
    def start_job(spark, *paths):
        return start_count_report(
            spark,
            "order",
            "CASE WHEN status = 'Shipped' THEN delivery_location END",
            *paths,
        )

    site.run(
        start_job,
        order_messages=[
            order_message(seq, "Shipped", order_id)
            for seq, order_id in enumerate("abc")
        ],
    )
    assert read_output(site) == {"Pier": 3}
    updates = [
        order_message(3, "Delivered", "a"),
        order_message(4, "Shipped", "b", "Moor"),
    ]
    site.run(start_job, order_messages=[*updates, make_message(5, {"id": "c"}, None)])
    assert read_output(site) == {"Moor": 1}


def shipped_message(seq, order_id, location, distance):
    fields = {
        "deliveryLocation": location,
        "eventTime": "2025-03-30 00:00:00",
        "status": "Shipped",
    }
    return make_message(seq, {"id": order_id}, fields | {"distance": distance})


@pytest.mark.parametrize(
    ("home", "scope"), [("folder", []), ("database", ["deliveryLocation", "status"])]
)
def test_sum_over_current_orders_handles_updates_deletes_and_replays(
    request, spark, site, home, scope
):
    statement = """
        SELECT deliveryLocation AS place, status, count(*) AS n, sum(distance) AS total FROM orders GROUP BY ALL"""
    report_address = (
        site.output
        if home == "folder"
        else f"{request.getfixturevalue('database')}#sums"
    )
    keys = ["place", "status"]

    def start_job(session, orders, _, checkpoint):
        return start_state_report(
            session, statement, report_address, keys, checkpoint, orders, scope=scope
        )

    def run_and_get_totals(*messages):
        site.run(start_job, order_messages=messages)
        table = open_table(
            spark,
            report_address,
            schema(place=STRING, status=STRING, n=LONG, total=LONG),
            keys,
        )
        return values(table.read(), "place", "n", "total")

    first_batch = (
        shipped_message(1, "a", "Pier", 3),
        shipped_message(2, "b", "Pier", -1),
        shipped_message(3, "c", "Dune", None),
    )
    assert run_and_get_totals(*first_batch, shipped_message(4, "d", "Fen", 1)) == [
        ("Dune", 1, 0),
        ("Fen", 1, 1),
        ("Pier", 2, 2),
    ]
    second_batch = (
        shipped_message(5, "a", "Moor", 4),
        make_message(6, {"id": "c"}, None),
        shipped_message(7, "b", "Moor", "far"),
    )
    assert run_and_get_totals(*second_batch) == [
        ("Fen", 1, 1),
        ("Moor", 1, 4),
        ("Pier", 1, -1),
    ]
    crash_before_commit(site.checkpoint)
    assert run_and_get_totals(shipped_message(8, "b", "Moor", 2)) == [
        ("Fen", 1, 1),
        ("Moor", 2, 6),
    ]
    assert values(site.set_aside(REJECTS_SCHEMA), "seq") == [(7,)]


def test_multi_table_feed_emits_only_changed_rows(spark, site):
    statement = """
        SELECT id, size(route) AS streets, (SELECT count(*) FROM orders_append a WHERE a.id = o.id) AS messages
        FROM orders o JOIN location_route ON deliveryLocation = location"""

    def start_job(session, orders, routes, sink, checkpoint):
        return start_state_feed(
            session,
            statement,
            sink,
            ["id"],
            checkpoint,
            orders,
            routes=routes,
            scope=["id"],
        )

    routes = [route_message(1, "Pier", ["Ash"]), route_message(2, "Moor", [])]
    site.run(
        start_job, order_messages=[order_message(1, "New", "a")], route_messages=routes
    )
    site.run(
        start_job,
        order_messages=[order_message(seq, "New", "b", "Moor") for seq in (2, 3)],
        route_messages=[],
    )
    crash_before_commit(site.checkpoint)
    site.run(
        start_job,
        order_messages=[],
        route_messages=[make_message(3, {"location": "Pier"}, None)],
    )
    change_feed = values(
        AppendLog(spark, site.output, MESSAGE_SCHEMA).read(),
        "seq",
        "msg_key",
        "msg_value",
    )
    assert [
        (json.loads(key), value and json.loads(value)) for _, key, value in change_feed
    ] == [
        ({"id": "a"}, {"id": "a", "streets": 1, "messages": 1}),
        ({"id": "b"}, {"id": "b", "streets": 0, "messages": 2}),
        ({"id": "a"}, None),
    ]


def test_duplicate_result_keys_fail_the_job(site):
    def start_job(session, orders, report_address, checkpoint):
        return start_state_report(
            session,
            "SELECT status, id FROM orders",
            report_address,
            ["status"],
            checkpoint,
            orders,
        )

    with pytest.raises(StreamingQueryException, match="several rows for the key"):
        site.run(
            start_job,
            order_messages=[order_message(1, "New", "a"), order_message(2, "New", "b")],
        )
