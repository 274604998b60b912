"""Test analytical queries on small inputs against hand-computed results, including ties and boundary cases."""

from __future__ import annotations

from datetime import date

import pytest

from orderwake.plans import quality
from orderwake.queries import couriers, dispatch, durations, history, routes, state
from orderwake.schemas import ORDER_LOG_SCHEMA
from orderwake.sources.stores import AppendLog
from tests.support.rows import (
    assert_same_rows,
    at,
    create_dataframe,
    order_row,
    values,
    write_tables,
)

DAY = date(2025, 3, 30)
NEXT_DAY = date(2025, 3, 31)


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query, expected, **tables):
        result_df = query(spark, write_tables(tmp_path, **tables))
        assert_same_rows(
            result_df,
            [dict(zip(result_df.columns, row, strict=True)) for row in expected],
        )

    return assert_query_result


def move(seq, courier_name, location, arrival_seconds):
    return {
        "seq": seq,
        "arrived_at": at(arrival_seconds),
        "bunny_name": courier_name,
        "location": location,
        "event_time": None,
    }


def route_row(seq, location, streets, arrival_seconds=0):
    return {
        "seq": seq,
        "arrived_at": at(arrival_seconds),
        "location": location,
        "route": streets,
    }


def make_trip_rows(*trips):
    """Build a Shipped and a Delivered row for each (courier, start, end) trip, with order IDs t0, t1, etc."""
    return [
        order_row(2 * n + offset, status, time, f"t{n}", bunny=[courier_name])
        for n, (courier_name, start, end) in enumerate(trips)
        for offset, (status, time) in enumerate(
            [("Shipped", start), ("Delivered", end)]
        )
    ]


def test_repeated_state_extends_version_and_reverted_state_starts_new_version(check):
    log = [
        order_row(1, "New"),
        order_row(2, "New"),
        order_row(3, "New", location="Moor"),
        order_row(4, "New", arrived=2),
    ]
    expected = [
        ("a", 1, "New", "Pier", at(1), at(3), False),
        ("a", 2, "New", "Moor", at(3), at(2), False),
        ("a", 3, "New", "Pier", at(2), None, True),
    ]
    check(history.order_state_history, expected, order_log=log)


def test_transitions_count_rows_and_orders(check):
    log = [order_row(seq, "New") for seq in (1, 2, 3)] + [
        order_row(5, "EggIsReady"),
        order_row(4, "Cancelled", id="b"),
    ]
    expected = [
        (None, "New", 1, 1, True),
        ("New", "New", 2, 1, False),
        ("New", "EggIsReady", 1, 1, True),
        (None, "Cancelled", 1, 1, False),
    ]
    check(history.status_transitions, expected, order_log=log)


def test_timeline_uses_highest_seq_received_before_end_of_minute(check):
    log = [
        order_row(2, "Shipped", arrived=59.999),
        order_row(1, "New", arrived=60),
        order_row(3, "Lost", id="b", arrived=180),
    ]
    counts = {0: (0, 1, 0), 60: (0, 1, 0), 180: (0, 1, 1)}
    stages = ("Open", "In Progress", "Delivered")
    expected = [
        (at(minute), *pair)
        for minute, stage_counts in counts.items()
        for pair in zip(stages, stage_counts, strict=True)
    ]
    check(history.fulfilment_timeline, expected, order_log=log)


def test_unmatched_starts_are_classified_by_reason(check):
    log = [order_row(1, "New", 0), order_row(2, "Delivered", 299.999)]
    log += [
        order_row(3, "New", 0, "b"),
        order_row(4, "Shipped", 5, "b"),
        order_row(5, "Delivered", 300, "b"),
    ]
    log += [
        order_row(6, "New", 0, "c"),
        order_row(7, "New", 0, "c"),
        order_row(8, "delivered", 1, "c"),
    ]
    log += [
        order_row(9, "New", 0, "d"),
        order_row(10, "EggIsReady", 1, "d"),
        order_row(11, "Delivered", None, "d"),
    ]
    expected = [
        (3, "b", at(0), "too_slow", "Shipped"),
        (6, "c", at(0), "restarted", "New"),
        (7, "c", at(0), "broken", "New"),
        (9, "d", at(0), "open", "EggIsReady"),
    ]
    check(durations.unmatched_starts, expected, order_log=log)


def test_order_counts_as_stuck_at_five_minutes_or_more(check):
    log = [
        order_row(1, "Shipped", id="z", arrived=0.5),
        order_row(2, "New", arrived=0.5),
    ]
    log += [
        order_row(3, "Lost", id="b", arrived=100),
        order_row(4, "New", id="c", arrived=100.001),
    ]
    log += [order_row(5, "Delivered", id="d", location="Moor", arrived=400)]
    check(state.undelivered_aging, [("Pier", 4, 3, "z", "Shipped", 399)], order_log=log)


def test_adjacent_trips_are_not_double_booked(check):
    log = make_trip_rows(
        ("Ada", 0, 10),
        ("Ada", 10, 30),
        ("Ada", 10, 20),
        ("Ada", 19, 19),
        ("ada", 15, 40),
    )
    expected = [("t2", "Ada", at(10), at(20), 1), ("t3", "Ada", at(19), at(19), 2)]
    check(
        couriers.courier_double_bookings,
        expected,
        order_log=[*log, log[0] | {"seq": 99}],
    )


def test_fleet_demand_counts_trips_in_every_hour_they_overlap(check):
    log = make_trip_rows(
        *[(f"c{n}", 3000, 4200) for n in range(5)],
        ("Ada", 5400, 5500),
        ("Ada", 10_700, 18_000),
    )
    expected = [(at(0), 5, 5, 5), (at(3600), 1, 6, 5), (at(7200), 1, 1, 1)]
    expected += [(at(10_800), 0, 1, 1), (at(14_400), 0, 1, 1)]
    check(couriers.fleet_demand_by_hour, expected, order_log=log)


def test_courier_utilisation_sums_busy_and_free_time(check):
    log = [
        move(1, "Ada", None, 0),
        move(2, "Ada", "Pier", 1),
        move(3, "Ada", "Pier", 4),
        move(4, "Ada", " ", 3),
    ]
    log += [move(5, "Ada", "\u00a0", 4), move(6, "Bo", "", 7)]
    check(
        couriers.courier_utilisation,
        [("Ada", 6000, 2000, 2, 0.75), ("Bo", 0, 0, 0, None)],
        courier_log=log,
    )


def test_leaderboard_deduplicates_orders_and_keeps_top_ten(check):
    names = ["b", "b", "a", *"ABCDEFGHI"]
    log = [
        order_row(n, "Delivered", 86_399.999, f"o{n}", bunny=[name], distance=-2)
        for n, name in enumerate(names)
    ]
    log[0]["distance"] = None
    log += [order_row(20, "Delivered", 86_400, "o0", bunny=["a"])]
    log += [order_row(21, "Delivered", 86_400, "p", bunny=["a"], distance=3)]
    expected = [
        (DAY, 1, "b", 2, -2),
        *[(DAY, rank, name, 1, -2) for rank, name in enumerate("ABCDEFGHI", 2)],
    ]
    check(
        couriers.courier_leaderboard,
        [*expected, (NEXT_DAY, 1, "a", 1, 3)],
        order_log=log,
    )


def test_allocation_matches_shipments_within_one_minute(check):
    log = [
        order_row(seq, "Shipped", bunny=["Ada"], arrived=time)
        for seq, time in enumerate([39.999, 40, 160, 160.001])
    ]
    log += [
        order_row(4, "Shipped", location="pier", bunny=["Ada"], arrived=100),
        order_row(5, "Shipped", bunny=[None]),
    ]
    expected = [
        (0, "a", "Ada", "Pier", 60_001),
        (3, "a", "Ada", "Pier", 60_001),
        (4, "a", "Ada", "pier", None),
    ]
    check(
        couriers.shipments_without_allocation,
        expected,
        order_log=log,
        courier_log=[move(1, "Ada", "Pier", 100)],
    )


def test_street_traffic_counts_shipment_once_per_street_of_effective_route(check):
    route_log = [
        route_row(1, "Pier", ["Oak"], 10),
        route_row(2, "Pier", ["Ash", None, "Ash"], 10),
    ]
    route_log += [route_row(3, "Moor", ["Ash", "Elm"])]
    log = [
        order_row(1, "Shipped", arrived=9),
        order_row(2, "Shipped", arrived=20),
        order_row(3, "Shipped", id="b", arrived=10),
    ]
    log += [
        order_row(4, "Shipped", id="c", location="Moor"),
        order_row(5, "Shipped", id="d", arrived=86_400),
    ]
    expected = [(DAY, "Ash", 2, 2), (DAY, "Elm", 1, 1), (NEXT_DAY, "Ash", 1, 1)]
    check(routes.street_traffic, expected, order_log=log, route_log=route_log)


def test_shortest_routes_follow_directed_edges_of_current_routes(check):
    streets = {
        "long": [*"ABCBD"],
        "cut": [*"AC"],
        "back": [*"AEA"],
        "gap": ["A", None, "X"],
        "none": [],
    }
    route_log = [
        route_row(0, "cut", [*"AD"]),
        *[route_row(seq, *entry) for seq, entry in enumerate(streets.items(), 1)],
    ]
    expected = [
        ("long", 5, 3, 2),
        ("cut", 2, 2, 0),
        ("back", 3, 1, 2),
        ("gap", 3, None, None),
        ("none", 0, None, None),
    ]
    check(routes.shortest_routes, expected, route_log=route_log)


def test_overload_ends_when_load_returns_to_limit(check):
    log = [
        order_row(seq, {"+": "Shipped", "-": "Delivered"}[step])
        for seq, step in enumerate("-++++--+")
    ]
    check(
        dispatch.location_overloads,
        [("Pier", 1, at(3), at(6), 4, 2), ("Pier", 2, at(7), None, 3, 1)],
        order_log=log,
    )


def test_spelling_suggestions_differ_only_in_case_or_whitespace(check):
    locations = ["old  pier ", "old  pier ", "Old Pier", "Old Peer"]
    log = [
        order_row(seq, "EggIsReady", id=f"o{seq}", location=location)
        for seq, location in enumerate(locations)
    ]
    expected = [("old  pier ", 2, "OLDPIER", 2), ("Old Peer", 1, None, 0)]
    route_log = [route_row(1, "Old Pier", []), route_row(2, "OLDPIER", [])]
    check(
        dispatch.location_spelling_suggestions,
        expected,
        order_log=log,
        route_log=route_log,
    )


def test_row_exactly_at_watermark_is_not_late(spark):
    log = [
        order_row(seq, "New", time)
        for seq, time in enumerate([100, 100, 99, None, 98.999, 30])
    ]
    late_counts_df = quality.sweep_watermark_delays(
        create_dataframe(spark, log, ORDER_LOG_SCHEMA), [0, 1, 60, 70]
    )
    assert values(late_counts_df, *late_counts_df.columns) == [
        (0, 3, 5),
        (1, 2, 5),
        (60, 1, 5),
        (70, 0, 5),
    ]


def test_validation_splits_rows_into_valid_and_rejected_tables(spark, tmp_path):
    valid_rows = [
        order_row(1, "New", bunny=[None]),
        order_row(2, "Shipped", bunny=["Ada"], distance=1),
    ]
    invalid_rows = [
        order_row(3, "Shipped", None, bunny=[None, "Ada"], distance=0),
        order_row(4, "new"),
    ]
    rejected_df = quality.split_order_log(
        create_dataframe(spark, valid_rows + invalid_rows, ORDER_LOG_SCHEMA),
        f"{tmp_path}/clean",
        f"{tmp_path}/bad",
    )
    assert_same_rows(
        AppendLog(spark, f"{tmp_path}/clean", ORDER_LOG_SCHEMA).read(), valid_rows
    )
    problems_by_seq = {
        seq: set(problems) for seq, problems in values(rejected_df, "seq", "problems")
    }
    assert problems_by_seq == {
        3: {"no_time", "no_courier", "many_couriers", "bad_distance"},
        4: {"unknown_status"},
    }
