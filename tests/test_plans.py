"""Tests for physical plan properties that affect scalability, and for the storage location of intermediate results."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest

from orderwake.queries import (
    couriers,
    dispatch,
    durations,
    history,
    routes,
    state,
    topics,
)
from orderwake.session import CHECKPOINT_SETTING, new_work_folder, get_shared_folder


@pytest.fixture
def plan_of(spark, data_dirs, capsys):
    def explain(query, session=spark):
        query(session, data_dirs["sample"]).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_operators(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query",
    [
        state.current_orders,
        history.order_status_multiset,
        history.order_state_history,
        durations.delivery_matches_15m,
        durations.unmatched_starts,
        dispatch.location_load,
        couriers.shipments_without_allocation,
        routes.shipment_distance_audit,
    ],
)
def test_plan_has_one_shuffle_and_no_join(plan_of, query):
    plan = plan_of(query)
    assert count_operators(plan, "Exchange") == 1 and not re.search("Join|Python", plan)


@pytest.mark.parametrize(
    "query",
    [dispatch.location_load, history.fulfilment_timeline, routes.street_traffic],
)
def test_hot_key_handling_avoids_single_partition_and_cross_join(
    plan_of, slicing, query
):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python", plan_of(query, slicing)
    )


def test_sliced_counter_scans_input_only_twice(plan_of, slicing):
    plan = plan_of(dispatch.location_load, slicing)
    assert [
        count_operators(plan, name)
        for name in ("Scan parquet", "Exchange", "BroadcastExchange")
    ] == [2, 3, 1]


def test_window_group_limit_is_applied_before_and_after_shuffle(plan_of):
    assert count_operators(plan_of(state.current_orders), "WindowGroupLimit") == 2


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(durations.delivery_time_bounds)
    assert (
        "EqualTo(status,Delivered)" in plan
        and "ReadSchema: struct<event_time:timestamp,status:string>" in plan
    )
    assert "Not(In(status, [EggIsReady,Shipped]))" in plan_of(
        durations.delivery_matches_15m
    )


def test_each_topic_is_parsed_once_without_shuffle(plan_of):
    plan = plan_of(topics.reference_events_union)
    # Each topic uses two from_json calls: one for simple messages and a fallback that parses the rest as array items.
    assert sorted(re.findall(r"from_json\(StructField\((\w+)", plan)) == [
        "bunnyName",
        "items",
        "items",
        "location",
    ]
    assert not re.search("Exchange|Python", plan)


def test_work_folder_is_under_configured_checkpoint_dir(spark):
    assert new_work_folder(spark, "trial").startswith(
        spark.conf.get(CHECKPOINT_SETTING)
    )


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(cluster_session)
