"""Tests for the generic operators against row-by-row reference implementations, with and without hot-key handling."""

from __future__ import annotations

import math
import sys
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from orderwake.functions.orders import is_courier_available
from orderwake.functions.times import MINUTE, SECOND
from orderwake.operators import joins, rationing, timeline
from orderwake.operators.counters import with_non_negative_counter, with_watermark
from orderwake.operators.heavy_hitters import summarise
from orderwake.operators.hot_keys import find_hot_keys
from orderwake.operators.quantiles import frequency_distribution, percentile
from orderwake.operators.rationing import assign_rounds
from orderwake.plans.durations import find_delivery_matches
from orderwake.schemas import LONG, ORDER_LOG_SCHEMA, STRING, schema
from tests.support.models import get_available_couriers
from tests.support.rows import (
    assert_same_rows,
    at,
    collected,
    create_dataframe,
    order_row,
    values,
)

EVENTS = schema(key=STRING, time=LONG, seq=LONG, value=LONG)


@pytest.fixture(params=["spark", "slicing"], ids=["whole groups", "sliced groups"])
def session(request):
    return request.getfixturevalue(request.param)


def generate_events(count, seed=0, keys=("hot", "hot", "hot", None, None, "", *"abc")):
    rng = Random(seed)
    times = [None, *range(-9, 9)]
    return [
        {
            "key": rng.choice(keys),
            "time": rng.choice(times),
            "seq": seq,
            "value": rng.randint(-3, 3),
        }
        for seq in rng.sample(range(-count, count), count)
    ]


def place(row):
    return -math.inf if row["time"] is None else row["time"], row["seq"]


def groups(rows):
    return [
        sorted((row for row in rows if row["key"] == key), key=place)
        for key in {row["key"] for row in rows}
    ]


@pytest.mark.parametrize("keys", [["key"], []], ids=["per key", "whole table"])
def test_timeline_scans_match_reference(session, keys):
    rows = generate_events(400)
    sparse_seq = when(col("seq") % 40 == 0, col("seq"))
    scanned = timeline.Timeline(
        create_dataframe(session, rows, EVENTS), keys, ["time", "seq"]
    ).scan(
        position=timeline.group_row_number(),
        total=timeline.group_sum("value"),
        least=timeline.group_min(sparse_seq),
        so_far=timeline.running_sum("value"),
        least_so_far=timeline.running_min("seq"),
        most_before=timeline.max_before(sparse_seq),
        previous=timeline.previous_non_null(sparse_seq),
        following=timeline.next_non_null(sparse_seq),
    )

    def build_expected_row(group, index):
        def get_sparse_seqs(frame):
            return [row["seq"] for row in frame if row["seq"] % 40 == 0]

        return group[index] | {
            "position": index + 1,
            "total": sum(row["value"] for row in group),
            "least": min(get_sparse_seqs(group), default=None),
            "so_far": sum(row["value"] for row in group[: index + 1]),
            "least_so_far": min(row["seq"] for row in group[: index + 1]),
            "most_before": max(get_sparse_seqs(group[:index]), default=None),
            "previous": [None, *get_sparse_seqs(group[:index])][-1],
            "following": [*get_sparse_seqs(group[index + 1 :]), None][0],
        }

    sorted_groups = groups(rows) if keys else [sorted(rows, key=place)]
    assert_same_rows(
        scanned.rows(),
        [
            build_expected_row(group, index)
            for group in sorted_groups
            for index in range(len(group))
        ],
    )


def test_hot_key_is_split_into_balanced_slices(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 5_000)
    skewed_df = spark.range(600_000).withColumn("key", key)
    slice_sizes_df = (
        find_hot_keys(skewed_df, ["key"], ["id"])
        .sliced(skewed_df, "slice")
        .groupBy("key", "slice")
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 40_000
    assert slice_sizes_df.where("key >= 0 AND slice > 0").isEmpty()


def test_timeline_rejects_string_order_column(spark):
    with pytest.raises(TypeError, match="order column key"):
        timeline.Timeline(create_dataframe(spark, [], EVENTS), [], ["key"])


def test_non_negative_counter_matches_reference(session):
    rows, expected = generate_events(400), []
    for group in groups(rows):
        level = absorbed = 0
        for row in group:
            level, absorbed = max(level + row["value"], 0), absorbed - min(
                level + row["value"], 0
            )
            expected.append(row | {"level": level, "absorbed": absorbed})
    assert_same_rows(
        with_non_negative_counter(
            create_dataframe(session, rows, EVENTS),
            ["key"],
            ["time", "seq"],
            col("value"),
        ),
        expected,
    )


def test_row_at_watermark_is_not_late(spark):
    log_df = create_dataframe(
        spark,
        [
            order_row(seq, "New", time)
            for seq, time in enumerate([10, 9, None, 8.999, 20, 18])
        ],
        ORDER_LOG_SCHEMA,
    )
    assert values(
        with_watermark(log_df, SECOND).where("is_late"), "seq", "watermark"
    ) == [(3, at(9)), (5, at(19))]


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_matches_standard_join(slicing, how):
    events_df = create_dataframe(
        slicing,
        generate_events(
            300, keys=["hot", "unlisted", None] * 20 + list("abcdefghijklmnop")
        ),
        EVENTS,
    )
    lookup_df = create_dataframe(
        slicing,
        [{"key": key, "size": len(key)} for key in ("hot", "a", "z")],
        schema(key=STRING, size=LONG),
    )
    assert_same_rows(
        joins.lookup_join(events_df, lookup_df, ["key"], how),
        events_df.join(lookup_df, "key", how),
    )


def test_prefilter_keeps_matches_and_is_skipped_above_broadcast_limit(
    spark, monkeypatch
):
    df = spark.range(100)
    keys_df = spark.range(95, 105)
    assert values(joins.prefilter_by_keys(df, keys_df, ["id"]), "id") == [
        (row_id,) for row_id in range(95, 100)
    ]
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", 9)
    assert joins.prefilter_by_keys(df, keys_df, ["id"]) is df


def test_as_of_join_matches_reference(session):
    rows = generate_events(200)
    updates = generate_events(30, seed=1)

    def build_expected_row(row):
        key_updates = sorted(
            (update for update in updates if update["key"] == row["key"]), key=place
        )
        as_of_index = sum(place(update)[0] <= place(row)[0] for update in key_updates)
        padded_seqs = [None, *[update["seq"] for update in key_updates], None]
        return row | {
            "earlier": padded_seqs[as_of_index],
            "later": padded_seqs[as_of_index + 1],
        }

    joined_df = joins.as_of_join(
        create_dataframe(session, rows, EVENTS),
        create_dataframe(session, updates, EVENTS),
        ["key"],
        "time",
        col("seq"),
    )
    assert_same_rows(joined_df, [build_expected_row(row) for row in rows])


def test_percentiles_use_nearest_rank(session):
    rows = generate_events(400)
    percentiles = (1, 50, 95, 100)
    grouped = frequency_distribution(
        create_dataframe(session, rows, EVENTS), ["key"], "seq"
    ).groupBy("key")
    expected = [
        {"key": group[0]["key"]}
        | {
            f"p{p}": sorted(row["seq"] for row in group)[
                math.ceil(p * len(group) / 100) - 1
            ]
            for p in percentiles
        }
        for group in groups(rows)
    ]
    assert_same_rows(
        grouped.agg(*[percentile("seq", p).alias(f"p{p}") for p in percentiles]),
        expected,
    )


@pytest.mark.parametrize(
    ("per_key", "per_round"),
    [(2, 0), (3, 2), (2, 500), (2, 12), (2, 3), (1, 6), (2, 4)],
)
def test_assign_rounds_matches_reference(spark, per_key, per_round):
    rows = generate_events(
        50, keys=["hot"] * 12 + ["warm"] * 5 + list("abcdefghijklmnopqrst")
    )
    assigned_df = assign_rounds(
        create_dataframe(spark, rows, EVENTS), "key", per_key, per_round
    )
    assert_same_rows(assigned_df, assign_expected_rounds(rows, per_key, per_round))


def test_assign_rounds_converges_quickly_with_low_capacity_and_hot_key(
    spark, monkeypatch
):
    calls = []
    original_fn = rationing._first_wrong_round
    monkeypatch.setattr(
        rationing,
        "_first_wrong_round",
        lambda *args: calls.append(1) or original_fn(*args),
    )
    rows = generate_events(1500, keys=["hot"] * 150 + [f"k{n}" for n in range(300)])
    assert_same_rows(
        assign_rounds(create_dataframe(spark, rows, EVENTS), "key", 2, 10),
        assign_expected_rounds(rows, 2, 10),
    )
    assert len(calls) <= 6


def assign_expected_rounds(rows, per_key, per_round):
    pending, round_by_seq = sorted(rows, key=lambda row: row["seq"]), {}
    for round_no in range(1, len(rows) + 1):
        assigned_counts = Counter()
        for row in pending:
            if (
                assigned_counts[row["key"]] < per_key
                and assigned_counts.total() < per_round
            ):
                assigned_counts[row["key"]] += 1
                round_by_seq[row["seq"]] = round_no
        pending = [row for row in pending if row["seq"] not in round_by_seq]
    return [row | {"round_no": round_by_seq.get(row["seq"])} for row in rows]


def test_merged_heavy_hitter_summaries_have_bounded_size_and_error(spark):
    rng = Random(0)
    size = 10
    counts_schema = schema(key=STRING, count=LONG)
    summary, exact_counts = [], Counter()
    for batch in range(4):
        keys = [
            rng.choice(["steady", f"burst{batch}", *[f"rare{rng.randrange(99)}"] * 3])
            for _ in range(300)
        ]
        exact_counts.update(keys)
        counts = summary + [{"key": key, "count": 1} for key in keys]
        summary = collected(
            summarise(create_dataframe(spark, counts, counts_schema), "key", size)
        )
    approx_counts = {row["key"]: row["count"] for row in summary}
    assert "steady" in approx_counts and len(approx_counts) < size
    assert all(
        0 <= count - approx_counts.get(key, 0) <= exact_counts.total() / size
        for key, count in exact_counts.items()
    )


def test_delivery_pattern_matching(session):
    new = "New"
    ready = "EggIsReady"
    shipped = "Shipped"
    delivered = "Delivered"
    cases = {
        "plain": ([(new, 0), (ready, 6), (shipped, 7), (delivered, 10)], [10]),
        "no middle": ([(new, 0), (delivered, 3)], [3]),
        "restart": ([(new, 0), (new, 5), (delivered, 9)], [4]),
        "many middles": (
            [(new, 0), (shipped, 1), (ready, 2), (shipped, 3), (delivered, 4)],
            [4],
        ),
        "no start": ([(shipped, 0), (delivered, 1)], []),
        "no end": ([(new, 0), (ready, 1)], []),
        "broken": ([(new, 0), ("Cancelled", 1), (delivered, 2)], []),
        "untimed breaker": ([(new, 0), ("Cancelled", None), (delivered, 2)], [2]),
        "two cycles": ([(new, 0), (delivered, 1), (new, 2), (delivered, 4)], [1, 2]),
        "ends twice": ([(new, 0), (delivered, 1), (delivered, 2)], [1]),
        "on the bound": ([(new, 0), (delivered, 300)], []),
        "just inside": ([(new, 0), (delivered, 299.999)], [299]),
        "part seconds": ([(new, 0.9), (delivered, 2.1)], [1]),
        "tie": ([(new, 0), (delivered, 0)], [0]),
        "reversed tie": ([(delivered, 0), (new, 0)], []),
        "overtaken": ([(delivered, 8), (new, 0)], [8]),
    }
    events = [
        (order_id, status, time)
        for order_id, (history, _) in cases.items()
        for status, time in history
    ]
    log_df = create_dataframe(
        session,
        [
            order_row(seq, status, time, order_id)
            for seq, (order_id, status, time) in enumerate(events)
        ],
        ORDER_LOG_SCHEMA,
    )
    expected = sorted(
        (order_id, seconds)
        for order_id, (_, durations) in cases.items()
        for seconds in durations
    )
    assert (
        values(find_delivery_matches(log_df, 5 * MINUTE), "id", "duration_seconds")
        == expected
    )


def test_courier_availability_treats_only_breaking_whitespace_as_blank(spark):
    chars = [
        chr(code)
        for code in range(sys.maxunicode)
        if code < 0x3100 or chr(code).isspace()
    ]
    couriers = {
        location: {"location": location}
        for location in [None, "", " \n", " x", "\ufeff", *chars]
    }
    available_df = create_dataframe(
        spark, list(couriers.values()), schema(location=STRING)
    ).where(is_courier_available())
    assert {
        row["location"] for row in collected(available_df)
    } == get_available_couriers(couriers)
