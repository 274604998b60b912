"""Row-by-row reference implementations of the library's business logic, written for clarity rather than speed."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict, deque
from datetime import UTC, datetime, timedelta

from orderwake.schemas import INT, STATUSES, STRING_ARRAY, TIMESTAMP
from tests.support.rows import load

MILLISECOND = timedelta(milliseconds=1)


def decode(message, schema):
    """Return a message's decoded columns and ``is_delete`` flag, or the rejection ``reason`` if it is invalid."""
    if message["msg_value"] is None:
        key = (_parse_json_object(message["msg_key"]) or {}).get(schema.key.name)
        return (
            {schema.key.column: key, "is_delete": True}
            if isinstance(key, str)
            else {"reason": "bad_delete"}
        )
    if (payload := _parse_json_object(message["msg_value"])) is None:
        return {"reason": "not_object"}
    field_values = {
        field: _replace_lone_surrogates(payload[field.name])
        for field in schema.fields
        if payload.get(field.name) is not None
    }
    if any(field.required and field not in field_values for field in schema.fields):
        return {"reason": "missing_field"}
    if not all(
        _matches_type(value, field.kind) for field, value in field_values.items()
    ):
        return {"reason": "wrong_type"}
    timestamps = {
        field: _parse_timestamp(value)
        for field, value in field_values.items()
        if field.kind == TIMESTAMP
    }
    if None in timestamps.values():
        return {"reason": "bad_time"}
    record = {
        field.column: (field_values | timestamps).get(field, field.default)
        for field in schema.fields
    }
    return (
        record | {"is_delete": False}
        if record.get("status", "New") in STATUSES
        else {"reason": "bad_status"}
    )


def decode_valid_messages(messages, schema):
    decoded = [
        message | decode(message, schema)
        for message in sorted(messages, key=lambda message: message["seq"])
    ]
    return [row for row in decoded if "reason" not in row]


def records(data_dir, schema):
    """Return a topic's valid decoded messages, excluding tombstones."""
    return [
        row
        for row in decode_valid_messages(
            load(data_dir, f"{schema.topic}_messages"), schema
        )
        if not row["is_delete"]
    ]


def read_compacted_topic(data_dir, schema):
    """Return a dict of the latest valid message per key, excluding deleted keys."""
    latest_by_key = get_latest_by_key(
        decode_valid_messages(load(data_dir, f"{schema.topic}_messages"), schema),
        schema.key.column,
    )
    return {key: row for key, row in latest_by_key.items() if not row["is_delete"]}


def get_latest_by_key(rows, key):
    return {row[key]: row for row in rows}


def get_available_couriers(couriers):
    def is_blank(text):
        return all(
            char.isspace() and char not in "\u0085\u00a0\u2007\u202f" for char in text
        )

    return {name for name, row in couriers.items() if is_blank(row["location"] or "")}


def courier_of(row):
    return (row["bunny"] or [None])[0]


def is_valid_delay(delay, min_seconds):
    """Return whether ``delay`` is a whole number of seconds in ``[min_seconds, 2 * min_seconds)``.

    If ``min_seconds`` is None or not positive, the delay must be zero.
    """
    seconds = delay.total_seconds()
    return (
        seconds.is_integer() and min_seconds <= seconds < 2 * min_seconds
        if min_seconds and min_seconds > 0
        else seconds == 0
    )


def dispatch_messages(orders, routes, has_couriers, max_load):
    """Return the dispatch outcome of each ready message, keyed by ``seq``, assuming unlimited couriers if any exist."""
    queues = defaultdict(deque)
    in_flight = Counter()
    outcomes = {}
    for row in orders:
        location = row["delivery_location"]
        if row["status"] == "EggIsReady":
            queues[location].append(row["seq"])
            blocked_reason = "location_full" if has_couriers else "no_free_courier"
            outcomes[row["seq"]] = blocked_reason if location in routes else "no_route"
        elif row["status"] == "Delivered":
            in_flight[location] = max(in_flight[location] - 1, 0)
        while (
            queues[location]
            and location in routes
            and has_couriers
            and in_flight[location] < max_load
        ):
            outcomes[queues[location].popleft()] = "shipped"
            in_flight[location] += 1
    return outcomes


def dispatch_once(orders, routes, num_couriers, max_load):
    """Run one dispatch pass with ``num_couriers`` couriers and return each ready order's outcome, keyed by order ID."""
    in_flight = Counter(
        row["delivery_location"] for row in orders if row["status"] == "Shipped"
    )
    outcomes = {}
    for row in sorted(
        (row for row in orders if row["status"] == "EggIsReady"),
        key=lambda row: row["seq"],
    ):
        location = row["delivery_location"]
        if location not in routes:
            outcomes[row["id"]] = "no_route"
        elif in_flight[location] >= max_load:
            outcomes[row["id"]] = "location_full"
        elif not num_couriers:
            outcomes[row["id"]] = "no_free_courier"
        else:
            outcomes[row["id"]] = "shipped"
            in_flight[location] += 1
            num_couriers -= 1
    return outcomes


def _parse_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _replace_lone_surrogates(value):
    """Replace lone surrogates with ``?``, since JSON can represent them but UTF-8 cannot."""
    if isinstance(value, list):
        return [_replace_lone_surrogates(item) for item in value]
    return value.encode(errors="replace").decode() if isinstance(value, str) else value


def _matches_type(value, data_type):
    if data_type == INT:
        return type(value) is int and -(2**31) <= value < 2**31
    if data_type == STRING_ARRAY:
        return isinstance(value, list) and all(
            isinstance(item, str | None) for item in value
        )
    return isinstance(value, str)


def _parse_timestamp(text):
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,3})?", text, re.ASCII
    ):
        return None
    try:
        return datetime.fromisoformat(text).replace(tzinfo=UTC)
    except ValueError:
        return None
