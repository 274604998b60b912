"""Generate small edge-case tables. All data is synthetic, including the corrupted messages.

The data is skewed: one order, one location and one courier each account for about a third of the rows. Timestamps
include ties, out-of-order values and exact boundary values, and they span midnight. Rows are stored in random order.
"""

from __future__ import annotations

import json
from random import Random

from orderwake.schemas import STATUSES
from tests.support.rows import at, format_timestamp

LOCATIONS = [
    "pier",
    "Pier ",
    "",
    " ",
    "\u00a0",
    'Gate "7"\\',
    "Egg Factory",
    "Dock\n\x01",
    "Ｚ",
    "😀",
    "Moor",
    "x" * 300,
]
COURIERS = [
    "ada",
    "Ada ",
    "",
    "Ｚoë",
    "😀",
    "]",
    "Bo",
    "Cy",
    "Di",
    "Ed",
    "Flo",
    "Gus",
    "Hal",
]
STREETS = [
    "Ash",
    "Birch",
    "Cedar",
    "Dune",
    "Elm",
    "Fir",
    "Gorse",
    "Heath",
    "Ivy",
    "elm",
    "",
    None,
]
EDGE_CASE_STATUSES = ["Cancelled", "delivered", "New ", ""]
BLANK_LOCATIONS = [None, "", "", "\t ", "\u3000"]


def make_edge_case_tables(seed=7):
    """Return every input table as a list of rows, keyed by table name."""
    rng = Random(seed)
    intake_rows = [
        {**row, "status": "New"} if rng.random() < 0.8 else row
        for row in _orders(rng)[:90]
    ]
    tables = {
        "order_log": _orders(rng),
        "courier_log": _couriers(rng),
        "route_log": _generate_route_log(rng),
        "order_messages": [
            _make_message(rng, row, _order_fields(row)) for row in _orders(rng)
        ],
        "courier_messages": [
            _make_message(rng, row, _courier_fields(row)) for row in _couriers(rng)
        ],
        "route_messages": [
            _make_message(rng, row, _route_fields(row))
            for row in _generate_route_log(rng)
        ],
        "order_intake": intake_rows + intake_rows[::6],
        "courier_roster": [
            {
                "bunny_name": rng.choice([None, "Ivo", *COURIERS[:7]]),
                "event_time": at(rng.choice([None, 1, 2])),
            }
            for _ in range(20)
        ],
        "route_sheet": [
            {
                "line_no": 3 * index,
                "location": rng.choice([None, "Quay", *LOCATIONS[:7]]),
                "route": route,
            }
            for index, route in enumerate(
                [_generate_route(rng) for _ in range(20)] + [None] * 3
            )
        ],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _skewed_choice(rng, hot_key, other_keys):
    return hot_key if rng.random() < 1 / 3 else rng.choice(other_keys)


def _log(rng, events):
    """Build a log from ``(seconds, row)`` events, injecting late arrivals, duplicates and out-of-order broker timestamps."""
    with_duplicates = events + [
        (seconds + rng.choice([0, 700]), row)
        for seconds, row in events
        if rng.random() < 0.08
    ]
    delayed_events = [
        (seconds + rng.choice([0] * 12 + [1, 1.001, 60, 61, 400]), row)
        for seconds, row in with_duplicates
    ]
    return [
        {
            "seq": 7 * index - 50,
            "arrived_at": at(seconds - rng.choice([0] * 20 + [2, 500])),
            **row,
        }
        for index, (seconds, row) in enumerate(
            sorted(delayed_events, key=lambda event: event[0])
        )
    ]


def _orders(rng):
    events = []
    for index in range(220):
        order_id = _skewed_choice(
            rng, "hot", [f"o{index}"] * 8 + [f"O{index - 1}", "", 'é\t"\\']
        )
        location = _skewed_choice(rng, "Pier", LOCATIONS)
        courier = _skewed_choice(rng, "Ada", COURIERS)
        seconds = rng.randrange(-900, 900, 5) + rng.choice([0, 0, 0.5, 0.999_999])
        for status in STATUSES[: rng.choice([1, 2, 2, 3, 4, 4, 4, 4, 4])]:
            has_shipped = status in STATUSES[2:]
            row = {
                "id": order_id,
                "delivery_location": (
                    location if rng.random() < 0.95 else rng.choice(LOCATIONS)
                ),
                "event_time": at(seconds if rng.random() < 0.95 else None),
                "status": (
                    status if rng.random() < 0.94 else rng.choice(EDGE_CASE_STATUSES)
                ),
                "bunny": rng.choice(
                    [[courier]] * 20 * has_shipped
                    + [None, [], [None], [None, courier], [courier, "Bo"]]
                ),
                "distance": rng.choice([1, 2, 3, 4] * 3 * has_shipped + [None, 0, -2]),
            }
            events += [(seconds, row)] * (rng.random() < 0.95)
            seconds += rng.choice([0, 0, 0.001, 1, 5, 60, 100, 150, 300])
    return _log(rng, events)


def _couriers(rng):
    def make_update(seconds):
        location = rng.choice(
            [rng.choice(BLANK_LOCATIONS), _skewed_choice(rng, "Pier", LOCATIONS)]
        )
        event_time = at(rng.choice([seconds] * 6 + [seconds - 90, None]))
        courier = _skewed_choice(rng, "Ada", COURIERS[:-1])
        return seconds, {
            "bunny_name": courier,
            "location": location,
            "event_time": event_time,
        }

    return _log(rng, [make_update(rng.randrange(-900, 1200, 5)) for _ in range(150)])


def _generate_route(rng):
    streets = rng.choices(STREETS, k=rng.choice([0, 1, 2, 3, 9]))
    return rng.choice([["Ash"]] * 4 + [[]]) + streets


def _generate_route_log(rng):
    rows = [
        {
            "location": _skewed_choice(rng, "Pier", LOCATIONS[2:]),
            "route": _generate_route(rng),
        }
        for _ in range(36)
    ]
    return _log(rng, [(rng.randrange(-1200, 900, 100), row) for row in rows])


def _order_fields(row):
    event_time = row["event_time"] and format_timestamp(row["event_time"])
    required_fields = {
        "id": row["id"],
        "deliveryLocation": row["delivery_location"],
        "eventTime": event_time,
    }
    return {
        **required_fields,
        "status": row["status"],
        "bunny": row["bunny"],
        "distance": row["distance"],
    }


def _courier_fields(row):
    event_time = row["event_time"] and format_timestamp(row["event_time"]).removesuffix(
        "00"
    )
    return {
        "bunnyName": row["bunny_name"],
        "location": row["location"],
        "eventTime": event_time,
    }


def _route_fields(row):
    return {"location": row["location"], "route": row["route"]}


def _make_message(rng, row, fields):
    key_field = next(iter(fields))
    payload = json.dumps(fields, separators=(",", ":"), ensure_ascii=False)
    edge_case_payloads = [
        json.dumps({"extra": {key_field: [1]}, **dict(reversed(fields.items()))}),
        json.dumps(
            {name: value for name, value in fields.items() if value is not None}
        ),
        json.dumps(
            {**fields, rng.choice(list(fields)): rng.choice([7.5, "7", [7], {}])}
        ),
        f'{{"{key_field}":"overruled",{payload[1:]}',
        rng.choice([payload[:-9], payload + "x", f"[{payload}]", "", "hello"]),
        None,
    ]
    key = json.dumps({key_field: fields[key_field]})
    edge_case_keys = [
        None,
        "bare text",
        json.dumps({key_field: "another"}),
        json.dumps({key_field: 1}),
    ]
    message = {
        "msg_key": rng.choice([key] * 24 + edge_case_keys),
        "msg_value": rng.choice([payload] * 24 + edge_case_payloads),
    }
    return {"seq": row["seq"], "arrived_at": row["arrived_at"], **message}
