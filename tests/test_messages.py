"""Tests for message decoding and encoding. All malformed payloads are synthetic."""

from __future__ import annotations

import json
from random import Random

import pytest

from orderwake.plans import exports
from orderwake.schemas import MESSAGE_SCHEMA, ORDER_LOG_SCHEMA
from orderwake.sources.messages import (
    COURIER_FORMAT,
    FORMATS,
    ORDER_FORMAT,
    ROUTE_FORMAT,
    encode_orders,
)
from orderwake.sources.stores import AppendLog
from orderwake.sources.tables import read_table, table_path
from tests.support import models
from tests.support.rows import (
    assert_same_rows,
    at,
    collected,
    create_dataframe,
    load,
    order_row,
    values,
)

ORDER_JSON_PREFIX = '{"id":"a","deliveryLocation":"Pier","eventTime":"2025-03-30 00:00:01.5","status":"New"'
VALID_ORDER_JSON = ORDER_JSON_PREFIX + "}"

PAYLOADS_BY_REJECT_REASON = {
    None: [
        VALID_ORDER_JSON,
        f" \n{VALID_ORDER_JSON}\t",
        ORDER_JSON_PREFIX + ',"bunny":null,"distance":null}',
        ORDER_JSON_PREFIX + ',"bunny":["]",",","x"],"distance":-2147483648}',
        ORDER_JSON_PREFIX + ',"bunny":[null,"Ada"],"distance":2147483647}',
        ORDER_JSON_PREFIX + ',"extra":{"id":7,"deep":[[[{"status":1}]]],"huge":1e999}}',
        ORDER_JSON_PREFIX + ',"$seal":[1],"broken":"x","items":3}',
        '{"id":7,' + VALID_ORDER_JSON[1:],
        VALID_ORDER_JSON.replace('"id"', '"\\u0069d"'),
        VALID_ORDER_JSON.replace("Pier", "x" * 200_000),
        VALID_ORDER_JSON.replace("2025-03-30", "0001-01-01"),
        VALID_ORDER_JSON.replace("2025-03-30", "1582-10-10"),
        VALID_ORDER_JSON.replace("2025-03-30", "2024-02-29"),
    ],
    "not_object": [
        *[
            "",
            " ",
            "null",
            "7",
            '"text"',
            "hello",
            "[]",
            f"[{VALID_ORDER_JSON}]",
            ORDER_JSON_PREFIX,
            ORDER_JSON_PREFIX + ",}",
            VALID_ORDER_JSON + "x",
            VALID_ORDER_JSON + VALID_ORDER_JSON,
        ],
        *[
            f"{VALID_ORDER_JSON},{VALID_ORDER_JSON}",
            VALID_ORDER_JSON + "]}",
            VALID_ORDER_JSON + "//",
            VALID_ORDER_JSON.replace('"', "'"),
            VALID_ORDER_JSON.replace("Pier", "Pi\ter"),
        ],
        *[
            ORDER_JSON_PREFIX + ',"distance":01}',
            ORDER_JSON_PREFIX + ',"extra":NaN}',
            VALID_ORDER_JSON.replace("Pier", "\\x"),
            "\ufeff" + VALID_ORDER_JSON,
        ],
    ],
    "missing_field": [
        "{}",
        VALID_ORDER_JSON.replace('"id"', '"ID"'),
        ORDER_JSON_PREFIX + ',"id":null}',
        '{"id":7}',
    ],
    "wrong_type": [
        *[
            ORDER_JSON_PREFIX + f',"distance":{number}}}'
            for number in ('"3"', "3.0", "3e0", "2147483648", "9" * 40, "true")
        ],
        *[
            ORDER_JSON_PREFIX + f',"bunny":{names}}}'
            for names in ('"Ada"', "[1]", '["Ada",1]', '[["Ada"]]', "[[]]", "{}")
        ],
        *[
            ORDER_JSON_PREFIX + ',"id":7}',
            ORDER_JSON_PREFIX + ',"eventTime":1743292800}',
        ],
    ],
    "bad_time": [
        VALID_ORDER_JSON.replace("2025-03-30 00:00:01.5", text)
        for text in [
            *[
                "2025-02-29 00:00:00",
                "2025-03-30 24:00:00",
                "2025-03-30 00:00:60",
                "0000-01-01 00:00:00",
            ],
            *[
                "2025-03-30T00:00:01",
                "2025-03-30 00:00:01.",
                "2025-03-30 00:00:01.1234",
                "2025-03-30 00:00:01Z",
            ],
            *[
                "2025-3-30 00:00:01",
                "2025-03-30 00:00:01\\n",
                "２025-03-30 00:00:01",
                "",
            ],
        ]
    ],
    "bad_status": [
        VALID_ORDER_JSON.replace("New", status) for status in ("new", "New ", "")
    ],
}


def make_messages(payloads):
    return [
        {"seq": seq, "arrived_at": at(0), "msg_key": None, "msg_value": payload}
        for seq, payload in enumerate(payloads)
    ]


def assert_decode_matches_reference(spark, fmt, messages):
    decoded = {
        row["seq"]: row
        for row in collected(
            fmt.decode(create_dataframe(spark, messages, MESSAGE_SCHEMA))
        )
    }
    for message in messages:
        expected = {"reason": None} | models.decode(message, fmt)
        assert {
            name: decoded[message["seq"]][name] for name in expected
        } == expected, message


def test_decode_assigns_expected_reject_reasons(spark):
    cases = [
        (reason, payload)
        for reason, payloads in PAYLOADS_BY_REJECT_REASON.items()
        for payload in payloads
    ]
    messages = make_messages(payload for _, payload in cases)
    decoded = collected(
        ORDER_FORMAT.decode(create_dataframe(spark, messages, MESSAGE_SCHEMA)).orderBy(
            "seq"
        )
    )
    assert [(row["reason"], row["msg_value"]) for row in decoded] == cases
    assert_decode_matches_reference(spark, ORDER_FORMAT, messages)


def test_decode_handles_short_fractional_seconds_and_missing_optional_fields(spark):
    (row,) = collected(
        ORDER_FORMAT.decode(
            create_dataframe(spark, make_messages([VALID_ORDER_JSON]), MESSAGE_SCHEMA)
        )
    )
    assert (row["event_time"], row["bunny"], row["distance"]) == (at(1.5), None, 0)


def test_tombstone_requires_valid_key(spark):
    keys = [
        '{"id":"a"}',
        ' {"x":1, "id":"a", "distance":"far"}',
        None,
        "a",
        '{"id":1}',
        '{"id":null}',
        '{"id":"a"}x',
    ]
    tombstones = [
        {"seq": seq, "msg_key": key, "msg_value": None} for seq, key in enumerate(keys)
    ]
    actual = values(
        ORDER_FORMAT.decode(create_dataframe(spark, tombstones, MESSAGE_SCHEMA)),
        "seq",
        "is_delete",
        "reason",
    )
    assert actual == [
        (0, True, None),
        (1, True, None),
        *[(seq, False, "bad_delete") for seq in range(2, 7)],
    ]


@pytest.mark.parametrize("kind", FORMATS)
def test_decode_matches_reference_parser_on_fuzzed_messages(spark, data_dirs, kind):
    rng = Random(1)
    originals = [
        row["msg_value"]
        for row in load(data_dirs["awkward"], f"{kind}_messages")
        if row["msg_value"]
    ]
    fuzz_tokens = [
        *'{}[]",:\\ 0-.e\n',
        "",
        "",
        "null",
        "true",
        '""',
        '","',
        '"]',
        "],",
        "\\u00e9",
        '"location":',
        '"id":',
    ]

    def mutate(payload):
        for _ in range(rng.choice([1, 1, 2, 3])):
            offset = rng.randrange(len(payload) + 1)
            payload = (
                payload[:offset]
                + rng.choice(fuzz_tokens)
                + payload[offset + rng.choice([0, 0, 1, 1, 7]) :]
            )
        return payload

    payloads = [mutate(rng.choice(originals)) for _ in range(10_000)]
    assert_decode_matches_reference(spark, FORMATS[kind], make_messages(payloads))


def test_orders_are_encoded_compactly_with_minimal_escapes(spark):
    row = order_row(
        1, "Shipped", 1.0409, id='é"\\/', location="\t\x1f\x7f😀", bunny=["Ada", "Bo"]
    )
    assert values(
        encode_orders(create_dataframe(spark, [row], ORDER_LOG_SCHEMA)),
        "msg_key",
        "msg_value",
    ) == [
        (
            r'{"id":"é\"\\/"}',
            r'{"id":"é\"\\/","deliveryLocation":"\t\u001F'
            + '\x7f😀","eventTime":"2025-03-30 00:00:01.040","status":"Shipped","bunny":["Ada"],"distance":0}',
        )
    ]


@pytest.mark.parametrize(
    "form", [ORDER_FORMAT, COURIER_FORMAT, ROUTE_FORMAT], ids=FORMATS
)
def test_encode_decode_round_trip(spark, data_dirs, form):
    log_df = form.records(
        form.decode(read_table(spark, data_dirs["awkward"], f"{form.topic}_messages"))
    )
    messages_df = form.encode(log_df).select(MESSAGE_SCHEMA.names)
    assert_same_rows(form.records(form.decode(messages_df)), log_df)
    assert_same_rows(form.parse(messages_df).select(log_df.columns), log_df)


def test_republish_quarantines_invalid_rows(spark, tmp_path):
    log_df = create_dataframe(
        spark,
        [order_row(1, "New"), order_row(2, "Lost"), order_row(3, "New", None)],
        ORDER_LOG_SCHEMA,
    )
    assert values(
        exports.republish_orders(log_df, f"{tmp_path}/topic", f"{tmp_path}/aside"),
        "seq",
    ) == [(1,)]
    assert values(
        AppendLog(spark, f"{tmp_path}/aside", ORDER_LOG_SCHEMA).read(), "seq"
    ) == [(2,), (3,)]


def test_topic_compaction_preserves_current_state(spark, data_dirs, tmp_path):
    compacted_df = exports.compact_topic(
        spark,
        "order",
        table_path(data_dirs["awkward"], "order_messages"),
        f"{tmp_path}/new",
    )
    original_df = read_table(spark, data_dirs["awkward"], "order_messages")
    assert_same_rows(
        ORDER_FORMAT.records(ORDER_FORMAT.decode(compacted_df)),
        ORDER_FORMAT.current(ORDER_FORMAT.decode(original_df)),
    )
    assert all(
        json.loads(row["msg_key"]) == {"id": json.loads(row["msg_value"])["id"]}
        for row in collected(compacted_df)
    )
