"""The terms that the DuckDB statements beside the queries have in common."""

from __future__ import annotations

KNOWN_STATUSES = "('New', 'EggIsReady', 'Shipped', 'Delivered')"
STAGE = """
    CASE WHEN status = 'New' THEN 'Open' WHEN status IN ('EggIsReady', 'Shipped') THEN 'In Progress'
    ELSE 'Delivered' END"""
COURIER_LOCATION = "coalesce(nullif(location, ''), 'Egg Factory')"

_WHITE_SPACE = r"\x09-\x0D\x1C-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}"
IS_FREE = f"regexp_full_match(coalesce(location, ''), '[{_WHITE_SPACE}]*')"


def latest_rows(rows: str, key: str) -> str:
    """Each key's row with the highest ``seq``."""
    return f"(FROM {rows} QUALIFY seq = max(seq) OVER (PARTITION BY {key}))"


def millis_between(start: str, end: str) -> str:
    """Whole milliseconds from ``start`` to ``end``."""
    return f"((epoch_us({end}) - epoch_us({start})) // 1000)"


def utc_date(time: str) -> str:
    """The UTC date of a time."""
    return f"({time} AT TIME ZONE 'UTC')::DATE"


def with_watermark(log: str, lateness: str) -> str:
    """A log's timed rows, with the ``watermark`` that each met and whether it ``is_late``."""
    return f"""(
        SELECT *, max(event_time) OVER earlier - INTERVAL {lateness} AS watermark,
            coalesce(event_time < watermark, false) AS is_late
        FROM {log} WHERE event_time IS NOT NULL
        WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"""


def on_time_rows(order_log: str) -> str:
    """The order rows that a one-second watermark lets through."""
    return f"(FROM {with_watermark(order_log, '1 SECOND')} WHERE NOT is_late)"


def matches(rows: str, minutes: int) -> str:
    """Every pair of a New and a Delivered row with nothing but EggIsReady and Shipped rows between them."""
    return f"""(
        WITH placed AS (
            SELECT *, row_number() OVER (PARTITION BY id ORDER BY event_time, seq) AS n
            FROM {rows} WHERE event_time IS NOT NULL)
        SELECT a.seq AS start_seq, a.id, b.seq AS end_seq, b.delivery_location AS location,
            a.event_time AS start_time, b.event_time AS end_time,
            {millis_between("a.event_time", "b.event_time")} // 1000 AS duration_seconds
        FROM placed a JOIN placed b ON a.id = b.id AND a.n < b.n
        WHERE a.status = 'New' AND b.status = 'Delivered' AND b.event_time < a.event_time + INTERVAL {minutes} MINUTE
            AND NOT EXISTS (
                FROM placed c
                WHERE c.id = a.id AND c.n > a.n AND c.n < b.n AND c.status NOT IN ('EggIsReady', 'Shipped')))"""


def duration_report(rows: str) -> str:
    """Each order's last match within five minutes."""
    return f"""(
        SELECT id AS order_id, location, duration_seconds, end_time AS delivery_timestamp FROM {matches(rows, 5)}
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY end_time DESC, end_seq DESC) = 1)"""


def order_message(time: str = "event_time") -> str:
    """The ``msg_key`` and ``msg_value`` of an order row."""
    return f"""json_object('id', id)::VARCHAR AS msg_key,
        json_object(
            'id', id, 'deliveryLocation', delivery_location, 'eventTime', {_format_timestamp(time)}, 'status', status,
            'bunny', CASE WHEN bunny[1] IS NULL THEN [] ELSE [bunny[1]] END, 'distance', coalesce(distance, 0)
        )::VARCHAR AS msg_value"""


def courier_message(time: str = "event_time") -> str:
    """The ``msg_key`` and ``msg_value`` of a courier row."""
    return f"""json_object('bunnyName', bunny_name)::VARCHAR AS msg_key,
        json_object('bunnyName', bunny_name, 'location', location, 'eventTime', {_format_timestamp(time)})::VARCHAR
            AS msg_value"""


def _format_timestamp(time: str) -> str:
    return f"strftime({time} AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g')"


def json_fields(text: str) -> str:
    """A map from the names in a standard JSON object to their last values; null for any other text."""
    outside_strings = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '""', 'g')"""
    extensions = r"(?i),\s*[\]}]|nan|inf"
    is_object = rf"json_valid({text}) AND regexp_matches({text}, '^\s*\{{')"
    standard = f"CASE WHEN {is_object} AND NOT regexp_matches({outside_strings}, '{extensions}') THEN {text} END"
    members = f"{{'names': list_reverse(json_keys({standard})), 'items': list_reverse({standard} -> '$.*')}}"
    return f"""list_transform([{members}], lambda m: map_from_entries(list_transform(
        list_distinct(m.names), lambda name: (name, m.items[list_position(m.names, name)]))))[1]"""


def json_text(value: str) -> str:
    """A JSON value if it is a string."""
    return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN {value} ->> '$' END"


def _json_list(value: str) -> str:
    only_texts = f"list_has_all(['VARCHAR', 'NULL'], json_type({value}, '$[*]'))"
    return f"CASE WHEN json_type({value}) = 'ARRAY' AND {only_texts} THEN {value} ->> '$[*]' END"


def _json_integer(value: str) -> str:
    return f"CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT') THEN try_cast({value} AS INTEGER) END"


def _decode_messages(table: str, required: dict, optional: dict) -> str:
    readers = {**required, **optional}
    key = next(iter(required))
    present = {
        name: f"coalesce(json_type(fields['{name}']), 'NULL') <> 'NULL'"
        for name in readers
    }
    columns = ", ".join(
        read(f"fields['{name}']") + f" AS {name}" for name, read in readers.items()
    )
    time_text = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,3})?"
    time = f"""CASE WHEN regexp_full_match(eventTime, '{time_text}') AND eventTime >= '0001'
        THEN try_cast(eventTime || '+00' AS TIMESTAMPTZ) END"""
    return f"""(
        SELECT *, {time if "eventTime" in readers else "arrived_at"} AS event_time,
            CASE WHEN msg_value IS NULL THEN CASE WHEN {key} IS NULL THEN 'bad_delete' END
                WHEN fields IS NULL THEN 'not_object'
                WHEN NOT ({" AND ".join(present[name] for name in required)}) THEN 'missing_field'
                WHEN {" OR ".join(f"({present[name]} AND {name} IS NULL)" for name in readers)} THEN 'wrong_type'
                WHEN event_time IS NULL THEN 'bad_time'
                {f"WHEN status NOT IN {KNOWN_STATUSES} THEN 'bad_status'" if "status" in readers else ""}
            END AS reason
        FROM (
            SELECT *, {columns}
            FROM (SELECT *, {json_fields("coalesce(msg_value, msg_key)")} AS fields FROM {table})))"""


def valid_messages(messages: str) -> str:
    """The valid ones among decoded messages."""
    return f"(FROM {messages} WHERE reason IS NULL AND msg_value IS NOT NULL)"


def compacted_messages(messages: str, key: str) -> str:
    """Each key's last valid message, unless a delete came after it."""
    return valid_messages(latest_rows(f"{messages} WHERE reason IS NULL", key))


LATEST_ORDERS = latest_rows("order_log", "id")
LATEST_COURIERS = latest_rows("courier_log", "bunny_name")
LATEST_ROUTES = latest_rows("route_log", "location")
FREE_COURIER_COUNT = f"(SELECT count(*) FROM {LATEST_COURIERS} WHERE {IS_FREE})"

ORDER_MESSAGES = _decode_messages(
    "order_messages",
    dict.fromkeys(["id", "deliveryLocation", "eventTime", "status"], json_text),
    {"bunny": _json_list, "distance": _json_integer},
)
COURIER_MESSAGES = _decode_messages(
    "courier_messages",
    {"bunnyName": json_text, "eventTime": json_text},
    {"location": json_text},
)
ROUTE_MESSAGES = _decode_messages(
    "route_messages", {"location": json_text, "route": _json_list}, {}
)
