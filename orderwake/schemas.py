"""Order statuses and the declared schemas of all input tables.

A courier is called a *bunny* in column names. ``seq`` is the arrival order within one log or topic, and
``arrived_at`` is the broker timestamp, the only timestamp that is comparable across logs.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from orderwake.functions.times import MINUTE, SECOND

# Order statuses, in lifecycle order.
NEW = "New"
READY = "EggIsReady"
SHIPPED = "Shipped"
DELIVERED = "Delivered"
STATUSES = (NEW, READY, SHIPPED, DELIVERED)
IN_PROGRESS_STATUSES = (READY, SHIPPED)

# How far a row's event time may lag behind the maximum seen so far in its log before the row is considered late.
ORDER_WATERMARK_DELAY = SECOND
COURIER_WATERMARK_DELAY = MINUTE

STRING = StringType()
STRING_ARRAY = ArrayType(StringType())
INT = IntegerType()
LONG = LongType()
TIMESTAMP = TimestampType()
BOOLEAN = BooleanType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


ARRIVAL_SCHEMA = schema(seq=LONG, arrived_at=TIMESTAMP)

ORDER_INTAKE_SCHEMA = schema(
    id=STRING,
    delivery_location=STRING,
    event_time=TIMESTAMP,
    status=STRING,
    bunny=STRING_ARRAY,
)
ORDER_LOG_SCHEMA = schema(ARRIVAL_SCHEMA, ORDER_INTAKE_SCHEMA, distance=INT)
COURIER_LOG_SCHEMA = schema(
    ARRIVAL_SCHEMA, bunny_name=STRING, location=STRING, event_time=TIMESTAMP
)
ROUTE_LOG_SCHEMA = schema(ARRIVAL_SCHEMA, location=STRING, route=STRING_ARRAY)
MESSAGE_SCHEMA = schema(ARRIVAL_SCHEMA, msg_key=STRING, msg_value=STRING)
COURIER_ROSTER_SCHEMA = schema(bunny_name=STRING, event_time=TIMESTAMP)
ROUTE_SHEET_SCHEMA = schema(line_no=LONG, location=STRING, route=STRING_ARRAY)

TABLE_SCHEMAS = {
    "order_log": ORDER_LOG_SCHEMA,
    "courier_log": COURIER_LOG_SCHEMA,
    "route_log": ROUTE_LOG_SCHEMA,
    "order_messages": MESSAGE_SCHEMA,
    "courier_messages": MESSAGE_SCHEMA,
    "route_messages": MESSAGE_SCHEMA,
    "order_intake": ORDER_INTAKE_SCHEMA,
    "courier_roster": COURIER_ROSTER_SCHEMA,
    "route_sheet": ROUTE_SHEET_SCHEMA,
}
