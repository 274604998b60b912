"""Encode and decode the keyed JSON messages of the order, courier and route topics.

A message is *valid* if its value is a single JSON object whose fields have the declared types, and a *tombstone* if
it has no value but its key identifies a record. Anything else is rejected with a reason. Decoding never fails a job.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, from_json, lit
from pyspark.sql.types import StructType

from orderwake.functions import strict_json
from orderwake.functions.orders import first_courier, coalesce_zero
from orderwake.functions.strict_json import Field
from orderwake.operators.joins import union_by_name
from orderwake.operators.latest import latest_by_key
from orderwake.schemas import (
    ARRIVAL_SCHEMA,
    INT,
    MESSAGE_SCHEMA,
    STATUSES,
    STRING,
    STRING_ARRAY,
    TIMESTAMP,
    schema,
)

REJECTS_SCHEMA = schema(MESSAGE_SCHEMA, topic=STRING, reason=STRING)


@dataclass(frozen=True)
class MessageFormat:
    """The message format of one topic. The first field is the key."""

    topic: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> Field:
        return self.fields[0]

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @property
    def log(self) -> StructType:
        """The schema of the decoded topic."""
        return schema(
            ARRIVAL_SCHEMA, **{field.column: field.kind for field in self.fields}
        )

    @property
    def view(self) -> StructType:
        """The schema of the topic's SQL view, which uses the message field names."""
        return schema(
            schema(**{field.name: field.kind for field in self.fields}), ARRIVAL_SCHEMA
        )

    def decode(self, messages_df: DataFrame) -> DataFrame:
        """Decode messages, adding ``topic``, a column per field, ``is_delete`` and ``reason`` (null unless rejected).

        Only the key field is meaningful for a tombstone, and no field is meaningful for a rejected message.
        """
        return reduce(
            lambda df, exprs: df.selectExpr(*exprs),
            self._decoding(messages_df.columns),
            messages_df,
        )

    def records(self, decoded_df: DataFrame, *extra_cols: str) -> DataFrame:
        """Return the valid messages in ``decoded_df`` with the topic's log schema."""
        return (
            self._usable(decoded_df)
            .where(~col("is_delete"))
            .select(*self.log.names, *extra_cols)
        )

    def changes(self, decoded_df: DataFrame, *extra_cols: str) -> DataFrame:
        """Return the latest valid message or tombstone for each key, by arrival order."""
        return latest_by_key(
            self._usable(decoded_df).select(*self.log.names, "is_delete", *extra_cols),
            [self.key.column],
        )

    def current(self, decoded_df: DataFrame, *extra_cols: str) -> DataFrame:
        """Return the latest valid message for each key, excluding keys that were subsequently deleted."""
        return (
            self.changes(decoded_df, *extra_cols)
            .where(~col("is_delete"))
            .drop("is_delete")
        )

    def with_field_names(self, log_df: DataFrame) -> DataFrame:
        """Rename the log's columns to the message field names used in SQL views."""
        return log_df.select(
            *[col(field.column).alias(field.name) for field in self.fields],
            *ARRIVAL_SCHEMA.names,
        )

    def view_sql(self, relation: str, full_log: bool) -> str:
        """Build a SELECT over ``relation`` with message field names: ``records`` if ``full_log``, else ``current``."""
        for exprs in self._decoding(MESSAGE_SCHEMA.names):
            relation = f"(SELECT {', '.join(exprs)} FROM {relation})"
        rank_expr = (
            "1"
            if full_log
            else f"row_number() OVER (PARTITION BY {self.key.column} ORDER BY seq DESC)"
        )
        ranked_sql = (
            f"SELECT *, {rank_expr} AS place FROM {relation} WHERE reason IS NULL"
        )
        select_list = ", ".join(
            [
                *[f"{field.column} AS {field.name}" for field in self.fields],
                *ARRIVAL_SCHEMA.names,
            ]
        )
        return f"SELECT {select_list} FROM ({ranked_sql}) WHERE place = 1 AND NOT is_delete"

    def from_log(self, log_df: DataFrame) -> DataFrame:
        """Convert the rows of a stored log to decoded messages marked as valid."""
        metadata_cols = {
            "topic": lit(self.topic),
            "is_delete": lit(False),
            "reason": lit(None).cast(STRING),
        }
        return log_df.withColumns(metadata_cols)

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``msg_key`` and ``msg_value``, serialised from the columns of this format that are present in ``df``."""
        values = {
            field.name: col(field.column)
            for field in self.fields
            if field.column in df.columns
        }
        return df.withColumns(
            {
                "msg_key": self.encoded_key(),
                "msg_value": strict_json.to_json_object(**values),
            }
        )

    def encoded_key(self) -> Column:
        """Return an expression for a row's JSON message key."""
        return strict_json.to_json_object(**{self.key.name: col(self.key.column)})

    def parse(self, messages_df: DataFrame) -> DataFrame:
        """Add a column per field without validation, as a cheap way to read back the output of ``encode``."""
        payload = from_json(
            "msg_value", schema(**{field.name: field.sent_as for field in self.fields})
        )
        timestamp_cols = {
            field.column: strict_json.parse_utc_timestamp(col(field.column))
            for field in self.fields
            if field.kind == TIMESTAMP
        }
        return messages_df.select(
            "*", strict_json.expand_struct(payload).alias(*self.columns)
        ).withColumns(timestamp_cols)

    def _decoding(self, columns: Sequence[str]) -> Iterator[list[str]]:
        passthrough_cols = [f"`{name}`" for name in columns]
        yield from strict_json.build_select_exprs(
            passthrough_cols, "coalesce(msg_value, msg_key)", self.fields
        )
        error_expr = "flaw"
        has_key = f"{self.key.column} IS NOT NULL"
        if "status" in self.columns:
            error_expr = f"coalesce(flaw, CASE WHEN status NOT IN {STATUSES} THEN 'bad_status' END)"
        reason_expr = f"CASE WHEN msg_value IS NOT NULL THEN {error_expr} WHEN NOT ({has_key}) THEN 'bad_delete' END"
        metadata_exprs = (
            f"'{self.topic}' AS topic",
            f"msg_value IS NULL AND {has_key} AS is_delete",
            f"{reason_expr} AS reason",
        )
        yield [*passthrough_cols, *self.columns, *metadata_exprs]

    def _usable(self, decoded_df: DataFrame) -> DataFrame:
        return decoded_df.where((col("topic") == self.topic) & col("reason").isNull())


# The fields of the three topics, in serialisation order.
ORDER_FORMAT = MessageFormat(
    "order",
    (
        Field("id", "id", STRING),
        Field("deliveryLocation", "delivery_location", STRING),
        Field("eventTime", "event_time", TIMESTAMP),
        Field("status", "status", STRING),
        Field("bunny", "bunny", STRING_ARRAY, required=False),
        Field("distance", "distance", INT, required=False, default=0),
    ),
)
COURIER_FORMAT = MessageFormat(
    "courier",
    (
        Field("bunnyName", "bunny_name", STRING),
        Field("location", "location", STRING, required=False),
        Field("eventTime", "event_time", TIMESTAMP),
    ),
)
ROUTE_FORMAT = MessageFormat(
    "route",
    (Field("location", "location", STRING), Field("route", "route", STRING_ARRAY)),
)
FORMATS = {fmt.topic: fmt for fmt in (ORDER_FORMAT, COURIER_FORMAT, ROUTE_FORMAT)}


def get_rejected_messages(decoded_df: DataFrame) -> DataFrame:
    """Return the raw rejected messages with their topic and rejection reason."""
    return decoded_df.where(col("reason").isNotNull()).select(REJECTS_SCHEMA.names)


def union_reference_events(
    courier_messages_df: DataFrame, route_messages_df: DataFrame
) -> DataFrame:
    """Union the valid courier and route messages into one table or stream, with the source topic in ``kind``."""
    couriers_df = COURIER_FORMAT.records(
        COURIER_FORMAT.decode(courier_messages_df), "topic"
    )
    routes_df = ROUTE_FORMAT.records(ROUTE_FORMAT.decode(route_messages_df), "topic")
    return union_by_name(couriers_df, routes_df).select(
        col("topic").alias("kind"), *COURIER_FORMAT.log.names, "route"
    )


def encode_orders(orders_df: DataFrame) -> DataFrame:
    """Encode orders as the services send them, with at most one courier and null distances replaced by 0."""
    normalised_cols = {
        "bunny": array_compact(array(first_courier())),
        "distance": coalesce_zero("distance"),
    }
    return ORDER_FORMAT.encode(orders_df.withColumns(normalised_cols))
