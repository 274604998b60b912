"""Data quality checks for raw topics and the order log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from orderwake.functions import strict_json
from orderwake.functions.orders import first_courier, has_status, coalesce_zero
from orderwake.functions.times import SECOND, elapsed, to_micros
from orderwake.operators.counters import with_watermark
from orderwake.schemas import (
    DELIVERED,
    ORDER_LOG_SCHEMA,
    SHIPPED,
    STATUSES,
    STRING,
    STRING_ARRAY,
    schema,
)
from orderwake.session import run_concurrently
from orderwake.sources.messages import MessageFormat
from orderwake.sources.stores import AppendLog

INVALID_ORDERS_SCHEMA = schema(ORDER_LOG_SCHEMA, problems=STRING_ARRAY)
WATERMARK_DELAYS_SECONDS = (0, 1, 5, 15, 60, 300, 900, 3600)


def with_validation_errors(order_log: DataFrame) -> DataFrame:
    """Add a ``problems`` array naming the validation rules that each row fails; it is empty for valid rows."""
    is_dispatched = has_status(SHIPPED, DELIVERED)
    error_conditions = {
        "unknown_status": ~has_status(*STATUSES),
        "no_time": col("event_time").isNull(),
        "no_courier": is_dispatched & first_courier().isNull(),
        "many_couriers": array_size("bunny") > 1,
        "bad_distance": is_dispatched & (coalesce_zero("distance") <= 0),
    }
    errors = array(
        *[when(condition, name) for name, condition in error_conditions.items()]
    )
    return order_log.withColumn("problems", array_compact(errors))


def split_order_log(order_log: DataFrame, clean: str, quarantine: str) -> DataFrame:
    """Append valid rows to the ``clean`` folder and invalid rows to ``quarantine``, and return the invalid rows."""
    spark = order_log.sparkSession
    validated_rows = with_validation_errors(order_log)
    is_valid = array_size("problems") == 0
    _, invalid_rows = run_concurrently(
        spark,
        lambda: AppendLog(spark, clean, ORDER_LOG_SCHEMA).append(
            validated_rows.where(is_valid)
        ),
        lambda: AppendLog(spark, quarantine, INVALID_ORDERS_SCHEMA).append(
            validated_rows.where(~is_valid)
        ),
    )
    return invalid_rows


def find_key_mismatches(
    messages: DataFrame, message_format: MessageFormat
) -> DataFrame:
    """Return valid messages whose key doesn't match the record key in their value, with the cause in ``problem``.

    Brokers partition and compact by key, so such a message can arrive out of order or overwrite another record.
    """
    records = message_format.records(
        message_format.decode(messages), "topic", "msg_key"
    )
    keyed_records = strict_json.with_json_fields(
        records,
        col("msg_key"),
        [strict_json.Field(message_format.key.name, "sent_key", STRING)],
    )
    value_key = col(message_format.key.column)
    sent_key = col("sent_key")
    problem = (
        when(isnull("msg_key"), "no_key")
        .when(sent_key.isNull(), "bad_key")
        .otherwise("other_key")
    )
    mismatches = keyed_records.where(~sent_key.eqNullSafe(value_key))
    return mismatches.select(
        "topic",
        "seq",
        value_key.alias("value_key"),
        "sent_key",
        problem.alias("problem"),
    )


def sweep_watermark_delays(
    log: DataFrame, delays_seconds: Sequence[int] = WATERMARK_DELAYS_SECONDS
) -> DataFrame:
    """Count the timestamped rows that would be late under each watermark delay, in a single pass."""
    lag = elapsed("event_time", "watermark")
    scenarios = [
        struct(
            lit(delay).alias("delay_seconds"),
            count_if(lag > to_micros(delay * SECOND)).alias("late_count"),
        )
        for delay in delays_seconds
    ]
    totals = with_watermark(log, 0).agg(
        array(*scenarios).alias("options"), count("*").alias("timed_count")
    )
    return totals.select(inline("options"), "timed_count")
