"""Run a Spark SQL statement over a topic's messages as a streaming job, for custom reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, unix_micros, when

from orderwake.operators.counters import with_watermark
from orderwake.schemas import COURIER_WATERMARK_DELAY, ORDER_WATERMARK_DELAY
from orderwake.session import cached, materialise, run_concurrently
from orderwake.sources.databases import open_table
from orderwake.sources.messages import (
    FORMATS,
    REJECTS_SCHEMA,
    MessageFormat,
    get_rejected_messages,
)
from orderwake.sources.stores import AppendLog
from orderwake.sources.topics import open_topic
from orderwake.streaming.runtime import Job, open_dead_letter_log, start, start_all
from orderwake.streaming.state import StateValue

# SQL view name and allowed lateness for each kind of topic. Routes have no event time.
STREAM_VIEWS = {
    "order": "orders_append",
    "courier": "bunny_location_append",
    "route": "location_route_append",
}
LATENESS = {"order": ORDER_WATERMARK_DELAY, "courier": COURIER_WATERMARK_DELAY}
LATE = "late"


def start_sql_job(
    spark: SparkSession,
    statement: str,
    kind: str,
    topic: str,
    table: str,
    checkpoint: str,
    keys: Sequence[str] = (),
    lateness: timedelta | None = None,
    aside: str | None = None,
    continuous: bool = False,
) -> Job:
    """Stream the result of a SELECT over a topic's messages to a table: upsert by ``keys`` if given, otherwise append.

    The statement reads ``orders_append``, ``bunny_location_append`` or ``location_route_append``, and may join any
    view in the session. A keyed table may be in a database. Every message with a value either reaches the statement
    or goes to the dead-letter log: as invalid, or as late if its event time is more than ``lateness`` behind that of
    an earlier message. Lateness is evaluated per message, so it is independent of batch boundaries.
    """
    message_format = FORMATS[kind]
    on_time_log = AppendLog(spark, f"{checkpoint}/tables/punctual", message_format.log)
    on_time_log.create()
    result = select(
        spark,
        statement,
        {
            STREAM_VIEWS[kind]: message_format.with_field_names(
                on_time_log.stream(paced=False)
            )
        },
        keys,
    )
    watermark_delay = (
        (LATENESS[kind] if lateness is None else lateness) if kind in LATENESS else None
    )

    def start_filter() -> Job:
        return _start_late_row_filter(
            message_format,
            topic,
            on_time_log,
            checkpoint,
            watermark_delay,
            aside,
            continuous,
        )

    def start_statement() -> Job:
        if keys:
            return start(
                result,
                checkpoint,
                open_table(spark, table, result.schema, keys).upsert,
                continuous,
            )
        return start(
            result,
            checkpoint,
            AppendLog(spark, table, result.schema).append,
            continuous,
            mode="append",
        )

    if continuous:
        return start_all(start_filter, start_statement)
    start_filter().wait()
    return start_statement()


def select(
    spark: SparkSession,
    statement: str,
    views: Mapping[str, DataFrame],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the result of a SELECT over query-scoped ``views``. The result must include the ``keys`` columns."""
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in views)
    escaped = statement.replace("{", "{{").replace("}", "}}")
    result = spark.sql(f"WITH {ctes} SELECT * FROM ({escaped}\n)", **views)
    if missing_keys := set(keys) - set(result.columns):
        raise ValueError(
            f"the statement has no column {', '.join(sorted(missing_keys))}"
        )
    return result


def _start_late_row_filter(
    message_format: MessageFormat,
    topic: str,
    on_time_log: AppendLog,
    checkpoint: str,
    watermark_delay: timedelta | None,
    aside: str | None,
    continuous: bool,
) -> Job:
    spark = on_time_log.spark
    dead_letter_log = open_dead_letter_log(spark, aside, checkpoint, REJECTS_SCHEMA)
    max_event_time = StateValue(spark, checkpoint, "high_water")

    def flag_late_rows(decoded: DataFrame, batch_id: str) -> DataFrame:
        valid = decoded.where(isnull("reason") & ~col("is_delete"))
        watermarked = with_watermark(
            valid, watermark_delay, max_event_time.before(batch_id)
        )
        max_event_time.raise_to(valid, unix_micros("event_time"), batch_id)
        raw_columns = {
            name: when(col("is_late"), col(name)) for name in ("msg_key", "msg_value")
        }
        flagged = watermarked.withColumns(
            {"reason": when(col("is_late"), LATE), **raw_columns}
        ).select(decoded.columns)
        return materialise(flagged).unionByName(
            decoded.where(col("reason").isNotNull())
        )

    def split_and_write_batch(decoded: DataFrame, batch_id: str) -> None:
        with cached(decoded):
            flagged = (
                decoded
                if watermark_delay is None
                else flag_late_rows(decoded, batch_id)
            )
            run_concurrently(
                spark,
                lambda: dead_letter_log.append(
                    get_rejected_messages(flagged), batch_id
                ),
                lambda: on_time_log.append(message_format.records(flagged), batch_id),
            )

    return start(
        message_format.decode(open_topic(spark, topic).stream()),
        f"{checkpoint}/gate",
        split_and_write_batch,
        continuous,
    )
