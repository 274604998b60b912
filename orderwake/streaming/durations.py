"""Maintain the delivery duration report, using event-time row pattern matching with a one-second watermark.

A match is written to the report immediately. If it ends after the watermark it is *provisional*, since an on-time
row could still fall inside it; in the rare case that one does, the order reverts to its previous entry.
State between batches is limited to the rows after the watermark and the start rows that can still match.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros, when

from orderwake.functions.times import timestamp_literal, shift_time
from orderwake.operators.counters import with_watermark
from orderwake.operators.joins import union_by_name
from orderwake.operators.latest import latest_by_key
from orderwake.operators.patterns import Pattern
from orderwake.plans.durations import (
    DELIVERY_TIME_LIMIT,
    find_delivery_matches,
    delivery_pattern,
    build_duration_report_rows,
)
from orderwake.plans.reports import DURATION_REPORT
from orderwake.schemas import (
    BOOLEAN,
    LONG,
    ORDER_WATERMARK_DELAY,
    STRING,
    TIMESTAMP,
    schema,
)
from orderwake.session import cached, materialise, run_concurrently
from orderwake.sources.stores import AppendLog
from orderwake.streaming.runtime import Job, read_order_stream, start
from orderwake.streaming.state import StateValue, open_state_table

PENDING_ROWS = schema(
    seq=LONG, id=STRING, delivery_location=STRING, event_time=TIMESTAMP, status=STRING
)
MATCHES = schema(
    id=STRING,
    end_seq=LONG,
    location=STRING,
    end_time=TIMESTAMP,
    duration_seconds=LONG,
    provisional=BOOLEAN,
)

# These Bloom filters let a lookup by a list of ids skip the files that contain none of them.
ID_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}
MAX_LISTED_IDS = 1000


def start_duration_report(
    spark: SparkSession,
    order_log: str,
    report: str,
    checkpoint: str,
    within: timedelta = DELIVERY_TIME_LIMIT,
    continuous: bool = False,
) -> Job:
    """Maintain a report of the time from New to Delivered for each order that takes less than ``within``."""
    pattern = delivery_pattern(within)
    report_table = DURATION_REPORT.open(spark, report)
    high_water_mark = StateValue(spark, checkpoint, "high_water")
    pending_table = open_state_table(spark, checkpoint, "open", PENDING_ROWS, "seq")
    match_log = AppendLog(
        spark, f"{checkpoint}/tables/matches", MATCHES, ID_BLOOM_FILTER_OPTIONS
    )

    def publish_matches(
        events: DataFrame, pending_events: DataFrame, watermark: Column, batch_id: str
    ) -> None:
        new_matches = find_delivery_matches(events, within).withColumn(
            "provisional", col("end_time") > watermark
        )
        matches = match_log.append(new_matches, batch_id)
        report_table.upsert(build_duration_report_rows(matches), batch_id)
        if pending_table.exists(batch_id):
            retract_matches(
                find_delivery_matches(pending_events, within)
                .join(matches, "id", "anti")
                .select("id")
                .distinct(),
                batch_id,
            )

    def retract_matches(invalidated: DataFrame, batch_id: str) -> None:
        if ids := [row.id for row in invalidated.take(MAX_LISTED_IDS + 1)]:
            finalized = match_log.read().where(~col("provisional"))
            prior_matches = (
                finalized.where(col("id").isin(ids))
                if len(ids) <= MAX_LISTED_IDS
                else finalized.join(invalidated, "id", "semi")
            )
            report_rows = invalidated.toDF("order_id").join(
                build_duration_report_rows(prior_matches), "order_id", "left"
            )
            report_table.upsert(
                report_rows, f"{batch_id}-withdrawn", col("duration_seconds").isNull()
            )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df):
            match_deliveries(batch_df, batch_id)

    def match_deliveries(batch_df: DataFrame, batch_id: str) -> None:
        watermarked, max_event_time = run_concurrently(
            spark,
            lambda: with_watermark(
                batch_df, ORDER_WATERMARK_DELAY, high_water_mark.before(batch_id)
            ),
            lambda: high_water_mark.raise_to(
                batch_df, unix_micros("event_time"), batch_id
            ),
        )
        watermark = shift_time(
            timestamp_literal(max_event_time), -ORDER_WATERMARK_DELAY
        )
        pending_events = pending_table.read(batch_id)
        on_time_events = pattern.deciding_rows(
            watermarked.where(~col("is_late"))
        ).select(PENDING_ROWS.names)
        events = materialise(union_by_name(on_time_events, pending_events))
        run_concurrently(
            spark,
            lambda: publish_matches(events, pending_events, watermark, batch_id),
            lambda: pending_table.replace(
                _get_pending_rows(events, pattern, watermark), batch_id
            ),
        )

    # Null out unused values before the shuffle: middle rows only advance the watermark, and only end rows need a location.
    masked_columns = {
        "id": when(~pattern.middle, col("id")),
        "delivery_location": when(pattern.end, col("delivery_location")),
    }
    event_stream = read_order_stream(spark, order_log, *PENDING_ROWS.names).where(
        col("event_time").isNotNull()
    )
    return start(
        event_stream.withColumns(masked_columns), checkpoint, process_batch, continuous
    )


def _get_pending_rows(
    events: DataFrame, pattern: Pattern, watermark: Column
) -> DataFrame:
    event_time = col("event_time")
    recent_events = events.where(
        (event_time <= watermark)
        & (event_time > shift_time(watermark, -pattern.within))
    )
    start_events = latest_by_key(recent_events, ["id"], ["event_time", "seq"]).where(
        pattern.start
    )
    return union_by_name(events.where(event_time > watermark), start_events)
