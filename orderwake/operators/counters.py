"""Running counters and watermarks computed from prefix sums and maxima instead of sequential updates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit

from orderwake.functions.times import timestamp_literal, shift_time
from orderwake.operators.timeline import Timeline, max_before


def with_non_negative_counter(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], delta: Column
) -> DataFrame:
    """Compute a running counter per key that starts at 0, changes by ``delta`` and never goes below 0.

    Adds ``level``, the counter after each row, and ``absorbed``, the cumulative adjustment from clamping at 0. That
    adjustment is ``max(0, -minimum prefix sum)``, so ``level`` is the unclamped running sum plus ``absorbed``.
    """
    timeline = Timeline(df, keys, order_by).scan_sum_and_dip(delta, "_sum", "_dip")
    absorbed = greatest(-col("_dip"), lit(0))
    return (
        timeline.rows()
        .withColumns({"level": col("_sum") + absorbed, "absorbed": absorbed})
        .drop("_sum", "_dip")
    )


def with_watermark(
    df: DataFrame, delay: timedelta, prior_max_micros: int | None = None
) -> DataFrame:
    """Flag late rows using a per-record watermark in ``seq`` order. Rows with a null ``event_time`` are dropped.

    Adds ``watermark``, the maximum ``event_time`` of the preceding rows minus ``delay``, and ``is_late``.
    ``prior_max_micros`` is the maximum event time seen before this input, in epoch microseconds. Spark's built-in
    watermark advances only between micro-batches, so the rows it drops depend on batch boundaries.
    """
    timestamped = df.where(col("event_time").isNotNull())
    scanned = (
        Timeline(timestamped, [], ["seq"])
        .scan(watermark=max_before("event_time"))
        .rows()
    )
    watermarked = scanned.withColumn(
        "watermark",
        shift_time(greatest("watermark", timestamp_literal(prior_max_micros)), -delay),
    )
    return watermarked.withColumn(
        "is_late", coalesce(col("event_time") < col("watermark"), lit(False))
    )
