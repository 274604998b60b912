"""Historical views of the order log, built from every message rather than only the latest per order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sort_array,
    stack,
    struct,
    when,
    xxhash64,
)

from orderwake.functions.orders import (
    STAGES,
    first_courier,
    has_status,
    lifecycle_rank,
    stage,
)
from orderwake.functions.times import MINUTE, floor_time, utc_date
from orderwake.operators.joins import union_by_name
from orderwake.operators.timeline import (
    Timeline,
    next_non_null,
    max_before,
    group_row_number,
    previous_non_null,
    running_sum,
)
from orderwake.schemas import STATUSES
from orderwake.session import materialise

ALL_PERIODS = "all"
HLL_PRECISION_BITS = 14


def collect_order_statuses(order_log: DataFrame) -> DataFrame:
    """Collect each order's sorted ``statuses``, one per message. Known statuses are shuffled as four counts."""
    known_statuses = [
        array_repeat(lit(status), count_if(has_status(status)).cast("int"))
        for status in STATUSES
    ]
    unknown_statuses = collect_list(when(~has_status(*STATUSES), col("status")))
    statuses = sort_array(concat(*known_statuses, unknown_statuses))
    return order_log.groupBy("id").agg(
        statuses.alias("statuses"), count("*").alias("message_count")
    )


def build_state_history(order_log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 order history in arrival time, with a new ``version`` per status or location change."""
    state = struct("status", "delivery_location")
    timeline = Timeline(order_log, ["id"], ["seq"]).scan(
        before=previous_non_null(state)
    )
    changes = timeline.where(~state.eqNullSafe(col("before")))
    versions = changes.scan(
        version=group_row_number(), valid_to=next_non_null("arrived_at")
    ).rows()
    return versions.select(
        "id",
        col("version").cast("int"),
        "status",
        "delivery_location",
        col("arrived_at").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def count_status_transitions(order_log: DataFrame) -> DataFrame:
    """Count occurrences and distinct orders per status transition, and flag whether it follows the lifecycle."""
    transitions = (
        Timeline(order_log, ["id"], ["seq"])
        .scan(from_status=previous_non_null("status"))
        .rows()
    )
    counts = transitions.groupBy("from_status", col("status").alias("to_status")).agg(
        count("*").alias("transition_count"), count_distinct("id").alias("order_count")
    )
    lifecycle = lit(list(STATUSES))
    status_rank = lifecycle_rank("to_status")
    return counts.withColumn(
        "is_expected",
        (status_rank > 0)
        & get(lifecycle, status_rank - 2).eqNullSafe(col("from_status")),
    )


def compute_stage_deltas(
    stage_events: DataFrame, initial_stages: DataFrame
) -> DataFrame:
    """Emit a ``delta`` of 1 for the new stage and -1 for the previous one, if any, when an order's ``stage`` changes.

    ``initial_stages`` holds each order's stage before ``stage_events``.
    """
    events = (
        Timeline(union_by_name(stage_events, initial_stages), ["id"], ["seq"])
        .scan(old=previous_non_null("stage"))
        .rows()
    )
    changes = events.where(
        col("seq").isNotNull() & ~col("stage").eqNullSafe(col("old"))
    )
    deltas = stack(lit(2), lit(-1), "old", lit(1), "stage").alias("delta", "stage")
    return changes.select("seq", "id", deltas).where(col("stage").isNotNull())


def build_fulfilment_timeline(order_log: DataFrame) -> DataFrame:
    """Count orders per stage at the end of every minute in which a message arrived.

    A message updates its order unless one with a higher ``seq`` arrived earlier. Counts are running sums of the
    net change per minute, which avoids joining the log to the minute buckets.
    """
    stage_events = order_log.select(
        "id",
        "arrived_at",
        "seq",
        array_position(lit(list(STAGES)), stage()).alias("stage"),
    )
    events = (
        Timeline(stage_events, ["id"], ["arrived_at", "seq"])
        .scan(before=max_before(struct("seq", "stage")))
        .rows()
    )
    is_newer = col("before").isNull() | (col("seq") > col("before.seq"))
    net_changes = [
        (
            count_if(is_newer & (col("stage") == code))
            - count_if(is_newer & (col("before.stage") == code))
        ).alias(name)
        for code, name in enumerate(STAGES, start=1)
    ]
    minute_deltas = materialise(
        events.groupBy(floor_time("arrived_at", MINUTE).alias("minute_start")).agg(
            *net_changes
        )
    )
    totals = (
        Timeline(minute_deltas, [], ["minute_start"])
        .scan(**{name: running_sum(name) for name in STAGES})
        .rows()
    )
    return totals.unpivot("minute_start", list(STAGES), "order_status", "order_count")


def estimate_activity(order_log: DataFrame) -> DataFrame:
    """Count messages and estimate distinct orders and couriers per status, by arrival date and overall.

    The log is scanned once into daily HyperLogLog sketches with a standard error of 0.8%, which are merged for
    the overall estimates. Strings are hashed first because the sketch ignores empty strings.
    """
    daily_sketches = order_log.groupBy(
        utc_date("arrived_at").alias("day"), "status"
    ).agg(
        count("*").alias("messages"),
        hll_sketch_agg(xxhash64("id"), HLL_PRECISION_BITS).alias("orders"),
        hll_sketch_agg(
            when(first_courier().isNotNull(), xxhash64(first_courier())),
            HLL_PRECISION_BITS,
        ).alias("couriers"),
    )
    period_sketches = daily_sketches.withColumn(
        "period", explode(array(col("day").cast("string"), lit(ALL_PERIODS)))
    )
    return period_sketches.groupBy("period", "status").agg(
        F.sum("messages").alias("message_count"),
        hll_sketch_estimate(hll_union_agg("orders")).alias("approx_orders"),
        hll_sketch_estimate(hll_union_agg("couriers")).alias("approx_couriers"),
    )
