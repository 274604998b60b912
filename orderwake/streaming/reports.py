"""Incrementally maintain the four count reports.

Three of them count *current* orders or couriers, so a record that changes group must be retracted from its old one.
A job stores the group of each record, aggregates a batch's changes into one delta per group, and writes only the
counts that changed. A ``report`` is a directory path or ``<JDBC URL>#<table>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from orderwake.functions.orders import first_courier, has_status
from orderwake.operators.joins import union_by_name
from orderwake.operators.latest import latest_by_key
from orderwake.plans.reports import (
    ASSIGNMENT_REPORT,
    FULFILMENT_REPORT,
    PER_COURIER_REPORT,
    UNDELIVERED_REPORT,
    CountReport,
    build_custom_count_report,
)
from orderwake.schemas import (
    COURIER_LOG_SCHEMA,
    DELIVERED,
    LONG,
    ORDER_LOG_SCHEMA,
    STRING,
    schema,
)
from orderwake.session import cached, run_concurrently
from orderwake.sources.messages import COURIER_FORMAT, FORMATS, ORDER_FORMAT
from orderwake.sources.tables import stream_folder
from orderwake.streaming.ingest import decoded_stream, start_validated
from orderwake.streaming.runtime import (
    Job,
    open_dead_letter_log,
    read_order_stream,
    start,
    start_all,
)
from orderwake.streaming.stages import DELETED, OrderStages, get_changed_orders
from orderwake.streaming.state import open_state_table


class RunningCounts:
    """Running totals for one report. The report table receives totals rather than deltas, so writes are idempotent."""

    def __init__(
        self, spark: SparkSession, report: CountReport, address: str, checkpoint: str
    ):
        self.report = report
        self._table = report.open(spark, address)
        totals_schema = schema(**{report.key: STRING, report.amount: LONG})
        self._totals = open_state_table(
            spark, checkpoint, report.name, totals_schema, report.key
        )

    def add(self, deltas: DataFrame, batch_id: str) -> None:
        """Apply signed ``deltas``, one per key, and delete keys whose count drops to zero."""
        amount = col(self.report.amount)
        totals = self._totals.add(deltas.where(amount != 0), batch_id, amount == 0)
        self._table.upsert(self.report.stamped(totals), batch_id, amount == 0)

    def move(
        self, old_df: DataFrame, new_df: DataFrame, group_col: str, batch_id: str
    ) -> None:
        """Decrement counts for ``old_df`` and increment them for ``new_df``, by ``group_col``. Null groups are ignored."""
        signed = union_by_name(
            old_df.withColumn("sign", lit(-1)), new_df.withColumn("sign", lit(1))
        )
        groups = signed.where(col(group_col).isNotNull()).groupBy(
            col(group_col).alias(self.report.key)
        )
        self.add(groups.agg(F.sum("sign").alias(self.report.amount)), batch_id)


class CurrentCounts:
    """A report that counts each record, identified by ``key``, in the group of its latest row.

    Records with no group, such as delivered orders in the undelivered report, are evicted from state. State size
    is therefore bounded by the sum of the report's counts.
    """

    def __init__(
        self,
        spark: SparkSession,
        key: str,
        report: CountReport,
        address: str,
        checkpoint: str,
    ):
        self._key = key
        self._counts = RunningCounts(spark, report, address, checkpoint)
        self._groups = open_state_table(
            spark, checkpoint, "groups", schema(**{key: STRING}, group=STRING), key
        )

    def grouped(self, decoded: DataFrame) -> DataFrame:
        """Project valid decoded messages to their key, ``seq`` and ``group``. Deletes get a null group."""
        group = when(~col("is_delete"), self._counts.report.group())
        return decoded.where(col("reason").isNull()).select(
            self._key, "seq", group.alias("group")
        )

    def update(self, grouped_df: DataFrame, batch_id: str) -> None:
        """Update group membership and counts from a batch of ``grouped()`` output."""
        latest = self._groups.upsert(
            latest_by_key(grouped_df, [self._key]), batch_id, isnull("group")
        )
        self._counts.move(
            self._groups.rows_for(latest, batch_id), latest, "group", batch_id
        )

    def apply(self, decoded: DataFrame, batch_id: str) -> None:
        """Update group membership and counts from a batch of decoded messages."""
        self.update(self.grouped(decoded), batch_id)


def start_fulfilment_report(
    spark: SparkSession,
    order_log: str,
    report: str,
    checkpoint: str,
    continuous: bool = False,
) -> Job:
    """Maintain the current counts of open, in-progress and delivered orders."""
    return _start_fulfilment_report(
        ORDER_FORMAT.from_log(read_order_stream(spark, order_log)),
        report,
        checkpoint,
        continuous,
    )


def start_undelivered_report(
    spark: SparkSession,
    order_log: str,
    report: str,
    checkpoint: str,
    continuous: bool = False,
) -> Job:
    """Maintain the count of undelivered orders per delivery location."""
    orders = ORDER_FORMAT.from_log(read_order_stream(spark, order_log))
    return _start_current_counts_report(
        orders, "id", UNDELIVERED_REPORT, report, checkpoint, continuous
    )


def start_assignment_report(
    spark: SparkSession,
    courier_log: str,
    report: str,
    checkpoint: str,
    continuous: bool = False,
) -> Job:
    """Maintain the count of couriers per location. Unassigned couriers are counted at the factory."""
    couriers = COURIER_FORMAT.from_log(
        stream_folder(spark, courier_log, COURIER_LOG_SCHEMA)
    )
    return _start_current_counts_report(
        couriers, "bunny_name", ASSIGNMENT_REPORT, report, checkpoint, continuous
    )


def start_deliveries_report(
    spark: SparkSession,
    order_log: str,
    report: str,
    checkpoint: str,
    aside: str | None = None,
    continuous: bool = False,
) -> Job:
    """Maintain the count of Delivered messages per courier. Those without a courier go to the dead-letter log."""
    delivered = read_order_stream(spark, order_log).where(has_status(DELIVERED))
    table = PER_COURIER_REPORT.open(spark, report)
    dead_letter_log = open_dead_letter_log(spark, aside, checkpoint, ORDER_LOG_SCHEMA)
    return start_all(
        lambda: start(
            PER_COURIER_REPORT.count(delivered), checkpoint, table.upsert, continuous
        ),
        lambda: start(
            delivered.where(first_courier().isNull()),
            f"{checkpoint}/refusals",
            dead_letter_log.append,
            continuous,
        ),
    )


def start_count_report(
    spark: SparkSession,
    kind: str,
    group_by: str,
    topic: str,
    report: str,
    checkpoint: str,
    aside: str | None = None,
    continuous: bool = False,
) -> Job:
    """Maintain counts of a topic's current records, grouped by a SQL expression such as ``status``.

    The expression can reference the columns of the topic's log. Records for which it is null are excluded, so it
    can also act as a filter.
    """
    message_format = FORMATS[kind]
    counts = CurrentCounts(
        spark,
        message_format.key.column,
        build_custom_count_report(group_by),
        report,
        checkpoint,
    )
    return start_validated(
        decoded_stream(spark, topic, message_format),
        checkpoint,
        aside,
        counts.apply,
        continuous,
    )


def start_monitoring(
    spark: SparkSession,
    orders: str,
    couriers: str,
    reports: str,
    checkpoint: str,
    aside: str | None = None,
    continuous: bool = False,
) -> Job:
    """Maintain all four count reports in a directory or database, directly from the raw order and courier topics."""
    order_checkpoint, courier_checkpoint, aside = (
        f"{checkpoint}/orders",
        f"{checkpoint}/couriers",
        aside or f"{checkpoint}/aside",
    )
    undelivered = CurrentCounts(
        spark,
        "id",
        UNDELIVERED_REPORT,
        UNDELIVERED_REPORT.address(reports),
        order_checkpoint,
    )
    deliveries = RunningCounts(
        spark, PER_COURIER_REPORT, PER_COURIER_REPORT.address(reports), order_checkpoint
    )
    assignment = CurrentCounts(
        spark,
        "bunny_name",
        ASSIGNMENT_REPORT,
        ASSIGNMENT_REPORT.address(reports),
        courier_checkpoint,
    )

    def update_order_counts(decoded: DataFrame, batch_id: str) -> None:
        run_concurrently(
            spark,
            lambda: undelivered.apply(decoded, batch_id),
            lambda: deliveries.add(
                PER_COURIER_REPORT.count(ORDER_FORMAT.records(decoded)), batch_id
            ),
        )

    order_messages = decoded_stream(spark, orders, ORDER_FORMAT)
    courier_messages = decoded_stream(spark, couriers, COURIER_FORMAT)
    return start_all(
        lambda: start_validated(
            order_messages, order_checkpoint, aside, update_order_counts, continuous
        ),
        lambda: _start_fulfilment_report(
            order_messages,
            FULFILMENT_REPORT.address(reports),
            f"{checkpoint}/stages",
            continuous,
        ),
        lambda: start_validated(
            courier_messages, courier_checkpoint, aside, assignment.apply, continuous
        ),
    )


def _start_current_counts_report(
    decoded: DataFrame,
    key: str,
    report: CountReport,
    address: str,
    checkpoint: str,
    continuous: bool,
) -> Job:
    counts = CurrentCounts(decoded.sparkSession, key, report, address, checkpoint)
    return start(counts.grouped(decoded), checkpoint, counts.update, continuous)


def _start_fulfilment_report(
    decoded: DataFrame, address: str, checkpoint: str, continuous: bool
) -> Job:
    """Start the fulfilment report, which uses dedicated state tracking because it counts every order ever seen."""
    spark = decoded.sparkSession
    stages = OrderStages(spark, checkpoint)
    counts = RunningCounts(spark, FULFILMENT_REPORT, address, checkpoint)

    def update_stage_counts(changes: DataFrame, batch_id: str) -> None:
        with cached(changes):
            old_df, new_df = (
                df.where(col("stage") != DELETED)
                for df in (stages.before(changes, batch_id), changes)
            )
            run_concurrently(
                spark,
                lambda: counts.move(old_df, new_df, "stage", batch_id),
                lambda: stages.remember(changes, batch_id),
            )

    return start(
        get_changed_orders(decoded), checkpoint, update_stage_counts, continuous
    )
