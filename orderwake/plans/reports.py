"""Definitions and storage of the five monitoring reports, with batch jobs to rebuild or repair them.

The streaming jobs in ``orderwake.streaming`` keep the same tables up to date from the same definitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr, lit, struct, when
from pyspark.sql.types import StructType

from orderwake.functions.orders import first_courier, has_status, posting, stage
from orderwake.operators.joins import union_by_name
from orderwake.plans.durations import find_delivery_matches, build_duration_report_rows
from orderwake.plans.state import current_couriers, current_orders
from orderwake.schemas import DELIVERED, LONG, STRING, TIMESTAMP, schema
from orderwake.session import materialise, run_concurrently
from orderwake.sources.databases import JDBC_SCHEME, DatabaseTable, open_table
from orderwake.sources.stores import KeyedTable

ReportTable = KeyedTable | DatabaseTable

# Maps this library's column names to those that dashboards expect in the report database, where they differ.
DATABASE_COLUMN_NAMES = {
    "delivery_timestamp": "deliveryTimestamp",
    "delivery_location": "deliveryLocation",
    "bunny_name": "bunnyName",
    "delivered_orders": "deliveredOrders",
}


@dataclass(frozen=True)
class Report:
    """A report table keyed by its first column. ``stamp`` names the optional write timestamp column."""

    name: str
    table: str
    columns: StructType
    amount: str
    stamp: str | None = None

    @property
    def key(self) -> str:
        return self.columns.names[0]

    def address(self, root: str) -> str:
        """Return the table's address under ``root``, the directory or JDBC URL shared by all reports."""
        return (
            f"{root}#{self.table}"
            if str(root).startswith(JDBC_SCHEME)
            else f"{root}/{self.table}"
        )

    def open(self, spark: SparkSession, address: str) -> ReportTable:
        """Open the table at ``address``, either a directory or ``<JDBC URL>#<table>``."""
        return open_table(
            spark, address, self.columns, [self.key], DATABASE_COLUMN_NAMES
        )

    def listed(self, df: DataFrame) -> DataFrame:
        """Project ``df`` to the common report schema: ``report``, ``report_key`` and ``amount``."""
        return df.select(lit(self.name), self.key, self.amount).toDF(
            "report", "report_key", "amount"
        )

    def stamped(self, df: DataFrame) -> DataFrame:
        """Add the write timestamp column to ``df``, if the report has one."""
        return df.withColumn(self.stamp, current_timestamp()) if self.stamp else df


@dataclass(frozen=True, kw_only=True)
class CountReport(Report):
    """A report that counts rows per ``group``. Rows with a null group key are excluded."""

    group: Callable[[], Column]

    def count(self, df: DataFrame, weight_col: str | None = None) -> DataFrame:
        """Count the rows of ``df`` per group, or sum ``weight_col`` if given."""
        grouped = df.where(self.group().isNotNull()).groupBy(
            self.group().alias(self.key)
        )
        return grouped.agg(
            (F.sum(weight_col) if weight_col else F.count("*")).alias(self.amount)
        )


FULFILMENT_REPORT = CountReport(
    name="fulfilment",
    table="order_fulfilment_report",
    columns=schema(order_status=STRING, order_count=LONG, event_timestamp=TIMESTAMP),
    amount="order_count",
    stamp="event_timestamp",
    group=stage,
)
UNDELIVERED_REPORT = CountReport(
    name="undelivered",
    table="undelivered_orders",
    columns=schema(
        delivery_location=STRING, order_count=LONG, measurement_date=TIMESTAMP
    ),
    amount="order_count",
    stamp="measurement_date",
    group=lambda: when(~has_status(DELIVERED), col("delivery_location")),
)
ASSIGNMENT_REPORT = CountReport(
    name="assignment",
    table="bunny_assignment",
    columns=schema(current_location=STRING, bunnies_count=LONG),
    amount="bunnies_count",
    group=posting,
)
PER_COURIER_REPORT = CountReport(
    name="per_courier",
    table="delivered_per_bunny",
    columns=schema(bunny_name=STRING, delivered_orders=LONG),
    amount="delivered_orders",
    group=lambda: when(has_status(DELIVERED), first_courier()),
)
DURATION_REPORT = Report(
    name="duration",
    table="delivery_duration_report",
    columns=schema(
        order_id=STRING,
        location=STRING,
        duration_seconds=LONG,
        delivery_timestamp=TIMESTAMP,
    ),
    amount="duration_seconds",
)
COUNT_REPORTS = (
    FULFILMENT_REPORT,
    UNDELIVERED_REPORT,
    ASSIGNMENT_REPORT,
    PER_COURIER_REPORT,
)
REPORTS = (*COUNT_REPORTS, DURATION_REPORT)


def build_custom_count_report(group_by: str) -> CountReport:
    """Build a report of ``row_count`` per ``group_key``, the value of the SQL expression ``group_by``."""
    return CountReport(
        name="custom",
        table="custom_count",
        columns=schema(group_key=STRING, row_count=LONG),
        amount="row_count",
        group=lambda: expr(group_by).cast(STRING),
    )


def read_report_rows(
    spark: SparkSession, reports: str, definitions: Sequence[Report] = REPORTS
) -> DataFrame:
    """Read and union the report tables in a directory or database as ``report``, ``report_key`` and ``amount``."""
    return union_by_name(
        *[
            report.listed(report.open(spark, report.address(reports)).read())
            for report in definitions
        ]
    )


def reset_reports(spark: SparkSession, reports: str) -> None:
    """Truncate the five report tables in a directory or database, creating any that are missing."""
    run_concurrently(
        spark,
        *[report.open(spark, report.address(reports)).clear for report in REPORTS],
    )


def compute_full_reports(
    order_log: DataFrame, courier_log: DataFrame
) -> dict[Report, DataFrame]:
    """Compute every report from the full logs, including late rows. Two reports reuse the current order counts."""
    order_counts, matches = run_concurrently(
        order_log.sparkSession,
        lambda: materialise(
            current_orders(order_log).groupBy("status", "delivery_location").count()
        ),
        lambda: find_delivery_matches(order_log),
    )
    return {
        FULFILMENT_REPORT: FULFILMENT_REPORT.count(order_counts, "count"),
        UNDELIVERED_REPORT: UNDELIVERED_REPORT.count(order_counts, "count"),
        ASSIGNMENT_REPORT: ASSIGNMENT_REPORT.count(current_couriers(courier_log)),
        PER_COURIER_REPORT: PER_COURIER_REPORT.count(
            order_log.where(has_status(DELIVERED))
        ),
        DURATION_REPORT: build_duration_report_rows(matches),
    }


def rebuild_reports(order_log: DataFrame, courier_log: DataFrame, reports: str) -> None:
    """Overwrite the five report tables with results recomputed from the full logs, including late rows."""
    spark = order_log.sparkSession
    write_tasks = [
        partial(report.open(spark, report.address(reports)).replace, report.stamped(df))
        for report, df in compute_full_reports(order_log, courier_log).items()
    ]
    run_concurrently(spark, *write_tasks)


def report_drift(
    order_log: DataFrame, courier_log: DataFrame, reports: str
) -> DataFrame:
    """Return the report rows whose ``stored`` amount differs from the amount ``expected`` from the full logs.

    This read-only check shows whether a rebuild is needed after a job has lost its checkpoint or dropped late rows.
    """
    expected = union_by_name(
        *[
            report.listed(df)
            for report, df in compute_full_reports(order_log, courier_log).items()
        ]
    )
    stored = read_report_rows(order_log.sparkSession, reports).withColumnRenamed(
        "amount", "stored"
    )
    joined = stored.join(
        expected.withColumnRenamed("amount", "expected"),
        ["report", "report_key"],
        "full",
    )
    return joined.where(~col("stored").eqNullSafe(col("expected")))


def compute_duration_corrections(stored: DataFrame, order_log: DataFrame) -> DataFrame:
    """Compute the inserts, updates and deletes that reconcile the ``stored`` duration report with the full log."""
    value_struct = struct(*DURATION_REPORT.columns.names[1:])
    expected = build_duration_report_rows(find_delivery_matches(order_log)).select(
        "order_id", value_struct.alias("full")
    )
    joined = expected.join(
        stored.select("order_id", value_struct.alias("live")), "order_id", "full"
    )
    action = (
        when(col("live").isNull(), "insert")
        .when(col("full").isNull(), "delete")
        .otherwise("update")
    )
    return joined.where(~col("live").eqNullSafe(col("full"))).select(
        "order_id", action.alias("action"), "full.*"
    )


def repair_duration_report(order_log: DataFrame, report: str) -> DataFrame:
    """Correct the live duration report for dropped late rows and return the corrections."""
    table = DURATION_REPORT.open(order_log.sparkSession, report)
    corrections = materialise(compute_duration_corrections(table.read(), order_log))
    table.upsert(corrections, delete=col("action") == "delete")
    return corrections
