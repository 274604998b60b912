"""Named, typed Spark SQL views over the topics and reports.

Topic views cache neither data nor file listings, so every query sees all messages written so far.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from orderwake.plans.durations import DELIVERY_TIME_LIMIT, find_delivery_matches
from orderwake.plans.reports import DATABASE_COLUMN_NAMES, REPORTS
from orderwake.schemas import MESSAGE_SCHEMA
from orderwake.session import materialise, new_work_folder
from orderwake.sources.files import Folder
from orderwake.sources.messages import (
    COURIER_FORMAT,
    FORMATS,
    ORDER_FORMAT,
    ROUTE_FORMAT,
)
from orderwake.sources.tables import empty_table
from orderwake.sources.topics import KafkaTopic, open_topic

# Maps each topic view to the message field that is its record key.
TOPIC_VIEWS = {
    "orders_append": "id",
    "orders": "id",
    "bunny_location": "bunnyName",
    "location_route": "location",
}


@dataclass(frozen=True)
class TableDeclaration:
    """A table over a ``topic`` in format ``kind``: the current records, or all valid messages if ``full_log``."""

    name: str
    kind: str
    topic: str
    full_log: bool = False

    def describe(self) -> dict:
        """Return the declaration with its derived key and column types."""
        message_format = FORMATS[self.kind]
        columns = {
            field.name: field.dataType.simpleString() for field in message_format.view
        }
        return {
            "table": asdict(self),
            "key": [] if self.full_log else [message_format.key.name],
            "columns": columns,
        }

    def create_view(self, spark: SparkSession) -> None:
        """Create or replace the table's temporary view in the session."""
        if not self.name.isidentifier():
            raise ValueError(f"{self.name} is no plain table name")
        topic = open_topic(spark, self.topic)
        if isinstance(topic, KafkaTopic):
            source = f"{self.name}_messages"
            topic.read().createOrReplaceTempView(source)
        else:
            source = _topic_files_sql(spark, self.topic)
        view_sql = FORMATS[self.kind].view_sql(source, self.full_log)
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{self.name}` AS {view_sql}")


class Catalog:
    """Table declarations persisted across sessions in ``folder``. Each change writes a new, full JSON snapshot."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Folder(spark, folder)

    def tables(self) -> dict[str, TableDeclaration]:
        """Return the declarations keyed by table name."""
        return self._latest()[1]

    def open(self) -> None:
        """Register every table as a temporary view in this session."""
        for table in self.tables().values():
            table.create_view(self._spark)

    def declare(self, *tables: TableDeclaration) -> None:
        """Add or replace tables, both in this session and for sessions that open the catalog later."""
        for table in tables:
            table.create_view(self._spark)
        version, existing_tables = self._latest()
        self._save(
            version + 1, existing_tables | {table.name: table for table in tables}
        )

    def drop(self, name: str) -> None:
        """Drop a table's declaration and view, leaving its topic unchanged."""
        version, existing_tables = self._latest()
        if existing_tables.pop(name, None) is None:
            raise ValueError(f"the catalog has no table {name}")
        self._save(version + 1, existing_tables)
        self._spark.catalog.dropTempView(name)

    def _latest(self) -> tuple[int, dict[str, TableDeclaration]]:
        files = [
            name
            for name in self._folder.names()
            if name.removesuffix(".json").isdigit()
        ]
        if not files:
            return 0, {}
        tables = [
            TableDeclaration(**entry["table"])
            for entry in json.loads(self._folder.read_text(files[-1]))
        ]
        return int(files[-1].removesuffix(".json")), {
            table.name: table for table in tables
        }

    def _save(self, version: int, tables: dict[str, TableDeclaration]) -> None:
        """Commit a version. The rename fails if another session committed it first, which prevents lost updates."""
        temp_name = f"_writing-{uuid.uuid4().hex}"
        self._folder.write_text(
            temp_name,
            json.dumps([table.describe() for table in tables.values()], indent=2),
        )
        self._folder.rename(temp_name, f"{version:012d}.json")


def build_topic_declarations(
    orders: str, couriers: str, routes: str
) -> list[TableDeclaration]:
    """Build the default table declarations. The order topic gets two: its full log and its current state."""
    return [
        TableDeclaration("orders_append", ORDER_FORMAT.topic, orders, full_log=True),
        TableDeclaration("orders", ORDER_FORMAT.topic, orders),
        TableDeclaration("bunny_location", COURIER_FORMAT.topic, couriers),
        TableDeclaration("location_route", ROUTE_FORMAT.topic, routes),
    ]


def declare_topics(
    spark: SparkSession,
    orders: str,
    couriers: str,
    routes: str,
    catalog: str | None = None,
) -> None:
    """Create or replace the orders, orders_append, bunny_location and location_route tables over the topics.

    Column names match the message fields. Without a ``catalog``, the tables are session-scoped.
    """
    tables = build_topic_declarations(orders, couriers, routes)
    if catalog:
        Catalog(spark, catalog).declare(*tables)
    else:
        for table in tables:
            table.create_view(spark)


def declare_table(
    spark: SparkSession,
    catalog: str,
    view: str,
    kind: str,
    topic: str,
    full_log: bool = False,
) -> None:
    """Add or replace a table over a topic in a persistent catalog."""
    Catalog(spark, catalog).declare(TableDeclaration(view, kind, topic, full_log))


def drop_table(spark: SparkSession, catalog: str, view: str) -> None:
    """Drop a table from a persistent catalog, leaving its topic unchanged."""
    Catalog(spark, catalog).drop(view)


def drop_topic_views(spark: SparkSession) -> None:
    """Drop the session's topic views if they exist, leaving the topics unchanged."""
    for view in TOPIC_VIEWS:
        spark.catalog.dropTempView(view)


def register_matches_view(
    spark: SparkSession, within: timedelta = DELIVERY_TIME_LIMIT
) -> None:
    """Register the ``delivery_matches`` view of the New-to-Delivered sequences in ``orders_append``.

    The matches are computed with the DataFrame API because Spark SQL has no row-pattern matching.
    """
    order_log = spark.table("orders_append").withColumnsRenamed(
        {field.name: field.column for field in ORDER_FORMAT.fields}
    )
    find_delivery_matches(
        materialise(order_log.drop("bunny", "distance")), within
    ).createOrReplaceTempView("delivery_matches")


def register_report_views(spark: SparkSession, reports_location: str) -> None:
    """Register current snapshots of the five report tables in a folder or database as views of the same names."""
    for report in REPORTS:
        df = report.open(spark, report.address(reports_location)).read()
        df.withColumnsRenamed(DATABASE_COLUMN_NAMES).createOrReplaceTempView(
            report.table
        )


def get_view_counts(spark: SparkSession) -> DataFrame:
    """Return the row count and distinct key count of each topic view."""
    queries = [
        f"SELECT '{view}' AS table_name, count(*) AS row_count, count(DISTINCT {key}) AS key_count FROM {view}"
        for view, key in TOPIC_VIEWS.items()
    ]
    return spark.sql(" UNION ALL ".join(queries))


def list_view_records(spark: SparkSession) -> DataFrame:
    """Return ``table_name``, ``record_key`` and ``seq`` for every row currently in the topic views."""
    queries = [
        f"SELECT '{view}' AS table_name, {key} AS record_key, seq FROM {view}"
        for view, key in TOPIC_VIEWS.items()
    ]
    return spark.sql(" UNION ALL ".join(queries))


def _topic_files_sql(spark: SparkSession, topic: str) -> str:
    """Return a SQL table reference for a topic's files. Spark refreshes the file listing on every query."""
    folder = Folder(spark, topic)
    options = "recursiveFileLookup = 'true'"
    if not folder.visible_names():
        # Schema inference needs at least one file, so add an empty placeholder file when the topic has none yet.
        folder.create()
        empty_table(spark, MESSAGE_SCHEMA).write.parquet(
            placeholder_path := new_work_folder(spark, "no-messages")
        )
        options += f", path = '{placeholder_path}'"
    return f"parquet.`{str(topic).replace('`', '``')}` WITH ({options})"
