"""Load courier and route master data into keyed tables, or publish it to the dispatcher's input topics.

Loads are idempotent: reloading the same data leaves every courier and route unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_timestamp, lit

from orderwake.operators.latest import latest_by_key
from orderwake.schemas import (
    COURIER_ROSTER_SCHEMA,
    BOOLEAN,
    ROUTE_SHEET_SCHEMA,
    STRING,
    STRING_ARRAY,
    TIMESTAMP,
    schema,
)
from orderwake.session import run_concurrently
from orderwake.sources.messages import COURIER_FORMAT, ROUTE_FORMAT
from orderwake.sources.stores import AppendLog, KeyedTable
from orderwake.sources.topics import publish_messages

COURIER_TABLE_SCHEMA = schema(
    bunny_name=STRING, location=STRING, event_time=TIMESTAMP, from_roster=BOOLEAN
)
ROUTE_TABLE_SCHEMA = schema(location=STRING, route=STRING_ARRAY, from_sheet=BOOLEAN)


def courier_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the keyed courier table at ``path``."""
    return KeyedTable(spark, path, COURIER_TABLE_SCHEMA, ["bunny_name"])


def route_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the keyed route table at ``path``."""
    return KeyedTable(spark, path, ROUTE_TABLE_SCHEMA, ["location"])


def deduplicate_roster(roster: DataFrame) -> DataFrame:
    """Return one row per named courier, marked as available, with its latest registration time."""
    couriers = (
        roster.where(_has_name())
        .groupBy("bunny_name")
        .agg(F.max("event_time").alias("event_time"))
    )
    return couriers.withColumn("location", lit(None).cast(STRING))


def deduplicate_route_sheet(sheet: DataFrame) -> DataFrame:
    """Return the last complete route sheet row for each location."""
    return latest_by_key(sheet.where(_is_complete()), ["location"], ["line_no"])


def enrol_couriers(courier_roster: DataFrame, table: str, aside: str) -> None:
    """Upsert a roster's couriers into the courier table as available. Quarantine rows without a name in ``aside``."""
    spark = courier_roster.sparkSession
    couriers = deduplicate_roster(courier_roster).withColumn("from_roster", lit(True))
    run_concurrently(
        spark,
        lambda: courier_table(spark, table).upsert(couriers),
        lambda: AppendLog(spark, aside, COURIER_ROSTER_SCHEMA).append(
            courier_roster.where(~_has_name())
        ),
    )


def load_routes(route_sheet: DataFrame, table: str, aside: str) -> None:
    """Upsert a sheet's routes into the route table. Quarantine rows missing a location or route in ``aside``."""
    spark = route_sheet.sparkSession
    routes = deduplicate_route_sheet(route_sheet).withColumn("from_sheet", lit(True))
    run_concurrently(
        spark,
        lambda: route_table(spark, table).upsert(routes),
        lambda: AppendLog(spark, aside, ROUTE_SHEET_SCHEMA).append(
            route_sheet.where(~_is_complete())
        ),
    )


def publish_couriers(courier_roster: DataFrame, topic: str) -> DataFrame:
    """Publish each named courier in a roster to the courier topic as available. Null event times default to now."""
    couriers = deduplicate_roster(courier_roster).withColumn(
        "event_time", coalesce("event_time", current_timestamp())
    )
    return publish_messages(COURIER_FORMAT.encode(couriers), topic)


def publish_routes(route_sheet: DataFrame, topic: str) -> DataFrame:
    """Publish the last complete route sheet row for each location to the route topic."""
    return publish_messages(
        ROUTE_FORMAT.encode(deduplicate_route_sheet(route_sheet)), topic
    )


def add_couriers(spark: SparkSession, names: Sequence[str], topic: str) -> DataFrame:
    """Publish couriers with the given names to the courier topic."""
    return publish_couriers(
        spark.createDataFrame([(name, None) for name in names], COURIER_ROSTER_SCHEMA),
        topic,
    )


def add_route(
    spark: SparkSession, location: str, streets: Sequence[str], topic: str
) -> DataFrame:
    """Publish a single route with the given streets to the route topic."""
    return publish_routes(
        spark.createDataFrame([(1, location, list(streets))], ROUTE_SHEET_SCHEMA), topic
    )


def _has_name() -> Column:
    return col("bunny_name").isNotNull()


def _is_complete() -> Column:
    return col("location").isNotNull() & col("route").isNotNull()
