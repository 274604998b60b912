"""Join ready orders to the route in effect at their arrival time, falling back to the first later route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, unix_micros, when

from orderwake.functions.orders import has_status, route_length
from orderwake.functions.times import timestamp_literal
from orderwake.operators.joins import (
    as_of_join,
    lookup_join,
    prefilter_by_keys,
    union_by_name,
)
from orderwake.operators.latest import latest_by_key
from orderwake.plans.dispatch import LOCATION_KEYS
from orderwake.schemas import (
    ARRIVAL_SCHEMA,
    INT,
    LONG,
    READY,
    ROUTE_LOG_SCHEMA,
    STRING,
    TIMESTAMP,
    schema,
)
from orderwake.session import cached, materialise
from orderwake.sources.stores import AppendLog, TableSpec
from orderwake.sources.tables import stream_folder
from orderwake.streaming.runtime import Job, read_order_stream, start
from orderwake.streaming.state import open_state_table

ROUTED_ORDERS = TableSpec(
    schema(seq=LONG),
    schema(
        arrived_at=TIMESTAMP,
        id=STRING,
        delivery_location=STRING,
        outcome=STRING,
        routed_at=TIMESTAMP,
        route_seq=LONG,
        distance=INT,
    ),
)
ROUTE_VERSIONS = schema(ARRIVAL_SCHEMA, delivery_location=STRING, distance=INT)
READY_ORDERS = schema(ARRIVAL_SCHEMA, id=STRING, delivery_location=STRING)


def start_route_matching(
    spark: SparkSession,
    order_log: str,
    route_log: str,
    table: str,
    checkpoint: str,
    continuous: bool = False,
) -> Job:
    """Maintain a table of every ready message with its route and outcome: ``at_once``, ``retried`` or ``waiting``.

    A new route triggers a retry of the orders waiting for it. Orders matched after that route's arrival time are
    also reprocessed, so results stay correct if the route stream lags behind the order stream.
    """
    routed_orders = ROUTED_ORDERS.at(spark, table)
    route_history = AppendLog(spark, f"{checkpoint}/tables/routes", ROUTE_VERSIONS)
    latest_routes = open_state_table(
        spark, checkpoint, "latest_routes", ROUTE_VERSIONS, *LOCATION_KEYS
    )
    waiting_orders = open_state_table(spark, checkpoint, "waiting", READY_ORDERS, "seq")

    def get_affected_orders(new_routes: DataFrame, batch_id: str) -> DataFrame:
        earliest_arrival = timestamp_literal(
            new_routes.agg(unix_micros(F.min("arrived_at"))).first()[0]
        )
        recently_routed = (
            routed_orders.versions(batch_id)
            .where(col("routed_at") >= earliest_arrival)
            .select(READY_ORDERS.names)
        )
        candidates = materialise(
            union_by_name(waiting_orders.read(batch_id), recently_routed)
        )
        return materialise(
            lookup_join(
                candidates,
                new_routes.select(LOCATION_KEYS).distinct(),
                LOCATION_KEYS,
                "semi",
            ).distinct()
        )

    def get_prior_routes(orders: DataFrame, batch_id: str) -> DataFrame:
        """Return each location's latest route before this batch, plus its full history if an order predates that route."""
        prior_routes = materialise(
            latest_routes.rows_for(
                materialise(orders.select(LOCATION_KEYS).distinct()), batch_id
            )
        )
        first_arrivals = orders.groupBy(LOCATION_KEYS).agg(
            F.min("arrived_at").alias("first_order")
        )
        newer_routes = materialise(
            prior_routes.join(first_arrivals, LOCATION_KEYS).where(
                col("first_order") < col("arrived_at")
            )
        )
        return (
            prior_routes
            if newer_routes.isEmpty()
            else union_by_name(
                prior_routes,
                prefilter_by_keys(route_history.read(), newer_routes, LOCATION_KEYS),
            )
        )

    def drop_stale_routes(routes: DataFrame) -> DataFrame:
        is_newer = struct("arrived_at", "seq") > struct(
            "stored.arrived_at", "stored.seq"
        )
        return routes.where(isnull("stored") | is_newer)

    def match_routes(batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df):
            known_routes = new_routes = route_history.append(
                batch_df.where(col("id").isNull()), batch_id
            )
            orders = batch_df.where(col("id").isNotNull()).select(
                *READY_ORDERS.names, lit(False).alias("seen_before")
            )
            if not new_routes.isEmpty():
                latest_routes.merge(
                    latest_by_key(new_routes, LOCATION_KEYS, ["arrived_at", "seq"]),
                    drop_stale_routes,
                    batch_id,
                )
                if routed_orders.exists(batch_id):
                    orders = orders.unionByName(
                        get_affected_orders(new_routes, batch_id).withColumn(
                            "seen_before", lit(True)
                        )
                    )
            if latest_routes.exists(batch_id):
                known_routes = materialise(
                    union_by_name(new_routes, get_prior_routes(orders, batch_id))
                )
            joined = materialise(_join_routes(orders, known_routes))
            has_route = col("routed_at").isNotNull()
            routed_orders.upsert(joined, batch_id)
            waiting_orders.upsert(
                joined.where(col("seen_before") | ~has_route),
                batch_id,
                delete=has_route,
            )

    ready_orders = (
        read_order_stream(spark, order_log)
        .where(has_status(READY))
        .select(READY_ORDERS.names)
    )
    routes = (
        stream_folder(spark, route_log, ROUTE_LOG_SCHEMA)
        .withColumn("route", route_length())
        .toDF(*ROUTE_VERSIONS.names)
    )
    return start(
        union_by_name(ready_orders, routes), checkpoint, match_routes, continuous
    )


def _join_routes(orders: DataFrame, route_versions: DataFrame) -> DataFrame:
    joined = as_of_join(
        orders,
        route_versions,
        LOCATION_KEYS,
        "arrived_at",
        struct("seq", "arrived_at", "distance"),
    )
    has_earlier_route = col("earlier").isNotNull()
    has_later_route = col("later").isNotNull()
    route = coalesce("earlier", "later")
    return joined.withColumns(
        {
            "outcome": when(has_earlier_route, "at_once")
            .when(has_later_route, "retried")
            .otherwise("waiting"),
            "routed_at": when(has_earlier_route, col("arrived_at")).otherwise(
                col("later.arrived_at")
            ),
            "route_seq": route["seq"],
            "distance": route["distance"],
        }
    )
