"""Point-in-time route lookups, street traffic, and shortest paths in the street graph derived from routes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    count_distinct,
    count_if,
    explode,
    least,
    lit,
    posexplode,
    try_element_at,
    when,
)

from orderwake.functions.orders import has_status, route_length
from orderwake.functions.times import utc_date
from orderwake.operators.joins import as_of_join, lookup_join
from orderwake.operators.latest import earliest_by_key
from orderwake.plans.state import current_routes
from orderwake.schemas import SHIPPED
from orderwake.session import materialise


def join_routes_as_of(
    orders: DataFrame, route_log: DataFrame, value: Column
) -> DataFrame:
    """Add ``value`` from the route version active at each order row's arrival (``earlier``) and the next (``later``)."""
    routes = route_log.withColumnRenamed("location", "delivery_location")
    return as_of_join(orders, routes, ["delivery_location"], "arrived_at", value)


def find_distance_mismatches(order_log: DataFrame, route_log: DataFrame) -> DataFrame:
    """Find shipments whose recorded distance differs from the route length at the time. ``problem`` gives the reason."""
    routed = join_routes_as_of(
        order_log.where(has_status(SHIPPED)), route_log, route_length()
    )
    recorded = col("distance")
    expected = col("earlier")
    problem = (
        when(expected.isNull(), "no_route")
        .when(recorded.isNull(), "no_distance")
        .when(recorded != expected, "mismatch")
    )
    return routed.where(problem.isNotNull()).select(
        "seq",
        "id",
        "delivery_location",
        recorded.alias("recorded_distance"),
        expected.alias("route_distance"),
        problem.alias("problem"),
    )


def compute_street_traffic(order_log: DataFrame, route_log: DataFrame) -> DataFrame:
    """Count shipments and distinct destinations per day and street, using each order's first shipment.

    Shipments are pre-aggregated by route version before routes are exploded into streets.
    """
    shipped = order_log.where(has_status(SHIPPED))
    shipments = materialise(
        earliest_by_key(shipped, ["id"]).select(
            "seq", "arrived_at", "delivery_location"
        )
    )
    routed = join_routes_as_of(shipments, route_log, col("seq"))
    route_counts = routed.groupBy(
        utc_date("arrived_at").alias("ship_date"), col("earlier").alias("seq")
    ).count()
    streets = explode(array_distinct(array_compact("route")))
    return (
        route_counts.join(route_log, "seq")
        .withColumn("street", streets)
        .groupBy("ship_date", "street")
        .agg(
            F.sum("count").alias("shipment_count"),
            count_distinct("location").alias("location_count"),
        )
    )


def compute_street_depths(routes: DataFrame) -> DataFrame:
    """Compute the ``depth`` of each reachable ``street``: its shortest distance, in streets, from any route's start.

    Consecutive streets in a route form a directed edge. Rather than advancing one edge at a time, each iteration
    propagates an improved depth along the remainder of every route through that street. The iteration count
    therefore depends on the number of route changes along a shortest path, not on its length.
    """
    stops = routes.select("location", posexplode("route").alias("place", "street"))
    segment_id = count_if(col("street").isNull()).over(
        Window.partitionBy("location").orderBy("place")
    )
    stops = materialise(
        stops.withColumn("stretch", segment_id).where(col("street").isNotNull())
    )
    # Null streets split a route into segments ("stretch"). Each comes from a single array, so it fits in one task.
    segment_window = Window.partitionBy("location", "stretch").orderBy("place")

    initial_stops = stops.where(col("stretch") == 0).groupBy("street")
    depths = materialise(
        initial_stops.agg(
            (F.min("place") + 1).alias("depth"), lit(True).alias("improved")
        )
    )
    while not (frontier := depths.where("improved")).isEmpty():
        candidate_depth = F.min(col("depth") - col("place")).over(segment_window) + col(
            "place"
        )
        candidates = (
            lookup_join(stops, frontier, ["street"])
            .select("street", candidate_depth.alias("offer"))
            .dropna()
        )
        old_depth = F.min("depth")
        new_depth = F.min("offer")
        depths = materialise(
            depths.unionByName(candidates, allowMissingColumns=True)
            .groupBy("street")
            .agg(
                least(old_depth, new_depth).alias("depth"),
                (old_depth.isNull() | (new_depth < old_depth)).alias("improved"),
            )
        )
    return depths.drop("improved")


def compute_route_savings(route_log: DataFrame) -> DataFrame:
    """Return each current route's ``distance``, the ``shortest_distance`` to its last street, and the ``saving``."""
    routes = materialise(
        current_routes(route_log).select("location", "route", "distance")
    )
    endpoints = routes.select(
        "location", "distance", try_element_at("route", lit(-1)).alias("street")
    )
    joined = lookup_join(
        endpoints, compute_street_depths(routes), ["street"]
    ).withColumnRenamed("depth", "shortest_distance")
    saving = col("distance") - col("shortest_distance")
    return joined.select(
        "location", "distance", "shortest_distance", saving.alias("saving")
    )
