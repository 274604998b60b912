"""Score new orders by their risk of missing the five-minute delivery deadline.

A logistic regression uses features available at order time: the hour, route availability and length, and the
location's late-delivery rate on other days. All features are binned, so the training set aggregates to a few
thousand weighted rows and solver iterations never rescan the log.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    floor,
    least,
    lit,
    log2,
    sequence,
    struct,
    transform,
    when,
)

from orderwake.functions.orders import first_event_time, has_status, route_length
from orderwake.functions.times import elapsed, to_micros, utc_date, utc_hour
from orderwake.models.holdout import last_arrival_date
from orderwake.operators.joins import lookup_join
from orderwake.plans.durations import DELIVERY_TIME_LIMIT
from orderwake.plans.routes import join_routes_as_of
from orderwake.schemas import DELIVERED, NEW
from orderwake.session import materialise

ROUTE_BANDS = 8
RECORD_BANDS = 20
# Smooth each location's late rate with a prior: a pseudo-count of orders and the fraction of them that are late.
PRIOR_ORDERS = 50
PRIOR_LATE_SHARE = 0.2
REGULARISATION = 0.01
RISK_DIGITS = 6

_FEATURES = ["hour", "route_band", "record_band"]


def label_orders(order_log: DataFrame) -> DataFrame:
    """Return each order's earliest New event, labelled ``is_late`` if it was not delivered before the deadline."""
    events = order_log.where(has_status(NEW, DELIVERED) & col("event_time").isNotNull())
    start_event = F.min(
        when(
            has_status(NEW),
            struct("event_time", "seq", "arrived_at", "delivery_location"),
        )
    )
    orders = events.groupBy("id").agg(
        start_event.alias("start"), first_event_time(DELIVERED).alias("end_time")
    )
    is_late = coalesce(
        elapsed("start.event_time", "end_time") >= to_micros(DELIVERY_TIME_LIMIT),
        lit(True),
    )
    return orders.where(col("start").isNotNull()).select(
        "id", "start.*", is_late.alias("is_late")
    )


def with_features(orders: DataFrame, route_log: DataFrame) -> DataFrame:
    """Add binned features to labelled orders with a ``day`` column. Late rates use only ``is_training`` rows."""
    daily_counts = orders.groupBy("delivery_location", "day").agg(
        count_if("is_training").alias("orders"),
        count_if(col("is_training") & col("is_late")).alias("late"),
    )
    location_window = Window.partitionBy("delivery_location")
    n_late, n_orders = (
        F.sum(name).over(location_window) - col(name) for name in ("late", "orders")
    )
    late_rate = (n_late + PRIOR_ORDERS * PRIOR_LATE_SHARE) / (n_orders + PRIOR_ORDERS)
    rate_bands = daily_counts.select(
        "delivery_location",
        "day",
        F.round(late_rate * RECORD_BANDS).alias("record_band"),
    )

    enriched = materialise(
        lookup_join(orders, rate_bands, ["delivery_location", "day"])
    )
    length = col("earlier")
    route_band = when(length.isNull(), 0).otherwise(
        least(floor(log2(length + 2)), lit(ROUTE_BANDS - 1))
    )
    with_routes = join_routes_as_of(enriched, route_log, route_length())
    return with_routes.withColumns(
        {"hour": utc_hour("event_time"), "route_band": route_band}
    )


def score_last_day(order_log: DataFrame, route_log: DataFrame) -> DataFrame:
    """Train on earlier days and return the last day's orders with their ``is_late`` label and predicted ``risk``."""
    day = utc_date("event_time")
    labelled = label_orders(order_log).withColumns(
        {"day": day, "is_training": day < last_arrival_date(order_log)}
    )
    features_df = with_features(materialise(labelled), route_log)
    orders = materialise(features_df.select("id", "is_late", "is_training", *_FEATURES))
    test_df = orders.where(~col("is_training"))

    # Binning bounds the row count. A single sorted partition makes the solver's summation order deterministic.
    weighted_df = orders.where("is_training").groupBy(*_FEATURES, "is_late").count()
    weighted_df = materialise(
        weighted_df.repartition(1).sortWithinPartitions(*_FEATURES, "is_late")
    )
    if weighted_df.isEmpty():
        return test_df.select("id", "is_late", lit(PRIOR_LATE_SHARE).alias("risk"))
    train_df = weighted_df.select(
        _assemble_features(), col("is_late").cast("double").alias("label"), "count"
    )
    model = LogisticRegression(
        weightCol="count", regParam=REGULARISATION, tol=1e-4
    ).fit(train_df)
    risk = F.round(vector_to_array(col("probability"))[1], RISK_DIGITS)
    return model.transform(test_df.select("*", _assemble_features())).select(
        "id", "is_late", risk.alias("risk")
    )


def _assemble_features() -> Column:
    late_rate = array(col("record_band") / RECORD_BANDS)
    values = concat(
        _one_hot("hour", 24), _one_hot("route_band", ROUTE_BANDS), late_rate
    )
    return array_to_vector(values).alias("features")


def _one_hot(col_name: str, size: int) -> Column:
    return transform(
        sequence(lit(0), lit(size - 1)),
        lambda index: (col(col_name) == index).cast("double"),
    )
