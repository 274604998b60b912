"""Predict how long a shipped order takes to arrive.

Trip time is proportional to distance, but heavily delayed trips are outliers that would distort a least-squares
fit. The model therefore uses the median pace (time per street), which minimises the absolute error.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    element_at,
    explode,
    least,
    lit,
    min_by,
    when,
)

from orderwake.functions.orders import first_event_time, has_status
from orderwake.functions.times import MILLISECOND, elapsed, int_div, to_micros, utc_date
from orderwake.models.holdout import last_arrival_date
from orderwake.operators.quantiles import frequency_distribution, percentile
from orderwake.schemas import DELIVERED, SHIPPED
from orderwake.session import materialise

MAX_DISTANCE_BAND = 32
MIN_TRIPS_PER_BAND = 30

_ALL_TRIPS = 0


@dataclass(frozen=True)
class PaceModel:
    """Microseconds per street for each distance from 1 to ``MAX_DISTANCE_BAND``. Longer trips use the last band."""

    paces: tuple[int, ...]

    @classmethod
    def fit(cls, trips: DataFrame) -> PaceModel:
        """Fit on ``distance`` and ``actual_ms``. Bands with too few trips fall back to the global median pace."""
        pace = int_div(col("actual_ms") * to_micros(MILLISECOND), col("distance"))
        trip_paces = trips.select(
            explode(array(_distance_band(), lit(_ALL_TRIPS))).alias("band"),
            pace.alias("pace"),
        )
        medians = (
            frequency_distribution(trip_paces, ["band"], "pace")
            .groupBy("band")
            .agg(percentile("pace", 50), F.sum("frequency"))
        )
        pace_by_band = {
            band: pace
            for band, pace, n in medians.collect()
            if n >= MIN_TRIPS_PER_BAND or band == _ALL_TRIPS
        }
        return cls(
            tuple(
                pace_by_band.get(band, pace_by_band.get(_ALL_TRIPS, 0))
                for band in range(1, MAX_DISTANCE_BAND + 1)
            )
        )

    def predicted_ms(self) -> Column:
        """Return the predicted trip time in milliseconds. Requires a positive ``distance``."""
        return element_at(
            lit([pace / to_micros(MILLISECOND) for pace in self.paces]),
            _distance_band(),
        ) * col("distance")


def extract_trips(order_log: DataFrame) -> DataFrame:
    """Extract each order's trip, from its first Shipped event with a timestamp and distance to its first delivery."""
    is_trip_start = has_status(SHIPPED) & (col("distance") > 0)
    events = order_log.where(
        (is_trip_start | has_status(DELIVERED)) & col("event_time").isNotNull()
    )
    start_seq = when(is_trip_start, col("seq"))
    orders = events.groupBy("id").agg(
        min_by("event_time", start_seq).alias("start_time"),
        min_by("distance", start_seq).alias("distance"),
        first_event_time(DELIVERED).alias("end_time"),
    )
    completed = orders.where(col("end_time") >= col("start_time"))
    return completed.withColumn(
        "actual_ms", elapsed("start_time", "end_time", MILLISECOND)
    ).drop("end_time")


def predict_last_day(order_log: DataFrame) -> DataFrame:
    """Train on earlier days and return actual and predicted trip times for the log's last day."""
    trips = materialise(extract_trips(order_log))
    is_test = utc_date("start_time") >= last_arrival_date(order_log)
    model = PaceModel.fit(trips.where(~is_test))
    return trips.where(is_test).select(
        "id", "distance", "actual_ms", model.predicted_ms().alias("predicted_ms")
    )


def _distance_band() -> Column:
    return least("distance", lit(MAX_DISTANCE_BAND))
