"""Predictions for the last day of the order log, from models trained on the preceding days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderwake.models import demand, late_delivery, trip_time
from orderwake.sources.tables import read_table, read_tables


def trip_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted duration of each trip."""
    return trip_time.predict_last_day(read_table(spark, data_dir, "order_log"))


def late_delivery_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each order missed the five-minute deadline, and its risk score at order time."""
    return late_delivery.score_last_day(
        *read_tables(spark, data_dir, "order_log", "route_log")
    )


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and forecast number of new orders per location and hour."""
    return demand.forecast_last_day(read_table(spark, data_dir, "order_log"))
