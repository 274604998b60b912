"""Tests that the models outperform their baselines on the holdout day without target leakage."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from statistics import median

import pytest
from pyspark.sql.functions import array_contains, col, lit, split, when

from orderwake.functions.orders import has_status
from orderwake.functions.times import HOUR, to_micros, shift_time, utc_date
from orderwake.models import demand, late_delivery, trip_time
from orderwake.sources.tables import read_table
from tests.support.estimates import (
    get_earliest_rows,
    get_last_arrival_date,
    compute_trip_durations,
)
from tests.support.rows import collected, load


@pytest.fixture(scope="module")
def log(spark, data_dirs):
    return read_table(spark, data_dirs["larger"], "order_log")


@pytest.fixture(scope="module")
def rows(data_dirs):
    return load(data_dirs["larger"], "order_log")


def delay_deliveries_one_hour(log_df, predictions):
    is_holdout = array_contains(
        split(lit("|".join(row["id"] for row in predictions)), r"\|"), col("id")
    )
    delay = when(has_status("Delivered") & is_holdout, to_micros(HOUR)).otherwise(0)
    return log_df.withColumn("event_time", shift_time("event_time", delay))


def test_trip_time_model_beats_baseline_without_leakage(log, rows):
    holdout_date = get_last_arrival_date(rows)
    predictions = collected(trip_time.predict_last_day(log))
    baseline_ms = median(
        trip["actual_ms"]
        for trip in compute_trip_durations(rows)
        if trip["event_time"].date() < holdout_date
    )
    median_abs_error = median(
        abs(row["actual_ms"] - row["predicted_ms"]) for row in predictions
    )
    assert len(predictions) >= 200 and median_abs_error <= 0.75 * median(
        abs(row["actual_ms"] - baseline_ms) for row in predictions
    )

    delayed_predictions = collected(
        trip_time.predict_last_day(delay_deliveries_one_hour(log, predictions))
    )
    assert {row["id"]: row["predicted_ms"] for row in delayed_predictions} == {
        row["id"]: row["predicted_ms"] for row in predictions
    }


def test_late_delivery_model_meets_auc_threshold_without_leakage(spark, data_dirs, log):
    routes_df = read_table(spark, data_dirs["larger"], "route_log")
    scored = collected(late_delivery.score_last_day(log, routes_df))
    late_risks = [row["risk"] for row in scored if row["is_late"]]
    on_time_risks = sorted(row["risk"] for row in scored if not row["is_late"])
    u_statistic = (
        sum(
            bisect_left(on_time_risks, risk) + bisect_right(on_time_risks, risk)
            for risk in late_risks
        )
        / 2
    )
    assert (
        min(len(late_risks), len(on_time_risks)) >= 100
        and u_statistic / (len(late_risks) * len(on_time_risks)) >= 0.62
    )

    rescored = collected(
        late_delivery.score_last_day(delay_deliveries_one_hour(log, scored), routes_df)
    )
    assert all(row["is_late"] for row in rescored)
    assert {row["id"]: row["risk"] for row in rescored} == {
        row["id"]: row["risk"] for row in scored
    }


def test_demand_model_beats_baseline_on_hourly_totals_without_leakage(log, rows):
    holdout_date = get_last_arrival_date(rows)
    forecasts = collected(demand.forecast_last_day(log))
    train_rows = [
        row
        for row in get_earliest_rows(rows, "New").values()
        if row["event_time"].date() < holdout_date
    ]
    train_hours = 24 * len({row["event_time"].date() for row in train_rows})
    order_counts = Counter(row["delivery_location"] for row in train_rows)

    def compute_errors(predict):
        residuals = [
            (row["hour_of_day"], predict(row) - row["actual_orders"])
            for row in forecasts
        ]
        hourly_residuals = [
            sum(residual for hour_of_day, residual in residuals if hour_of_day == hour)
            for hour in range(24)
        ]
        return sum(residual**2 for _, residual in residuals), sum(
            map(abs, hourly_residuals)
        )

    squared_error, hourly_error = compute_errors(lambda row: row["forecast_orders"])
    baseline_squared_error, baseline_hourly_error = compute_errors(
        lambda row: order_counts[row["delivery_location"]] / train_hours
    )
    assert (
        squared_error <= 1.05 * baseline_squared_error
        and hourly_error <= 0.6 * baseline_hourly_error
    )

    def index_by_location_and_hour(results):
        return {
            (row["delivery_location"], row["hour_of_day"]): row["forecast_orders"]
            for row in results
        }

    no_holdout_orders_df = log.where(
        ~has_status("New") | (utc_date("event_time") < holdout_date)
    )
    assert index_by_location_and_hour(
        collected(demand.forecast_last_day(no_holdout_orders_df))
    ) == index_by_location_and_hour(forecasts)
