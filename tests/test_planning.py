"""Forecasts against simple rivals, and late, text and repeated loads against brute force.

All trips, lines and log rows that the tests build are made up.
"""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cabmetrics import schemas
from cabmetrics.operators import forecasts, monitoring
from cabmetrics.plans.warehouse import Warehouse
from cabmetrics.sources.text_trips import TEXT_SCHEMA
from rows import trip_rows, zones

NOW = "2024-07-01 02:00:00"


@pytest.fixture
def payments(spark):
    return spark.createDataFrame([(1, "Card")], schemas.PAYMENT_TYPES)


def _content(df):
    return Counter(tuple(r) for r in df.drop("trip_id", "created_at", "updated_at").collect())


@pytest.fixture(scope="module")
def pickups(spark, data_dir):
    rows = Warehouse(spark, f"{data_dir}/sf0.1").trips().where("pickup_location_id is not null")
    return [tuple(r) for r in rows.select("pickup_location_id", F.date_trunc("hour", "pickup_datetime").cast("timestamp_ntz")).collect()]


@pytest.mark.parametrize("as_of", ["2023-11-13 07:00:00", "2024-01-01 00:00:00", "2024-02-01 13:00:00", "2024-02-18 00:00:00"])
def test_forecast_beats_last_week(spark, data_dir, pickups, as_of):
    start = datetime.fromisoformat(as_of)
    got = forecasts.zone_demand_forecast(Warehouse(spark, f"{data_dir}/sf0.1").trips(), as_of).collect()
    zones_before = {z for z, hour in pickups if hour < start}
    assert {(r[0], r[1]) for r in got} == {(z, start + timedelta(hours=h)) for z in zones_before for h in range(168)}
    assert len(got) == 168 * len(zones_before) and min(r[2] for r in got) >= 0
    real, week = Counter(pickups), timedelta(days=7)
    error = sum((r[2] - real[r[0], r[1]]) ** 2 for r in got)
    naive = sum((real[r[0], r[1] - week] - real[r[0], r[1]]) ** 2 for r in got)
    total = sum(real[r[0], r[1]] for r in got)
    assert error < 0.8 * naive
    assert abs(sum(r[2] for r in got) - total) <= 0.25 * total + 5 * total**0.5


def test_forecast_ignores_the_future_and_odd_rows(spark):
    past = [{"pickup_datetime": datetime(2024, 1, 5, 8)}, {"pickup_location_id": None}]
    later = {"pickup_datetime": datetime(2024, 2, 1, 0), "pickup_location_id": 99}
    both = [sorted(forecasts.zone_demand_forecast(trip_rows(spark, *rows), "2024-02-01 00:00:00").collect()) for rows in (past, [*past, later])]
    assert both[0] == both[1] and len(both[0]) == 168
    assert forecasts.zone_demand_forecast(trip_rows(spark, later), "2024-02-01").count() == 0
    with pytest.raises(ValueError):
        forecasts.zone_demand_forecast(trip_rows(spark, *past), "2024-02-01 00:30:00")


def test_quotes_beat_a_flat_price_per_mile(spark, data_dir):
    trips = Warehouse(spark, f"{data_dir}/sf0.1").trips()
    new = trips.where("pickup_datetime >= timestamp_ntz'2024-02-18'")
    flat = trips.where("pickup_datetime < timestamp_ntz'2024-02-18'").agg((F.sum("fare_amount") / F.sum("trip_distance")).cast("double")).first()[0]
    quotes = forecasts.upfront_fare_quotes(trips, "2024-02-18 00:00:00")
    off = new.join(quotes, "trip_id").agg(
        F.avg(F.abs(F.col("quoted_fare") - F.col("fare_amount"))), F.avg(F.abs(flat * F.col("trip_distance") - F.col("fare_amount"))), F.count("*")
    ).first()
    assert off[2] == new.count() == quotes.count()
    assert off[0] < 0.7 * off[1]


def test_quotes_of_odd_trips(spark):
    new = datetime(2024, 3, 1, 8)
    trips = trip_rows(spark, {}, {"trip_distance": 4, "fare_amount": 18}, {"pickup_datetime": new, "trip_distance": None}, {"pickup_datetime": new, "trip_distance": 99999})
    quotes = {r.trip_id: r.quoted_fare for r in forecasts.upfront_fare_quotes(trips, "2024-03-01 00:00:00").collect()}
    assert quotes == {3: pytest.approx(14.0), 4: 500.0}
    without_past = forecasts.upfront_fare_quotes(trips, "2024-01-01 00:00:00").collect()
    assert [r.quoted_fare for r in without_past] == [0.0] * 4


def test_missed_days_of_odd_logs(spark):
    runs_ = [  # made-up runs: (id, time, status, error)
        (1, datetime(2024, 1, 1, 2), "success", None),
        (2, datetime(2024, 1, 2, 2), "SUCCESS", None),
        (3, datetime(2024, 1, 3, 2), "FAILED", "early"),
        (5, datetime(2024, 1, 5, 2), "FAILED", None),
        (4, datetime(2024, 1, 5, 2), "FAILED", "lower id"),
        (6, datetime(2024, 1, 7, 2), "SUCCESS", None),
        (7, datetime(2024, 1, 7, 3), "FAILED", "after success"),
        (8, datetime(2024, 1, 8, 3), None, None),
    ]
    logs = spark.createDataFrame([(i, t, "full", 1, 1, s, e) for i, t, s, e in runs_], schemas.PIPELINE_LOG)
    got = sorted((r.first_day.day, r.last_day.day, r.days, r.failed_runs, r.last_error) for r in monitoring.missed_daily_loads(logs).collect())
    assert got == [(1, 1, 1, 0, None), (3, 6, 4, 3, None), (8, 8, 1, 0, None)]
    assert monitoring.missed_daily_loads(logs.limit(0)).count() == 0
