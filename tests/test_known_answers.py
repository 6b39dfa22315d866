"""Reports over a few made-up trips, against answers worked out by hand, in their stated order."""

from __future__ import annotations

from datetime import datetime

import pytest

from cabmetrics import schemas
from cabmetrics.operators import dashboards, reports
from rows import trip_rows, zones

NOW = "2024-07-01 02:00:00"


def _trip(day: datetime, zone: int, fare: float, tip: float, total: float, minutes: int, **more) -> dict:
    amounts = {"fare_amount": fare, "tip_amount": tip, "total_amount": total, "trip_duration_minutes": minutes}
    return {"pickup_datetime": day, "pickup_location_id": zone, **amounts, **more}


@pytest.fixture
def trips(spark):
    return trip_rows(
        spark,
        _trip(datetime(2024, 1, 15, 10), 10, 10, 2, 12, 10),
        _trip(datetime(2024, 1, 15, 11), 10, 20, 1, 21, 30, passenger_count=2),
        _trip(datetime(2024, 1, 15, 12), 20, 40, 0, 40, 20, payment_type=2),
        _trip(datetime(2024, 2, 1, 9), 20, 5, 1, 6, 5, payment_type=9),
    )


def _rows(df, *columns):
    return [tuple(float(v) if hasattr(v, "quantize") else v for v in r) for r in df.select(*columns).collect()]


def test_boroughs_by_revenue(spark, trips):
    got = reports.borough_comparison(trips, zones(spark), "2024-02-01 12:00:00", days=30)
    columns = ("borough", "trip_count", "avg_fare", "avg_tip", "total_revenue", "avg_duration", "avg_passengers")
    assert _rows(got, *columns) == [
        ("Eastmarsh", 1, 40.0, 0.0, 40.0, 20.0, 1.0),
        ("Harborview", 2, 15.0, 1.5, 33.0, 20.0, 1.5),
        ("Eastmarsh", 1, 5.0, 1.0, 6.0, 5.0, 1.0),
    ]


def test_months_newest_first(trips):
    got = _rows(reports.monthly_trend(trips), "year_month", "trip_volume", "monthly_revenue", "avg_fare", "avg_tip")
    assert got == [("2024-02", 1, 6.0, 5.0, 1.0), ("2024-01", 3, 73.0, 23.33, 1.0)]


def test_business_metrics_of_all_trips(trips):
    got = _rows(dashboards.business_metrics(trips), "trips", "total_revenue", "avg_fare", "tip_percentage", "revenue_per_minute", "avg_trip_duration")
    # 75 of fares, 4 of tips and 65 minutes
    assert got == [(4, 79.0, 18.75, 5.33, 1.1538, 16.25)]


def test_cards_count_the_last_day_only(trips):
    got = _rows(dashboards.kpi_cards(trips, "2024-02-01 09:00:00"), "trips_24h", "revenue_24h", "avg_fare", "tip_percentage", "active_zones", "avg_duration")
    assert got == [(1, 6.0, 18.75, 5.33, 2, 16.25)]
