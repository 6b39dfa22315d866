"""Dashboard datasets: filters, samples, gauges and grids (made-up trips and zones)."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from cabmetrics.operators import dashboards
from cabmetrics.plans import jobs
from rows import trip_rows, zones


def test_filters_match_brute_force(spark, sf001):
    wh = jobs.Warehouse(spark, sf001)
    trips, z = wh.trips(), wh.zones()
    got = dashboards.filter_trips(trips, z, "2024-01-10", "2024-01-20", [1, 2], ["Harborview", "Eastmarsh"])
    ids = {r.location_id for r in z.where(F.col("borough").isin("Harborview", "Eastmarsh")).collect()}
    expected = [
        r.trip_id
        for r in trips.collect()
        if datetime(2024, 1, 10) <= r.pickup_datetime < datetime(2024, 1, 21)
        and r.payment_type in (1, 2)
        and r.pickup_location_id in ids
    ]
    assert sorted(r.trip_id for r in got.collect()) == sorted(expected)
    assert dashboards.filter_trips(trips, z).count() == trips.count()


def test_sample_is_keyed_nested_and_sized(spark, sf001):
    trips = jobs.Warehouse(spark, sf001).trips()
    small = {r.trip_id for r in dashboards.fare_vs_duration_sample(trips, 0.01).collect()}
    large = {r.trip_id for r in dashboards.fare_vs_duration_sample(trips.repartition(7), 0.05).collect()}
    other = {r.trip_id for r in dashboards.fare_vs_distance_sample(trips, trips.sparkSession.createDataFrame([], "payment_type_id int, payment_type_name string"), 0.01).collect()}
    n = trips.count()
    assert small <= large and small == other
    assert abs(len(small) - 0.01 * n) <= 5 * (0.01 * n) ** 0.5 + 5


def test_matrix_and_zone_counts_add_up(spark, sf001):
    wh = jobs.Warehouse(spark, sf001)
    trips = wh.trips()
    grid = dashboards.hour_weekday_matrix(trips).collect()
    assert sum(sum(r[1:]) for r in grid) == trips.where(F.col("pickup_datetime").isNotNull()).count()
    counts = dashboards.zone_trip_counts(trips, wh.zones())
    assert counts.count() == wh.zones().count()


def test_gauges_and_shares(spark):
    trips = trip_rows(
        spark,
        {"fare_amount": 10, "tip_amount": 2, "total_amount": 20, "trip_duration_minutes": 10, "payment_type": 1},
        {"fare_amount": 30, "tip_amount": 3, "total_amount": 40, "trip_duration_minutes": 50, "payment_type": 2},
        {"fare_amount": 20, "tip_amount": 1, "total_amount": 30, "trip_duration_minutes": None, "payment_type": 9},
    )
    got = {r.metric: (r.actual, r.target, r.met) for r in dashboards.target_gauges(trips).collect()}
    assert got["tip_percentage"] == (Decimal("10.00"), Decimal("15.00"), False)
    assert got["revenue_per_trip"] == (Decimal("30.00"), Decimal("25.00"), True)
    assert got["on_time_rate"] == (Decimal("50.00"), Decimal("90.00"), False)
    lenient = {r.metric: (r.target, r.met) for r in dashboards.target_gauges(trips, on_time_target=50, on_time_minutes=10).collect()}
    assert lenient["on_time_rate"] == (Decimal("50.00"), True)
    payments = spark.createDataFrame([(1, "Card")], "payment_type_id int, payment_type_name string")
    shares = {r.payment_type_name: r.share_pct for r in dashboards.payment_share(trips, payments).collect()}
    assert shares == {"Card": Decimal("33.33"), "Cash": Decimal("33.33"), "Unmatched": Decimal("33.33")}


def test_monthly_shift_needs_the_previous_calendar_month(spark):
    trips = trip_rows(
        spark,
        {"pickup_datetime": datetime(2024, 1, 5, 8, 0), "payment_type": 1},
        {"pickup_datetime": datetime(2024, 1, 6, 8, 0), "payment_type": 2},
        {"pickup_datetime": datetime(2024, 2, 5, 8, 0), "payment_type": 1},
        {"pickup_datetime": datetime(2024, 4, 5, 8, 0), "payment_type": 1},
    )
    payments = spark.createDataFrame([], "payment_type_id int, payment_type_name string")
    got = {(r.year_month, r.payment_type_name): (r.share_pct, r.share_change) for r in dashboards.monthly_payment_shift(trips, payments).collect()}
    assert got[("2024-02", "Credit card")] == (Decimal("100.00"), Decimal("50.00"))
    assert got[("2024-04", "Credit card")] == (Decimal("100.00"), None)
    assert got[("2024-01", "Cash")] == (Decimal("50.00"), None)


def test_top_zones_today_uses_whole_day(spark):
    z = zones(spark)
    trips = trip_rows(
        spark,
        {"pickup_datetime": datetime(2024, 2, 25, 0, 0, 1), "pickup_location_id": 10, "total_amount": 5},
        {"pickup_datetime": datetime(2024, 2, 25, 23, 59, 0), "pickup_location_id": 20, "total_amount": 7},
        {"pickup_datetime": datetime(2024, 2, 26, 0, 0, 0), "pickup_location_id": 30, "total_amount": 9},
        {"pickup_datetime": datetime(2024, 2, 25, 13, 0, 0), "pickup_location_id": None, "total_amount": 9},
    )
    got = [(r.location_id, r.zone) for r in dashboards.top_zones_today(trips, z, "2024-02-25 12:00:00").collect()]
    assert got == [(20, "Reed Hollow"), (10, "Dock Street")]
