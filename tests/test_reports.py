"""Report views and reports: hand-made edge cases (made-up trips and zones)."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from cabmetrics.operators import reports
from rows import trip_rows, zones


def test_tip_percentage_mean_of_ratios_vs_ratio_of_means(spark):
    trips = trip_rows(spark, {"fare_amount": 10, "tip_amount": 5}, {"fare_amount": 90, "tip_amount": 9})
    (day,) = reports.daily_revenue(trips).collect()
    assert day.avg_tip_pct == Decimal("30.0")
    (tips,) = reports.tips_by_payment_code(trips).collect()
    assert tips.tip_percentage == Decimal("14.00")


def test_payment_labels_and_lookup_names(spark):
    trips = trip_rows(spark, {"payment_type": 0}, {"payment_type": 5}, {"payment_type": 6}, {"payment_type": None})
    labels = {r.payment_type: r.payment_label for r in reports.payment_split(trips).collect()}
    assert labels == {0: "Other", 5: "App or digital", 6: "Other", None: "Other"}
    seed = spark.createDataFrame([(5, "Unknown"), (6, "Voided trip")], "payment_type_id int, payment_type_name string")
    names = {r.payment_type_name for r in reports.tips_by_payment_type(trips, seed).collect()}
    assert names == {None, "Unknown", "Voided trip"}


def test_anomaly_uses_population_deviation(spark):
    base = [{"total_amount": 10, "pickup_location_id": 7} for _ in range(10)]
    trips = trip_rows(spark, *base, {"total_amount": 120, "pickup_location_id": 7}, {"total_amount": 500, "pickup_location_id": None})
    out = reports.fare_anomalies(trips).collect()
    assert [(r.id, r.z_score) for r in out] == [(11, 3.16)]


def test_equal_totals_give_no_anomaly(spark):
    trips = trip_rows(spark, *[{"total_amount": 10, "pickup_location_id": 7} for _ in range(20)])
    assert reports.fare_anomalies(trips).count() == 0


def test_route_minimum_is_strict(spark):
    z = zones(spark)
    fifty = [{"pickup_location_id": 10, "dropoff_location_id": 20}] * 50
    fifty_one = [{"pickup_location_id": 20, "dropoff_location_id": 10}] * 51
    out = reports.top_routes(trip_rows(spark, *fifty, *fifty_one), z).collect()
    assert [(r.pickup_zone, r.dropoff_zone, r.route_frequency) for r in out] == [("Reed Hollow", "Dock Street", 51)]


def test_shared_zone_names_merge_by_name_not_id(spark):
    z = zones(spark)
    trips = trip_rows(spark, {"pickup_location_id": 10}, {"pickup_location_id": 30})
    by_name = reports.revenue_by_zone_hour(trips, z, "2024-01-16 00:00:00", 7).collect()
    assert [(r.zone, r.trips) for r in by_name] == [("Dock Street", 2)]
    assert reports.zone_summary(trips).count() == 2


def test_distance_buckets_round_half_away(spark):
    trips = trip_rows(spark, {"trip_distance": "0.04"}, {"trip_distance": "0.24"}, {"trip_distance": "0.25"}, {"trip_distance": "0"})
    assert [r.distance_bucket for r in reports.distance_buckets(trips).collect()] == [Decimal("0.0"), Decimal("0.2"), Decimal("0.3")]


def test_trailing_windows_by_date_and_by_timestamp(spark):
    z = zones(spark)
    trips = trip_rows(spark, {})
    assert reports.revenue_by_zone_hour(trips, z, "2024-01-22 09:00:00", 7).count() == 0
    assert reports.peak_hours(trips, "2024-01-22 09:00:00", 7).count() == 1
    assert reports.revenue_by_zone_hour(trips, z, "2024-01-22 00:00:00", 7).count() == 1


def test_weekday_names_and_hours_ignore_session_zone(spark):
    trips = trip_rows(spark, {"pickup_datetime": datetime(2024, 3, 10, 2, 30, 0), "dropoff_datetime": datetime(2024, 3, 10, 2, 40, 0)})
    (row,) = reports.hourly_patterns(trips).collect()
    assert (row.hour, row.day_name) == (2, "Sunday")


def test_quality_counts_on_uncleaned_rows(spark):
    from rows import raw_rows

    raw = raw_rows(
        spark,
        {"fare_amount": -5.0, "tip_amount": -0.004, "PULocationID": None},
        {"tpep_dropoff_datetime": datetime(2024, 1, 15, 9, 0, 0)},
        {"tpep_pickup_datetime": None},
    )
    (day,) = reports.data_quality_daily(raw).collect()
    assert (day.total_records, day.invalid_fares, day.invalid_tips, day.invalid_duration, day.null_pickup_zones) == (2, 1, 0, 1, 1)
    assert reports.data_quality_history(raw, zones(spark)).count() == 2


def test_hot_zone_with_a_third_of_trips_stays_exact(spark):
    """One pickup zone holds a third of the made-up trips; results match a plain computation."""
    from collections import defaultdict

    rows = []
    for i in range(900):
        zone = 7 if i % 3 == 0 else 100 + i % 40
        rows.append({"trip_id": i + 1, "pickup_location_id": zone, "total_amount": f"{5 + (i * 37) % 4000 / 100:.2f}", "fare_amount": "10.00", "tip_amount": f"{(i * 13) % 300 / 100:.2f}"})
    trips = trip_rows(spark, *rows).repartition(6)
    got = {r.zone_id: (r.trips, r.total_revenue, r.avg_fare) for r in reports.zone_summary(trips).collect()}
    sums, counts = defaultdict(Decimal), defaultdict(int)
    for r in rows:
        sums[r["pickup_location_id"]] += Decimal(r["total_amount"])
        counts[r["pickup_location_id"]] += 1
    for zone, n in counts.items():
        mean = (sums[zone] / n).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
        assert got[zone] == (n, sums[zone], mean)
    assert got[7][0] == 300
