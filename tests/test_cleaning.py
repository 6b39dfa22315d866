"""Cleaning rules on hand-made raw rows (values invented for the tests)."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from cabmetrics.operators import cleaning
from rows import raw_rows


def _clean(spark, *changes, month="2024-01"):
    return cleaning.clean_trip_month(raw_rows(spark, *changes), month).collect()


def test_base_row_kept_with_duration_and_rate(spark):
    (row,) = _clean(spark, {})
    assert row.trip_duration_minutes == 10
    assert row.revenue_per_minute == Decimal("1.0000")
    assert row.fare_amount == Decimal("10.00") and row.total_amount == Decimal("12.50")


def test_duration_counts_minute_boundaries(spark):
    (row,) = _clean(
        spark,
        {"tpep_pickup_datetime": datetime(2024, 1, 15, 10, 0, 59), "tpep_dropoff_datetime": datetime(2024, 1, 15, 10, 1, 1)},
    )
    assert row.trip_duration_minutes == 1


def test_zero_negative_and_long_durations(spark):
    kept = _clean(
        spark,
        {"tpep_pickup_datetime": datetime(2024, 1, 15, 10, 0, 1), "tpep_dropoff_datetime": datetime(2024, 1, 15, 10, 0, 59)},
        {"tpep_dropoff_datetime": datetime(2024, 1, 15, 9, 59, 0)},
        {"tpep_dropoff_datetime": datetime(2024, 1, 15, 15, 0, 0)},
        {"tpep_dropoff_datetime": datetime(2024, 1, 15, 15, 1, 0)},
        {"tpep_dropoff_datetime": None},
    )
    assert [r.trip_duration_minutes for r in kept] == [300]


def test_month_bounds_and_december_rollover(spark):
    kept = _clean(
        spark,
        {"tpep_pickup_datetime": datetime(2023, 12, 31, 23, 59, 59), "tpep_dropoff_datetime": datetime(2024, 1, 1, 0, 9, 59)},
        {"tpep_pickup_datetime": datetime(2024, 2, 1, 0, 0, 0), "tpep_dropoff_datetime": datetime(2024, 2, 1, 0, 10, 0)},
        {"tpep_pickup_datetime": datetime(2024, 1, 31, 23, 55, 0), "tpep_dropoff_datetime": datetime(2024, 2, 1, 0, 5, 0)},
        {"tpep_pickup_datetime": None},
    )
    assert [r.pickup_datetime for r in kept] == [datetime(2024, 1, 31, 23, 55, 0)]
    december = _clean(
        spark,
        {"tpep_pickup_datetime": datetime(2023, 12, 31, 23, 0, 0), "tpep_dropoff_datetime": datetime(2023, 12, 31, 23, 10, 0), "file_month": "2023-12"},
        {"tpep_pickup_datetime": datetime(2024, 1, 1, 0, 0, 0), "tpep_dropoff_datetime": datetime(2024, 1, 1, 0, 10, 0), "file_month": "2023-12"},
        month="2023-12",
    )
    assert len(december) == 1


def test_positive_rule_drops_zero_null_and_nan(spark):
    nan = float("nan")
    kept = _clean(
        spark,
        {"passenger_count": 0.0},
        {"passenger_count": None},
        {"passenger_count": 0.4},
        {"fare_amount": 0.0},
        {"total_amount": None},
        {"trip_distance": nan},
        {"fare_amount": nan},
        {"passenger_count": 0.5},
    )
    assert [r.passenger_count for r in kept] == [1]


def test_tiny_distance_kept_as_zero(spark):
    (row,) = _clean(spark, {"trip_distance": 0.004})
    assert row.trip_distance == Decimal("0.00")


def test_caps_after_rate(spark):
    (row,) = _clean(spark, {"fare_amount": 800.0, "tip_amount": 250.0, "total_amount": 1050.5})
    assert row.fare_amount == Decimal("500.00")
    assert row.tip_amount == Decimal("200.00")
    assert row.total_amount == Decimal("500.00")
    assert row.revenue_per_minute == Decimal("80.0000")


def test_tip_negative_or_null_becomes_zero_total_unchanged(spark):
    rows = _clean(spark, {"tip_amount": -1.0}, {"tip_amount": None, "extra": None, "airport_fee": None})
    assert [r.tip_amount for r in rows] == [Decimal("0.00"), Decimal("0.00")]
    assert all(r.total_amount == Decimal("12.50") for r in rows)
    assert rows[1].extra == Decimal("0.00") and rows[1].airport_fee == Decimal("0.00")


def test_half_cent_rounds_away_from_zero(spark):
    (row,) = _clean(spark, {"extra": 1.005, "mta_tax": 0.125, "tolls_amount": 2.675})
    assert row.extra == Decimal("1.01")
    assert row.mta_tax == Decimal("0.13")
    assert row.tolls_amount == Decimal("2.68")


def test_repeated_rows_stay_repeated(spark):
    assert len(_clean(spark, {}, {}, {})) == 3


def test_clean_all_trips_law_contains_month_clean(spark, sf001):
    from cabmetrics.plans import jobs

    everything = jobs.clean_all_trips(spark, sf001).where(F.col("file_month") == "2024-03").drop("file_month")
    month = jobs.clean_trip_month(spark, sf001, "2024-03")
    assert month.exceptAll(everything).count() == 0


def test_reject_counts_add_up_and_match_clean(spark, sf001):
    from cabmetrics.plans import jobs

    counts = {(r.file_month, r.rule): r.rows for r in jobs.cleaning_reject_counts(spark, sf001).collect()}
    raw = {r.file_month: r["count"] for r in jobs.Warehouse(spark, sf001).raw_trips().groupBy("file_month").count().collect()}
    for month, n in raw.items():
        assert sum(counts[(month, rule)] for rule in cleaning.REJECT_RULES) == n
    assert counts[("2024-03", "kept")] == jobs.clean_trip_month(spark, sf001, "2024-03").count()


def test_late_record_report_law(spark, sf001):
    from cabmetrics.plans import jobs

    for r in jobs.late_record_report(spark, sf001).collect():
        assert r.in_month + r.before_month + r.after_month + r.null_pickup == r.records


def test_duration_ignores_session_time_zone(spark):
    """A trip across the spring clock change in New York is 20 minutes of wall clock."""
    (row,) = _clean(
        spark,
        {
            "tpep_pickup_datetime": datetime(2024, 3, 10, 1, 50, 0),
            "tpep_dropoff_datetime": datetime(2024, 3, 10, 2, 10, 0),
            "file_month": "2024-03",
        },
        month="2024-03",
    )
    assert row.trip_duration_minutes == 20
    assert row.pickup_datetime == datetime(2024, 3, 10, 1, 50, 0)


def test_text_times_are_parsed_and_instants_become_wall_clock(spark):
    df = spark.createDataFrame(
        [("2024-01-15 10:00:00", "2024-01-15 10:10:00")], "pickup_datetime string, dropoff_datetime string"
    )
    (row,) = cleaning.parse_timestamps(df).collect()
    assert row.pickup_datetime == datetime(2024, 1, 15, 10, 0, 0)
    assert cleaning.parse_timestamps(df).schema["dropoff_datetime"].dataType.simpleString() == "timestamp_ntz"


def test_reject_counts_by_zone_add_up_to_file_counts(spark, sf001):
    from collections import Counter

    from cabmetrics.plans import jobs

    by_zone = Counter()
    for r in jobs.cleaning_reject_counts_by_zone(spark, sf001).collect():
        by_zone[(r.file_month, r.rule)] += r.rows
    per_file = {(r.file_month, r.rule): r.rows for r in jobs.cleaning_reject_counts(spark, sf001).collect()}
    assert dict(by_zone) == per_file
