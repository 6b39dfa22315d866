"""Loads and reads that must not lose or repeat trips: split months, stopped loads, odd files."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cabmetrics import schemas
from cabmetrics.operators import cleaning, reports
from cabmetrics.sources.trip_files import read_delivered_files
from rows import raw_rows, trip_rows, zones

NOW = "2024-07-01 02:00:00"


def test_delivered_files_take_month_from_name_and_any_types(spark, workdir):
    plain = raw_rows(spark, {}, {"passenger_count": None}).drop("file_month")
    other = raw_rows(spark, {"file_month": "2024-02"}).drop("file_month", "RatecodeID").withColumn("passenger_count", F.lit(1).cast("long"))
    plain.write.parquet(f"{workdir}/in/trips_2024-01.parquet")
    other.withColumnRenamed("airport_fee", "Airport_fee").withColumn("more", F.lit(1)).write.parquet(f"{workdir}/in/trips_2024-02.parquet")
    plain.write.parquet(f"{workdir}/in/notes.parquet")
    with pytest.warns(UserWarning, match="notes"):
        got = read_delivered_files(spark, f"{workdir}/in")
    want = raw_rows(spark, {}, {"passenger_count": None}, {"file_month": "2024-02", "RatecodeID": None})
    assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in want.schema]
    assert got.exceptAll(want).count() == 0 and got.count() == 3


def _deliver(rows, landing, name):
    """One file as a publisher delivers it: the month in its name only."""
    rows.drop("file_month").coalesce(1).write.parquet(f"{landing}/{name}")


def _february(spark, **more):
    day = {"file_month": "2024-02", "tpep_pickup_datetime": datetime(2024, 2, 3, 7), "tpep_dropoff_datetime": datetime(2024, 2, 3, 7, 20)}
    return raw_rows(spark, {**day, **more}, {**day, **more})


def test_huge_amounts_are_capped_not_lost(spark):
    raw = raw_rows(spark, {"fare_amount": 2e8, "total_amount": 4e8, "tip_amount": 3e8}, {})
    cleaned = cleaning.clean_trip_month(raw, "2024-01")
    kept = cleaning.cleaning_reject_counts(raw).where("rule = 'kept'").first()["rows"]
    assert kept == cleaned.count() == 2
    top = cleaned.orderBy(F.col("fare_amount").desc()).first()
    assert (float(top.fare_amount), float(top.total_amount), float(top.tip_amount)) == (500.0, 500.0, 200.0)
    refund = cleaning.uncleaned_trips(raw_rows(spark, {"fare_amount": -2e8}, {"fare_amount": None})).collect()
    assert refund[0].fare_amount < 0 and refund[1].fare_amount is None


def test_trips_without_pickup_have_no_month_label(spark):
    trips = trip_rows(spark, {}, {"pickup_datetime": None, "dropoff_datetime": datetime(2024, 1, 15, 10, 10)})
    assert {r[0] for r in reports.monthly_trend(trips).collect()} == {"2024-01", None}
