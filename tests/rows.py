"""Builders for small hand-made trip rows used by the tests (all values are made up)."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from cabmetrics import schemas

RAW_BASE = dict(
    VendorID=2,
    tpep_pickup_datetime=datetime(2024, 1, 15, 10, 0, 0),
    tpep_dropoff_datetime=datetime(2024, 1, 15, 10, 10, 0),
    passenger_count=1.0,
    trip_distance=2.0,
    RatecodeID=1.0,
    store_and_fwd_flag="N",
    PULocationID=10,
    DOLocationID=20,
    payment_type=1,
    fare_amount=10.0,
    extra=0.0,
    mta_tax=0.5,
    tip_amount=2.0,
    tolls_amount=0.0,
    improvement_surcharge=0.0,
    total_amount=12.5,
    congestion_surcharge=0.0,
    airport_fee=0.0,
    file_month="2024-01",
)

TRIP_BASE = dict(
    trip_id=1,
    vendor_id=2,
    pickup_datetime=datetime(2024, 1, 15, 10, 0, 0),
    dropoff_datetime=datetime(2024, 1, 15, 10, 10, 0),
    passenger_count=1,
    trip_distance=Decimal("2.00"),
    rate_code_id=None,
    store_and_fwd_flag=None,
    pickup_location_id=10,
    dropoff_location_id=20,
    payment_type=1,
    fare_amount=Decimal("10.00"),
    extra=Decimal("0.00"),
    mta_tax=Decimal("0.50"),
    tip_amount=Decimal("2.00"),
    tolls_amount=Decimal("0.00"),
    total_amount=Decimal("12.50"),
    congestion_surcharge=Decimal("0.00"),
    airport_fee=Decimal("0.00"),
    trip_duration_minutes=10,
    revenue_per_minute=Decimal("1.0000"),
    created_at=None,
    updated_at=None,
    pickup_month="2024-01",
)


def _money(v):
    return None if v is None else Decimal(str(v)).quantize(Decimal("0.01"))


def raw_rows(spark: SparkSession, *changes: dict) -> DataFrame:
    rows = []
    for change in changes:
        row = {**RAW_BASE, **change}
        rows.append(tuple(row[f] for f in schemas.RAW_TRIPS.fieldNames()))
    return spark.createDataFrame(rows, schemas.RAW_TRIPS)


def trip_rows(spark: SparkSession, *changes: dict) -> DataFrame:
    rows = []
    for i, change in enumerate(changes, start=1):
        row = {**TRIP_BASE, "trip_id": i, **change}
        for k in ("trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "total_amount", "congestion_surcharge", "airport_fee"):
            row[k] = _money(row[k])
        if row["pickup_datetime"] is not None and "pickup_month" not in change:
            row["pickup_month"] = row["pickup_datetime"].strftime("%Y-%m")
        rows.append(tuple(row[f] for f in schemas.TRIP_COLUMNS))
    return spark.createDataFrame(rows, schemas.TRIPS)


def zones(spark: SparkSession, rows=None) -> DataFrame:
    # Made-up zones for the tests; ids 10 and 30 share a name on purpose.
    rows = rows or [(10, "Harborview", "Dock Street", "Core"), (20, "Eastmarsh", "Reed Hollow", "Outer"), (30, "Harborview", "Dock Street", "Core")]
    return spark.createDataFrame(rows, schemas.ZONES)
