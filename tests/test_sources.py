"""Text parsing and lookups (all lines and names below are made up for the tests)."""

from __future__ import annotations

from datetime import datetime

import pytest

from cabmetrics.sources import lookups, text_trips

GOOD = ["2", "2024-01-31 09:08:45", "2024-01-31 09:13:45", "2", "1.2", "1", "n", "48", "12", "1", "9.5", "0", "0.5", "1.74", "0", "1", "15.24", "2.5", "0", "2024-01"]


def _line(**changes):
    names = text_trips.TEXT_SCHEMA.fieldNames()
    row = dict(zip(names, GOOD))
    row.update(changes)
    return tuple(row[n] for n in names)


def test_text_lines_parse_or_quarantine(spark):
    lines = [
        _line(),
        _line(),
        _line(tpep_pickup_datetime="01/31/2024 09:08:45 AM", PULocationID=" 132.0 ", RatecodeID="NA", store_and_fwd_flag=" Y"),
        _line(tpep_dropoff_datetime="2024-01-31T21:13:45", fare_amount="-", tip_amount=""),
        _line(fare_amount="$9.50"),
        _line(fare_amount="9,50"),
        _line(tpep_pickup_datetime="2024-02-30 10:00:00"),
        _line(tpep_pickup_datetime="2024-13-01 10:00:00"),
        _line(trip_distance="１.2"),
        _line(store_and_fwd_flag="12"),
        _line(VendorID="2.5"),
    ]
    df = spark.createDataFrame(lines, text_trips.TEXT_SCHEMA)
    parsed, bad = text_trips.parse_text_trips(df)
    good = parsed.collect()
    assert len(good) == 4 and parsed.count() + bad.count() == len(lines)
    assert good[2].tpep_pickup_datetime == datetime(2024, 1, 31, 9, 8, 45)
    assert good[2].PULocationID == 132 and good[2].RatecodeID is None and good[2].store_and_fwd_flag == "Y"
    assert good[3].tpep_dropoff_datetime == datetime(2024, 1, 31, 21, 13, 45) and good[3].fare_amount is None
    reasons = sorted(r.bad_column for r in bad.collect())
    assert reasons == sorted(["fare_amount", "fare_amount", "tpep_pickup_datetime", "tpep_pickup_datetime", "trip_distance", "store_and_fwd_flag", "VendorID"])
    (counts,) = text_trips.text_parse_counts(df).collect()
    assert (counts.parsed, counts.quarantined) == (4, 7)


def test_pm_hours(spark):
    df = spark.createDataFrame([_line(tpep_pickup_datetime="01/31/2024 12:05:00 PM"), _line(tpep_pickup_datetime="01/31/2024 12:05:00 AM")], text_trips.TEXT_SCHEMA)
    parsed, _ = text_trips.parse_text_trips(df)
    assert [r.tpep_pickup_datetime.hour for r in parsed.collect()] == [12, 0]


def test_zone_lookup_rejects_repeated_or_null_ids(spark):
    good = spark.createDataFrame([(1, "A", "x", None), (2, "B", "x", "Core")], "location_id int, borough string, zone string, service_zone string")
    assert lookups.load_zone_lookup(good).count() == 2
    for rows in ([(1, "A", "x", None), (1, "B", "y", None)], [(None, "A", "x", None)]):
        bad = spark.createDataFrame(rows, "location_id int, borough string, zone string, service_zone string")
        with pytest.raises(lookups.KeyViolation):
            lookups.load_zone_lookup(bad)


def test_seed_keeps_stored_names_and_is_idempotent(spark):
    stored = spark.createDataFrame([(2, "CASH "), (0, "Flexible")], "payment_type_id int, payment_type_name string")
    once = lookups.seed_payment_types(stored)
    twice = lookups.seed_payment_types(once)
    got = {r.payment_type_id: r.payment_type_name for r in once.collect()}
    assert got == {0: "Flexible", 1: "Credit card", 2: "CASH ", 3: "No charge", 4: "Dispute", 5: "Unknown", 6: "Voided trip"}
    assert sorted(once.collect()) == sorted(twice.collect())


def test_text_export_lands_both_outputs(spark, sf001, workdir):
    from cabmetrics.plans.text_exports import land_text_export
    from cabmetrics.plans.warehouse import Warehouse

    text = Warehouse(spark, sf001).raw_trips_text()
    parsed, quarantined = land_text_export(text, f"{workdir}/parsed", f"{workdir}/quarantine")
    assert parsed + quarantined == text.count()
    assert spark.read.parquet(f"{workdir}/parsed").count() == parsed
    assert spark.read.parquet(f"{workdir}/quarantine").where("bad_column IS NOT NULL").count() == quarantined
