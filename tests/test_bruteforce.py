"""Queries without reference SQL, checked against plain-Python versions over the whole table."""

from __future__ import annotations

import calendar
import re
import struct
from collections import Counter
from datetime import datetime

import xxhash

from cabmetrics.plans import jobs
from cabmetrics.sources import text_trips

MISSING = {"", "NULL", "null", "NA", "N/A", "-"}
DEC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
INT = re.compile(r"^[+-]?[0-9]+(\.0*)?$")
ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})$", re.ASCII)
US = re.compile(r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2}) ([AaPp][Mm])$", re.ASCII)


def _time(v):
    m = ISO.match(v)
    if m:
        y, mo, d, h, mi, s = map(int, m.groups())
    else:
        m = US.match(v)
        if not m:
            raise ValueError
        mo, d, y, h12, mi, s = map(int, m.groups()[:6])
        if not 1 <= h12 <= 12:
            raise ValueError
        h = h12 % 12 + (12 if m.group(7).upper() == "PM" else 0)
    if not (1 <= mo <= 12 and 1 <= d <= calendar.monthrange(y, mo)[1] and h < 24 and mi < 60 and s < 60):
        raise ValueError
    return datetime(y, mo, d, h, mi, s)


def _field(name, kind, raw):
    v = None if raw is None else raw.strip(" ")
    if v is None or v in MISSING:
        return None
    if kind == "timestamp_ntz":
        return _time(v)
    if kind == "int":
        if not INT.match(v):
            raise ValueError
        n = int(v.split(".")[0])
        if not -(2**31) <= n < 2**31:
            raise ValueError
        return n
    if kind == "double":
        if not DEC.match(v):
            raise ValueError
        return float(v)
    if name == "store_and_fwd_flag":
        if v.upper() not in ("Y", "N"):
            raise ValueError
        return v.upper()
    return v


def _python_parse(rows, fields):
    good, bad = [], []
    for r in rows:
        out, reason = [], None
        for name, kind in fields:
            try:
                out.append(_field(name, kind, r[name]))
            except ValueError:
                reason = reason or name
                out.append(None)
        (bad if reason else good).append(tuple(out) if not reason else (tuple(r[n] for n, _ in fields), reason))
    return good, bad


def test_text_parser_matches_python_rules(spark, sf001):
    text = jobs.Warehouse(spark, sf001).raw_trips_text()
    fields = [(f.name, f.dataType.simpleString()) for f in text_trips.schemas.RAW_TRIPS.fields]
    good, bad = _python_parse(text.collect(), fields)
    parsed, quarantine = text_trips.parse_text_trips(text)
    assert Counter(tuple(r) for r in parsed.collect()) == Counter(good)
    got_bad = Counter((tuple(r)[:-1], r.bad_column) for r in quarantine.collect())
    assert got_bad == Counter(bad)
    assert len(good) + len(bad) == text.count()


def _unit(v: int) -> float:
    return (xxhash.xxh64_intdigest(struct.pack("<q", v), seed=42) >> 11) / float(2**53)


def test_samples_match_hash_rule(spark, sf001):
    trips = jobs.Warehouse(spark, sf001).trips()
    ids = [r.trip_id for r in trips.select("trip_id").collect()]
    for fraction in (0.01, 0.1):
        expected = sorted(i for i in ids if _unit(i) < fraction)
        got = sorted(r.trip_id for r in jobs.fare_vs_duration_sample(spark, sf001, fraction).collect())
        assert got == expected


def test_zone_issues_match_python(spark, sf001):
    wh = jobs.Warehouse(spark, sf001)
    zones = wh.zones().collect()
    trips = Counter(r.pickup_location_id for r in wh.trips().select("pickup_location_id").collect())
    same = Counter(z.zone for z in zones if z.zone is not None)
    alike = Counter(z.zone.strip().lower() for z in zones if z.zone is not None)
    expected = []
    for z in zones:
        issues = []
        if z.zone is None:
            issues.append("missing_name")
        else:
            if same[z.zone] > 1:
                issues.append("shared_name")
            if alike[z.zone.strip().lower()] > same[z.zone]:
                issues.append("near_duplicate")
            if z.zone != z.zone.strip():
                issues.append("stray_spaces")
        expected += [(z.location_id, z.borough, z.zone, i, trips.get(z.location_id, 0)) for i in issues]
    got = [tuple(r) for r in jobs.zone_lookup_issues(spark, sf001).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_views_answer_like_their_queries(spark, sf001):
    counts = {r.view_name: r.rows for r in jobs.register_report_views(spark, sf001).collect()}
    assert counts == {
        "daily_revenue": jobs.daily_revenue(spark, sf001).count(),
        "hourly_patterns": jobs.hourly_patterns(spark, sf001).count(),
        "zone_summary": jobs.zone_summary(spark, sf001).count(),
        "payment_split": jobs.payment_split(spark, sf001).count(),
        "anomalies": jobs.fare_anomalies(spark, sf001).count(),
    }
    assert sorted(spark.sql("SELECT * FROM daily_revenue").collect()) == sorted(jobs.daily_revenue(spark, sf001).collect())


def test_quality_log_matches_history_counts(spark, sf001):
    log = {r.check_date: r for r in jobs.quality_log(spark, sf001).collect()}
    hist = {r.date: r for r in jobs.data_quality_history(spark, sf001).collect()}
    assert set(log) == set(hist)
    for d, r in log.items():
        h = hist[d]
        assert (r.total_records, r.invalid_fares, r.invalid_tips, r.invalid_duration) == (
            h.total_records,
            h.invalid_fares,
            h.invalid_tips,
            h.invalid_duration,
        )
        assert r.status == ("FAILED" if r.invalid_fares + r.invalid_tips + r.invalid_duration + r.null_zones else "SUCCESS")
    assert len({r.log_id for r in log.values()}) == len(log)


def test_duplicate_report_matches_python(spark, sf001):
    rows = jobs.Warehouse(spark, sf001).trips().drop("trip_id", "created_at", "updated_at").collect()
    copies = Counter(tuple(r) for r in rows)
    month_at = rows[0].__fields__.index("pickup_month")
    expected = {}
    for key, n in copies.items():
        m = expected.setdefault(key[month_at], [0, 0, 0, 0])
        m[0] += n
        m[1] += 1
        m[2] += n - 1
        m[3] += n > 1
    got = {r.pickup_month: [r.rows, r.distinct_trips, r.extra_copies, r.trips_with_copies] for r in jobs.duplicate_load_report(spark, sf001).collect()}
    assert got == expected


def test_raw_null_profile_matches_python(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    raw = jobs.Warehouse(spark, folder).raw_trips().collect()
    expected = Counter()
    records = Counter(r.file_month for r in raw)
    for r in raw:
        for c, v in r.asDict().items():
            if c != "file_month" and (v is None or (isinstance(v, float) and v != v)):
                expected[(r.file_month, c)] += 1
    for r in jobs.raw_null_profile(spark, folder).collect():
        assert r.records == records[r.file_month]
        assert r.missing == expected[(r.file_month, r.column_name)], (r.file_month, r.column_name)
