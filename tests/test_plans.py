"""Physical plans: filters reach the scan, lookups broadcast, no Python runs per row."""

from __future__ import annotations

import contextlib
import io

from cabmetrics.plans import jobs


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_month_clean_pushes_bounds_into_scan(spark, sf001):
    plan = _plan(jobs.clean_trip_month(spark, sf001, "2024-03"))
    assert "PushedFilters" in plan and "tpep_pickup_datetime" in plan.split("PushedFilters")[1][:2000]
    assert "GreaterThan(fare_amount,0.0)" in plan


def test_trailing_window_prunes_and_pushes(spark, sf001):
    plan = _plan(jobs.revenue_by_zone_hour(spark, sf001))
    pushed = plan.split("PushedFilters")[1][:1500]
    assert "pickup_datetime" in pushed and "pickup_month" in pushed
    assert "BroadcastHashJoin" in plan


def test_reports_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.daily_revenue(spark, sf001))
    schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "trip_distance" not in schema and "total_amount" in schema


def test_no_python_evaluation_in_jobs(spark, sf001):
    for name in ["clean_all_trips", "parse_text_trips", "fare_anomalies", "top_routes", "monthly_payment_shift", "filter_trips"]:
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_anomalies_broadcast_zone_stats(spark, sf001):
    plan = _plan(jobs.fare_anomalies(spark, sf001))
    assert "BroadcastHashJoin" in plan and "TakeOrderedAndProject" in plan


def test_store_reads_prune_month_partitions(spark, sf001, workdir):
    from pyspark.sql import functions as F

    from cabmetrics.plans.store import TripStore

    store = TripStore(spark, workdir)
    store.write(jobs.Warehouse(spark, sf001).trips(), "trips", "overwrite")
    plan = _plan(store.trips().where(F.col("pickup_month").isin("2024-01", "2024-02")).groupBy("pickup_month").count())
    assert "PartitionFilters: [pickup_month" in plan and "2024-01" in plan.split("PartitionFilters")[1][:300]


def test_dashboard_filter_pushes_id_lists(spark, sf001):
    plan = _plan(jobs.filter_trips(spark, sf001))
    pushed = plan.split("PushedFilters")[1][:2000]
    assert "In(payment_type" in pushed and "In(pickup_location_id" in pushed and "pickup_datetime" in pushed
