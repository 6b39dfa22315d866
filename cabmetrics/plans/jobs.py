"""Named jobs over a table root.

Each job takes ``(spark, root)`` plus keyword parameters with their documented defaults, reads the
tables it needs from ``root`` (see :class:`cabmetrics.plans.warehouse.Warehouse`), and returns a
lazy DataFrame; the caller decides where the result goes. The rollup and quality-log jobs also
store their table (under ``out``, or a fresh folder in the shared checkpoint folder) and return
what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmetrics import schemas
from cabmetrics.operators import cleaning, dashboards, forecasts, integrity, monitoring, reports, rollups
from cabmetrics.plans import views
from cabmetrics.plans.publish import publish_tiles
from cabmetrics.plans.store import TripStore
from cabmetrics.plans.warehouse import Warehouse, scratch_path
from cabmetrics.sources import text_trips
from cabmetrics.sources.lookups import seed_payment_types as _seed

# Default report clock: trailing windows end here unless a caller passes as_of.
DEFAULT_AS_OF = "2024-02-25 12:00:00"
# Audit clock of loads and rollups unless a caller passes now (UTC).
DEFAULT_NOW = "2024-07-01 02:00:00"


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root)


# --- Cleaning -----------------------------------------------------------------------------


def clean_trip_month(spark: SparkSession, root: str, month: str = "2024-03") -> DataFrame:
    """Validated, rounded and capped trips of one monthly file."""
    return cleaning.clean_trip_month(_wh(spark, root).raw_trips(), month)


def clean_all_trips(spark: SparkSession, root: str) -> DataFrame:
    """Every raw record cleaned without the pickup-month test, with its file month."""
    return cleaning.clean_all_trips(_wh(spark, root).raw_trips())


def backfill_month_range(spark: SparkSession, root: str, start: str = "2024-01", end: str = "2024-06") -> DataFrame:
    """Every monthly file from start to end, each cleaned against its own month, in one scan."""
    from cabmetrics.sources.trip_files import read_trip_range

    wh = _wh(spark, root)
    return cleaning.clean_own_months(read_trip_range(spark, wh.path("raw_trips"), start, end))


def cleaning_reject_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per monthly file, kept rows and rows dropped by each cleaning rule."""
    return cleaning.cleaning_reject_counts(_wh(spark, root).raw_trips())


def late_record_report(spark: SparkSession, root: str) -> DataFrame:
    """Per monthly file, pickups before, inside and after the file's month."""
    return cleaning.late_record_report(_wh(spark, root).raw_trips())


def parse_text_trips(spark: SparkSession, root: str) -> DataFrame:
    """Typed raw records from CSV text exports; malformed lines are left out."""
    parsed, _ = text_trips.parse_text_trips(_wh(spark, root).raw_trips_text())
    return parsed


def text_trip_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The malformed CSV text lines with the first column that failed."""
    _, quarantine = text_trips.parse_text_trips(_wh(spark, root).raw_trips_text())
    return quarantine


# --- Lookups ------------------------------------------------------------------------------


def load_zone_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The zone lookup with declared types; fails on a NULL or repeated location id."""
    return _wh(spark, root).zones()


def seed_payment_types(spark: SparkSession, root: str) -> DataFrame:
    """The payment lookup completed with the standard codes it lacks; stored names win."""
    return _seed(_wh(spark, root).payment_types())


# --- Views and reports --------------------------------------------------------------------


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_revenue(_wh(spark, root).trips())


def hourly_patterns(spark: SparkSession, root: str) -> DataFrame:
    return reports.hourly_patterns(_wh(spark, root).trips())


def zone_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.zone_summary(_wh(spark, root).trips())


def payment_split(spark: SparkSession, root: str) -> DataFrame:
    return reports.payment_split(_wh(spark, root).trips())


def fare_anomalies(spark: SparkSession, root: str, z: float = 3.0, limit: int = 1000) -> DataFrame:
    return reports.fare_anomalies(_wh(spark, root).trips(), z, limit)


def revenue_by_zone_hour(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    wh = _wh(spark, root)
    return reports.revenue_by_zone_hour(wh.trips(), wh.zones(), as_of, days)


def revenue_by_zone_hour_unrounded(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    wh = _wh(spark, root)
    return reports.revenue_by_zone_hour_unrounded(wh.trips(), wh.zones(), as_of, days)


def tips_by_payment_type(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return reports.tips_by_payment_type(wh.trips(), wh.payment_types())


def tips_by_payment_code(spark: SparkSession, root: str) -> DataFrame:
    return reports.tips_by_payment_code(_wh(spark, root).trips())


def peak_hours(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    return reports.peak_hours(_wh(spark, root).trips(), as_of, days)


def top_routes(spark: SparkSession, root: str, min_trips: int = 50, limit: int = 20) -> DataFrame:
    wh = _wh(spark, root)
    return reports.top_routes(wh.trips(), wh.zones(), min_trips, limit)


def top_frequent_routes(spark: SparkSession, root: str, min_trips: int = 100, limit: int = 20) -> DataFrame:
    wh = _wh(spark, root)
    return reports.top_frequent_routes(wh.trips(), wh.zones(), min_trips, limit)


def data_quality_daily(spark: SparkSession, root: str, limit: int = 90) -> DataFrame:
    return reports.data_quality_daily(_wh(spark, root).raw_trips(), limit)


def data_quality_history(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return reports.data_quality_history(wh.raw_trips(), wh.zones())


def borough_comparison(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    wh = _wh(spark, root)
    return reports.borough_comparison(wh.trips(), wh.zones(), as_of, days)


def distance_buckets(spark: SparkSession, root: str) -> DataFrame:
    return reports.distance_buckets(_wh(spark, root).trips())


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_trend(_wh(spark, root).trips())


def hour_of_day_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.hour_of_day_profile(_wh(spark, root).trips())


# --- Dashboards ---------------------------------------------------------------------------


def filter_trips(
    spark: SparkSession,
    root: str,
    start: str | None = "2024-01-10",
    end: str | None = "2024-01-20",
    payment_types: list[int] | None = (1, 2),
    boroughs: list[str] | None = ("Harborview", "Eastmarsh"),
    zone_names: list[str] | None = None,
) -> DataFrame:
    """Drill-down rows for the dashboard filters (defaults are the standard demo filter)."""
    wh = _wh(spark, root)
    return dashboards.filter_trips(wh.trips(), wh.zones(), start, end, payment_types, boroughs, zone_names)


def business_metrics(spark: SparkSession, root: str, by: tuple[str, ...] = ("pickup_month", "payment_type")) -> DataFrame:
    return dashboards.business_metrics(_wh(spark, root).trips(), by)


def kpi_cards(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return dashboards.kpi_cards(_wh(spark, root).trips(), as_of)


def daily_volume_by_payment(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    wh = _wh(spark, root)
    return dashboards.daily_volume_by_payment(wh.trips(), wh.payment_types(), as_of, days)


def top_zones_today(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, n: int = 10) -> DataFrame:
    wh = _wh(spark, root)
    return dashboards.top_zones_today(wh.trips(), wh.zones(), as_of, n)


def top_zones_by_revenue(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    wh = _wh(spark, root)
    return dashboards.top_zones_by_revenue(wh.trips(), wh.zones(), n)


def fare_vs_distance_sample(spark: SparkSession, root: str, fraction: float = 0.01) -> DataFrame:
    wh = _wh(spark, root)
    return dashboards.fare_vs_distance_sample(wh.trips(), wh.payment_types(), fraction)


def fare_vs_duration_sample(spark: SparkSession, root: str, fraction: float = 0.01) -> DataFrame:
    return dashboards.fare_vs_duration_sample(_wh(spark, root).trips(), fraction)


def target_gauges(
    spark: SparkSession,
    root: str,
    tip_target: float = 15.0,
    revenue_target: float = 25.0,
    on_time_target: float = 90.0,
    on_time_minutes: int = 30,
) -> DataFrame:
    return dashboards.target_gauges(_wh(spark, root).trips(), revenue_target, on_time_minutes, tip_target, on_time_target)


def zone_trip_counts(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return dashboards.zone_trip_counts(wh.trips(), wh.zones())


def hour_weekday_matrix(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.hour_weekday_matrix(_wh(spark, root).trips())


def hourly_revenue_trend(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.hourly_revenue_trend(_wh(spark, root).trips())


def fare_tip_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.fare_tip_by_hour(_wh(spark, root).trips())


def payment_share(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return dashboards.payment_share(wh.trips(), wh.payment_types())


def tip_pct_by_payment(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return dashboards.tip_pct_by_payment(wh.trips(), wh.payment_types())


def monthly_payment_shift(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return dashboards.monthly_payment_shift(wh.trips(), wh.payment_types())


# --- Monitoring and checks ----------------------------------------------------------------


def recent_runs(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return monitoring.recent_runs(_wh(spark, root).pipeline_logs(), n)


def failed_runs(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.failed_runs(_wh(spark, root).pipeline_logs())


def trip_constraint_check(spark: SparkSession, root: str) -> DataFrame:
    return integrity.trip_constraint_check(_wh(spark, root).trips())


def dedupe_loaded_trips(spark: SparkSession, root: str) -> DataFrame:
    """The trip table with extra copies of repeatedly loaded trips removed (first copy kept)."""
    return integrity.dedupe_trips(_wh(spark, root).trips())


def assign_trip_ids(spark: SparkSession, root: str, month: str = "2024-03") -> DataFrame:
    """Cleaned trips of a month keyed above the largest key already in the trip table."""
    wh = _wh(spark, root)
    start = int(wh.trips().agg(F.max("trip_id")).first()[0] or 0) + 1
    raw = wh.raw_trips(with_position=True).where(F.col("file_month") == month)
    return integrity.assign_trip_ids(cleaning.clean_trip_month(raw, month), start, integrity.file_offsets(raw, start))


def register_report_views(spark: SparkSession, root: str) -> DataFrame:
    """Publish the five report views over the trip table; one row per view with its row count."""
    return views.register_report_views(spark, _wh(spark, root).trips())


# --- Rollups ------------------------------------------------------------------------------


def _rollup(spark: SparkSession, root: str, table: str, now: str, out: str | None) -> DataFrame:
    """Build one rollup from the trip table, write it (by month where the table is per month)
    to ``out`` or a fresh folder under the shared folder, and return the stored table."""
    wh = _wh(spark, root)
    store = TripStore(spark, out or scratch_path(spark, "rollups"))
    built = rollups.build_rollup(table, wh.trips(), wh.zones(), wh.payment_types(), now)
    store.write(built, table, "overwrite")
    schema = schemas.TABLES[table][0]
    return store.read(table).select(*schema.fieldNames())


def daily_zone_metrics(spark: SparkSession, root: str, now: str = DEFAULT_NOW, out: str | None = None) -> DataFrame:
    return _rollup(spark, root, "daily_zone_metrics", now, out)


def hourly_trends(spark: SparkSession, root: str, now: str = DEFAULT_NOW, out: str | None = None) -> DataFrame:
    return _rollup(spark, root, "hourly_trends", now, out)


def payment_analysis(spark: SparkSession, root: str, now: str = DEFAULT_NOW, out: str | None = None) -> DataFrame:
    return _rollup(spark, root, "payment_analysis", now, out)


def route_efficiency(spark: SparkSession, root: str, now: str = DEFAULT_NOW, out: str | None = None) -> DataFrame:
    return _rollup(spark, root, "route_efficiency", now, out)


def zone_heatmap(spark: SparkSession, root: str, now: str = DEFAULT_NOW, out: str | None = None) -> DataFrame:
    return _rollup(spark, root, "zone_heatmap", now, out)


def monthly_metrics(spark: SparkSession, root: str, now: str = DEFAULT_NOW, out: str | None = None) -> DataFrame:
    return _rollup(spark, root, "monthly_metrics", now, out)


def quality_log(spark: SparkSession, root: str, table_name: str = "trips", out: str | None = None) -> DataFrame:
    """Append one quality row per pickup date of the raw records to a quality log and return the
    appended rows."""
    store = TripStore(spark, out or scratch_path(spark, "logs"))
    rows = monitoring.quality_log(_wh(spark, root).raw_trips(), table_name, 1)
    store.write(rows, "data_quality_logs", "append")
    return store.read("data_quality_logs")


def zone_lookup_issues(spark: SparkSession, root: str) -> DataFrame:
    """Zone names that merge or split zone reports, with the pickups they affect."""
    wh = _wh(spark, root)
    return monitoring.zone_lookup_issues(wh.zones(), wh.trips())


def duplicate_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Per pickup month, extra copies of trips left by repeated loads."""
    return monitoring.duplicate_load_report(_wh(spark, root).trips())


def raw_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per monthly file and raw column, how many records miss the value."""
    return monitoring.raw_null_profile(_wh(spark, root).raw_trips())


def cleaning_reject_counts_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Per monthly file and pickup zone, rows kept and rows dropped by each cleaning rule."""
    return cleaning.cleaning_reject_counts_by_zone(_wh(spark, root).raw_trips())


# --- Planning and supervision ---------------------------------------------------------------


def zone_demand_forecast(spark: SparkSession, root: str, as_of: str = "2024-02-18 00:00:00") -> DataFrame:
    """Expected pickups per zone and hour of the week from as_of."""
    return forecasts.zone_demand_forecast(_wh(spark, root).trips(), as_of)


def upfront_fare_quotes(spark: SparkSession, root: str, as_of: str = "2024-02-18 00:00:00") -> DataFrame:
    """A fare for each trip from as_of on, quoted from what is known at booking."""
    return forecasts.upfront_fare_quotes(_wh(spark, root).trips(), as_of)


def zone_flow_balance(spark: SparkSession, root: str) -> DataFrame:
    """Where and when more trips end than start, or the other way round."""
    wh = _wh(spark, root)
    return reports.zone_flow_balance(wh.trips(), wh.zones())


def missed_daily_loads(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of days on which no load succeeded."""
    return monitoring.missed_daily_loads(_wh(spark, root).pipeline_logs())


def revenue_bridge(spark: SparkSession, root: str) -> DataFrame:
    """From delivered to reported revenue, per monthly file and step."""
    return cleaning.revenue_bridge(_wh(spark, root).raw_trips())


def publish_dashboards(
    spark: SparkSession,
    root: str,
    as_of: str = DEFAULT_AS_OF,
    start: str | None = None,
    end: str | None = None,
    payment_types: list[int] | None = (1, 2),
    boroughs: list[str] | None = ("Harborview", "Eastmarsh"),
    zone_names: list[str] | None = None,
    path: str | None = None,
) -> DataFrame:
    """Publish all dashboard datasets from the same filtered trips; ``path`` defaults to a fresh folder."""
    wh = _wh(spark, root)
    trips = dashboards.filter_trips(wh.trips(), wh.zones(), start, end, payment_types, boroughs, zone_names)
    tiles = dashboards.dashboard_tiles(trips, wh.zones(), wh.payment_types(), as_of)
    return publish_tiles(spark, path or scratch_path(spark, "dashboards"), tiles)
