"""Datasets behind the dashboard tiles: filters, KPI cards, charts, gauges and maps.

Each tile is a small aggregate over trips. Top-n tiles aggregate by pickup id, take the top rows
and only then attach zone names, so the lookup joins n rows. Shares and month-over-month changes
are windows over the aggregated rows (a few per month and payment type), never over trips.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmetrics import schemas
from cabmetrics.functions.dates import WEEKDAYS, month_ordinal, ntz, parse_time
from cabmetrics.functions.numeric import count_where, mean_of, percent_of, ratio_of_means, total_of, row_count
from cabmetrics.functions.sampling import in_sample
from cabmetrics.functions.sizing import row_count_at_most
from cabmetrics.operators.common import pickups_between, trip_date, trip_hour
from cabmetrics.sources.lookups import UNMATCHED, payment_names, zone_columns

# Above this many matching zone ids, a borough or zone filter becomes a semi join.
MAX_INLINE_IDS = 10_000


def _as_date(value: str | date | datetime) -> date:
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return date.fromisoformat(value)


def filter_trips(
    trips: DataFrame,
    zones: DataFrame,
    start: str | date | None = None,
    end: str | date | None = None,
    payment_types: Sequence[int] | None = None,
    boroughs: Sequence[str] | None = None,
    zone_names: Sequence[str] | None = None,
) -> DataFrame:
    """Trips matching every given filter; an omitted filter imposes nothing.

    Dates are inclusive on the pickup calendar date. Borough and zone names match the pickup
    zone's lookup row exactly. The matching zone ids are resolved from the small lookup first,
    so the trip scan gets a plain ``IN`` predicate that reaches Parquet.
    """
    lo = datetime.combine(_as_date(start), datetime.min.time()) if start is not None else None
    hi = datetime.combine(_as_date(end) + timedelta(days=1), datetime.min.time()) if end is not None else None
    out = pickups_between(trips, lo, hi) if (lo or hi) else trips
    if payment_types is not None:
        out = out.where(F.col("payment_type").isin(list(payment_types)))
    if boroughs is not None or zone_names is not None:
        chosen = zones
        if boroughs is not None:
            chosen = chosen.where(F.col("borough").isin(list(boroughs)))
        if zone_names is not None:
            chosen = chosen.where(F.col("zone").isin(list(zone_names)))
        ids = chosen.select("location_id").where(F.col("location_id").isNotNull())
        if row_count_at_most(ids, MAX_INLINE_IDS):
            out = out.where(F.col("pickup_location_id").isin([r[0] for r in ids.collect()]))
        else:
            out = out.join(ids.withColumnRenamed("location_id", "pickup_location_id"), "pickup_location_id", "left_semi")
    return out.select(*trips.columns)


def business_metrics(trips: DataFrame, by: Iterable[str] = ()) -> DataFrame:
    """The five standard metrics at any grouping: revenue, mean fare, tip percentage, revenue per
    minute and mean duration, plus the trip count."""
    keys = list(by)
    return trips.groupBy(*keys).agg(
        row_count().alias("trips"),
        total_of("total_amount").alias("total_revenue"),
        mean_of("fare_amount").alias("avg_fare"),
        ratio_of_means("tip_amount", "fare_amount").alias("tip_percentage"),
        ratio_of_means("fare_amount", "trip_duration_minutes", scale=4, factor=1).alias("revenue_per_minute"),
        mean_of("trip_duration_minutes").alias("avg_trip_duration"),
    )


def kpi_cards(trips: DataFrame, as_of: str | datetime) -> DataFrame:
    """One row: trips and revenue in the 24 hours up to ``as_of``; mean fare, tip percentage,
    active zones and mean duration over all input."""
    t = parse_time(as_of)
    pickup = F.col("pickup_datetime")
    recent = (pickup >= ntz(t - timedelta(hours=24))) & (pickup <= ntz(t))
    return trips.agg(
        count_where(recent).alias("trips_24h"),
        F.coalesce(F.sum(F.when(recent, F.col("total_amount"))), F.lit(0)).cast(schemas.REVENUE).alias("revenue_24h"),
        mean_of("fare_amount").alias("avg_fare"),
        ratio_of_means("tip_amount", "fare_amount").alias("tip_percentage"),
        F.count_distinct("pickup_location_id").alias("active_zones"),
        mean_of("trip_duration_minutes").alias("avg_duration"),
    )


def daily_volume_by_payment(trips: DataFrame, payment_types: DataFrame, as_of: str | datetime, days: int = 30) -> DataFrame:
    """Trips per pickup date and payment name over the ``days`` before ``as_of``."""
    t = parse_time(as_of)
    first = datetime.combine(t.date() - timedelta(days=days), datetime.min.time())
    recent = pickups_between(trips, first, t, end_inclusive=True)
    named = payment_names(recent, payment_types, seeded=True, unmatched=UNMATCHED)
    return named.groupBy(trip_date().alias("trip_date"), "payment_type_name").agg(row_count().alias("trips"))


def _top_zones(trips: DataFrame, zones: DataFrame, n: int) -> DataFrame:
    top = (
        trips.where(F.col("pickup_location_id").isNotNull())
        .groupBy(F.col("pickup_location_id").alias("location_id"))
        .agg(row_count().alias("trips"), total_of("total_amount").alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("location_id").asc())
        .limit(n)
    )
    named = zone_columns(top, zones, "location_id", "z_")
    return named.select(
        "location_id", F.col("z_zone").alias("zone"), F.col("z_borough").alias("borough"), "trips", "total_revenue"
    ).orderBy(F.col("total_revenue").desc_nulls_last(), F.col("location_id").asc())


def top_zones_today(trips: DataFrame, zones: DataFrame, as_of: str | datetime, n: int = 10) -> DataFrame:
    """The ``n`` pickup zones with the most revenue on the calendar day of ``as_of``."""
    day = parse_time(as_of).date()
    start = datetime.combine(day, datetime.min.time())
    return _top_zones(pickups_between(trips, start, start + timedelta(days=1)), zones, n)


def top_zones_by_revenue(trips: DataFrame, zones: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` pickup zones with the most revenue over all input."""
    return _top_zones(trips, zones, n)


def fare_vs_distance_sample(trips: DataFrame, payment_types: DataFrame, fraction: float = 0.01) -> DataFrame:
    """Scatter points: a repeatable sample of trips with distance, fare and payment name."""
    sample = trips.where(in_sample("trip_id", fraction)).select("trip_id", "trip_distance", "fare_amount", "payment_type")
    named = payment_names(sample, payment_types, seeded=True, unmatched=UNMATCHED)
    return named.select("trip_id", "trip_distance", "fare_amount", "payment_type_name")


def fare_vs_duration_sample(trips: DataFrame, fraction: float = 0.01) -> DataFrame:
    """Scatter points: the same repeatable sample of trips with duration and fare."""
    return trips.where(in_sample("trip_id", fraction)).select("trip_id", "trip_duration_minutes", "fare_amount")


def target_gauges(
    trips: DataFrame,
    revenue_target: float = 25.0,
    on_time_minutes: int = 30,
    tip_target: float = 15.0,
    on_time_target: float = 90.0,
) -> DataFrame:
    """Three gauges of actual against target: tip percentage, revenue per trip, on-time rate.

    The data has no scheduled arrival, so a trip is on time when its duration is at most
    ``on_time_minutes``; ``on_time_target`` is the percentage of trips that should be.
    """
    money = T.DecimalType(10, 2)
    per_trip = F.round(
        F.try_divide(F.sum("total_amount").cast(T.DecimalType(22, 2)), row_count().cast(T.DecimalType(20, 0))), 2
    )
    with_duration = F.count("trip_duration_minutes")
    on_time = percent_of(count_where(F.col("trip_duration_minutes") <= on_time_minutes), with_duration)
    actuals = trips.agg(
        ratio_of_means("tip_amount", "fare_amount").cast(money).alias("tip_percentage"),
        per_trip.cast(money).alias("revenue_per_trip"),
        on_time.cast(money).alias("on_time_rate"),
    )
    long = actuals.unpivot([], ["tip_percentage", "revenue_per_trip", "on_time_rate"], "metric", "actual")
    targets = {"tip_percentage": tip_target, "revenue_per_trip": revenue_target, "on_time_rate": on_time_target}
    target = F.lit(None).cast(money)
    for name, value in targets.items():
        target = F.when(F.col("metric") == name, F.lit(str(value)).cast(money)).otherwise(target)
    return long.select(
        "metric",
        F.col("actual").cast(money).alias("actual"),
        target.alias("target"),
        (F.col("actual") >= target).alias("met"),
    )


def zone_trip_counts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Every lookup zone with its pickup count, 0 for zones without trips."""
    counts = (
        trips.where(F.col("pickup_location_id").isNotNull())
        .groupBy(F.col("pickup_location_id").alias("location_id"))
        .agg(row_count().alias("trips"))
    )
    return zones.select("location_id", "zone", "borough").join(counts, "location_id", "left").select(
        "location_id", "zone", "borough", F.coalesce(F.col("trips"), F.lit(0)).cast("long").alias("trips")
    )


def hour_weekday_matrix(trips: DataFrame) -> DataFrame:
    """Trip counts with one row per pickup hour and one column per weekday (Sunday first)."""
    dow = F.dayofweek(F.to_date("pickup_datetime"))
    cells = [count_where(dow == i + 1).alias(name) for i, name in enumerate(WEEKDAYS)]
    return (
        trips.where(F.col("pickup_datetime").isNotNull())
        .groupBy(trip_hour().alias("hour"))
        .agg(*cells)
        .orderBy("hour")
    )


def hourly_revenue_trend(trips: DataFrame) -> DataFrame:
    """Revenue per pickup date and hour, in time order."""
    return (
        trips.groupBy(trip_date().alias("trip_date"), trip_hour().alias("trip_hour"))
        .agg(F.sum("total_amount").cast(schemas.REVENUE).alias("total_revenue"))
        .orderBy("trip_date", "trip_hour")
    )


def fare_tip_by_hour(trips: DataFrame) -> DataFrame:
    """Mean fare and mean tip per pickup hour over all input."""
    return (
        trips.where(F.col("pickup_datetime").isNotNull())
        .groupBy(trip_hour().alias("hour"))
        .agg(mean_of("fare_amount").alias("avg_fare"), mean_of("tip_amount").alias("avg_tip"))
        .orderBy("hour")
    )


def payment_share(trips: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Each payment name's share of all trips."""
    named = payment_names(trips, payment_types, seeded=True, unmatched=UNMATCHED)
    counts = named.groupBy("payment_type_name").agg(row_count().alias("trips"))
    everything = F.sum("trips").over(Window.partitionBy())
    return counts.select("payment_type_name", "trips", percent_of(F.col("trips"), everything).cast(T.DecimalType(10, 2)).alias("share_pct"))


def tip_pct_by_payment(trips: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Tip percentage (mean tip over mean fare) per payment name."""
    named = payment_names(trips, payment_types, seeded=True, unmatched=UNMATCHED)
    return named.groupBy("payment_type_name").agg(ratio_of_means("tip_amount", "fare_amount").alias("tip_percentage"))


def monthly_payment_shift(trips: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Per pickup month and payment name: trips, share of the month, and the change of that share
    from the immediately preceding calendar month (NULL when that month has no such row)."""
    named = payment_names(trips.where(F.col("pickup_datetime").isNotNull()), payment_types, seeded=True, unmatched=UNMATCHED)
    counts = named.groupBy(
        month_ordinal("pickup_datetime").alias("__m"), "payment_type_name"
    ).agg(row_count().alias("trips"))
    in_month = F.sum("trips").over(Window.partitionBy("__m"))
    exact = (F.col("trips").cast(T.DecimalType(20, 0)) * F.lit(100)).cast(T.DecimalType(22, 0))
    shares = counts.select("*", F.try_divide(exact, in_month.cast(T.DecimalType(20, 0))).cast(T.DecimalType(38, 18)).alias("__share"))
    by_name = Window.partitionBy("payment_type_name").orderBy("__m")
    prev_m = F.lag("__m").over(by_name)
    prev_share = F.lag("__share").over(by_name)
    change = F.when(prev_m == F.col("__m") - 1, F.col("__share") - prev_share)
    return shares.select(
        F.format_string("%04d-%02d", F.floor(F.col("__m") / 12).cast("int"), (F.col("__m") % 12 + 1).cast("int")).alias("year_month"),
        "payment_type_name",
        "trips",
        F.round(F.col("__share"), 2).cast(T.DecimalType(10, 2)).alias("share_pct"),
        F.round(change, 2).cast(T.DecimalType(10, 2)).alias("share_change"),
    )


def dashboard_tiles(trips: DataFrame, zones: DataFrame, payment_types: DataFrame, as_of: str | datetime) -> dict[str, DataFrame]:
    """The dataset of every dashboard tile by name, all from the same trips and point in time."""
    return {
        "kpi_cards": kpi_cards(trips, as_of),
        "daily_volume_by_payment": daily_volume_by_payment(trips, payment_types, as_of),
        "top_zones_today": top_zones_today(trips, zones, as_of),
        "fare_vs_distance_sample": fare_vs_distance_sample(trips, payment_types),
        "fare_vs_duration_sample": fare_vs_duration_sample(trips),
        "target_gauges": target_gauges(trips),
        "zone_trip_counts": zone_trip_counts(trips, zones),
        "top_zones_by_revenue": top_zones_by_revenue(trips, zones),
        "hour_weekday_matrix": hour_weekday_matrix(trips),
        "hourly_revenue_trend": hourly_revenue_trend(trips),
        "fare_tip_by_hour": fare_tip_by_hour(trips),
        "payment_share": payment_share(trips, payment_types),
        "tip_pct_by_payment": tip_pct_by_payment(trips, payment_types),
        "monthly_payment_shift": monthly_payment_shift(trips, payment_types),
    }
