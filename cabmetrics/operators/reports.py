"""Report views and analyst reports over the trip fact table.

Every report is one partial-then-final hash aggregation: the partial aggregate runs map-side, so
only one row per group and task is shuffled, whatever the skew of pickup zones. Lookups join by
broadcast. Results are small (dates, hours, zones), so sorting them is cheap; top-k reports use
``orderBy().limit()``, which Spark plans as a per-partition top-k and a final merge.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmetrics import schemas
from cabmetrics.functions.numeric import (
    row_count,
    count_where,
    mean_double,
    mean_of,
    mean_of_ratios,
    ratio_of_means,
    total_of,
)
from cabmetrics.functions.sizing import MAX_BROADCAST_ROWS, broadcast_projection, row_count_at_most
from cabmetrics.operators.cleaning import uncleaned_trips
from cabmetrics.operators.common import (
    day_name,
    pickup_year_month,
    trailing_by_date,
    trailing_by_timestamp,
    trip_date,
    trip_hour,
)
from cabmetrics.sources.lookups import zone_columns



# --- Views -------------------------------------------------------------------------------


def daily_revenue(trips: DataFrame) -> DataFrame:
    """Per pickup date: trips, revenue, mean total and mean per-trip tip percentage."""
    return (
        trips.groupBy(trip_date().alias("day"))
        .agg(
            row_count().alias("trips"),
            total_of("total_amount").alias("revenue"),
            mean_of("total_amount").alias("avg_fare"),
            mean_of_ratios("tip_amount", "fare_amount", scale=1).alias("avg_tip_pct"),
        )
        .orderBy(F.col("day").asc_nulls_first())
    )


def hourly_patterns(trips: DataFrame) -> DataFrame:
    """Per hour of day and weekday name: trips, revenue and mean duration."""
    return trips.groupBy(trip_hour().alias("hour"), day_name().alias("day_name")).agg(
        row_count().alias("trips"),
        total_of("total_amount").alias("revenue"),
        mean_of("trip_duration_minutes", scale=1).alias("avg_duration_mins"),
    )


def zone_summary(trips: DataFrame) -> DataFrame:
    """Per pickup zone id, over trips with a positive fare; busiest zones first."""
    return (
        trips.where(F.col("fare_amount") > 0)
        .groupBy(F.col("pickup_location_id").alias("zone_id"))
        .agg(
            row_count().alias("trips"),
            mean_of("total_amount").alias("avg_fare"),
            mean_of("trip_distance").alias("avg_distance_miles"),
            mean_of_ratios("tip_amount", "fare_amount", scale=1).alias("avg_tip_pct"),
            total_of("total_amount").alias("total_revenue"),
        )
        .orderBy(F.col("trips").desc(), F.col("zone_id").asc_nulls_first())
    )


def payment_label() -> F.Column:
    """The view's fixed label for a payment code; every other code and NULL are Other."""
    label = F.lit("Other")
    for code, name in reversed(schemas.PAYMENT_VIEW_LABELS):
        label = F.when(F.col("payment_type") == code, F.lit(name)).otherwise(label)
    return label


def payment_split(trips: DataFrame) -> DataFrame:
    """Per payment code: a readable label, trips, revenue and mean tip."""
    return (
        trips.groupBy("payment_type")
        .agg(
            row_count().alias("trips"),
            total_of("total_amount").alias("revenue"),
            mean_of("tip_amount").alias("avg_tip"),
        )
        .select("payment_type", payment_label().alias("payment_label"), "trips", "revenue", "avg_tip")
    )


def zone_total_stats(trips: DataFrame) -> DataFrame:
    """Per non-NULL pickup zone: mean and population standard deviation of the total."""
    total = F.col("total_amount").cast("double")
    return (
        trips.where(F.col("pickup_location_id").isNotNull() & F.col("total_amount").isNotNull())
        .groupBy(F.col("pickup_location_id").alias("__zone"))
        .agg(F.avg(total).alias("__mean"), F.stddev_pop(total).alias("__std"))
        .where(F.col("__std") > 0)
    )


def fare_anomalies(trips: DataFrame, z: float = 3.0, limit: int = 1000) -> DataFrame:
    """Trips whose total lies more than ``z`` population standard deviations from their pickup
    zone's mean, strongest first, at most ``limit`` rows.

    Zone statistics are one aggregation; once the number of zones is known to be small they are
    broadcast back to the trips, so no trip is shuffled and the busiest zone causes no skew. A
    window over zones would instead shuffle every trip onto a few hot keys.
    """
    stats = zone_total_stats(trips)
    if row_count_at_most(trips.select("pickup_location_id").distinct(), MAX_BROADCAST_ROWS):
        stats = F.broadcast(stats)
    score = F.abs(F.col("total_amount").cast("double") - F.col("__mean")) / F.col("__std")
    return (
        trips.join(stats, F.col("pickup_location_id") == F.col("__zone"), "inner")
        .where(score > F.lit(float(z)))
        .select(
            F.col("trip_id").alias("id"),
            "pickup_datetime",
            F.col("pickup_location_id").alias("zone_id"),
            F.col("total_amount").alias("fare"),
            "trip_distance",
            "payment_type",
            F.round(score, 2).alias("z_score"),
        )
        .orderBy(F.col("z_score").desc(), F.col("id").asc())
        .limit(limit)
    )


# --- Reports ------------------------------------------------------------------------------


def revenue_by_zone_hour(trips: DataFrame, zones: DataFrame, as_of: str | datetime, days: int = 7) -> DataFrame:
    """Trailing window by pickup date: per pickup zone name, date and hour, trips, mean fare and
    revenue; highest revenue first."""
    recent = zone_columns(trailing_by_date(trips, as_of, days), zones, "pickup_location_id", "pu_")
    return (
        recent.groupBy(F.col("pu_zone").alias("zone"), trip_date().alias("trip_date"), trip_hour().alias("trip_hour"))
        .agg(
            row_count().alias("trips"),
            mean_of("fare_amount").alias("avg_fare"),
            total_of("total_amount").alias("total_revenue"),
        )
        .orderBy(F.col("total_revenue").desc())
    )


def revenue_by_zone_hour_unrounded(trips: DataFrame, zones: DataFrame, as_of: str | datetime, days: int = 7) -> DataFrame:
    """:func:`revenue_by_zone_hour` with ``date`` and ``hour`` keys and an unrounded mean fare."""
    recent = zone_columns(trailing_by_date(trips, as_of, days), zones, "pickup_location_id", "pu_")
    return (
        recent.groupBy(F.col("pu_zone").alias("zone"), trip_date().alias("date"), trip_hour().alias("hour"))
        .agg(
            row_count().alias("trips"),
            mean_double("fare_amount").alias("avg_fare"),
            total_of("total_amount").alias("total_revenue"),
        )
        .orderBy(F.col("total_revenue").desc())
    )


def tips_by_payment_type(trips: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Per payment type name as stored (unknown and NULL codes form one NULL group): tipping."""
    lookup = broadcast_projection(
        payment_types, payment_types.select(F.col("payment_type_id").alias("__code"), "payment_type_name")
    )
    named = trips.join(lookup, F.col("payment_type") == F.col("__code"), "left")
    return (
        named.groupBy("payment_type_name")
        .agg(
            row_count().alias("transactions"),
            mean_of("tip_amount").alias("avg_tip"),
            ratio_of_means("tip_amount", "fare_amount").alias("tip_percentage"),
            F.max("tip_amount").cast(schemas.MONEY).alias("max_tip"),
            F.min("tip_amount").cast(schemas.MONEY).alias("min_tip"),
        )
        .orderBy(F.col("avg_tip").desc())
    )


def tips_by_payment_code(trips: DataFrame) -> DataFrame:
    """Per numeric payment code: transactions, unrounded mean tip, tip percentage, largest tip."""
    return (
        trips.groupBy("payment_type")
        .agg(
            row_count().alias("transactions"),
            mean_double("tip_amount").alias("avg_tip"),
            ratio_of_means("tip_amount", "fare_amount").alias("tip_percentage"),
            F.max("tip_amount").cast(schemas.MONEY).alias("max_tip"),
        )
        .orderBy(F.col("avg_tip").desc())
    )


def peak_hours(trips: DataFrame, as_of: str | datetime, days: int = 30) -> DataFrame:
    """Trailing window by pickup time: per hour and weekday, volume and means; busiest first."""
    recent = trailing_by_timestamp(trips, as_of, days)
    return (
        recent.groupBy(trip_hour().alias("hour"), day_name().alias("day_name"))
        .agg(
            row_count().alias("trip_volume"),
            mean_of("trip_duration_minutes").alias("avg_duration"),
            mean_of("fare_amount").alias("avg_fare"),
            mean_of("tip_amount").alias("avg_tip"),
            total_of("total_amount").alias("total_revenue"),
        )
        .orderBy(F.col("trip_volume").desc())
    )


def _named_routes(trips: DataFrame, zones: DataFrame, lo: int = 5, hi: int = 120, unmatched: str | None = None) -> DataFrame:
    routed = trips.where(F.col("trip_duration_minutes").between(lo, hi))
    routed = zone_columns(routed, zones, "pickup_location_id", "pu_", unmatched)
    return zone_columns(routed, zones, "dropoff_location_id", "do_", unmatched)


def _route_order() -> list:
    return [
        F.col("revenue_per_minute").desc(),
        F.col("route_frequency").desc(),
        F.col("pickup_zone").asc_nulls_first(),
        F.col("dropoff_zone").asc_nulls_first(),
    ]


def top_routes(trips: DataFrame, zones: DataFrame, min_trips: int = 50, limit: int = 20) -> DataFrame:
    """Among zone-name pairs with more than ``min_trips`` trips of 5-120 minutes, the ``limit``
    best by mean fare over mean duration."""
    routes = _named_routes(trips, zones)
    return (
        routes.groupBy(F.col("pu_zone").alias("pickup_zone"), F.col("do_zone").alias("dropoff_zone"))
        .agg(
            row_count().alias("route_frequency"),
            mean_of("trip_duration_minutes").alias("avg_duration_minutes"),
            mean_of("fare_amount").alias("avg_fare"),
            ratio_of_means("fare_amount", "trip_duration_minutes", factor=1).alias("revenue_per_minute"),
            total_of("total_amount").alias("total_route_revenue"),
        )
        .where(F.col("route_frequency") > min_trips)
        .orderBy(*_route_order())
        .limit(limit)
    )


def top_frequent_routes(trips: DataFrame, zones: DataFrame, min_trips: int = 100, limit: int = 20) -> DataFrame:
    """:func:`top_routes` with unrounded means, no revenue total and a higher trip minimum."""
    routes = _named_routes(trips, zones)
    return (
        routes.groupBy(F.col("pu_zone").alias("pickup_zone"), F.col("do_zone").alias("dropoff_zone"))
        .agg(
            row_count().alias("route_frequency"),
            mean_double("trip_duration_minutes").alias("avg_duration"),
            mean_double("fare_amount").alias("avg_fare"),
            ratio_of_means("fare_amount", "trip_duration_minutes", factor=1).alias("revenue_per_minute"),
        )
        .where(F.col("route_frequency") > min_trips)
        .orderBy(*_route_order())
        .limit(limit)
    )


def _quality_counts(df: DataFrame) -> list:
    return [
        count_where(F.col("fare_amount") < 0).alias("invalid_fares"),
        count_where(F.col("tip_amount") < 0).alias("invalid_tips"),
        count_where(F.col("trip_duration_minutes") <= 0).alias("invalid_duration"),
    ]


def data_quality_daily(raw: DataFrame, limit: int = 90) -> DataFrame:
    """Defect counts per pickup date of uncleaned records, for the latest ``limit`` dates."""
    df = uncleaned_trips(raw)
    return (
        df.groupBy(trip_date().alias("check_date"))
        .agg(
            row_count().alias("total_records"),
            F.count_distinct("pickup_location_id").alias("unique_zones"),
            *_quality_counts(df),
            count_where(F.col("pickup_location_id").isNull()).alias("null_pickup_zones"),
        )
        .where(F.col("check_date").isNotNull())
        .orderBy(F.col("check_date").desc())
        .limit(limit)
    )


def data_quality_history(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Defect counts for every pickup date of uncleaned records, counting distinct zone names."""
    df = zone_columns(uncleaned_trips(raw), zones, "pickup_location_id", "pu_")
    return (
        df.groupBy(trip_date().alias("date"))
        .agg(
            row_count().alias("total_records"),
            F.count_distinct("pu_zone").alias("unique_zones"),
            *_quality_counts(df),
        )
        .orderBy(F.col("date").desc_nulls_last())
    )


def borough_comparison(trips: DataFrame, zones: DataFrame, as_of: str | datetime, days: int = 30) -> DataFrame:
    """Trailing window by pickup date: per pickup borough and date, volume, means and revenue."""
    recent = zone_columns(trailing_by_date(trips, as_of, days), zones, "pickup_location_id", "pu_")
    return (
        recent.groupBy(F.col("pu_borough").alias("borough"), trip_date().alias("trip_date"))
        .agg(
            row_count().alias("trip_count"),
            mean_of("fare_amount").alias("avg_fare"),
            mean_of("tip_amount").alias("avg_tip"),
            total_of("total_amount").alias("total_revenue"),
            mean_of("trip_duration_minutes").alias("avg_duration"),
            mean_of("passenger_count").alias("avg_passengers"),
        )
        .orderBy(F.col("total_revenue").desc())
    )


def distance_buckets(trips: DataFrame) -> DataFrame:
    """Per trip distance rounded to a tenth of a mile, over positive distances; ascending."""
    bucket = F.round(F.col("trip_distance").cast(schemas.MONEY), 1).cast(T.DecimalType(10, 1))
    return (
        trips.where(F.col("trip_distance") > 0)
        .groupBy(bucket.alias("distance_bucket"))
        .agg(
            row_count().alias("trip_count"),
            mean_of("fare_amount").alias("avg_fare"),
            mean_of("tip_amount").alias("avg_tip"),
            mean_of("trip_duration_minutes").alias("avg_duration"),
            total_of("total_amount").alias("total_revenue"),
            mean_of("passenger_count").alias("avg_passengers"),
        )
        .orderBy("distance_bucket")
    )


def monthly_trend(trips: DataFrame) -> DataFrame:
    """Per pickup month, newest first: volume, revenue and means."""
    return (
        trips.groupBy(pickup_year_month().alias("year_month"))
        .agg(
            row_count().alias("trip_volume"),
            total_of("total_amount").alias("monthly_revenue"),
            mean_of("fare_amount").alias("avg_fare"),
            mean_of("tip_amount").alias("avg_tip"),
            mean_of("passenger_count").alias("avg_passengers"),
            mean_of("trip_distance").alias("avg_distance"),
        )
        .orderBy(F.col("year_month").desc_nulls_last())
    )


def hour_of_day_profile(trips: DataFrame) -> DataFrame:
    """Per pickup hour over all history: volume and unrounded mean duration, fare and tip."""
    return (
        trips.groupBy(trip_hour().alias("hour"))
        .agg(
            row_count().alias("trip_volume"),
            mean_double("trip_duration_minutes").alias("avg_duration"),
            mean_double("fare_amount").alias("avg_fare"),
            mean_double("tip_amount").alias("avg_tip"),
        )
        .where(F.col("hour").isNotNull())
        .orderBy("hour")
    )


def zone_flow_balance(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per zone and hour of day, trips that start there, trips that end there, and the difference.

    One scan counts each trip in both roles. Missing zones form a group of their own, without a name.
    """

    def role(kind: str) -> Column:
        return F.struct(
            F.col(f"{kind}_location_id").alias("location_id"),
            F.hour(f"{kind}_datetime").alias("hour"),
            F.lit(int(kind == "pickup")).alias("pickup"),
        )

    ends = trips.select(F.inline(F.array(role("pickup"), role("dropoff"))))
    counts = ends.groupBy("location_id", "hour").agg(F.sum("pickup").alias("pickups"), F.count("*").alias("both"))
    dropoffs = F.col("both") - F.col("pickups")
    return zone_columns(counts, zones, "location_id", "").select(
        "location_id", "hour", "zone", "borough", "pickups", dropoffs.alias("dropoffs"), (dropoffs - F.col("pickups")).alias("net_arrivals")
    )
