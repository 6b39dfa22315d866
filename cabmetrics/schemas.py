"""Declared schemas of every table the engine reads or writes.

Each stored table has an explicit ``StructType``; readers cast to it at the boundary so that a
file which stores a column differently (int in one month, double in the next) still yields one
schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
RATE = T.DecimalType(10, 4)
REVENUE = T.DecimalType(20, 2)
ROLLUP_REVENUE = T.DecimalType(15, 2)


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw monthly trip records, as the trip-record service delivers them.
RAW_TRIPS = _struct(
    [
        ("VendorID", T.IntegerType()),
        ("tpep_pickup_datetime", T.TimestampNTZType()),
        ("tpep_dropoff_datetime", T.TimestampNTZType()),
        ("passenger_count", T.DoubleType()),
        ("trip_distance", T.DoubleType()),
        ("RatecodeID", T.DoubleType()),
        ("store_and_fwd_flag", T.StringType()),
        ("PULocationID", T.IntegerType()),
        ("DOLocationID", T.IntegerType()),
        ("payment_type", T.IntegerType()),
        ("fare_amount", T.DoubleType()),
        ("extra", T.DoubleType()),
        ("mta_tax", T.DoubleType()),
        ("tip_amount", T.DoubleType()),
        ("tolls_amount", T.DoubleType()),
        ("improvement_surcharge", T.DoubleType()),
        ("total_amount", T.DoubleType()),
        ("congestion_surcharge", T.DoubleType()),
        ("airport_fee", T.DoubleType()),
        ("file_month", T.StringType()),
    ]
)

# The eight charge columns of a trip, in stored order.
CHARGE_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "congestion_surcharge",
    "airport_fee",
    "total_amount",
]

# Minor charges whose missing value means "none charged".
MINOR_CHARGES = ["extra", "mta_tax", "tip_amount", "tolls_amount", "congestion_surcharge", "airport_fee"]

# A cleaned trip, before it receives a key and audit stamps.
CLEAN_TRIPS = _struct(
    [
        ("vendor_id", T.IntegerType()),
        ("pickup_datetime", T.TimestampNTZType()),
        ("dropoff_datetime", T.TimestampNTZType()),
        ("passenger_count", T.IntegerType()),
        ("trip_distance", MONEY),
        ("pickup_location_id", T.IntegerType()),
        ("dropoff_location_id", T.IntegerType()),
        ("payment_type", T.IntegerType()),
        ("fare_amount", MONEY),
        ("extra", MONEY),
        ("mta_tax", MONEY),
        ("tip_amount", MONEY),
        ("tolls_amount", MONEY),
        ("congestion_surcharge", MONEY),
        ("airport_fee", MONEY),
        ("total_amount", MONEY),
        ("trip_duration_minutes", T.IntegerType()),
        ("revenue_per_minute", RATE),
    ]
)
CLEAN_COLUMNS = CLEAN_TRIPS.fieldNames()

# The trip fact table, partitioned by pickup_month.
TRIPS = _struct(
    [
        ("trip_id", T.LongType()),
        ("vendor_id", T.IntegerType()),
        ("pickup_datetime", T.TimestampNTZType()),
        ("dropoff_datetime", T.TimestampNTZType()),
        ("passenger_count", T.IntegerType()),
        ("trip_distance", MONEY),
        ("rate_code_id", T.IntegerType()),
        ("store_and_fwd_flag", T.StringType()),
        ("pickup_location_id", T.IntegerType()),
        ("dropoff_location_id", T.IntegerType()),
        ("payment_type", T.IntegerType()),
        ("fare_amount", MONEY),
        ("extra", MONEY),
        ("mta_tax", MONEY),
        ("tip_amount", MONEY),
        ("tolls_amount", MONEY),
        ("total_amount", MONEY),
        ("congestion_surcharge", MONEY),
        ("airport_fee", MONEY),
        ("trip_duration_minutes", T.IntegerType()),
        ("revenue_per_minute", RATE),
        ("created_at", T.TimestampType()),
        ("updated_at", T.TimestampType()),
        ("pickup_month", T.StringType()),
    ]
)
TRIP_COLUMNS = TRIPS.fieldNames()
TRIPS_REQUIRED = [
    "trip_id",
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "payment_type",
    "fare_amount",
    "total_amount",
    "pickup_month",
]
# decimal(10,2) columns whose magnitude must stay below 10^8, and the rate below 10^6.
TRIPS_MONEY_COLUMNS = [
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
]

ZONES = _struct(
    [
        ("location_id", T.IntegerType()),
        ("borough", T.StringType()),
        ("zone", T.StringType()),
        ("service_zone", T.StringType()),
    ]
)

PAYMENT_TYPES = _struct([("payment_type_id", T.IntegerType()), ("payment_type_name", T.StringType())])

# The standard payment codes and names a payment lookup must hold.
PAYMENT_SEED = [
    (1, "Credit card"),
    (2, "Cash"),
    (3, "No charge"),
    (4, "Dispute"),
    (5, "Unknown"),
    (6, "Voided trip"),
]

# Fixed labels of the payment split view, which differ from the lookup for codes 5 and 6.
PAYMENT_VIEW_LABELS = [
    (1, "Credit card"),
    (2, "Cash"),
    (3, "No charge"),
    (4, "Dispute"),
    (5, "App or digital"),
]

QUALITY_LOG = _struct(
    [
        ("log_id", T.LongType()),
        ("check_date", T.DateType()),
        ("table_name", T.StringType()),
        ("total_records", T.LongType()),
        ("invalid_fares", T.IntegerType()),
        ("invalid_tips", T.IntegerType()),
        ("invalid_duration", T.IntegerType()),
        ("null_zones", T.IntegerType()),
        ("status", T.StringType()),
    ]
)

PIPELINE_LOG = _struct(
    [
        ("log_id", T.LongType()),
        ("execution_date", T.TimestampNTZType()),
        ("pipeline_mode", T.StringType()),
        ("records_loaded", T.LongType()),
        ("execution_time_seconds", T.IntegerType()),
        ("status", T.StringType()),
        ("error_message", T.StringType()),
    ]
)

DAILY_ZONE_METRICS = _struct(
    [
        ("trip_date", T.DateType()),
        ("pickup_location_id", T.IntegerType()),
        ("zone_name", T.StringType()),
        ("borough", T.StringType()),
        ("total_trips", T.LongType()),
        ("days_active", T.IntegerType()),
        ("avg_distance", MONEY),
        ("avg_duration_minutes", MONEY),
        ("avg_fare", MONEY),
        ("avg_tip", MONEY),
        ("total_revenue", ROLLUP_REVENUE),
        ("revenue_per_trip", MONEY),
        ("avg_passengers", MONEY),
        ("max_fare", MONEY),
        ("min_fare", MONEY),
        ("credit_card_trips", T.LongType()),
        ("cash_trips", T.LongType()),
        ("last_updated", T.TimestampType()),
    ]
)

HOURLY_TRENDS = _struct(
    [
        ("trip_date", T.DateType()),
        ("trip_hour", T.IntegerType()),
        ("day_name", T.StringType()),
        ("day_of_week", T.IntegerType()),
        ("trip_volume", T.LongType()),
        ("avg_distance", MONEY),
        ("avg_duration_minutes", MONEY),
        ("avg_fare", MONEY),
        ("avg_tip", MONEY),
        ("total_revenue", ROLLUP_REVENUE),
        ("avg_passengers", MONEY),
        ("unique_zones", T.IntegerType()),
        ("avg_tip_percentage", MONEY),
        ("last_updated", T.TimestampType()),
    ]
)

PAYMENT_ANALYSIS = _struct(
    [
        ("trip_date", T.DateType()),
        ("payment_type_name", T.StringType()),
        ("transaction_count", T.LongType()),
        ("avg_fare", MONEY),
        ("avg_tip", MONEY),
        ("tip_percentage", MONEY),
        ("total_revenue", ROLLUP_REVENUE),
        ("avg_total_amount", MONEY),
        ("max_tip", MONEY),
        ("min_tip", MONEY),
        ("last_updated", T.TimestampType()),
    ]
)

ROUTE_EFFICIENCY = _struct(
    [
        ("pickup_zone", T.StringType()),
        ("dropoff_zone", T.StringType()),
        ("pickup_borough", T.StringType()),
        ("dropoff_borough", T.StringType()),
        ("route_frequency", T.LongType()),
        ("avg_distance", MONEY),
        ("avg_duration_minutes", MONEY),
        ("avg_fare", MONEY),
        ("avg_tip", MONEY),
        ("revenue_per_minute", RATE),
        ("total_route_revenue", ROLLUP_REVENUE),
        ("days_active", T.IntegerType()),
        ("last_updated", T.TimestampType()),
    ]
)

ZONE_HEATMAP = _struct(
    [
        ("location_id", T.IntegerType()),
        ("zone", T.StringType()),
        ("borough", T.StringType()),
        ("total_trips", T.LongType()),
        ("avg_fare", MONEY),
        ("total_revenue", ROLLUP_REVENUE),
        ("avg_tip", MONEY),
        ("days_active", T.IntegerType()),
        ("max_fare", MONEY),
        ("min_fare", MONEY),
        ("last_updated", T.TimestampType()),
    ]
)

MONTHLY_METRICS = _struct(
    [
        ("year", T.IntegerType()),
        ("month", T.IntegerType()),
        ("year_month", T.StringType()),
        ("trip_volume", T.LongType()),
        ("days_in_month", T.IntegerType()),
        ("avg_distance", MONEY),
        ("avg_duration", MONEY),
        ("total_revenue", ROLLUP_REVENUE),
        ("avg_fare", MONEY),
        ("avg_tip", MONEY),
        ("avg_passengers", MONEY),
        ("credit_card_pct", T.LongType()),
        ("cash_pct", T.LongType()),
        ("last_updated", T.TimestampType()),
    ]
)

# Every stored table: schema, key columns and partition column (None when unpartitioned).
TABLES: dict[str, tuple[T.StructType, list[str], str | None]] = {
    "trips": (TRIPS, ["trip_id"], "pickup_month"),
    "zones": (ZONES, ["location_id"], None),
    "payment_types": (PAYMENT_TYPES, ["payment_type_id"], None),
    "data_quality_logs": (QUALITY_LOG, ["log_id"], None),
    "pipeline_logs": (PIPELINE_LOG, ["log_id"], None),
    "daily_zone_metrics": (DAILY_ZONE_METRICS, ["trip_date", "pickup_location_id"], "trip_month"),
    "hourly_trends": (HOURLY_TRENDS, ["trip_date", "trip_hour"], "trip_month"),
    "payment_analysis": (PAYMENT_ANALYSIS, ["trip_date", "payment_type_name"], "trip_month"),
    "route_efficiency": (ROUTE_EFFICIENCY, ["pickup_zone", "dropoff_zone"], None),
    "zone_heatmap": (ZONE_HEATMAP, ["location_id"], None),
    "monthly_metrics": (MONTHLY_METRICS, ["year", "month"], "year_month"),
}

ROLLUP_TABLES = [
    "daily_zone_metrics",
    "hourly_trends",
    "payment_analysis",
    "route_efficiency",
    "zone_heatmap",
    "monthly_metrics",
]
MONTHLY_ROLLUPS = ["daily_zone_metrics", "hourly_trends", "payment_analysis", "monthly_metrics"]
