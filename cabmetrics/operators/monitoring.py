"""Data-quality log rows and loader run history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabmetrics import schemas
from cabmetrics.functions.dates import parse_time
from cabmetrics.functions.numeric import count_where, percent_of
from cabmetrics.operators.cleaning import uncleaned_trips
from cabmetrics.operators.common import trip_date

SUCCESS = "SUCCESS"
FAILED = "FAILED"


def quality_log(raw: DataFrame, table_name: str = "trips", first_log_id: int = 1) -> DataFrame:
    """One data-quality log row per pickup date of uncleaned records (NULL pickups form one row).

    Counts fares, tips and durations that break the rules, and NULL pickup zones; the status is
    FAILED when any count is above zero. ``log_id`` numbers the rows from ``first_log_id`` in
    date order; the numbering window runs over the per-date aggregate, one row per day.
    """
    df = uncleaned_trips(raw)
    per_day = df.groupBy(trip_date().alias("check_date")).agg(
        F.count(F.lit(1)).alias("total_records"),
        count_where(F.col("fare_amount") < 0).cast("int").alias("invalid_fares"),
        count_where(F.col("tip_amount") < 0).cast("int").alias("invalid_tips"),
        count_where(F.col("trip_duration_minutes") <= 0).cast("int").alias("invalid_duration"),
        count_where(F.col("pickup_location_id").isNull()).cast("int").alias("null_zones"),
    )
    defects = (F.col("invalid_fares") + F.col("invalid_tips") + F.col("invalid_duration") + F.col("null_zones")) > 0
    numbered = F.row_number().over(Window.orderBy(F.col("check_date").asc_nulls_first()))
    return per_day.select(
        (F.lit(first_log_id) + numbered - 1).cast("long").alias("log_id"),
        "check_date",
        F.lit(table_name).alias("table_name"),
        "total_records",
        "invalid_fares",
        "invalid_tips",
        "invalid_duration",
        "null_zones",
        F.when(defects, F.lit(FAILED)).otherwise(F.lit(SUCCESS)).alias("status"),
    )


def recent_runs(logs: DataFrame, n: int = 10) -> DataFrame:
    """The latest ``n`` loader runs, newest first, all columns unchanged."""
    return logs.orderBy(F.col("execution_date").desc(), F.col("log_id").desc()).limit(n)


def failed_runs(logs: DataFrame) -> DataFrame:
    """Every run whose status is exactly FAILED, newest first."""
    return logs.where(F.col("status") == F.lit(FAILED)).orderBy(F.col("execution_date").desc(), F.col("log_id").desc())


def run_log_row(
    spark: SparkSession,
    log_id: int,
    execution_date: str | datetime,
    mode: str,
    records_loaded: int | None,
    seconds: int | None,
    status: str,
    error_message: str | None,
) -> DataFrame:
    """A one-row frame in the run-log schema."""
    row = (log_id, parse_time(execution_date), mode, records_loaded, seconds, status, error_message)
    return spark.createDataFrame([row], schemas.PIPELINE_LOG)


def zone_lookup_issues(zones: DataFrame, trips: DataFrame) -> DataFrame:
    """Zone lookup rows whose names make zone-name reports merge or split, with the pickups each
    affects.

    Issues: ``missing_name`` (no name, so the zone's trips join the unmatched group),
    ``shared_name`` (the exact stored name belongs to several ids, so their trips merge),
    ``near_duplicate`` (another id's name equals this one ignoring case and surrounding spaces, so
    they stay apart although they look alike) and ``stray_spaces`` (leading or trailing spaces).
    Trip counts are a partial aggregation by pickup id, joined to the few flagged rows.
    """
    key = F.lower(F.trim(F.col("zone")))
    exact = Window.partitionBy("zone")
    loose = Window.partitionBy(key)
    flagged = zones.select(
        "location_id",
        "borough",
        "zone",
        F.count(F.lit(1)).over(exact).alias("__same"),
        F.count(F.lit(1)).over(loose).alias("__alike"),
    )
    named = F.col("zone").isNotNull()
    issues = F.array_compact(
        F.array(
            F.when(~named, F.lit("missing_name")),
            F.when(named & (F.col("__same") > 1), F.lit("shared_name")),
            F.when(named & (F.col("__alike") > F.col("__same")), F.lit("near_duplicate")),
            F.when(F.col("zone") != F.trim(F.col("zone")), F.lit("stray_spaces")),
        )
    )
    rows = flagged.select("location_id", "borough", "zone", F.explode(issues).alias("issue"))
    pickups = (
        trips.where(F.col("pickup_location_id").isNotNull())
        .groupBy(F.col("pickup_location_id").alias("location_id"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    return rows.join(pickups, "location_id", "left").select(
        "location_id", "borough", "zone", "issue", F.coalesce(F.col("trips"), F.lit(0)).cast("long").alias("trips")
    )


def duplicate_load_report(trips: DataFrame) -> DataFrame:
    """Per pickup month: rows, distinct trips and the extra copies repeated loads left behind.

    Two rows are the same trip when every column but the key and the audit stamps is equal (NULL
    equal to NULL). One exact aggregation on those columns (combined map-side, so a heavily
    copied trip costs one shuffled row per task) feeds a second, tiny one per month.
    """
    ident = [c for c in trips.columns if c not in ("trip_id", "created_at", "updated_at")]
    per_trip = trips.groupBy(*ident).agg(F.count(F.lit(1)).alias("__n"))
    return (
        per_trip.groupBy("pickup_month")
        .agg(
            F.sum("__n").cast("long").alias("rows"),
            F.count(F.lit(1)).alias("distinct_trips"),
            F.sum(F.col("__n") - 1).cast("long").alias("extra_copies"),
            F.count_if(F.col("__n") > 1).alias("trips_with_copies"),
        )
        .orderBy("pickup_month")
    )


RAW_PROFILE_COLUMNS = [f.name for f in schemas.RAW_TRIPS.fields if f.name != "file_month"]


def raw_null_profile(raw: DataFrame) -> DataFrame:
    """Per monthly file and raw column: records, and how many hold NULL (or NaN for numbers).

    One aggregation computes a counter per column for every file; the small result is unpivoted
    to one row per file and column.
    """
    doubles = {f.name for f in schemas.RAW_TRIPS.fields if f.dataType.simpleString() == "double"}

    def missing(c: str):
        return F.col(c).isNull() | F.isnan(F.col(c)) if c in doubles else F.col(c).isNull()

    counts = raw.groupBy("file_month").agg(
        F.count(F.lit(1)).alias("__records"),
        *[F.count_if(missing(c)).alias(c) for c in RAW_PROFILE_COLUMNS],
    )
    long = counts.unpivot(["file_month", "__records"], RAW_PROFILE_COLUMNS, "column_name", "missing")
    return long.select(
        "file_month",
        "column_name",
        F.col("__records").alias("records"),
        F.col("missing").cast("long").alias("missing"),
        percent_of(F.col("missing"), F.col("__records"), 4).cast("decimal(10,4)").alias("missing_pct"),
    )


def missed_daily_loads(logs: DataFrame) -> DataFrame:
    """Unbroken stretches of days without a successful run, days without any run included.

    Every calendar day from the first to the last logged run counts. Each stretch carries its number
    of failed runs and the message of the latest of them. The log is reduced to one row per day first, and a
    stretch is identified by the number of successful days before it.
    """
    failed = F.col("status") == FAILED
    latest = F.struct("execution_date", "log_id")
    days = logs.groupBy(F.to_date("execution_date").alias("day")).agg(
        F.coalesce(F.bool_or(F.col("status") == SUCCESS), F.lit(False)).alias("loaded"),
        F.count_if(failed).alias("failed_runs"),
        F.max(F.when(failed, latest)).alias("latest"),
        F.max_by("error_message", F.when(failed, latest)).alias("error"),
    )
    calendar = days.agg(F.min("day").alias("first"), F.max("day").alias("last")).select(F.explode(F.sequence("first", "last")).alias("day"))
    loads_before = F.count_if("loaded").over(Window.orderBy("day"))
    missed = calendar.join(days, "day", "left").withColumn("stretch", loads_before).where(~F.coalesce("loaded", F.lit(False)))
    return missed.groupBy("stretch").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count("*").cast("int").alias("days"),
        F.coalesce(F.sum("failed_runs"), F.lit(0)).alias("failed_runs"),
        F.max_by("error", "latest").alias("last_error"),
    ).drop("stretch")
