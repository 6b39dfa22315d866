"""Cleaning of raw trip records into validated trip rows.

The chain is narrow (no shuffle): every step is a projection or a filter that Spark fuses into a
single whole-stage-codegen stage after the scan, and the month and positivity predicates reach
the Parquet reader as pushed filters.

Step order matters. Revenue per minute and the positivity test see the raw, unrounded and
uncapped values; amounts are rounded after the filters and capped last:

    normalize -> timestamps -> duration -> revenue per minute -> positive -> month
    -> duration range -> fill minor charges -> round -> cap

Columns that start with an underscore (such as a row's file and position) pass through every step.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmetrics import schemas
from cabmetrics.functions.dates import minutes_crossed, month_start, next_month_start, ntz

MIN_DURATION = 1
MAX_DURATION = 300
FARE_CAP = 500
TOTAL_CAP = 500
TIP_CAP = 200

_RAW_DOUBLES = ["trip_distance", *schemas.CHARGE_COLUMNS]


def _carried(df: DataFrame, keep: Iterable[str] = ()) -> list[str]:
    extra = set(keep)
    return [c for c in df.columns if c.startswith("_") or c in extra]


def _no_nan(c: str) -> Column:
    """NaN becomes NULL so that it fails every comparison, as a missing value does."""
    return F.nanvl(F.col(c), F.lit(None).cast("double"))


def normalize_columns(raw: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Keep the 16 used raw columns under their trip names; NaN becomes NULL and the passenger
    count is rounded half away from zero to an integer."""
    cols = [
        F.col("VendorID").cast("int").alias("vendor_id"),
        F.col("tpep_pickup_datetime").alias("pickup_datetime"),
        F.col("tpep_dropoff_datetime").alias("dropoff_datetime"),
        F.round(_no_nan("passenger_count"), 0).try_cast("int").alias("passenger_count"),
        _no_nan("trip_distance").alias("trip_distance"),
        F.col("PULocationID").cast("int").alias("pickup_location_id"),
        F.col("DOLocationID").cast("int").alias("dropoff_location_id"),
        F.col("payment_type").cast("int").alias("payment_type"),
        *[_no_nan(c).alias(c) for c in schemas.CHARGE_COLUMNS],
    ]
    return raw.select(*cols, *_carried(raw, keep))


def parse_timestamps(df: DataFrame) -> DataFrame:
    """Coerce both trip times to wall-clock ``TIMESTAMP_NTZ``.

    Text is parsed strictly (malformed text raises under ANSI mode rather than becoming NULL);
    zone-less timestamps pass unchanged; instants are read as wall clock in the session zone.
    """
    out = {}
    for c in ("pickup_datetime", "dropoff_datetime"):
        dtype = df.schema[c].dataType.simpleString()
        if dtype == "string":
            out[c] = F.to_timestamp_ntz(F.col(c))
        elif dtype == "timestamp":
            out[c] = F.col(c).cast("timestamp_ntz")
    return df.withColumns(out) if out else df


def derive_duration(df: DataFrame) -> DataFrame:
    """``trip_duration_minutes``: minute boundaries crossed from pickup to dropoff."""
    return df.withColumn("trip_duration_minutes", minutes_crossed("pickup_datetime", "dropoff_datetime"))


def derive_revenue_per_minute(df: DataFrame) -> DataFrame:
    """Raw fare over duration, rounded to 4 places; NULL when the duration is 0."""
    rate = F.round(F.try_divide(F.col("fare_amount"), F.col("trip_duration_minutes").cast("double")), 4)
    return df.withColumn("revenue_per_minute", rate.try_cast(schemas.RATE))


def _positive() -> Column:
    return (
        (F.col("total_amount") > 0)
        & (F.col("fare_amount") > 0)
        & (F.col("trip_distance") > 0)
        & (F.col("passenger_count") > 0)
    )


def positive_condition() -> Column:
    """Total, fare, distance and passenger count all above zero; NULL fails (never NULL)."""
    return F.coalesce(_positive(), F.lit(False))


def raw_positive_hint() -> Column:
    """A predicate on raw columns implied by :func:`positive_condition`.

    It keeps NaN rows (Spark orders NaN above every number), so it only narrows the scan: its
    comparisons reach the Parquet reader as pushed filters and skip row groups, and the exact
    test still runs after normalization. The four raw columns keep their names in trip rows.
    """
    return _positive()


def filter_positive(df: DataFrame) -> DataFrame:
    return df.where(_positive())


def _in_month(month: str | None) -> Column:
    pickup = F.col("pickup_datetime")
    if month is not None:
        return (pickup >= ntz(month_start(month))) & (pickup < ntz(next_month_start(month)))
    own = F.col("file_month")
    same = (F.year(pickup) == F.substring(own, 1, 4).cast("int")) & (
        F.month(pickup) == F.substring(own, 6, 2).cast("int")
    )
    return own.rlike(r"^\d{4}-\d{2}$") & same


def month_condition(month: str | None) -> Column:
    """Pickup in ``[month start, next month start)``; NULL pickup fails (never NULL).

    With a literal month the bounds are constants; with ``None`` each row is tested against its
    own ``file_month``.
    """
    return F.coalesce(_in_month(month), F.lit(False))


def filter_month(df: DataFrame, month: str | None) -> DataFrame:
    """Keep pickups inside the month. The literal form is a plain range on the pickup column,
    which Catalyst pushes through the renaming projection into the Parquet scan."""
    return df.where(_in_month(month))


def duration_condition(lo: int = MIN_DURATION, hi: int = MAX_DURATION) -> Column:
    return F.coalesce(F.col("trip_duration_minutes").between(lo, hi), F.lit(False))


def filter_duration(df: DataFrame, lo: int = MIN_DURATION, hi: int = MAX_DURATION) -> DataFrame:
    return df.where(F.col("trip_duration_minutes").between(lo, hi))


def fill_charges(df: DataFrame) -> DataFrame:
    """A missing minor charge means none was charged."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in schemas.MINOR_CHARGES})


def round_amounts(df: DataFrame) -> DataFrame:
    """Distance and the eight charges as decimal(10,2), rounded half away from zero."""
    return df.withColumns({c: F.col(c).try_cast(schemas.MONEY) for c in _RAW_DOUBLES})


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows without pickup time, fare or total (already implied by the filters above)."""
    return df.na.drop(subset=["pickup_datetime", "fare_amount", "total_amount"])


def cap_outliers(df: DataFrame) -> DataFrame:
    """Cap fare and total at 500 and clamp the tip to 0-200; rows are kept.

    Runs before amounts are rounded to decimals, so that one too large for the stored type is capped
    rather than lost.
    """
    fare, total, tip = F.col("fare_amount"), F.col("total_amount"), F.col("tip_amount")
    return df.withColumns(
        {
            "fare_amount": F.when(fare > FARE_CAP, F.lit(FARE_CAP)).otherwise(fare).cast(schemas.MONEY),
            "total_amount": F.when(total > TOTAL_CAP, F.lit(TOTAL_CAP)).otherwise(total).cast(schemas.MONEY),
            "tip_amount": F.when(tip < 0, F.lit(0))
            .when(tip > TIP_CAP, F.lit(TIP_CAP))
            .otherwise(tip)
            .cast(schemas.MONEY),
        }
    )


def clean_trips(raw: DataFrame, month: str | None = None, own_month: bool = False, keep_file_month: bool = False) -> DataFrame:
    """The whole cleaning chain over raw records.

    ``month`` keeps pickups inside that month only; ``own_month`` instead tests each row against
    its own ``file_month``; with neither, the month test is skipped. ``keep_file_month`` appends
    ``file_month`` as the last column. One output row per kept input row.
    """
    keep = ["file_month"] if (keep_file_month or own_month) else []
    df = normalize_columns(raw.where(raw_positive_hint()), keep)
    df = parse_timestamps(df)
    df = derive_duration(df)
    df = derive_revenue_per_minute(df)
    df = filter_positive(df)
    if month is not None:
        df = filter_month(df, month)
    elif own_month:
        df = filter_month(df, None)
    df = filter_duration(df)
    df = fill_charges(df)
    df = cap_outliers(df)
    df = round_amounts(df)
    df = drop_incomplete(df)
    tail = ["file_month"] if keep_file_month else []
    hidden = [c for c in df.columns if c.startswith("_")]
    return df.select(*schemas.CLEAN_COLUMNS, *tail, *hidden)


def clean_trip_month(raw: DataFrame, month: str) -> DataFrame:
    """Clean the records of one monthly file against that month.

    ``raw`` may hold several monthly files; only rows with ``file_month = month`` are used.
    """
    return clean_trips(raw.where(F.col("file_month") == F.lit(month)), month=month)


def clean_all_trips(raw: DataFrame) -> DataFrame:
    """Clean every record of every file without the pickup-month test; ``file_month`` is kept."""
    return clean_trips(raw, keep_file_month=True)


def clean_own_months(raw: DataFrame) -> DataFrame:
    """Clean every record against the month of its own file, keeping ``file_month``.

    Used for backfills and streams, where one scan covers many monthly files.
    """
    return clean_trips(raw, own_month=True, keep_file_month=True)


def uncleaned_trips(raw: DataFrame) -> DataFrame:
    """Raw records with trip names, amounts rounded to 2 places and duration derived, but
    nothing filtered, filled or capped: the input of the data-quality checks. An amount beyond the
    stored type's range keeps its sign and takes the type's largest value."""
    df = derive_duration(normalize_columns(raw, keep=["file_month"]))
    most = 99_999_999.99
    within = {c: F.when(F.col(c).isNotNull(), F.greatest(F.lit(-most), F.least(F.lit(most), F.col(c)))) for c in _RAW_DOUBLES}
    return round_amounts(df.withColumns(within))


REJECT_RULES = ["not_positive", "outside_month", "bad_duration", "kept"]


def cleaning_reject_counts(raw: DataFrame) -> DataFrame:
    """Per monthly file, the rows cleaning keeps and the rows each rule drops.

    Each row counts once, under the first rule it fails, in cleaning order. One aggregation
    computes all four counters per file; the small result is then unpivoted to one row per rule,
    zeros included.
    """
    df = derive_duration(normalize_columns(raw, keep=["file_month"]))
    positive = positive_condition()
    in_month = month_condition(None)
    good_duration = duration_condition()
    counts = df.groupBy("file_month").agg(
        F.count_if(~positive).alias("not_positive"),
        F.count_if(positive & ~in_month).alias("outside_month"),
        F.count_if(positive & in_month & ~good_duration).alias("bad_duration"),
        F.count_if(positive & in_month & good_duration).alias("kept"),
    )
    return counts.unpivot("file_month", REJECT_RULES, "rule", "rows").select(
        "file_month", "rule", F.col("rows").cast("long")
    )


def cleaning_reject_counts_by_zone(raw: DataFrame) -> DataFrame:
    """Per monthly file and pickup zone id (NULL is a group), the rows each rule drops and the
    rows kept, first failing rule only; zeros included. Sums over zones give
    :func:`cleaning_reject_counts`."""
    df = derive_duration(normalize_columns(raw, keep=["file_month"]))
    positive = positive_condition()
    in_month = month_condition(None)
    good_duration = duration_condition()
    counts = df.groupBy("file_month", "pickup_location_id").agg(
        F.count_if(~positive).alias("not_positive"),
        F.count_if(positive & ~in_month).alias("outside_month"),
        F.count_if(positive & in_month & ~good_duration).alias("bad_duration"),
        F.count_if(positive & in_month & good_duration).alias("kept"),
    )
    return counts.unpivot(["file_month", "pickup_location_id"], REJECT_RULES, "rule", "rows").select(
        "file_month", "pickup_location_id", "rule", F.col("rows").cast("long")
    )


def late_record_report(raw: DataFrame) -> DataFrame:
    """Per monthly file, how many pickups fall before, inside or after the file's month."""
    pickup = F.col("tpep_pickup_datetime")
    own = F.substring(F.col("file_month"), 1, 4).cast("int") * 12 + F.substring(F.col("file_month"), 6, 2).cast("int") - 1
    picked = F.year(pickup) * 12 + F.month(pickup) - 1
    return raw.groupBy("file_month").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(picked == own).alias("in_month"),
        F.count_if(picked < own).alias("before_month"),
        F.count_if(picked > own).alias("after_month"),
        F.count_if(pickup.isNull()).alias("null_pickup"),
        F.min(pickup).alias("earliest_pickup"),
        F.max(pickup).alias("latest_pickup"),
    )


BRIDGE_STEPS = ["delivered", "refunds", "not_positive", "outside_month", "bad_duration", "over_cap", "reported"]


def revenue_bridge(raw: DataFrame) -> DataFrame:
    """Per monthly file, how the delivered revenue becomes the reported revenue, step by step.

    Totals are rounded to cents first; missing ones count as 0. Refunds have a negative total, other
    dropped records stand under the first rule that they fail, ``over_cap`` is what capping cuts off, and
    ``reported`` what is left. All steps, empty ones included, come from one aggregation.
    """
    df = derive_duration(normalize_columns(raw, keep=["file_month"]))
    bounded = F.greatest(F.lit(-1e15), F.least(F.lit(1e15), F.coalesce("total_amount", F.lit(0.0))))
    df = df.withColumn("total", bounded.cast("decimal(18,2)"))
    total, cap = F.col("total"), F.lit(TOTAL_CAP).cast("decimal(18,2)")
    refund = total < 0
    positive, in_month, good_duration = positive_condition() & ~refund, month_condition(None), duration_condition()
    kept = positive & in_month & good_duration
    parts = {
        "delivered": (F.lit(True), total),
        "refunds": (refund, total),
        "not_positive": (~refund & ~positive, total),
        "outside_month": (positive & ~in_month, total),
        "bad_duration": (positive & in_month & ~good_duration, total),
        "over_cap": (kept & (total > cap), total - cap),
        "reported": (kept, F.least(total, cap)),
    }
    sums = [
        F.struct(F.count_if(holds).alias("records"), F.sum(F.when(holds, amount)).alias("amount")).alias(step)
        for step, (holds, amount) in parts.items()
    ]
    rows = F.array(*[F.struct(F.lit(step).alias("step"), F.col(f"{step}.records"), F.col(f"{step}.amount")) for step in BRIDGE_STEPS])
    return df.groupBy("file_month").agg(*sums).select("file_month", F.inline(rows)).select(
        "file_month", "step", "records", F.coalesce("amount", F.lit(0)).cast("decimal(20,2)").alias("amount")
    )
