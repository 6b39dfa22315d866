"""Typed parsing of trip records exported as CSV text.

Every field is validated with a strict pattern before it is converted, so a line either becomes
one typed raw record or goes to quarantine whole, with the first column that failed. All work is
column expressions in one projection; nothing runs row by row in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmetrics import schemas

# Field values that mean "missing" once surrounding spaces are trimmed.
MISSING_TOKENS = ["", "NULL", "null", "NA", "N/A", "-"]

# Plain ASCII decimal numbers: optional sign, digits, at most one point.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Integers, also written with a zero fraction such as 132.0.
_INTEGER = r"^[+-]?[0-9]+(\.0*)?$"
# Accepted time layouts: yyyy-MM-dd HH:mm:ss, the same with T, and MM/dd/yyyy hh:mm:ss AM|PM.
_ISO_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})$"
_US_TIME = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) ([AaPp][Mm])$"

QUARANTINE_REASON = "bad_column"

TEXT_SCHEMA = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schemas.RAW_TRIPS.fields])


def _clean(c: str) -> Column:
    v = F.trim(F.col(c))
    return F.when(v.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(v)


def _parse_time(v: Column) -> Column:
    """A wall-clock timestamp from either accepted layout; NULL unless it is a real instant.

    The layout is checked once with a pattern; the fields are then fixed-position substrings.
    """

    def part(start: int, length: int) -> Column:
        return F.substring(v, start, length).try_cast("int")

    seconds_iso = part(18, 2).cast("decimal(8,6)")
    hour12 = part(12, 2)
    pm = F.upper(F.substring(v, 21, 2)) == "PM"
    hour24 = F.when(hour12.between(1, 12), (hour12 % 12) + F.when(pm, 12).otherwise(0))
    return F.when(
        v.rlike(_ISO_TIME),
        F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), seconds_iso),
    ).when(
        v.rlike(_US_TIME),
        F.try_make_timestamp_ntz(part(7, 4), part(1, 2), part(4, 2), hour24, part(15, 2), seconds_iso),
    )


def _parse_field(name: str, dtype: T.DataType, v: Column) -> tuple[Column, Column]:
    """Typed value and a flag that is true when the text is well formed (missing or parsed)."""
    if isinstance(dtype, T.TimestampNTZType):
        value = _parse_time(v)
    elif isinstance(dtype, T.IntegerType):
        value = F.when(v.rlike(_INTEGER), F.substring_index(v, ".", 1).try_cast("int"))
    elif isinstance(dtype, T.DoubleType):
        value = F.when(v.rlike(_DECIMAL), v.try_cast("double"))
    elif name == "store_and_fwd_flag":
        value = F.when(F.upper(v).isin("Y", "N"), F.upper(v))
    else:
        value = v
    ok = v.isNull() | value.isNotNull()
    return value, ok


def classify_text_trips(text: DataFrame) -> DataFrame:
    """Every input line with its typed fields, prefixed ``typed_``, and ``bad_column``: the first
    column that did not parse, or NULL for a well-formed line.

    Three projections: trimmed text with missing tokens as NULL, typed values, then the first
    failure. Each value is computed once, and each generated method stays small enough for the
    JVM to compile. The typed fields leave through a one-row ``inline``, so a later filter on
    ``bad_column`` stays above it instead of being pushed down and re-parsing every field.
    """
    names = schemas.RAW_TRIPS.fieldNames()
    original = TEXT_SCHEMA.fieldNames()
    cleaned = text.select(*original, *[_clean(n).alias(f"clean_{n}") for n in names])
    typed = cleaned.select(
        *original,
        *[F.col(f"clean_{n}") for n in names],
        *[
            _parse_field(f.name, f.dataType, F.col(f"clean_{f.name}"))[0].cast(f.dataType).alias(f"typed_{f.name}")
            for f in schemas.RAW_TRIPS.fields
        ],
    )
    failure = F.coalesce(
        *[F.when(F.col(f"clean_{n}").isNotNull() & F.col(f"typed_{n}").isNull(), F.lit(n)) for n in names]
    )
    fields = [*[F.col(c) for c in original], *[F.col(f"typed_{n}") for n in names], failure.alias(QUARANTINE_REASON)]
    return typed.select(F.inline(F.array(F.struct(*fields))))


def parse_text_trips(text: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split CSV text trips into typed raw records and quarantined lines.

    Returns ``(parsed, quarantine)``: ``parsed`` has the raw trip schema, one row per well-formed
    line (repeated lines stay repeated); ``quarantine`` keeps the original text fields of every
    malformed line plus ``bad_column``. Together they hold every input line exactly once.
    """
    return split_classified(classify_text_trips(text))


def split_classified(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of :func:`classify_text_trips` into typed rows and quarantined lines."""
    parsed = classified.where(F.col(QUARANTINE_REASON).isNull()).select(
        *[F.col(f"typed_{n}").alias(n) for n in schemas.RAW_TRIPS.fieldNames()]
    )
    quarantine = classified.where(F.col(QUARANTINE_REASON).isNotNull()).select(
        *TEXT_SCHEMA.fieldNames(), QUARANTINE_REASON
    )
    return parsed, quarantine


def text_parse_counts(text: DataFrame) -> DataFrame:
    """One row: how many lines parsed and how many went to quarantine, in a single pass."""
    classified = classify_text_trips(text)
    bad = F.col(QUARANTINE_REASON).isNotNull()
    return classified.agg(
        F.count_if(~bad).alias("parsed"),
        F.count_if(bad).alias("quarantined"),
    )


def read_trip_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV trip exports with a header as all-text columns, ready for :func:`parse_text_trips`."""
    return spark.read.schema(TEXT_SCHEMA).option("header", True).option("mode", "PERMISSIVE").csv(path)
