"""Grouping keys and time-window predicates shared by reports, rollups and dashboards."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmetrics.functions.dates import first_midnight_at_or_after, ntz, parse_time, weekday_name, year_month

PICKUP = "pickup_datetime"


def trip_date() -> Column:
    return F.to_date(F.col(PICKUP))


def trip_hour() -> Column:
    return F.hour(F.col(PICKUP))


def day_name() -> Column:
    return weekday_name(F.to_date(F.col(PICKUP)))


def pickup_year_month() -> Column:
    return year_month(F.col(PICKUP))


def _month_prune(trips: DataFrame, lo: datetime | None, hi: datetime | None) -> Column | None:
    """A ``pickup_month`` range implied by a pickup range, for partition pruning.

    The trip table is partitioned by ``pickup_month``, the ``yyyy-MM`` of each row's pickup, and
    Spark cannot infer a partition filter from a timestamp predicate by itself.
    """
    if "pickup_month" not in trips.columns:
        return None
    cond = None
    if lo is not None:
        cond = F.col("pickup_month") >= F.lit(f"{lo.year:04d}-{lo.month:02d}")
    if hi is not None:
        upper = F.col("pickup_month") <= F.lit(f"{hi.year:04d}-{hi.month:02d}")
        cond = upper if cond is None else cond & upper
    return cond


def pickups_between(trips: DataFrame, start: datetime | None = None, end: datetime | None = None, end_inclusive: bool = False) -> DataFrame:
    """Trips whose pickup lies in ``[start, end)`` (``[start, end]`` with ``end_inclusive``).

    Either bound may be omitted. The timestamp range reaches the Parquet scan, and the implied
    ``pickup_month`` range prunes partitions.
    """
    pickup = F.col(PICKUP)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (pickup >= ntz(start))
    if end is not None:
        cond = cond & ((pickup <= ntz(end)) if end_inclusive else (pickup < ntz(end)))
    prune = _month_prune(trips, start, end)
    if prune is not None:
        cond = cond & prune
    return trips.where(cond)


def trailing_by_timestamp(trips: DataFrame, as_of: str | datetime, days: int) -> DataFrame:
    """Trips picked up at or after ``as_of - days``; no upper bound."""
    return pickups_between(trips, parse_time(as_of) - timedelta(days=days))


def trailing_by_date(trips: DataFrame, as_of: str | datetime, days: int) -> DataFrame:
    """Trips whose pickup date, taken at midnight, is at or after ``as_of - days``.

    Equivalent to a pickup at or after the first midnight not before that instant, which keeps
    the predicate a plain range on the pickup column.
    """
    return pickups_between(trips, first_midnight_at_or_after(parse_time(as_of) - timedelta(days=days)))
