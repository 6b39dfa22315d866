"""Exact aggregate expressions with half-away-from-zero rounding.

Spark's ``avg`` on a decimal rounds the mean to a few extra places before any final rounding, and
on doubles the summation order changes the last bits. Reports here are rounded to 1-4 places, so a
mean is always built from an exact decimal sum and a count, divided at high precision and rounded
once (Spark rounds decimals HALF_UP, i.e. half away from zero). Decimal sums are associative, so
results do not depend on partitioning.

Decimal division keeps ``38 - integer digits`` places, so every operand is first cast to the
narrowest type that holds it; the comments give the resulting scale.

All helpers return aggregate ``Column`` objects for ``groupBy(...).agg``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _factor(factor: int) -> Column:
    return F.lit(Decimal(factor))


def exact_mean(c: str | Column) -> Column:
    """The mean of the non-NULL values as decimal(38,18); NULL when there are none."""
    # Dividing a decimal(22,2) sum by a decimal(20,0) count keeps 18 places.
    return F.try_divide(exact_sum(c), F.count(_hundredths(c)).cast(T.DecimalType(20, 0)))


def exact_sum(c: str | Column) -> Column:
    """The exact sum of an int or decimal(10,2) column as decimal(22,2); NULL without values."""
    return in_units(F.sum(_hundredths(c)))


def in_units(hundredths: Column) -> Column:
    """A whole number of hundredths as decimal(22,2)."""
    return (hundredths.cast(T.DecimalType(20, 0)) * F.lit(Decimal("0.01"))).cast(T.DecimalType(22, 2))


def mean_of(c: str | Column, scale: int = 2, precision: int = 10) -> Column:
    """Exact mean rounded half away from zero to ``scale`` places."""
    return F.round(exact_mean(c), scale).cast(T.DecimalType(precision, scale))


def mean_double(c: str | Column) -> Column:
    """Exact mean returned as the nearest double, for reports that keep means unrounded."""
    return exact_mean(c).cast(T.DoubleType())


def total_of(c: str | Column, precision: int = 20) -> Column:
    """Exact sum of a decimal(10,2) column."""
    return F.sum(_col(c)).cast(T.DecimalType(precision, 2))


def _hundredths(c: str | Column) -> Column:
    """An int or decimal(10,2) value in hundredths, as a long.

    Longs add up many times faster than wide decimals. decimal(12,2) holds every such value, and a double
    holds it closely enough for the nearest whole number of hundredths to be exact.
    """
    return F.rint(_col(c).cast(T.DecimalType(12, 2)).cast("double") * 100).cast("long")


def rounded_quotient(x: Column, q: Column, scale: int) -> Column:
    """``x / q`` rounded half away from zero to ``scale`` places, for integral decimals.

    Exact: the rounded value is ``floor((2|x| * 10^scale + |q|) / 2|q|)``, found with a decimal
    remainder, so no digit is lost however large the sums grow. NULL when ``q`` is 0 or NULL.
    """
    big = T.DecimalType(38, 0)
    a = (F.abs(x).cast(big) * _factor(2 * 10**scale)).cast(big) + F.abs(q).cast(big)
    b = (F.abs(q).cast(big) * _factor(2)).cast(big)
    whole = F.try_divide((a - a % b).cast(big), b).cast(big)
    negative = (x < 0) != (q < 0)
    signed = F.when(negative, -whole).otherwise(whole)
    value = F.try_divide(signed, _factor(10**scale))
    return F.when(q != 0, value).cast(T.DecimalType(10, scale))


def ratio_of_means(
    numerator: str | Column, denominator: str | Column, scale: int = 2, factor: int = 100
) -> Column:
    """``factor * mean(numerator) / mean(denominator)`` from exact means, rounded once.

    Equal to ``factor * (S_n * C_d) / (S_d * C_n)`` with S the sums and C the non-NULL counts,
    evaluated exactly. NULL when the denominator's mean is zero or NULL.
    """
    big = T.DecimalType(38, 0)
    x = (F.sum(_hundredths(numerator)).cast(big) * F.count(_col(denominator)).cast(big)).cast(big) * _factor(factor)
    q = (F.sum(_hundredths(denominator)).cast(big) * F.count(_col(numerator)).cast(big)).cast(big)
    return rounded_quotient(x.cast(big), q, scale)


def hundredths_sum(c: str | Column) -> Column:
    """Exact sum of an int or decimal(10,2) column in hundredths, as a long."""
    return F.sum(_hundredths(c))


def mean_from(hundredths: Column, count: Column, scale: int = 2) -> Column:
    """A mean rounded once from an aggregated sum in hundredths and a count of values."""
    big = T.DecimalType(38, 0)
    return rounded_quotient(hundredths.cast(big), (count.cast(big) * _factor(100)).cast(big), scale)


def ratio_from(
    num_hundredths: Column, num_count: Column, den_hundredths: Column, den_count: Column, scale: int = 2, factor: int = 100
) -> Column:
    """``factor * mean(numerator) / mean(denominator)`` from aggregated sums and counts."""
    big = T.DecimalType(38, 0)
    x = (num_hundredths.cast(big) * den_count.cast(big)).cast(big) * _factor(factor)
    q = (den_hundredths.cast(big) * num_count.cast(big)).cast(big)
    return rounded_quotient(x.cast(big), q, scale)


def row_ratio(numerator: str | Column, denominator: str | Column, factor: int = 100) -> Column:
    """Per-row ``factor * numerator / denominator`` at 23 places; NULL for a zero or NULL divisor."""
    num = (_col(numerator).cast(T.DecimalType(12, 2)) * _factor(factor)).cast(T.DecimalType(12, 2))
    den = _col(denominator).cast(T.DecimalType(20, 2))
    return F.try_divide(num, den)


def mean_of_ratios(
    numerator: str | Column, denominator: str | Column, scale: int = 2, factor: int = 100
) -> Column:
    """Mean of ``factor * numerator / denominator`` over rows with a non-NULL numerator and a
    nonzero, non-NULL denominator, rounded half away from zero once."""
    ratio = row_ratio(numerator, denominator, factor).cast(T.DecimalType(38, 17))
    mean = F.try_divide(F.sum(ratio), F.count(ratio).cast(T.DecimalType(20, 0)))
    return F.round(mean, scale).cast(T.DecimalType(10, scale))


def percent_of(part: Column, whole: Column, scale: int = 2) -> Column:
    """``100 * part / whole`` for two counts, exact then rounded; NULL when whole is 0."""
    num = (part.cast(T.DecimalType(20, 0)) * _factor(100)).cast(T.DecimalType(22, 0))
    return F.round(F.try_divide(num, whole.cast(T.DecimalType(20, 0))), scale)


def row_count() -> Column:
    """Number of rows, NULLs included."""
    return F.count(F.lit(1))


def count_where(condition: Column) -> Column:
    """Number of rows where the condition is true; NULL counts as false."""
    return F.count_if(F.coalesce(condition, F.lit(False)))
