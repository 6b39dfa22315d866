"""Repeatable, partition-independent sampling keyed on a row's own identifier."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def unit_hash(key: str | Column) -> Column:
    """A value in [0, 1) fixed by the key alone: the top 53 bits of its 64-bit xxHash."""
    k = F.col(key) if isinstance(key, str) else key
    return F.shiftrightunsigned(F.xxhash64(k), 11).cast("double") / F.lit(_TWO_POW_53)


def in_sample(key: str | Column, fraction: float) -> Column:
    """True for the keys kept in a sample of the given fraction.

    The choice depends only on the key, so reruns and other partitionings keep the same rows,
    and the sample at a larger fraction contains every smaller one.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must lie in [0, 1], got {fraction}")
    return unit_hash(key) < F.lit(float(fraction))
