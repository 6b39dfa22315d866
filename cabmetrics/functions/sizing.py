"""Size checks that guard every broadcast join, and a bound on generated code."""

from __future__ import annotations

import weakref
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest lookup or per-key summary shipped whole to every task. A zone lookup has a few
# hundred rows; per-zone statistics have one row per zone id.
MAX_BROADCAST_ROWS = 200_000

# Size of the filter that stands for more keys than may be broadcast: 64 keys' hashes share a row.
FILTER_ROWS = 1 << 17


# Row counts already established for frames in this session (for example by a lookup's key
# check), so a later broadcast decision does not count the same rows again.
_KNOWN_ROWS: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


def remember_rows(df: DataFrame, rows: int) -> DataFrame:
    """Record that ``df`` holds exactly ``rows`` rows and return it."""
    _KNOWN_ROWS[df] = rows
    return df


def known_rows(df: DataFrame) -> int | None:
    return _KNOWN_ROWS.get(df)


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """Whether ``df`` has at most ``limit`` rows, reading no more than ``limit + 1`` of them."""
    return df.limit(limit + 1).count() <= limit


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when its row count is proven to be at most ``max_rows``.

    Beyond that bound the frame is returned unhinted and Spark plans a shuffle join. Call it on
    lookups and on already aggregated summaries only; cache a summary first if it is expensive.
    """
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df


def _possible_matches(table: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """``table`` with a column ``possible``: false only where ``column`` has no equal in ``keys``.

    Every key sets one bit of a filter whose size does not depend on their number. The column has the same type in both.
    """
    place = F.pmod(F.xxhash64(column), F.lit(FILTER_ROWS * 64))
    row, bit = F.floor(place / 64), F.expr(f"shiftleft(1L, int(pmod(xxhash64(`{column}`), 64)))")
    held = keys.groupBy(row.alias("filter row")).agg(F.bit_or(bit).alias("filter bits"))
    found = table.join(F.broadcast(held), row == F.col("filter row"), "left")
    possible = F.coalesce(F.col("filter bits").bitwiseAND(bit) != 0, F.lit(False))
    return found.select(*[table[c] for c in table.columns], possible.alias("possible"))


def join_few(table: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Join a table of long rows with ``keys`` that match only some of them.

    Keys within the bound are broadcast. Beyond it a shuffle join moves only rows that may match.
    """
    if row_count_at_most(keys, MAX_BROADCAST_ROWS):
        return table.join(F.broadcast(keys), column)
    return _possible_matches(table, keys, column).where("possible").drop("possible").join(keys, column)


def drop_few(table: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Rows of ``table`` without an equal in ``keys``; rows that cannot have one are never moved."""
    if row_count_at_most(keys, MAX_BROADCAST_ROWS):
        return table.join(F.broadcast(keys), column, "left_anti").select(*table.columns)
    judged = _possible_matches(table, keys, column)
    moved = judged.where("possible").join(keys, column, "left_anti")
    return judged.where("not possible").unionByName(moved).select(*table.columns)


def broadcast_projection(source: DataFrame, projected: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``projected`` (a projection of ``source``, so no more rows) when the row count
    of ``source`` is already known to be within the bound; otherwise check ``projected``."""
    rows = known_rows(source)
    if rows is None:
        return bounded_broadcast(projected, max_rows)
    return F.broadcast(projected) if rows <= max_rows else projected


METHOD_SETTING = "spark.sql.codegen.hugeMethodLimit"
LONGEST_COMPILED = 8000  # bytes; HotSpot interprets longer methods for good


@contextmanager
def short_methods(spark: SparkSession) -> Iterator[None]:
    """Queries run inside do not use generated methods that the JVM would only interpret."""
    before = spark.conf.get(METHOD_SETTING)
    spark.conf.set(METHOD_SETTING, str(min(int(before), LONGEST_COMPILED)))
    try:
        yield
    finally:
        spark.conf.set(METHOD_SETTING, before)
