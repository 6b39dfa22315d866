"""Readers for raw monthly trip records stored as Parquet.

Two kinds of data are read. :func:`read_raw_trips` scans a dataset whose rows carry ``file_month`` (the
``yyyy-MM`` of the monthly file they came in) and whose columns have the declared types. Everything
that takes files as a publisher delivers them goes through :func:`read_trip_files`: there the month may
stand in the file's name only, and column types, names' case and order may differ between files.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Collection
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmetrics import schemas
from cabmetrics.functions.dates import month_range, parse_month

# Hidden columns that locate a raw row in its file; they give trip keys their order.
SOURCE_FILE = "_source_file"
SOURCE_ROW = "_source_row"

# A month inside a name, such as trips_2024-03.parquet, but not digits of a longer number or a UUID.
_NAMED_MONTH = re.compile(r"(?<!\d)(\d{4}-(?:0[1-9]|1[0-2]))(?!\d|[0-9a-f]{2})")
_SCHEME = re.compile(r"^[A-Za-z][\w+.-]*:(//[^/]*)?")


def _position() -> list:
    return [F.col("_metadata.file_path").alias(SOURCE_FILE), F.col("_metadata.row_index").alias(SOURCE_ROW)]


def read_raw_trips(spark: SparkSession, path: str | list[str], with_position: bool = False) -> DataFrame:
    """Scan raw trip records with the declared raw schema.

    With ``with_position`` the frame also carries the file path and the row's index inside that
    file, which :func:`cabmetrics.operators.integrity.assign_trip_ids` turns into ordered keys.
    """
    paths = [path] if isinstance(path, str) else list(path)
    df = spark.read.schema(schemas.RAW_TRIPS).parquet(*paths)
    return df.select(*schemas.RAW_TRIPS.fieldNames(), *_position()) if with_position else df


class TripFile(NamedTuple):
    """A Parquet file and the month in its name; ``None`` where the name holds none."""

    path: str
    month: str | None


def _entry(path: str, folder: str) -> str:
    """The name directly below ``folder`` of the file, or of the directory that holds it."""
    root, full = (_SCHEME.sub("", p).rstrip("/") for p in (folder, path))
    return full[len(root) + 1 :].split("/", 1)[0] if full.startswith(f"{root}/") else full.rsplit("/", 1)[-1]


def named_file(path: str, folder: str) -> TripFile:
    """The month of a file under ``folder``, from the entry directly below ``folder`` that holds it."""
    found = _NAMED_MONTH.search(_entry(path, folder))
    return TripFile(path, found and found.group(1))


def list_trip_files(spark: SparkSession, folder: str) -> list[TripFile]:
    """Every file at or below ``folder``, by path. Only the listing is read, not the files."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path")
    return [named_file(path, folder) for path in sorted(r[0] for r in files.collect())]


def _runs_of_like_types(spark: SparkSession, paths: list[str]) -> list[tuple[list[str], T.StructType]]:
    """Cut a list of files into runs that one scan can read, each with its merged columns.

    Types change seldom over the months, so halving the list where merging fails finds the runs
    with few jobs, and executors read the footers.
    """
    try:
        return [(paths, spark.read.option("mergeSchema", "true").parquet(*paths).schema)]
    except Exception:
        if len(paths) == 1:
            raise
    half = len(paths) // 2
    return _runs_of_like_types(spark, paths[:half]) + _runs_of_like_types(spark, paths[half:])


def read_listed_files(
    spark: SparkSession, files: Collection[TripFile], months: Collection[str] | None = None, with_position: bool = False
) -> DataFrame:
    """Raw trip records of the given files, in the declared columns and types.

    The month in a file's name becomes ``file_month``; files without one must carry the column
    themselves, else they are not read and a warning names them. Columns match by name in any case and
    position, missing ones are NULL and unknown ones are left out. ``months`` restricts the result;
    files named by another month are then not opened.
    """
    wanted = sorted((f for f in files if months is None or f.month is None or f.month in months), key=lambda f: (f.month or "", f.path))
    fields, extra, undated = schemas.RAW_TRIPS.fields, _position() if with_position else [], []
    hidden = [T.StructField(SOURCE_FILE, T.StringType()), T.StructField(SOURCE_ROW, T.LongType())] if with_position else []
    frames = [spark.createDataFrame([], T.StructType([*fields, *hidden]))]
    month_of = {f.path: f.month for f in wanted}
    for own in (False, True):  # files that name their month, then those whose rows do
        paths = [f.path for f in wanted if (f.month is None) == own]
        for run, stored in _runs_of_like_types(spark, paths) if paths else []:
            have = {c.lower(): F.col(f"`{c}`") for c in stored.fieldNames()}
            if own and "file_month" not in have:
                undated += run
                continue
            for month in sorted({month_of[p] for p in run}, key=str):
                scan = spark.read.schema(stored).parquet(*[p for p in run if month_of[p] == month])
                named = have if own else have | {"file_month": F.lit(month)}
                typed = [named.get(f.name.lower(), F.lit(None)).cast(f.dataType).alias(f.name) for f in fields]
                rows = scan.select(*typed, *extra)
                frames.append(rows.where(F.col("file_month").isin(list(months))) if own and months is not None else rows)
    if undated:
        warnings.warn(f"not read, no month in the name: {', '.join(p.rsplit('/', 1)[-1] for p in undated)}", stacklevel=2)
    return reduce(DataFrame.unionAll, frames[1:] or frames)


def read_trip_files(
    spark: SparkSession, path: str, months: Collection[str] | None = None, with_position: bool = False
) -> DataFrame:
    """Raw trip records of every file at or below ``path``, however they were delivered."""
    return read_listed_files(spark, list_trip_files(spark, path), months, with_position)


def read_trip_month(spark: SparkSession, path: str, month: str, with_position: bool = False) -> DataFrame:
    """The records of one month's files; files of other months are not read."""
    parse_month(month)
    return read_trip_files(spark, path, [month], with_position)


def read_trip_range(
    spark: SparkSession, path: str, start: str, end: str, with_position: bool = False
) -> DataFrame:
    """The records of every monthly file from ``start`` to ``end`` inclusive.

    Months without a file simply contribute no rows.
    """
    return read_trip_files(spark, path, month_range(start, end), with_position)


def read_delivered_files(spark: SparkSession, folder: str, with_position: bool = False) -> DataFrame:
    """Raw trip records of monthly files whose names hold the month, such as ``trips_2024-03.parquet``.

    A file without a month in its name is not read, whatever its columns, and a warning names it.
    """
    files = list_trip_files(spark, folder)
    if undated := sorted({_entry(f.path, folder) for f in files if f.month is None}):
        warnings.warn(f"not read, no month in the name: {', '.join(undated)}", stacklevel=2)
    return read_listed_files(spark, [f for f in files if f.month], with_position=with_position)
