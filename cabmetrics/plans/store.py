"""The stored tables of a trip warehouse and how they are written.

Layout under one root folder (any Hadoop-compatible URI):

    trips/               fact table, partitioned by pickup_month
    rollups/<name>/      the six rollup tables (daily ones by trip_month, monthly by year_month)
    data_quality_logs/   append-only quality log
    pipeline_logs/       append-only run history
    trip_key_ranges/     first and last trip_id of every trip write (a few rows per load)
    tolerated_rows/      how many rows of each load broke a rule that the load tolerates
    month_repairs/       rows kept, removed and added per month by each repair

Writes only ever go through Spark's writers: whole-table overwrite, dynamic partition overwrite
(only the partitions present in the new data are replaced), or append. A month that must end
empty is overwritten with an empty frame at that partition's path, so Spark's own commit protocol
replaces it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmetrics import schemas
from cabmetrics.functions.dates import instant

# Rows per output file; keeps files a few hundred MB at most whatever a task holds.
MAX_RECORDS_PER_FILE = 5_000_000

# Rollups and logs stay small whatever the trip volume.
SMALL_TABLES = set(schemas.ROLLUP_TABLES) | {"data_quality_logs", "pipeline_logs", "zones", "payment_types"}

KEY_RANGES = "trip_key_ranges"
KEY_RANGE_SCHEMA = T.StructType(
    [
        T.StructField("first_id", T.LongType(), True),
        T.StructField("last_id", T.LongType(), True),
        T.StructField("rows", T.LongType(), True),
    ]
)

TOLERATED_ROWS = "tolerated_rows"
TOLERATED_ROWS_SCHEMA = "loaded_at timestamp, rule string, violations bigint"

MONTH_REPAIRS = "month_repairs"
REPAIRED_MONTH = "pickup_month string, kept bigint, removed bigint, added bigint"


@dataclass
class TripStore:
    spark: SparkSession
    root: str
    reserved: tuple[int, int] | None = field(default=None, repr=False)  # keys of the write at hand

    # --- paths ---------------------------------------------------------------------------

    def path(self, table: str) -> str:
        base = self.root.rstrip("/")
        if table in schemas.ROLLUP_TABLES:
            return f"{base}/rollups/{table}"
        return f"{base}/{table}"

    # --- reads ---------------------------------------------------------------------------

    def read(self, table: str) -> DataFrame:
        schema, _, partition = schemas.TABLES[table]
        if partition and partition not in schema.fieldNames():
            schema = T.StructType([*schema.fields, T.StructField(partition, T.StringType(), True)])
        return self.spark.read.schema(schema).parquet(self.path(table))

    def trips(self) -> DataFrame:
        return self.read("trips")

    # --- keys ----------------------------------------------------------------------------

    def next_trip_id(self) -> int:
        """A trip key above every key the trip table has ever held.

        Read from the key-range log that every trip write appends to, so a load does not scan
        the keys of the whole table; a table without a log (written by other tools) is scanned.
        """
        try:
            top = self.spark.read.schema(KEY_RANGE_SCHEMA).parquet(self.path(KEY_RANGES)).agg(F.max("last_id")).first()[0]
        except AnalysisException:
            top = None
        if top is None:
            return self.next_id("trips")
        return max(int(top) + 1, 1)

    def reserve_trip_ids(self, first: int | None, last: int | None, rows: int) -> None:
        """Log the keys of rows about to be written, so that no later load uses them again."""
        if rows and last is not None:
            self.spark.createDataFrame([(first, last, rows)], KEY_RANGE_SCHEMA).coalesce(1).write.mode("append").parquet(self.path(KEY_RANGES))
            self.reserved = (first, last)

    # --- tolerated violations ------------------------------------------------------------

    def record_tolerated(self, violations: dict[str, int], now: str | datetime) -> None:
        """Note how many rows of a load broke each rule that it tolerates; nothing if none did."""
        if violations:
            found = self.spark.createDataFrame(list(violations.items()), "rule string, violations bigint")
            found.select(instant(now).alias("loaded_at"), "*").coalesce(1).write.mode("append").parquet(self.path(TOLERATED_ROWS))

    def tolerated_rows(self) -> DataFrame:
        """``loaded_at``, ``rule`` and ``violations`` of every load that tolerated some rows."""
        try:
            return self.spark.read.schema(TOLERATED_ROWS_SCHEMA).parquet(self.path(TOLERATED_ROWS))
        except AnalysisException:
            return self.spark.createDataFrame([], TOLERATED_ROWS_SCHEMA)

    # --- repairs -------------------------------------------------------------------------

    def record_repairs(self, months: list[tuple[str, int, int, int]], now: str | datetime) -> None:
        """Note the rows that a repair kept, removed and added in each month."""
        found = self.spark.createDataFrame(months, REPAIRED_MONTH)
        found.select(instant(now).alias("repaired_at"), "*").coalesce(1).write.mode("append").parquet(self.path(MONTH_REPAIRS))

    def month_repairs(self) -> DataFrame:
        """``repaired_at``, ``pickup_month``, ``kept``, ``removed`` and ``added`` of every repair."""
        schema = f"repaired_at timestamp, {REPAIRED_MONTH}"
        try:
            return self.spark.read.schema(schema).parquet(self.path(MONTH_REPAIRS))
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def next_id(self, table: str, exclude_months: Iterable[str] = ()) -> int:
        """One more than the largest key of a table, ignoring the given ``pickup_month``s."""
        df = self.read(table)
        months = list(exclude_months)
        if months:
            df = df.where(~F.col("pickup_month").isin(months))
        top = df.agg(F.max(schemas.TABLES[table][1][0])).first()[0]
        return int(top or 0) + 1

    # --- writes --------------------------------------------------------------------------

    def write(self, df: DataFrame, table: str, mode: str, months: Iterable[str] | None = None) -> int:
        """Write ``df`` to a table and return the rows written (counted while writing).

        ``mode`` is ``overwrite`` (whole table), ``append``, or ``replace`` (dynamic partition
        overwrite). With ``replace``, every month in ``months`` ends holding exactly the rows of
        ``df`` for it, even when there are none.
        """
        _, _, partition = schemas.TABLES[table]
        observed = Observation(f"write_{table}")
        metrics = [F.count(F.lit(1)).alias("rows")]
        if partition:
            metrics.append(F.collect_set(F.col(partition)).alias("parts"))
        if table == "trips":
            metrics += [F.min("trip_id").alias("first_id"), F.max("trip_id").alias("last_id")]
        counted = df.observe(observed, *metrics)
        if partition == "pickup_month":
            counted = counted.sortWithinPartitions("pickup_month", "pickup_datetime")
        elif table in SMALL_TABLES:
            # Aggregated tables: a month of a daily rollup is a few thousand rows at any scale, so
            # one task per partition writes one file instead of one per task and month.
            counted = counted.repartition(partition) if partition else counted.repartition(1)
        writer = counted.write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        if partition:
            writer = writer.partitionBy(partition)
        if mode == "replace":
            writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        elif mode in ("overwrite", "append"):
            writer = writer.mode(mode).option("partitionOverwriteMode", "static")
        else:
            raise ValueError(f"unknown write mode {mode!r}")
        writer.parquet(self.path(table))
        result = observed.get
        if table == "trips" and (result.get("first_id"), result.get("last_id")) != self.reserved:
            self.reserve_trip_ids(result.get("first_id"), result.get("last_id"), result.get("rows", 0))
        if mode == "replace" and months is not None and partition:
            written = set(result.get("parts") or [])
            for month in sorted(set(months) - written):
                self.empty_partition(df, table, month)
        return int(result.get("rows", 0))

    def empty_partition(self, like: DataFrame, table: str, value: str) -> None:
        """Replace one partition of a table by an empty one."""
        _, _, partition = schemas.TABLES[table]
        empty = like.limit(0).drop(partition)
        empty.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            f"{self.path(table)}/{partition}={value}"
        )


def run_concurrently(tasks: list[Callable[[], object]], workers: int = 8) -> list[object]:
    """Run independent Spark jobs (such as writes of different tables) from several threads.

    Spark schedules jobs submitted from concurrent threads side by side, so small jobs overlap
    their stage tails. The first failure is raised after all tasks have finished.
    """
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
