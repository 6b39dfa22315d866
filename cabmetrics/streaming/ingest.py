"""Structured Streaming jobs over a landing folder of monthly raw trip files.

The file source records every processed file in its checkpoint, so a file is taken in exactly
once: a stopped job restarted on the same checkpoint neither loses nor repeats one, and a run with
no new file does nothing. Jobs run with ``availableNow``: they process everything that has landed
and stop, which suits a daily schedule.

Three jobs share the source:

- :func:`ingest_new_files` cleans each file against its own month into its own Parquet folder
  (the file sink commits exactly once); :func:`promote_months` then replaces those months in the
  trip table.
- :func:`scheduled_refresh` is the daily job: each micro-batch replaces the new files' months in
  the trip table, refreshes the rollups, and appends quality and run logs. It streams the files' names
  and reads each file with its own columns, so files may come just as a publisher delivers them.
- :func:`streaming_daily_revenue` keeps per-day sums in the stream's state and rewrites the small
  daily result after every micro-batch.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmetrics import schemas
from cabmetrics.functions.numeric import row_ratio
from cabmetrics.operators.cleaning import clean_own_months
from cabmetrics.operators.common import trip_date
from cabmetrics.plans.loads import replace_months
from cabmetrics.plans.refresh import refresh_rollups
from cabmetrics.plans.runs import RunRecorder, append_quality_log
from cabmetrics.plans.store import TripStore
from cabmetrics.sources.trip_files import SOURCE_FILE, list_trip_files, named_file, read_listed_files

_MONTH = re.compile(r"^\d{4}-(0[1-9]|1[0-2])$")

# Files taken per micro-batch; bounds the work and the file list a batch handles.
MAX_FILES_PER_TRIGGER = 64


def raw_file_stream(spark: SparkSession, landing: str, max_files: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Raw trip records of files as they land, oldest first, with the declared raw schema."""
    return (
        spark.readStream.schema(schemas.RAW_TRIPS)
        .option("maxFilesPerTrigger", max_files)
        .option("latestFirst", False)
        .parquet(landing)
    )


def landed_names(spark: SparkSession, landing: str) -> DataFrame:
    """The paths of files as they land, at any depth; the files are not read.

    All new names come at once: a month whose files were spread over several batches would be rebuilt in each.
    """
    return (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("recursiveFileLookup", "true")
        .load(landing)
        .select("path")
    )


def ingest_new_files(spark: SparkSession, landing: str, output: str, checkpoint: str) -> int:
    """Clean every not yet processed file against its own month into ``output``.

    ``output`` is the job's own folder (partitioned by ``file_month``), separate from the trip
    table. Returns the number of micro-batches run.
    """
    cleaned = clean_own_months(raw_file_stream(spark, landing))
    query = (
        cleaned.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .partitionBy("file_month")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return len(query.recentProgress)


def read_ingested(spark: SparkSession, output: str) -> DataFrame:
    """The committed rows of the ingest folder (the sink's log hides partial writes)."""
    schema = T.StructType([*schemas.CLEAN_TRIPS.fields, T.StructField("file_month", T.StringType(), True)])
    return spark.read.schema(schema).parquet(output)


def promote_months(store: TripStore, ingested: DataFrame, months: Sequence[str], now: str | datetime) -> int:
    """Replace complete months of the trip table with their ingested rows.

    Keys are assigned from each row's ingest file and position, so promoting the same months
    again yields the same rows and keys.
    """
    files = ingested.where(F.col("file_month").isin(list(months))).select(
        *schemas.CLEAN_COLUMNS,
        F.col("_metadata.file_path").alias(SOURCE_FILE),
        F.col("_metadata.row_index").alias("_source_row"),
    )
    return replace_months(store, files, months, now, cleaned=files)


def scheduled_refresh(
    spark: SparkSession,
    landing: str,
    store: TripStore,
    zones: DataFrame,
    payment_types: DataFrame,
    checkpoint: str,
    now: str | datetime,
) -> int:
    """The daily job: take in newly landed monthly files and, per micro-batch, replace their
    months in the trip table, refresh the rollups, and append quality and run logs.

    A new file's months are those in its name, or else in its rows; a file with neither is reported by a
    warning and skipped. These months are rebuilt from all of their files in
    the landing folder, earlier and later ones included, by a batch scan with file positions; so a
    month may come in any number of files, on any days. Replacing months is idempotent, so a
    batch replayed after a crash ends in the same state; a batch whose work finished before the
    crash is recognized by its entry in the batch ledger (``<checkpoint>-batches``, written last,
    under the id that the checkpoint holds for this query) and not run twice, so its log rows are not appended again. Returns the number of batches run.
    """
    ledger = f"{checkpoint.rstrip('/')}-batches"

    def process(batch: DataFrame, batch_id: int) -> None:
        query_id = json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]
        done = f"{ledger}/{query_id}/batch_id={batch_id}"
        if _batch_done(spark, done):
            return
        paths = sorted(r[0] for r in batch.collect())
        if not paths:
            return
        new = read_listed_files(spark, [named_file(path, landing) for path in paths])
        months = sorted(r[0] for r in new.select("file_month").distinct().collect() if _MONTH.match(r[0] or ""))

        def work(run: RunRecorder) -> None:
            raw = read_listed_files(spark, list_trip_files(spark, landing), months, with_position=True)
            cleaned = clean_own_months(raw).drop("file_month")
            run.records = replace_months(store, raw, months, now, cleaned=cleaned)
            refresh_rollups(store, zones, payment_types, months, now)
            append_quality_log(store, new)

        if months:
            RunRecorder(store, "incremental", now)(work)
        spark.createDataFrame([(p,) for p in paths], "path string").coalesce(1).write.mode("overwrite").parquet(done)

    query = (
        landed_names(spark, landing).writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return len(query.recentProgress)


def _batch_done(spark: SparkSession, path: str) -> bool:
    """Whether a micro-batch already recorded its files in the ledger."""
    try:
        spark.read.schema("path string").parquet(path).limit(1).count()
    except AnalysisException:
        return False
    return True


def streaming_daily_revenue(spark: SparkSession, landing: str, output: str, checkpoint: str) -> int:
    """Keep per-day trip and revenue sums current as monthly files stream in.

    The stream cleans each file against its own month and aggregates by pickup date; the state
    holds one row of exact decimal sums per day. After every micro-batch the complete small result
    overwrites ``output``. Read it with :func:`daily_revenue_from_sums`.
    """
    cleaned = clean_own_months(raw_file_stream(spark, landing))
    ratio = row_ratio("tip_amount", "fare_amount").cast(T.DecimalType(38, 17))
    sums = cleaned.groupBy(trip_date().alias("day")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.count("total_amount").alias("totals"),
        F.sum(ratio).alias("ratio_sum"),
        F.count(ratio).alias("ratios"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    query = (
        sums.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return len(query.recentProgress)


def daily_revenue_from_sums(sums: DataFrame) -> DataFrame:
    """The daily revenue view computed from the stream's per-day sums."""
    mean_total = F.try_divide(F.col("revenue").cast(T.DecimalType(22, 2)), F.col("totals").cast(T.DecimalType(20, 0)))
    mean_ratio = F.try_divide(F.col("ratio_sum"), F.col("ratios").cast(T.DecimalType(20, 0)))
    return sums.select(
        "day",
        F.col("trips").cast("long").alias("trips"),
        F.col("revenue").cast(schemas.REVENUE).alias("revenue"),
        F.round(mean_total, 2).cast(T.DecimalType(10, 2)).alias("avg_fare"),
        F.round(mean_ratio, 1).cast(T.DecimalType(10, 1)).alias("avg_tip_pct"),
    ).orderBy(F.col("day").asc_nulls_first())
