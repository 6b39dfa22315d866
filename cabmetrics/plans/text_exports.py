"""Landing of CSV text exports: typed rows to one folder, malformed lines to a quarantine."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cabmetrics.sources import text_trips


def land_text_export(text: DataFrame, parsed_out: str, quarantine_out: str, mode: str = "append") -> tuple[int, int]:
    """Parse CSV text trips once, write well-formed lines as typed raw records (by
    ``file_month``) and malformed lines with their first failing column to a quarantine.

    Returns ``(parsed, quarantined)``, counted while writing; together they equal the input lines.
    """
    classified = text_trips.classify_text_trips(text).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parsed, quarantine = text_trips.split_classified(classified)
        good, bad = Observation("parsed_lines"), Observation("quarantined_lines")
        parsed.observe(good, F.count(F.lit(1)).alias("n")).write.mode(mode).partitionBy("file_month").parquet(parsed_out)
        quarantine.observe(bad, F.count(F.lit(1)).alias("n")).write.mode(mode).parquet(quarantine_out)
        return int(good.get["n"]), int(bad.get["n"])
    finally:
        classified.unpersist()
