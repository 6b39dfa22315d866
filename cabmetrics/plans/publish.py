"""Publication of dashboard datasets as one set that readers see whole or not at all.

Each run writes its datasets into a folder of its own. One small file then names that folder as the
newest edition, and Spark commits a file whole; so readers never mix editions, and a run that fails leaves
the earlier one in place. Earlier editions stay readable by their number until the folder's owner removes them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cabmetrics.plans.store import run_concurrently

EDITIONS = "edition bigint, folder string, tile string, rows bigint"


def publish_tiles(spark: SparkSession, path: str, tiles: dict[str, DataFrame]) -> DataFrame:
    """Write every dataset and show them together as the newest edition; returns ``tile`` and ``rows``.

    Datasets that share a ``trips`` table read the same files of it, listed when that table was opened.
    """
    folder = f"edition-{uuid.uuid4().hex}"

    def write(name: str) -> tuple[str, int]:
        written = Observation()
        tiles[name].observe(written, F.count(F.lit(1)).alias("rows")).write.parquet(f"{path}/{folder}/{name}")
        return name, written.get["rows"]

    counts = run_concurrently([lambda name=name: write(name) for name in tiles])
    newest = _editions(spark, path).agg(F.max("edition")).first()[0] or 0
    rows = [(newest + 1, folder, name, n) for name, n in counts]
    spark.createDataFrame(rows, EDITIONS).coalesce(1).write.mode("append").parquet(f"{path}/editions")
    return published_tiles(spark, path).select("tile", "rows")


def _editions(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(EDITIONS).parquet(f"{path}/editions")
    except AnalysisException:
        return spark.createDataFrame([], EDITIONS)


def published_tiles(spark: SparkSession, path: str) -> DataFrame:
    """The newest edition: its number, folder, and each tile with its row count."""
    editions = _editions(spark, path)
    newest = editions.agg(F.max(F.struct("edition", "folder")).alias("newest")).select("newest.*")
    return editions.join(F.broadcast(newest), ["edition", "folder"])


def read_tile(spark: SparkSession, path: str, tile: str) -> DataFrame:
    """The newest published dataset of one tile."""
    found = published_tiles(spark, path).where(F.col("tile") == tile).first()
    if found is None:
        raise ValueError(f"no dataset named {tile!r} is published in {path}")
    return spark.read.parquet(f"{path}/{found.folder}/{tile}")
