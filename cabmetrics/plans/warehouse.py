"""Where the tables live: a root folder holding one Parquet dataset per table.

A :class:`Warehouse` only resolves paths and reads with declared schemas; it never creates or
deletes anything. Jobs that write take explicit output paths. Scratch output of a job goes under
the shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from cabmetrics import schemas
from cabmetrics.sources.lookups import load_payment_lookup, load_zone_lookup
from cabmetrics.sources.trip_files import read_raw_trips

# Table name -> dataset name inside the root.
DEFAULT_NAMES = {
    "raw_trips": "raw_trips.parquet",
    "raw_trips_text": "raw_trips_text.parquet",
    "trips": "loaded_trips.parquet",
    "zones": "taxi_zones.parquet",
    "payment_types": "payment_types.parquet",
    "pipeline_logs": "pipeline_logs.parquet",
}


@dataclass
class Warehouse:
    """Readers for the tables under ``root``; ``names`` overrides dataset names per table."""

    spark: SparkSession
    root: str
    names: dict[str, str] = field(default_factory=dict)

    def path(self, table: str) -> str:
        name = self.names.get(table) or DEFAULT_NAMES.get(table) or table
        return name if "://" in name or name.startswith("/") else f"{self.root.rstrip('/')}/{name}"

    def raw_trips(self, with_position: bool = False) -> DataFrame:
        return read_raw_trips(self.spark, self.path("raw_trips"), with_position)

    def raw_trips_text(self) -> DataFrame:
        return self.spark.read.parquet(self.path("raw_trips_text"))

    def trips(self) -> DataFrame:
        return self.spark.read.schema(schemas.TRIPS).parquet(self.path("trips"))

    def zones(self) -> DataFrame:
        return load_zone_lookup(self.spark.read.parquet(self.path("zones")))

    def payment_types(self) -> DataFrame:
        return load_payment_lookup(self.spark.read.parquet(self.path("payment_types")))

    def pipeline_logs(self) -> DataFrame:
        return self.spark.read.schema(schemas.PIPELINE_LOG).parquet(self.path("pipeline_logs"))


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Raises when it is not configured: scratch data must never go to a machine-local folder.
    """
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for job output")
    return folder.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the shared folder for one job's output."""
    return f"{shared_folder(spark)}/cabmetrics/{name}-{uuid.uuid4().hex[:12]}"
