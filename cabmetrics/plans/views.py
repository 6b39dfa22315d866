"""Publication of the five report views for SQL users and dashboard tools."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmetrics.operators import reports

VIEWS = {
    "daily_revenue": reports.daily_revenue,
    "hourly_patterns": reports.hourly_patterns,
    "zone_summary": reports.zone_summary,
    "payment_split": reports.payment_split,
    "anomalies": reports.fare_anomalies,
}


def register_views(spark: SparkSession, trips: DataFrame) -> list[str]:
    """Register the five views over ``trips`` as session views, replacing earlier versions."""
    for name, build in VIEWS.items():
        build(trips).createOrReplaceTempView(name)
    return list(VIEWS)


def view_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per view: ``view_name`` and the rows a query of it returns now."""
    counts = [
        spark.table(n).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("view_name"), "rows") for n in names
    ]
    return reduce(DataFrame.unionByName, counts)


def register_report_views(spark: SparkSession, trips: DataFrame) -> DataFrame:
    """Publish the views and report how many rows each returns."""
    return view_row_counts(spark, register_views(spark, trips))
