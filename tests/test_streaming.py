"""File-stream jobs: each landed monthly file is processed once across stops and restarts."""

from __future__ import annotations

from datetime import datetime

from cabmetrics import schemas
from cabmetrics.operators import cleaning, reports
from cabmetrics.streaming import ingest
from rows import raw_rows

NOW = "2024-07-01 02:00:00"


def _land(df, landing):
    df.coalesce(1).write.mode("append").parquet(landing)


def _months(spark):
    jan = raw_rows(spark, {}, {}, {"fare_amount": 0.0})
    feb = raw_rows(
        spark,
        {"file_month": "2024-02", "tpep_pickup_datetime": datetime(2024, 2, 3, 7, 0), "tpep_dropoff_datetime": datetime(2024, 2, 3, 7, 20)},
        {"file_month": "2024-02", "tpep_pickup_datetime": datetime(2024, 1, 31, 7, 0), "tpep_dropoff_datetime": datetime(2024, 1, 31, 7, 20)},
    )
    return jan, feb


def test_ingest_takes_each_file_once(spark, workdir):
    landing, out, ckpt = f"{workdir}/landing", f"{workdir}/out", f"{workdir}/ckpt"
    jan, feb = _months(spark)
    _land(jan, landing)
    ingest.ingest_new_files(spark, landing, out, ckpt)
    assert ingest.read_ingested(spark, out).count() == 2
    _land(feb, landing)
    ingest.ingest_new_files(spark, landing, out, ckpt)
    ingest.ingest_new_files(spark, landing, out, ckpt)
    got = ingest.read_ingested(spark, out)
    assert {r.file_month: r["count"] for r in got.groupBy("file_month").count().collect()} == {"2024-01": 2, "2024-02": 1}
    expected = cleaning.clean_own_months(jan.unionByName(feb))
    cols = [*schemas.CLEAN_COLUMNS, "file_month"]
    assert got.select(*cols).exceptAll(expected.select(*cols)).count() == 0


def test_streaming_daily_revenue_equals_batch(spark, workdir):
    landing, out, ckpt = f"{workdir}/landing", f"{workdir}/out", f"{workdir}/ckpt"
    jan, feb = _months(spark)
    _land(jan, landing)
    ingest.streaming_daily_revenue(spark, landing, out, ckpt)
    _land(feb, landing)
    ingest.streaming_daily_revenue(spark, landing, out, ckpt)
    ingest.streaming_daily_revenue(spark, landing, out, ckpt)
    got = ingest.daily_revenue_from_sums(spark.read.parquet(out))
    batch = reports.daily_revenue(cleaning.clean_own_months(jan.unionByName(feb)))
    assert sorted(got.collect()) == sorted(batch.collect())
