"""Write paths: full, append and month-replacing loads, constraint aborts, rollup refresh and
de-duplication, on a fresh store under a temporary folder."""

from __future__ import annotations

from datetime import datetime

import pytest

from cabmetrics import schemas
from cabmetrics.functions.dates import year_month
from cabmetrics.plans.warehouse import Warehouse
from rows import  zones

NOW = "2024-07-01 02:00:00"


def _raw_file(spark, workdir, df):
    path = f"{workdir}/raw"
    df.coalesce(1).write.mode("overwrite").parquet(path)
    return path


def _content(df):
    ident = [c for c in df.columns if c not in ("trip_id", "created_at", "updated_at")]
    return sorted(tuple(r) for r in df.select(*ident).collect())


def _lookups(spark):
    return zones(spark), spark.createDataFrame([(1, "Card")], schemas.PAYMENT_TYPES)


def test_year_month_pads_early_years(spark):
    rows = spark.sql("select * from values (date'0999-05-01'), (date'2024-01-31'), (date'2024-12-01'), (null) as t(d)")
    assert [r[0] for r in rows.select(year_month("d")).collect()] == ["0999-05", "2024-01", "2024-12", None]
