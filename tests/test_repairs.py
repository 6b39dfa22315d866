"""Repair of months that loads left wrong, and publication of dashboard datasets (made-up trips)."""

from __future__ import annotations
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cabmetrics import schemas
from cabmetrics.plans import publish
from rows import  zones

NOW = "2024-07-01 02:00:00"
SAME = ["pickup_month", *schemas.CLEAN_COLUMNS]


def _same(row) -> tuple:
    return tuple(row[c] for c in SAME)


def test_published_datasets_appear_together_or_not_at_all(spark, workdir):
    path = f"{workdir}/tiles"
    with pytest.raises(ValueError, match="published"):
        publish.read_tile(spark, path, "one")
    first = publish.publish_tiles(spark, path, {"one": spark.range(3), "two": spark.range(0)})
    assert sorted(map(tuple, first.collect())) == [("one", 3), ("two", 0)]
    broken = spark.range(5).select(F.raise_error(F.lit("made-up failure")).alias("id"))
    with pytest.raises(Exception, match="made-up failure"):
        publish.publish_tiles(spark, path, {"one": spark.range(9), "two": broken})
    assert publish.read_tile(spark, path, "one").count() == 3
    publish.publish_tiles(spark, path, {"one": spark.range(4), "two": spark.range(1)})
    assert (publish.read_tile(spark, path, "one").count(), publish.read_tile(spark, path, "two").count()) == (4, 1)
