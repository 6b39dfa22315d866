"""Exact means and ratios against a brute-force computation with Python fractions."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmetrics.functions import numeric

SCHEMA = T.StructType(
    [
        T.StructField("g", T.IntegerType()),
        T.StructField("a", T.DecimalType(10, 2)),
        T.StructField("b", T.DecimalType(10, 2)),
    ]
)


def _round(fr: Fraction, places: int) -> Decimal:
    q = Decimal(1).scaleb(-places)
    sign = -1 if fr < 0 else 1
    scaled = abs(fr) * 10**places
    whole = (scaled * 2 + 1) // 2
    return (Decimal(sign * int(whole)) * q).quantize(q, rounding=ROUND_HALF_UP)


def _groups(seed: int):
    rng = random.Random(seed)
    rows = []
    for g in range(300):
        n = rng.choice([1, 2, 3, 4, 7])
        for _ in range(n):
            a = Decimal(rng.randint(-500, 3000)) / 100 if rng.random() > 0.1 else None
            b = Decimal(rng.choice([0, rng.randint(1, 4000)])) / 100 if rng.random() > 0.1 else None
            rows.append((g, a, b))
    # exact ties: means ending in a half cent, ratios ending in a half unit
    rows += [(1000, Decimal("0.01"), Decimal("1.00")), (1000, Decimal("0.00"), Decimal("1.00"))]
    rows += [(1001, Decimal("0.49"), Decimal("4.00"))]
    rows += [(1002, Decimal("-0.01"), Decimal("1.00")), (1002, Decimal("0.00"), Decimal("1.00"))]
    return rows


def _expected(rows):
    by = {}
    for g, a, b in rows:
        by.setdefault(g, []).append((a, b))
    out = {}
    for g, items in by.items():
        av = [Fraction(a) for a, _ in items if a is not None]
        bv = [Fraction(b) for _, b in items if b is not None]
        mean_a = _round(sum(av) / len(av), 2) if av else None
        ratios = [Fraction(a) * 100 / Fraction(b) for a, b in items if a is not None and b is not None and b != 0]
        mor = _round(sum(ratios) / len(ratios), 1) if ratios else None
        rom = None
        if av and bv and sum(bv) != 0:
            rom = _round((sum(av) / len(av)) / (sum(bv) / len(bv)) * 100, 2)
        out[g] = (mean_a, mor, rom)
    return out


def test_exact_means_and_ratios_match_fractions(spark):
    rows = _groups(7)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = {
        r.g: (r.m, r.mor, r.rom)
        for r in df.groupBy("g")
        .agg(
            numeric.mean_of("a").alias("m"),
            numeric.mean_of_ratios("a", "b", scale=1).alias("mor"),
            numeric.ratio_of_means("a", "b").alias("rom"),
        )
        .collect()
    }
    assert got == _expected(rows)
    assert got[1000][0] == Decimal("0.01")  # 0.005 rounds away from zero
    assert got[1002][0] == Decimal("-0.01")
    assert got[1001][1] == Decimal("12.3")  # 12.25 rounds away from zero


def test_results_do_not_depend_on_partitioning(spark):
    rows = _groups(11)
    a = spark.createDataFrame(rows, SCHEMA).repartition(1)
    b = spark.createDataFrame(rows, SCHEMA).repartition(13)
    aggs = [numeric.mean_of("a").alias("m"), numeric.mean_double("a").alias("d"), numeric.ratio_of_means("a", "b").alias("r")]
    assert sorted(a.groupBy("g").agg(*aggs).collect()) == sorted(b.groupBy("g").agg(*aggs).collect())


def test_percent_of_rounds_half_away(spark):
    df = spark.createDataFrame([(1, 8), (3, 8), (0, 0)], "p long, w long")
    got = [r[0] for r in df.select(numeric.percent_of(F.col("p"), F.col("w"), 1)).collect()]
    assert got == [Decimal("12.5"), Decimal("37.5"), None]
