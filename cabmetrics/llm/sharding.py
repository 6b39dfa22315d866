"""Shards of bounded size by extendible hashing.

Every row has a code of hash bits, and a directory maps code prefixes to shards. All rows start in
one shard; a shard larger than the limit is split on its next bit, and no other shard moves. The
directory comes from one histogram over code prefixes, refined only where a prefix is still too
large, so that rows are never moved to find it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmetrics.functions.sizing import bounded_broadcast

SPARE_BITS = 3
MORE_BITS = 8
CODE_BITS = 128


def row_code(key: list[str]) -> Column:
    """Hash bits of the key as text, followed by bits that tell rows of one key apart."""
    bits = lambda c: F.lpad(F.bin(c), 64, "0")
    return F.concat(bits(F.xxhash64(*key)), bits(F.xxhash64(F.monotonically_increasing_id())))


def assign_shards(table: DataFrame, limit_bytes: int, key: list[str], size: Column) -> DataFrame:
    """Add ``shard``, the code prefix of the row's shard after an ``s``, and ``shard_bytes``, its size.

    The sizes of a shard's rows sum to ``limit_bytes`` at most, unless it holds a single larger row.
    Rows of one key stay together while they fit a shard; a key that is larger is split by row. Null
    keys and sizes are allowed, the latter count as 0. Columns named like the added ones are
    replaced. Reading ``table`` twice must give the same rows in the same order, as files do.
    """
    table = table.drop("shard", "shard_bytes").withColumns({"row code": row_code(key), "row bytes": F.coalesce(size, F.lit(0)).cast("long")})
    total = table.agg(F.sum("row bytes")).first()[0] or 0
    bits = min(CODE_BITS, SPARE_BITS + max(0, math.ceil(math.log2(max(1, total / limit_bytes)))))
    levels, rows, known = [], table.select("row code", "row bytes"), 0
    while True:
        cells = rows.groupBy(F.substring("row code", 1, bits).alias("cell")).agg(F.sum("row bytes").alias("bytes"), F.count("*").alias("rows"))
        directory = _directory(cells.checkpoint(), known, bits, limit_bytes).checkpoint()
        levels.append((bits, directory.where("shard is not null")))
        large = directory.where("shard is null").select("cell")
        if large.isEmpty():
            break
        rows = rows.join(bounded_broadcast(large), F.substring("row code", 1, bits) == F.col("cell"), "left_semi")
        known, bits = bits + 1, min(CODE_BITS, bits + MORE_BITS)
    for i, (depth, directory) in enumerate(levels):
        found = bounded_broadcast(directory.select(F.col("cell").alias(f"cell {i}"), F.struct("shard", "shard_bytes").alias(f"found {i}")))
        table = table.join(found, F.substring("row code", 1, depth) == F.col(f"cell {i}"), "left")
    found = F.coalesce(*[F.col(f"found {i}") for i in range(len(levels))])
    used = [name for i in range(len(levels)) for name in (f"cell {i}", f"found {i}")]
    return table.withColumns({"shard": found["shard"], "shard_bytes": found["shard_bytes"]}).drop("row code", "row bytes", *used)


def _directory(cells: DataFrame, low: int, high: int, limit: int) -> DataFrame:
    """For each cell the shortest prefix of ``low`` to ``high`` bits that fits, or null."""
    deep = cells.withColumn("depth", F.explode(F.sequence(F.lit(low), F.lit(high))))
    deep = deep.withColumn("prefix", F.expr("substring(cell, 1, depth)"))
    sums = deep.groupBy("prefix").agg(F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("shard_rows"))
    fits = sums.where((F.col("shard_bytes") <= limit) | (F.col("shard_rows") == 1) | (F.length("prefix") == CODE_BITS))
    best = deep.select("cell", "prefix").join(fits, "prefix").groupBy("cell").agg(F.min_by(F.struct("prefix", "shard_bytes"), F.length("prefix")).alias("best"))
    return cells.join(best, "cell", "left").select("cell", F.concat(F.lit("s"), "best.prefix").alias("shard"), "best.shard_bytes")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard as one folder of Parquet files under a new ``path``."""
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)
