"""Zone and payment-type lookups.

Both are small, fixed-size dimension tables. They are checked for key uniqueness and then
broadcast (behind a row-count bound) to every join, so the skewed fact table never shuffles to
meet them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmetrics import schemas
from cabmetrics.functions.sizing import (
    MAX_BROADCAST_ROWS,
    bounded_broadcast,
    broadcast_projection,
    known_rows,
    remember_rows,
)

UNMATCHED = "Unmatched"


class KeyViolation(ValueError):
    """A lookup has a NULL or repeated key."""


def key_violations(df: DataFrame, key: str) -> tuple[int, int, int]:
    """Rows with a NULL key, rows whose key occurs more than once, and all rows (one small job)."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    row = per_key.agg(
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(F.col(key).isNotNull() & (F.col("n") > 1), F.col("n"))), F.lit(0)).alias("repeats"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
    ).first()
    return int(row["nulls"]), int(row["repeats"]), int(row["rows"])


def load_zone_lookup(zones: DataFrame) -> DataFrame:
    """The zone lookup with its declared columns and types, values exactly as stored.

    Raises :class:`KeyViolation` when a ``location_id`` is NULL or repeated, so a bad lookup
    never silently duplicates trips in a join.
    """
    typed = zones.select(*[F.col(f.name).cast(f.dataType) for f in schemas.ZONES.fields])
    nulls, repeats, rows = key_violations(typed, "location_id")
    if nulls or repeats:
        raise KeyViolation(f"zone lookup: {nulls} rows with NULL location_id, {repeats} rows with a repeated one")
    return remember_rows(typed, rows)


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read and check the zone lookup stored at ``path``."""
    return load_zone_lookup(spark.read.parquet(path))


def load_payment_lookup(payment_types: DataFrame) -> DataFrame:
    """The payment lookup with its declared types; raises :class:`KeyViolation` when a code is
    NULL or repeated."""
    typed = payment_types.select(*[F.col(f.name).cast(f.dataType) for f in schemas.PAYMENT_TYPES.fields])
    nulls, repeats, rows = key_violations(typed, "payment_type_id")
    if nulls or repeats:
        raise KeyViolation(f"payment lookup: {nulls} rows with NULL payment_type_id, {repeats} rows with a repeated one")
    return remember_rows(typed, rows)


def payment_seed(spark: SparkSession) -> DataFrame:
    """The six standard payment codes and names."""
    return spark.createDataFrame(schemas.PAYMENT_SEED, schemas.PAYMENT_TYPES)


def seed_payment_types(existing: DataFrame) -> DataFrame:
    """The stored payment lookup completed with any standard code it lacks.

    Stored rows win: a code already present keeps its stored name, spaces and case included.
    Running it on its own output changes nothing.
    """
    stored = existing.select(*[F.col(f.name).cast(f.dataType) for f in schemas.PAYMENT_TYPES.fields])
    seed = payment_seed(existing.sparkSession)
    missing = seed.join(F.broadcast(stored.select("payment_type_id")), "payment_type_id", "left_anti")
    return stored.unionByName(missing)


def zone_columns(trips: DataFrame, zones: DataFrame, id_column: str, prefix: str, unmatched: str | None = None) -> DataFrame:
    """Attach ``<prefix>zone`` and ``<prefix>borough`` looked up by ``id_column``.

    A broadcast left join keeps every trip. Missing and NULL ids get ``unmatched`` (NULL by
    default).
    """
    lookup = broadcast_projection(
        zones,
        zones.select(
            F.col("location_id").alias(f"__{prefix}id"),
            F.col("zone").alias(f"{prefix}zone"),
            F.col("borough").alias(f"{prefix}borough"),
        ),
    )
    key = f"__{prefix}id"
    joined = trips.join(lookup, F.col(id_column) == F.col(key), "left")
    if unmatched is not None:
        hit = F.col(key).isNotNull()
        joined = joined.withColumns(
            {
                f"{prefix}zone": F.when(hit, F.col(f"{prefix}zone")).otherwise(F.lit(unmatched)),
                f"{prefix}borough": F.when(hit, F.col(f"{prefix}borough")).otherwise(F.lit(unmatched)),
            }
        )
    return joined.drop(key)


def payment_names(trips: DataFrame, payment_types: DataFrame, seeded: bool = True, unmatched: str | None = UNMATCHED) -> DataFrame:
    """Attach ``payment_type_name`` for each trip's ``payment_type`` code.

    With ``seeded`` the lookup is first completed by :func:`seed_payment_types`. Codes that are
    still missing, and NULL codes, get ``unmatched`` (``None`` keeps them NULL).
    """
    lookup = seed_payment_types(payment_types) if seeded else payment_types.select("payment_type_id", "payment_type_name")
    lookup = lookup.select(F.col("payment_type_id").alias("__pt_id"), F.col("payment_type_name").alias("__pt_name"))
    stored = known_rows(payment_types)
    if stored is not None and stored + len(schemas.PAYMENT_SEED) <= MAX_BROADCAST_ROWS:
        lookup = F.broadcast(lookup)
    else:
        lookup = bounded_broadcast(lookup)
    joined = trips.join(lookup, F.col("payment_type") == F.col("__pt_id"), "left")
    name: Column = F.col("__pt_name")
    if unmatched is not None:
        name = F.when(F.col("__pt_id").isNull(), F.lit(unmatched)).otherwise(name)
    return joined.withColumn("payment_type_name", name).drop("__pt_id", "__pt_name")
