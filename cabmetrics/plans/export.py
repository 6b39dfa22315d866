"""Copy trips or a rollup into a relational serving database for dashboard tools.

Spark's JDBC writer sends batched inserts from every task in parallel; ``partitions`` caps how
many connections the database sees at once. ``replace`` truncates the target table and refills it
(keeping its definition and indexes); ``append`` adds rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

DEFAULT_BATCH_SIZE = 5_000


def export_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    batch_size: int = DEFAULT_BATCH_SIZE,
    partitions: int | None = 8,
    properties: dict[str, str] | None = None,
) -> None:
    """Write ``df`` to ``table`` at the JDBC ``url`` in batches of ``batch_size`` rows.

    ``mode`` is ``append`` or ``replace``. The JDBC driver for the database must be on the
    cluster's class path; credentials go in ``properties`` (``user``, ``password``, ``driver``).
    """
    if mode not in ("append", "replace"):
        raise ValueError(f"mode must be append or replace, got {mode!r}")
    out = df.coalesce(partitions) if partitions else df
    writer = out.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    if mode == "replace":
        writer = writer.mode("overwrite").option("truncate", "true")
    else:
        writer = writer.mode("append")
    writer.save()
