"""Reference SQL, in DuckDB's dialect, stating what each query returns over the stored tables.

Each ``<query>.sql`` file reads the tables under their own names (``raw_trips``,
``loaded_trips``, ``taxi_zones``, ``payment_types``, ``pipeline_logs``) with the query's default
parameters. The tests run it next to the Spark job and compare the results row for row. Means and
ratios are computed in exact integer arithmetic and rounded half away from zero.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of one query, by query name."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_names() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
