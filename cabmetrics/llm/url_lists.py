"""Which captured pages were on a filter list when they were fetched.

List entries are dated: an entry for a host holds until the next one for the same host. These
validity intervals become a timeline per captured host, on which each capture finds the entry that
was in force at its own time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabmetrics.functions.sizing import bounded_broadcast

UNLISTED = "unlisted"


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``host, verdict, valid_from, valid_to`` from dated entries ``host, verdict, dated``.

    A null verdict takes the host off the list. Of entries with one host and date, the verdict that
    sorts last counts. Entries without a host or date are ignored.
    """
    dated = entries.where("host is not null and dated is not null").groupBy(F.lower("host").alias("host"), F.col("dated").alias("valid_from"))
    after = Window.partitionBy("host").orderBy("valid_from")
    return dated.agg(F.max("verdict").alias("verdict")).withColumn("valid_to", F.lead("valid_from").over(after)).where("verdict is not null")


def host_of(url) -> F.Column:
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def judge_captures(captures: DataFrame, entries: DataFrame, url: str = "url", fetched: str = "fetched_at") -> DataFrame:
    """Add ``verdict`` and ``listed_host``: the list entry in force for each capture's host at its time.

    An entry covers its host and all hosts below it; of several in force, the most specific decides.
    Without one, without a host in the url, or without a time, the verdict is ``unlisted``. Every
    capture gives one row; columns named like the added ones are replaced.
    """
    captures = captures.drop("verdict", "listed_host").withColumn("captured host", host_of(F.col(url)))
    hosts = captures.select(F.col("captured host").alias("host")).where("host != ''").distinct()
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    covers = hosts.select("host", F.explode(above).alias("listed_host"))
    intervals = validity_intervals(entries).withColumnRenamed("host", "listed_host")
    matches = covers.join(intervals, "listed_host").checkpoint()

    changes = matches.select("host", F.explode(F.array("valid_from", "valid_to")).alias("since")).where("since is not null").distinct()
    in_force = changes.join(matches, "host").where("valid_from <= since and (valid_to is null or since < valid_to)")
    decided = in_force.groupBy("host", "since").agg(F.max_by(F.struct("verdict", "listed_host"), F.length("listed_host")).alias("entry"))
    timeline = changes.join(decided, ["host", "since"], "left")
    timeline = timeline.withColumn("until", F.lead("since").over(Window.partitionBy("host").orderBy("since"))).where("entry is not null")

    timeline = bounded_broadcast(timeline.checkpoint())
    at = F.col(fetched)
    inside = (F.col("captured host") == F.col("host")) & (at >= F.col("since")) & (F.col("until").isNull() | (at < F.col("until")))
    verdict = F.coalesce("entry.verdict", F.lit(UNLISTED))
    judged = captures.withColumnsRenamed({c: f"own {c}" for c in ("host", "since", "until", "entry") if c in captures.columns})
    judged = judged.join(timeline, inside, "left").withColumns({"verdict": verdict, "listed_host": F.col("entry.listed_host")})
    return judged.drop("host", "since", "until", "entry", "captured host").withColumnsRenamed({f"own {c}": c for c in ("host", "since", "until", "entry")})
