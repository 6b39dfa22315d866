"""What each text filter removes, and how that depends on the order in which filters run.

Every document is reduced to the set of filters that it fails. How many documents a coalition of filters
removes, whatever their order, then follows from one count per set; so five filters need 32 counts,
and the steps of all 120 orders are differences between coalitions. Shares that do not depend on the
order are Shapley values: the weighted least-squares fit of one number per filter to the removals of
all coalitions, under the constraint that the numbers add up to what all filters remove. It is solved
in rationals, so the shares are exact.
"""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction
from functools import lru_cache
from itertools import permutations
from math import comb, factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = "\t\n\x0b\x0c\r"


def quality_filters(text: Column) -> dict[str, Column]:
    """Four filters on a text that is not null, each as the condition under which it fails.

    A: under 50 words; B: under 65 % of the words are distinct; C: over 5 % of the characters are capitals;
    D: holds a sign that is common in code and markup. Words are runs of characters other than white space.
    """
    words = F.array_remove(F.split(F.translate(text, SPACES, " " * len(SPACES)), " "), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 50,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 65,
        "C": capitals.cast("long") * 100 > F.length(text).cast("long") * 5,
        "D": text.rlike("[#$%&*|]"),
    }


def failed_filters(
    docs: DataFrame, labels: DataFrame, filters: Mapping[str, Column], part: str = "source", id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Count documents by ``part`` and ``failed``, a bit set of the filters that they fail.

    The highest bit stands for copies: texts that a document with a smaller id has too. Copies are counted per distinct text,
    part and label before they are compared, so even a text that a third of all documents share never meets in one task.
    Returns ``part, failed, documents, good, toxic``; the last two count documents labelled so.
    """
    bits = [F.when(fails, F.lit(1 << i)).otherwise(F.lit(0)) for i, fails in enumerate(filters.values())]
    whole = F.coalesce(F.col(text), F.lit(""))
    judged = docs.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        sum(bits[1:], bits[0]).alias("failed"),
        F.unhex(F.sha2(whole.cast("binary"), 256)).alias("digest"),
    )
    flags = [F.max(F.coalesce(F.col(c) == 1, F.lit(False))).alias(c) for c in ("quality", "toxic")]
    known = labels.where(F.col(id_column).isNotNull()).groupBy(F.col(id_column).alias("id")).agg(*flags)
    marked = judged.join(known, "id", "left").withColumns({c: F.coalesce(c, F.lit(False)) for c in ("quality", "toxic")})
    kind = ["digest", "part", "failed", "quality", "toxic"]
    rows = marked.groupBy("id", *kind).agg(F.count("*").alias("n"))
    first = F.min(F.when(F.col("id").isNotNull(), F.struct("id", "n"))).alias("first")
    nameless = F.sum(F.when(F.col("id").isNull(), F.col("n")).otherwise(0)).alias("nameless")
    texts = rows.groupBy(*kind).agg(F.sum("n").alias("n"), first, nameless)
    texts = texts.withColumn("smallest", F.expr("min(first.id) over (partition by digest)"))
    originals = F.col("nameless") + F.when(F.col("first.id") == F.col("smallest"), F.col("first.n")).otherwise(0)
    split = F.inline(
        F.array(
            F.struct("part", "failed", "quality", "toxic", originals.alias("n")),
            F.struct("part", (F.col("failed") + (1 << len(bits))).alias("failed"), "quality", "toxic", (F.col("n") - originals).alias("n")),
        )
    )
    labelled = lambda c: F.sum(F.when(F.col(c), F.col("n")).otherwise(0))
    counts = texts.select(split).where("n > 0").groupBy("part", "failed")
    return counts.agg(F.sum("n").alias("documents"), labelled("quality").alias("good"), labelled("toxic").alias("toxic"))


@lru_cache
def shapley_weights(players: int) -> list[list[Fraction]]:
    """For each player, the factor of every coalition's value in that player's Shapley value.

    The values minimize the sum of kernel-weighted squared differences between a coalition's value and its players'
    sum, with all players adding up to the value of the full coalition. A Lagrange multiplier turns that into normal
    equations, which are eliminated exactly.
    """
    full = (1 << players) - 1
    kernel = {s: Fraction(players - 1, comb(players, s.bit_count()) * s.bit_count() * (players - s.bit_count())) for s in range(1, full)}
    system = [[sum((w for s, w in kernel.items() if s >> i & s >> j & 1), Fraction(0)) for j in range(players)] + [Fraction(1)] for i in range(players)]
    system.append([Fraction(1)] * players + [Fraction(0)])
    for i in range(players):  # the right-hand sides, one column per coalition
        system[i] += [kernel.get(s, Fraction(0)) * (s >> i & 1) for s in range(full + 1)]
    system[players] += [Fraction(int(s == full)) for s in range(full + 1)]
    for column in range(players + 1):
        pivot = next(r for r in range(column, players + 1) if system[r][column])
        system[column], system[pivot] = system[pivot], system[column]
        system[column] = [x / system[column][column] for x in system[column]]
        for r in range(players + 1):
            if r != column and (factor := system[r][column]):
                system[r] = [x - factor * y for x, y in zip(system[r], system[column], strict=True)]
    return [row[players + 1 :] for row in system[:players]]


def removed_by_coalition(failed: list[int], count: list[int], players: int) -> list[int]:
    """How many of the counted documents fail any filter of each coalition."""
    return [sum(n for f, n in zip(failed, count, strict=True) if f & s) for s in range(1 << players)]


def audit_filters(
    docs: DataFrame, labels: DataFrame, filters: Mapping[str, Column] | None = None, copies: str = "E",
    part: str = "source", id_column: str = "doc_id", text: str = "text",
) -> DataFrame:
    """The effect of each filter at each step of every order, per part of the documents.

    ``filters`` maps letters to conditions under which a text, null read as empty, fails; by default
    those of :func:`quality_filters`. The filter ``copies`` fails texts that a smaller id has as well, anywhere in
    the table. Returns one row per part, order and step, zeros included: ``kept`` after the step, ``removed`` by it,
    ``redundant`` (fail its filter but went earlier), ``unique_fails`` (fail no other filter), ``good_lost`` and
    ``toxic_lost`` (removed here and labelled so), and ``shapley``, the filter's removals summed over
    all orders. Repeated rows of an id are no copies of each other; rows without an id are no copies and have none. A null part counts as ''.
    An empty table gives no rows, and other columns are ignored.
    """
    filters = filters or quality_filters(F.coalesce(F.col(text), F.lit("")))
    letters = [*filters, copies]
    players, orders = len(letters), factorial(len(letters))
    counts = failed_filters(docs, labels, filters, part, id_column, text)
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]

    def audit(table: pa.Table) -> pa.Table:
        failed = table["failed"].to_pylist()
        every, good, toxic = (removed_by_coalition(failed, table[c].to_pylist(), players) for c in ("documents", "good", "toxic"))
        total, full = sum(table["documents"].to_pylist()), (1 << players) - 1
        shares = [orders * sum(w * v for w, v in zip(row, every, strict=True)) for row in shapley_weights(players)]
        rows = []
        for order in permutations(range(players)):
            before = 0
            for step, i in enumerate(order, 1):
                after = before | 1 << i
                removed = every[after] - every[before]
                lost = [c[after] - c[before] for c in (good, toxic)]
                alone = every[full] - every[full ^ 1 << i]
                rows.append(("".join(letters[j] for j in order), step, total - every[after], removed, every[1 << i] - removed, alone, *lost, int(shares[i])))
                before = after
        columns = list(zip(*rows, strict=True))
        arrays = [pa.array([table["part"][0].as_py()] * len(rows)), pa.array(columns[0]), pa.array(columns[1], pa.int32())]
        return pa.table(arrays + [pa.array(c, pa.int64()) for c in columns[2:]], ["part", "filter_order", "step", *names])

    schema = "part string, filter_order string, step int, " + ", ".join(f"{n} long" for n in names)
    return counts.groupBy("part").applyInArrow(audit, schema)
