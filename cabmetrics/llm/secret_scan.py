"""Secrets in texts, found with a trigram index.

Each rule is a regular expression. From its mandatory text follows a Boolean query over trigrams
that every matching text must satisfy. An inverted index lists, for each trigram that some query
uses, the texts that hold it; intersecting these lists leaves few candidates, on which alone the
expression runs. A rule without a mandatory trigram runs on all texts.
"""

from __future__ import annotations

from functools import reduce
from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmetrics.functions.sizing import bounded_broadcast
from cabmetrics.llm import spans

MAX_ALTERNATIVES = 16


class Rule(NamedTuple):
    """A kind of secret: its pattern, and the least length of the match or of one group of it."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1

    def long_enough(self, span: Column) -> Column:
        value = F.regexp_extract(span["found"], self.pattern, self.group) if self.group else span["found"]
        return F.length(value) >= self.least


# The three general kinds come first; the others are formats that services publish for their keys.
RULES = [
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{32,}", 0, 32),
    Rule("repository", r"gh[pousr]_[A-Za-z0-9]{36}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
]

Query = list[list[frozenset[str]]]


def trigram_query(pattern: str) -> Query:
    """What a text must hold to match: of each clause, all trigrams of at least one alternative.

    Letters count in either case, so trigrams are in small letters. An empty query demands nothing.
    """
    clauses: Query = []
    for strings in _mandatory(_parser.parse(pattern)):
        clauses.append(sorted({frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}, key=sorted))
    return clauses


def _mandatory(items) -> list[set[str]]:
    """Sets of strings of which every match contains at least one each."""
    found, open_strings = [], {""}

    def close() -> None:
        if min(map(len, open_strings)) >= 3:
            found.append(open_strings)

    for item in items:
        exact = _all_strings(item)
        if exact is not None and len(open_strings) * len(exact) <= MAX_ALTERNATIVES:
            open_strings = {a + b for a in open_strings for b in exact}
            continue
        close()
        open_strings = exact or {""}
        kind, value = str(item[0]), item[1]
        if exact is None and kind == "SUBPATTERN":
            found += _mandatory(value[-1])
        elif exact is None and kind == "MAX_REPEAT" and value[0] > 0:
            found += _mandatory(value[2])
    close()
    return found


def _all_strings(item) -> set[str] | None:
    """All strings that a part of a pattern matches, in small letters, or None if they are many."""
    kind, value = str(item[0]), item[1]
    if kind == "LITERAL":
        return {chr(value).lower()}
    if kind in ("AT", "ASSERT", "ASSERT_NOT"):
        return {""}
    if kind == "IN":
        return {chr(v).lower() for _, v in value} if len(value) <= 5 and all(str(k) == "LITERAL" for k, _ in value) else None
    if kind == "SUBPATTERN":
        return _sequence(value[-1])
    if kind == "BRANCH":
        branches = [_sequence(b) for b in value[1]]
        return None if None in branches else set().union(*branches)
    if kind == "MAX_REPEAT" and value[1] <= 1:
        once = _sequence(value[2])
        return None if once is None else once | ({""} if value[0] == 0 else set())
    return None


def _sequence(items) -> set[str] | None:
    strings = {""}
    for item in items:
        exact = _all_strings(item)
        if exact is None or len(strings) * len(exact) > MAX_ALTERNATIVES:
            return None
        strings = {a + b for a in strings for b in exact}
    return strings


def trigram_index(docs: DataFrame, trigrams: list[str], id_column: str, text: str) -> DataFrame:
    """The index as rows of ``trigram, id``: which texts hold which of the given trigrams."""
    wanted = F.array(*map(F.lit, trigrams))
    held = F.transform(F.array(F.lower(text)), lambda low: F.filter(wanted, lambda t: F.contains(low, t)))[0]
    return docs.select(F.col(id_column).alias("id"), F.explode(held).alias("trigram"))


def candidates(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """Per id the kinds whose query its trigrams satisfy; ids without any are left out."""

    def satisfied(query: Query) -> Column:
        clause = lambda alternatives: reduce(Column.__or__, [reduce(Column.__and__, [F.array_contains("held", t) for t in sorted(a)]) for a in alternatives])
        return reduce(Column.__and__, map(clause, query))

    kinds = F.array_compact(F.array(*[F.when(satisfied(q), F.lit(kind)) for kind, q in queries.items()]))
    return index.groupBy("id").agg(F.collect_set("trigram").alias("held")).select("id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text: str = "text", into: str = "secrets", rules: list[Rule] = RULES) -> DataFrame:
    """Add the spans of all secrets in each text: an array of ``start, rank, kind, end, score``.

    Spans are in code points and sorted by start, then by the order of ``rules``. Matches of a rule
    are taken leftmost first without overlap, and those shorter than the rule's least length are
    dropped. A null or empty text has none. All rows and columns stay; a column already named
    ``into`` is replaced. Ids may be null or repeated: they only select the texts to look at.

    Candidates are attached by a broadcast while they are few, beyond that by a join on the id.
    """
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    source = docs.drop(into)
    if queries:
        trigrams = sorted({t for q in queries.values() for clause in q for a in clause for t in a})
        likely = candidates(trigram_index(source, trigrams, id_column, text), queries).checkpoint()
        likely = bounded_broadcast(likely.withColumnsRenamed({"id": "likely id", "kinds": "likely kinds"}))
        source = source.join(likely, source[id_column].eqNullSafe(likely["likely id"]), "left")
    found = []
    for rank, rule in enumerate(rules):
        body = F.coalesce(F.col(text), F.lit(""))
        if rule.kind in queries:
            body = F.when(F.array_contains("likely kinds", rule.kind), body).otherwise("")
        found.append(spans.labelled(spans.located_matches(body, rule.pattern), rule.kind, rank, rule.long_enough, lambda s: F.lit(1.0)))
    return source.withColumn(into, spans.in_order(*found)).drop("likely id", "likely kinds")


def mask_secrets(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Replace every secret in the texts by ``[kind]``; other texts, rows and columns stay as they are."""
    found = find_secrets(docs, id_column, text, into="found secrets")
    mark = lambda s: F.concat(F.lit("["), s["kind"], F.lit("]"))
    return found.withColumn(text, spans.replaced(F.col(text), F.col("found secrets"), mark)).drop("found secrets")
