"""Personal data in texts: patterns propose spans, check digits confirm them, context scores them."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmetrics.llm import spans


def digits(s: Column) -> Column:
    return F.regexp_replace(s["found"], "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits has a right check digit by the Luhn rule."""
    ends_first = F.split(F.reverse(number), "")
    worth = F.transform(ends_first, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2).cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(worth, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def mod_97(account: Column) -> Column:
    """Whether an account number in capitals and digits leaves 1 when its moved form is divided by 97."""
    signs = F.split(F.concat(F.substring(account, 5, 40), F.substring(account, 1, 4)), "")
    value = lambda c: F.when(c.rlike("[0-9]"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    step = lambda rest, c: F.when(c == "", rest).otherwise((rest * F.when(c.rlike("[0-9]"), 10).otherwise(100) + value(c)) % 97).cast("int")
    return F.aggregate(signs, F.lit(0), step) == 1


class Kind(NamedTuple):
    """How to find one kind of personal data, and words near it that make it likelier."""

    name: str
    pattern: str
    confirmed: Callable[[Column], Column]
    certain: float
    words: str

    def score(self, span: Column) -> Column:
        near = F.concat_ws(" ", span["before"], span["after"]).rlike(f"(?i)\\b(?:{self.words})")
        return F.lit(self.certain) + F.when(near, (1 - self.certain) / 2).otherwise(0.0)


# How long the account numbers of each country are, in characters without spaces.
ACCOUNT_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def account_pattern() -> str:
    """Account numbers, grouped by spaces or not, that end where their country's length says.

    A word or number that follows is therefore never taken for a part of one.
    """
    of_length = [rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, codes in ACCOUNT_LENGTHS.items()]
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(of_length)})(?![A-Za-z0-9])"


# Patterns begin only where no earlier start could match, and never give back what they took, so
# that long runs of letters or digits take time in proportion to their length.
KINDS = [
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda s: F.lit(True), 0.8, "mail|contact|write"),
    Kind(
        "ip",
        r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda s: F.forall(F.split(s["found"], r"\."), lambda part: part.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")),
        0.5,
        "address|host|server|login|ip",
    ),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){11,}+", lambda s: (F.length(digits(s)) <= 19) & luhn(digits(s)), 0.7, "card|visa|credit|payment|pay"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: F.length(digits(s)).between(9, 15), 0.6, "phone|call|tel|fax|mobile"),
    Kind("iban", account_pattern(), lambda s: mod_97(F.replace(s["found"], F.lit(" "), F.lit(""))), 0.9, "iban|bank|account|transfer"),
]


def find_personal_data(docs: DataFrame, text: str = "text", into: str = "personal_data", kinds: list[Kind] = KINDS) -> DataFrame:
    """Add the spans of personal data in each text: an array of ``start, rank, kind, end, score``.

    Spans are in code points and sorted by start, then by the order of ``kinds``. Matches of a kind
    are taken leftmost first without overlap; those that fail its check are dropped. The score is
    the kind's own certainty, raised when one of its words stands near the span. A null or empty
    text has none. All rows and columns stay; a column already named ``into`` is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    found = []
    for rank, kind in enumerate(kinds):
        found.append(spans.labelled(spans.located_matches(body, kind.pattern), kind.name, rank, kind.confirmed, kind.score))
    return docs.withColumn(into, spans.in_order(*found))
