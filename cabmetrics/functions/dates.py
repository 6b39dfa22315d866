"""Calendar expressions on zone-less trip timestamps.

Trip times are ``TIMESTAMP_NTZ`` wall-clock values. Spark functions that go through the session
time zone (``date_format``, ``unix_seconds``, ``timestampdiff``) can shift such values around a
daylight-saving change, so everything here uses field extraction (``hour``, ``minute``,
``to_date``, ``dayofweek``), which never consults the session zone.
"""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names indexed by Spark's dayofweek (1 = Sunday ... 7 = Saturday).
WEEKDAYS = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

_MONTH = re.compile(r"^(\d{4})-(\d{2})$")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minute_index(ts: str | Column) -> Column:
    """Minutes since the epoch of a wall-clock timestamp, floored to the minute."""
    t = _col(ts)
    return F.unix_date(F.to_date(t)).cast("long") * 1440 + F.hour(t) * 60 + F.minute(t)


def minutes_crossed(start: str | Column, end: str | Column) -> Column:
    """Number of minute boundaries crossed between two timestamps (10:00:59 to 10:01:01 is 1)."""
    return (minute_index(end) - minute_index(start)).cast("int")


def weekday_name(d: str | Column) -> Column:
    """Full English weekday name of a date or timestamp."""
    names = F.array(*[F.lit(n) for n in WEEKDAYS])
    return F.element_at(names, F.dayofweek(_col(d)))


def year_month(d: str | Column) -> Column:
    """``yyyy-MM`` of a date or timestamp; NULL stays NULL."""
    c = _col(d)
    year, month = F.year(c), F.month(c)
    joined = F.concat(year.cast("string"), F.when(month < 10, "-0").otherwise("-"), month.cast("string"))
    # years of four digits need no padding, which formatting pays for on every row
    return F.when(year.between(1000, 9999), joined).when(c.isNotNull(), F.format_string("%04d-%02d", year, month))


def month_ordinal(d: str | Column) -> Column:
    """Months since year 0 of a date or timestamp, for month arithmetic on columns."""
    c = _col(d)
    return F.year(c) * 12 + F.month(c) - 1


def month_text_ordinal(month: str | Column) -> Column:
    """Months since year 0 of a ``yyyy-MM`` text column; NULL when it is not of that form."""
    m = _col(month)
    ok = m.rlike(r"^\d{4}-\d{2}$")
    return F.when(ok, F.substring(m, 1, 4).cast("int") * 12 + F.substring(m, 6, 2).cast("int") - 1)


def ntz(value: str | datetime | date) -> Column:
    """A ``TIMESTAMP_NTZ`` literal, built from text so no time zone is involved."""
    if isinstance(value, datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def instant(value: str | datetime) -> Column:
    """A ``TIMESTAMP`` (instant) literal for a UTC wall-clock time such as an audit stamp."""
    t = parse_time(value).replace(tzinfo=timezone.utc)
    micros = int(t.timestamp()) * 1_000_000 + t.microsecond
    return F.timestamp_micros(F.lit(micros))


def parse_time(value: str | datetime) -> datetime:
    """Parse ``yyyy-MM-dd[ HH:mm:ss]`` (an optional trailing ``UTC`` is ignored)."""
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    text = value.replace(" UTC", "").replace("T", " ").strip()
    return datetime.fromisoformat(text)


def parse_month(month: str) -> tuple[int, int]:
    """Split and validate ``yyyy-MM``."""
    m = _MONTH.match(month or "")
    if not m or not 1 <= int(m.group(2)) <= 12:
        raise ValueError(f"month must be yyyy-MM, got {month!r}")
    return int(m.group(1)), int(m.group(2))


def month_start(month: str) -> datetime:
    y, m = parse_month(month)
    return datetime(y, m, 1)


def next_month_start(month: str) -> datetime:
    """First instant of the following month, rolling December into January."""
    y, m = parse_month(month)
    return datetime(y + (m == 12), 1 if m == 12 else m + 1, 1)


def month_range(start: str, end: str) -> list[str]:
    """Every ``yyyy-MM`` from start to end inclusive."""
    y, m = parse_month(start)
    ey, em = parse_month(end)
    out = []
    while (y, m) <= (ey, em):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def first_midnight_at_or_after(t: datetime) -> datetime:
    """The smallest midnight that is not before ``t``."""
    midnight = datetime(t.year, t.month, t.day)
    return midnight if midnight == t else midnight + timedelta(days=1)
