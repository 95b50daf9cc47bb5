"""Time-text parsing and US Eastern calendar expressions.

All times are kept as TIMESTAMP_NTZ wall times whose zone is named by the
column prefix (``utc_`` or ``et_``).  Parsing does the offset arithmetic
itself, so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EASTERN_ZONE = "America/New_York"

# ISO-8601 date, 'T' or one space, time with an optional fraction, then an
# optional 'Z' or +hh:mm / -hh:mm offset.
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:Z|[+-](?:0\d|1[0-8]):[0-5]\d)?\z"


def parse_utc(text: Column | str) -> Column:
    """ISO-8601 text -> UTC wall time (TIMESTAMP_NTZ, microseconds).

    The offset is honoured; text without one is taken as UTC.  Text that is
    not shaped as ISO-8601, or names an impossible date or time, gives NULL.

    One regular expression checks the shape; the fields are then read at
    their fixed positions (date 1-10, time 12-19, then an optional fraction
    and an optional ``Z`` or six-character offset), which keeps the parse
    cheap enough to run on every time column of every payload.
    """
    text = F.col(text) if isinstance(text, str) else text
    n = F.length(text)
    has_offset = (n >= 25) & F.substring(text, -6, 1).isin("+", "-")
    suffix = F.when(text.endswith("Z"), F.lit(1)).when(has_offset, F.lit(6)).otherwise(F.lit(0))
    # fraction digits sit between position 21 and the suffix
    fraction = F.when(
        F.substring(text, 20, 1) == ".", F.substring(text, F.lit(21), n - 20 - suffix)
    ).otherwise(F.lit(""))
    seconds = F.concat(F.substring(text, 18, 2), F.lit("."), F.rpad(F.left(fraction, F.lit(6)), 6, "0"))
    local = F.try_make_timestamp_ntz(
        F.substring(text, 1, 4).try_cast("int"),
        F.substring(text, 6, 2).try_cast("int"),
        F.substring(text, 9, 2).try_cast("int"),
        F.substring(text, 12, 2).try_cast("int"),
        F.substring(text, 15, 2).try_cast("int"),
        seconds.try_cast("decimal(8,6)"),
    )
    sign = F.when(F.substring(text, -6, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_minutes = F.when(has_offset, sign * (
        F.substring(text, -5, 2).try_cast("int") * 60 + F.substring(text, -2, 2).try_cast("int")
    )).otherwise(F.lit(0))
    return F.when(text.rlike(ISO_TIMESTAMP), F.timestamp_add("MINUTE", -offset_minutes, local))


def utc_to_eastern(ts: Column | str) -> Column:
    """UTC wall time -> US Eastern wall time, honouring daylight saving."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.convert_timezone(F.lit("UTC"), F.lit(EASTERN_ZONE), ts)


def eastern_date(utc_ts: Column | str) -> Column:
    """The US Eastern calendar date of a UTC wall time."""
    return utc_to_eastern(utc_ts).cast("date")


def to_zone(ts: Column | str, from_zone: str, to_zone: str, to_second: bool = False) -> Column:
    """A wall time of one zone as the wall time of the same instant in another.

    A time that a zone skips in spring counts as that much later, and one that
    it has twice in autumn as the first.  ``to_second`` drops the fraction of a
    second beforehand, also of times before 1970, and never rounds up.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    if to_second:
        second = F.floor(F.extract(F.lit("SECOND"), ts)).cast("decimal(8,6)")
        ts = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), second)
    return F.convert_timezone(F.lit(from_zone), F.lit(to_zone), ts)


def hour_start(ts: Column | str) -> Column:
    """Cut a TIMESTAMP_NTZ to the start of its hour, staying NTZ."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0).cast("decimal(8,6)")
    )


def month_start(day: Column | str) -> Column:
    """First day of the month of a date."""
    day = F.col(day) if isinstance(day, str) else day
    return F.trunc(day, "month")
