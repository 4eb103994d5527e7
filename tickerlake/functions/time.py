"""Time parsing and calendar helpers that do not depend on the session zone.

Feeds carry dates as text in several shapes. Only ISO-8601 is accepted: a
``yyyy-MM-dd`` date, optionally followed by a time ``HH:mm:ss`` (after ``T`` or
a space, with an optional fraction), optionally followed by ``Z`` or a
``+HH:MM``/``-HH:MM`` offset. Text without an offset is UTC. Anything else -
a bare year, ``MM/dd/yyyy``, ``junk``, ``NaT``, empty text - gives NULL, so the
row can be dropped or quarantined instead of failing the job.

Every value is rewritten into a canonical form that always names its offset
before it is cast, so the result is the same whatever the session time zone.
Calendar days are taken from epoch microseconds for the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted instant text: date, optional time with fraction, optional offset.
ISO_INSTANT = (r"^(\d{4}-\d{2}-\d{2})"
               r"(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?))?"
               r"(Z|[+-]\d{2}:\d{2})?\z")

MICROS_PER_DAY = 86_400_000_000


def parse_instant(text: Column) -> Column:
    """ISO date or date-time text to a timestamp; other text gives NULL.

    One regular-expression test validates the shape; the canonical form is then
    assembled with substrings: the date, ``T``, the time (midnight when absent)
    and the offset (``Z`` when absent).
    """
    day = F.substring(text, 1, 10)
    has_clock = F.substring(text, 11, 1).isin("T", " ")
    has_zone = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    with_clock = F.concat(day, F.lit("T"), F.substring(text, 12, 1 << 20),
                          F.when(has_zone, F.lit("")).otherwise(F.lit("Z")))
    zone_only = F.substring(text, 11, 1 << 20)
    without_clock = F.concat(day, F.lit("T00:00:00"),
                             F.when(zone_only == "", F.lit("Z")).otherwise(zone_only))
    canonical = F.when(has_clock, with_clock).otherwise(without_clock)
    return F.when(text.rlike(ISO_INSTANT), F.try_to_timestamp(canonical))


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of an instant."""
    micros = F.unix_micros(ts)
    days = F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def local_date(ts: Column, tz: Column) -> Column:
    """The calendar day of an instant in the given IANA zone."""
    return utc_date(F.from_utc_timestamp(ts, tz))


def utc_day_text(text: Column) -> Column:
    """Parse an instant and format its UTC day as ``yyyy-MM-dd``."""
    return F.date_format(utc_date(parse_instant(text)), "yyyy-MM-dd")


def midnight_utc(day: Column) -> Column:
    """Midnight UTC of a date, as a timestamp."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86_400)


def day_start(day_text: Column) -> Column:
    """Midnight UTC of a ``yyyy-MM-dd`` day; other text gives NULL."""
    return midnight_utc(F.try_to_date(day_text, "yyyy-MM-dd"))


def calendar_parts(day: Column) -> dict[str, Column]:
    """year, month and day of a date, as integers."""
    return {"year": F.year(day), "month": F.month(day), "day": F.dayofmonth(day)}


def whole_days_between(later: Column, earlier: Column) -> Column:
    """later - earlier in days, for two dates."""
    return F.datediff(later, earlier)
