"""Time expressions: strict ISO-8601 parsing, zone conversion and flooring.

All results are instants (``TIMESTAMP``).  None of these functions depend on
the session time zone: text without a zone is read as UTC (event times) or as
wall-clock time in an explicit zone (map requests).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-ddTHH:mm:ss, optional fraction, optional Z or +hh:mm / -hh:mm.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"

# The usual form of these, which is parsed as it is.
PLAIN_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"

# As ISO_INSTANT_PATTERN, with the seconds optional (a browser date-time input drops them).
LOCAL_TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?$"

ZONE_SUFFIX_PATTERN = r"(Z|[+-]\d{2}:\d{2})$"

MICROS_PER_MINUTE = 60 * 1000 * 1000


def minutes(n: int) -> Column:
    """An interval of ``n`` minutes."""
    return F.expr(f"INTERVAL {int(n)} MINUTES")


def strip_space(text: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def parse_iso_instant(text: Column) -> Column:
    """ISO-8601 date-time text to an instant; null for anything else.

    Surrounding white space is ignored, an explicit offset is honoured and text
    without a zone is read as UTC.  Never raises, whatever the text.
    """
    t = strip_space(text)
    with_zone = F.when(t.rlike(ZONE_SUFFIX_PATTERN), t).otherwise(F.concat(t, F.lit("Z")))
    other = F.when(t.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(with_zone))
    return F.when(text.rlike(PLAIN_INSTANT_PATTERN), F.try_to_timestamp(text)).otherwise(other)


def wall_clock_to_utc(text: Column, zone: str) -> Column:
    """Picked date-time text to an instant.

    Accepts ``yyyy-MM-ddTHH:mm`` with optional seconds and fraction, optionally
    followed by ``Z`` or an offset.  With a zone or offset the text names that
    instant.  Without one it is wall-clock time in ``zone``: a time inside a
    spring-forward gap moves forward by the gap, and a repeated autumn time
    takes the earlier instant.  Anything else, including impossible dates,
    gives null.
    """
    t = strip_space(text)
    minutes = F.regexp_extract(t, LOCAL_TIME_PATTERN, 1)
    seconds = F.regexp_extract(t, LOCAL_TIME_PATTERN, 2)
    offset = F.regexp_extract(t, LOCAL_TIME_PATTERN, 4)
    canonical = F.concat(minutes, F.when(seconds == "", F.lit(":00")).otherwise(seconds))
    explicit = F.try_to_timestamp(F.concat(canonical, offset))
    # Read the wall clock as if it were UTC, then shift it from the zone to UTC.
    local = F.to_utc_timestamp(F.try_to_timestamp(F.concat(canonical, F.lit("Z"))), zone)
    return F.when(t.rlike(LOCAL_TIME_PATTERN), F.when(offset != "", explicit).otherwise(local))


def floor_time(ts: Column, seconds: int) -> Column:
    """Floor an instant to a whole multiple of ``seconds`` since the epoch."""
    step = seconds * 1000 * 1000
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def floor_minute(ts: Column) -> Column:
    """Floor an instant to the whole UTC minute."""
    return floor_time(ts, 60)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86400 * 1000 * 1000)).cast("int"))


def local_minute_of_day(ts: Column, zone: str) -> Column:
    """Minute of the day (0-1439) of an instant on the wall clock of ``zone``."""
    shifted = F.from_utc_timestamp(ts, zone)
    return (F.pmod(F.unix_micros(shifted), F.lit(86400 * 1000 * 1000)) / F.lit(60 * 1000 * 1000)).cast("int")


def local_hour(ts: Column, zone: str) -> Column:
    """Hour of day (0-23) of an instant on the wall clock of ``zone``."""
    shifted = F.from_utc_timestamp(ts, zone)
    # from_utc_timestamp gives the zone's wall clock as a UTC-based value.
    return (F.pmod(F.unix_micros(shifted), F.lit(86400 * 1000 * 1000)) / F.lit(3600 * 1000 * 1000)).cast("int")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, truncated toward zero."""
    diff = F.unix_micros(later) - F.unix_micros(earlier)
    return (diff / F.lit(1000 * 1000)).cast("long")
