"""Time parsing and business-day arithmetic.

API times are UTC wall times kept as zone-free timestamps.  The business day D
runs from 15:00 on D-1 to 15:00 on D (midnight to midnight at UTC+9).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hour of the API clock at which a business day starts and ends.
DAY_START_HOUR = 15


def narrow_send_time(text: Column) -> Column:
    """Send time by the narrow rule: 25 characters whose first 19 are
    yyyy-MM-ddTHH:mm:ss (the six-character suffix, e.g. an offset, is dropped),
    or 20 characters ending in Z.  Anything else gives NULL."""
    head = F.substring(text, 1, 19)
    shaped = head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$")
    fits = (F.length(text) == 25) | ((F.length(text) == 20) & text.endswith("Z"))
    return F.when(shaped & fits, head.try_cast("timestamp_ntz"))


def iso_wall_time(text: Column) -> Column:
    """ISO time as wall time with any offset dropped and fractions kept, e.g.
    '2024-03-01T10:00:00.123+00:00' gives 2024-03-01 10:00:00.123."""
    local = F.regexp_extract(text, r"^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)(Z|[+-][0-9]{2}:?[0-9]{2})?$", 1)
    return F.when(local != "", local.try_cast("timestamp_ntz"))


def utc_send_time(text: Column) -> Column:
    """Send time with its UTC offset applied: an ISO time with optional fractions
    and a `Z`, `+HH:MM` or `-HH:MM` suffix (none means UTC) as UTC wall time."""
    pattern = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)(Z|([+-])([0-9]{2}):?([0-9]{2}))?$"
    local = F.regexp_extract(text, pattern, 1)
    sign = F.when(F.regexp_extract(text, pattern, 4) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.coalesce(F.regexp_extract(text, pattern, 5).try_cast("int"), F.lit(0))
    minutes = F.coalesce(F.regexp_extract(text, pattern, 6).try_cast("int"), F.lit(0))
    shift = F.make_dt_interval(F.lit(0), sign * hours, sign * minutes)
    return F.when(local != "", local.try_cast("timestamp_ntz") - shift)


def at_hour(day: Column, days_before: int, hour: int = DAY_START_HOUR) -> Column:
    """Wall time `hour`:00 on `day - days_before`."""
    base = F.date_sub(day, days_before).cast("timestamp_ntz")
    return base + F.make_dt_interval(F.lit(0), F.lit(hour))


def day_start(day: Column) -> Column:
    return at_hour(day, 1)


def day_end(day: Column) -> Column:
    return at_hour(day, 0)


def list_cutoff(day: Column) -> Column:
    """Edit-time cutoff of a day's incremental listing: 15:00 two days before."""
    return at_hour(day, 2)


def compact_day(text: Column) -> Column:
    """A `yyyyMMdd` string as a date; NULL when it is not a valid date."""
    return F.when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def compact_key(day: Column) -> Column:
    return F.date_format(day, "yyyyMMdd")
