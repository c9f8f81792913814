"""Time conversions that do not depend on the session time zone.

Business times are zone-less (TIMESTAMP_NTZ) and read as UTC; landing times
are instants (TIMESTAMP).  Arithmetic between them goes through microseconds
since 1970-01-01 UTC.  Spark's own ``timestamp_diff``, ``timestamp_add`` and
``convert_timezone`` route through the session time zone, which shifts
results by an hour across daylight-saving changes, so these helpers work on
the calendar fields and day numbers instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_US = 86_400_000_000
HOUR_US = 3_600_000_000
MINUTE_US = 60_000_000


def epoch_micros(ts: Column) -> Column:
    """Microseconds since the epoch of a zone-less time read as UTC."""
    t = ts.cast("timestamp_ntz")
    seconds = F.date_part(F.lit("SECOND"), t)
    return (
        F.unix_date(F.to_date(t)).cast("bigint") * F.lit(DAY_US)
        + F.hour(t).cast("bigint") * F.lit(HOUR_US)
        + F.minute(t).cast("bigint") * F.lit(MINUTE_US)
        + (seconds * F.lit(1_000_000)).cast("bigint")
    )


def from_epoch_micros(us: Column) -> Column:
    """The zone-less UTC time of microseconds since the epoch."""
    days = F.floor(us / F.lit(DAY_US)).cast("bigint")
    rest = us - days * F.lit(DAY_US)
    day = F.date_from_unix_date(days.cast("int"))
    hours = F.floor(rest / F.lit(HOUR_US)).cast("int")
    minutes = F.floor((rest % F.lit(HOUR_US)) / F.lit(MINUTE_US)).cast("int")
    seconds = ((rest % F.lit(MINUTE_US)).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(8,6)")
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), hours, minutes, seconds)


def truncate_hour(ts: Column) -> Column:
    """A zone-less time truncated to its hour, from its calendar fields."""
    t = ts.cast("timestamp_ntz")
    zero = F.lit(0).cast("decimal(8,6)")
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), zero)


def instant_micros(instant: Column) -> Column:
    """Microseconds since the epoch of an instant (TIMESTAMP)."""
    return F.unix_micros(instant)


def utc_wall_clock(instant: Column) -> Column:
    """An instant as its zone-less UTC wall-clock time."""
    return from_epoch_micros(instant_micros(instant))


def ntz_epoch() -> Column:
    """1970-01-01 00:00 as a zone-less time."""
    return F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0).cast("decimal(8,6)"))


def date_midnight_micros(day: Column) -> Column:
    """Microseconds since the epoch of 00:00 UTC of a DATE."""
    return F.unix_date(day).cast("bigint") * F.lit(DAY_US)
