"""Local wall-clock text for UTC timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EASTERN = "America/New_York"


def local_time(ts: Column, zone: str = EASTERN) -> Column:
    """Wall time in ``zone`` of a UTC ``timestamp_ntz`` (daylight saving applied)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ts.cast("timestamp_ntz"))


def _with_meridiem(local: Column, date_part: str) -> Column:
    # Hour 1-12 unpadded, two-digit minute, lower-case am/pm; seconds are dropped.
    return F.concat(F.date_format(local, f"{date_part} h:mm "), F.lower(F.date_format(local, "a")))


def feed_style(ts: Column, zone: str = EASTERN) -> Column:
    """'September 05, 2025 3:07 pm' for 2025-09-05 19:07 UTC."""
    return _with_meridiem(local_time(ts, zone), "MMMM dd, yyyy")


def audit_style(ts: Column, zone: str = EASTERN) -> Column:
    """'2025-09-05 3:07 pm' for 2025-09-05 19:07 UTC."""
    return _with_meridiem(local_time(ts, zone), "yyyy-MM-dd")


def micros_text(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss.SSSSSS' text of a timestamp."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS")


def epoch_millis(ts: Column) -> Column:
    """Whole milliseconds since the epoch of a ``timestamp_ntz``, floored (no zone shift)."""
    us = epoch_micros(ts)
    return ((us - F.pmod(us, F.lit(1000))) / F.lit(1000)).cast("long")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since the epoch of a ``timestamp_ntz`` (no zone shift)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, ts.cast("timestamp_ntz"))
