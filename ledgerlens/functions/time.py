"""Event-time parsing and integer time axes."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400

# Event times arrive as 'yyyy-MM-dd H:mm:ss' text with a one- or two-digit hour.
EVENT_TIME_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2})\z"


def parse_event_time(text: Column) -> Column:
    """Wall-clock timestamp from event text, NULL unless it names a real instant.

    The text must match the pattern exactly; the cast then rejects month 13,
    day 30 of February, second 60 and the like without throwing and without
    any time-zone shift.  Year 0 is rejected explicitly.
    """
    ok = text.rlike(EVENT_TIME_PATTERN) & ~text.startswith("0000")
    return F.when(ok, text.try_cast("timestamp_ntz"))


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds from 1970-01-01 00:00 (wall clock) to ``ts``; NULL stays NULL."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("SECOND", epoch, ts)


def day_number(seconds: Column) -> Column:
    """Calendar day of a wall-clock second count, as days since 1970-01-01."""
    return F.floor(seconds / F.lit(DAY)).cast("long")
