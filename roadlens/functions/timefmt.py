"""Event-time text handling.

Feeds carry event time as zoneless ISO-8601 text, written with six fraction
digits or none. Anything else (a zone suffix, a bare date, an impossible day,
empty text) is not an event time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A zoneless date-time with an optional fraction of one to six digits.
ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"

# The epoch as a zoneless literal: no session time zone is involved.
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text) -> Column:
    """Strictly parse ISO text into ``timestamp_ntz``; null for anything else."""
    t = _col(text)
    # The pattern fixes the shape; the cast checks the calendar (no 30 February).
    return F.when(t.rlike(ISO_PATTERN), t.try_cast("timestamp_ntz"))


def iso_text(ts) -> Column:
    """Write a timestamp as ``YYYY-MM-DDTHH:MM:SS.ffffff`` (always six digits, no zone)."""
    # A formatting function would read a zoneless time in the session's zone, where it may not exist.
    text = _col(ts).cast("string")
    return F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8), F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0"))


def epoch_micros_ntz(ts) -> Column:
    """Microseconds since 1970-01-01 of a zoneless timestamp, read as UTC wall-clock time."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), _col(ts))


def utc_wall_clock(ts) -> Column:
    """A timestamp instant as zoneless UTC wall-clock time, whatever the session time zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), F.expr(_EPOCH_NTZ))


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp instant."""
    return F.to_date(utc_wall_clock(ts))
