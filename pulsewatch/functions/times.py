"""Reading times.

Readings carry their time as text in the fixed form
``yyyy-MM-dd HH:mm:ss.SSSSSS`` with no zone; it means UTC.  Parsing builds the
instant from its parts in UTC, so results never depend on the session time
zone, and anything that does not match the form exactly gives NULL instead of
failing the job (Spark's ANSI mode makes ``to_timestamp`` throw on bad text).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted text: date, one space, time, a dot and 1 to 6 fraction digits.
# Java's \d only matches ASCII digits.
READING_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{1,6}\z"

_MICROS_PER_HOUR = 3_600_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_reading_time(text) -> Column:
    """Text to a microsecond TIMESTAMP in UTC; NULL when it does not match."""
    t = _col(text)
    ok = t.rlike(READING_TIME_PATTERN)
    sec = F.substring(t, 18, 2)
    seconds = F.concat(sec, F.lit("."), F.substring(t, 21, 6)).cast("decimal(8,6)")
    built = F.try_make_timestamp(
        F.substring(t, 1, 4).cast("int"),
        F.substring(t, 6, 2).cast("int"),
        F.substring(t, 9, 2).cast("int"),
        F.substring(t, 12, 2).cast("int"),
        F.substring(t, 15, 2).cast("int"),
        seconds,
        F.lit("UTC"),
    )
    # make_timestamp rolls second 60 into the next minute; a real time has none.
    return F.when(ok & (sec.cast("int") < 60), built)


def epoch_seconds(ts) -> Column:
    """Whole seconds since 1970-01-01 UTC, rounded down (fractions dropped)."""
    return F.unix_seconds(_col(ts))


def hour_start(ts) -> Column:
    """The UTC hour an instant falls in, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))
