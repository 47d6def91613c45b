"""Zone-free wall-clock time expressions.

Trip times are wall-clock texts without a zone. Every day has 86,400
seconds, so all arithmetic runs on whole seconds since
1970-01-01 00:00:00 of the wall clock and never consults the session time
zone. Spark's own ``date_trunc``/``date_format`` on ``timestamp_ntz`` do
consult it, so they are avoided here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact shape of a trip time text: yyyy-MM-dd HH:mm:ss, two-digit fields.
TIME_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

HALF_HOUR_S = 1800
MINUTE_S = 60
HOUR_S = 3600
DAY_S = 86400


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def parse_wallclock(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` into ``timestamp_ntz``; anything else is null.

    The shape check rejects unpadded fields, fractions, a ``T`` separator and
    trailing blanks, which a plain cast would accept. The cast then rejects
    hour 24, minute or second 60 and days that do not exist (``02-30``).
    """
    return F.when(text.rlike(TIME_TEXT_PATTERN), text.try_cast("timestamp_ntz"))


def epoch_seconds(ts: Column) -> Column:
    """Whole wall-clock seconds since 1970-01-01 00:00:00 (bigint)."""
    return (ts - _epoch()).cast("bigint")


def from_epoch_seconds(seconds: Column) -> Column:
    """Inverse of :func:`epoch_seconds`, as ``timestamp_ntz``."""
    zero = F.lit(0)
    return _epoch() + F.make_dt_interval(zero, zero, zero, seconds)


def floor_seconds(seconds: Column, width: int) -> Column:
    """Start of the ``width``-second bucket holding ``seconds`` (floor, also below 0)."""
    return seconds - F.pmod(seconds, F.lit(width))


def floor_ts(ts: Column, width: int) -> Column:
    """Truncate a ``timestamp_ntz`` to a whole ``width``-second bucket."""
    return from_epoch_seconds(floor_seconds(epoch_seconds(ts), width))


def ts_text(ts: Column, length: int) -> Column:
    """First ``length`` characters of ``yyyy-MM-dd HH:mm:ss``: 4 year, 7 month, 10 day, 16 minute."""
    return F.substring(ts.cast("string"), 1, length)


def minute_label(ts: Column) -> Column:
    """Report label ``yyyy-MM-dd HH:mm``."""
    return ts_text(ts, 16)


def year_of(ts: Column) -> Column:
    """Calendar year of a wall-clock time, as int."""
    return ts_text(ts, 4).cast("int")
