"""Event-time expressions.

All arithmetic is done on whole epoch seconds, so results never depend on the
session time zone; timestamps are built from seconds only at the edges.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one text layout the order feed uses for times, read as UTC.
ORDER_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(epoch_s: str | Column) -> Column:
    """The instant ``epoch_s`` seconds after 1970-01-01 00:00:00 UTC."""
    return F.timestamp_seconds(_col(epoch_s))


def floor_div(value: str | Column, step: int) -> Column:
    """Integer floor of ``value / step``, exact for negative values too."""
    v = _col(value)
    return ((v - F.pmod(v, F.lit(step))) / F.lit(step)).cast("bigint")


def utc_text_seconds(text: str | Column) -> Column:
    """Epoch seconds of ``text`` read strictly as ``yyyy-MM-dd HH:mm:ss`` UTC, else null.

    The parse is strict: exactly that layout, real calendar values only, no
    surrounding white space. The explicit offset keeps it independent of the
    session time zone.
    """
    parsed = F.try_to_timestamp(
        F.concat(_col(text), F.lit(" +0000")), F.lit(ORDER_TIME_PATTERN + " xx")
    )
    shaped = _col(text).rlike(r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z")
    return F.when(shaped, F.unix_seconds(parsed))


def utc_wall_clock(ts: str | Column, pattern: str) -> Column:
    """Render an instant as UTC wall-clock text, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(_col(ts), F.current_timezone()), pattern)


def hour_start(epoch_s: str | Column) -> Column:
    """Start of the UTC clock hour holding ``epoch_s``."""
    return F.timestamp_seconds(floor_div(epoch_s, 3600) * 3600)


def utc_day(epoch_s: str | Column) -> Column:
    """UTC calendar day holding ``epoch_s``."""
    return F.date_from_unix_date(floor_div(epoch_s, 86400).cast("int"))
