"""Strict UTC time parsing and bucket arithmetic, independent of session zone.

Event times are text such as ``2024-03-01 09:00:00``. They are read strictly
(padded fields, no fraction, no ``T``) as UTC and carried as epoch seconds,
so buckets are plain integer arithmetic and format back identically on any
session time zone. Unreadable text gives NULL, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
COMPACT_TIME_FORMAT = "yyyyMMddHHmmss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc(text: Column | str, fmt: str = EVENT_TIME_FORMAT) -> Column:
    """Text in ``fmt`` read as a UTC instant (TIMESTAMP); NULL if unreadable.

    An explicit ``+00:00`` offset is appended and parsed, so the session
    zone never applies.
    """
    return F.try_to_timestamp(F.concat(_col(text), F.lit("+00:00")), F.lit(fmt + "XXX"))


def epoch_seconds(text: Column | str, fmt: str = EVENT_TIME_FORMAT) -> Column:
    """Text in ``fmt`` read as UTC, as epoch seconds (BIGINT); NULL if unreadable."""
    return F.unix_seconds(parse_utc(text, fmt))


def bucket_start(seconds: Column | str, width: int = 300) -> Column:
    """Floor epoch seconds to a multiple of ``width`` (also before 1970)."""
    s = _col(seconds)
    return s - F.pmod(s, F.lit(int(width)))


def utc_date(seconds: Column | str) -> Column:
    """The UTC calendar date (DATE) of epoch seconds."""
    s = _col(seconds)
    return F.date_from_unix_date(((s - F.pmod(s, F.lit(86400))) / 86400).cast("int"))


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def format_utc(seconds: Column | str) -> Column:
    """Epoch seconds as ``yyyy-MM-dd HH:mm:ss`` text in UTC."""
    s = _col(seconds)
    sod = F.pmod(s, F.lit(86400))
    return F.concat(
        utc_date(s).cast("string"),
        F.lit(" "),
        _two(F.floor(sod / 3600)),
        F.lit(":"),
        _two(F.floor(F.pmod(sod, F.lit(3600)) / 60)),
        F.lit(":"),
        _two(F.pmod(sod, F.lit(60))),
    )


def bucket_label(text: Column | str, width: int = 300, fmt: str = EVENT_TIME_FORMAT) -> Column:
    """The start of the ``width``-second bucket of an event time, as text.

    NULL when the time is unreadable; such records still count, in a NULL
    bucket.
    """
    return format_utc(bucket_start(epoch_seconds(text, fmt), width))


def floor_timestamp(ts: Column | str, seconds: int) -> Column:
    """Truncate a TIMESTAMP to a multiple of ``seconds`` since the epoch (UTC)."""
    micros = F.unix_micros(_col(ts))
    step = int(seconds) * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def lateness_seconds(arrival: Column | str, event_seconds: Column | str) -> Column:
    """Arrival TIMESTAMP minus event epoch seconds, whole seconds truncated."""
    diff = F.unix_micros(_col(arrival)) - _col(event_seconds) * F.lit(1_000_000)
    return (diff / F.lit(1_000_000)).cast("bigint")
