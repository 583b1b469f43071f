"""Calendar helpers that work on UTC instants whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_as_utc(c) -> Column:
    """A TIMESTAMP_NTZ wall-clock time read as UTC, as a TIMESTAMP instant.

    Built from the date and time-of-day fields, which do not depend on the
    session time zone, unlike a plain cast.
    """
    c = _col(c)
    micros = (F.unix_date(F.to_date(c)).cast("long") * MICROS_PER_DAY
              + F.hour(c).cast("long") * MICROS_PER_HOUR
              + F.minute(c).cast("long") * 60 * MICROS_PER_SECOND
              + (F.date_part(F.lit("SECOND"), c) * MICROS_PER_SECOND).cast("long"))
    return F.timestamp_micros(micros)


def utc_date(c) -> Column:
    """The UTC calendar date of a TIMESTAMP."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / MICROS_PER_DAY).cast("int"))


def utc_floor(c, seconds: int) -> Column:
    """A TIMESTAMP truncated to a multiple of ``seconds`` since the epoch."""
    step = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(F.floor(F.unix_micros(_col(c)) / step) * step)


def utc_hour(c) -> Column:
    """A TIMESTAMP truncated to its UTC hour."""
    return utc_floor(c, 3_600)


def date_start(c) -> Column:
    """Midnight UTC at the start of a DATE, as a TIMESTAMP."""
    return F.timestamp_micros(F.unix_date(_col(c)).cast("long") * MICROS_PER_DAY)


def utc_timestamp(text: str) -> Column:
    """A literal instant from ``yyyy-MM-dd HH:mm:ss`` text read as UTC."""
    return F.to_timestamp(F.lit(text + "Z"), "yyyy-MM-dd HH:mm:ssX")


def hours_between(later, earlier) -> Column:
    """Hours from ``earlier`` to ``later`` with fractions, as DOUBLE."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_HOUR))
