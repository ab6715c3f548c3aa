"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def time_bucket_start(ts: str, width: timedelta) -> Column:
    """Return the start of the epoch-aligned time bucket containing `ts`."""
    epoch_micros = f"unix_micros({ts})"
    return F.expr(
        f"timestamp_micros({epoch_micros} - pmod({epoch_micros}, {to_microseconds(width)}))"
    )


def to_utc_ntz(ts: str) -> Column:
    """Convert `ts` to a UTC timestamp without time zone."""
    return F.expr(
        f"timestampadd(MICROSECOND, unix_micros({ts}), TIMESTAMP_NTZ '1970-01-01')"
    )


def utc_date(ts: str) -> Column:
    return to_utc_ntz(ts).cast("date")
