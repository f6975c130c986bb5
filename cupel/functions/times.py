"""Timestamp helpers. Timestamps are stored as naive UTC, so results do not depend on the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, timestamp_add, unix_micros

EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def time_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``lit`` would interpret the value in the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def as_utc(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to naive UTC, including in the ambiguous hour of a DST transition."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), time_literal(EPOCH))


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, floored. ``timestamp_diff`` would apply the session time zone."""
    return floor((end - start).cast("decimal(18, 6)")).cast("bigint")
