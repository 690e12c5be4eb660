"""Arithmetic on timestamps without a time zone (TIMESTAMP_NTZ).

Spark's ``date_trunc`` and ``unix_millis`` use the session time zone and shift timestamps that fall
into a daylight-saving gap. These functions are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def floor_div(dividend: Column, divisor: int) -> Column:
    """Return the exact integer quotient. ``dividend`` must be non-negative."""
    return F.call_function("div", dividend, F.lit(divisor))


def millis_between(start: Column, end: Column) -> Column:
    return F.call_function("div", end - start, _millisecond())


def to_millis(timestamp: Column) -> Column:
    """Return the milliseconds since 0001-01-01, an epoch that keeps the result non-negative."""
    return millis_between(_epoch(), timestamp)


def from_millis(millis: Column) -> Column:
    return add_millis(_epoch(), millis)


def millis_to_date(millis: Column) -> Column:
    return F.date_add(_epoch().cast("date"), floor_div(millis, DAY_MS).cast("int"))


def add_millis(timestamp: Column, millis: Column | int) -> Column:
    return timestamp + _millisecond() * millis


def time_bucket_index(timestamp: Column, width_ms: int) -> Column:
    """Return the index of the clock-aligned bucket of width ``width_ms`` that contains ``timestamp``."""
    return floor_div(to_millis(timestamp), width_ms)


def hour_start(timestamp: Column) -> Column:
    return from_millis(time_bucket_index(timestamp, HOUR_MS) * HOUR_MS)


def period_starts(day: Column) -> dict[str, Column]:
    """Return the start date of the period containing ``day``, keyed by grain. Weeks start on Monday."""
    return {"day": day, "week": F.trunc(day, "week"), "month": F.trunc(day, "month")}


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")


def _millisecond() -> Column:
    return F.expr("INTERVAL '0.001' SECOND")
