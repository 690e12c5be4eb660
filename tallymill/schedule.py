"""Scheduling helpers for the daily load."""

from __future__ import annotations

from datetime import date, timedelta

# Each day's import runs at 12:05 the next day; records received after this cutoff are late.
IMPORT_DELAY = timedelta(days=1, hours=12, minutes=5)


def days_between(start_date: date, end_date: date) -> list[date]:
    """Return every date from ``start_date`` to ``end_date``, inclusive."""
    if end_date < start_date:
        raise ValueError(f"the last day, {end_date}, is before the first, {start_date}")
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]
