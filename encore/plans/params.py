"""Parameter parsing shared by the jobs."""

from __future__ import annotations

import datetime as dt

UTC = dt.timezone.utc

# Default reporting instant of the charts and checks: 2025-01-01 00:00 UTC.
DEFAULT_AS_OF = dt.datetime(2025, 1, 1, tzinfo=UTC)


def as_utc(value: str | dt.datetime | dt.date | None, default: dt.datetime = DEFAULT_AS_OF) -> dt.datetime:
    """A timezone-aware UTC instant from text, a date or a datetime."""
    if value is None:
        return default
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return value.astimezone(UTC)
