"""ISO 8601 instants: parsing dump times and rendering them back as UTC text."""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Second-precision ISO 8601 with a 'Z' or a +HH:MM / -HH:MM offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})$"
ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"
UTC_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def parse_instant(c: Column) -> Column:
    """The instant a dump time names, or null.

    Only ``yyyy-MM-ddTHH:mm:ss`` followed by ``Z`` or a numeric offset is
    accepted, and the fields must name a real calendar time: 30 February,
    hour 24, fractions of a second and date-only values give null. Spark's
    parser resolves strictly, so no calendar arithmetic is needed here.
    """
    parsed = F.try_to_timestamp(c, F.lit(ISO_INSTANT_FORMAT))
    return F.when(c.rlike(ISO_INSTANT_PATTERN), parsed)


def format_utc(c: Column) -> Column:
    """Render an instant as ``yyyy-MM-ddTHH:mm:ssZ`` in UTC, whatever the
    session time zone. ``to_csv`` takes its own time zone, so the text is right
    across daylight-saving changes, where shifting the value and formatting in
    the session zone would be an hour off."""
    return F.to_csv(F.struct(c), {"timeZone": "UTC", "timestampFormat": UTC_TEXT_FORMAT})


_ISO_RE = re.compile(ISO_INSTANT_PATTERN)


def parse_instant_arg(text: str | None, name: str = "cutoff") -> _dt.datetime | None:
    """Parse a job argument by the same rule as :func:`parse_instant`.

    ``None`` stays ``None`` (the caller picks its default). Anything else that
    is not a valid instant raises ``ValueError`` rather than falling back to a
    default, so that a typo cannot silently change what a job computes.
    """
    if text is None:
        return None
    if isinstance(text, _dt.datetime):
        if text.tzinfo is None:
            raise ValueError(f"{name} must carry a time zone")
        return text.astimezone(_dt.timezone.utc)
    if not _ISO_RE.match(text):
        raise ValueError(f"{name} is not yyyy-MM-ddTHH:mm:ss with Z or an offset: {text!r}")
    try:
        value = _dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError as exc:
        raise ValueError(f"{name} names no real time: {text!r}") from exc
    return value.astimezone(_dt.timezone.utc)


def utc(year: int, month: int = 1, day: int = 1) -> _dt.datetime:
    """Midnight UTC of a day, as an aware datetime usable in ``F.lit``."""
    return _dt.datetime(year, month, day, tzinfo=_dt.timezone.utc)


def now_utc() -> _dt.datetime:
    """The job's start time, fixed once so every stage sees the same cutoff."""
    return _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)
