"""SQL expressions for timestamps and durations. All timestamps are ``timestamp_ntz``, with no time zone conversion."""

import datetime as dt
import re

from pulselake.functions.sql import literal, regex_full_match

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?"
_OFFSET_PATTERN = r" [+-]\d{4}"
_ISO_TIMESTAMP_PATTERN = (
    rf"^({_DATE_PATTERN}(?:\z|[ T]{_TIME_PATTERN}))(?:{_OFFSET_PATTERN})?\z"
)
_DURATION_PATTERN = r"\d{1,6}:[0-5]\d:[0-5]\d"

_DATE_FIELDS = ("yyyy", "MM", "dd")
_TIME_FIELDS = ("HH", "mm", "ss")

MICROS_PER_SECOND = 1_000_000


def parse_event_time(text: str, time_format: str | None = None) -> str:
    """Parse ``text`` as a wall-clock timestamp, or return null if it is invalid.

    The default format is ``YYYY-MM-DD``, optionally followed by a time and then a UTC offset, which is
    ignored. Pass ``time_format`` to use another format, such as ``dd/MM/yyyy HH:mm:ss``.
    """
    iso_text = text if time_format is None else _to_iso_format(text, time_format)
    return f"try_cast(regexp_extract({iso_text}, {literal(_ISO_TIMESTAMP_PATTERN)}, 1) AS timestamp_ntz)"


def _to_iso_format(text: str, time_format: str) -> str:
    """Convert a fixed-width timestamp string to ISO format, or null if it doesn't match ``time_format``."""
    if any(time_format.count(field) != 1 for field in _DATE_FIELDS):
        raise ValueError(
            f"time format {time_format!r} must hold each of {', '.join(_DATE_FIELDS)} once"
        )

    def extract_field(field: str) -> str:
        if field not in time_format:
            return "'00'"
        return f"substr({text}, {time_format.index(field) + 1}, {len(field)})"

    field_pattern = "|".join(_DATE_FIELDS + _TIME_FIELDS)
    pattern = re.sub(
        field_pattern, lambda match: r"\d" * len(match[0]), re.escape(time_format)
    )
    date, time = (
        ", ".join(map(extract_field, fields)) for fields in (_DATE_FIELDS, _TIME_FIELDS)
    )
    return f"if({regex_full_match(text, pattern)}, concat_ws('-', {date}) || ' ' || concat_ws(':', {time}), NULL)"


def date_parts(timestamp: str) -> dict[str, str]:
    """Return expressions for the ``year``, ``month`` and ``day`` partition columns used in every zone."""
    return {
        "year": f"year({timestamp})",
        "month": f"month({timestamp})",
        "day": f"day({timestamp})",
    }


def midnight_literal(day: dt.date) -> str:
    """Return a timestamp literal for the start of ``day``."""
    return f"TIMESTAMP_NTZ '{day.isoformat()}'"


def duration_seconds(text: str) -> str:
    """Parse an ``H:MM:SS`` duration with up to six hour digits into seconds. Any other input gives null."""
    hours = f"bigint(substring_index({text}, ':', 1))"
    minutes = f"bigint(substr({text}, -5, 2))"
    seconds = f"bigint(substr({text}, -2))"
    return f"if({regex_full_match(text, _DURATION_PATTERN)}, {hours} * 3600 + {minutes} * 60 + {seconds}, NULL)"


def seconds_to_minutes(seconds: str) -> str:
    """Convert seconds to minutes without rounding."""
    return f"(({seconds}) / 60D)"


def add_seconds(timestamp: str, seconds: str) -> str:
    """Add ``seconds`` to a wall-clock timestamp."""
    return f"({timestamp} + ({seconds}) * INTERVAL 1 SECOND)"


def wall_clock_micros(timestamp: str) -> str:
    """Return microseconds since 0001-01-01. The result is never negative, so integer division rounds down."""
    return f"(({timestamp} - {midnight_literal(dt.date.min)}) div INTERVAL '0.000001' SECOND)"


def time_bucket(timestamp: str, bucket_seconds: int) -> str:
    """Return the index of the fixed-width time bucket that contains ``timestamp``."""
    return f"({wall_clock_micros(timestamp)} div {bucket_seconds * MICROS_PER_SECOND})"


def seconds_between(start: str, end: str) -> str:
    """Return ``end`` minus ``start`` in whole seconds, rounded toward negative infinity."""
    return f"bigint(floor(cast({end} - {start} AS decimal(18, 6))))"
