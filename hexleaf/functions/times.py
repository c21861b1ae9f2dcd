"""SQL expressions for dates and timestamps. All use UTC, regardless of the session time zone."""

from hexleaf.config import Interval, Settings
from hexleaf.functions.expressions import literal

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"T\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)"


def _cast_if_matches(text: str, pattern: str, data_type: str) -> str:
    anchored_pattern = literal(rf"\A{pattern}\z")
    return f"if({text} RLIKE {anchored_pattern}, try_cast({text} AS {data_type}), NULL)"


def parse_iso_timestamp(text: str) -> str:
    """Parse an ISO 8601 timestamp with seconds and a zone offset. Any other input yields null."""
    return _cast_if_matches(text, _TIMESTAMP_PATTERN, "TIMESTAMP_LTZ")


def parse_iso_date(text: str) -> str:
    return _cast_if_matches(text, _DATE_PATTERN, "DATE")


def utc_date(timestamp: str) -> str:
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def utc_timestamp(day: str, hours: int = 0) -> str:
    """Return the timestamp at 00:00 UTC on the given day, plus `hours`."""
    return f"timestamp_seconds(unix_date({day}) * 86400L + {hours * 3600})"


def hours_between(start: str, end: str) -> str:
    return f"((unix_micros({end}) - unix_micros({start})) / 3.6e9)"


def year_month(day: str) -> str:
    return f"left(string({day}), 7)"


def in_interval(day: str, interval: Interval) -> str:
    return f"({day} >= {literal(interval.start)} AND {day} < {literal(interval.end)})"


def date_sequence(interval: Interval) -> str:
    """Return an array of the dates in the interval, excluding the end date."""
    if interval.end <= interval.start:
        return "cast(array() AS array<date>)"
    return f"sequence({literal(interval.start)}, date_sub({literal(interval.end)}, 1))"


def season(day: str) -> str:
    return (
        f"array('winter', 'spring', 'summer', 'autumn')[int(month({day}) % 12 div 3)]"
    )


def in_summer_window(day: str, settings: Settings) -> str:
    first_mmdd, last_mmdd = (
        100 * m + d for m, d in (settings.summer_first_day, settings.summer_last_day)
    )
    return f"(100 * month({day}) + day({day}) BETWEEN {first_mmdd} AND {last_mmdd})"


def in_growing_season(day: str, settings: Settings) -> str:
    first_month, last_month = settings.growing_months
    return f"(month({day}) BETWEEN {first_month} AND {last_month})"
