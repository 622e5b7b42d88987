"""SQL date expressions for timestamps without a time zone.

Every expression casts to date first. Truncating or formatting the timestamp directly would convert
it through the session time zone and shift values that fall in a daylight saving gap.
"""

from __future__ import annotations


def day_of(time: str) -> str:
    return f"CAST({time} AS DATE)"


def month_of(time: str) -> str:
    """Return SQL for the first day of the timestamp's month."""
    return f"trunc({day_of(time)}, 'month')"


def date_id(time: str) -> str:
    """Return SQL for the integer date key in yyyymmdd format."""
    date_expr = day_of(time)
    return f"(year({date_expr}) * 10000 + month({date_expr}) * 100 + day({date_expr}))"


def days_between(start: str, end: str) -> str:
    """Return SQL for the calendar days from ``start`` to ``end``, ignoring the time of day."""
    return f"datediff({day_of(end)}, {day_of(start)})"
