"""Date and time features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def age_days(date, anchor) -> Column:
    """Calendar days from ``date`` to ``anchor``."""
    return F.datediff(_c(anchor), _c(date))


def elapsed_days(ts, anchor) -> Column:
    """Whole 24-hour spans from ``ts`` to a later ``anchor`` (23:00 to 01:00 is 0)."""
    return F.timestamp_diff("DAY", _c(ts), _c(anchor))


def period_start(ts, grain: str) -> Column:
    """First date of the day, Monday-based week or month holding ``ts``."""
    day = F.to_date(_c(ts))
    if grain in ("day", "daily"):
        return day
    if grain in ("week", "weekly"):
        return F.trunc(day, "week")
    if grain in ("month", "monthly"):
        return F.trunc(day, "month")
    raise ValueError(f"unknown grain {grain!r}")


def weekday_number(ts) -> Column:
    """Day of the week with Monday = 0 and Sunday = 6."""
    return F.weekday(_c(ts))


def is_weekend(ts) -> Column:
    """Saturday or Sunday."""
    return F.weekday(_c(ts)) >= 5


WEEKDAY_ABBREVIATIONS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def weekday_abbreviation(weekday_no) -> Column:
    """``Mon`` .. ``Sun`` from a Monday = 0 weekday number."""
    return F.element_at(F.array(*[F.lit(d) for d in WEEKDAY_ABBREVIATIONS]), _c(weekday_no) + 1)


def time_period(hour) -> Column:
    """Part of day: morning 6-11, afternoon 12-17, evening 18-23, else night."""
    h = _c(hour)
    return (F.when(h.between(6, 11), "Morning (6-11)")
            .when(h.between(12, 17), "Afternoon (12-17)")
            .when(h.between(18, 23), "Evening (18-23)")
            .otherwise("Night (0-5)"))


def day_type(weekend_flag) -> Column:
    """``Weekend`` or ``Weekday``; an unknown flag counts as a weekday."""
    return F.when(_c(weekend_flag), "Weekend").otherwise("Weekday")


def is_business_hours(hour) -> Column:
    """1 for hours 9 to 17 inclusive, else 0."""
    return F.when(_c(hour).between(9, 17), 1).otherwise(0)
