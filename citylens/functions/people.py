"""Expressions over user profiles: ages, shares, age bands and registration dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from citylens.functions.numeric import int_div, round_ratio

# The reports' as-of date.
REPORT_DATE = dt.date(2022, 10, 26)
_EPOCH = dt.date(1970, 1, 1)


def epoch_day(day: dt.date | str) -> int:
    """Days since 1970-01-01 of a date or an ISO date string (validated in Python)."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return (day - _EPOCH).days


def age_years(birth_days: Column | str, as_of: dt.date | str | Column = REPORT_DATE) -> Column:
    """Age in 365-day years, rounded half away from zero, as an int.

    ``birth_days`` counts days since 1970-01-01, as does ``as_of`` where it is a column.  Thirty years and 183 days is 31;
    182 days rounds down.  ``k / 365`` is never exactly a half, so the rounding
    direction never depends on ties.  No range check: a future birth date gives
    zero or a negative age.  Day arithmetic keeps the time zone out of it.
    """
    b = F.col(birth_days) if isinstance(birth_days, str) else birth_days
    days = (as_of if isinstance(as_of, Column) else F.lit(epoch_day(as_of))) - b
    return (F.signum(days) * int_div(F.abs(days) * 2 + 365, F.lit(730))).cast("int")


def share(part: Column, whole: Column, digits: int = 2) -> Column:
    """``part / whole`` rounded half away from zero; NULL when ``whole`` is 0."""
    return round_ratio(part, whole, digits)


def age_band(age: Column, width: int = 10) -> Column:
    """Lower bound of the ``width``-year band holding ``age`` (floor division)."""
    return (F.floor(age / F.lit(width)) * width).cast("int")


def millis_to_utc_date(millis: Column | str) -> Column:
    """UTC calendar date of a millisecond Unix time."""
    m = F.col(millis) if isinstance(millis, str) else millis
    return F.date_from_unix_date(F.floor(m / F.lit(86_400_000)).cast("int"))
