"""Date arithmetic that avoids timestamps, so results are independent of the session time zone."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    date_add,
    datediff,
    dayofmonth,
    inline,
    least,
    lit,
    pmod,
    struct,
    trunc,
    when,
)

# Default reporting cutoff date; jobs can override it.
AS_OF = date(2024, 12, 31)

# Sentinel end date for open-ended periods.
OPEN_END = date(2099, 12, 31)


def month_of(day: Column | str) -> Column:
    """Truncate a date to the first of the month, the month key used by every table."""
    return trunc(day, "month")


def months_apart(later: Column | str, earlier: Column | str) -> Column:
    """Return the number of month boundaries between two dates."""
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


def coalesce_open_end(end_date: Column | str) -> Column:
    """Replace a null end date with `OPEN_END`."""
    return coalesce(end_date, lit(OPEN_END))


def calendar_periods(day: Column | str, *grains: str) -> Column:
    """Explode a date into one (grain, period_start) row per requested grain: 'month', 'quarter' or 'year'."""
    periods = [
        struct(lit(grain).alias("grain"), trunc(day, grain).alias("period_start"))
        for grain in grains
    ]
    return inline(array(*periods))


def billing_day(start: Column, step_months: Column, steps: Column) -> Column:
    """Advance `start` by `steps` intervals of `step_months` months, clamping to the month end at each step.

    Clamping accumulates (January 31, February 28, March 28), so the day of the month is the minimum
    across all steps. Only four steps can lower it: the first two, as no three consecutive months have
    31 days, and the next two Februaries, of which at most one has 29. No recursion is needed.
    """
    months_to_february = pmod(lit(1) - F.month(start), lit(12)) + 1
    candidate_days = [
        dayofmonth(add_months(start, step_months * least(steps, step)))
        for step in (lit(1), lit(2), months_to_february, months_to_february + 12)
    ]
    unclamped = add_months(start, step_months * steps)
    clamped = date_add(month_of(unclamped), least(*candidate_days) - 1)
    return when(dayofmonth(start) <= 28, unclamped).otherwise(clamped)


def month_end(day: date, month_offset: int = 0) -> date:
    """Return the last day of the month `month_offset` months from `day`."""
    year, month = divmod(day.year * 12 + day.month + month_offset, 12)
    return date(year, month + 1, 1) - timedelta(days=1)


@dataclass(frozen=True)
class CalendarUnit:
    """A time series grain, with functions to truncate a date, count periods between dates and add periods."""

    start_of: Callable[[Column], Column]
    distance: Callable[[Column, Column], Column]
    advance: Callable[[Column, Column], Column]


DAY = CalendarUnit(lambda day: day, datediff, date_add)
MONTH = CalendarUnit(month_of, months_apart, add_months)
