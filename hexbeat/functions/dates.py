"""Date parsing, formatting and bucketing.

Weeks run from Monday to Sunday. Weeks and months are indexed by consecutive integers, so gaps, lags and window
frames reduce to simple arithmetic. Each period is labelled by its last day.
"""

from __future__ import annotations

from calendar import monthrange
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_PATTERN = "yyyy-MM-dd"
ENGLISH_PATTERN = "MMMM dd, yyyy"
FRENCH_MONTHS = "janvier février mars avril mai juin juillet août septembre octobre novembre décembre".split()

_ISO_DATE_REGEX = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_FIRST_MONDAY = date(1970, 1, 5)


def date_literal(day: date | None) -> Column:
    """Return a date literal that is independent of the time zone and supports predicate pushdown."""
    return F.lit(day and day.isoformat()).cast("date")


def parse_date(text: Column, strict: bool = True) -> Column:
    """Parse a zero-padded ``yyyy-MM-dd`` date. Invalid input fails the job, or yields null if ``strict`` is False."""
    day = F.when(text.rlike(_ISO_DATE_REGEX), text.try_cast("date"))
    if not strict:
        return day
    return F.when(
        text.isNotNull(),
        F.coalesce(
            day, F.raise_error(F.concat(F.lit("Not a yyyy-MM-dd date: "), text))
        ),
    )


def iso_date(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM-dd``."""
    return F.date_format(day, ISO_PATTERN)


def localized_date(day: Column, lang: Column) -> Column:
    """A date written like ``05 août 2022`` in French and like ``August 05, 2022`` in any other language."""
    month_name = F.element_at(F.lit(FRENCH_MONTHS), F.month(day))
    french_date = F.concat(
        F.date_format(day, "dd "), month_name, F.date_format(day, " yyyy")
    )
    return F.when(lang == "fr", french_date).otherwise(
        F.date_format(day, ENGLISH_PATTERN)
    )


def month_index(day: Column | str) -> Column:
    """Return the index of the month containing a date."""
    return F.year(day) * 12 + F.month(day) - 1


def month_end(index: Column) -> Column:
    """Return the last day of the month with the given index."""
    return F.last_day(
        F.add_months(date_literal(date.min), index - month_index_of(date.min))
    )


def week_index(day: Column | str) -> Column:
    """Return the index of the week containing a date."""
    return F.floor(F.datediff(day, date_literal(_FIRST_MONDAY)) / 7).cast("int")


def week_end(index: Column) -> Column:
    """Return the Sunday of the week with the given index."""
    return F.date_add(date_literal(_FIRST_MONDAY), index * 7 + 6)


def explode_periods(periods: range) -> Column:
    """Explode each row into one row per period, building a dense calendar without a join."""
    return F.explode(
        F.sequence(F.lit(periods[0]), F.lit(periods[-1]))
        if periods
        else F.lit([]).cast("array<int>")
    )


def is_in_periods(index: Column, periods: range) -> Column:
    """Check whether a week or month index is in ``periods``."""
    return index.between(periods.start, periods.stop - 1)


def month_index_of(day: date) -> int:
    """Return the ``month_index`` of a Python date."""
    return day.year * 12 + day.month - 1


def month_start_date(index: int) -> date:
    """Return the first day of the month with the given index, as a Python date."""
    return date(index // 12, index % 12 + 1, 1)


def week_index_of(day: date) -> int:
    """Return the ``week_index`` of a Python date."""
    return (day - _FIRST_MONDAY).days // 7


@dataclass(frozen=True)
class DateSpan:
    """The earliest and latest dates in a table. If it has no dates, both are None and all ranges are empty."""

    first: date | None
    last: date | None

    @property
    def n_days(self) -> int:
        return (self.last - self.first).days + 1 if self.last else 0

    @property
    def weeks(self) -> range:
        """Indices of the weeks that overlap the span."""
        return (
            range(week_index_of(self.first), week_index_of(self.last) + 1)
            if self.last
            else range(0)
        )

    @property
    def months(self) -> range:
        """Indices of the months that overlap the span."""
        return (
            range(month_index_of(self.first), month_index_of(self.last) + 1)
            if self.last
            else range(0)
        )

    @property
    def complete_months(self) -> range:
        """Indices of the span's months that end on or before the latest date."""
        if self.last and self.last.day < monthrange(self.last.year, self.last.month)[1]:
            return self.months[:-1]
        return self.months
