"""Observed US federal holidays, plus Christmas Eve and New Year's Eve.

From the year a holiday is introduced, whether a date matches it depends only on month, day and
weekday. Each rule therefore expands to a short list of (month, day, weekday) tuples, and flagging
a ride is a set lookup that needs no join to a calendar table.
"""

from calendar import FRIDAY, MONDAY, THURSDAY
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

Occurrence = tuple[int, int, int]


def _fixed_date_occurrences(month: int, day: int) -> list[Occurrence]:
    return [(month, day, weekday) for weekday in range(7)]


def _nearest_workday_occurrences(month: int, day: int) -> list[Occurrence]:
    """Return a date's observed occurrences, shifting Saturday to Friday and Sunday to Monday."""
    reference_date = date(2001, month, day)
    prev_day = reference_date - timedelta(1)
    next_day = reference_date + timedelta(1)
    unshifted = [(month, day, weekday) for weekday in range(MONDAY, FRIDAY + 1)]
    return [
        *unshifted,
        (prev_day.month, prev_day.day, FRIDAY),
        (next_day.month, next_day.day, MONDAY),
    ]


def _weekday_on_or_after_occurrences(
    month: int, first_day: int, weekday: int
) -> list[Occurrence]:
    return [(month, day, weekday) for day in range(first_day, first_day + 7)]


def _nth_weekday_occurrences(month: int, nth: int, weekday: int) -> list[Occurrence]:
    return _weekday_on_or_after_occurrences(month, 7 * nth - 6, weekday)


# Holidays in calendar order, followed by the start years of recently introduced ones.
HOLIDAYS = {
    "New Year's Day": _nearest_workday_occurrences(1, 1),
    "Martin Luther King Jr. Day": _nth_weekday_occurrences(1, 3, MONDAY),
    "Washington's Birthday": _nth_weekday_occurrences(2, 3, MONDAY),
    "Memorial Day": _weekday_on_or_after_occurrences(5, 25, MONDAY),
    "Juneteenth": _nearest_workday_occurrences(6, 19),
    "Independence Day": _nearest_workday_occurrences(7, 4),
    "Labor Day": _nth_weekday_occurrences(9, 1, MONDAY),
    "Columbus Day": _nth_weekday_occurrences(10, 2, MONDAY),
    "Veterans Day": _nearest_workday_occurrences(11, 11),
    "Thanksgiving Day": _nth_weekday_occurrences(11, 4, THURSDAY),
    "Christmas Eve": _fixed_date_occurrences(12, 24),
    "Christmas Day": _nearest_workday_occurrences(12, 25),
    "New Year's Eve": _fixed_date_occurrences(12, 31),
}
HOLIDAY_START_YEARS = {"Martin Luther King Jr. Day": 1986, "Juneteenth": 2021}


def _encode_occurrence(month, day, weekday):
    """Encode an occurrence as a single integer key. Accepts integers or columns."""
    return month * 1000 + day * 10 + weekday


def holiday_dates(start_year: int, end_year: int) -> list[date]:
    """Return the sorted, distinct holiday dates in an inclusive range of years."""
    dates = {
        date(year, month, day)
        for name, occurrences in HOLIDAYS.items()
        for year in range(
            max(start_year, HOLIDAY_START_YEARS.get(name, start_year)), end_year + 1
        )
        for month, day, weekday in occurrences
        if date(year, month, day).weekday() == weekday
    }
    return sorted(dates)


def is_holiday(date_col: Column, years: tuple[int, int] | None = None) -> Column:
    """Return whether a date is a holiday, optionally limited to the inclusive range ``years``."""
    if years:
        return date_col.isin(holiday_dates(*years))

    codes_by_start_year: dict[int | None, list[int]] = {}
    for name, occurrences in HOLIDAYS.items():
        codes = codes_by_start_year.setdefault(HOLIDAY_START_YEARS.get(name), [])
        codes.extend(_encode_occurrence(*occurrence) for occurrence in occurrences)

    date_code = _encode_occurrence(
        F.month(date_col), F.dayofmonth(date_col), F.weekday(date_col)
    )
    condition = date_code.isin(codes_by_start_year.pop(None))
    for start_year, codes in codes_by_start_year.items():
        condition |= date_code.isin(codes) & (F.year(date_col) >= start_year)
    return condition
