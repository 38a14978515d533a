"""Date helpers: periods from file names, Spanish day names, holiday calendar.

All of it is Column arithmetic. The holiday calendar follows the national
rules the reports were built on: fixed holidays, holidays moved one day later
when they fall Tuesday to Saturday, Easter-relative holidays, an extra Monday
for two national days that fall on a Sunday, and a final pass that moves a
Monday holiday one week later when the day before it is also a holiday.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish weekday names, Monday first, as shown in the calendar dimension.
WEEKDAY_NAMES = ["Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo"]
# The same names upper-case without accents, as written in visit plans.
WEEKDAY_KEYS = ["LUNES", "MARTES", "MIERCOLES", "JUEVES", "VIERNES", "SABADO", "DOMINGO"]

# Holidays kept on their date: (month, day).
FIXED_HOLIDAYS = [(1, 1), (5, 1), (7, 20), (8, 7), (12, 8), (12, 25)]
# Holidays moved one day later when they fall Tuesday to Saturday: (month, day).
MOVED_HOLIDAYS = [(1, 6), (3, 19), (6, 29), (8, 15), (10, 12), (11, 1), (11, 11)]
# Holidays as day offsets from Easter Sunday.
EASTER_OFFSETS = [-3, -2, 43, 60, 68]
# National days that add the next Monday when they fall on a Sunday: (month, day).
SUNDAY_OBSERVED = [(7, 20), (8, 7)]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_weekday(d: Column) -> Column:
    """1 = Monday … 7 = Sunday."""
    return ((F.dayofweek(d) + 5) % 7) + 1


def weekday_name(d: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), iso_weekday(d))


def weekday_key(d: Column) -> Column:
    """Upper-case Spanish weekday without accents (``MIERCOLES``), the visit-plan form."""
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_KEYS]), iso_weekday(d))


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def period_from_name(name: Column | str) -> dict[str, Column]:
    """Year, month, first and last day of the period named in a file name.

    The leftmost run of four digits followed by an optional ``-``/``_`` and two
    digits gives year and month; no match or a month outside 1..12 gives nulls.
    """
    n = _col(name)
    pattern = r"(\d{4})[-_]?(\d{2})"
    matched = n.rlike(pattern)
    year = F.regexp_extract(n, pattern, 1).try_cast("int")
    month = F.regexp_extract(n, pattern, 2).try_cast("int")
    ok = matched & month.between(1, 12)
    start = F.when(ok, F.make_date(year, month, F.lit(1)))
    return {
        "year": F.when(ok, year),
        "month": F.when(ok, month),
        "period_start": start,
        "period_end": F.last_day(start),
    }


def easter_sunday(year: Column) -> Column:
    """Gregorian Easter Sunday of ``year`` (anonymous Gregorian computus), as a date."""
    y = year
    a = y % 19
    b = F.floor(y / 100)
    c = y % 100
    d = F.floor(b / 4)
    e = b % 4
    f = F.floor((b + 8) / 25)
    g = F.floor((b - f + 1) / 3)
    h = (19 * a + b - d - g + 15) % 30
    i = F.floor(c / 4)
    k = c % 4
    l_ = (32 + 2 * e + 2 * i - h - k) % 7
    m = F.floor((a + 11 * h + 22 * l_) / 451)
    month = F.floor((h + l_ - 7 * m + 114) / 31)
    day = ((h + l_ - 7 * m + 114) % 31) + 1
    return F.make_date(y.cast("int"), month.cast("int"), day.cast("int"))


def holidays_of_year(year: Column) -> Column:
    """Sorted array of the holiday dates of ``year``."""
    y = year.cast("int")
    fixed = [F.make_date(y, F.lit(m), F.lit(d)) for m, d in FIXED_HOLIDAYS]
    moved = []
    for m, d in MOVED_HOLIDAYS:
        day = F.make_date(y, F.lit(m), F.lit(d))
        moved.append(F.when(iso_weekday(day).between(2, 6), F.date_add(day, 1)).otherwise(day))
    easter = easter_sunday(y)
    relative = [F.date_add(easter, off) for off in EASTER_OFFSETS]
    observed = []
    for m, d in SUNDAY_OBSERVED:
        day = F.make_date(y, F.lit(m), F.lit(d))
        observed.append(F.when(iso_weekday(day) == 7, F.date_add(day, 1)))
    base = F.array_sort(F.array_distinct(F.array_compact(F.array(*fixed, *moved, *relative, *observed))))
    # Monday after a holiday: move it a week later; scan the updated sorted list
    # from its second element, one position per step.
    return F.aggregate(
        F.sequence(F.lit(1), F.size(base) - 1),
        base,
        lambda acc, i: F.when(
            (i < F.size(acc))
            & (iso_weekday(acc[i]) == 1)
            & (F.date_add(acc[i], -1) == acc[i - 1]),
            F.array_sort(F.array_distinct(F.concat(
                F.filter(acc, lambda x: x != acc[i]), F.array(F.date_add(acc[i], 7))))),
        ).otherwise(acc),
    )


# Date layouts found in exported sheets, tried in this order.
DATE_LAYOUTS = ["yyyy-MM-dd", "yyyy/MM/dd", "dd/MM/yyyy", "yyyy-MM-dd HH:mm:ss"]
DAY_FIRST_LAYOUTS = ["d/M/yyyy", "d-M-yyyy", "d/M/yy", "yyyy-MM-dd"]


def parse_date_any(c: Column | str) -> Column:
    """First layout that parses gives the date; zero dates (``0000-…``) and text that fits none give null."""
    c = F.trim(_col(c))
    parsed = F.coalesce(*[F.to_date(F.try_to_timestamp(c, F.lit(f))) for f in DATE_LAYOUTS])
    return F.when(~c.startswith("0000"), parsed)


def parse_date_dayfirst(c: Column | str) -> Column:
    """Day-first dates (``31/01/2024``), the layout of some ERP exports."""
    c = F.trim(_col(c))
    return F.coalesce(*[F.to_date(F.try_to_timestamp(c, F.lit(f))) for f in DAY_FIRST_LAYOUTS])


def hms(seconds: Column) -> Column:
    """Signed whole seconds as ``HH:MM:SS`` (hours may exceed 24)."""
    s = seconds.cast("bigint")
    a = F.abs(s)
    text = F.format_string("%02d:%02d:%02d", F.floor(a / 3600).cast("bigint"), F.floor((a % 3600) / 60).cast("bigint"), a % 60)
    return F.when(s < 0, F.concat(F.lit("-"), text)).when(s.isNotNull(), text)


def time_span(start: Column | str, end: Column | str) -> Column:
    """``end - start`` as ``HH:MM:SS``; ``-`` when either side is missing."""
    secs = F.timestamp_diff("SECOND", _col(start), _col(end))
    return F.coalesce(hms(secs), F.lit("-"))


def report_window(name: str, today) -> tuple:
    """Named reporting windows as (first day, last day): ``day`` (yesterday), ``month_to_date``, ``previous_month``."""
    if name == "day":
        d = today - dt.timedelta(days=1)
        return d, d
    if name == "month_to_date":
        return today.replace(day=1), today
    if name == "previous_month":
        last = today.replace(day=1) - dt.timedelta(days=1)
        return last.replace(day=1), last
    raise ValueError(f"unknown window {name!r}; expected day, month_to_date or previous_month")


def recent_periods(d: Column | str, months: int = 3) -> Column:
    """``YYYYMM`` labels of the month of ``d`` and the months before it, oldest first."""
    base = F.trunc(_col(d), "month")
    return F.transform(F.sequence(F.lit(1 - months), F.lit(0)), lambda k: F.date_format(F.add_months(base, k), "yyyyMM"))
