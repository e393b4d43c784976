"""Date expressions over the warehouse's text dates.

``TIME_ID`` is stored as ``yyyyMMdd`` text exactly as the feed built it, so
impossible dates survive loading. Month membership is decided by comparing text
against the month's bounds, and a real-date check is explicit where needed.
Everything is arithmetic or ``try_`` functions, so bad input never raises under
ANSI mode.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clock_year() -> int:
    """Year of the run's clock (UTC); the default upper bound for billing periods."""
    return _dt.datetime.now(_dt.timezone.utc).year


def time_id(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """Year, then month and day left-padded to two characters (cut if longer); null if any is null."""
    return F.concat(_col(year), F.lpad(_col(month), 2, "0"), F.lpad(_col(day), 2, "0"))


def is_leap(year: Column) -> Column:
    return ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)


def days_in_month(year: Column, month: Column) -> Column:
    """Length of a month in the proleptic Gregorian calendar (month assumed 1-12)."""
    return (F.when(month == 2, F.when(is_leap(year), 29).otherwise(28))
            .when(month.isin(4, 6, 9, 11), 30)
            .otherwise(31))


def period_refused(year: Column, month: Column, current_year: int) -> Column:
    """A billing period is refused for months outside 1-12 and years below 1 or in the future."""
    return (month < 1) | (month > 12) | (year < 1) | (year > F.lit(current_year))


def first_day(year: Column, month: Column) -> Column:
    """'yyyyMM01' with the year as four digits."""
    return F.concat(F.lpad(year.cast("string"), 4, "0"), F.lpad(month.cast("string"), 2, "0"), F.lit("01"))


def last_day(year: Column, month: Column) -> Column:
    """'yyyyMMdd' of the month's last day."""
    return F.concat(F.lpad(year.cast("string"), 4, "0"), F.lpad(month.cast("string"), 2, "0"),
                    F.lpad(days_in_month(year, month).cast("string"), 2, "0"))


def period_bounds(year: Column | str, month: Column | str, current_year: int) -> tuple[Column, Column]:
    """(FIRST_DAY, LAST_DAY) of a period, both null when the period is refused."""
    y, m = _col(year), _col(month)
    ok = ~period_refused(y, m, current_year)
    return F.when(ok, first_day(y, m)), F.when(ok, last_day(y, m))


def billing_year_month(tid: Column | str, current_year: int) -> tuple[Column, Column]:
    """(YEAR, MONTH) a transaction is billed in, or nulls when its date is in no month.

    The year and month are read from the first six characters; the transaction
    belongs to them only if the whole TIME_ID lies within that month's bounds as
    text, so '20180230' and null dates belong to no month.
    """
    t = _col(tid)
    y = F.substring(t, 1, 4).try_cast("int")
    m = F.substring(t, 5, 2).try_cast("int")
    lo, hi = period_bounds(y, m, current_year)
    inside = t.between(lo, hi)
    return F.when(inside, y), F.when(inside, m)


def real_date(tid: Column | str) -> Column:
    """The date a yyyyMMdd text names, or null if it names no Gregorian date."""
    t = _col(tid)
    return F.when(t.rlike(r"\A[0-9]{8}\z"), F.try_to_date(t, "yyyyMMdd"))


def date_of_parts(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """The date the three text parts name, or null when they name no Gregorian date.

    Each part is read as a whole number (a three-digit day is not cut, unlike in
    TIME_ID), so ('2018', '2', '123') and ('2018', '2', '30') give null.
    """
    parts = [_col(c).try_cast("int") for c in (year, month, day)]
    valid = (parts[0] >= 1) & (parts[0] <= 9999) & parts[1].between(1, 12) & parts[2].between(1, 31)
    text = F.format_string("%04d-%02d-%02d", *parts)
    return F.when(valid, F.try_to_date(text, "yyyy-MM-dd"))
