"""The same interval and grid arithmetic as the column expressions, for planning.

Lifecycle jobs decide which ranges to touch from a handful of dates (a window's
cutoffs, its grid points, the steps of a new range).  Computing those in plain
Python avoids a Spark job per date.  The rules match
:mod:`tierline.functions.intervals` and :mod:`tierline.functions.periods`
exactly: months first (clamping to a shorter month's last day), then days,
then time; grids ``1990-01-01 + k * g`` by repeated addition.
"""

from __future__ import annotations

import calendar
import datetime as dt
import re

from tierline.functions.intervals import VALID_INTERVAL
from tierline.functions.periods import GRID_ANCHOR

_TERM = re.compile(r"([+-]?)\s*(\d{1,9})\s*(year|month|week|day|hour|minute|second)s?")
_VALID = re.compile(VALID_INTERVAL)
_MONTHS = {"year": 12, "month": 1}
_DAYS = {"week": 7, "day": 1}
_MICROS = {"hour": 3_600_000_000, "minute": 60_000_000, "second": 1_000_000}

Interval = tuple[int, int, int]


def parse(text: str | None) -> Interval | None:
    """Interval text to ``(months, days, micros)``; None when absent or invalid."""
    if text is None or not _VALID.match(text.lower()):
        return None
    months = days = micros = 0
    for sign, number, unit in _TERM.findall(text.lower()):
        n = -int(number) if sign == "-" else int(number)
        months += n * _MONTHS.get(unit, 0)
        days += n * _DAYS.get(unit, 0)
        micros += n * _MICROS.get(unit, 0)
    return months, days, micros


def add_months(ts: dt.datetime, months: int) -> dt.datetime:
    y, m = divmod(ts.month - 1 + months, 12)
    year, month = ts.year + y, m + 1
    return ts.replace(year=year, month=month, day=min(ts.day, calendar.monthrange(year, month)[1]))


def add(ts: dt.datetime, iv: Interval, sign: int = 1) -> dt.datetime:
    """``ts + sign * iv``: months, then days, then microseconds.

    A result outside the calendar's years 1 to 9999 becomes its first or last
    moment, so that an age of 3000 years means everything older.
    """
    months, days, micros = iv
    try:
        out = add_months(ts, sign * months)
        return out + dt.timedelta(days=sign * days, microseconds=sign * micros)
    except (OverflowError, ValueError):
        later = sign * (months * 31 + days + micros / 86_400_000_000) > 0
        return dt.datetime.max if later else dt.datetime.min


def cutoffs(as_of: dt.datetime, lower: str, upper: str) -> tuple[dt.datetime, dt.datetime]:
    """``(as_of - lower, as_of - upper)``."""
    lo, hi = parse(lower), parse(upper)
    if lo is None or hi is None:
        raise ValueError(f"invalid interval in window ({lower!r}, {upper!r})")
    return add(as_of, lo, -1), add(as_of, hi, -1)


def _positive(iv: Interval) -> bool:
    m, d, u = iv
    return m >= 0 and d >= 0 and u >= 0 and (m > 0 or d > 0 or u > 0)


def grid(as_of: dt.datetime, step: str | None, lower: str, upper: str) -> list[dt.datetime]:
    """Points ``1990-01-01 + k * step`` with ``as_of - lower < p <= as_of - upper``."""
    older, newer = cutoffs(as_of, lower, upper)
    g = parse(step) if step is not None else (0, 1, 0)
    if g is None or not _positive(g) or not older < newer:
        return []
    m, d, u = g
    anchor = GRID_ANCHOR
    if m == 0:
        width = dt.timedelta(days=d, microseconds=u)
        k = max(0, (older - anchor) // width + 1)
        points = []
        while anchor + k * width <= newer:
            points.append(anchor + k * width)
            k += 1
        return [p for p in points if p > older]
    points, p = [], anchor
    while p <= newer:
        if p > older:
            points.append(p)
        p = add(p, g)
    return points


def series(start: dt.datetime, finish: dt.datetime, step: str) -> list[dt.datetime]:
    """``start, start + step, ...`` up to and including ``finish``, by repeated addition."""
    g = parse(step)
    if g is None or not _positive(g) or start > finish:
        return []
    points, p = [], start
    while p <= finish:
        points.append(p)
        p = add(p, g)
    return points
