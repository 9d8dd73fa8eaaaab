"""Calendar grids and series built by repeated addition of an interval.

A policy's grid is the set of points ``1990-01-01 + k * g`` for ``k >= 0``.
1990-01-01 is a Monday, so weekly grids start on Mondays and monthly grids on
the 1st.  Points are produced as arrays inside a row (one row per operation or
partition), so no data-sized work ever runs on the driver.

Repeated addition differs from multiplication only when a month step meets a
shorter month: from Jan 31, one month at a time gives Feb 28 and then Mar 28.
Pure day or time steps and month steps from a day up to the 28th are computed
in closed form; the rest fold the addition over the array.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierline.functions.intervals import add_interval

GRID_ANCHOR = dt.datetime(1990, 1, 1)
_DAY_MICROS = 86_400_000_000


def _anchor() -> Column:
    return F.lit(GRID_ANCHOR).cast("timestamp_ntz")


def _micros_between(a: Column, b: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", a, b)


def _empty_points() -> Column:
    return F.array().cast("array<timestamp_ntz>")


def _folded_points(start: Column, step: Column, n: Column) -> Column:
    """``[start, start + step, ...]``, ``n + 1`` points by repeated addition."""
    seed = F.array(start)
    return F.aggregate(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        seed,
        lambda acc, i: F.when(
            i <= n, F.concat(acc, F.array(add_interval(F.try_element_at(acc, F.lit(-1)), step)))
        ).otherwise(acc),
    )


def grid_points(step: Column, older: Column, newer: Column) -> Column:
    """Grid points ``p`` with ``older < p <= newer``, ascending.

    ``step`` is a parsed interval (NULL means one day).  A step that is not
    positive yields no points, as does a missing or reversed window.
    """
    g = F.coalesce(step, F.struct(F.lit(0).alias("months"), F.lit(1).alias("days"), F.lit(0).cast("bigint").alias("micros")))
    m, d, u = g["months"], g["days"], g["micros"]
    anchor = _anchor()
    window_ok = older.isNotNull() & newer.isNotNull() & (older < newer)

    # Day and time steps: anchor + k * step, exact integer arithmetic.
    step_us = d.cast("bigint") * F.lit(_DAY_MICROS) + u
    k_lo = F.greatest(F.lit(0).cast("bigint"), F.floor(_micros_between(anchor, older) / step_us) + 1)
    k_hi = F.floor(_micros_between(anchor, newer) / step_us)
    day_points = F.when(
        k_hi >= k_lo,
        F.transform(
            F.sequence(k_lo, k_hi),
            lambda k: F.timestamp_add("MICROSECOND", k * u, F.timestamp_add("DAY", k * d, anchor)),
        ),
    ).otherwise(_empty_points())

    # Whole-month steps from the 1st never clamp, so anchor + k * m months is exact.
    mk_lo = F.greatest(F.lit(0).cast("bigint"), F.floor(F.months_between(older, anchor) / m) - 1)
    mk_hi = F.ceil(F.months_between(newer, anchor) / m) + 1
    month_points = F.when(
        mk_hi >= mk_lo,
        F.transform(F.sequence(mk_lo, mk_hi), lambda k: F.timestamp_add("MONTH", k * m, anchor)),
    ).otherwise(_empty_points())

    # Months mixed with days or time: fold the addition.
    n_mixed = F.floor(
        F.timestamp_diff("DAY", anchor, newer) / (F.lit(28) * m + d)
    ).cast("int") + 1
    mixed_points = _folded_points(anchor, g, n_mixed)

    points = (
        F.when(~window_ok, _empty_points())
        .when((m == 0) & (d >= 0) & (u >= 0) & (step_us > 0), day_points)
        .when((m > 0) & (d == 0) & (u == 0), month_points)
        .when((m > 0) & (d >= 0) & (u >= 0), mixed_points)
        .otherwise(_empty_points())
    )
    return F.filter(points, lambda p: (p > older) & (p <= newer))


def series(start: Column, finish: Column, step: Column) -> Column:
    """``start, start + step, ...`` up to and including ``finish``, by repeated addition.

    Empty when ``start > finish`` or the step is not positive.
    """
    m, d, u = step["months"], step["days"], step["micros"]
    ok = start.isNotNull() & finish.isNotNull() & (start <= finish)
    step_us = d.cast("bigint") * F.lit(_DAY_MICROS) + u
    k_hi = F.floor(_micros_between(start, finish) / step_us)
    day_points = F.transform(
        F.sequence(F.lit(0).cast("bigint"), k_hi),
        lambda k: F.timestamp_add("MICROSECOND", k * u, F.timestamp_add("DAY", k * d, start)),
    )
    mk_hi = F.floor(F.months_between(finish, start) / m) + 1
    month_points = F.transform(
        F.sequence(F.lit(0).cast("bigint"), mk_hi), lambda k: F.timestamp_add("MONTH", k * m, start)
    )
    n_fold = F.floor(F.timestamp_diff("DAY", start, finish) / (F.lit(28) * m + d)).cast("int") + 1
    folded = _folded_points(start, step, n_fold)
    points = (
        F.when(~ok, _empty_points())
        .when((m == 0) & (d >= 0) & (u >= 0) & (step_us > 0), day_points)
        .when((m > 0) & (d == 0) & (u == 0) & (F.dayofmonth(start) <= 28), month_points)
        .when((m > 0) & (d >= 0) & (u >= 0), folded)
        .otherwise(_empty_points())
    )
    return F.filter(points, lambda p: p <= finish)


def whole_steps(points: Column) -> Column:
    """Consecutive pairs of a point array as ``struct<lo, hi>``: whole steps only.

    Given the points of :func:`series` from ``start`` to ``finish``, these are
    the ranges ``[p, p + step)`` with ``p + step <= finish``; a remainder
    shorter than one step is left out.  Pass a column reference, not a large
    expression, as ``points`` is read several times.
    """
    return F.filter(
        F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(points) - 1, F.lit(1))),
            lambda i: F.struct(
                F.try_element_at(points, i).alias("lo"), F.try_element_at(points, i + 1).alias("hi")
            ),
        ),
        lambda r: r["hi"].isNotNull(),
    )
