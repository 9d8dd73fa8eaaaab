"""Interval text, calendar grids, series and window overlap on small built rows."""

import datetime as dt
import itertools

from pyspark.sql import functions as F

from tierline.functions.intervals import interval_literal, is_interval_text, parse_interval, subtract_interval
from tierline.functions.overlaps import window_overlaps
from tierline.functions.periods import grid_points, series


def test_interval_text(spark):
    rows = [("5 year 1 month",), ("-1 month - 3 day",), ("1 mon",), ("10 year 1 day",), ("",), (None,), ("2 weeks",), ("3 hour",)]
    df = spark.createDataFrame(rows, "t string")
    got = df.select("t", is_interval_text(F.col("t")).alias("ok"), parse_interval(F.col("t")).alias("iv")).collect()
    out = {r.t: (r.ok, None if r.iv is None else (r.iv.months, r.iv.days, r.iv.micros)) for r in got}
    assert out["5 year 1 month"] == (True, (61, 0, 0))
    assert out["-1 month - 3 day"] == (True, (-1, -3, 0))
    assert out["1 mon"] == (False, None)
    assert out["10 year 1 day"] == (True, (120, 1, 0))
    assert out[""] == (False, None)
    assert out[None] == (False, None)
    assert out["2 weeks"] == (True, (0, 14, 0))
    assert out["3 hour"] == (True, (0, 0, 3 * 3_600_000_000))


def test_subtraction_months_first(spark):
    now = F.lit(dt.datetime(2024, 3, 31, 12, 0)).cast("timestamp_ntz")
    row = spark.range(1).select(
        subtract_interval(now, interval_literal("1 month 1 day")).alias("a"),
        subtract_interval(now, interval_literal("-1 month")).alias("b"),
    ).first()
    assert row.a == dt.datetime(2024, 2, 28, 12, 0)
    assert row.b == dt.datetime(2024, 4, 30, 12, 0)


def _brute_grid(step_days=None, step_months=None, older=None, newer=None):
    p, out = dt.datetime(1990, 1, 1), []
    k = 0
    while p <= newer:
        if p > older:
            out.append(p)
        k += 1
        if step_days:
            p = dt.datetime(1990, 1, 1) + dt.timedelta(days=step_days * k)
        else:
            m = step_months * k
            p = dt.datetime(1990 + m // 12, m % 12 + 1, 1)
    return out


def test_grid_points_match_brute_force(spark):
    older, newer = dt.datetime(2022, 7, 1, 12), dt.datetime(2023, 7, 1, 12)
    cases = [("3 month", None, 3), ("1 week", 7, None), ("1 month", None, 1), ("1 year", None, 12)]
    for text, days, months in cases:
        got = spark.range(1).select(
            grid_points(interval_literal(text), F.lit(older).cast("timestamp_ntz"), F.lit(newer).cast("timestamp_ntz")).alias("p")
        ).first().p
        assert got == _brute_grid(days, months, older, newer), text


def test_grid_empty_and_reversed(spark):
    a = F.lit(dt.datetime(2024, 1, 10)).cast("timestamp_ntz")
    b = F.lit(dt.datetime(2024, 1, 20)).cast("timestamp_ntz")
    row = spark.range(1).select(
        grid_points(interval_literal("1 month"), a, b).alias("none"),
        grid_points(interval_literal("1 month"), b, a).alias("rev"),
        grid_points(F.lit(None), a, b).alias("daily"),
    ).first()
    assert row.none == [] and row.rev == []
    assert len(row.daily) == 10


def test_series_repeated_addition(spark):
    start = F.lit(dt.datetime(2023, 1, 31)).cast("timestamp_ntz")
    end = F.lit(dt.datetime(2023, 5, 1)).cast("timestamp_ntz")
    pts = spark.range(1).select(series(start, end, interval_literal("1 month")).alias("p")).first().p
    assert [p.date() for p in pts] == [dt.date(2023, 1, 31), dt.date(2023, 2, 28), dt.date(2023, 3, 28), dt.date(2023, 4, 28)]
    rev = spark.range(1).select(series(end, start, interval_literal("1 day")).alias("p")).first().p
    assert rev == []


def _py_overlap(s1, e1, s2, e2):
    def lh(s, e):
        if s is None and e is None:
            return None, None
        if s is None or e is None:
            return (e if s is None else s), None
        return min(s, e), max(s, e)

    l1, h1 = lh(s1, e1)
    l2, h2 = lh(s2, e2)
    if l1 is None or l2 is None:
        return False
    if l1 == l2:
        return h1 is not None and h2 is not None
    if l1 > l2:
        return h2 is not None and l1 < h2
    return h1 is not None and l2 < h1


def test_window_overlap_brute_force(spark):
    values = [None, 1, 2, 3]
    combos = list(itertools.product(values, repeat=4))
    df = spark.createDataFrame(combos, "s1 int, e1 int, s2 int, e2 int")
    got = df.select("*", window_overlaps(F.col("s1"), F.col("e1"), F.col("s2"), F.col("e2")).alias("o")).collect()
    for r in got:
        assert r.o == _py_overlap(r.s1, r.e1, r.s2, r.e2), tuple(r)
        flipped = _py_overlap(r.s2, r.e2, r.s1, r.e1)
        assert r.o == flipped


def test_planning_calendar_matches_expressions(spark):
    from tierline.functions import calendar as cal

    as_of = dt.datetime(2024, 7, 1, 12, 0)
    windows = [("1 month", "2 year", "-3 month"), ("3 month", "2 year", "1 year"), ("1 week", "1 year 1 month", "-1 month"),
               ("1 year", "8 year", "2 year"), ("1 month 1 day", "1 year", "1 month"), (None, "3 month", "1 month")]
    now = F.lit(as_of).cast("timestamp_ntz")
    for step, lo, hi in windows:
        older = subtract_interval(now, interval_literal(lo))
        newer = subtract_interval(now, interval_literal(hi))
        step_col = interval_literal(step) if step else F.lit(None)
        want = spark.range(1).select(grid_points(step_col, older, newer).alias("p")).first().p
        assert cal.grid(as_of, step, lo, hi) == want, (step, lo, hi)
    start, finish = dt.datetime(2023, 1, 31), dt.datetime(2024, 3, 1)
    for step in ["1 month", "2 week", "1 month 3 day"]:
        want = spark.range(1).select(
            series(F.lit(start).cast("timestamp_ntz"), F.lit(finish).cast("timestamp_ntz"), interval_literal(step)).alias("p")
        ).first().p
        assert cal.series(start, finish, step) == want, step
