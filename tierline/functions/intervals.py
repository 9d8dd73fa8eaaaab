"""Interval text as used in lifecycle policies, parsed and applied with Spark built-ins.

Policies state ages and granularities as text such as ``'5 year 1 month'`` or
``'-1 month - 3 day'``.  The text is parsed into three counts (months, days,
microseconds) held in a struct, so intervals stay storable and collectable.
Adding or subtracting applies months first (a month step clamps to the last
day of a shorter month), then days, then time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTERVAL_TYPE = "struct<months:int,days:int,micros:bigint>"

# One term of an interval: an optional sign, a whole number and a unit name.
_UNIT = r"(year|month|week|day|hour|minute|second)s?"
_TERM = r"([+-]?)\s*(\d{1,9})\s*" + _UNIT
# A count has no more digits than its unit allows within the calendar's range.
VALID_INTERVAL = r"^\s*([+-]?\s*(\d{1,4}\s*year|\d{1,6}\s*(month|week|day)|\d{1,9}\s*(hour|minute|second))s?\s*)+$"

# Units and their weight in months, days and microseconds.
_MONTH_WEIGHTS = {"year": 12, "month": 1}
_DAY_WEIGHTS = {"week": 7, "day": 1}
_MICRO_WEIGHTS = {"hour": 3_600_000_000, "minute": 60_000_000, "second": 1_000_000}


def is_interval_text(text: Column) -> Column:
    """True when ``text`` is interval text this library accepts (``'1 mon'`` is not)."""
    return F.coalesce(F.lower(text).rlike(VALID_INTERVAL), F.lit(False))


def _weighted_sum(signed: Column, units: Column, weights: dict[str, int]) -> Column:
    def weight(u: Column) -> Column:
        expr = F.lit(0).cast("bigint")
        for name, w in weights.items():
            expr = F.when(u == name, F.lit(w).cast("bigint")).otherwise(expr)
        return expr

    products = F.zip_with(signed, units, lambda n, u: n * weight(u))
    return F.aggregate(products, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def parse_interval(text: Column) -> Column:
    """Interval text to ``struct<months, days, micros>``; NULL when absent or invalid."""
    low = F.lower(text)
    signs = F.regexp_extract_all(low, F.lit(_TERM), 1)
    numbers = F.regexp_extract_all(low, F.lit(_TERM), 2)
    units = F.regexp_extract_all(low, F.lit(_TERM), 3)
    signed = F.zip_with(
        signs,
        numbers,
        lambda s, n: F.when(s == "-", -n.cast("bigint")).otherwise(n.cast("bigint")),
    )
    parsed = F.struct(
        _weighted_sum(signed, units, _MONTH_WEIGHTS).cast("int").alias("months"),
        _weighted_sum(signed, units, _DAY_WEIGHTS).cast("int").alias("days"),
        _weighted_sum(signed, units, _MICRO_WEIGHTS).alias("micros"),
    )
    return F.when(is_interval_text(text), parsed)


def add_interval(ts: Column, interval: Column, sign: int = 1) -> Column:
    """``ts + sign * interval``: months first, then days, then microseconds."""
    months = interval["months"] * F.lit(sign)
    days = interval["days"] * F.lit(sign)
    micros = interval["micros"] * F.lit(sign)
    stepped = F.timestamp_add("MONTH", months, ts)
    stepped = F.timestamp_add("DAY", days, stepped)
    return F.timestamp_add("MICROSECOND", micros, stepped)


def subtract_interval(ts: Column, interval: Column) -> Column:
    """``ts - interval``, as an age cutoff: a negative interval moves into the future."""
    return add_interval(ts, interval, sign=-1)


def interval_literal(text: str) -> Column:
    """A parsed interval from Python text, for job parameters."""
    return parse_interval(F.lit(text))
