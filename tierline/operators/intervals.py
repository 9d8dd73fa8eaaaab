"""Interval joins between ranges, grid buckets and table rows.

Spark plans a join on a pure range condition as a nested loop, and an
equi-join on the table name alone would send every pair of a very large table
to one task.  Ranges are therefore cut into calendar-month bins and joined on
``keys + bin``: a table's work spreads over its months, and each overlapping
pair is kept only in the first bin both share, so no pair is produced twice.

Table rows are points, not ranges.  They are assigned through a day map (one
row per covered day), which is broadcast only when its counted size is below a
limit, and otherwise joined with an ordinary shuffle that adaptive execution
splits when a day is hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.overlaps import ranges_overlap

# Largest day map (rows) that is broadcast; a layout spanning 2,700 years of
# daily ranges stays below it.
MAX_BROADCAST_DAYS = 1_000_000

_BIN = "_bin"


def month_bin(ts: Column) -> Column:
    """Months since year 0: the bin a timestamp or date falls in."""
    return F.year(ts) * 12 + F.month(ts) - 1


def _binned(df: DataFrame, start: str, end: str, prefix: str) -> DataFrame:
    lo = F.least(F.col(start), F.col(end))
    hi = F.greatest(F.col(start), F.col(end))
    return df.withColumn(f"{prefix}_lo_bin", month_bin(lo)).withColumn(
        _BIN, F.explode(F.sequence(month_bin(lo), month_bin(hi)))
    )


def overlap_pairs(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[tuple[str, str]],
    left_range: tuple[str, str],
    right_range: tuple[str, str],
) -> DataFrame:
    """Inner join of rows whose half-open ranges overlap, on equal keys.

    ``keys`` pairs a left column with a right column.  Column names of the two
    sides must not clash apart from the key columns, which are taken from the
    left.  Rows with a NULL bound never match.
    """
    lb = _binned(left.filter(F.col(left_range[0]).isNotNull() & F.col(left_range[1]).isNotNull()), *left_range, "_l").alias("_l")
    rb = _binned(right.filter(F.col(right_range[0]).isNotNull() & F.col(right_range[1]).isNotNull()), *right_range, "_r").alias("_r")

    def lc(name: str) -> Column:
        return F.col(f"_l.`{name}`")

    def rc(name: str) -> Column:
        return F.col(f"_r.`{name}`")

    cond = [lc(lk) == rc(rk) for lk, rk in keys] + [lc(_BIN) == rc(_BIN)]
    # A merge join can spill.  Spark's size estimate leaves out the rows that the months
    # add, so it would broadcast a side many times its limit to every task.
    joined = lb.join(rb.hint("merge"), cond, "inner").filter(
        ranges_overlap(lc(left_range[0]), lc(left_range[1]), rc(right_range[0]), rc(right_range[1]))
        & (lc(_BIN) == F.greatest(lc("_l_lo_bin"), rc("_r_lo_bin")))
    )
    right_keys = {rk for _, rk in keys}
    keep = [lc(c).alias(c) for c in left.columns] + [
        rc(c).alias(c) for c in right.columns if c not in right_keys and c not in {lk for lk, _ in keys}
    ]
    return joined.select(*keep)


def overlap_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[tuple[str, str]],
    left_range: tuple[str, str],
    right_range: tuple[str, str],
    left_id: Sequence[str],
) -> DataFrame:
    """Like :func:`overlap_pairs`, keeping left rows with no overlap (right columns NULL)."""
    pairs = overlap_pairs(left, right, keys, left_range, right_range)
    unmatched = left.join(pairs.select(*left_id).distinct(), list(left_id), "left_anti")
    extra = [f for f in pairs.schema.fields if f.name not in left.columns]
    for f in extra:
        unmatched = unmatched.withColumn(f.name, F.lit(None).cast(f.dataType))
    return pairs.unionByName(unmatched.select(*pairs.columns))


def overlap_anti_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[tuple[str, str]],
    left_range: tuple[str, str],
    right_range: tuple[str, str],
    left_id: Sequence[str],
) -> DataFrame:
    """Left rows whose range overlaps no right row with equal keys."""
    pairs = overlap_pairs(left, right.select(*{rk for _, rk in keys}, *right_range), keys, left_range, right_range)
    return left.join(pairs.select(*left_id).distinct(), list(left_id), "left_anti")


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when its counted size is at most ``max_rows``."""
    return F.broadcast(df) if df.count() <= max_rows else df


def day_map(ranges: DataFrame, start: str = "part_start", end: str = "part_end") -> DataFrame:
    """One row per day a range covers, carrying the range's columns; ``day`` is the join key."""
    return ranges.withColumn(
        "day",
        F.explode(
            F.sequence(F.to_date(F.col(start)), F.date_sub(F.to_date(F.col(end)), 1))
        ),
    ).filter(F.col(start) < F.col(end))


def assign_ranges(rows: DataFrame, key: str, ranges: DataFrame, start: str = "part_start", end: str = "part_end") -> DataFrame:
    """Attach to each row the range ``[start, end)`` covering column ``key``; NULLs when none does.

    Ranges are date-aligned (whole days), so matching the key's day is exact.
    Every row is kept once when ranges do not overlap, and the ranges' other
    columns come along.  The day map is broadcast only below a counted size.
    """
    days = bounded_broadcast(day_map(ranges, start, end), MAX_BROADCAST_DAYS)
    keyed = rows.withColumn("_key_day", F.to_date(F.col(key)))
    return keyed.join(days, keyed["_key_day"] == days["day"], "left").drop("_key_day", "day")
