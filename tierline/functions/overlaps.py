"""Period overlap predicates.

Ranges are half-open: ``[start, end)``.  Two proper ranges overlap when each
starts before the other ends, so touching ranges do not overlap.  Policy
windows may be reversed, zero-length or missing an end; ``window_overlaps``
handles those the way SQL's ``OVERLAPS`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ranges_overlap(s1: Column, e1: Column, s2: Column, e2: Column) -> Column:
    """Half-open overlap of two proper ranges."""
    return (s1 < e2) & (s2 < e1)


def window_low(start: Column, end: Column) -> Column:
    """The smaller bound of a window; the other bound when one is missing."""
    return F.when(start.isNull(), end).when(end.isNull(), start).otherwise(F.least(start, end))


def window_high(start: Column, end: Column) -> Column:
    """The larger bound of a window; NULL when either bound is missing."""
    return F.when(start.isNull() | end.isNull(), F.lit(None)).otherwise(F.greatest(start, end))


def window_overlaps(s1: Column, e1: Column, s2: Column, e2: Column) -> Column:
    """Overlap of two windows with reversed, instant or open ends handled.

    With equal lows the windows overlap when both highs are known; otherwise
    the later low must fall before the other window's high.  A comparison with
    a missing value counts as false.
    """
    l1, h1 = window_low(s1, e1), window_high(s1, e1)
    l2, h2 = window_low(s2, e2), window_high(s2, e2)
    return (
        F.when(l1.isNull() | l2.isNull(), F.lit(False))
        .when(l1 == l2, h1.isNotNull() & h2.isNotNull())
        .when(l1 > l2, F.coalesce(l1 < h2, F.lit(False)))
        .otherwise(F.coalesce(l2 < h1, F.lit(False)))
    )
