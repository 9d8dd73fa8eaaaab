"""Binding an expensive column once.

Catalyst pushes filters below projections and may inline a projected
expression at every place that references it.  For a large expression that
is referenced many times (a parsed document, resolved windows) that repeats
the work per reference.  A generator is a barrier: its output is computed
once per row, and predicates on it stay above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_bound_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """``df`` plus column ``name`` = ``expr``, evaluated once per row."""
    return df.select("*", F.explode(F.array(expr)).alias(name))
