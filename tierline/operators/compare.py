"""Comparing two relations as multisets in one aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def multiset_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: n_before, n_after, n_missing (rows of ``before`` beyond their count in
    ``after``) and n_extra (the reverse).  NULLs compare equal.

    Both sides are counted per distinct row in a single shuffle; partial
    aggregation combines repeated rows before they move.
    """
    cols = before.columns
    signed = before.withColumn("_side", F.lit(1)).unionByName(after.select(*cols).withColumn("_side", F.lit(-1)))
    per_row = signed.groupBy(*cols).agg(
        F.sum(F.when(F.col("_side") > 0, 1).otherwise(0)).alias("b"),
        F.sum(F.when(F.col("_side") < 0, 1).otherwise(0)).alias("a"),
    )
    return per_row.agg(
        F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("n_before"),
        F.coalesce(F.sum("a"), F.lit(0)).cast("bigint").alias("n_after"),
        F.coalesce(F.sum(F.greatest(F.col("b") - F.col("a"), F.lit(0))), F.lit(0)).cast("bigint").alias("n_missing"),
        F.coalesce(F.sum(F.greatest(F.col("a") - F.col("b"), F.lit(0))), F.lit(0)).cast("bigint").alias("n_extra"),
    )
