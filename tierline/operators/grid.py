"""Merge buckets matched against table layouts.

A merge operation's grid buckets are paired with the partitions of its table
through the month-binned interval join, so a table with very many partitions
spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.operators.intervals import overlap_left_join, overlap_pairs, overlap_anti_join
from tierline.operators.policy import CREATE, _windows, merge_buckets
from tierline.functions.intervals import parse_interval
from tierline.functions.names import ARCHIVE_TIER
from tierline.functions.periods import series, whole_steps
from tierline.sources.catalog import readable_ranges

BUCKET = ["doc_id", "op_id", "part_num"]


def _partitions(catalog: DataFrame) -> DataFrame:
    return readable_ranges(catalog).select(
        F.col("schemaname").alias("p_schema"),
        F.col("tablename").alias("p_table"),
        "partitionname",
        "part_start",
        "part_end",
        "partitiontablespace",
        (F.col("archive_tier") == ARCHIVE_TIER).alias("archived"),
    )


_TABLE_KEYS = [("schema_name", "p_schema"), ("table_name", "p_table")]


def interval_left_join(docs: DataFrame, catalog: DataFrame, as_of) -> DataFrame:
    """Each merge bucket with every partition it overlaps; buckets with none are kept."""
    buckets = merge_buckets(docs, as_of)
    joined = overlap_left_join(
        buckets, _partitions(catalog), _TABLE_KEYS, ("lower_bound", "upper_bound"), ("part_start", "part_end"), BUCKET
    )
    return joined.select(
        "doc_id",
        "op_id",
        "part_num",
        "lower_bound",
        "upper_bound",
        "partitionname",
        "part_start",
        "part_end",
        "partitiontablespace",
    )


def bucket_members(docs: DataFrame, catalog: DataFrame, as_of) -> DataFrame:
    """Bucket and member-partition pairs (buckets with no member are left out)."""
    return interval_left_join(docs, catalog, as_of).filter(F.col("partitionname").isNotNull())


def bucket_status(docs: DataFrame, catalog: DataFrame, as_of) -> DataFrame:
    """Each merge bucket classed as missing, misaligned, fragmented or exact."""
    return judged_buckets(docs, catalog, as_of).drop("schema_name", "table_name", "has_archive")


def judged_buckets(docs: DataFrame, catalog: DataFrame, as_of) -> DataFrame:
    """Merge buckets with their status, their table and whether a member is archived."""
    buckets = merge_buckets(docs, as_of)
    members = overlap_pairs(
        buckets, _partitions(catalog), _TABLE_KEYS, ("lower_bound", "upper_bound"), ("part_start", "part_end")
    )
    stats = members.groupBy(*BUCKET).agg(
        F.count(F.lit(1)).alias("n_members"),
        F.min("part_start").alias("env_start"),
        F.max("part_end").alias("env_end"),
        F.bool_or("archived").alias("has_archive"),
    )
    joined = buckets.join(stats, BUCKET, "left")
    n = F.coalesce(F.col("n_members"), F.lit(0)).cast("bigint")
    aligned = (F.col("env_start") == F.col("lower_bound")) & (F.col("env_end") == F.col("upper_bound"))
    status = (
        F.when(n == 0, F.lit("missing"))
        .when(~aligned, F.lit("misaligned"))
        .when(n >= 2, F.lit("fragmented"))
        .otherwise(F.lit("exact"))
    )
    return joined.select(
        *BUCKET,
        "lower_bound",
        "upper_bound",
        status.alias("status"),
        n.alias("n_members"),
        "schema_name",
        "table_name",
        F.coalesce("has_archive", F.lit(False)).alias("has_archive"),
    )


def distinct_buckets(docs: DataFrame, catalog: DataFrame, as_of) -> DataFrame:
    """Buckets with at least one member partition, each once."""
    return bucket_members(docs, catalog, as_of).select("doc_id", "op_id", "lower_bound", "upper_bound").distinct()


def bucket_envelope(docs: DataFrame, catalog: DataFrame, as_of) -> DataFrame:
    """Every member row with its bucket's earliest start and latest end."""
    w = Window.partitionBy(*BUCKET)
    return bucket_members(docs, catalog, as_of).select(
        *BUCKET,
        "partitionname",
        F.min("part_start").over(w).alias("env_start"),
        F.max("part_end").over(w).alias("env_end"),
    )


def bucket_members_json(docs: DataFrame, catalog: DataFrame, as_of) -> DataFrame:
    """A bucket's member partitions as one JSON array ordered by start, then name."""
    members = bucket_members(docs, catalog, as_of)
    member = F.struct(
        F.col("part_start").alias("k1"),
        F.col("partitionname").alias("k2"),
        F.struct(
            F.col("partitionname").alias("partitionname"),
            F.date_format("part_start", "yyyy-MM-dd HH:mm:ss").alias("part_start"),
            F.date_format("part_end", "yyyy-MM-dd HH:mm:ss").alias("part_end"),
            F.col("partitiontablespace").alias("tablespace"),
        ).alias("v"),
    )
    grouped = members.groupBy(*BUCKET).agg(F.array_sort(F.collect_list(member)).alias("m"))
    as_json = F.to_json(F.transform("m", lambda x: x["v"]), {"ignoreNullFields": "false"})
    return grouped.select(*BUCKET, as_json.alias("members"))


def create_candidates(docs: DataFrame, as_of) -> DataFrame:
    """Whole ranges ``[p, p + g)`` inside each create operation's snapped window."""
    wins = _windows(docs, as_of).filter(F.col("operation") == CREATE)
    step = F.coalesce(parse_interval(F.col("granularity")), parse_interval(F.lit("1 day")))
    stepped = wins.withColumn("_step", step).withColumn(
        "_pts", series(F.col("lower_bound_ts"), F.col("upper_bound_ts"), F.col("_step"))
    )
    return stepped.select(
        "doc_id", "schema_name", "table_name", "op_id", F.inline(whole_steps(F.col("_pts")))
    ).select("doc_id", "schema_name", "table_name", "op_id", F.col("lo").alias("cand_start"), F.col("hi").alias("cand_end"))


def interval_anti_join(docs: DataFrame, catalog: DataFrame, as_of) -> DataFrame:
    """Create candidates that overlap no existing partition of their table."""
    cands = create_candidates(docs, as_of)
    free = overlap_anti_join(
        cands, _partitions(catalog), _TABLE_KEYS, ("cand_start", "cand_end"), ("part_start", "part_end"),
        ["doc_id", "op_id", "cand_start"],
    )
    return free.select("doc_id", "op_id", "cand_start", "cand_end")
