"""Exact deduplication of documents with Spark's own aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.text import ascii_lower


def deduplicate_exact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 64) -> DataFrame:
    """Decide which document of each group of equal texts stays.

    Texts are equal when identical after lower-casing A-Z; a null text counts
    as empty.  The largest id of a group stays.  Copies are first combined
    within each task, then per digest and salt, so that a text repeated in a
    third of all rows is spread over many tasks, and the few winners of the
    salts last.  Each of these groupings compares the whole text beside its
    digest.  Documents then find their group by SHA-256.

    Returns one row per input row: doc_id, keep_id, group_size, kept and
    text_sha256.  An empty table gives an empty result; other columns of
    ``docs`` are ignored.
    """
    keyed = docs.select(F.col(id_col).alias("doc_id"), ascii_lower(F.col(text_col)).alias("body")).withColumn(
        "text_sha256", F.sha2(F.col("body").cast("binary"), 256)
    )
    salted = (
        keyed.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts)))
        .groupBy("text_sha256", "body", "salt")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    groups = (
        salted.groupBy("text_sha256", "body")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        .drop("body")
    )
    return keyed.drop("body").join(groups, "text_sha256").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies, and which copy stays."""
    return deduplicate_exact(spark.read.parquet(f"{folder}/documents.parquet"))


EXACT_DUPLICATES_SQL = """
WITH keyed AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER (PARTITION BY body) AS keep_id,
       count(*) OVER (PARTITION BY body) AS group_size,
       doc_id = max(doc_id) OVER (PARTITION BY body) AS kept,
       sha256(body) AS text_sha256
FROM keyed
"""
