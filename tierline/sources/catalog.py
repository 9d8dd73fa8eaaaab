"""The partition listing of managed tables, parsed into typed ranges.

Catalog bounds arrive as SQL literal text such as ``'2022-01-01'::date`` or
``'2022-01-01 00:00:00'::timestamp without time zone``.  Parsing is a single
narrow projection; rows whose bounds cannot be read are kept and flagged so
audits can report them and lifecycle jobs can refuse the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.names import archived_tier, catalog_tier

TIMESTAMP_SUFFIX = "::timestamp without time zone"
_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}\z"
_TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def bound_literal(text: Column) -> Column:
    """The quoted literal of bound text, or NULL when it is not quoted."""
    return F.nullif(F.regexp_extract(text, r"^'([^']*)'::", 1), F.lit(""))


def read_bound(text: Column) -> Column:
    """Bound text as TIMESTAMP_NTZ (midnight for dates); NULL when unreadable."""
    literal = bound_literal(text)
    as_ts = F.when(literal.rlike(_TIMESTAMP_TEXT), F.try_to_timestamp(literal, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]")))
    as_date = F.when(literal.rlike(_DATE_TEXT), F.try_to_date(literal, "yyyy-MM-dd"))
    return F.when(text.endswith(TIMESTAMP_SUFFIX), as_ts.cast("timestamp_ntz")).otherwise(
        as_date.cast("timestamp_ntz")
    )


def _with_bounds(catalog: DataFrame) -> DataFrame:
    """The catalog with its typed bounds as ``_start`` and ``_end``.

    They come out of a generator, so each text is read once a row.  Otherwise
    Spark would repeat the reading wherever a bound or a filter on one is used.
    """
    bounds = F.struct(
        read_bound(F.col("partitionrangestart")).alias("_start"), read_bound(F.col("partitionrangeend")).alias("_end")
    )
    return catalog.select("*", F.inline(F.array(bounds)))


def parse_catalog(catalog: DataFrame) -> DataFrame:
    """One typed row per catalog row.

    Columns: schemaname, tablename, partitionname, part_start, part_end,
    key_type, tier, is_default, is_archived, valid.  The default partition has
    NULL bounds and key type and is valid; unreadable bounds give NULL bounds
    and ``valid = false``.
    """
    start, end = F.col("_start"), F.col("_end")
    is_default = F.coalesce(F.col("partitionisdefault"), F.lit(False))
    readable = start.isNotNull() & end.isNotNull()
    tier = catalog_tier(F.col("partitionname"), F.col("partitiontablespace"))
    return _with_bounds(catalog).select(
        "schemaname",
        "tablename",
        "partitionname",
        F.when(~is_default & readable, start).alias("part_start"),
        F.when(~is_default & readable, end).alias("part_end"),
        F.when(is_default, F.lit(None).cast("string"))
        .when(F.col("partitionrangestart").endswith(TIMESTAMP_SUFFIX), F.lit("timestamp"))
        .otherwise(F.lit("date"))
        .alias("key_type"),
        tier.alias("tier"),
        is_default.alias("is_default"),
        (F.coalesce(tier, F.lit("")) == "s3").alias("is_archived"),
        (is_default | readable).alias("valid"),
    )


def typed_catalog(catalog: DataFrame) -> DataFrame:
    """Every catalog row with its parsed columns and the raw ones jobs report."""
    start, end = F.col("_start"), F.col("_end")
    is_default = F.coalesce(F.col("partitionisdefault"), F.lit(False))
    readable = start.isNotNull() & end.isNotNull()
    return _with_bounds(catalog).select(
        "partitiontablename",
        "schemaname",
        "tablename",
        "partitionname",
        "partitiontablespace",
        F.when(~is_default & readable, start).alias("part_start"),
        F.when(~is_default & readable, end).alias("part_end"),
        catalog_tier(F.col("partitionname"), F.col("partitiontablespace")).alias("tier"),
        archived_tier(F.col("partitionname"), F.col("partitiontablespace")).alias("archive_tier"),
        is_default.alias("is_default"),
        (is_default | readable).alias("valid"),
    )


def readable_ranges(catalog: DataFrame) -> DataFrame:
    """Non-default catalog rows whose bounds parse."""
    return typed_catalog(catalog).filter(~F.col("is_default") & F.col("valid"))
