"""Partition names and tier suffixes.

A range partition is named ``<table>_prt_<yyyymmdd of its start>``; an
archived one gains ``_ext_s3``, which is also how its tier is recognised.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ARCHIVE_TIER = "s3"
ARCHIVE_SUFFIX = "_ext_s3"
DEFAULT_PARTITION = "other"
HOT_TIER = "pg_default"


def partition_name(table: Column, start: Column) -> Column:
    """``<table>_prt_<yyyyMMdd>`` for a range starting on ``start``."""
    return F.concat(table, F.lit("_prt_"), F.date_format(start, "yyyyMMdd"))


def tier_suffix(name: Column) -> Column:
    """Letters and digits after a final ``ext_``, or NULL."""
    return F.nullif(F.regexp_extract(name, r"ext_([A-Za-z0-9]+)$", 1), F.lit(""))


def catalog_tier(name: Column, tablespace: Column) -> Column:
    """Tier of a catalog row: the name's ``ext_`` suffix, else its tablespace."""
    return F.coalesce(tier_suffix(name), tablespace)


def archived_tier(name: Column, tablespace: Column) -> Column:
    """Tier by the archive marker: ``s3`` for names ending ``_ext_s3``, else the tablespace."""
    return F.when(name.endswith(ARCHIVE_SUFFIX), F.lit(ARCHIVE_TIER)).otherwise(tablespace)
