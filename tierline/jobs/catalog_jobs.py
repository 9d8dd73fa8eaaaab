"""Jobs over the partition catalog, the registry, the file listing and the tiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierline.jobs import RUN_TIME
from tierline.operators import audits, layout
from tierline.session import new_workspace
from tierline.sources.catalog import parse_catalog
from tierline.sources.tables import Tables


def parse_catalog_job(spark: SparkSession, folder: str) -> DataFrame:
    """The partition listing as typed ranges."""
    return parse_catalog(Tables(spark, folder).partition_catalog)


def window_extent_job(spark: SparkSession, folder: str) -> DataFrame:
    """First start and last end of each table's ranges."""
    return layout.window_extent(Tables(spark, folder).partition_catalog)


def range_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Breaks between consecutive ranges."""
    return layout.range_gaps(Tables(spark, folder).partition_catalog)


def points_to_ranges_job(spark: SparkSession, folder: str) -> DataFrame:
    """Range starts turned into numbered ranges."""
    return layout.points_to_ranges(Tables(spark, folder).partition_catalog)


def ordered_name_list_job(spark: SparkSession, folder: str) -> DataFrame:
    """Partition names of each table in range order."""
    return layout.ordered_name_list(Tables(spark, folder).partition_catalog)


def oldest_first_limit_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five oldest ranges of each table."""
    return layout.oldest_first_limit(Tables(spark, folder).partition_catalog, 5)


def interval_inner_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of overlapping ranges within a table."""
    return layout.overlapping_partitions(Tables(spark, folder).partition_catalog)


def layout_overlap_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tables whose layout blocks lifecycle work."""
    return layout.layout_overlap_check(Tables(spark, folder).partition_catalog)


def string_functions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Partition names checked against table and start."""
    return layout.string_functions(Tables(spark, folder).partition_catalog)


def age_window_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ranges starting between three and one year before the run time."""
    return layout.age_window(Tables(spark, folder).partition_catalog, RUN_TIME, "3 year", "1 year")


def tier_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Partitions not yet on the warm tier."""
    return layout.tier_filter(Tables(spark, folder).partition_catalog, "warm")


def membership_semi_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Partitions on a live tablespace."""
    t = Tables(spark, folder)
    return layout.membership_semi_join(t.partition_catalog, t.tablespaces)


def date_series_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly series over each range."""
    return layout.date_series(Tables(spark, folder).partition_catalog, "1 month")


def target_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Policy targets that are missing, unpartitioned or on unknown tiers."""
    t = Tables(spark, folder)
    return audits.target_audit(t.policy_docs, t.managed_tables, t.partition_catalog, t.tablespaces)


def leftover_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Files outside every registered partition directory."""
    t = Tables(spark, folder)
    return audits.leftover_audit(t.storage_files, t.partition_catalog, t.tablespaces)


def tier_storage_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Files, bytes and tables per tier."""
    t = Tables(spark, folder)
    return audits.tier_storage_summary(t.storage_files, t.tablespaces)


def partition_inventory_job(spark: SparkSession, folder: str) -> DataFrame:
    """Range partitions with tier, start, files and rows."""
    t = Tables(spark, folder)
    return audits.partition_inventory(t.partition_catalog, t.storage_files)


def default_partition_job(spark: SparkSession, folder: str) -> DataFrame:
    """Register the missing default partitions; report which managed tables needed one.

    The input folder stays as it is: the catalog with the new partitions is
    written to a workspace of this run.
    """
    t = Tables(spark, folder)
    return register_default_partitions(t, f"{new_workspace(spark, 'catalog')}/partition_catalog.parquet")


def register_default_partitions(tables: Tables, path: str) -> DataFrame:
    """Write the catalog with every missing default partition to ``path``; returns one report row per managed table."""
    report, catalog = audits.ensure_default_partitions(tables.managed_tables, tables.partition_catalog)
    catalog.write.parquet(path)
    return report
