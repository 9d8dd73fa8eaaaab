"""Jobs over the raw policy documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.jobs import RUN_TIME
from tierline.jobs.tables import KEY, SCHEMA_NAME, TABLE_NAME
from tierline.operators import coverage, grid, policy
from tierline.sources.archive import read_archive_lines
from tierline.sources.policies import parse_policies
from tierline.sources.tables import Tables


def parse_policies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed operations of every policy document, with quarantined errors flagged."""
    return parse_policies(Tables(spark, folder).policy_docs)


def policy_windows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Absolute windows of every operation at the run time."""
    return policy.policy_windows(Tables(spark, folder).policy_docs, RUN_TIME)


def row_keys(t: Tables) -> DataFrame:
    """Table and partition key of every row of every managed table, live or archived."""
    fact = (F.lit(SCHEMA_NAME).alias("schema_name"), F.lit(TABLE_NAME).alias("table_name"))
    opened = F.col(KEY).cast("timestamp_ntz").alias("key")
    is_fact = (F.col("schema_name") == SCHEMA_NAME) & (F.col("table_name") == TABLE_NAME)
    others = t.table_rows.where(~is_fact).select("schema_name", "table_name", F.col("key_value").alias("key"))
    archived = read_archive_lines(t.archive_lines).select(*fact, opened)
    return others.unionByName(t.openings.select(*fact, opened)).unionByName(archived)


def earliest_row_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each table's policy creates ranges back to its earliest row, live or archived."""
    t = Tables(spark, folder)
    chosen = coverage.latest_passing_documents(t.managed_tables, t.policy_docs, RUN_TIME)
    return coverage.earliest_row_coverage(chosen, t.policy_docs, t.partition_catalog, row_keys(t), RUN_TIME)


def suggest_layout_job(spark: SparkSession, folder: str) -> DataFrame:
    """The finest ranges without an empty one for each managed table and year, next to its present layout."""
    t = Tables(spark, folder)
    return coverage.suggest_layout(t.managed_tables, t.partition_catalog, row_keys(t), RUN_TIME)


def date_functions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Age cutoffs of every operation at the run time."""
    return policy.date_functions(Tables(spark, folder).policy_docs, RUN_TIME)


def period_grid_job(spark: SparkSession, folder: str) -> DataFrame:
    """Grid points of create and merge operations inside their windows."""
    return policy.period_grid(Tables(spark, folder).policy_docs, RUN_TIME)


def conditional_functions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Operation parameters after defaults."""
    return policy.conditional_functions(Tables(spark, folder).policy_docs)


def numeric_functions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Operation limits read as integers."""
    return policy.numeric_functions(Tables(spark, folder).policy_docs)


def json_functions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Operation objects re-serialised as JSON."""
    return policy.json_functions(Tables(spark, folder).policy_docs)


def array_ordinal_job(spark: SparkSession, folder: str) -> DataFrame:
    """Operations numbered in written order."""
    return policy.array_ordinal(Tables(spark, folder).policy_docs)


def presence_flags_job(spark: SparkSession, folder: str) -> DataFrame:
    """Operation kinds each policy contains."""
    return policy.presence_flags(Tables(spark, folder).policy_docs)


def overlap_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge windows overlapping more than one merge window."""
    return policy.overlap_counts(Tables(spark, folder).policy_docs, RUN_TIME)


def period_overlaps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Overlap of every pair of operation windows within a policy."""
    return policy.period_overlaps(Tables(spark, folder).policy_docs, RUN_TIME)


def create_merge_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps between the create and merge windows of each policy."""
    return policy.create_merge_coverage(Tables(spark, folder).policy_docs, RUN_TIME)


def operation_order_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run order of each policy's operations."""
    return policy.operation_order(Tables(spark, folder).policy_docs)


def layout_sort_job(spark: SparkSession, folder: str) -> DataFrame:
    """Review order of each policy's windows."""
    return policy.layout_sort(Tables(spark, folder).policy_docs, RUN_TIME)


def policy_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every broken policy rule per document."""
    return policy.policy_audit(Tables(spark, folder).policy_docs, RUN_TIME)


def rule_delete_overlap_job(spark: SparkSession, folder: str) -> DataFrame:
    """Policies whose delete window overlaps another kind's window."""
    return policy.rule_failures(Tables(spark, folder).policy_docs, RUN_TIME, "rule_delete_overlap")


def rule_create_required_job(spark: SparkSession, folder: str) -> DataFrame:
    """Policies without a create operation."""
    return policy.rule_failures(Tables(spark, folder).policy_docs, RUN_TIME, "rule_create_required")


def rule_delete_with_unload_job(spark: SparkSession, folder: str) -> DataFrame:
    """Policies with both delete and unload."""
    return policy.rule_failures(Tables(spark, folder).policy_docs, RUN_TIME, "rule_delete_with_unload")


def rule_move_overlap_job(spark: SparkSession, folder: str) -> DataFrame:
    """Policies whose move window overlaps an unload or delete window."""
    return policy.rule_failures(Tables(spark, folder).policy_docs, RUN_TIME, "rule_move_overlap")


def rule_merge_overlap_job(spark: SparkSession, folder: str) -> DataFrame:
    """Policies whose merge windows overlap each other."""
    return policy.rule_failures(Tables(spark, folder).policy_docs, RUN_TIME, "rule_merge_overlap")


def rule_limited_create_job(spark: SparkSession, folder: str) -> DataFrame:
    """Policies mixing a limited create with a merge."""
    return policy.rule_failures(Tables(spark, folder).policy_docs, RUN_TIME, "rule_limited_create")


def interval_left_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge buckets paired with the partitions they overlap."""
    t = Tables(spark, folder)
    return grid.interval_left_join(t.policy_docs, t.partition_catalog, RUN_TIME)


def interval_anti_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Create candidates overlapping no existing partition."""
    t = Tables(spark, folder)
    return grid.interval_anti_join(t.policy_docs, t.partition_catalog, RUN_TIME)


def bucket_status_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge buckets classed against their table's layout."""
    t = Tables(spark, folder)
    return grid.bucket_status(t.policy_docs, t.partition_catalog, RUN_TIME)


def distinct_buckets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge buckets with at least one member."""
    t = Tables(spark, folder)
    return grid.distinct_buckets(t.policy_docs, t.partition_catalog, RUN_TIME)


def bucket_envelope_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket members with the bucket's envelope."""
    t = Tables(spark, folder)
    return grid.bucket_envelope(t.policy_docs, t.partition_catalog, RUN_TIME)


def bucket_members_json_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket members as a JSON array."""
    t = Tables(spark, folder)
    return grid.bucket_members_json(t.policy_docs, t.partition_catalog, RUN_TIME)


def lifecycle_plan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Dry run over every managed table: the actions one policy run would take, nothing changed."""
    from tierline.plans.dry_run import lifecycle_plan

    t = Tables(spark, folder)
    return lifecycle_plan(t.policy_docs, t.partition_catalog, t.storage_files, t.managed_tables, t.tablespaces, RUN_TIME)
