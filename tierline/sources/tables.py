"""Explicit schemas and readers for the input tables.

Every table is read with a declared schema, so a drifting file never changes
the types a job works with and nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ATTRS_TYPE = "STRUCT<terminal: STRING, cashier_id: BIGINT, retry: BOOLEAN>"

OPENINGS_SCHEMA = (
    "opening_id BIGINT, opened_date DATE, barcode STRING, created_dttm TIMESTAMP_NTZ, "
    f"amt DECIMAL(10,2), branch_code STRING, comment STRING, attrs {ATTRS_TYPE}, "
    "tags ARRAY<STRING>"
)

# Column order of the managed fact table; the archive text keeps this order.
OPENINGS_COLUMNS = [
    "opening_id",
    "opened_date",
    "barcode",
    "created_dttm",
    "amt",
    "branch_code",
    "comment",
    "attrs",
    "tags",
]

SCHEMAS = {
    "openings": OPENINGS_SCHEMA,
    "archive_lines": "line_id BIGINT, archive_path STRING, line_no BIGINT, line STRING",
    "policy_docs": (
        "doc_id BIGINT, schema_name STRING, table_name STRING, operations STRING, "
        "source_file STRING, loaded_at TIMESTAMP_NTZ"
    ),
    "partition_catalog": (
        "partitiontablename STRING, schemaname STRING, tablename STRING, partitionname STRING, "
        "partitionrank INT, partitionisdefault BOOLEAN, partitionrangestart STRING, "
        "partitionstartinclusive BOOLEAN, partitionrangeend STRING, partitionendinclusive BOOLEAN, "
        "partitiontablespace STRING"
    ),
    "managed_tables": (
        "table_id BIGINT, schema_name STRING, table_name STRING, partition_key STRING, "
        "key_type STRING, distributed_by STRING, registered_at TIMESTAMP_NTZ"
    ),
    "storage_files": (
        "file_id BIGINT, path STRING, length BIGINT, modification_time TIMESTAMP_NTZ, num_rows BIGINT"
    ),
    "table_rows": (
        "row_id BIGINT, schema_name STRING, table_name STRING, key_value TIMESTAMP_NTZ, amt DECIMAL(10,2), note STRING"
    ),
    "tablespaces": "spcname STRING, location STRING, is_live BOOLEAN",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the input tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
