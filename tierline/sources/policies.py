"""Lifecycle policy documents, parsed and validated in one narrow pass.

A policy document is a JSON array of operation objects.  Each document row is
parsed into an array of typed operation structs, so whole-document checks (the
policy rules, the pass flag) are array predicates inside the row: no shuffle
and no self-join, however many documents there are.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.columns import with_bound_column
from tierline.functions.intervals import is_interval_text

# The operations a policy may contain, in the order a run applies them.
OPERATIONS = [
    "create_partitions",
    "merge_partitions",
    "move_partitions",
    "unload_to_s3_partitions",
    "delete_partitions",
]

# Every key an operation object may carry.
KNOWN_KEYS = [
    "operation",
    "granularity",
    "lower_bound",
    "upper_bound",
    "table_space",
    "limit_operations",
    "access_exclusive_mode",
    "ddl_with_param",
    "s3_server_name",
    "s3_bucket",
    "transactions_mode",
]

# Per-operation limit when the policy gives none; create's 0 means "all".
DEFAULT_LIMITS = {
    "create_partitions": 0,
    "merge_partitions": 5,
    "move_partitions": 5,
    "unload_to_s3_partitions": 1,
    "delete_partitions": 5,
}

# Archive target when an unload names none.
DEFAULT_S3_SERVER = "s3srv"
DEFAULT_S3_BUCKET = "dp-partition"

_INTEGER_TEXT = r"^[+-]?[0-9]+\z"

# Parquet codecs for the compression names that policies use.
CODECS = {"zstd": "zstd", "zlib": "gzip", "quicklz": "snappy", "none": "uncompressed"}


def policy_fields(op: dict) -> dict:
    """An operation's fields as written, from its JSON text."""
    return json.loads(op.get("element") or "{}")


def writer_options(op: dict) -> dict[str, str] | None:
    """Parquet writer options for the storage options that a merge or move names; None without any."""
    settings = dict(re.findall(r"(\w+)\s*=\s*(\w+)", str(policy_fields(op).get("ddl_with_param") or "").lower()))
    codec = CODECS.get(settings.get("compresstype", ""))
    if codec is None:
        return None
    level = {"parquet.compression.codec.zstd.level": settings["compresslevel"]} if "compresslevel" in settings else {}
    return {"compression": codec} | (level if codec == "zstd" else {})


def archive_target(op: dict) -> tuple[str, str]:
    """Server and bucket that an unload archives to."""
    return op.get("s3_server_name") or DEFAULT_S3_SERVER, op.get("s3_bucket") or DEFAULT_S3_BUCKET


def limit_value(raw: Column) -> Column:
    """A limit written as a JSON integer or a quoted integer; NULL otherwise."""
    return F.when(raw.rlike(_INTEGER_TEXT), raw.try_cast("int"))


def _field(element: Column, key: str) -> Column:
    return F.get_json_object(element, f"$.{key}")


def _operation_struct(element: Column, position: Column) -> Column:
    keys = F.json_object_keys(element)
    operation = _field(element, "operation")
    granularity = _field(element, "granularity")
    lower = _field(element, "lower_bound")
    upper = _field(element, "upper_bound")
    known = F.array(*[F.lit(k) for k in KNOWN_KEYS])
    unknown_key = F.coalesce(F.exists(keys, lambda k: ~F.array_contains(known, k)), F.lit(False))
    bad_interval = (
        (granularity.isNotNull() & ~is_interval_text(granularity))
        | (lower.isNotNull() & ~is_interval_text(lower))
        | (upper.isNotNull() & ~is_interval_text(upper))
    )
    error = (
        F.when(~F.coalesce(operation.isin(OPERATIONS), F.lit(False)), F.lit("unknown_operation"))
        .when(unknown_key, F.lit("unknown_key"))
        .when(bad_interval, F.lit("bad_interval"))
        .when(lower.isNull() | upper.isNull(), F.lit("missing_bound"))
    )
    return F.struct(
        (position + 1).cast("int").alias("op_id"),
        operation.alias("operation"),
        granularity.alias("granularity"),
        lower.alias("lower_bound"),
        upper.alias("upper_bound"),
        _field(element, "table_space").alias("table_space"),
        limit_value(_field(element, "limit_operations")).alias("limit_operations"),
        _field(element, "access_exclusive_mode").try_cast("boolean").alias("access_exclusive_mode"),
        _field(element, "s3_server_name").alias("s3_server_name"),
        _field(element, "s3_bucket").alias("s3_bucket"),
        error.alias("error"),
        element.alias("element"),
    )


def parse_documents(docs: DataFrame) -> DataFrame:
    """One row per policy document with its operations as an array of structs.

    Adds ``is_array`` (the text is a JSON array), ``ops`` (typed operations in
    file order, with ``op_id`` from 1 and an ``error`` per operation) and
    ``passes`` (an array with no erroneous operation).
    """
    elements = F.from_json(F.col("operations"), "array<string>")
    parsed = with_bound_column(docs, "_parsed", F.struct(
        elements.isNotNull().alias("is_array"),
        F.transform(elements, lambda e, i: _operation_struct(e, i)).alias("ops"),
    ))
    return parsed.select(
        *docs.columns,
        F.col("_parsed.is_array").alias("is_array"),
        F.col("_parsed.ops").alias("ops"),
        (
            F.col("_parsed.is_array")
            & ~F.coalesce(F.exists("_parsed.ops", lambda o: o["error"].isNotNull()), F.lit(False))
        ).alias("passes"),
    )


OPERATION_COLUMNS = [
    "op_id",
    "operation",
    "granularity",
    "lower_bound",
    "upper_bound",
    "table_space",
    "limit_operations",
    "access_exclusive_mode",
    "s3_server_name",
    "s3_bucket",
]


def parse_policies(docs: DataFrame) -> DataFrame:
    """One row per operation of every document, with its error if any.

    A document that is not a JSON array gives one row with NULL ``op_id`` and
    error ``bad_document``; an empty array gives no rows.
    """
    parsed = parse_documents(docs)
    ops = parsed.filter("is_array").select(
        "doc_id", "schema_name", "table_name", F.inline("ops")
    ).select("doc_id", "schema_name", "table_name", *OPERATION_COLUMNS, "error")
    bad = parsed.filter(~F.col("is_array")).select(
        "doc_id",
        "schema_name",
        "table_name",
        F.lit(None).cast("int").alias("op_id"),
        *[
            F.lit(None).cast(t).alias(c)
            for c, t in [
                ("operation", "string"),
                ("granularity", "string"),
                ("lower_bound", "string"),
                ("upper_bound", "string"),
                ("table_space", "string"),
                ("limit_operations", "int"),
                ("access_exclusive_mode", "boolean"),
                ("s3_server_name", "string"),
                ("s3_bucket", "string"),
            ]
        ],
        F.lit("bad_document").alias("error"),
    )
    return ops.unionByName(bad)


def passing_documents(docs: DataFrame) -> DataFrame:
    """Documents that parse cleanly, with their typed operations."""
    return parse_documents(docs).filter("passes")


def passing_operations(docs: DataFrame) -> DataFrame:
    """Operations of documents that parse cleanly, one row each."""
    return passing_documents(docs).select(
        "doc_id", "schema_name", "table_name", "loaded_at", F.inline("ops")
    )
