"""Building the managed fact table from the warehouse folder.

The managed table ``retail.openings`` is laid out as the partition catalog
lists it: its ranges and tiers, the archived ranges (names ending
``_ext_s3``) and the default partition.  Tablespace names map to storage roots
in a fresh workspace under the session's shared folder, so every run works on
its own copy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.names import ARCHIVE_TIER
from tierline.plans.managed import ManagedTable, Part
from tierline.session import new_workspace, unique_name
from tierline.sources import archive as codec
from tierline.sources.catalog import typed_catalog
from tierline.sources.tables import Tables

SCHEMA_NAME = "retail"
TABLE_NAME = "openings"
KEY = "opened_date"
ARCHIVE_BUCKET = "dp-partition"
# The tablespace list is fixed and small; refuse one that is not.
MAX_TABLESPACES = 1_000


def live_tiers(tables: Tables) -> list[str]:
    """Names of the live tablespaces (collected; the list has a fixed, small size)."""
    rows = tables.tablespaces.filter(F.col("is_live")).select("spcname").limit(MAX_TABLESPACES + 1).collect()
    if len(rows) > MAX_TABLESPACES:
        raise ValueError("tablespace list is larger than expected")
    return sorted(r.spcname for r in rows)


def catalog_layout(catalog: DataFrame, schema_name: str, table_name: str) -> list[Part]:
    """The table's partitions from the catalog (one small row per partition)."""
    rows = (
        typed_catalog(catalog)
        .filter((F.col("schemaname") == schema_name) & (F.col("tablename") == table_name))
        .filter(~F.col("is_default") & F.col("valid"))
        .select(F.to_date("part_start").alias("s"), F.to_date("part_end").alias("e"), F.col("archive_tier").alias("t"))
        .collect()
    )
    return [Part(r.s, r.e, r.t, r.t == ARCHIVE_TIER) for r in rows]


def openings_table(spark: SparkSession, tables: Tables) -> ManagedTable:
    """The managed fact table, new and without any partition, in a workspace of its own."""
    work = new_workspace(spark, TABLE_NAME)
    table = ManagedTable(
        spark,
        unique_name(TABLE_NAME),
        SCHEMA_NAME,
        TABLE_NAME,
        KEY,
        codec.openings_schema(),
        {tier: f"{work}/tiers/{tier}" for tier in live_tiers(tables)},
        f"{work}/tiers/{ARCHIVE_TIER}/{ARCHIVE_BUCKET}",
        buckets=lambda server, bucket: f"{work}/tiers/{ARCHIVE_TIER}/{server}/{bucket}",
    ).create()
    table.workspace = work
    return table


def build_openings(
    spark: SparkSession, folder: str, with_archive: bool = False, rows: DataFrame | None = None
) -> tuple[ManagedTable, dict]:
    """Create and load the managed ``retail.openings`` table; returns it and the load counts.

    With ``with_archive`` the archived ranges hold the well-formed records of
    ``archive_lines`` (repeated lines kept).  ``rows`` are loaded instead of
    all openings, if given.
    """
    t = Tables(spark, folder)
    table = openings_table(spark, t)
    layout = catalog_layout(t.partition_catalog, SCHEMA_NAME, TABLE_NAME)
    stats = table.load(t.openings if rows is None else rows, layout, quarantine_root=f"{table.workspace}/quarantine")
    if with_archive:
        seed_archives(table, t.archive_lines, layout)
    return table, stats


def seed_archives(table: ManagedTable, lines: DataFrame, layout: list[Part]) -> None:
    """Put each archived range's well-formed archive lines into its archive folder.

    Lines are picked by their path first (a filter the scan can apply), so
    each range decodes only its own lines, in parallel.
    """
    for p in layout:
        if p.archived:
            marker = f"/{table.partition_name(p)}_ext_s3/"
            mine = lines.filter(F.col("archive_path").contains(marker)).select("line").hint("rebalance")
            checked = codec.decode_lines(mine, table.data_schema, keep=["line"])
            table.seed_archive(p, checked.filter(F.col("_reason").isNull()).select("line"))


def set_aside_lines(table: ManagedTable, lines: DataFrame) -> str:
    """Write the archive lines that no archived range took: unreadable ones and those of other folders."""
    homes = [f"/{table.partition_name(p)}_ext_s3/" for p in table.ranges() if p.archived]
    at_home = F.exists(F.array(*map(F.lit, homes)), F.col("archive_path").contains) if homes else F.lit(False)
    decoded = codec.decode_lines(lines, table.data_schema, keep=["line", "archive_path"])
    folder = f"{table.workspace}/unreadable/{table.new_job()}"
    table.written.add(folder)
    decoded.filter(F.col("_reason").isNotNull() | ~at_home).select("line").write.text(folder)
    return folder


def date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)
