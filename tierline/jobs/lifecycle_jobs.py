"""Jobs that build the managed fact table and run one lifecycle operation on it.

Each job loads ``retail.openings`` as the catalog lays it out, applies its
operation with fixed parameters at the warehouse's run time, and reports one
row per partition afterwards: part_start, part_end, tier, n_rows, action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.jobs import RUN_TIME
from tierline.jobs.tables import build_openings, date, live_tiers, set_aside_lines
from tierline.plans import erasure, lifecycle
from tierline.plans.managed import PART_COLS, Part, part_filter
from tierline.plans.storage import subfolders
from tierline.sources.tables import Tables


def load_range_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load openings into the managed table; rows and amounts per live range and the default."""
    table, _ = build_openings(spark, folder)
    parts = [p for p in table.layout() if not p.archived]
    layout = spark.createDataFrame([(p.start, p.end, p.tier) for p in parts], "part_start date, part_end date, tier string")
    sums = table.live_rows().groupBy(*PART_COLS).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("amt").alias("amt_sum")
    )
    joined = layout.join(
        sums,
        layout["part_start"].eqNullSafe(sums["part_start"])
        & layout["part_end"].eqNullSafe(sums["part_end"])
        & (layout["tier"] == sums["tier"]),
        "left",
    )
    return joined.select(
        layout["part_start"],
        layout["part_end"],
        layout["tier"],
        F.coalesce(sums["n_rows"], F.lit(0)).cast("bigint").alias("n_rows"),
        sums["amt_sum"].cast("decimal(20,2)").alias("amt_sum"),
    )


def create_ranges_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly ranges carved from the default partition for April to June 2023."""
    table, _ = build_openings(spark, folder)
    actions = lifecycle.create_ranges(table, date("2023-04-01"), date("2023-07-01"), "1 month", 0)
    return table.report(actions)


def create_partitions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly ranges across two years back to three months ahead of the run time."""
    table, _ = build_openings(spark, folder)
    actions = lifecycle.create_partitions(table, RUN_TIME, "1 month", "2 year", "-3 month", 0)
    return table.report(actions)


def fill_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly ranges in every hole between consecutive ranges."""
    table, _ = build_openings(spark, folder)
    return table.report(lifecycle.fill_gaps(table, "1 week"))


def split_partition_job(spark: SparkSession, folder: str) -> DataFrame:
    """The range holding 2023-09-20 cut at 2023-10-01."""
    table, _ = build_openings(spark, folder)
    return table.report(lifecycle.split_partition(table, date("2023-09-20"), date("2023-10-01")))


def align_partitions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ranges fitted to the quarterly grid between two and one year back."""
    table, _ = build_openings(spark, folder)
    return table.report(lifecycle.align_partitions(table, RUN_TIME, "3 month", "2 year", "1 year"))


def merge_bucket_job(spark: SparkSession, folder: str) -> DataFrame:
    """The first quarter of 2023 merged into one warm range."""
    table, _ = build_openings(spark, folder)
    return table.report(lifecycle.merge_bucket(table, date("2023-01-01"), "3 month", "warm"))


def merge_partitions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly alignment and merge onto warm, limited to four member ranges."""
    table, _ = build_openings(spark, folder)
    return table.report(lifecycle.merge_partitions(table, RUN_TIME, "3 month", "2 year", "1 year", "warm", 4))


def replace_partition_job(spark: SparkSession, folder: str) -> DataFrame:
    """June 2024 swapped for its rows with exact repeats collapsed."""
    table, _ = build_openings(spark, folder)
    target = next(p for p in table.ranges() if p.start == date("2024-06-01") and p.end == date("2024-07-01"))
    staged = table.live_rows().filter(part_filter([target])).drop(*PART_COLS).distinct()
    lifecycle.replace_partition(table, target, staged)
    return table.report().drop("action")


def move_partition_job(spark: SparkSession, folder: str) -> DataFrame:
    """The range starting 2022-07-01 moved to warm."""
    table, _ = build_openings(spark, folder)
    tiers = live_tiers(Tables(spark, folder))
    return table.report(lifecycle.move_partition(table, date("2022-07-01"), "warm", tiers))


def move_partitions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Up to five ranges aged one to three years moved to warm."""
    table, _ = build_openings(spark, folder)
    tiers = live_tiers(Tables(spark, folder))
    return table.report(lifecycle.move_partitions(table, RUN_TIME, "3 year", "1 year", "warm", tiers, 5))


def unload_partition_job(spark: SparkSession, folder: str) -> DataFrame:
    """The range starting 2018-01-01 archived as gzip text."""
    table, _ = build_openings(spark, folder)
    return table.report(lifecycle.unload_partition(table, date("2018-01-01")))


def unload_partitions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Up to two non-empty ranges aged five to seven years archived."""
    table, _ = build_openings(spark, folder)
    return table.report(lifecycle.unload_partitions(table, RUN_TIME, "7 year", "5 year", 2))


def restore_partition_job(spark: SparkSession, folder: str) -> DataFrame:
    """The archived year 2017 back on warm, with the rows that came too late for its archive."""
    table, _ = build_openings(spark, folder, with_archive=True)
    tiers = live_tiers(Tables(spark, folder))
    late = spark.read.schema(table.data_schema).parquet(f"{table.workspace}/quarantine/*")
    aside = f"{table.workspace}/unreadable"
    return table.report(lifecycle.restore_partition(table, date("2017-01-01"), "warm", tiers, late, aside))


def erase_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the most frequent barcode erased from all tiers, archives and set-aside rows."""
    table, _ = build_openings(spark, folder, with_archive=True)
    unread = set_aside_lines(table, Tables(spark, folder).archive_lines)
    late = subfolders(spark, f"{table.workspace}/quarantine")
    return erasure.erase_rows(table, "barcode", "2900000000015", late, [unread])


def delete_partition_job(spark: SparkSession, folder: str) -> DataFrame:
    """The range holding 2018-06-15 dropped with its rows."""
    table, _ = build_openings(spark, folder)
    return table.report(dropped=lifecycle.delete_partition(table, date("2018-06-15")))


def delete_partitions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Retention: up to five ranges aged seven to ten years dropped, archives included."""
    table, _ = build_openings(spark, folder, with_archive=True)
    return table.report(dropped=lifecycle.delete_partitions(table, RUN_TIME, "10 year", "7 year", 5))


def archive_write_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 2019 range written as gzip text; path and records written."""
    table, _ = build_openings(spark, folder)
    part = next(p for p in table.ranges() if p.start == date("2019-01-01") and p.end == date("2020-01-01"))
    location, n_rows = table.write_archive(part)
    n_live, n_back, same = table.archive_matches(part, location)
    if not same:
        raise RuntimeError("archive does not read back to the partition's rows")
    path = f"dp-partition/{table.schema_name}/{table.table_name}/{table.partition_name(part)}_ext_s3"
    return spark.createDataFrame([(path, n_rows)], "archive_path string, n_rows bigint")


def archive_integrity_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archives of the partitions an unload would take, compared with their live rows."""
    table, _ = build_openings(spark, folder)
    rows = []
    for part in lifecycle.unload_candidates(table, RUN_TIME, "7 year", "5 year", 2):
        location, _ = table.write_archive(part)
        n_live, n_back, same = table.archive_matches(part, location)
        rows.append((part.start, part.end, n_live, n_back, same))
    return spark.createDataFrame(
        rows, "part_start date, part_end date, n_live bigint, n_archived bigint, same boolean"
    )


def columnar_rewrite_job(spark: SparkSession, folder: str) -> DataFrame:
    """The range starting 2022-01-01 copied to warm in columnar zstd level 1; the copied rows."""
    table, _ = build_openings(spark, folder)
    part = next(p for p in table.ranges() if p.start == date("2022-01-01"))
    copy = Part(part.start, part.end, "warm")
    rows = table.live_rows().filter(part_filter([part])).withColumn("tier", F.lit("warm"))
    expected = table.live_rows().filter(part_filter([part])).count()
    staged = table.stage(rows, [copy], expected)
    return spark.read.schema(table.data_schema).parquet(staged[copy.key()])


def union_partitions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every range inside the first quarter of 2023, with the range they came from."""
    table, _ = build_openings(spark, folder)
    lo, hi = date("2023-01-01"), date("2023-04-01")
    members = [p for p in table.ranges() if not p.archived and lo <= p.start and p.end <= hi]
    return table.live_rows().filter(part_filter(members)).select(
        "opening_id", "opened_date", "amt", "part_start", "part_end"
    )


def non_empty_partitions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Live partitions and the default holding at least one row."""
    table, _ = build_openings(spark, folder)
    return table.live_rows().select("part_start", "part_end").distinct()


def pruned_month_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """May 2024 summarised, reading only partitions that can hold it."""
    table, _ = build_openings(spark, folder)
    rows = table.rows(key_range=(date("2024-05-01"), date("2024-06-01")))
    return rows.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("amt").cast("decimal(20,2)").alias("amt_sum"),
        F.count_distinct("barcode").alias("n_barcodes"),
        F.max("created_dttm").alias("max_created"),
    )


def tiered_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows keyed October 2017 to March 2018 across live and archived partitions."""
    table, _ = build_openings(spark, folder, with_archive=True)
    rows = table.rows(key_range=(date("2017-10-01"), date("2018-04-01")), with_source=True)
    return rows.drop(*PART_COLS)


def row_placement_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows outside their partition's range, and covered rows left in the default."""
    from tierline.operators.tables import placement_check

    table, _ = build_openings(spark, folder)
    return placement_check(table)


def default_partition_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in the default partition by reason and key year."""
    from tierline.operators.tables import default_profile

    table, _ = build_openings(spark, folder)
    return default_profile(table)


# DuckDB SQL stating the initial load: each openings row routed to the
# catalog range covering its key; archived ranges are left out, uncovered and
# NULL keys land in the default partition.  Ranges whose bounds cannot be read
# are not ranges.
LOAD_RANGE_TABLE_SQL = """
WITH layout AS (
  SELECT * FROM (
  SELECT try_cast(regexp_extract(partitionrangestart, '^''([^'']*)''::', 1) AS DATE) AS part_start,
         try_cast(regexp_extract(partitionrangeend, '^''([^'']*)''::', 1) AS DATE) AS part_end,
         CASE WHEN partitionname LIKE '%\\_ext\\_s3' ESCAPE '\\' THEN 's3' ELSE partitiontablespace END AS tier
  FROM partition_catalog
  WHERE schemaname = 'retail' AND tablename = 'openings' AND NOT coalesce(partitionisdefault, false)
  ) WHERE part_start IS NOT NULL AND part_end IS NOT NULL
),
routed AS (
  SELECT o.amt, l.part_start, l.part_end, coalesce(l.tier, 'pg_default') AS tier
  FROM openings o LEFT JOIN layout l ON o.opened_date >= l.part_start AND o.opened_date < l.part_end
),
live AS (SELECT * FROM layout WHERE tier <> 's3' UNION ALL SELECT NULL, NULL, 'pg_default')
SELECT l.part_start, l.part_end, l.tier,
       CAST(count(r.tier) AS BIGINT) AS n_rows,
       CAST(sum(r.amt) AS DECIMAL(20,2)) AS amt_sum
FROM live l LEFT JOIN routed r
  ON l.part_start IS NOT DISTINCT FROM r.part_start AND l.part_end IS NOT DISTINCT FROM r.part_end AND l.tier = r.tier
GROUP BY l.part_start, l.part_end, l.tier
"""

# Openings rows routed to the readable catalog ranges of retail.openings (shared by the statements below).
_ROUTED_SQL = """
layout AS (
  SELECT * FROM (
    SELECT try_cast(regexp_extract(partitionrangestart, '^''([^'']*)''::', 1) AS DATE) AS part_start,
           try_cast(regexp_extract(partitionrangeend, '^''([^'']*)''::', 1) AS DATE) AS part_end,
           CASE WHEN partitionname LIKE '%\\_ext\\_s3' ESCAPE '\\' THEN 's3' ELSE partitiontablespace END AS tier
    FROM partition_catalog
    WHERE schemaname = 'retail' AND tablename = 'openings' AND NOT coalesce(partitionisdefault, false)
  ) WHERE part_start IS NOT NULL AND part_end IS NOT NULL
),
routed AS (
  SELECT o.*, l.part_start, l.part_end, coalesce(l.tier, 'pg_default') AS tier
  FROM openings o LEFT JOIN layout l ON o.opened_date >= l.part_start AND o.opened_date < l.part_end
),
live AS (SELECT * FROM routed WHERE tier <> 's3')
"""

# DuckDB SQL stating the partitions that hold a row after the load.
NON_EMPTY_PARTITIONS_SQL = f"""
WITH {_ROUTED_SQL}
SELECT DISTINCT part_start, part_end FROM live
"""

# DuckDB SQL stating the one-month summary of the loaded table.
PRUNED_MONTH_SCAN_SQL = f"""
WITH {_ROUTED_SQL}
SELECT count(*) AS n_rows, CAST(sum(amt) AS DECIMAL(20,2)) AS amt_sum, count(DISTINCT barcode) AS n_barcodes,
       max(created_dttm) AS max_created
FROM live WHERE opened_date >= DATE '2024-05-01' AND opened_date < DATE '2024-06-01'
"""

# DuckDB SQL stating the rows of the ranges inside the first quarter of 2023.
UNION_PARTITIONS_SQL = f"""
WITH {_ROUTED_SQL}
SELECT opening_id, opened_date, amt, part_start, part_end
FROM live WHERE part_start >= DATE '2023-01-01' AND part_end <= DATE '2023-04-01'
"""

# DuckDB SQL stating why rows sit in the default partition.
DEFAULT_PARTITION_PROFILE_SQL = f"""
WITH {_ROUTED_SQL}
SELECT CASE WHEN opened_date IS NULL THEN 'null_key'
            WHEN opened_date < (SELECT min(part_start) FROM layout) THEN 'before_first'
            WHEN opened_date >= (SELECT max(part_end) FROM layout) THEN 'after_last'
            ELSE 'gap' END AS reason,
       year(opened_date) AS key_year,
       count(*) AS n_rows,
       count(*) FILTER (created_dttm >= opened_date + INTERVAL 30 DAY) AS n_late
FROM live WHERE part_start IS NULL
GROUP BY ALL
"""
