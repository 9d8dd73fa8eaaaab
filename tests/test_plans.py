"""Physical plans: pruned scans and broadcast range lookups."""

import datetime as dt
import io
import tempfile
from contextlib import redirect_stdout

from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from tierline.operators.intervals import overlap_pairs
from tierline.plans.managed import ManagedTable, Part
from tierline.session import unique_name
from tierline.sources.catalog import readable_ranges

SCHEMA = StructType([StructField("id", IntegerType()), StructField("d", DateType())])


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_key_range_scan_prunes_partitions(spark):
    work = tempfile.mkdtemp(prefix="tierline-test-")
    table = ManagedTable(spark, unique_name("p"), "s", "p", "d", SCHEMA, {"pg_default": f"{work}/hot"}, f"{work}/s3").create()
    rows = spark.createDataFrame([(i, dt.date(2024, 1 + i % 6, 1 + i % 27)) for i in range(60)] + [(99, None)], SCHEMA)
    table.load(rows, [Part(dt.date(2024, m, 1), dt.date(2024, m + 1, 1), "pg_default") for m in range(1, 7)])
    scan = table.rows(key_range=(dt.date(2024, 3, 1), dt.date(2024, 4, 1)))
    text = plan_text(scan)
    assert "PartitionFilters: [" in text and "part_start" in text.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert scan.count() == 10


def test_overlapping_ranges_are_not_broadcast(spark):
    def ranges(side):
        start = "timestamp_ntz'2000-01-01' + make_dt_interval(id)"
        return spark.range(40).selectExpr(f"id AS {side}_id", f"'t' AS {side}_key", f"{start} AS {side}_start", f"{start} + interval 9 years AS {side}_end")

    pairs = overlap_pairs(ranges("a"), ranges("b"), [("a_key", "b_key")], ("a_start", "a_end"), ("b_start", "b_end"))
    assert "SortMergeJoin" in plan_text(pairs) and "Broadcast" not in plan_text(pairs)
    assert pairs.count() == 40 * 40


def test_a_bound_is_read_once(spark):
    catalog = spark.range(2).selectExpr(
        "'s' AS schemaname", "'t' AS tablename", "'t' AS partitiontablename", "'p' || id AS partitionname", "id = 0 AS partitionisdefault",
        "'x' AS partitiontablespace", "concat(\"'2024-01-0\", id, \"'::date\") AS partitionrangestart", "\"'2024-02-01'::date\" AS partitionrangeend",
    )
    ranges = readable_ranges(catalog.repartition(1))
    # Each bound's text has its quotes taken off for a check and a conversion, as a date and as a timestamp.
    assert ranges._jdf.queryExecution().optimizedPlan().toString().count("^'([^']*)'::") == 8
    assert [r.part_start for r in ranges.collect()] == [dt.datetime(2024, 1, 1)]
