"""Lifecycle operations on a small daily table built by the test.

The table has one row a day from 2017-11-04 to 2022-11-04 (id yyyymmdd, the
date, amount id % 1001 + 1), like the demo tables the operations were designed
on.  Every case checks its layout and that no row is lost or duplicated.
"""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegerType, StructField, StructType
from tierline.plans import lifecycle
from tierline.plans.managed import LayoutError, ManagedTable, Part
from tierline.session import unique_name

AS_OF = dt.datetime(2022, 11, 4, 12, 0)
SCHEMA = StructType([StructField("id", IntegerType()), StructField("date", DateType()), StructField("amt", DecimalType(10, 2))])
D = dt.date


@pytest.fixture(scope="module")
def days(spark):
    start, end = D(2017, 11, 4), D(2022, 11, 4)
    n = (end - start).days + 1
    rows = [(int((start + dt.timedelta(i)).strftime("%Y%m%d")), start + dt.timedelta(i)) for i in range(n)]
    df = spark.createDataFrame(rows, "id int, date date")
    return df.withColumn("amt", (F.col("id") % 1001 + 1).cast("decimal(10,2)")).cache()


def make(spark, days, ranges, tier="pg_default"):
    work = tempfile.mkdtemp(prefix="tierline-test-")
    table = ManagedTable(
        spark, unique_name("sales"), "test_part", "sales_test", "date", SCHEMA,
        {"pg_default": f"{work}/hot", "warm": f"{work}/warm"}, f"{work}/s3/bucket",
    ).create()
    table.load(days, [Part(s, e, tier) for s, e in ranges])
    return table


def layout(table):
    return sorted((p.start, p.end, p.tier) for p in table.ranges())


def counts(table):
    return {(k[0], k[1]): n for k, n in table.count_map().items()}


def same_rows(table, days):
    rows = table.rows().drop("part_start", "part_end", "tier")
    return rows.exceptAll(days).isEmpty() and days.exceptAll(rows).isEmpty()


def test_create_skips_overlapping_candidates(spark, days):
    t = make(spark, days, [(D(2022, 2, 10), D(2022, 2, 11))])
    actions = lifecycle.create_ranges(t, D(2022, 1, 1), D(2022, 4, 1), "1 month")
    assert sorted(k[:2] for k in actions) == [(D(2022, 1, 1), D(2022, 2, 1)), (D(2022, 3, 1), D(2022, 4, 1))]
    assert same_rows(t, days)
    assert lifecycle.create_ranges(t, D(2022, 1, 1), D(2022, 4, 1), "1 month") == {}


def test_fill_gaps_leaves_remainder(spark, days):
    t = make(spark, days, [(D(2022, 1, 1), D(2022, 1, 2)), (D(2022, 1, 12), D(2022, 1, 13))])
    actions = lifecycle.fill_gaps(t, "1 week")
    assert [k[:2] for k in actions] == [(D(2022, 1, 2), D(2022, 1, 9))]
    assert counts(t)[(D(2022, 1, 2), D(2022, 1, 9))] == 7
    assert same_rows(t, days)


def test_merge_cuts_straddling_range(spark, days):
    t = make(spark, days, [(D(2022, 1, 1), D(2022, 3, 15)), (D(2022, 3, 15), D(2022, 7, 1))])
    lifecycle.merge_partitions(t, AS_OF, "3 month", "1 year", "3 month", "warm", 5)
    assert layout(t) == [(D(2022, 1, 1), D(2022, 4, 1), "warm"), (D(2022, 4, 1), D(2022, 7, 1), "pg_default")]
    c = counts(t)
    assert c[(D(2022, 1, 1), D(2022, 4, 1))] == 90 and c[(D(2022, 4, 1), D(2022, 7, 1))] == 91
    assert same_rows(t, days)


@pytest.mark.parametrize("limit,merged", [(0, 0), (1, 1), (3, 1), (4, 2)])
def test_merge_limit_counts_members(spark, days, limit, merged):
    months = [(D(2022, m, 1), D(2022, m + 1, 1)) for m in range(1, 7)]
    t = make(spark, days, months)
    actions = lifecycle.merge_partitions(t, AS_OF, "3 month", "1 year", "3 month", "warm", limit)
    assert sum(1 for a in actions.values() if a == "merged") == merged
    assert same_rows(t, days)


def test_unload_skips_empty_partitions(spark, days):
    t = make(spark, days, [(D(2017, 10, 1), D(2017, 11, 1)), (D(2017, 11, 1), D(2017, 12, 1))])
    actions = lifecycle.unload_partitions(t, AS_OF, "10 year", "4 year", 1)
    assert actions == {(D(2017, 11, 1), D(2017, 12, 1), "s3"): "archived"}
    assert counts(t)[(D(2017, 11, 1), D(2017, 12, 1))] == 27
    assert same_rows(t, days)


def test_delete_judges_start_only(spark, days):
    t = make(spark, days, [(D(2021, 1, 1), D(2022, 1, 1))])
    dropped = lifecycle.delete_partitions(t, AS_OF, "5 year", "1 year", 5)
    assert dropped == {(D(2021, 1, 1), D(2022, 1, 1), "pg_default"): 365}
    assert t.rows().count() == days.count() - 365


def test_routing_of_appended_keys(spark):
    rows = spark.createDataFrame([(1, D(2022, 1, 1), None), (2, D(2022, 2, 1), None), (3, None, None)], SCHEMA)
    work = tempfile.mkdtemp(prefix="tierline-test-")
    t = ManagedTable(spark, unique_name("r"), "s", "r", "date", SCHEMA, {"pg_default": f"{work}/hot"}, f"{work}/s3").create()
    t.load(rows, [Part(D(2022, 1, 1), D(2022, 2, 1), "pg_default")])
    got = {r.id: (r.part_start, r.tier) for r in t.live_rows().collect()}
    assert got == {1: (D(2022, 1, 1), "pg_default"), 2: (None, "pg_default"), 3: (None, "pg_default")}


def test_negative_limits_change_nothing(spark, days):
    t = make(spark, days, [(D(2021, 1, 1), D(2021, 2, 1)), (D(2021, 2, 1), D(2021, 3, 1))])
    with pytest.raises(ValueError):
        lifecycle.delete_partitions(t, AS_OF, "3 year", "1 year", -1)
    assert len(layout(t)) == 2 and same_rows(t, days)


def test_reopened_table_knows_its_files(spark, days):
    t = make(spark, days, [(D(2020, 1, 1), D(2020, 2, 1)), (D(2020, 2, 1), D(2020, 3, 1))])
    lifecycle.unload_partition(t, D(2020, 1, 1))
    again = ManagedTable(
        spark, t.name, t.schema_name, t.table_name, t.key, SCHEMA, t.tier_roots, t.archive_root
    )
    assert again.stray_files().count() == 0 and same_rows(again, days)
    assert lifecycle.delete_partition(again, D(2020, 1, 5)) == {(D(2020, 1, 1), D(2020, 2, 1), "s3"): 31}
    assert lifecycle.delete_partition(again, D(2020, 2, 5)) == {(D(2020, 2, 1), D(2020, 3, 1), "pg_default"): 29}
    assert again.ranges() == [] and again.rows().count() == days.count() - 60
    # Another run wrote these files, so they are listed and stay.
    assert again.stray_files().count() > 0


def test_steps_under_a_day_change_nothing(spark, days):
    t = make(spark, days, [])
    with pytest.raises(ValueError):
        lifecycle.create_ranges(t, D(2022, 1, 1), D(2022, 1, 2), "6 hour")
    assert layout(t) == [] and same_rows(t, days)


def test_split_moves_and_replaces_keep_the_other_ranges(spark, days):
    t = make(spark, days, [(D(2020, 1, 1), D(2020, 3, 1)), (D(2020, 3, 1), D(2020, 4, 1))])
    lifecycle.split_partition(t, D(2020, 1, 10), D(2020, 2, 1))
    assert counts(t)[(D(2020, 1, 1), D(2020, 2, 1))] == 31 and counts(t)[(D(2020, 2, 1), D(2020, 3, 1))] == 29
    assert same_rows(t, days)
    part = t.ranges()[0]
    lifecycle.replace_partition(t, part, days.where("date = DATE '2020-01-07'"))
    assert counts(t)[part.range()] == 1 and t.rows().count() == days.count() - 30


def test_bucket_becomes_one_range(spark, days):
    halves = [(D(2022, 1, 1), D(2022, 1, 16)), (D(2022, 1, 20), D(2022, 2, 1)), (D(2022, 2, 20), D(2022, 3, 5))]
    t = make(spark, days, halves)
    assert lifecycle.merge_bucket(t, D(2022, 1, 1), "1 month", "warm") == {(D(2022, 1, 1), D(2022, 2, 1), "warm"): "merged"}
    # The days between the halves come out of the default partition.
    assert counts(t)[(D(2022, 1, 1), D(2022, 2, 1))] == 31 and same_rows(t, days)
    assert lifecycle.merge_bucket(t, D(2022, 1, 1), "1 month", "warm") == {}
    assert lifecycle.merge_bucket(t, D(2021, 1, 1), "1 month", "warm") == {}
    with pytest.raises(LayoutError):
        lifecycle.merge_bucket(t, D(2022, 2, 1), "1 month", "warm")
    assert len(layout(t)) == 2 and same_rows(t, days)


def test_scan_of_a_key_range_reads_archives(spark, days):
    t = make(spark, days, [(D(2020, 1, 1), D(2020, 2, 1)), (D(2020, 2, 1), D(2020, 3, 1))])
    lifecycle.unload_partition(t, D(2020, 1, 1))
    rows = t.rows(key_range=(D(2019, 12, 30), D(2020, 2, 3)), with_source=True).collect()
    got = {(r.date, r.amt, r.source) for r in rows}
    assert len(rows) == len(got) == 35
    assert {d.month for d, _, source in got if source == "archive"} == {1}
    assert {d.month for d, _, source in got if source == "live"} == {12, 2}


def test_archive_of_one_file_is_written_in_parallel(spark, days):
    year = (D(2019, 1, 1), D(2020, 1, 1))
    t = make(spark, days, [year])
    part = t.ranges()[0]
    least = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    # A year of the test's rows is far smaller than a task's usual least share.
    spark.conf.set(least, "1b")
    try:
        folder, n_rows = t.write_archive(part)
    finally:
        spark.conf.unset(least)
    assert n_rows == 365 and t.archive_matches(part, folder) == (365, 365, True)
    assert len(spark.read.text(folder).inputFiles()) > 1
