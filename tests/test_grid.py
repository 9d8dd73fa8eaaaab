"""Merge buckets and create candidates against a small layout; answers worked out by hand."""

import datetime as dt
import json

import pytest

from tierline.operators import grid
from tierline.plans.dry_run import lifecycle_plan
from tierline.sources.tables import SCHEMAS

AS_OF = dt.datetime(2024, 7, 1, 12, 0)
# Quarters from October 2022 to April 2024, and months from April to August 2024.
OPERATIONS = [
    {"operation": "create_partitions", "lower_bound": "4 month", "upper_bound": "-1 month", "granularity": "1 month"},
    {"operation": "merge_partitions", "lower_bound": "2 year", "upper_bound": "3 month", "granularity": "3 month", "table_space": "warm"},
]
RANGES = [
    ("2023-01-15", "2023-02-01", ""),
    ("2023-04-01", "2023-05-01", "_ext_s3"),
    ("2023-05-01", "2023-07-01", ""),
    ("2023-07-01", "2023-10-01", ""),
    ("2023-10-01", "2023-12-01", ""),
    ("2023-12-01", "2024-01-01", ""),
    ("2024-01-01", "2024-04-02", ""),
    ("2024-06-30", "2024-07-01", ""),
]


def at(text):
    return dt.datetime.fromisoformat(text)


def name(start, suffix):
    return f"t_prt_{start.replace('-', '')}{suffix}"


def catalog_row(table, start, end, suffix):
    own = name(start, suffix)
    return (f"s.{table}_1_prt_{own}", "s", table, own, 1, False, f"'{start}'::date", True, f"'{end}'::date", False, "pg_default")


@pytest.fixture(scope="module")
def tables(spark):
    rows = [catalog_row("t", *r) for r in RANGES]
    rows.append(catalog_row("other_table", "2022-01-01", "2025-01-01", ""))
    rows.append(("s.t_1_prt_other", "s", "t", "other", None, True, None, None, None, None, "pg_default"))
    docs = [(1, "s", "t", json.dumps(OPERATIONS), "f", AS_OF), (2, "s", "t", "[", "f", at("2020-01-01"))]
    return (
        spark.createDataFrame(docs, SCHEMAS["policy_docs"]).cache(),
        spark.createDataFrame(rows, SCHEMAS["partition_catalog"]).cache(),
    )


# Members of each bucket, by their place in RANGES.
MEMBERS = {1: [], 2: [0], 3: [1, 2], 4: [3], 5: [4, 5], 6: [6]}
POINTS = [at(p) for p in ("2022-10-01", "2023-01-01", "2023-04-01", "2023-07-01", "2023-10-01", "2024-01-01", "2024-04-01")]


def test_bucket_status(tables):
    got = {r.part_num: (r.lower_bound, r.upper_bound, r.status, r.n_members) for r in grid.bucket_status(*tables, AS_OF).collect()}
    status = ["missing", "misaligned", "fragmented", "exact", "fragmented", "misaligned"]
    assert got == {k: (POINTS[k - 1], POINTS[k], status[k - 1], len(MEMBERS[k])) for k in MEMBERS}


def test_buckets_keep_their_partitions(tables):
    got = sorted((r.part_num, r.partitionname or "", r.part_start) for r in grid.interval_left_join(*tables, AS_OF).collect())
    want = [(k, name(RANGES[m][0], RANGES[m][2]), at(RANGES[m][0])) for k, ms in MEMBERS.items() for m in ms]
    assert got == [(1, "", None), *want]
    distinct = sorted((r.lower_bound, r.upper_bound) for r in grid.distinct_buckets(*tables, AS_OF).collect())
    assert distinct == [(POINTS[k - 1], POINTS[k]) for k in MEMBERS if MEMBERS[k]]


def test_envelope_and_member_list(tables):
    got = {(r.part_num, r.partitionname): (r.env_start, r.env_end) for r in grid.bucket_envelope(*tables, AS_OF).collect()}
    assert got == {
        (k, name(RANGES[m][0], RANGES[m][2])): (at(RANGES[ms[0]][0]), at(RANGES[ms[-1]][1])) for k, ms in MEMBERS.items() for m in ms
    }
    lists = {r.part_num: json.loads(r.members) for r in grid.bucket_members_json(*tables, AS_OF).collect()}
    assert lists == {
        k: [
            {
                "partitionname": name(RANGES[m][0], RANGES[m][2]),
                "part_start": f"{RANGES[m][0]} 00:00:00",
                "part_end": f"{RANGES[m][1]} 00:00:00",
                "tablespace": "pg_default",
            }
            for m in ms
        ]
        for k, ms in MEMBERS.items()
        if ms
    }


def test_candidates_keep_clear_of_ranges(tables):
    got = sorted((r.cand_start, r.cand_end) for r in grid.interval_anti_join(*tables, AS_OF).collect())
    assert got == [(at("2024-05-01"), at("2024-06-01")), (at("2024-07-01"), at("2024-08-01"))]


def test_dry_run_leaves_archives_alone(spark, tables):
    managed = spark.createDataFrame([(1, "s", "t", "day", "date", "id", AS_OF)], SCHEMAS["managed_tables"])
    tiers = spark.createDataFrame([("pg_default", "/hot", True), ("warm", "/warm", True)], SCHEMAS["tablespaces"])
    files = spark.createDataFrame([], SCHEMAS["storage_files"])
    docs, catalog = tables
    got = {(r.action, r.part_start) for r in lifecycle_plan(docs, catalog, files, managed, tiers, AS_OF).collect()}
    assert got == {
        ("create", at("2024-05-01")),
        ("create", at("2024-07-01")),
        ("create_bucket", POINTS[0]),
        ("align", POINTS[1]),
        ("merge", POINTS[4]),
        ("align", POINTS[5]),
    }
