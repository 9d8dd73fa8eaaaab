"""Archived ranges brought back, and storage worked out for policy runs to come."""

import datetime as dt

import pytest

from tierline.plans import lifecycle
from tierline.plans.forecast import forecast_table
from tierline.plans.managed import LayoutError

from tests.test_lifecycle import D, counts, days, layout, make, same_rows


def test_restored_range_takes_late_rows_and_leaves_strays_out(spark, days, tmp_path):
    t = make(spark, days, [(D(2020, 1, 1), D(2020, 2, 1)), (D(2020, 2, 1), D(2020, 3, 1))])
    lifecycle.unload_partition(t, D(2020, 1, 1))
    # Made up for the test: a line that can't be read and a record of another month get into the archive.
    lines = [r[0] for r in spark.table(t.archive_name).select("line").collect()]
    broken = spark.createDataFrame([(x,) for x in [*lines, "20200107,N/A", lines[0].replace("2020-01", "2020-07")]], "line string")
    archive = next(p for p in t.ranges() if p.archived)
    t.seed_archive(archive, broken)
    late = days.where("date IN (DATE '2020-01-07', DATE '2021-01-07')")
    with pytest.raises(LayoutError):
        lifecycle.restore_partition(t, D(2020, 1, 1), "cold", ["warm"], late, f"{tmp_path}/no")
    args = (D(2020, 1, 1), "warm", ["warm"], late)
    assert lifecycle.restore_partition(t, *args, f"{tmp_path}/aside") == {(D(2020, 1, 1), D(2020, 2, 1), "warm"): "restored"}
    assert layout(t)[0] == (D(2020, 1, 1), D(2020, 2, 1), "warm")
    assert counts(t)[(D(2020, 1, 1), D(2020, 2, 1))] == 32
    assert spark.read.text(f"{tmp_path}/aside").count() == 2
    assert lifecycle.restore_partition(t, *args, f"{tmp_path}/again") == {}
    assert same_rows(t, days.union(days.where("date = DATE '2020-01-07'")))


def test_rows_move_from_tier_to_tier_and_fall_only_with_a_delete():
    rows = [(D(2020, m, 9), 10 * m) for m in range(1, 7)] + [(None, 5), (D(2019, 1, 1), 7)]
    ranges = [(D(2020, m, 1), D(2020, m + 1, 1), "pg_default") for m in range(1, 7)]
    move = {"op_id": 1, "operation": "move_partitions", "lower_bound": "9 year", "upper_bound": "1 month", "table_space": "warm", "limit_operations": 2}
    drop = {"op_id": 2, "operation": "delete_partitions", "lower_bound": "9 year", "upper_bound": "6 month", "limit_operations": 1}
    times = [dt.datetime(2020, 7, 1, 12) + dt.timedelta(31 * i) for i in range(3)]
    states = forecast_table(ranges, rows, {times[0]: [move], times[2]: [drop, move]}, times, ["pg_default", "warm"])
    assert states == [
        (times[0], "pg_default", 5, 30 + 40 + 50 + 60 + 12),
        (times[0], "warm", 2, 10 + 20),
        (times[1], "pg_default", 5, 30 + 40 + 50 + 60 + 12),
        (times[1], "warm", 2, 10 + 20),
        # January goes; March and April follow to the warm tier.
        (times[2], "pg_default", 3, 50 + 60 + 12),
        (times[2], "warm", 3, 20 + 30 + 40),
    ]
