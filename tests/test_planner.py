"""Planned runs: answers worked out from the rules, and nothing changed by a run that can't finish."""

import datetime as dt

import pytest

from tierline.plans import lifecycle
from tierline.plans.planner import Part, plan_run, rows_by_day

from tests.test_lifecycle import AS_OF, D, counts, days, layout, make, same_rows

HOT, WARM = "pg_default", "warm"


def operation(op_id, name, lower, upper, **more):
    return {"op_id": op_id, "operation": f"{name}_partitions", "lower_bound": lower, "upper_bound": upper, **more}


def month(year, number):
    return Part(D(year, number, 1), D(year + number // 12, number % 12 + 1, 1), HOT)


def test_operations_see_what_earlier_ones_left():
    months = [month(2021, m) for m in range(1, 8)]
    n_rows = rows_by_day([(D(2021, 1, 5), 3), (D(2021, 4, 1), 4), (D(2021, 8, 31), 5), (D(2021, 9, 1), 6)])
    ops = [
        operation(1, "move", "2 year", "1 year", table_space=WARM, limit_operations=2),
        operation(2, "merge", "2 year", "16 month", granularity="3 month", table_space=WARM, limit_operations=1),
        operation(3, "create", "2 year", "1 year", granularity="1 month"),
    ]
    steps, ranges = plan_run(months, ops, dt.datetime(2022, 10, 1, 12), [HOT, WARM], n_rows)
    assert [s.op["op_id"] for s in steps] == [3, 2, 1]
    # From November 1st, 2020, to October 1st, 2021, the first and last month starts in the window.
    assert list(steps[0].added) == [month(2020, 11), month(2020, 12), month(2021, 8), month(2021, 9)]
    # The only whole quarter of the window.
    assert steps[1].added[Part(D(2021, 1, 1), D(2021, 4, 1), WARM)] == "merged"
    assert Part(D(2021, 1, 1), D(2021, 4, 1), WARM) in ranges
    # The two oldest ranges that aren't warm yet.
    assert len(steps[2].added) == 2 and all(p.tier == WARM for p in steps[2].added)


def test_row_counts_by_range():
    n_rows = rows_by_day([(D(2021, 1, 2), 3), (D(2021, 1, 1), 2)])
    assert [n_rows(D(2021, 1, a), D(2021, 1, b)) for a, b in [(1, 2), (1, 3), (2, 9), (3, 9)]] == [2, 5, 3, 0]


def test_a_failed_operation_stops_the_later_ones_only():
    ops = [
        operation(1, "create", "1 year", "6 month", granularity="1 month"),
        operation(2, "move", "2 year", "1 year", table_space="cold"),
        operation(3, "delete", "9 year", "8 year"),
    ]
    steps, ranges = plan_run([], ops, AS_OF, [HOT], lambda *_: 0)
    assert [s.status for s in steps] == ["done", "failed", "not_run"]
    assert len(ranges) == len(steps[0].added) > 0


def test_merge_writes_once_and_empty_ranges_not_at_all(spark, days, monkeypatch):
    t = make(spark, days, [(D(2022, 1, 1), D(2022, 3, 15)), (D(2022, 3, 15), D(2022, 7, 1))])
    writes = []
    stage = t.stage
    monkeypatch.setattr(t, "stage", lambda rows, *rest: writes.append(rows) or stage(rows, *rest))
    lifecycle.merge_partitions(t, AS_OF, "3 month", "1 year", "3 month", WARM, 5, {"compression": "gzip"})
    assert len(writes) == 1 and same_rows(t, days)
    assert any(path.endswith(".gz.parquet") for path in t.live_rows().inputFiles())
    lifecycle.create_ranges(t, D(2030, 1, 1), D(2031, 1, 1), "1 month")
    assert len(writes) == 1 and len(layout(t)) == 14 and same_rows(t, days)
