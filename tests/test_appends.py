"""Batches added to an existing table, and the fact table kept by a schedule."""

import pytest
from pyspark.sql import functions as F
from tierline.plans import lifecycle, managed

from tests.test_lifecycle import AS_OF, D, counts, days, make, same_rows


def test_a_repeated_batch_appears_once(spark, days, tmp_path):
    t = make(spark, days.where("date < DATE '2020-03-01'"), [(D(2020, 1, 1), D(2020, 3, 1)), (D(2020, 3, 1), D(2020, 4, 1))])
    new = days.where("date >= DATE '2020-03-01'")
    for _ in range(2):
        t.append(new, "march", str(tmp_path))
        assert same_rows(t, days)
    t.reopened().append(new, "march", str(tmp_path))
    assert same_rows(t, days) and counts(t)[(D(2020, 3, 1), D(2020, 4, 1))] == 31


def test_an_append_stopped_half_way_goes_on(spark, days, tmp_path, monkeypatch):
    t = make(spark, days.limit(0), [(D(2020, 1, 1), D(2020, 3, 1)), (D(2020, 3, 1), D(2021, 4, 1))])
    move, calls = managed.move_files, []

    def stop_later(*args):
        calls.append(args)
        if len(calls) == 2:
            raise OSError("made up for the test")
        return move(*args)

    monkeypatch.setattr(managed, "move_files", stop_later)
    with pytest.raises(OSError):
        t.append(days, "all", str(tmp_path))
    t.append(days, "all", str(tmp_path))
    assert same_rows(t, days)


def test_rows_for_archived_ranges_are_set_aside(spark, days, tmp_path):
    t = make(spark, days, [(D(2020, 1, 1), D(2020, 2, 1))])
    lifecycle.unload_partition(t, D(2020, 1, 1))
    late = days.where("date = DATE '2020-01-07' OR date = DATE '2021-01-07'")
    t.append(late, "late", f"{tmp_path}/aside")
    assert t.rows().count() == days.count() + 1
    assert [r["date"] for r in spark.read.parquet(f"{tmp_path}/aside").collect()] == [D(2020, 1, 7)]


def test_a_large_range_is_appended_by_several_tasks(spark, days, tmp_path):
    t = make(spark, days.limit(0), [(D(2018, 1, 1), D(2023, 1, 1))])
    t.append(days, "all", str(tmp_path))
    assert same_rows(t, days)
    assert t.live_rows().where("part_start IS NOT NULL").select(F.input_file_name()).distinct().count() > 1
