"""Erasing a code from live ranges, archives and set-aside rows."""

import pytest
from pyspark.sql.types import StructType

from tests.conftest import duck
from tests.test_lifecycle import D, SCHEMA, days, layout, make
from tierline.jobs.lifecycle_jobs import erase_rows_job
from tierline.plans import erasure, lifecycle
from tierline.plans.managed import LayoutError, ManagedTable, Part
from tierline.session import unique_name
from tierline.sources import archive as codec


def test_a_code_goes_from_every_place(spark, days, tmp_path):
    t = make(spark, days, [(D(2020, 1, 1), D(2020, 2, 1)), (D(2020, 2, 1), D(2020, 3, 1)), (D(2021, 1, 15), D(2021, 1, 16))])
    lifecycle.unload_partition(t, D(2020, 1, 1))
    late, unread = f"{tmp_path}/late/a", f"{tmp_path}/unread/b"
    spark.createDataFrame([(20200115, D(2020, 1, 15), None), (7, None, None)], SCHEMA).write.parquet(late)
    lines = [("20200115,2020-01-15,1.00",), ("no id but 0115",), ("broken",), (r"3,2020-01-01,\N",)]
    spark.createDataFrame(lines, "line string").write.text(unread)
    t.written.add(late)
    t.written.add(unread)
    before, places = layout(t), {p: t.location(p) for p in t.layout()}

    def erase():
        rows = erasure.erase_rows(t, "id", "0115", [late], [unread]).collect()
        return {(r.part_start, r.tier): (r.n_rows, r.n_erased) for r in rows}

    # The default partition has 15 January of 2018, 2019 and 2022.
    others = {(D(2020, 2, 1), "pg_default"): (29, 0), (D(2021, 1, 15), "pg_default"): (0, 1), (D(2020, 1, 1), "s3"): (30, 1)}
    n_default = days.count() - 61
    assert erase() == others | {(None, "pg_default"): (n_default - 3, 3), (None, "set_aside"): (3, 3)}
    assert layout(t) == before
    february = Part(D(2020, 2, 1), D(2020, 3, 1), "pg_default")
    assert {p for p in places if t.location(p) == places[p]} == {february}
    kept = days.where("id % 10000 != 115")
    rows = t.rows().drop("part_start", "part_end", "tier")
    assert rows.exceptAll(kept).isEmpty() and kept.exceptAll(rows).isEmpty()
    assert t.stray_files().count() == 0
    assert [r.id for r in spark.read.parquet(late).collect()] == [7]
    assert sorted(r.value for r in spark.read.text(unread).collect()) == [r"3,2020-01-01,\N", "broken"]
    assert all(n == 0 for _, n in erase().values())


def test_folders_of_another_run_stay(spark, days, tmp_path):
    t = make(spark, days, [])
    late = f"{tmp_path}/late/a"
    spark.createDataFrame([(5, None, None)], SCHEMA).write.parquet(late)
    with pytest.raises(LayoutError):
        erasure.erase_set_aside(t, [late], [], "id", "5")
    assert spark.read.parquet(late).count() == 1


def test_no_row_of_the_warehouse_is_left_out(spark, sf001):
    rows = erase_rows_job(spark, sf001).collect()
    con = duck(sf001)
    total = con.execute("SELECT (SELECT count(*) FROM openings) + (SELECT count(*) FROM archive_lines)").fetchone()[0]
    assert sum(r.n_rows + r.n_erased for r in rows) == total
    code = "LIKE '%2900000000015%'"
    hit = con.execute(f"SELECT (SELECT count(*) FROM openings WHERE barcode {code}) + (SELECT count(*) FROM archive_lines WHERE line {code})")
    assert sum(r.n_erased for r in rows) == hit.fetchone()[0]


def test_only_archive_lines_with_the_code_are_decoded(spark, tmp_path, monkeypatch):
    schema = StructType.fromDDL("code STRING, date DATE, note STRING")
    t = ManagedTable(spark, unique_name("codes"), "s", "codes", "date", schema, {"pg_default": f"{tmp_path}/hot"}, f"{tmp_path}/s3")
    codes = [("a,0115", None), ("x", "0115"), (None, None), ("1\\", "a")]
    rows = spark.createDataFrame([(code, D(2020, 1, 5), note) for code, note in codes], schema)
    t.create().load(rows, [Part(D(2020, 1, 1), D(2020, 2, 1), "pg_default")])
    lifecycle.unload_partition(t, D(2020, 1, 1))
    decode, decoded = codec.decode_lines, []
    with monkeypatch.context() as m:
        m.setattr(codec, "decode_lines", lambda lines, *args, **named: decoded.append(lines.count()) or decode(lines, *args, **named))
        assert erasure.erase_archived(t, "code", "0115") == {(D(2020, 1, 1), D(2020, 2, 1), "s3"): 1}
    assert decoded == [2]
    assert sorted((r.code or "", r.note or "") for r in t.rows().collect()) == [("", ""), ("1\\", "a"), ("x", "0115")]


def test_an_archive_is_read_once_to_be_copied(spark, tmp_path, monkeypatch):
    schema = StructType.fromDDL("code STRING, date DATE, note STRING")
    t = ManagedTable(spark, unique_name("codes"), "s", "codes", "date", schema, {"pg_default": f"{tmp_path}/hot"}, f"{tmp_path}/s3")
    rows = spark.createDataFrame([(code, D(2020, 1, 5), None) for code in ("a0115", "x", "x", None)], schema)
    t.create().load(rows, [Part(D(2020, 1, 1), D(2020, 2, 1), "pg_default")])
    lifecycle.unload_partition(t, D(2020, 1, 1))
    seed, copies = ManagedTable.seed_archive, []

    def noted(table, part, lines, expected=None):
        copies.append((lines._jdf.queryExecution().optimizedPlan().toString().count("Relation "), expected))
        seed(table, part, lines, expected)

    monkeypatch.setattr(ManagedTable, "seed_archive", noted)
    archive = (D(2020, 1, 1), D(2020, 2, 1), "s3")
    assert erasure.erase_archived(t, "code", "0115") == {archive: 1}
    # A table that was opened anew doesn't know how many lines its archives have.
    assert erasure.erase_archived(t.reopened(), "code", "x") == {archive: 2}
    assert copies == [(1, 3), (1, 1)]
    assert [r.code for r in t.rows().collect()] == [None]
