"""Archive text: exact round trips and malformed-line reasons."""

import datetime as dt
from decimal import Decimal

from pyspark.sql.types import StructType

from tierline.sources import archive as codec

# Made-up rows for the test, with the awkward values an archive must survive.
ODD_ROWS = [
    (1, dt.date(2016, 1, 2), "2900000000015", dt.datetime(2016, 1, 2, 3, 4, 5, 120000), Decimal("1.50"), "BR-001", None, None, None),
    (2, None, " padded ", dt.datetime(2016, 1, 2), None, "", "", ("T,1", None, True), []),
    (3, dt.date(2017, 5, 6), "x", dt.datetime(2017, 5, 6, 0, 0, 0, 1), Decimal("-0.01"), "BR,2", "\\N", (None, 5, None), [None, "a,b"]),
    (4, dt.date(2017, 5, 6), "y", dt.datetime(2017, 5, 6), Decimal("99999999.99"), "BR-3", "line1\r\nline2\\", ("\"q\"", 7, False), ["Кириллица", "é"]),
    (4, dt.date(2017, 5, 6), "y", dt.datetime(2017, 5, 6), Decimal("99999999.99"), "BR-3", "line1\r\nline2\\", ("\"q\"", 7, False), ["Кириллица", "é"]),
    (5, dt.date(2017, 5, 7), "\\\\,", dt.datetime(2017, 5, 7, 23, 59, 59, 999999), Decimal("0.00"), "\t", "   ", None, ["\\"]),
]


def test_round_trip_exact(spark):
    schema = codec.openings_schema()
    rows = spark.createDataFrame(ODD_ROWS, schema)
    lines = rows.select(codec.encode_line(schema).alias("line"))
    back = codec.decode_lines(lines, schema)
    assert back.filter("_reason is not null").count() == 0
    back = back.drop("_reason")
    assert rows.exceptAll(back).count() == 0
    assert back.exceptAll(rows).count() == 0


def test_bad_lines(spark):
    schema = codec.openings_schema()
    good = "1,2016-01-02,b,2016-01-02 03:04:05.5,1.00,BR,\\N,\\N,\\N"
    # Made-up damaged lines for the test.
    lines = [
        (1, "p", 1, good),
        (2, "p", 2, "1,2016-01-02,b"),
        (3, "p", 3, "1,2016-02-30,b,2016-01-02 03:04:05,1.00,BR,\\N,\\N,\\N"),
        (4, "p", 4, "1,2016-01-02,b,2016-01-02 03:04:05,N/A,BR,\\N,\\N,\\N"),
        (5, "p", 5, "1,2016-01-02,b,2016-01-02 03:04:05,1.00,BR,\\N,{bad,\\N"),
        (6, "p", 6, "1,2016-01-02,b,2016-01-02 03:04:05,1.00,BR,x\\,y,\\N,[\"a\"\\, \"b\"]"),
        (7, "p", 7, good),
    ]
    df = spark.createDataFrame(lines, "line_id bigint, archive_path string, line_no bigint, line string")
    bad = {r.line_id: r.reason for r in codec.bad_archive_lines(df).collect()}
    assert bad == {2: "field_count", 3: "bad_value", 4: "bad_value", 5: "bad_value"}
    ok = {r.line_id: r for r in codec.read_archive_lines(df).collect()}
    assert set(ok) == {1, 6, 7}
    assert ok[6].comment == "x,y" and ok[6].tags == ["a", "b"]
    assert ok[1].created_dttm == dt.datetime(2016, 1, 2, 3, 4, 5, 500000)


def test_a_value_is_parsed_once(spark):
    schema = StructType.fromDDL("id INT, tags ARRAY<STRING>")
    lines = spark.range(3).selectExpr("id || ',[]' AS line")
    back = codec.decode_lines(lines, schema).filter("_reason IS NULL")
    assert back._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1
    assert [(r.id, r.tags) for r in back.orderBy("id").collect()] == [(0, []), (1, []), (2, [])]
