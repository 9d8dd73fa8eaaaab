"""Policy coverage, default partitions and demo tables on small made-up inputs."""

import datetime as dt
import json

from tests.test_archive import ODD_ROWS
from tierline.jobs.catalog_jobs import register_default_partitions
from tierline.sources import archive
from tierline.sources.tables import SCHEMAS, Tables

AS_OF = dt.datetime(2022, 11, 4, 12, 0)
CREATE = [{"operation": "create_partitions", "lower_bound": "1 year", "upper_bound": "-1 month", "granularity": "1 month"}]
MANAGED = [
    (1, "s", "t", "day", "date", "id", dt.datetime(2022, 2, 28, 5)),
    (2, "s", "u", "at", "timestamp", "id", dt.datetime(2022, 2, 28, 5)),
]
CATALOG = [
    ("s.t_1", "s", "t", "t_prt_20210601", 1, False, "'2021-06-01'::date", True, "'2021-07-01'::date", False, "warm"),
    ("s.t_2", "s", "t", "t_prt_bad", 2, False, "'2021-05-01'::date", True, None, False, "warm"),
    ("s.t_3", "s", "t", "other", None, True, None, None, None, None, "pg_default"),
]


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def test_missing_default_partitions_are_registered_once(spark, tmp_path):
    frame(spark, "managed_tables", MANAGED).write.parquet(f"{tmp_path}/managed_tables.parquet")
    frame(spark, "partition_catalog", CATALOG).write.parquet(f"{tmp_path}/partition_catalog.parquet")
    after = tmp_path / "after"
    report = register_default_partitions(Tables(spark, str(tmp_path)), f"{after}/partition_catalog.parquet")
    assert {r.table_name: r.created for r in report.collect()} == {"t": False, "u": True}
    frame(spark, "managed_tables", MANAGED).write.parquet(f"{after}/managed_tables.parquet")
    again = register_default_partitions(Tables(spark, str(after)), f"{after}/again.parquet")
    assert {r.table_name: r.created for r in again.collect()} == {"t": False, "u": False}
    assert spark.read.parquet(f"{after}/again.parquet").count() == len(CATALOG) + 1


def test_rewritten_lines_equal_their_source(spark):
    schema = archive.openings_schema()
    lines = spark.createDataFrame(ODD_ROWS, schema).select(archive.encode_line(schema).alias("line")).collect()
    texts = [r.line for r in lines]
    texts.append(r'7,2016-01-02,b\,c,2016-01-02 03:04:05.500000,1.00,BR,\N,{"terminal":null\,"cashier_id":1\,"retry":null},["a"\, null]')
    texts.append(r"8,2016-01-02,b,2016-01-02 03:04:05.000,1.00,BR,\N,\N,[]")
    texts.append(r"9,2016-01-02,b,2016-01-02 03:04:05,1.0,BR,\N,\N,\N")  # one decimal is written as two
    records = frame(spark, "archive_lines", [(i, "p", i, text) for i, text in enumerate(texts)])
    same = {r.line_id: r.same for r in archive.rewrite_archive_lines(records).collect()}
    assert same == {i: i != len(texts) - 1 for i in range(len(texts))}
