"""A yearly create on the orders table, whose key is a timestamp: expected counts worked out by hand."""

import datetime as dt
import os
import tempfile

from tierline.plans import lifecycle
from tierline.plans.managed import ManagedTable
from tierline.session import unique_name

AS_OF = dt.datetime(2001, 8, 1, 12, 0)

# Rows per range after creating yearly ranges from six to one year back (sf0.01 orders).
EXPECTED = {
    (dt.date(1996, 1, 1), dt.date(1997, 1, 1)): (2235, 17163917),
    (dt.date(1997, 1, 1), dt.date(1998, 1, 1)): (2279, 17181540),
    (dt.date(1998, 1, 1), dt.date(1999, 1, 1)): (2220, 16746324),
    (dt.date(1999, 1, 1), dt.date(2000, 1, 1)): (2306, 17283547),
    (None, None): (5960, 44117172),
}


def test_yearly_create_on_orders(spark, sf001):
    orders = spark.read.parquet(os.path.join(sf001, "orders.parquet"))
    work = tempfile.mkdtemp(prefix="tierline-test-")
    table = ManagedTable(
        spark, unique_name("orders"), "tpch", "orders", "o_orderdate", orders.schema,
        {"pg_default": f"{work}/hot"}, f"{work}/s3",
    ).create()
    table.load(orders, [])
    actions = lifecycle.create_partitions(table, AS_OF, "1 year", "6 year", "1 year")
    assert sorted(k[:2] for k in actions) == sorted(k for k in EXPECTED if k[0] is not None)
    got = {
        (r.part_start, r.part_end): (r.n, r.key_sum)
        for r in table.live_rows().groupBy("part_start", "part_end").agg(
            {"o_orderkey": "sum", "*": "count"}
        ).withColumnRenamed("count(1)", "n").withColumnRenamed("sum(o_orderkey)", "key_sum").collect()
    }
    assert got == EXPECTED
