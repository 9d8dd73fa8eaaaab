"""What the views of policy documents say about small documents made up for the test."""

import datetime as dt
import json

import pytest

from tests.test_policies import BASE, op
from tierline.operators import policy
from tierline.sources.tables import SCHEMAS

AS_OF = dt.datetime(2022, 11, 4, 12, 0)
T = dt.datetime


def merge(lower, upper, step):
    return op("merge_partitions", lower, upper, step, table_space="warm")


DOCUMENTS = {
    # Two merge windows that overlap, and one apart from them.
    1: [BASE, merge("2 year", "3 month", "3 month"), merge("3 year", "6 month", "1 year"), merge("9 year", "7 year", "1 year")],
    # The second merge window lies inside the first.
    2: [merge("6 year", "3 year", "1 year"), merge("5 year", "4 year", "3 month"), BASE],
    # No year starts in the first window, so it has no bounds.
    3: [op("create_partitions", "10 day", "5 day", "1 year"), dict(BASE, limit_operations=2), op("delete_partitions", "5 year", "4 year")],
    4: [],
    5: [dict(BASE, limit_operations=0), op("unload_to_s3_partitions", "5 year", "4 year")],
}


@pytest.fixture(scope="module")
def docs(spark):
    texts = {i: json.dumps(ops) for i, ops in DOCUMENTS.items()}
    texts |= {6: '["abc", {"operation": "x", "n": [1, "2"]}, null, "5"]', 7: '{"operation": "x"}', 8: '[{"operation"'}
    return spark.createDataFrame([(i, "s", f"t{i}", text, "f", AS_OF) for i, text in texts.items()], SCHEMAS["policy_docs"]).cache()


def test_overlapping_merges_are_counted(docs):
    assert sorted(map(tuple, policy.overlap_counts(docs, AS_OF).collect())) == [(1, 2, 2), (1, 3, 2), (2, 1, 2), (2, 2, 2)]


def test_every_pair_of_operations_is_judged(docs):
    got = {(r.a_id, r.b_id): r.overlaps for r in policy.period_overlaps(docs, AS_OF).where("doc_id = 1").collect()}
    assert got == {(1, 2): True, (1, 3): True, (1, 4): False, (2, 3): True, (2, 4): False, (3, 4): False}


def test_gaps_start_after_the_furthest_window(docs):
    got = sorted(map(tuple, policy.create_merge_coverage(docs, AS_OF).collect()))
    assert got == [(1, T(2015, 1, 1), T(2020, 1, 1)), (2, T(2019, 1, 1), T(2021, 12, 1))]


def test_presence_flags(docs):
    got = {r.doc_id: tuple(r)[1:] for r in policy.presence_flags(docs).collect()}
    assert got == {
        1: (True, True, False, False, False, False),
        2: (True, True, False, False, False, False),
        3: (True, False, False, False, True, True),
        4: (False,) * 6,
        5: (True, False, False, True, False, False),
    }


def test_review_order_puts_open_starts_last(docs):
    got = {(r.doc_id, r.id): r.pos for r in policy.layout_sort(docs, AS_OF).where("doc_id IN (1, 3)").collect()}
    assert got == {(1, 1): 1, (1, 4): 2, (1, 3): 3, (1, 2): 4, (3, 2): 1, (3, 1): 2, (3, 3): 3}


def test_elements_are_json(docs):
    rows = policy.json_functions(docs).collect()
    assert {r.doc_id for r in rows} == {1, 2, 3, 5, 6}
    for i, ops in DOCUMENTS.items():
        assert [json.loads(r.element) for r in sorted(rows) if r.doc_id == i] == ops
    odd = {r.op_id: (r.operation, json.loads(r.element)) for r in rows if r.doc_id == 6}
    assert odd == {1: (None, "abc"), 2: ("x", {"operation": "x", "n": [1, "2"]}), 3: (None, None), 4: (None, "5")}
    numbered = {(r.doc_id, r.op_id): r.operation for r in policy.array_ordinal(docs).collect()}
    assert numbered == {(r.doc_id, r.op_id): r.operation for r in rows}
