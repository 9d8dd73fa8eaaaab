"""Policy parsing, windows and the six rules on small built policies."""

import datetime as dt
import json

from tierline.operators import policy
from tierline.sources.policies import parse_policies

AS_OF = dt.datetime(2022, 11, 4, 12, 0)


def op(name, lo, hi, g=None, **extra):
    d = {"operation": name, "lower_bound": lo, "upper_bound": hi}
    if g:
        d["granularity"] = g
    d.update(extra)
    return d


BASE = op("create_partitions", "1 year", "-1 month", "1 month")

# Made-up policy documents: each breaks the rules listed with it.
POLICIES = {
    1: ([op("create_partitions", "2 year", "9 month", "1 year"), op("move_partitions", "5 year", "1 year", table_space="warm"),
         op("unload_to_s3_partitions", "10 year", "5 year")], set()),
    2: ([BASE, op("delete_partitions", "2 year", "6 month")], {"rule_delete_overlap"}),
    3: ([], {"rule_create_required"}),
    4: ([BASE, op("unload_to_s3_partitions", "3 year", "2 year"), op("delete_partitions", "5 year", "4 year")], {"rule_delete_with_unload"}),
    5: ([BASE, op("move_partitions", "3 year", "1 year", table_space="warm"), op("unload_to_s3_partitions", "5 year", "2 year")], {"rule_move_overlap"}),
    6: ([BASE, op("merge_partitions", "2 year", "3 month", "3 month", table_space="warm"),
         op("merge_partitions", "3 year", "6 month", "1 year", table_space="warm")], {"rule_merge_overlap"}),
    7: ([dict(BASE, limit_operations=2), op("merge_partitions", "1 year", "3 month", "3 month", table_space="warm")], {"rule_limited_create"}),
    8: ([dict(BASE, limit_operations="2"), op("merge_partitions", "1 year", "3 month", "3 month", table_space="warm")], {"rule_limited_create"}),
}


def docs(spark, extra=()):
    rows = [(i, "s", f"t{i}", json.dumps(ops), "f.yaml", AS_OF) for i, (ops, _) in POLICIES.items()]
    rows += list(extra)
    return spark.createDataFrame(rows, "doc_id bigint, schema_name string, table_name string, operations string, source_file string, loaded_at timestamp_ntz")


def test_rules_fire_on_their_policies(spark):
    got = {}
    for r in policy.policy_audit(docs(spark), AS_OF).collect():
        got.setdefault(r.doc_id, set()).add(r.rule)
    for doc_id, (_, rules) in POLICIES.items():
        assert got.get(doc_id, set()) == rules, doc_id
    for rule in policy.RULES:
        failing = {r.doc_id for r in policy.rule_failures(docs(spark), AS_OF, rule).collect()}
        assert failing == {d for d, (_, rules) in POLICIES.items() if rule in rules}, rule


def test_parse_errors(spark):
    bad = [
        (20, "s", "bad", '[{"operation": "create_partitions", "granularity": "1 mon", "lower_bound": "1 year", "upper_bound": "1 month"}]', "f", AS_OF),
        (21, "s", "bad", '[{"operation": "compact_partitions", "lower_bound": "1 year", "upper_bound": "1 month"}]', "f", AS_OF),
        (22, "s", "bad", '[{"operation": "move_partitions", "lower_bound": "1 year", "upper_bound": "1 month", "colour": 1}]', "f", AS_OF),
        (23, "s", "bad", '[{"operation": "move_partitions", "lower_bound": "1 year"}]', "f", AS_OF),
        (24, "s", "bad", '[{"operation": "move_partitions", "lower_bound": "1 ye', "f", AS_OF),
    ]
    rows = {r.doc_id: r.error for r in parse_policies(docs(spark, bad)).collect() if r.doc_id >= 20}
    assert rows == {20: "bad_interval", 21: "unknown_operation", 22: "unknown_key", 23: "missing_bound", 24: "bad_document"}
    audit = {(r.doc_id, r.rule) for r in policy.policy_audit(docs(spark, bad), AS_OF).collect() if r.doc_id >= 20}
    assert audit == {(i, "parse_error") for i in range(20, 25)}


def test_resolved_windows(spark):
    ops = [
        op("create_partitions", "2 year", "9 month", "1 year"),
        op("create_partitions", "1 year", "2 month", "3 month"),
        op("create_partitions", "5 month", "-3 month", "1 month"),
        op("merge_partitions", "1 year", "3 month", "3 month", table_space="warm"),
        op("unload_to_s3_partitions", "5 year", "1 year"),
        op("create_partitions", "1 year", "1 month", "1 year"),
        op("create_partitions", "3 month", "1 month", "1 year"),
    ]
    df = docs(spark, [(30, "s", "w", json.dumps(ops), "f", AS_OF)])
    got = {r.id: (r.lower_bound_ts, r.upper_bound_ts) for r in policy.policy_windows(df, AS_OF).collect() if r.doc_id == 30}
    d = dt.datetime
    assert got == {
        1: (d(2021, 1, 1), d(2022, 1, 1)),
        2: (d(2022, 1, 1), d(2022, 7, 1)),
        3: (d(2022, 7, 1), d(2023, 2, 1)),
        4: (d(2022, 1, 1), d(2022, 7, 1)),
        5: (d(2017, 11, 4, 12), d(2021, 11, 4, 12)),
        6: (d(2022, 1, 1), None),
        7: (None, None),
    }


def test_run_order_is_stable(spark):
    ops = [op("delete_partitions", "9 year", "8 year"), BASE, op("move_partitions", "3 year", "2 year", table_space="warm"), BASE]
    df = docs(spark, [(40, "s", "o", json.dumps(ops), "f", AS_OF)])
    got = {r.op_id: r.run_pos for r in policy.operation_order(df).collect() if r.doc_id == 40}
    assert got == {2: 1, 4: 2, 3: 3, 1: 4}


def test_cutoffs_defaults_and_limits(spark):
    # Made-up operations: a quoted limit, a signed limit, a non-integer limit and missing defaults.
    ops = [
        op("create_partitions", "5 year 1 month", "-1 month - 3 day", "1 month", limit_operations="3"),
        op("merge_partitions", "2 year", "1 year", "3 month", table_space="warm"),
        op("unload_to_s3_partitions", "10 year", "7 year", s3_bucket="other-bucket"),
        op("move_partitions", "3 year", "1 year", table_space="warm", limit_operations="+2"),
        op("delete_partitions", "20 year", "12 year", limit_operations="2.5"),
    ]
    df = docs(spark, [(50, "s", "f", json.dumps(ops), "f", AS_OF)])
    d = dt.datetime
    cut = {r.op_id: (r.older_ts, r.newer_ts) for r in policy.date_functions(df, AS_OF).collect() if r.doc_id == 50}
    assert cut[1] == (d(2017, 10, 4, 12), d(2022, 12, 7, 12))
    assert cut[3] == (d(2012, 11, 4, 12), d(2015, 11, 4, 12))
    eff = {r.op_id: (r.eff_limit, r.eff_exclusive, r.eff_server, r.eff_bucket)
           for r in policy.conditional_functions(docs(spark, [(51, "s", "g", json.dumps(ops[:4]), "f", AS_OF)])).collect()
           if r.doc_id == 51}
    assert eff == {1: (3, False, None, None), 2: (5, False, None, None), 3: (1, False, "s3srv", "other-bucket"), 4: (2, False, None, None)}
    limits = {r.op_id: (r.limit_int, r.limited) for r in policy.numeric_functions(df).collect() if r.doc_id == 50}
    assert limits == {1: (3, True), 2: (None, None), 3: (None, None), 4: (2, True), 5: (None, None)}
