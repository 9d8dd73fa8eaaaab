"""Policy windows, rules and orderings.

Each passing document keeps its operations as an array of structs in one row.
Windows are resolved inside that array, and every rule is an array predicate,
so checking all documents is one narrow pass with no shuffle or self-join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.columns import with_bound_column
from tierline.functions.intervals import parse_interval, subtract_interval
from tierline.functions.overlaps import window_overlaps
from tierline.functions.periods import grid_points
from tierline.sources.policies import (
    DEFAULT_LIMITS,
    DEFAULT_S3_BUCKET,
    DEFAULT_S3_SERVER,
    OPERATIONS,
    parse_documents,
)

CREATE, MERGE, MOVE, UNLOAD, DELETE = OPERATIONS
GRIDDED = [CREATE, MERGE]

RULES = [
    "rule_delete_overlap",
    "rule_create_required",
    "rule_delete_with_unload",
    "rule_move_overlap",
    "rule_merge_overlap",
    "rule_limited_create",
]


def as_of_literal(as_of: dt.datetime | str) -> Column:
    """The run time as a TIMESTAMP_NTZ literal."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    return F.lit(as_of).cast("timestamp_ntz")


def resolve_windows(ops: Column, now: Column) -> Column:
    """Add cutoffs, grid points and the window to each operation struct of an array.

    Built in stages, each reading struct fields the previous stage computed,
    so every expression appears once in the plan.
    """
    parsed = F.transform(
        ops,
        lambda o: o.withField("g", parse_interval(o["granularity"]))
        .withField("lo_iv", parse_interval(o["lower_bound"]))
        .withField("hi_iv", parse_interval(o["upper_bound"])),
    )
    cut = F.transform(
        parsed,
        lambda o: o.withField("older_ts", subtract_interval(now, o["lo_iv"])).withField(
            "newer_ts", subtract_interval(now, o["hi_iv"])
        ),
    )
    gridded = F.transform(
        cut,
        lambda o: o.withField(
            "points",
            F.when(o["operation"].isin(GRIDDED), grid_points(o["g"], o["older_ts"], o["newer_ts"])),
        ),
    )

    def window(o: Column) -> Column:
        is_grid = o["operation"].isin(GRIDDED)
        pts = o["points"]
        lower_ts = F.when(is_grid, F.try_element_at(pts, F.lit(1))).otherwise(o["older_ts"])
        upper_ts = F.when(
            is_grid, F.when(F.size(pts) >= 2, F.try_element_at(pts, F.lit(-1)))
        ).otherwise(o["newer_ts"])
        return o.withField("lower_bound_ts", lower_ts).withField("upper_bound_ts", upper_ts)

    return F.transform(gridded, window)


def document_windows(docs: DataFrame, as_of) -> DataFrame:
    """Passing documents with ``wins``: their operations with resolved windows.

    Documents that already carry ``wins`` are returned as they are, so a job
    can resolve once (and checkpoint) and hand the result to every operator.
    """
    if "wins" in docs.columns:
        return docs
    now = as_of_literal(as_of)
    return with_bound_column(parse_documents(docs).filter("passes"), "wins", resolve_windows(F.col("ops"), now))


def _windows(docs: DataFrame, as_of) -> DataFrame:
    return document_windows(docs, as_of).select(
        "doc_id", "schema_name", "table_name", "loaded_at", F.inline("wins")
    )


def policy_windows(docs: DataFrame, as_of) -> DataFrame:
    """One row per operation of a passing document with absolute window bounds.

    Create and merge windows are snapped to their grid: the first and last
    grid point inside the age window (one point gives an open upper end, none
    gives no window).  Other operations use the raw cutoffs.
    """
    return _windows(docs, as_of).select(
        "doc_id",
        F.col("op_id").alias("id"),
        "operation",
        "granularity",
        "lower_bound",
        "upper_bound",
        "table_space",
        "limit_operations",
        "lower_bound_ts",
        "upper_bound_ts",
    )


def date_functions(docs: DataFrame, as_of) -> DataFrame:
    """Absolute cutoffs ``as_of - lower_bound`` and ``as_of - upper_bound`` per operation."""
    return _windows(docs, as_of).select(
        "doc_id", "op_id", F.col("older_ts"), F.col("newer_ts")
    )


def period_grid(docs: DataFrame, as_of) -> DataFrame:
    """Numbered grid points of each create and merge operation inside its age window."""
    wins = _windows(docs, as_of).filter(F.col("operation").isin(GRIDDED))
    return wins.select(
        "doc_id",
        "op_id",
        F.posexplode("points").alias("pos", "lower_bound"),
        "points",
    ).select(
        "doc_id",
        "op_id",
        (F.col("pos") + 1).cast("bigint").alias("part_num"),
        "lower_bound",
        F.try_element_at("points", F.col("pos") + 2).alias("upper_bound"),
    )


def merge_buckets(docs: DataFrame, as_of) -> DataFrame:
    """Whole grid buckets of every merge operation, with the operation's target table."""
    grid = _windows(docs, as_of).filter(F.col("operation") == MERGE)
    return (
        grid.select(
            "doc_id",
            "schema_name",
            "table_name",
            "op_id",
            F.posexplode("points").alias("pos", "lower_bound"),
            "points",
        )
        .select(
            "doc_id",
            "schema_name",
            "table_name",
            "op_id",
            (F.col("pos") + 1).cast("bigint").alias("part_num"),
            "lower_bound",
            F.try_element_at("points", F.col("pos") + 2).alias("upper_bound"),
        )
        .filter(F.col("upper_bound").isNotNull())
    )


def conditional_functions(docs: DataFrame) -> DataFrame:
    """Effective parameters once documented defaults fill in what a policy leaves out."""
    ops = parse_documents(docs).filter("passes").select("doc_id", F.inline("ops"))
    default_limit = F.lit(None).cast("int")
    for name, limit in DEFAULT_LIMITS.items():
        default_limit = F.when(F.col("operation") == name, F.lit(limit)).otherwise(default_limit)
    is_unload = F.col("operation") == UNLOAD
    return ops.select(
        "doc_id",
        "op_id",
        F.coalesce("limit_operations", default_limit).alias("eff_limit"),
        F.coalesce("access_exclusive_mode", F.lit(False)).alias("eff_exclusive"),
        F.when(is_unload, F.coalesce("s3_server_name", F.lit(DEFAULT_S3_SERVER))).alias("eff_server"),
        F.when(is_unload, F.coalesce("s3_bucket", F.lit(DEFAULT_S3_BUCKET))).alias("eff_bucket"),
    )


def numeric_functions(docs: DataFrame) -> DataFrame:
    """Each operation's limit read as an integer, and whether it limits the run."""
    ops = parse_documents(docs).filter("is_array").select("doc_id", F.inline("ops"))
    return ops.select(
        "doc_id",
        "op_id",
        F.col("limit_operations").alias("limit_int"),
        (F.col("limit_operations") != 0).alias("limited"),
    )


def json_functions(docs: DataFrame) -> DataFrame:
    """Each element of a document's array as JSON text, with its operation name."""
    elements = F.try_parse_json("operations").try_cast("array<variant>")
    ops = parse_documents(docs).filter("is_array").select("doc_id", elements.alias("elements"), F.inline("ops"))
    # A text parsed as an array of strings loses the quotes of elements that are strings.
    as_json = F.coalesce(F.to_json(F.get("elements", F.col("op_id") - 1)), "element")
    return ops.select("doc_id", "op_id", "operation", as_json.alias("element"))


def array_ordinal(docs: DataFrame) -> DataFrame:
    """Operations numbered from 1 in written order."""
    ops = parse_documents(docs).filter("is_array").select("doc_id", F.inline("ops"))
    return ops.select("doc_id", "op_id", "operation")


def _has(ops: Column, name: str) -> Column:
    return F.coalesce(F.exists(ops, lambda o: o["operation"] == name), F.lit(False))


def presence_flags(docs: DataFrame) -> DataFrame:
    """Which operation kinds each passing document contains, including limited creates."""
    parsed = parse_documents(docs).filter("passes")
    limited_create = F.exists(
        "ops",
        lambda o: (o["operation"] == CREATE) & F.coalesce(o["limit_operations"] > 0, F.lit(False)),
    )
    return parsed.select(
        "doc_id",
        _has(F.col("ops"), CREATE).alias("has_create"),
        _has(F.col("ops"), MERGE).alias("has_merge"),
        _has(F.col("ops"), MOVE).alias("has_move"),
        _has(F.col("ops"), UNLOAD).alias("has_unload"),
        _has(F.col("ops"), DELETE).alias("has_delete"),
        F.coalesce(limited_create, F.lit(False)).alias("has_limited_create"),
    )


def _overlap(a: Column, b: Column) -> Column:
    return window_overlaps(a["lower_bound_ts"], a["upper_bound_ts"], b["lower_bound_ts"], b["upper_bound_ts"])


def _any_pair(wins: Column, first: list[str], second: list[str]) -> Column:
    return F.exists(
        wins,
        lambda a: a["operation"].isin(first)
        & F.exists(wins, lambda b: b["operation"].isin(second) & _overlap(a, b)),
    )


def rule_predicates(wins: Column) -> dict[str, Column]:
    """The six policy rules as predicates on a document's resolved operations (true = broken)."""
    merge_overlaps_twice = F.exists(
        wins,
        lambda a: (a["operation"] == MERGE)
        & (F.size(F.filter(wins, lambda b: (b["operation"] == MERGE) & _overlap(a, b))) > 1),
    )
    limited_create = F.exists(
        wins, lambda o: (o["operation"] == CREATE) & F.coalesce(o["limit_operations"] > 0, F.lit(False))
    )
    return {
        "rule_delete_overlap": _any_pair(wins, [DELETE], [CREATE, MERGE, MOVE, UNLOAD]),
        "rule_create_required": ~_has(wins, CREATE),
        "rule_delete_with_unload": _has(wins, DELETE) & _has(wins, UNLOAD),
        "rule_move_overlap": _any_pair(wins, [MOVE], [UNLOAD, DELETE]),
        "rule_merge_overlap": merge_overlaps_twice,
        "rule_limited_create": limited_create & _has(wins, MERGE),
    }


def rule_failures(docs: DataFrame, as_of, rule: str) -> DataFrame:
    """Passing documents that break one rule: doc_id, schema_name, table_name."""
    wins = document_windows(docs, as_of)
    return wins.filter(F.coalesce(rule_predicates(F.col("wins"))[rule], F.lit(False))).select(
        "doc_id", "schema_name", "table_name"
    )


def policy_audit(docs: DataFrame, as_of) -> DataFrame:
    """One row per broken rule per document; a document that does not parse gets ``parse_error``."""
    now = as_of_literal(as_of)
    parsed = with_bound_column(parse_documents(docs), "wins", resolve_windows(F.col("ops"), now))
    preds = rule_predicates(F.col("wins"))
    broken = F.filter(
        F.array(*[F.when(F.coalesce(preds[r], F.lit(False)), F.lit(r)) for r in RULES]),
        lambda r: r.isNotNull(),
    )
    rules = F.when(~F.col("passes"), F.array(F.lit("parse_error"))).otherwise(broken)
    return parsed.select("doc_id", "schema_name", "table_name", F.explode(rules).alias("rule"))


def overlap_counts(docs: DataFrame, as_of) -> DataFrame:
    """Merge operations overlapping more than one merge window of their policy, itself included."""
    wins = document_windows(docs, as_of)
    counted = F.transform(
        F.filter("wins", lambda a: a["operation"] == MERGE),
        lambda a: F.struct(
            a["op_id"].alias("op_id"),
            F.size(F.filter("wins", lambda b: (b["operation"] == MERGE) & _overlap(a, b)))
            .cast("bigint")
            .alias("n_overlapping"),
        ),
    )
    return (
        wins.select("doc_id", F.inline(counted))
        .filter(F.col("n_overlapping") > 1)
    )


def period_overlaps(docs: DataFrame, as_of) -> DataFrame:
    """Overlap flag for every pair of operations ``a.id < b.id`` within a policy."""
    wins = document_windows(docs, as_of)
    pairs = F.flatten(
        F.transform(
            "wins",
            lambda a: F.transform(
                F.filter("wins", lambda b: b["op_id"] > a["op_id"]),
                lambda b: F.struct(
                    a["op_id"].alias("a_id"), b["op_id"].alias("b_id"), _overlap(a, b).alias("overlaps")
                ),
            ),
        )
    )
    return wins.select("doc_id", F.inline(pairs))


def create_merge_coverage(docs: DataFrame, as_of) -> DataFrame:
    """Stretches between create and merge windows that no window covers."""
    wins = document_windows(docs, as_of)
    usable = F.filter(
        "wins",
        lambda w: w["operation"].isin(GRIDDED)
        & w["lower_bound_ts"].isNotNull()
        & w["upper_bound_ts"].isNotNull(),
    )
    spans = F.array_sort(
        F.transform(usable, lambda w: F.struct(w["lower_bound_ts"].alias("lo"), w["upper_bound_ts"].alias("hi")))
    )
    seed = F.struct(
        F.try_element_at(spans, F.lit(1))["hi"].alias("reach"),
        F.array().cast("array<struct<gap_start:timestamp_ntz,gap_end:timestamp_ntz>>").alias("gaps"),
    )
    folded = F.aggregate(
        F.slice(spans, 2, F.size(spans)),
        seed,
        lambda acc, w: F.struct(
            F.greatest(acc["reach"], w["hi"]).alias("reach"),
            F.when(
                w["lo"] > acc["reach"],
                F.concat(
                    acc["gaps"],
                    F.array(F.struct(acc["reach"].alias("gap_start"), w["lo"].alias("gap_end"))),
                ),
            )
            .otherwise(acc["gaps"])
            .alias("gaps"),
        ),
    )
    return wins.filter(F.size(usable) > 1).select("doc_id", F.inline(folded["gaps"]))


_PRIORITY = {name: i for i, name in enumerate(OPERATIONS)}


def operation_priority(operation: Column) -> Column:
    """Run priority: create, merge, move, unload, delete."""
    expr = F.lit(None).cast("int")
    for name, p in _PRIORITY.items():
        expr = F.when(operation == name, F.lit(p)).otherwise(expr)
    return expr


def operation_order(docs: DataFrame) -> DataFrame:
    """Position of each operation in run order: by kind, ties in file order."""
    parsed = parse_documents(docs).filter("passes")
    ordered = F.array_sort(
        F.transform("ops", lambda o: F.struct(operation_priority(o["operation"]).alias("p"), o["op_id"].alias("op_id")))
    )
    return parsed.select("doc_id", F.posexplode(ordered).alias("pos", "o")).select(
        "doc_id", F.col("o.op_id").alias("op_id"), (F.col("pos") + 1).cast("int").alias("run_pos")
    )


def layout_sort(docs: DataFrame, as_of) -> DataFrame:
    """Review order of each policy's windows: operation, then window start (NULLs last), then id."""
    wins = document_windows(docs, as_of)

    def compare(a: Column, b: Column) -> Column:
        by_id = F.when(a["op_id"] < b["op_id"], -1).when(a["op_id"] > b["op_id"], 1).otherwise(0)
        la, lb = a["lower_bound_ts"], b["lower_bound_ts"]
        return (
            F.when(a["operation"] < b["operation"], -1)
            .when(a["operation"] > b["operation"], 1)
            .when(la.isNull() & lb.isNull(), by_id)
            .when(la.isNull(), 1)
            .when(lb.isNull(), -1)
            .when(la < lb, -1)
            .when(la > lb, 1)
            .otherwise(by_id)
        )

    ordered = F.array_sort("wins", compare)
    return wins.select("doc_id", F.posexplode(ordered).alias("pos", "w")).select(
        "doc_id", F.col("w.op_id").alias("id"), (F.col("pos") + 1).cast("int").alias("pos")
    )
