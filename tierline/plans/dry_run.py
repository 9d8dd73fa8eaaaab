"""A dry run of every managed table's policy: the actions a run would take.

Nothing is written.  Each table's latest policy document is validated (parse
errors, the six rules, target problems); a rejected document yields one
``rejected`` row.  For the others every operation is matched against the
table's catalog layout as it stands:

* create: whole grid steps of the window that overlap no range (``create``);
* merge: grid buckets with no range (``create_bucket``), misaligned ones
  (``align``) and fragmented ones chosen within the member limit (``merge``),
  except those with an archived member, which a run leaves as they are;
* move, unload, delete: ranges whose start lies in the age window, oldest
  first up to the limit; unload skips empty ranges (by the file listing) and
  archived ones, move skips ranges already on the target or not live.

Every operation is judged on the current layout, so the plan shows the first
step of each operation, not the compound effect of a whole run.  All of it is
DataFrame work over the policy, catalog and file tables, so it grows with the
warehouse and never collects a table's layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.operators.audits import partition_inventory, target_audit
from tierline.operators.grid import create_candidates, interval_anti_join, judged_buckets
from tierline.operators.policy import DELETE, MERGE, MOVE, UNLOAD, _windows, document_windows, policy_audit
from tierline.session import shared_folder
from tierline.sources.catalog import typed_catalog
from tierline.sources.policies import DEFAULT_LIMITS

COLUMNS = ["schema_name", "table_name", "doc_id", "op_id", "operation", "part_start", "part_end", "action"]


def latest_documents(docs: DataFrame) -> DataFrame:
    """Each table's most recently loaded policy document."""
    w = Window.partitionBy("schema_name", "table_name").orderBy(F.col("loaded_at").desc(), F.col("doc_id").desc())
    return docs.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def _effective_limit(op: str) -> F.Column:
    return F.coalesce(F.col("limit_operations"), F.lit(DEFAULT_LIMITS[op]))


def _oldest(df: DataFrame, limit: F.Column) -> DataFrame:
    w = Window.partitionBy("doc_id", "op_id").orderBy("part_start", "partitionname")
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= limit).drop("_rn")


def lifecycle_plan(
    docs: DataFrame, catalog: DataFrame, storage: DataFrame, managed: DataFrame, tablespaces: DataFrame, as_of
) -> DataFrame:
    """One row per planned action; see the module text for the rules."""
    latest = latest_documents(docs)
    rejected_rules = policy_audit(latest, as_of).select("doc_id", "schema_name", "table_name")
    rejected_targets = target_audit(latest, managed, catalog, tablespaces).join(
        latest.select("doc_id", "schema_name", "table_name"), ["schema_name", "table_name"]
    ).select("doc_id", "schema_name", "table_name")
    rejected = rejected_rules.unionByName(rejected_targets).distinct()
    ok_docs = latest.join(rejected.select("doc_id"), "doc_id", "left_anti")

    def null_cols(df: DataFrame, action: str) -> DataFrame:
        return df.select(
            "schema_name", "table_name", "doc_id",
            F.lit(None).cast("int").alias("op_id"), F.lit(None).cast("string").alias("operation"),
            F.lit(None).cast("timestamp_ntz").alias("part_start"), F.lit(None).cast("timestamp_ntz").alias("part_end"),
            F.lit(action).alias("action"),
        )

    out = null_cols(rejected, "rejected")

    # Resolve every passing document's windows once; the operators below reuse them.
    shared_folder(docs.sparkSession)
    ok_docs = document_windows(ok_docs, as_of).checkpoint()

    # Creates: free whole steps, the oldest `limit` when a positive limit is set.
    cands = create_candidates(ok_docs, as_of)
    free = interval_anti_join(ok_docs, catalog, as_of).join(
        cands.select("doc_id", "op_id", "cand_start", "schema_name", "table_name"), ["doc_id", "op_id", "cand_start"]
    )
    wins = _windows(ok_docs, as_of)
    limits = wins.select("doc_id", "op_id", "operation", "limit_operations")
    creates = free.join(limits, ["doc_id", "op_id"]).withColumnRenamed("cand_start", "part_start").withColumnRenamed(
        "cand_end", "part_end"
    ).withColumn("partitionname", F.lit(""))
    unlimited = F.coalesce("limit_operations", F.lit(0)) <= 0
    creates = creates.where(unlimited).unionByName(_oldest(creates.where(~unlimited), F.col("limit_operations")))
    out = out.unionByName(creates.select(*COLUMNS[:4], "operation", "part_start", "part_end", F.lit("create").alias("action")))

    # Merges: bucket status against the current layout.
    status = judged_buckets(ok_docs, catalog, as_of).join(
        wins.filter(F.col("operation") == MERGE).select("doc_id", "op_id", "limit_operations"), ["doc_id", "op_id"]
    )
    frag = status.filter("status = 'fragmented' AND NOT has_archive")
    w = Window.partitionBy("doc_id", "op_id").orderBy("lower_bound")
    frag = frag.withColumn("_before", F.coalesce(F.sum("n_members").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    chosen = frag.filter(F.col("_before") < _effective_limit(MERGE)).withColumn("action", F.lit("merge"))
    others = status.filter(F.col("status").isin("missing", "misaligned")).withColumn(
        "action", F.when(F.col("status") == "missing", F.lit("create_bucket")).otherwise(F.lit("align"))
    )
    merges = chosen.drop("_before").unionByName(others).select(
        "schema_name", "table_name", "doc_id", "op_id", F.lit(MERGE).alias("operation"),
        F.col("lower_bound").alias("part_start"), F.col("upper_bound").alias("part_end"), "action",
    )
    out = out.unionByName(merges)

    # Move, unload, delete: ranges by start in the age window.
    typed = typed_catalog(catalog).filter(~F.col("is_default") & F.col("valid")).select(
        F.col("schemaname").alias("schema_name"), F.col("tablename").alias("table_name"),
        "partitionname", "part_start", "part_end", F.col("archive_tier").alias("tier"),
    )
    inventory = partition_inventory(catalog, storage).select(
        F.col("schemaname").alias("schema_name"), F.col("tablename").alias("table_name"), "partitionname", "n_files", "n_rows"
    )
    live = F.broadcast(tablespaces.filter("is_live").select(F.col("spcname").alias("tier")))
    aged = wins.filter(F.col("operation").isin(MOVE, UNLOAD, DELETE)).join(typed, ["schema_name", "table_name"]).filter(
        (F.col("part_start") >= F.col("older_ts")) & (F.col("part_start") < F.col("newer_ts"))
    )
    moves = aged.filter(F.col("operation") == MOVE).join(live, "tier", "left_semi").filter(F.col("tier") != F.col("table_space"))
    unloads = aged.filter((F.col("operation") == UNLOAD) & (F.col("tier") != "s3")).join(
        inventory, ["schema_name", "table_name", "partitionname"], "left"
    ).filter((F.coalesce("n_rows", F.lit(0)) > 0) | (F.col("n_rows").isNull() & (F.coalesce("n_files", F.lit(0)) > 0)))
    deletes = aged.filter(F.col("operation") == DELETE)
    for frame, op, action in [(moves, MOVE, "move"), (unloads, UNLOAD, "unload"), (deletes, DELETE, "delete")]:
        picked = _oldest(frame.select(*[c for c in frame.columns if c not in ("n_files", "n_rows")]), _effective_limit(op))
        out = out.unionByName(
            picked.select("schema_name", "table_name", "doc_id", "op_id", "operation", "part_start", "part_end", F.lit(action).alias("action"))
        )
    return out
