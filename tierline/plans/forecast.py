"""Where each table's rows will lie if its policy keeps running, worked out without changing anything."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.names import ARCHIVE_TIER, HOT_TIER
from tierline.operators.policy import as_of_literal
from tierline.operators.coverage import latest_passing_documents
from tierline.plans.fleet import PLACE, TABLE, chosen_operations
from tierline.plans.planner import Part, plan_run, rows_by_day

STATE_TYPE = "array<struct<as_of: timestamp_ntz, tier: string, n_partitions: bigint, n_rows: bigint>>"


def forecast_table(
    ranges: Iterable[tuple],
    days: Iterable[tuple],
    runs: dict[dt.datetime, list[dict]],
    times: Sequence[dt.datetime],
    live_tiers: Sequence[str],
) -> list[tuple]:
    """(as_of, tier, partitions, rows) after each run over one table; a run without operations changes nothing.

    ``days`` has the rows of each day, and under None those without a key,
    which the default partition holds along with all that no range covers.
    """
    now = [Part(start, end, tier, tier == ARCHIVE_TIER) for start, end, tier in ranges or ()]
    rows = {day: n for day, n in days or ()}
    states = []
    for as_of in times:
        keyed = [(day, n) for day, n in rows.items() if day is not None]
        steps, now = plan_run(now, runs.get(as_of, []), as_of, live_tiers, rows_by_day(keyed))
        gone = [p for step in steps if step.deletes for p in step.removed]
        rows = {day: n for day, n in rows.items() if day is None or not any(p.start <= day < p.end for p in gone)}
        n_rows = rows_by_day((day, n) for day, n in rows.items() if day is not None)
        parts, held = Counter({HOT_TIER: 1}), Counter({HOT_TIER: sum(rows.values())})
        for p in now:
            n = n_rows(*p.range())
            parts[p.tier] += 1
            held[p.tier] += n
            held[HOT_TIER] -= n
        states += [(as_of, tier, parts[tier], held[tier]) for tier in sorted(parts)]
    return states


def storage_forecast(
    managed: DataFrame,
    docs: DataFrame,
    ranges: DataFrame,
    keys: DataFrame,
    times: Sequence[dt.datetime],
    live_tiers: Sequence[str],
) -> DataFrame:
    """Partitions and rows of every table by tier after each of several policy runs.

    ``managed`` has the tables, ``ranges`` their present ranges, and ``keys`` a
    row (schema_name, table_name, key) for each of their rows.  Each run chooses
    documents at its own time; tables without one for the first run are left
    out.  A table meets the forecast as its rows by day, so the work doesn't
    grow with its rows beyond that count.
    """
    chosen = [
        chosen_operations(latest_passing_documents(managed, docs, t), docs).select(*TABLE, as_of_literal(t).alias("as_of"), "ops")
        for t in times
    ]
    runs = reduce(DataFrame.unionByName, chosen).groupBy(*TABLE).agg(F.collect_list(F.struct("as_of", "ops")).alias("runs"))
    runs = runs.where(F.exists("runs", lambda r: r["as_of"] == as_of_literal(times[0])))
    spans = ranges.groupBy(*TABLE).agg(F.collect_list(F.struct(*PLACE[2:])).alias("spans"))
    days = keys.groupBy(*TABLE, F.to_date("key").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    days = days.groupBy(*TABLE).agg(F.collect_list(F.struct("day", "n")).alias("days"))

    def states(spans, days, runs):
        planned = {run["as_of"]: [op.asDict() for op in run["ops"]] for run in runs}
        return forecast_table(spans, days, planned, times, live_tiers)

    made = F.udf(states, STATE_TYPE).asNondeterministic()
    tables = runs.join(spans, TABLE, "left").join(days, TABLE, "left")
    found = tables.select(*TABLE, made("spans", "days", "runs").alias("states")).select(*TABLE, F.inline("states"))
    return found.select("as_of", *TABLE, "tier", "n_partitions", "n_rows")
