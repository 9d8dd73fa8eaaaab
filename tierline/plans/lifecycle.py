"""Lifecycle operations on a managed table.

Each operation reads the layout (partition bounds only), decides which ranges
to create, cut, merge, move, archive or drop, and then rewrites just the
affected rows in one Spark job through :meth:`ManagedTable.reroute`.  Every
operation returns the actions it took, keyed by partition.

Ages are judged from an explicit run time ``as_of``: a partition is in the
window ``[as_of - lower, as_of - upper)`` by its start alone, so a delete can
drop rows newer than its cutoff.  Limits cap work per run, oldest first; a
limit of 0 means "all" for create and "none" for the others.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.names import ARCHIVE_TIER, HOT_TIER
from tierline.plans import planner
from tierline.plans.managed import LayoutError, ManagedTable, Plan, part_filter
from tierline.plans.planner import Part, add_step, most, overlaps, whole_steps
from tierline.plans.storage import remove_written
from tierline.sources import archive as codec


def _created(table: ManagedTable, targets: Sequence[Part]) -> dict[tuple, str]:
    if targets:
        table.reroute(Plan(targets=list(targets), sources=[], keep_default=True))
    return {p.key(): "created" for p in targets}


# ------------------------------------------------------------------ creating
def create_ranges(table: ManagedTable, start: dt.date, end: dt.date, step: str, limit: int | None = 0) -> dict[tuple, str]:
    """Carve whole ``step`` ranges between ``start`` and ``end`` out of the default partition.

    A candidate overlapping any existing range (archived included) is
    skipped, not trimmed.  The oldest ``limit`` of the rest are created; 0 or
    None creates all.
    """
    return _created(table, planner.free_ranges(table.ranges(), start, end, step, limit))


def create_partitions(table: ManagedTable, as_of, step: str, lower: str, upper: str, limit: int | None = 0) -> dict[tuple, str]:
    """Create whole ranges across the policy window, from its first to its last grid point."""
    return _created(table, list(planner.create(table.ranges(), as_of, step, lower, upper, limit).actions))


def fill_gaps(table: ManagedTable, step: str) -> dict[tuple, str]:
    """Fill each hole between consecutive ranges with whole ``step`` ranges from the hole's start."""
    ranges = sorted(table.ranges(), key=lambda p: p.start)
    new = []
    for a, b in zip(ranges, ranges[1:]):
        if a.end < b.start:
            new += whole_steps(a.end, b.start, step)
    return _created(table, [Part(start, end, HOT_TIER) for start, end in new])


# ------------------------------------------------------------------- cutting
def split_partition(table: ManagedTable, probe: dt.date, at: dt.date) -> dict[tuple, str]:
    """Cut the range containing ``probe`` at ``at`` when ``start < at < end``."""
    hit = next((p for p in table.ranges() if p.start <= probe < p.end), None)
    if hit is None or not (hit.start < at < hit.end):
        return {}
    if hit.archived:
        raise LayoutError("archived ranges cannot be split")
    halves = [Part(hit.start, at, hit.tier), Part(at, hit.end, hit.tier)]
    table.reroute(Plan(targets=halves, sources=[hit]))
    return {p.key(): "split" for p in halves}


def _fit(table: ManagedTable, effect: planner.Effect, options: dict[str, str] | None = None) -> dict[tuple, str]:
    """Write all new ranges of an effect at once, each row from where it lies now to where it ends up."""
    if effect.actions:
        before = table.ranges()
        sources = [p for p in before if p not in effect.ranges]
        # New ranges beyond the replaced ones take rows out of the default partition.
        created = [p for p in effect.actions if not _covered(p, sources)]
        plan = Plan(targets=list(effect.actions), sources=sources, keep_default=bool(created))
        table.reroute(plan, rebalance=True, options=options)
    return {p.key(): action for p, action in effect.actions.items()}


def _covered(part: Part, sources: Sequence[Part]) -> bool:
    """Whether the sources hold every day of a range."""
    reached = part.start
    for p in sorted(sources):
        if p.start <= reached < p.end:
            reached = p.end
    return reached >= part.end


def align_partitions(table: ManagedTable, as_of, step: str, lower: str, upper: str) -> dict[tuple, str]:
    """Fit ranges to the grid inside a merge window, in one rewrite (see :func:`planner.align`)."""
    return _fit(table, planner.align(table.ranges(), as_of, step, lower, upper))


# ------------------------------------------------------------------- merging
def merge_bucket(table: ManagedTable, start: dt.date, step: str, tier: str) -> dict[tuple, str]:
    """Replace every range inside ``[start, start + step)`` with that one range on ``tier``."""
    lo, hi = start, add_step(start, step)
    ranges = table.ranges()
    if any(overlaps(p.range(), (lo, hi)) and not (lo <= p.start and p.end <= hi) for p in ranges):
        raise LayoutError("a range straddles the bucket edge")
    members = [p for p in ranges if lo <= p.start and p.end <= hi]
    if not members or any(p.archived for p in members):
        return {}
    if len(members) == 1 and members[0].range() == (lo, hi) and members[0].tier == tier:
        return {}
    plan = merge_target((lo, hi), members, tier)
    table.reroute(plan, rebalance=True)
    return {p.key(): "merged" for p in plan.targets}


def merge_target(bucket: tuple, members: Sequence[Part], tier: str) -> Plan:
    """The rewrite that merges one bucket's members into one range on ``tier``."""
    merged = Part(*bucket, tier)
    return Plan(targets=[merged], sources=list(members), keep_default=not _covered(merged, members))


def merge_partitions(
    table: ManagedTable,
    as_of,
    step: str,
    lower: str,
    upper: str,
    tier: str,
    limit: int | None = 5,
    options: dict[str, str] | None = None,
) -> dict[tuple, str]:
    """Align to the grid and merge fragmented buckets oldest first onto ``tier``, writing each row once.

    The limit counts member ranges (see :func:`planner.fragmented_buckets`); a
    bucket that already is one range stays, whatever its tier.  New files are
    written with ``options``, or as the table usually writes.
    """
    return _fit(table, planner.merge(table.ranges(), as_of, step, lower, upper, tier, limit), options)


# -------------------------------------------------------------------- moving
def move_partition(table: ManagedTable, start: dt.date, tier: str, live_tiers: Sequence[str]) -> dict[tuple, str]:
    """Rewrite the live range starting on ``start`` onto ``tier`` (a live tablespace)."""
    if tier not in live_tiers:
        raise LayoutError(f"{tier!r} is not a live tablespace")
    hit = next((p for p in table.ranges() if p.start == start and not p.archived), None)
    if hit is None or hit.tier == tier:
        return {}
    return _move(table, [hit], tier)


def _move(
    table: ManagedTable, parts: Sequence[Part], tier: str, options: dict[str, str] | None = None
) -> dict[tuple, str]:
    if not parts:
        return {}
    targets = [Part(p.start, p.end, tier) for p in parts]
    table.reroute(Plan(targets=targets, sources=list(parts)), options=options)
    return {p.key(): "moved" for p in targets}


def move_partitions(
    table: ManagedTable,
    as_of,
    lower: str,
    upper: str,
    tier: str,
    live_tiers: Sequence[str],
    limit: int | None = 5,
    options: dict[str, str] | None = None,
) -> dict[tuple, str]:
    """Move the oldest ``limit`` live ranges starting in the age window onto ``tier``, in one job."""
    if tier not in live_tiers:
        raise LayoutError(f"{tier!r} is not a live tablespace")
    ranges = table.ranges()
    moved = planner.move(ranges, as_of, lower, upper, tier, live_tiers, limit)
    return _move(table, [p for p in ranges if p not in moved.ranges], tier, options)


# ----------------------------------------------------------------- archiving
def unload_partition(table: ManagedTable, start: dt.date, counts: dict[tuple, int] | None = None) -> dict[tuple, str]:
    """Archive the non-empty live range starting on ``start`` as gzip text; it stays queryable."""
    hit = next((p for p in table.ranges() if p.start == start and not p.archived), None)
    if hit is None:
        return {}
    counts = counts if counts is not None else table.count_map([hit])
    if not counts.get(hit.key()):
        return {}
    return _unload(table, [hit])


def _unload(table: ManagedTable, parts: Sequence[Part], target: tuple[str, str] | None = None) -> dict[tuple, str]:
    actions = {}
    for p in parts:
        folder, _ = table.write_archive(p, target)
        n_live, n_back, same = table.archive_matches(p, folder)
        if not same:
            remove_written(table.spark, table.written, folder)
            raise LayoutError(f"archive of {p.range()} does not match its live rows ({n_live} vs {n_back})")
        table.attach_archive(p, folder, n_back)
        actions[(p.start, p.end, ARCHIVE_TIER)] = "archived"
    return actions


def unload_candidates(table: ManagedTable, as_of, lower: str, upper: str, limit: int | None = 1) -> list[Part]:
    """Oldest non-empty live ranges starting in the age window, up to ``limit``."""
    aged = [p for p in planner.aged(table.ranges(), as_of, lower, upper) if not p.archived]
    counts = table.count_map(aged) if aged else {}
    return [p for p in aged if counts.get(p.key())][: most(limit)]


def unload_partitions(
    table: ManagedTable, as_of, lower: str, upper: str, limit: int | None = 1, target: tuple[str, str] | None = None
) -> dict[tuple, str]:
    """Archive the oldest ``limit`` non-empty live ranges starting in the age window.

    ``target`` names the server and bucket to archive to, if not the table's own.
    """
    return _unload(table, unload_candidates(table, as_of, lower, upper, limit), target)


def restore_partition(
    table: ManagedTable, start: dt.date, tier: str, live_tiers: Sequence[str], late: DataFrame, quarantine: str
) -> dict[tuple, str]:
    """Bring the archived range starting on ``start`` back to a live tier.

    It then holds its archived records and those of ``late``, rows set aside
    earlier, that are keyed into it.  Records keyed elsewhere and lines that
    can't be read are written to the folder ``quarantine``.  The live copy is
    counted before the archive is detached; without such a range nothing changes.
    """
    if tier not in live_tiers:
        raise LayoutError(f"{tier!r} is not a live tablespace")
    hit = next((p for p in table.ranges() if p.start == start and p.archived), None)
    if hit is None:
        return {}
    live = Part(hit.start, hit.end, tier)
    lines = table.spark.table(table.archive_name).filter(part_filter([hit]))
    records = codec.decode_lines(lines, table.data_schema, keep=["line"])
    inside = F.coalesce((F.col(table.key) >= F.lit(hit.start)) & (F.col(table.key) < F.lit(hit.end)), F.lit(False))
    fits = F.col("_reason").isNull() & inside
    rows = records.filter(fits).drop("_reason", "line").unionByName(late.filter(inside))
    back = rows.select(
        *[f.name for f in table.data_schema.fields],
        F.lit(live.start).alias("part_start"),
        F.lit(live.end).alias("part_end"),
        F.lit(tier).alias("tier"),
    )
    staged = table.stage(back, [live], rows.count())
    records.filter(~fits).select("line").write.mode("errorifexists").text(quarantine)
    table.publish(staged, [])
    table.drop([hit])
    return {live.key(): "restored"}


# ------------------------------------------------------------------ dropping
def delete_partition(table: ManagedTable, day: dt.date) -> dict[tuple, int]:
    """Drop the range containing ``day`` with all its rows; returns rows removed per range."""
    hit = next((p for p in table.ranges() if p.start <= day < p.end), None)
    return _drop(table, [hit] if hit else [])


def _drop(table: ManagedTable, parts: Sequence[Part]) -> dict[tuple, int]:
    if not parts:
        return {}
    counts = table.count_map(parts)
    removed = {p.key(): counts.get(p.key(), 0) for p in parts}
    table.drop(parts)
    return removed


def delete_partitions(table: ManagedTable, as_of, lower: str, upper: str, limit: int | None = 5) -> dict[tuple, int]:
    """Retention: drop the oldest ``limit`` ranges (archived included) starting in the age window."""
    return _drop(table, planner.aged(table.ranges(), as_of, lower, upper)[: most(limit)])


# ----------------------------------------------------------------- replacing
def replace_partition(table: ManagedTable, part: Part, staged_rows) -> dict[tuple, str]:
    """Swap a live partition's contents for ``staged_rows`` in one publish step.

    The staged rows are written to a fresh folder and counted; only when the
    count matches is the partition switched to the new folder.
    """
    if part.archived:
        raise LayoutError("archived ranges are read-only")
    expected = staged_rows.count()
    rows = staged_rows.select(
        *[F.col(f.name) for f in table.data_schema.fields],
        F.lit(part.start).cast("date").alias("part_start"),
        F.lit(part.end).cast("date").alias("part_end"),
        F.lit(part.tier).alias("tier"),
    )
    staged = table.stage(rows, [part], expected)
    table.publish(staged, [part])
    return {part.key(): "replaced"}
