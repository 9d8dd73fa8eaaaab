"""What policy operations do to a table's ranges, worked out before anything changes.

Every function takes the ranges as they are and returns what should become of
them; none reads a row or touches a file.  A run of several operations can so be
followed to its end first: a policy that can't finish then changes nothing, and
rows that two steps would move are written once.

Ranges begin and end at midnight.  Rows per range come as a function of its two
days, so one count of rows by day answers for every range that a run makes.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from itertools import accumulate

from tierline.functions import calendar as cal
from tierline.functions.names import ARCHIVE_TIER, HOT_TIER
from tierline.sources.policies import DEFAULT_LIMITS, OPERATIONS


class PlanError(ValueError):
    """An operation can't be carried out on this table."""


@dataclass(frozen=True, order=True)
class Part:
    """One partition: a range ``[start, end)`` (NULLs for the default) on a tier."""

    start: dt.date | None
    end: dt.date | None
    tier: str
    archived: bool = False

    @property
    def is_default(self) -> bool:
        return self.start is None

    def key(self) -> tuple:
        return (self.start, self.end, self.tier)

    def range(self) -> tuple:
        return (self.start, self.end)


@dataclass
class Effect:
    """The ranges after an operation, and what it did to those that are new."""

    ranges: list[Part]
    actions: dict[Part, str] = field(default_factory=dict)


RowCount = Callable[[dt.date, dt.date], int]


def rows_by_day(days: Iterable[tuple[dt.date, int]]) -> RowCount:
    """Rows keyed in ``[start, end)``, from the rows of each day."""
    days = sorted(days)
    dates, sums = [d for d, _ in days], [0, *accumulate(n for _, n in days)]
    return lambda start, end: sums[bisect_left(dates, end)] - sums[bisect_left(dates, start)]


# ------------------------------------------------------------- calendar math
def as_ts(d: dt.date | dt.datetime) -> dt.datetime:
    return d if isinstance(d, dt.datetime) else dt.datetime(d.year, d.month, d.day)


def add_step(start: dt.date, step: str) -> dt.date:
    """``start + step`` (months first, then days)."""
    iv = cal.parse(step)
    if iv is None:
        raise PlanError(f"invalid interval {step!r}")
    return cal.add(as_ts(start), iv).date()


def step_points(start: dt.date, finish: dt.date, step: str) -> list[dt.date]:
    """``start, start + step, ...`` up to ``finish`` by repeated addition; a step is at least a day."""
    if add_step(start, step) <= start:
        raise PlanError(f"a range can't be shorter than a day: {step!r}")
    return [p.date() for p in cal.series(as_ts(start), as_ts(finish), step)]


def whole_steps(start: dt.date, finish: dt.date, step: str) -> list[tuple[dt.date, dt.date]]:
    """Ranges ``[p, p + step)`` from ``start`` with ``p + step <= finish``."""
    pts = step_points(start, finish, step)
    return list(zip(pts, pts[1:]))


def grid(as_of, step: str, lower: str, upper: str) -> list[dt.date]:
    """Grid points ``1990-01-01 + k * step`` with ``as_of - lower < p <= as_of - upper``."""
    return [p.date() for p in cal.grid(as_ts(as_of), step, lower, upper)]


def overlaps(a: tuple, b: tuple) -> bool:
    return a[0] < b[1] and b[0] < a[1]


def most(limit: int | None) -> int:
    """How many items a limit lets through; a negative one would take them from the wrong end."""
    if limit is not None and limit < 0:
        raise PlanError(f"a limit can't be negative: {limit}")
    return limit or 0


# ----------------------------------------------------------------- operations
def free_ranges(ranges: Sequence[Part], start: dt.date, end: dt.date, step: str, limit: int | None) -> list[Part]:
    """Whole new ranges between two dates that overlap no range; the oldest ``limit``, or all for 0."""
    free = [c for c in whole_steps(start, end, step) if not any(overlaps(c, r.range()) for r in ranges)]
    return [Part(s, e, HOT_TIER) for s, e in (free[:limit] if limit and limit > 0 else free)]


def create(ranges: Sequence[Part], as_of, step: str, lower: str, upper: str, limit: int | None) -> Effect:
    """Whole ranges from the first to the last grid point of the window, on the hot tier."""
    points = grid(as_of, step, lower, upper)
    new = free_ranges(ranges, points[0], points[-1], step, limit) if len(points) > 1 else []
    return Effect(sorted([*ranges, *new]), {p: "created" for p in new})


def align(ranges: Sequence[Part], as_of, step: str, lower: str, upper: str) -> Effect:
    """Fit ranges to the grid inside a merge window.

    Buckets that overlap no range are created whole; then every hole between
    ranges of the table gets one-day ranges; then live ranges that overlap a
    bucket are cut at every grid point inside them.
    """
    points = grid(as_of, step, lower, upper)
    buckets = list(zip(points, points[1:]))
    new = [b for b in buckets if not any(overlaps(b, p.range()) for p in ranges)]
    after = sorted([r.range() for r in ranges] + new)
    day = dt.timedelta(days=1)
    for (_, hole), (end, _) in zip(after, after[1:]):
        new += [(hole + day * i, hole + day * (i + 1)) for i in range((end - hole).days)]
    actions = {Part(s, e, HOT_TIER): "created" for s, e in new}
    kept = []
    for p in ranges:
        inner = [g for g in points if p.start < g < p.end]
        if p.archived or not inner or not any(overlaps(b, p.range()) for b in buckets):
            kept.append(p)
            continue
        cuts = [p.start, *inner, p.end]
        actions |= {Part(s, e, p.tier): "split" for s, e in zip(cuts, cuts[1:])}
    return Effect(sorted([*kept, *actions]), actions)


def fragmented_buckets(
    ranges: Sequence[Part], as_of, step: str, lower: str, upper: str, limit: int | None
) -> list[tuple[tuple, list[Part]]]:
    """Buckets that a merge rewrites, with their members.

    A bucket is fragmented when its members (ranges overlapping it) span
    exactly the bucket and number more than one; buckets with an archived
    member are skipped.  Members of fragmented buckets are sorted by start,
    the first ``limit`` taken, and each bucket with a taken member is chosen.
    """
    points = grid(as_of, step, lower, upper)
    fragmented = []
    for lo, hi in zip(points, points[1:]):
        members = [p for p in ranges if overlaps(p.range(), (lo, hi))]
        if len(members) < 2 or any(p.archived for p in members):
            continue
        if min(p.start for p in members) == lo and max(p.end for p in members) == hi:
            fragmented.append(((lo, hi), members))
    taken = sorted((m.start, bucket) for bucket, members in fragmented for m in members)
    chosen = {bucket for _, bucket in taken[: most(limit)]}
    return [(b, m) for b, m in fragmented if b in chosen]


def merge(ranges: Sequence[Part], as_of, step: str, lower: str, upper: str, tier: str, limit: int | None) -> Effect:
    """Ranges fitted to the grid, then fragmented buckets made one range each, oldest first, on ``tier``."""
    aligned = align(ranges, as_of, step, lower, upper)
    after, actions = aligned.ranges, aligned.actions
    for bucket, members in fragmented_buckets(after, as_of, step, lower, upper, limit):
        after = [p for p in after if p not in members] + [Part(*bucket, tier)]
        actions = {p: a for p, a in actions.items() if p not in members} | {after[-1]: "merged"}
    return Effect(sorted(after), {p: a for p, a in actions.items() if p not in ranges})


def aged(ranges: Sequence[Part], as_of, lower: str, upper: str) -> list[Part]:
    """Ranges that start in ``[as_of - lower, as_of - upper)``, oldest first."""
    older, newer = cal.cutoffs(as_ts(as_of), lower, upper)
    return sorted(p for p in ranges if older <= as_ts(p.start) < newer)


def _swapped(ranges: Sequence[Part], old: Sequence[Part], tier: str, action: str) -> Effect:
    new = [Part(p.start, p.end, tier, tier == ARCHIVE_TIER) for p in old]
    return Effect(sorted([p for p in ranges if p not in old] + new), {p: action for p in new})


def move(
    ranges: Sequence[Part], as_of, lower: str, upper: str, tier: str, live_tiers: Sequence[str], limit: int | None
) -> Effect:
    """The oldest ``limit`` live ranges of an age window that lie elsewhere, on ``tier``."""
    old = [p for p in aged(ranges, as_of, lower, upper) if p.tier in live_tiers and not p.archived and p.tier != tier]
    return _swapped(ranges, old[: most(limit)], tier, "moved")


def unload(ranges: Sequence[Part], as_of, lower: str, upper: str, n_rows: RowCount, limit: int | None) -> Effect:
    """The oldest ``limit`` live ranges of an age window that hold rows, archived."""
    old = [p for p in aged(ranges, as_of, lower, upper) if not p.archived and n_rows(*p.range())]
    return _swapped(ranges, old[: most(limit)], ARCHIVE_TIER, "archived")


def delete(ranges: Sequence[Part], as_of, lower: str, upper: str, limit: int | None) -> Effect:
    """All but the oldest ``limit`` ranges of an age window, archives included."""
    gone = aged(ranges, as_of, lower, upper)[: most(limit)]
    return Effect([p for p in ranges if p not in gone])


def effect(ranges: Sequence[Part], op: dict, as_of, live_tiers: Sequence[str], n_rows: RowCount) -> Effect:
    """What one policy operation does, with the documented defaults for what it leaves out.

    Raises :class:`PlanError` for a merge or move onto a tier that isn't live
    and for a negative limit, which only a create may have: there it means none.
    """
    name, lower, upper = op["operation"], op["lower_bound"], op["upper_bound"]
    limit = op.get("limit_operations")
    limit = DEFAULT_LIMITS[name] if limit is None else limit
    step, tier = op.get("granularity") or "1 day", op.get("table_space")
    if name in ("merge_partitions", "move_partitions") and tier not in live_tiers:
        raise PlanError(f"{name}: {tier!r} is not a live tier")
    if name == "create_partitions":
        return create(ranges, as_of, step, lower, upper, limit)
    if name == "merge_partitions":
        return merge(ranges, as_of, step, lower, upper, tier, limit)
    if name == "move_partitions":
        return move(ranges, as_of, lower, upper, tier, live_tiers, limit)
    if name == "unload_to_s3_partitions":
        return unload(ranges, as_of, lower, upper, n_rows, limit)
    return delete(ranges, as_of, lower, upper, limit)


def run_order(ops: Iterable[dict]) -> list[dict]:
    """Operations in the order a run applies them: by kind, then as written."""
    order = {name: i for i, name in enumerate(OPERATIONS)}
    return sorted(ops, key=lambda o: (order[o["operation"]], o["op_id"]))


@dataclass
class Step:
    """One operation of a planned run; ``error`` tells why it and the rest don't happen."""

    op: dict
    status: str
    added: dict[Part, str] = field(default_factory=dict)
    removed: list[Part] = field(default_factory=list)
    error: str | None = None

    @property
    def deletes(self) -> bool:
        return self.op["operation"] == "delete_partitions"


def plan_run(
    ranges: Sequence[Part], ops: Iterable[dict], as_of, live_tiers: Sequence[str], n_rows: RowCount
) -> tuple[list[Step], list[Part]]:
    """Every operation's effect on the layout that the one before leaves, and the final ranges.

    An operation that can't be carried out changes nothing and keeps the later
    ones from running.
    """
    steps, now, error = [], sorted(ranges), None
    for op in run_order(ops):
        if error:
            steps.append(Step(op, "not_run"))
            continue
        try:
            after = effect(now, op, as_of, live_tiers, n_rows)
        except PlanError as exc:
            error = str(exc)
            steps.append(Step(op, "failed", error=error))
            continue
        before = set(now)
        removed = sorted(before.difference(after.ranges))
        steps.append(Step(op, "done", {p: a for p, a in after.actions.items() if p not in before}, removed))
        now = after.ranges
    return steps, now
