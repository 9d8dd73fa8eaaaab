"""A managed range-partitioned table kept in Spark's catalog.

A managed table is two catalog tables with the same partition columns
``(part_start DATE, part_end DATE, tier STRING)``:

* the live table, in Parquet (zstd level 1), whose partitions live under the
  root folder of their tier;
* the archive table, in gzip text (see :mod:`tierline.sources.archive`),
  holding ranges moved to the archive store while they stay queryable.

A range is ``[part_start, part_end)``.  The default partition has NULL bounds
and holds every row no range covers.  Spark's catalog is the only metadata:
the layout is read with ``SHOW PARTITIONS`` and changed with partition DDL.

Every rewrite follows the same steps: write the new partitions into a fresh
job folder per tier, check the written row count against the rows read,
register the new partitions (``ADD PARTITION`` / ``SET LOCATION``), drop the
replaced ones, and only then remove the replaced files.  A stop at any point
loses no row; a stop between registering and dropping leaves overlapping
ranges or unregistered files, which :func:`tierline.plans.policy_run.repair` detects and
undoes.  Only partition bounds and counts ever reach the Spark driver.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType

from tierline.functions.names import ARCHIVE_SUFFIX, ARCHIVE_TIER, HOT_TIER
from tierline.operators.compare import multiset_counts
from tierline.operators.intervals import assign_ranges
from tierline.plans.planner import Part
from tierline.plans.storage import WrittenPaths, exists, list_files, mark, move_files, remove_written, subfolders
from tierline.sources import archive as codec

PART_COLS = ["part_start", "part_end", "tier"]
DEFAULT_VALUE = "__HIVE_DEFAULT_PARTITION__"

# Columnar layout for live partitions unless a job gives other writer options.
COLUMNAR_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}

# Rows of a batch that one task sorts by partition and writes.
APPENDED_ROWS = 500_000


class LayoutError(RuntimeError):
    """The table's layout forbids the job (overlaps, archived members, unknown tier)."""


class CountMismatch(RuntimeError):
    """Written rows differ from the rows read; nothing was published."""


@dataclass
class Plan:
    """What one rewrite does: new ranges and the partitions their rows come from."""

    targets: list[Part]
    sources: list[Part]
    keep_default: bool = False
    actions: dict[tuple, str] = field(default_factory=dict)


def _date_sql(d: dt.date | None) -> str:
    return "NULL" if d is None else f"'{d.isoformat()}'"


def _spec_sql(p: Part, tier: str | None = None) -> str:
    return (
        f"PARTITION (part_start={_date_sql(p.start)}, part_end={_date_sql(p.end)}, "
        f"tier='{tier or p.tier}')"
    )


def _dir_name(p: Part, tier: str | None = None) -> str:
    s = p.start.isoformat() if p.start else DEFAULT_VALUE
    e = p.end.isoformat() if p.end else DEFAULT_VALUE
    return f"part_start={s}/part_end={e}/tier={tier or p.tier}"


def _parse_partition(text: str) -> tuple:
    values = dict(kv.split("=", 1) for kv in text.split("/"))

    def as_date(v: str) -> dt.date | None:
        return None if v == DEFAULT_VALUE else dt.date.fromisoformat(v)

    return as_date(values["part_start"]), as_date(values["part_end"]), values["tier"]


def part_filter(parts: Iterable[Part]) -> Column:
    """A partition-column predicate selecting exactly ``parts``; prunes the scan."""
    cond = F.lit(False)
    for p in parts:
        one = (F.col("tier") == p.tier)
        if p.is_default:
            one = one & F.col("part_start").isNull() & F.col("part_end").isNull()
        else:
            one = one & (F.col("part_start") == F.lit(p.start)) & (F.col("part_end") == F.lit(p.end))
        cond = cond | one
    return cond


class ManagedTable:
    """A managed table: a live Parquet table and its archive, both in the catalog."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema_name: str,
        table_name: str,
        key: str,
        data_schema: StructType,
        tier_roots: dict[str, str],
        archive_root: str,
        writer_options: dict[str, str] | None = None,
        buckets: Callable[[str, str], str] | None = None,
        written: WrittenPaths | None = None,
    ):
        self.spark = spark
        self.name = name
        self.archive_name = f"{name}_archive"
        self.schema_name = schema_name
        self.table_name = table_name
        self.key = key
        self.data_schema = data_schema
        self.tier_roots = {t: r.rstrip("/") for t, r in tier_roots.items()}
        self.archive_root = archive_root.rstrip("/")
        # The root folder of an archive server's bucket; without it all archives share one root.
        self.buckets = buckets
        self.writer_options = dict(writer_options or COLUMNAR_OPTIONS)
        # A run that opens the table more than once hands on what it wrote.
        self.written = written or WrittenPaths()
        self._locations: dict[tuple, str] = {}
        # Rows of archives this object wrote and verified; archives never change.
        self._archive_counts: dict[tuple, int] = {}

    def reopened(self) -> ManagedTable:
        """The same table as another step of this run opens it: nothing known but its names and folders."""
        return ManagedTable(
            self.spark,
            self.name,
            self.schema_name,
            self.table_name,
            self.key,
            self.data_schema,
            self.tier_roots,
            self.archive_root,
            self.writer_options,
            self.buckets,
            self.written,
        )

    # ----------------------------------------------------------------- setup
    def table_folder(self, tier: str) -> str:
        if tier not in self.tier_roots:
            raise LayoutError(f"no storage root for tier {tier!r}")
        return f"{self.tier_roots[tier]}/{self.schema_name}/{self.table_name}"

    def archive_folder(self, target: tuple[str, str] | None = None) -> str:
        """Where archives go, in the table's own bucket or that of a (server, bucket)."""
        root = self.buckets(*target).rstrip("/") if target and self.buckets else self.archive_root
        return f"{root}/{self.schema_name}/{self.table_name}"

    def create(self) -> ManagedTable:
        """Create the live and archive catalog tables (empty, default-less)."""
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.data_schema.fields)
        self.spark.sql(
            f"CREATE TABLE {self.name} ({cols}, part_start DATE, part_end DATE, tier STRING) "
            f"USING parquet PARTITIONED BY (part_start, part_end, tier) "
            f"LOCATION '{self.table_folder(HOT_TIER)}'"
        )
        self.spark.sql(
            f"CREATE TABLE {self.archive_name} (line STRING, part_start DATE, part_end DATE, tier STRING) "
            f"USING text PARTITIONED BY (part_start, part_end, tier) "
            f"LOCATION '{self.archive_folder()}'"
        )
        return self

    def new_job(self) -> str:
        """A job folder name no other job uses; sortable by start time."""
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
        return f"job{stamp}{uuid.uuid4().hex[:8]}"

    # ---------------------------------------------------------------- layout
    def layout(self) -> list[Part]:
        """All partitions, live and archived, from the catalog (bounds only)."""
        parts = []
        for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect():
            s, e, t = _parse_partition(row[0])
            parts.append(Part(s, e, t, False))
        for row in self.spark.sql(f"SHOW PARTITIONS {self.archive_name}").collect():
            s, e, t = _parse_partition(row[0])
            parts.append(Part(s, e, t, True))
        return sorted(parts, key=lambda p: (p.start is None, p.start or dt.date.min, p.end or dt.date.min, p.tier))

    def ranges(self) -> list[Part]:
        return [p for p in self.layout() if not p.is_default]

    def default(self) -> Part | None:
        return next((p for p in self.layout() if p.is_default and not p.archived), None)

    def check_layout(self, parts: Sequence[Part] | None = None) -> None:
        """Refuse a layout with overlapping ranges or without exactly one default."""
        parts = list(parts if parts is not None else self.layout())
        defaults = [p for p in parts if p.is_default]
        if len(defaults) != 1:
            raise LayoutError(f"expected one default partition, found {len(defaults)}")
        ranges = sorted((p for p in parts if not p.is_default), key=lambda p: p.start)
        for a, b in zip(ranges, ranges[1:]):
            if b.start < a.end:
                raise LayoutError(f"ranges overlap: {a.range()} and {b.range()}")

    # ------------------------------------------------------------------ rows
    def live_rows(self) -> DataFrame:
        """Live rows with their partition columns."""
        return self.spark.table(self.name)

    def archive_rows(self) -> DataFrame:
        """Archived rows decoded from text, malformed lines left out."""
        lines = self.spark.table(self.archive_name)
        decoded = codec.decode_lines(lines, self.data_schema, keep=PART_COLS)
        return decoded.filter(F.col("_reason").isNull()).drop("_reason")

    def rows(self, key_range: tuple[dt.date, dt.date] | None = None, with_source: bool = False) -> DataFrame:
        """The whole table across default, live and archived partitions.

        With ``key_range = (a, b)`` only rows with ``a <= key < b`` are
        returned, and only partitions that can hold them (and the default) are
        read: the bound predicate is on partition columns, so it prunes.
        """
        live, arch = self.live_rows(), self.archive_rows()
        if key_range is not None:
            a, b = key_range
            prune = F.col("part_start").isNull() | (
                (F.col("part_end") > F.lit(a)) & (F.col("part_start") < F.lit(b))
            )
            keep = (F.col(self.key) >= F.lit(a)) & (F.col(self.key) < F.lit(b))
            live = live.filter(prune).filter(keep)
            arch = self.spark.table(self.archive_name).filter(prune)
            arch = codec.decode_lines(arch, self.data_schema, keep=PART_COLS)
            arch = arch.filter(F.col("_reason").isNull()).drop("_reason").filter(keep)
        if with_source:
            live = live.withColumn("source", F.lit("live"))
            arch = arch.withColumn("source", F.lit("archive"))
        return live.unionByName(arch)

    def counts(self, parts: Sequence[Part] | None = None) -> DataFrame:
        """Rows per partition, live and archived; with ``parts`` only those are read.

        Live counts come from Parquet footers.  Archives this object wrote
        were counted when verified; only other archives are decoded.
        """
        live = self.live_rows()
        if parts is not None:
            live = live.filter(part_filter(p for p in parts if not p.archived))
        live = live.groupBy(*PART_COLS).agg(F.count(F.lit(1)).alias("n_rows"))
        archived = [p for p in (self.layout() if parts is None else parts) if p.archived]
        known = [(p.start, p.end, p.tier, self._archive_counts[p.key()]) for p in archived if p.key() in self._archive_counts]
        unknown = [p for p in archived if p.key() not in self._archive_counts]
        out = live
        if known:
            out = out.unionByName(
                self.spark.createDataFrame(known, "part_start date, part_end date, tier string, n_rows bigint")
            )
        if unknown:
            decoded = self.archive_rows().filter(part_filter(unknown))
            out = out.unionByName(decoded.groupBy(*PART_COLS).agg(F.count(F.lit(1)).alias("n_rows")))
        return out

    def count_map(self, parts: Sequence[Part] | None = None) -> dict[tuple, int]:
        """Rows per partition key, collected (one small row per partition)."""
        return {(r.part_start, r.part_end, r.tier): r.n_rows for r in self.counts(parts).collect()}

    def line_counts(self, parts: Sequence[Part]) -> dict[tuple, int]:
        """Lines of archived partitions, malformed ones included; only archives that this object didn't write are read."""
        known = {p.key(): self._archive_counts[p.key()] for p in parts if p.key() in self._archive_counts}
        unknown = [p for p in parts if p.key() not in known]
        if unknown:
            lines = self.spark.table(self.archive_name).filter(part_filter(unknown))
            known |= {(r.part_start, r.part_end, r.tier): r["count"] for r in lines.groupBy(*PART_COLS).count().collect()}
        return known

    def report(self, actions: dict[tuple, str] | None = None, dropped: dict[tuple, int] | None = None) -> DataFrame:
        """One row per partition: part_start, part_end, tier, n_rows, action.

        Dropped partitions get a row each with action ``dropped`` and the rows removed.
        """
        actions = actions or {}
        rows = [(p.start, p.end, p.tier, actions.get(p.key(), "kept")) for p in self.layout()]
        rows += [(k[0], k[1], k[2], "dropped") for k in (dropped or {})]
        layout = self.spark.createDataFrame(
            rows, "part_start date, part_end date, tier string, action string"
        )
        counts = self.counts()
        joined = layout.join(
            counts,
            layout["part_start"].eqNullSafe(counts["part_start"])
            & layout["part_end"].eqNullSafe(counts["part_end"])
            & (layout["tier"] == counts["tier"]),
            "left",
        )
        dropped_counts = dropped or {}
        dropped_n = F.lit(None).cast("bigint")
        for k, n in dropped_counts.items():
            dropped_n = F.when(
                (layout["action"] == "dropped")
                & layout["part_start"].eqNullSafe(F.lit(k[0]))
                & layout["part_end"].eqNullSafe(F.lit(k[1]))
                & (layout["tier"] == k[2]),
                F.lit(n).cast("bigint"),
            ).otherwise(dropped_n)
        n_rows = F.when(layout["action"] == "dropped", dropped_n).otherwise(
            F.coalesce(counts["n_rows"], F.lit(0))
        )
        return joined.select(
            layout["part_start"], layout["part_end"], layout["tier"], n_rows.cast("bigint").alias("n_rows"), layout["action"]
        )

    # --------------------------------------------------------------- writing
    def _write_live(
        self, rows: DataFrame, tier: str, job: str, rebalance: bool, span: tuple | None, options: dict[str, str] | None
    ) -> str:
        folder = f"{self.table_folder(tier)}/{job}"
        out = rows.filter(F.col("tier") == tier)
        if span is not None:
            # Rows bound for this tier lie in its ranges' span; said on the key,
            # the filter reaches the source scan and skips row groups outside it.
            out = out.filter((F.col(self.key) >= F.lit(span[0])) & (F.col(self.key) < F.lit(span[1])))
        if rebalance:
            out = out.hint("rebalance", *PART_COLS)
        self.written.add(folder)
        out.write.mode("errorifexists").options(**(options or self.writer_options)).partitionBy(*PART_COLS).parquet(folder)
        return folder

    def _written_count(self, folder: str) -> int:
        try:
            return self.spark.read.parquet(folder).count()
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return 0
            raise

    def stage(
        self,
        rows: DataFrame,
        targets: Sequence[Part],
        expected: int,
        rebalance: bool = False,
        options: dict[str, str] | None = None,
    ) -> dict[tuple, str]:
        """Write ``rows`` (with partition columns set) into fresh job folders.

        Returns the folder of every target partition, written or empty.  Raises
        :class:`CountMismatch` (after removing what it wrote) unless exactly
        ``expected`` rows were written.
        """
        job = self.new_job()
        tiers = sorted({p.tier for p in targets})
        folders = {}
        for t in tiers:
            mine = [p for p in targets if p.tier == t]
            span = None if any(p.is_default for p in mine) else (min(p.start for p in mine), max(p.end for p in mine))
            folders[t] = self._write_live(rows, t, job, rebalance, span, options)
        written = sum(self._written_count(f) for f in folders.values())
        if written != expected:
            for f in folders.values():
                remove_written(self.spark, self.written, f)
            raise CountMismatch(f"wrote {written} rows, expected {expected}")
        return {p.key(): f"{folders[p.tier]}/{_dir_name(p)}" for p in targets}

    def publish(self, new: dict[tuple, str], drop: Sequence[Part]) -> None:
        """Register staged partitions, then drop replaced ones, then remove their files."""
        current = {p.key(): p for p in self.layout() if not p.archived}
        moves = [(k, loc) for k, loc in new.items() if k in current]
        self.register({k: loc for k, loc in new.items() if k not in current})
        old_locations = []
        for k, loc in moves:
            old_locations.append(self._locations.get(k))
            self.spark.sql(f"ALTER TABLE {self.name} {_spec_sql(Part(*k))} SET LOCATION '{loc}'")
        gone = [p for p in drop if p.key() not in new]
        if gone:
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS " + ", ".join(_spec_sql(p) for p in gone)
            )
            old_locations += [self._locations.pop(p.key(), None) for p in gone]
        self._locations.update(new)
        for loc in old_locations:
            if loc:
                remove_written(self.spark, self.written, loc)

    def stage_plan(
        self, plan: Plan, expected_extra: int = 0, rebalance: bool = False, options: dict[str, str] | None = None
    ) -> tuple[dict[tuple, str], list[Part]]:
        """Write the rows of ``plan.sources`` re-assigned to ``plan.targets``; nothing is published.

        Rows no target covers go to the default partition when
        ``plan.keep_default`` is set, which is then rewritten too.  Returns the
        staged folders and the partitions they replace.
        """
        default = self.default()
        targets = list(plan.targets)
        sources = list(plan.sources)
        if plan.keep_default:
            if default is None:
                raise LayoutError("table has no default partition")
            targets.append(default)
            if default not in sources:
                sources.append(default)
        if any(p.archived for p in sources):
            raise LayoutError("archived ranges are read-only")
        source_rows = self.live_rows().filter(part_filter(sources))
        expected = source_rows.count() + expected_extra
        ranges = self.spark.createDataFrame(
            [(p.start, p.end, p.tier) for p in targets if not p.is_default],
            "new_start date, new_end date, new_tier string",
        )
        data = source_rows.drop(*PART_COLS)
        routed = assign_ranges(data, self.key, ranges, "new_start", "new_end")
        if plan.keep_default:
            routed = routed.withColumn("new_tier", F.coalesce("new_tier", F.lit(default.tier)))
        routed = routed.select(
            *[F.col(f.name) for f in self.data_schema.fields],
            F.col("new_start").alias("part_start"),
            F.col("new_end").alias("part_end"),
            F.col("new_tier").alias("tier"),
        )
        return self.stage(routed, targets, expected, rebalance, options), sources

    def default_holds(self, parts: Sequence[Part]) -> bool:
        """Whether the default partition has a row that belongs in one of the ranges."""
        spans: list[list[dt.date]] = []
        for p in sorted(parts):
            if spans and p.start <= spans[-1][1]:
                spans[-1][1] = max(spans[-1][1], p.end)
            else:
                spans.append([p.start, p.end])
        inside = F.lit(False)
        for start, end in spans:
            inside = inside | ((F.col(self.key) >= F.lit(start)) & (F.col(self.key) < F.lit(end)))
        return not self.live_rows().filter(F.col("part_start").isNull() & inside).isEmpty()

    def reroute(
        self, plan: Plan, expected_extra: int = 0, rebalance: bool = False, options: dict[str, str] | None = None
    ) -> dict[tuple, str]:
        """Re-assign the rows of ``plan.sources`` to ``plan.targets`` in one job and publish.

        The default partition is rewritten only if it has rows for the new
        ranges; ranges that no row belongs in are registered without writing.
        """
        if plan.keep_default and not self.default_holds([p for p in plan.targets if not p.is_default]):
            plan = Plan(plan.targets, plan.sources)
            if not plan.sources:
                job = self.new_job()
                empty = {p.key(): f"{self.table_folder(p.tier)}/{job}/{_dir_name(p)}" for p in plan.targets}
                self.publish(empty, [])
                return empty
        staged, sources = self.stage_plan(plan, expected_extra, rebalance, options)
        self.publish(staged, sources)
        return staged

    def register(self, new: dict[tuple, str]) -> None:
        """Register staged partitions that do not exist yet (the first step of publishing)."""
        current = {p.key() for p in self.layout() if not p.archived}
        adds = [(k, loc) for k, loc in new.items() if k not in current]
        if adds:
            clauses = " ".join(f"{_spec_sql(Part(*k))} LOCATION '{loc}'" for k, loc in adds)
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {clauses}")
            self._locations.update(dict(adds))

    def load(self, rows: DataFrame, ranges: Sequence[Part], quarantine_root: str | None = None) -> dict[str, int]:
        """Initial load: register ``ranges`` and the default, route ``rows`` into them.

        Rows keyed into an archived range are quarantined (written under
        ``quarantine_root`` when given), never loaded.  The written count plus
        the quarantined count must equal the input count.
        """
        live_ranges = [p for p in ranges if not p.archived and not p.is_default]
        archived = [p for p in ranges if p.archived]
        default = Part(None, None, HOT_TIER)
        self.check_layout(live_ranges + archived + [default])
        all_ranges = self.spark.createDataFrame(
            [(p.start, p.end, p.tier, p.archived) for p in live_ranges + archived],
            "new_start date, new_end date, new_tier string, archived boolean",
        )
        routed = assign_ranges(rows, self.key, all_ranges, "new_start", "new_end")
        dest = F.coalesce(F.col("archived"), F.lit(False))
        data_cols = [F.col(f.name) for f in self.data_schema.fields]
        live = routed.filter(~dest).select(
            *data_cols,
            F.col("new_start").alias("part_start"),
            F.col("new_end").alias("part_end"),
            F.coalesce("new_tier", F.lit(HOT_TIER)).alias("tier"),
        )
        n_input = rows.count()
        n_quarantined = 0
        if archived:
            lo, hi = min(p.start for p in archived), max(p.end for p in archived)
            in_span = (F.col(self.key) >= F.lit(lo)) & (F.col(self.key) < F.lit(hi))
            quarantined = routed.filter(dest & in_span).select(*data_cols, "new_start", "new_end")
            if quarantine_root:
                folder = f"{quarantine_root.rstrip('/')}/{self.new_job()}"
                self.written.add(folder)
                quarantined.write.mode("errorifexists").parquet(folder)
                n_quarantined = self._written_count(folder)
            else:
                n_quarantined = quarantined.count()
        # A load spreads every range over every input task; rebalancing on the
        # partition columns writes few, evenly sized files per range and splits
        # a skewed range across tasks.
        staged = self.stage(live, live_ranges + [default], n_input - n_quarantined, rebalance=True)
        self.publish(staged, [])
        for p in archived:
            loc = self.new_archive_location(p)
            self.spark.sql(f"ALTER TABLE {self.archive_name} ADD IF NOT EXISTS {_spec_sql(p)} LOCATION '{loc}'")
            self._archive_counts[p.key()] = 0
        return {"input": n_input, "quarantined": n_quarantined, "loaded": n_input - n_quarantined}

    def append(self, rows: DataFrame, batch: str, quarantine: str) -> dict[str, int]:
        """Add a batch of rows to the partitions as they are; once, however often it is called.

        Each row goes to the live range that covers its key, else to the
        default partition; a row keyed into an archived range goes to the folder
        ``quarantine``.  The batch is first written beside the table and
        counted.  Then its files are moved into the partitions' folders.  A
        call that finds the batch written only moves what an earlier one left,
        so ``batch`` has to name the same rows each time.  No partition may
        change while a batch is being added.
        """
        staged = f"{self.table_folder(HOT_TIER)}/appended/{batch}"
        done = [a for a in subfolders(self.spark, staged) if exists(self.spark, f"{a}/_COUNTED")]
        attempt = done[0] if done else self._write_batch(rows, f"{staged}/{self.new_job()}")
        if self.default() is None:
            self.register({Part(None, None, HOT_TIER).key(): f"{self.table_folder(HOT_TIER)}/{self.new_job()}/default"})
        moved = {p: move_files(self.spark, f"{attempt}/{_dir_name(p)}", self.location(p)) for p in self.layout() if not p.archived}
        archived = [f"{attempt}/{_dir_name(p)}" for p in self.layout() if p.archived]
        n_aside = sum(move_files(self.spark, folder, quarantine) for folder in archived)
        self.spark.catalog.refreshTable(self.name)
        return {"files": sum(moved.values()), "files_set_aside": n_aside}

    def _write_batch(self, rows: DataFrame, folder: str) -> str:
        """Write a batch by partition, archived ones included, and mark it once its rows are counted."""
        layout = [(p.start, p.end, p.tier) for p in self.ranges()]
        ranges = self.spark.createDataFrame(layout, "new_start date, new_end date, new_tier string")
        placed = assign_ranges(rows, self.key, ranges, "new_start", "new_end").select(
            *[f.name for f in self.data_schema.fields],
            F.col("new_start").alias("part_start"),
            F.col("new_end").alias("part_end"),
            F.coalesce("new_tier", F.lit(HOT_TIER)).alias("tier"),
        )
        expected = rows.count()
        self.written.add(folder)
        self._dealt(placed, expected).write.options(**self.writer_options).partitionBy(*PART_COLS).parquet(folder)
        written = self._written_count(folder)
        if written != expected:
            remove_written(self.spark, self.written, folder)
            raise CountMismatch(f"wrote {written} rows, expected {expected}")
        mark(self.spark, f"{folder}/_COUNTED")
        return folder

    def _dealt(self, placed: DataFrame, n_rows: int) -> DataFrame:
        """A batch dealt out for writing: a task gets neighbouring partitions, and a large one goes to several tasks.

        Rebalancing goes by compressed bytes, so a task could get far more rows than it can sort in memory.
        """
        n_tasks = max(self.spark.sparkContext.defaultParallelism, -(-n_rows // APPENDED_ROWS))
        plain = [f.name for f in self.data_schema.fields if isinstance(f.dataType, AtomicType)]
        return placed.repartitionByRange(n_tasks, *PART_COLS, F.xxhash64(*plain))

    # -------------------------------------------------------------- archives
    def partition_name(self, p: Part) -> str:
        return f"{self.table_name}_prt_{p.start.strftime('%Y%m%d')}"

    def new_archive_location(self, p: Part, target: tuple[str, str] | None = None) -> str:
        """A folder for one archive of a partition; one left by a stopped job is never in the way."""
        return f"{self.archive_folder(target)}/{self.partition_name(p)}{ARCHIVE_SUFFIX}/{self.new_job()}"

    def write_archive(self, p: Part, target: tuple[str, str] | None = None) -> tuple[str, int]:
        """Write one live partition as gzip text into the archive store; returns (folder, rows).

        Spark can't split a gzip file, so the rows are first spread over as many
        tasks as run at once: the archive is then written and read in parallel.
        """
        folder = self.new_archive_location(p, target)
        rows = self.live_rows().filter(part_filter([p])).hint("rebalance")
        self.written.add(folder)
        rows.select(codec.encode_line(self.data_schema).alias("line")).write.mode("errorifexists").option(
            "compression", "gzip"
        ).text(folder)
        return folder, self.spark.read.text(folder).count()

    def archive_matches(self, p: Part, folder: str) -> tuple[int, int, bool]:
        """Compare a partition's live rows with its archive read back: (live, archived, same).

        One aggregation over both sides; a line that does not decode counts as
        a difference.
        """
        live = self.live_rows().filter(part_filter([p])).drop(*PART_COLS).withColumn("_reason", F.lit(None).cast("string"))
        lines = self.spark.read.text(folder).withColumnRenamed("value", "line")
        back = codec.decode_lines(lines, self.data_schema)
        stats = multiset_counts(live, back).first()
        n_live, n_lines = stats["n_before"], stats["n_after"]
        same = stats["n_missing"] == 0 and stats["n_extra"] == 0
        return n_live, n_lines, same

    def attach_archive(self, p: Part, folder: str, n_rows: int | None = None) -> None:
        """Make the archive the partition: register it archived, drop the live copy, remove its files."""
        archived = Part(p.start, p.end, ARCHIVE_TIER, True)
        if n_rows is not None:
            self._archive_counts[archived.key()] = n_rows
        self.spark.sql(f"ALTER TABLE {self.archive_name} ADD IF NOT EXISTS {_spec_sql(archived)} LOCATION '{folder}'")
        self.publish({}, [p])

    def seed_archive(self, p: Part, lines: DataFrame, expected: int | None = None) -> None:
        """Give an archived range other text lines (column ``line``), beside its present ones in the same bucket.

        With ``expected`` the archive stays as it is unless so many lines were written.
        """
        old = self.location(p)
        folder = f"{old.rsplit('/', 1)[0]}/{self.new_job()}"
        self.written.add(folder)
        lines.select("line").write.mode("errorifexists").option("compression", "gzip").text(folder)
        n_lines = self.spark.read.text(folder).count()
        if expected not in (None, n_lines):
            remove_written(self.spark, self.written, folder)
            raise CountMismatch(f"wrote {n_lines} archive lines, expected {expected}")
        self.spark.sql(f"ALTER TABLE {self.archive_name} {_spec_sql(p)} SET LOCATION '{folder}'")
        self._archive_counts[p.key()] = n_lines
        remove_written(self.spark, self.written, old)

    # -------------------------------------------------------------- dropping
    def drop(self, parts: Sequence[Part]) -> None:
        """Remove partitions from the catalog, then their files."""
        live = [p for p in parts if not p.archived]
        arch = [p for p in parts if p.archived]
        if live:
            self.publish({}, live)
        if arch:
            self.unregister(arch)

    # ----------------------------------------------------------- maintenance
    def location(self, p: Part) -> str | None:
        """The folder a partition is registered at (asked of the catalog when not known)."""
        if not p.archived and p.key() in self._locations:
            return self._locations[p.key()]
        table = self.archive_name if p.archived else self.name
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {table} {_spec_sql(p)}").collect()
        for r in rows:
            if r[0] == "Location":
                return r[1]
        return None

    def unregister(self, parts: Sequence[Part]) -> None:
        """Drop partitions from the catalog and remove their folders (when this process wrote them)."""
        locations = [self.location(p) for p in parts]
        live = [p for p in parts if not p.archived]
        arch = [p for p in parts if p.archived]
        if live:
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS " + ", ".join(_spec_sql(p) for p in live))
        if arch:
            self.spark.sql(f"ALTER TABLE {self.archive_name} DROP IF EXISTS " + ", ".join(_spec_sql(p) for p in arch))
        for p in live:
            self._locations.pop(p.key(), None)
        for p in arch:
            self._archive_counts.pop(p.key(), None)
        for loc in locations:
            if loc:
                remove_written(self.spark, self.written, loc)

    def stray_files(self) -> DataFrame:
        """Files under the table's folders that no registered partition holds, whoever wrote them."""
        registered = [location for p in self.layout() if (location := self.location(p))]
        folders = sorted({*(self.table_folder(t) for t in self.tier_roots), self.archive_folder()})
        listing = None
        for folder in folders:
            files = list_files(self.spark, folder)
            listing = files if listing is None else listing.unionByName(files)
        regs = self.spark.createDataFrame([(r.rstrip("/"),) for r in registered], "directory string")
        with_dir = listing.withColumn("directory", F.regexp_replace("path", "/[^/]*$", ""))
        regs_norm = regs.withColumn("directory", F.regexp_replace("directory", "^file:", ""))
        with_dir = with_dir.withColumn("directory", F.regexp_replace("directory", "^file:", ""))
        return with_dir.join(regs_norm, "directory", "left_anti")
