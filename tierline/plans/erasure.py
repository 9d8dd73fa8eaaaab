"""Erases every row that carries a code from a managed table, as a deletion request demands.

Rows are looked for wherever the table keeps them: in live partitions and the
default, in text archives, and among the rows and lines that were set aside.
Only partitions that hold such a row are written anew.  Each new copy is
counted before it takes the old one's place, and the old files are removed.
Files of earlier runs can't be removed; ``ManagedTable.stray_files`` lists them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tierline.plans.managed import PART_COLS, CountMismatch, LayoutError, ManagedTable, part_filter
from tierline.plans.storage import move_files, remove_written
from tierline.sources import archive as codec

SET_ASIDE = "set_aside"


def carries(column: str, code: str) -> Column:
    """Whether a value contains the code, padded and longer forms included; false for NULL."""
    return F.coalesce(F.col(column).cast("string").contains(code), F.lit(False))


def line_carries(column: str, code: str) -> Column:
    """The same for decoded lines; one that can't be read counts when its text contains the code."""
    return F.when(F.col("_reason").isNull(), carries(column, code)).otherwise(F.col("line").contains(code))


def may_carry(table: ManagedTable, column: str, code: str) -> Column:
    """Whether a line's text leaves open that :func:`line_carries` holds, so that it has to be decoded.

    A code without escaped characters stands in the text as it does in the value.
    """
    if isinstance(table.data_schema[column].dataType, StringType) and not set("\\,\n\r") & set(code):
        return F.col("line").contains(code)
    return F.lit(True)


def _tally(rows: DataFrame, hit: Column) -> dict[tuple, tuple[int, int]]:
    """Rows that stay and rows to erase, by partition (one small row each)."""
    counted = rows.groupBy(*PART_COLS).agg(F.count_if(~hit).alias("stay"), F.count_if(hit).alias("go")).collect()
    return {(r.part_start, r.part_end, r.tier): (r.stay, r.go) for r in counted}


def erase_live(table: ManagedTable, column: str, code: str) -> dict[tuple, tuple[int, int]]:
    """Erase from live partitions and the default, in one job; rows left and rows erased by partition."""
    hit = carries(column, code)
    counted = _tally(table.live_rows(), hit)
    tally = {k: n for k, n in counted.items() if n[1]}
    parts = [p for p in table.layout() if not p.archived and p.key() in tally]
    if parts:
        kept = table.live_rows().filter(part_filter(parts) & ~hit)
        staged = table.stage(kept, parts, sum(stay for stay, _ in tally.values()), rebalance=True)
        table.publish(staged, parts)
    return counted


def erase_archived(table: ManagedTable, column: str, code: str) -> dict[tuple, int]:
    """Erase from text archives; the lines that stay are copied as they are.  Lines erased by partition."""
    hit, open_case = line_carries(column, code), may_carry(table, column, code)
    lines = table.spark.table(table.archive_name)
    decoded = codec.decode_lines(lines.filter(open_case), table.data_schema, keep=["line", *PART_COLS])
    tally = {k: n for k, n in _tally(decoded, hit).items() if n[1]}
    parts = [p for p in table.layout() if p.archived and p.key() in tally]
    n_lines = table.line_counts(parts)
    for p in parts:
        stay, go = tally[p.key()]
        kept = lines.filter(part_filter([p]) & ~open_case).select("line")
        if stay:
            kept = kept.unionAll(decoded.filter(part_filter([p]) & ~hit).select("line"))
        table.seed_archive(p, kept, n_lines[p.key()] - go)
    return {k: go for k, (_, go) in tally.items()}


def erase_set_aside(
    table: ManagedTable, row_folders: Sequence[str], line_folders: Sequence[str], column: str, code: str
) -> tuple[int, int]:
    """Erase from folders of set-aside rows (Parquet) and lines (text); rows left and rows erased."""
    spark, fields = table.spark, table.data_schema.fieldNames()
    tally = []
    for folder in row_folders:
        tally.append(_erase_folder(table, folder, "parquet", spark.read.parquet(folder), carries(column, code), fields))
    for folder in line_folders:
        lines = codec.decode_lines(spark.read.schema("line string").text(folder), table.data_schema, keep=["line"])
        tally.append(_erase_folder(table, folder, "text", lines, line_carries(column, code), ["line"]))
    return sum(stay for stay, _ in tally), sum(go for _, go in tally)


def _erase_folder(
    table: ManagedTable, folder: str, form: str, rows: DataFrame, hit: Column, columns: Sequence[str]
) -> tuple[int, int]:
    """Write a folder anew without the rows hit; rows that stay and rows erased.

    The rows that stay are complete beside the folder before its old files go,
    and are moved in afterwards, so a stopped run neither loses nor doubles one.
    """
    stay, go = rows.agg(F.count_if(~hit), F.count_if(hit)).first()
    if not go:
        return stay, go
    if not table.written.owns(folder):
        raise LayoutError(f"{folder} was written by another run, which alone may remove its files")
    root, name = folder.rsplit("/", 1)
    beside = f"{root}-kept/{name}"
    table.written.add(beside)
    kept = rows.filter(~hit).select(*columns)
    kept.write.format(form).save(beside)
    written = table.spark.read.format(form).schema(kept.schema).load(beside).count()
    if written != stay:
        remove_written(table.spark, table.written, beside)
        raise CountMismatch(f"wrote {written} set-aside rows, expected {stay}")
    remove_written(table.spark, table.written, folder)
    move_files(table.spark, beside, folder)
    remove_written(table.spark, table.written, beside)
    return stay, go


def erase_rows(
    table: ManagedTable, column: str, code: str, row_folders: Sequence[str] = (), line_folders: Sequence[str] = ()
) -> DataFrame:
    """Erase a code everywhere; one row per partition and one for all set-aside rows.

    Columns: part_start, part_end, tier, n_rows (left), n_erased.  Emptied
    partitions stay registered, and a second run erases nothing.
    """
    live = erase_live(table, column, code)
    archived = erase_archived(table, column, code)
    aside = erase_set_aside(table, row_folders, line_folders, column, code)
    layout = table.layout()
    # Live rows were counted on the way, and the new copies were checked against that.
    left = table.count_map([p for p in layout if p.archived])
    tally = {k: (n, archived.get(k, 0)) for k, n in left.items()} | live
    report = [(*p.key(), *tally.get(p.key(), (0, 0))) for p in layout]
    return table.spark.createDataFrame(
        [*report, (None, None, SET_ASIDE, *aside)],
        "part_start date, part_end date, tier string, n_rows bigint, n_erased bigint",
    )
