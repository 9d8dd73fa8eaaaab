"""Mixing document sources to target shares by systematic sampling, in DataFrame operations only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.llm.text import WORD, checkpointed

#: Expected copies are counted in this fraction of a copy, so that prefix sums are exact integers.
UNIT_BITS = 28
UNIT = 1 << UNIT_BITS


def source_targets(sizes: DataFrame, weights: Sequence[int], max_repeats: int) -> DataFrame:
    """Words each source should give, from one row (source, source_size) per source.

    Sources in code point order, null last, take the weights in turn and share
    the words of all sources by weight.  No source gives more than
    ``max_repeats`` times its size; what it can't give is reshared by weight.
    Sorted by the size they have per unit of weight, the sources that are full
    come first, so running sums give the level that the others share: that of
    the first source that isn't full.
    """
    cycle = F.array(*[F.lit(int(w)) for w in weights])
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    full = Window.orderBy("per_weight", F.col("source").asc_nulls_last())
    level = (F.sum("source_size").over(Window.partitionBy()) - F.col("full_before")) / F.col("weight_left")
    ranked = (
        sizes.withColumn("weight", F.get(cycle, F.pmod(turn, F.lit(len(weights)))))
        .withColumn("most", F.lit(max_repeats) * F.col("source_size"))
        .withColumn("per_weight", F.col("most") / F.col("weight"))
        .withColumn("full_before", F.sum("most").over(full.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("full_before", F.coalesce("full_before", F.lit(0)))
        .withColumn("weight_left", F.sum("weight").over(full.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", level)
        .withColumn("place", F.row_number().over(full))
    )
    fits = F.when(F.col("level") <= F.col("per_weight"), F.struct("place", "level"))
    common = F.min(fits).over(Window.partitionBy())["level"]
    return ranked.withColumn("common", common).select(
        "source",
        "source_size",
        F.least(F.col("most").cast("double"), F.col("weight") * F.col("common")).alias("target"),
    )


def crossed(position: Column, rate: Column, offset: Column) -> Column:
    """Integer boundaries crossed by the running sum of ``rate`` at a 1-based position."""
    part = rate.bitwiseAND(F.lit(UNIT - 1))
    end, start = (F.shiftright((position - k) * part + offset, UNIT_BITS) for k in (0, 1))
    return F.shiftright(rate, UNIT_BITS) + end - start


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[int] = (1, 2, 3),
    max_repeats: int = 3,
    seed: int = 17,
    keep: Sequence[str] = (),
) -> DataFrame:
    """How often each document enters a mix of its sources.

    Every document of a source is expected equally often: the source's target
    over its size, in words.  Going through the source from short to long
    documents, the expected copies are summed up from one random offset, and a
    document is taken once for each integer that its step crosses.  Neighbours
    are alike in size, so the words taken stay near the target.

    The running sum is taken in blocks: bands of document sizes, cut by a hash
    of the id into blocks of about the square root of the number of documents.
    Numbering inside a block and summing over the blocks of a source both stay
    small, however large a source is.

    Returns doc_id, size, source_size, target, copies and taken for each row,
    and the row's columns named in ``keep``, so that no join by id is needed.
    A null text has size 0, a null source is a source, an empty table gives an
    empty result, and the same rows and seed give the same mix.
    """
    sized = checkpointed(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).alias("source"),
            F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD)).cast("long").alias("size"),
            *([F.struct(*keep).alias("kept")] if keep else []),
        ).withColumn("band", F.length(F.bin("size")))
    )
    bands = sized.groupBy("source", "band").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("words"))
    targets = source_targets(bands.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_repeats)
    rows = F.sum("n").over(Window.partitionBy())
    blocks = bands.withColumn("blocks", F.ceil(F.col("n") / F.ceil(F.sqrt(rows)))).select("source", "band", "blocks")

    def matched(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
        on = [left[k].eqNullSafe(right[k]) for k in keys]
        return left.join(right, on).select(left["*"], *[right[c] for c in right.columns if c not in keys])

    placed = matched(sized, matched(blocks, targets, "source"), "source", "band").withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    )
    running = Window.partitionBy("source").orderBy("band", "block").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        placed.groupBy("source", "band", "block")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("source", "band", "block", F.coalesce(F.sum("n").over(running), F.lit(0)).alias("before"))
    )
    inside = Window.partitionBy("source", "band", "block").orderBy("size", "doc_id")
    numbered = matched(placed.withColumn("number", F.row_number().over(inside)), before, "source", "band", "block")
    rate = F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * UNIT)).otherwise(0)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("source")), F.lit(UNIT))
    copies = crossed(F.col("before") + F.col("number"), rate.cast("long"), offset)
    return numbered.withColumn("copies", copies.cast("long")).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies",
        (F.col("copies") * F.col("size")).alias("taken"),
        *[F.col("kept")[c].alias(c) for c in keep],
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document enter the mix of all sources."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
