"""The trie of conversations that begin alike.

Conversations sampled from one prompt share their first turns.  Trained on as a
tree, shared turns are read once; the trie tells where conversations part and
how much that saves.

A conversation's beginnings are told apart by 128-bit digests.  Most of them
occur once.  A count-min sketch of all digests proves that for nearly all of
these: where one of its counters stands at one, nothing else came by.  Such
beginnings become nodes where they are, without a shuffle; only the others are
grouped exactly.  What a node adds up over its subtree is carried by the
smallest conversation of each node below it, so no step follows the tree's
levels.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.llm.passage_dedup import bitmap, marked, slot
from tierline.llm.text import checkpointed

#: Conversation ids whose lists are put together at once, by their number.
ID_BLOCK = 10_000

NODE = ("depth", "a", "b")


def beginnings(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Every conversation's beginnings: one row for each of its turns and one without any.

    ``turns`` has conv_id, turn, role and text.  Returns conv_id, depth, the
    beginning's digest (a, b) and that of the one before it (before_a,
    before_b), the conversation's length and the bytes of the last turn's text.
    A conversation's rows are ordered without their texts.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    short = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.xxhash64(F.lit(1), role, text).alias("x"),
        F.xxhash64(F.lit(2), role, text).alias("y"),
        F.octet_length(text).cast("long").alias("bytes"),
    )
    whole = Window.partitionBy("conv_id")
    ordered = whole.orderBy(F.col("turn").asc_nulls_first(), "x", "y")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        short.withColumn("depth", F.row_number().over(ordered).cast("long"))
        .withColumn("length", F.count(F.lit(1)).over(whole))
        .withColumn("x", F.xxhash64("depth", "x"))
        .withColumn("y", F.xxhash64("depth", "y"))
        .withColumn("a", F.bit_xor("x").over(so_far))
        .withColumn("b", F.bit_xor("y").over(so_far))
    )
    zero = F.lit(0).cast("long")
    columns = ("conv_id", "depth", "length", "bytes", "a", "b", "before_a", "before_b")
    # The beginning without turns comes with the first turn.
    own = F.struct(
        "depth",
        "bytes",
        "a",
        "b",
        F.col("a").bitwiseXOR(F.col("x")).alias("before_a"),
        F.col("b").bitwiseXOR(F.col("y")).alias("before_b"),
    )
    none = F.struct(*(zero.alias(c) for c in ("depth", "bytes", "a", "b", "before_a", "before_b")))
    rows = placed.select(
        "conv_id", "length", F.explode(F.when(F.col("depth") == 1, F.array(none, own)).otherwise(F.array(own))).alias("r")
    ).select("conv_id", "length", "r.*")
    if members is not None:
        silent = members.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL").distinct()
        silent = silent.join(short.select("conv_id").distinct(), "conv_id", "left_anti")
        rows = rows.unionByName(silent.select("conv_id", *(zero.alias(c) for c in columns[1:])))
    return rows.select(*columns)


def with_proven_singles(rows: DataFrame) -> DataFrame:
    """Add ``single``, and ``before_single`` for the beginning before it: the sketch proves that it occurs once.

    The sketch has two rows of counters, of a fixed size; only whether a
    counter exceeds one is kept.  More beginnings make it prove less, never
    wrongly.
    """
    turned = rows.where("depth > 0")

    def crowded(digest: str) -> np.ndarray:
        counts = turned.groupBy(slot(F.col(digest)).alias("anchor")).agg(F.count(F.lit(1)).alias("n"))
        return bitmap(counts.where("n > 1"))

    shared = rows.sparkSession.sparkContext.broadcast((crowded("a"), crowded("b")))

    @F.arrow_udf("boolean")
    def single(a: pa.Array, b: pa.Array) -> pa.Array:
        first, second = shared.value
        several = marked(first, a.to_numpy(zero_copy_only=False)) & marked(second, b.to_numpy(zero_copy_only=False))
        return pa.array(~several)

    return rows.withColumn("single", (F.col("depth") > 0) & single("a", "b")).withColumn(
        "before_single", (F.col("depth") > 1) & single("before_a", "before_b")
    )


def ended_here(shared: DataFrame) -> DataFrame:
    """The digest of the ids of all conversations that end at a node, in ascending order.

    Lists of ids are put together in parallel, a block of ids at a time; a
    node's blocks then pass one task in order, which keeps nothing but the
    running digest.
    """
    blocks = (
        shared.where("depth = length")
        .groupBy(*NODE, F.expr(f"conv_id div {ID_BLOCK}").alias("block"))
        .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    )

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch[c].to_pylist() for c in (*NODE, "ids"))):
                if key == node:
                    running.update(b",")
                else:
                    if node:
                        done.append((*node, running.hexdigest()))
                    node, running = key, hashlib.sha256()
                running.update(ids.encode())
            yield _digest_rows(done)
        if node:
            yield _digest_rows([(*node, running.hexdigest())])

    placed = blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block")
    return placed.mapInArrow(digests, "depth long, a long, b long, ends_sha256 string")


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    depth, a, b, digest = zip(*rows) if rows else ((), (), (), ())
    arrays = [pa.array(c, pa.int64()) for c in (depth, a, b)]
    return pa.RecordBatch.from_arrays([*arrays, pa.array(digest, pa.string())], names=[*NODE, "ends_sha256"])


def conversation_trie(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, down from the one without turns.

    ``turns`` has conv_id, turn, role and text; a null role or text counts as
    empty, turns are ordered by ``turn`` with nulls first, equal ones by a
    digest of their content, and rows without a conversation id are left out.
    ``members`` may name further conversations (column conv_id), which have no
    turns.  Other columns are ignored; without conversations the trie is empty.

    Returns, for the node of each sequence: conv_id, the smallest conversation
    that begins so; depth, the number of turns; parent_conv_id, that of the
    sequence without the last turn (null at the top); n_convs, conversations
    that begin so; n_children; n_leaves, nodes without children in the subtree,
    itself included; saved_tokens, the bytes of text that needn't be read again
    in the subtree if each node is read once; ends_sha256, the digest of the
    comma-joined ids of the conversations that end here.
    """
    rows = checkpointed(with_proven_singles(checkpointed(beginnings(turns, members))))
    shared = rows.where("NOT single").drop("single", "before_single")
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")

    # What each node adds, at its smallest conversation.
    grouped = shared.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"),
        (F.max("bytes") * (F.count(F.lit(1)) - 1)).alias("saved"),
        (F.max("length") == F.col("depth")).cast("long").alias("leaf"),
    )
    added = grouped.select("conv_id", "depth", "saved", "leaf", one.alias("node"))
    at_end = (F.col("depth") == F.col("length")).cast("long")
    single = rows.where("single").select("conv_id", "depth", none.alias("saved"), at_end.alias("leaf"), one.alias("node"))
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    up_to = below.rowsBetween(Window.unboundedPreceding, 0)
    carried = (
        rows.select("conv_id", "length", "single", "before_a", "before_b", *NODE)
        .join(added.unionByName(single), ["conv_id", "depth"], "left")
        .na.fill(0, ["saved", "leaf", "node"])
        .withColumn("saved", F.sum("saved").over(up_to))
        .withColumn("leaf", F.sum("leaf").over(up_to))
        .withColumn("child", F.lag("node", 1, 0).over(below))
        .where("NOT single")
    )
    nodes = checkpointed(
        carried.groupBy(*NODE).agg(
            F.min("conv_id").alias("conv_id"),
            F.first("before_a").alias("before_a"),
            F.first("before_b").alias("before_b"),
            F.count(F.lit(1)).alias("n_convs"),
            F.sum("child").alias("n_children"),
            F.sum("leaf").alias("n_leaves"),
            F.sum("saved").alias("saved_tokens"),
        )
    )
    nobody = F.sha2(F.lit(b""), 256)
    measures = ("n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    several = nodes.join(ended_here(shared), [*NODE], "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", nobody)
    )
    alone = rows.where("single").select(
        "conv_id",
        *NODE,
        "before_a",
        "before_b",
        "before_single",
        one.alias("n_convs"),
        (one - at_end).alias("n_children"),
        one.alias("n_leaves"),
        none.alias("saved_tokens"),
        F.when(at_end == 1, F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)).otherwise(nobody).alias("ends_sha256"),
    )
    tails = alone.where("before_single").select("conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), *measures)
    parents = nodes.select(
        (F.col("depth") + 1).alias("depth"),
        F.col("a").alias("before_a"),
        F.col("b").alias("before_b"),
        F.col("conv_id").alias("parent_conv_id"),
    )
    hung = several.unionByName(alone.where("NOT before_single").drop("before_single"))
    hung = hung.join(parents, ["depth", "before_a", "before_b"], "left")
    return hung.select("conv_id", "depth", "parent_conv_id", *measures).unionByName(tails)
