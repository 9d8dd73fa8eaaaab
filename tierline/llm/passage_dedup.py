"""Removal of repeated passages: every window of some words that an earlier place already has.

Windows next to each other mostly share an *anchor*, the short word sequence in
them with the least hash, and are handled as one run of windows.  Equal windows
have equal anchors, so only runs whose anchor occurs again can hold a repeated
window; a fixed-size bitmap of these anchors keeps the others from being
shuffled.  If all runs of an anchor are alike, whole runs are compared, else
their single windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.text import checkpointed, polynomial_hashes, text_slices, word_bounds

#: Words of an anchor.
ANCHOR = 6
#: Bits of the bitmaps that tell which anchors may occur again; more anchors only make them less selective.
BITMAP_BITS = 27


class Runs(NamedTuple):
    """Runs of windows in a slice of texts: first window and their number, by position in all words."""

    rows: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray
    words: np.ndarray
    first_words: np.ndarray


def window_runs(data: np.ndarray, offsets: np.ndarray, window: int) -> Runs:
    """Group each text's windows by the anchor that they hold."""
    starts, ends, first = word_bounds(data, offsets)
    words = polynomial_hashes(data, starts, ends)
    size = np.diff(first)
    row = np.repeat(np.arange(len(size)), size)
    at = np.arange(len(words))
    full = np.flatnonzero(at + window <= first[row + 1])
    if not len(full):
        none = np.zeros(0, np.int64)
        return Runs(none, none, none, none, words, first)
    grams = np.arange(len(words) - ANCHOR + 1)
    least, place = polynomial_hashes(words, grams, grams + ANCHOR), grams
    span, width = 1, window - ANCHOR + 1
    while span < width:
        # The least of each stretch and its first place, from two shorter stretches that cover it.
        step = min(span, width - span)
        later = least[step:] < least[:-step]
        least, place = np.where(later, least[step:], least[:-step]), np.where(later, place[step:], place[:-step])
        span += step
    place, least = place[full], least[full]
    new = np.flatnonzero(np.concatenate(([True], (place[1:] != place[:-1]) | (np.diff(row[full]) != 0))))
    return Runs(row[full[new]], full[new], np.diff(np.append(new, len(full))), least[new].view(np.int64), words, first)


def _slices(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[tuple[Runs, pa.Array]]:
    for batch in batches:
        for at, data, offsets in text_slices(batch["text"]):
            runs = window_runs(data, offsets, window)
            yield runs, batch["doc_id"].take(pa.array(runs.rows + at))


def slot(anchor: Column) -> Column:
    """An anchor's place in a bitmap."""
    return anchor.bitwiseAND(F.lit((1 << BITMAP_BITS) - 1))


def bitmap(anchors: DataFrame) -> np.ndarray:
    """Bits of all anchors of a table, put together in parallel; the size is fixed."""
    bits = np.zeros((1 << BITMAP_BITS - 15, 4096), np.uint8)
    part = F.shiftright(slot(F.col("anchor")), 15).alias("part")
    position = slot(F.col("anchor")).bitwiseAND(F.lit(32767))
    for row in anchors.groupBy(part).agg(F.bitmap_construct_agg(position).alias("bits")).collect():
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.reshape(-1)


def marked(bits: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Which anchors a bitmap holds."""
    slots = anchors & (1 << BITMAP_BITS) - 1
    return bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1 == 1


def repeated_stretches(docs: DataFrame, window: int) -> DataFrame:
    """(doc_id, start, size) of word stretches whose windows all start earlier elsewhere too.

    ``docs`` has doc_id and text.  Earlier is a smaller id, or an earlier start
    in the same text.
    """

    def read_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs, _ in _slices(batches, window):
            whole = polynomial_hashes(runs.words, runs.starts, runs.starts + runs.counts + window - 1)
            yield pa.RecordBatch.from_pydict({"anchor": runs.anchors, "run": whole.view(np.int64)})

    runs = docs.mapInArrow(read_runs, "anchor long, run long")
    anchors = checkpointed(
        runs.groupBy("anchor")
        .agg(F.count(F.lit(1)).alias("n"), (F.min("run") != F.max("run")).alias("mixed"))
        .where("n > 1")
        .select("anchor", "mixed")
    )
    shared = docs.sparkSession.sparkContext.broadcast((bitmap(anchors), bitmap(anchors.where("mixed"))))

    def read_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        again, mixed = shared.value
        for runs, ids in _slices(batches, window):
            # All runs of an anchor are treated alike, whatever else shares its bit.
            single = marked(mixed, runs.anchors)
            whole = np.flatnonzero(marked(again, runs.anchors) & ~single)
            single = np.flatnonzero(single)
            counts = runs.counts[single]
            inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            run = np.concatenate((whole, np.repeat(single, counts)))
            starts = runs.starts[run] + np.concatenate((np.zeros(len(whole), np.int64), inside))
            sizes = window - 1 + np.concatenate((runs.counts[whole], np.ones(len(inside), np.int64)))
            yield pa.RecordBatch.from_pydict(
                {
                    "key": polynomial_hashes(runs.words, starts, starts + sizes).view(np.int64),
                    "doc_id": ids.take(pa.array(run)).cast(pa.int64()),
                    "start": starts - runs.first_words[runs.rows[run]],
                    "size": sizes,
                }
            )

    keyed = docs.mapInArrow(read_keys, "key long, doc_id long, start long, size long")
    place = F.struct("doc_id", "start")
    # Kept apart from the join, which can then split the rows of a very common passage.
    first = checkpointed(
        keyed.groupBy("key").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    )
    return keyed.join(first, "key").where(place != F.col("first")).select("doc_id", "start", "size")


def kept_words(text: bytes, starts: np.ndarray, sizes: np.ndarray) -> tuple[int, int, bytes]:
    """Words of a text, words inside the stretches, and the other words joined by one space."""
    words = text.split()
    if not len(starts):
        return len(words), 0, b" ".join(words)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + sizes, -1)
    kept = np.flatnonzero(np.cumsum(edges)[:-1] == 0).tolist()
    return len(words), len(words) - len(kept), b" ".join([words[i] for i in kept])


def drop_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20
) -> DataFrame:
    """Remove each word inside a window of ``window`` words that also starts earlier.

    Windows are judged on the input, within one text each.  Overlapping
    windows join into one removed stretch.  Returns doc_id, n_words, n_removed
    and kept_text, the other words joined by one space, for each row; a null
    text has no words, and other columns of ``docs`` are ignored.  Ids tell
    rows apart.  Memory grows with the longest text, about fifty bytes for each
    of its bytes.
    """
    if window < ANCHOR:
        raise ValueError(f"a window has at least {ANCHOR} words")
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    stretches = (
        repeated_stretches(docs, window)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "size")).alias("stretches"))
    )

    @F.arrow_udf("n_words long, n_removed long, kept_text string")
    def keep(texts: pa.Array, stretches: pa.Array) -> pa.Array:
        none = np.zeros(0, np.int64)
        found = []
        for text, removed in zip(texts, stretches):
            pairs = removed.values.flatten() if removed.is_valid else (none, none)
            found.append(kept_words(text.as_buffer().to_pybytes() if text.is_valid else b"", *map(np.asarray, pairs)))
        counts, removed, kept = zip(*found) if found else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            names=["n_words", "n_removed", "kept_text"],
        )

    return docs.join(stretches, "doc_id", "left").select("doc_id", keep("text", "stretches").alias("k")).select(
        "doc_id", "k.*"
    )


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier passages of 20 words or more, and a digest of the rest."""
    kept = drop_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    digest = F.sha2(F.col("kept_text").cast("binary"), 256)
    return kept.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))
