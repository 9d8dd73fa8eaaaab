"""SimHash near-duplicates: fingerprints of word shingles that differ in few bits."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tierline.llm.components import connected_components
from tierline.llm.text import checkpointed

SEED = 42
#: Shingles hashed at once, so that memory stays bounded for any text.
PIECE = 100_000


def simhash(text: bytes, shingle: int) -> int:
    """Fingerprint of a text: each bit is the majority of that bit over the shingles' hashes.

    Words are lower-cased (A-Z) and joined by one space.  A text of fewer words
    is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    count = max(1, len(words) - shingle + 1)
    starts, ends = starts[:count].tolist(), ends[-count:].tolist()
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, count, PIECE):
        spans = zip(starts[at : at + PIECE], ends[at : at + PIECE])
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """(doc_id, fingerprint) of each row; a null text counts as empty."""

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(t.as_buffer().to_pybytes(), shingle) if t.is_valid else 0 for t in texts], pa.int64()
        )

    return docs.select(F.col(id_col).alias("doc_id"), fingerprint(text_col).alias("fingerprint"))


def near_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links between different fingerprints that connect all pairs within an even distance.

    ``prints`` has one row (fingerprint, first) each.  A fingerprint is sent to
    every value within half the distance.  Two fingerprints within the whole
    distance meet at a value between them, and all that meet at one value are
    within the distance of each other, so linking neighbours in their order
    connects them.  At most one fingerprint per variant meets there, whatever
    the number of documents.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    masks = [
        sum(1 << bit for bit in bits) for n in range(max_distance // 2 + 1) for bits in combinations(range(64), n)
    ]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    met = prints.select("*", F.explode(F.array(*map(F.lit, signed))).alias("mask")).select(
        "fingerprint", "first", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant")
    )
    order = Window.partitionBy("variant").orderBy("fingerprint")
    return (
        met.select(
            "first",
            "fingerprint",
            F.lag("first").over(order).alias("other"),
            F.lag("fingerprint").over(order).alias("other_print"),
        )
        .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other_print"))) <= max_distance)
        .select("first", "other")
        .distinct()
    )


def group_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_distance: int = 2
) -> DataFrame:
    """Fingerprint of each document and the smallest id reachable over near fingerprints.

    Documents link when their fingerprints differ in at most ``max_distance``
    bits; copies share one fingerprint and are linked through it alone.
    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id for
    each row; an empty table gives an empty result and other columns of
    ``docs`` are ignored.  Texts that share an id are linked through it.
    """
    marked = checkpointed(fingerprints(docs, id_col, text_col, shingle))
    prints = checkpointed(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    components = connected_components(near_fingerprints(prints, max_distance))
    groups = prints.join(components, prints["first"] == components["node"], "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id")
    )
    return marked.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose wording is nearly the same."""
    return group_near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
