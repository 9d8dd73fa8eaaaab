"""Near-duplicate embeddings: all pairs by cosine, in tiles that leave out what can't reach the threshold."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.components import connected_components
from tierline.llm.text import checkpointed

#: Vectors of a tile; those of more than WIDE components come in smaller tiles, down to a fourth.
TILE = 8192
WIDE = 256
#: Vectors that the principal axes are fitted on; they only decide how early a comparison stops.
SAMPLE = 10_000
#: Axes added to a comparison at a time.
STEP = 32
#: Vectors of one tile that are compared with the other tile at once.
STRIP = 256
#: Pairs followed at once after the first step.
PAIRS = 100_000
#: Share of a strip's pairs (one in so many) from which on all its cosines are computed at once.
DENSE = 16
#: Rounding that the first step may carry, which is done in single precision.
COARSE = 1e-5
#: Rounding that a rotated sum may carry; pairs this near to the threshold are computed again.
ROUNDING = 1e-9
#: Bands along the first axis.
BANDS = 32


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and one that isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(column: pa.ListArray) -> np.ndarray:
    """Vectors of one length as rows of length 1."""
    rows = np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(rows: np.ndarray) -> np.ndarray:
    """Axes of a sample as columns, those of most weight first."""
    return np.linalg.eigh(rows.T @ rows)[1][:, ::-1]


def lengths_left(rows: np.ndarray) -> np.ndarray:
    """The length that each row has in the axes from every STEP-th one on, and a last zero."""
    steps = np.add.reduceat(rows**2, np.arange(0, rows.shape[1], STEP), axis=1)
    return np.pad(np.sqrt(np.cumsum(steps[:, ::-1], axis=1)[:, ::-1]), ((0, 0), (0, 1)))


def near_pairs(
    left: np.ndarray, right: np.ndarray, axes: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows whose cosine reaches the threshold, up to PAIRS at a time.

    Leading axes are summed first.  What the others can still add is at most
    the product of the lengths left, so most pairs end after the first step.
    That product is one more column there, so a matrix product gives the most
    that each cosine can be.  Where many pairs are left, as in a large group,
    another one gives their cosines; else each pair is followed by itself.
    """
    a, b = left @ axes, right @ axes
    rest_a, rest_b = lengths_left(a), lengths_left(b)
    first_a, first_b = (np.hstack((x[:, :STEP], r[:, 1:2])).astype(np.float32) for x, r in ((a, rest_a), (b, rest_b)))
    least = threshold - ROUNDING
    for strip in range(0, len(left), STRIP):
        most = first_a[strip : strip + STRIP] @ first_b.T
        found = np.flatnonzero(most >= threshold - COARSE)
        dense = len(found) * DENSE > most.size
        if dense:
            cosines = (a[strip : strip + STRIP] @ b.T).ravel()
        for at in range(0, len(found), PAIRS):
            p, q = np.divmod(found[at : at + PAIRS], len(right))
            p += strip
            if dense:
                cosine = cosines[found[at : at + PAIRS]]
            else:
                cosine = np.zeros(len(p))
                for step, axis in enumerate(range(0, a.shape[1], STEP), 1):
                    cosine = cosine + np.einsum("ij,ij->i", a[p, axis : axis + STEP], b[q, axis : axis + STEP])
                    open_ = cosine + rest_a[p, step] * rest_b[q, step] >= least
                    p, q, cosine = p[open_], q[open_], cosine[open_]
            near = np.abs(cosine - threshold) <= ROUNDING
            cosine[near] = np.einsum("ij,ij->i", left[p[near]], right[q[near]])
            if (reached := cosine >= threshold).any():
                yield p[reached], q[reached]


def roots(size: int, p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """For each of ``size`` rows, the first row that it reaches over the pairs."""
    root = np.arange(size)
    while True:
        least = root.copy()
        np.minimum.at(least, p, root[q])
        np.minimum.at(least, q, root[p])
        least = least[least]
        if (least == root).all():
            return root
        root = least


def link_embeddings(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.9
) -> DataFrame:
    """Direct links and connected group of each vector, over pairs with cosine >= ``threshold``.

    Equal vectors are compared once and counted by their number.  The others
    are sorted into bands along their first principal axis; bands further apart
    than linked vectors can be never meet, and the tiles of the rest meet pair
    by pair.  A pair of tiles reports a count and one link for each vector, not
    its pairs.

    Returns vec_id, n_links, component_id and kept for each row.  A vector that
    is null, zero, or has null or non-finite components links with nothing, as
    do vectors of different lengths.  An empty table gives an empty result.
    Ids have to be unique: vectors that share one count as one node of links.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"))
    good = rows.where(usable(F.col("vector")))
    distinct = checkpointed(
        good.groupBy("vector").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    ).withColumn("length", F.size("vector"))
    lengths = {r["length"]: r["count"] for r in distinct.groupBy("length").count().collect()}
    total = max(1, sum(lengths.values()))
    sample = distinct.where(F.pmod(F.xxhash64("first"), F.lit(total)) < SAMPLE).select("vector", "length").toArrow()
    axes, bounds = {}, {}
    for length in lengths:
        chosen = sample.filter(pa.compute.equal(sample["length"], length))["vector"].combine_chunks()
        known = unit_rows(chosen) if len(chosen) else np.eye(length)
        axes[length] = principal_axes(known)
        bounds[length] = np.quantile(known @ axes[length][:, 0], np.linspace(0, 1, BANDS + 1)[1:-1])
    shared = spark.sparkContext.broadcast((axes, bounds))
    # Unit vectors with this cosine are at most so far apart, and so are their places on an axis.
    reach = float(np.sqrt(max(0.0, 2 - 2 * threshold))) + ROUNDING
    size = max(TILE // 4, min(TILE, TILE * WIDE // max(lengths, default=1)))
    parts = max(1, -(-total // (size * BANDS)))
    merge = max(1, size * BANDS // total)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Number each vector's band, and the first and last band in its reach."""
        all_axes, all_bounds = shared.value
        for batch in batches:
            for length in set(batch["length"].to_pylist()):
                own = batch.filter(pa.compute.equal(batch["length"], length))
                at = unit_rows(own["vector"]) @ all_axes[length][:, 0]
                bands = [np.searchsorted(all_bounds[length], at + d) // merge for d in (0, -reach, reach)]
                arrays = [own["first"], own["length"], *(pa.array(b, pa.int32()) for b in bands)]
                yield pa.RecordBatch.from_arrays(arrays, ["first", "length", "band", "low", "high"])

    placed = distinct.select("vector", "length", "first").mapInArrow(
        place, "first long, length int, band int, low int, high int"
    )
    tiles = distinct.join(placed.drop("length"), "first").withColumn(
        "tile", F.col("band") * parts + F.pmod(F.xxhash64("first"), F.lit(parts)).cast("int")
    )
    reached = tiles.groupBy("length", "band").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    met = (
        tiles.drop("low", "high")
        .join(reached, ["length", "band"])
        .withColumn("other", F.explode(F.sequence(F.col("low") * parts, (F.col("high") + 1) * parts - 1)))
        .select(
            "length", F.least("tile", "other").alias("a"), F.greatest("tile", "other").alias("b"),
            "tile", "first", "copies", "vector",
        )
    )

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        tile = table["tile"].to_numpy()
        units = unit_rows(table["vector"].combine_chunks())
        ids, copies = table["first"].to_numpy(), table["copies"].to_numpy()
        left, right = np.flatnonzero(tile == tile.min()), np.flatnonzero(tile == tile.max())
        one = table["a"][0] == table["b"][0]
        if not one and tile.min() == tile.max():
            left = left[:0]
        links, every = np.zeros(len(ids)), np.arange(len(ids))
        root = every
        # Pairs are counted as they come: in a large group there are too many to keep.
        for p, q in near_pairs(units[left], units[right], shared.value[0][units.shape[1]], threshold):
            p, q = left[p], right[q]
            if one:
                p, q = p[p < q], q[p < q]
            links += np.bincount(p, copies[q], len(ids)) + np.bincount(q, copies[p], len(ids))
            apart = root[p] != root[q]
            if apart.any():
                root = roots(len(ids), np.concatenate((every, p[apart])), np.concatenate((root, q[apart])))
        linked = np.flatnonzero(links)
        return pa.table({"first": ids[linked], "links": links[linked].astype(np.int64), "root": ids[root[linked]]})

    found = checkpointed(met.groupBy("length", "a", "b").applyInArrow(compare, "first long, links long, root long"))
    components = connected_components(found.select("first", "root"))
    groups = (
        distinct.join(found.groupBy("first").agg(F.sum("links").alias("links")), "first", "left")
        .join(components, F.col("first") == F.col("node"), "left")
        .select(
            F.xxhash64("vector").alias("hash"),
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first").alias("component_id"),
        )
    )
    known = rows.withColumn("vector", F.when(usable(F.col("vector")), F.col("vector")))
    # Spark sorts by the hash then, and needn't compare vectors component by component.
    linked = known.withColumn("hash", F.xxhash64("vector")).join(groups, ["hash", "vector"], "left")
    component = F.coalesce("component_id", "vec_id")
    return linked.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Which embeddings are near-duplicates, and which of each group stays."""
    return link_embeddings(spark.read.parquet(f"{folder}/embeddings.parquet"))
