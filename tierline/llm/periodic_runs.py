"""Stretches of words that repeat themselves over and over, and texts without the repeats.

Generated text often gets stuck in a loop, and scraped text holds menus and
tables of one phrase.  Such a *run* is a stretch of words with a period: words
that far apart are the same, and the stretch can't be longer on either side.

Runs are found by reading the words one by one.  The suffix automaton of a
stretch holds all its sequences of words in a tree, where the sequences that end
at a word lie on one path up to the root.  Each word read *recolours* its path:
every place on it now ended here last.  The colours found on the way tell where
its sequences ended before.  A path segment that ended ``period`` words earlier
and reaches down to sequences at least that long shows two equal neighbours, a
square; the longest such sequence shows how far back the same period holds.

Recolouring is the access step of a link-cut tree.  The tree is complete before
the first word is read, so its segments are kept as stacks along heavy chains,
of which every path crosses few.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Runs that hold fewer repetitions or words are ordinary language.
LEAST_REPETITIONS = 4
LEAST_WORDS = 6

RUNS_TYPE = "array<struct<start: bigint, length: bigint, period: bigint>>"


class SuffixPaths:
    """The tree of all word sequences of a stretch, with the last end of each path segment."""

    def __init__(self, words: list[int]) -> None:
        follow: list[dict[int, int]] = [{}]
        self.parent, self.length, self.ends = [-1], [0], []
        parent, length = self.parent, self.length
        last = 0
        for word in words:
            new = len(length)
            length.append(length[last] + 1)
            follow.append({})
            parent.append(0)
            at = last
            while at >= 0 and word not in follow[at]:
                follow[at][word] = new
                at = parent[at]
            if at >= 0:
                known = follow[at][word]
                if length[known] > length[at] + 1:
                    # The known place stands for longer sequences too: the shorter ones get their own.
                    shorter = len(length)
                    length.append(length[at] + 1)
                    follow.append(follow[known].copy())
                    parent.append(parent[known])
                    while at >= 0 and follow[at].get(word) == known:
                        follow[at][word] = shorter
                        at = parent[at]
                    parent[known] = known = shorter
                parent[new] = known
            last = new
            self.ends.append(new)
        self.heads = self._chains()
        self.segments: list[list[tuple[int, int]]] = [[] for _ in length]

    def _chains(self) -> list[int]:
        """The top of each place's heavy chain, which goes on to the child with most places below."""
        order = sorted(range(1, len(self.length)), key=self.length.__getitem__)
        below, heavy = [1] * len(self.length), [0] * len(self.length)
        for at in reversed(order):
            up = self.parent[at]
            below[up] += below[at]
            if not heavy[up] or below[at] > below[heavy[up]]:
                heavy[up] = at
        heads = list(range(len(self.length)))
        for at in order:
            if heavy[self.parent[at]] == at:
                heads[at] = heads[self.parent[at]]
        return heads

    def recolour(self, end: int) -> Iterator[tuple[int, int]]:
        """Let all sequences that end at a word have ended there last.

        Yields (length, earlier end) of the path's segments before that,
        longest sequences first: the longest that also ended there.
        """
        at = self.ends[end]
        while at >= 0:
            top, size = self.heads[at], self.length[at]
            stack = self.segments[top]
            passed = []
            while stack and stack[-1][0] <= size:
                passed.append(stack.pop())
            if stack and (not passed or passed[-1][0] < size):
                yield size, stack[-1][1]
            yield from reversed(passed)
            stack.append((size, end))
            at = self.parent[top]


def stretch_runs(words: list[int], repetitions: int, least: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in a stretch, by start and period."""
    paths = SuffixPaths(words)
    found: dict[tuple[int, int], int] = {}
    for end in range(len(words)):
        size, before = 0, -1
        for shorter, later in paths.recolour(end):
            if later == before:
                continue
            # A period is the smallest one if its sequence didn't end anywhere later.
            period = end - before
            if shorter < period and (repetitions - 1) * period <= size:
                found[before - size + 1, period] = end
            size, before = shorter, later
        period = end - before
        if before >= 0 and (repetitions - 1) * period <= size:
            found[before - size + 1, period] = end
    runs = ((start, end + 1 - start, period) for (start, period), end in found.items())
    return sorted((start, length, period) for start, length, period in runs if length >= least)


def candidate_stretches(words: np.ndarray, repetitions: int, least: int) -> Iterator[tuple[int, int]]:
    """Stretches that may hold a run: each of their words occurs often enough inside.

    Every word of a run occurs in it at least ``repetitions`` times, so words
    that are rarer in a stretch cut it.
    """
    often = np.bincount(words)[words] >= repetitions
    edges = np.flatnonzero(np.diff(np.concatenate(([False], often, [False]))))
    long = np.flatnonzero(edges[1::2] - edges[::2] >= least)
    waiting = list(zip(edges[::2][long].tolist(), edges[1::2][long].tolist()))[::-1]
    while waiting:
        start, end = waiting.pop()
        inside = words[start:end].tolist()
        counts = Counter(inside)
        if min(counts.values()) >= repetitions:
            yield start, end
            continue
        cuts = [start - 1, *(start + i for i, word in enumerate(inside) if counts[word] < repetitions), end]
        waiting += [(a + 1, b) for a, b in zip(cuts, cuts[1:]) if b - a - 1 >= least][::-1]


def text_runs(words: list[bytes], repetitions: int, least: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in a text's words, by start and period."""
    numbers: dict[bytes, int] = {}
    codes = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
    if len(codes) < least:
        return []
    return [
        (start + at, length, period)
        for start, end in candidate_stretches(codes, repetitions, least)
        for at, length, period in stretch_runs(codes[start:end].tolist(), repetitions, least)
    ]


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words, joined by one space, with only the first period of each run."""
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(keep).tolist()]
    return b" ".join(words)


def find_runs(
    docs: DataFrame,
    text_col: str = "text",
    repetitions: int = LEAST_REPETITIONS,
    least: int = LEAST_WORDS,
) -> DataFrame:
    """Add ``runs``, the text's periodic runs, and ``collapsed``, its words without their repeats.

    A run is a stretch of words with a smallest period, of at least ``least``
    words and ``repetitions`` periods, that no neighbouring word extends.
    ``runs`` has start (a word's number from 0), length and period, by start
    and period.  ``collapsed`` leaves out what follows a run's first period and
    joins the other words by one space.  Null and empty texts have no runs and
    an empty ``collapsed``; equal rows get equal results, an empty table stays
    empty, and existing columns of those names are replaced.  Memory grows with
    the longest text only.
    """
    if repetitions < 2:
        raise ValueError("a run repeats at least once")

    @F.arrow_udf(f"runs {RUNS_TYPE}, collapsed string")
    def read(texts: pa.Array) -> pa.Array:
        found, kept = [], []
        for text in texts:
            words = text.as_buffer().to_pybytes().split() if text.is_valid else []
            runs = text_runs(words, repetitions, least)
            found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
            kept.append(without_repeats(words, runs))
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        return pa.StructArray.from_arrays(
            [pa.array(found, kind), pa.array(kept, pa.binary()).cast(pa.string())], names=["runs", "collapsed"]
        )

    others = [c for c in docs.columns if c.lower() not in ("runs", "collapsed")]
    marked = docs.select(F.struct(*others).alias("row"), read(text_col).alias("read"))
    return marked.select("row.*", "read.*")


def most_repeated(runs: Column) -> Column:
    """The run with most periods, exactly compared; of equal ones the first, then that with the smallest period."""

    def better(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    return F.aggregate(runs, F.get(runs, F.lit(0)), better)


def run_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How often and where each text repeats itself, with digests of all runs and of the text without repeats."""
    best = most_repeated(F.col("runs"))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    text = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    found = find_runs(docs.select(id_col, text_col), text_col)
    return found.withColumn("best", best).select(
        id_col,
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(text.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
