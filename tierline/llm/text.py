"""Text helpers shared by the corpus operators: words, ASCII case and Arrow text buffers.

A *word* is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  Those six are single bytes in UTF-8, so words
can be found on the bytes of a whole Arrow column at once.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.session import shared_folder

WORD = r"[^\x20\x09-\x0D]+"

#: Bytes of text handled at once by the vectorised operators; a longer text is handled alone.
SLICE_BYTES = 1_000_000

#: Bytes that a Memo's keys may take before it starts afresh.
REMEMBERED_BYTES = 20 << 20
#: Bytes that Python needs for a remembered text and its result, besides the text itself.
ENTRY_BYTES = 200


class Memo(dict):
    """Remembers a function's results for texts, up to a number of bytes; the rest is worked out again."""

    def __init__(self, function: Callable) -> None:
        super().__init__()
        self.function = function
        self.held = 0

    def __missing__(self, key: bytes):
        if self.held >= REMEMBERED_BYTES:
            self.clear()
            self.held = 0
        self.held += len(key) + ENTRY_BYTES
        self[key] = result = self.function(key)
        return result


_state: dict[tuple, object] = {}


def worker_state(build: Callable, source: str | bytes):
    """``build(source)``, kept for the next batches of a worker process.

    Only the latest one is kept: a worker lives on from stage to stage, and
    what earlier operators remembered would add up.
    """
    key = build, source
    if key not in _state:
        _state.clear()
        _state[key] = build(source)
    return _state[key]


def free_name(df: DataFrame, name: str) -> str:
    """A column name that a table doesn't have yet, whatever the case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; null counts as empty.

    A text of single-byte characters takes Spark's fast path.
    """
    text = F.coalesce(text, F.lit(""))
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


#: Whether Spark deletes a query's shuffle files once it has ended.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute a table once and keep it in the shared checkpoint folder.

    The shuffle files that led to it aren't needed any more, so Spark is told
    to delete them.  Checkpoints no longer used go once the JVM of its driver
    notices, which may take half an hour unless asked to look.
    """
    spark = df.sparkSession
    shared_folder(spark)
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        # The setting holds for tables made under it.
        kept = df.select("*").checkpoint()
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)
    del df
    spark.sparkContext._jvm.System.gc()
    return kept


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into slices of about SLICE_BYTES.

    Yields the first row of the slice, its UTF-8 bytes and the rows' offsets
    in them; nulls have length zero.
    """
    column = column.cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words in a slice, and each row's first word (with a final total)."""
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    starts[first] = inside[first]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    last = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    ends[last] = inside[last]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


#: Odd base of the polynomial hashes; its inverse modulo 2^64 undoes a shift.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
POWERS_BITS = 20


@cache
def powers(base: int) -> np.ndarray:
    """The first powers of a base modulo 2^64."""
    factors = np.full(1 << POWERS_BITS, base, np.uint64)
    factors[0] = 1
    return factors.cumprod(dtype=np.uint64)


def power(base: int, exponents: np.ndarray) -> np.ndarray:
    """base ** exponents modulo 2^64."""
    if not len(exponents) or exponents.max() < 1 << POWERS_BITS:
        return powers(base)[exponents]
    low = powers(base)[exponents & (1 << POWERS_BITS) - 1]
    return low * powers(pow(base, 1 << POWERS_BITS, 1 << 64))[exponents >> POWERS_BITS]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread each value's bits over the whole 64."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


MIXED_BYTES = mixed(np.arange(1, 257, dtype=np.uint64))


def polynomial_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp hashes of many stretches of one sequence, from its running polynomial sum."""
    if symbols.dtype == np.uint8:
        symbols = MIXED_BYTES[symbols]
    else:
        symbols = mixed(symbols.astype(np.uint64) + np.uint64(1))
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * power(BASE, np.arange(len(symbols))), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * power(INVERSE, starts) + (ends - starts).astype(np.uint64))
