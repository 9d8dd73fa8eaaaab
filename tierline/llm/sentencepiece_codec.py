"""SentencePiece encoding and decoding of documents over a relational lattice.

A text is cut before each run of spaces, as no piece of the vocabulary has a
space behind another character.  The units that make up most of a corpus are
encoded once, in Spark: their substrings are joined to the piece table, the
matches are grouped by unit, and a fold picks the pieces.  The vocabulary ranks
merges instead of weighing whole paths, so the fold takes the best-ranked match
whose two halves stand side by side, again and again.  Documents are then
written from that dictionary; a unit that it lacks is encoded by the same rule
when it is met.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.text import BASE, ENTRY_BYTES, SLICE_BYTES, worker_state

SPACE = "▁"
UNIT = re.compile(f"{SPACE}+[^{SPACE}]*")
#: Share of a corpus, in bytes, from which a unit enters the dictionary; there are at most 1 / share of them.
DICTIONARY_SHARE = 1e-4
#: Longest unit of the dictionary: its cuts are the bits of a long.
DICTIONARY_CHARS = 60
#: Longest unit that is merged together with others, one merge of each at a time.
SHORT_UNIT = 100
#: Bytes that remembered units may take in a worker; then only those in use stay.
REMEMBERED_BYTES = 48 << 20
#: Ids that are decoded at once; a longer text is decoded alone.
DECODED_IDS = 1 << 20
#: Bits of a slot number in the table of merges, which is mostly empty.
SLOT_BITS = 20
#: Rank of neighbours that never merge.
NEVER = (1 << 31) - 1


@dataclass(frozen=True)
class Vocabulary:
    """A byte-fallback merge vocabulary: id and rank of each piece, lower ranks merging first, and the first byte's id."""

    pieces: dict[str, int]
    ranks: dict[str, float]
    first_byte: int
    size: int

    @property
    def longest(self) -> int:
        return max(map(len, self.pieces))


def read_vocabulary(model: bytes) -> Vocabulary:
    """Read a model file's pieces; control and unknown pieces never come from a text."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = range(processor.get_piece_size())
    special = {i for i in ids if processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i)}
    pieces = {processor.id_to_piece(i): i for i in ids if i not in special}
    ranks = {piece: -processor.get_score(i) for piece, i in pieces.items()}
    return Vocabulary(pieces, ranks, processor.piece_to_id("<0x00>"), len(ids))


def spelled(vocabulary: Vocabulary, piece: str) -> list[int]:
    """Ids of a piece, or of the bytes of a character that the vocabulary lacks."""
    if piece in vocabulary.pieces:
        return [vocabulary.pieces[piece]]
    return [vocabulary.first_byte + b for b in piece.encode()]


def merge_long(ranks: dict[str, float], parts: list[str]) -> list[str]:
    """Merge the best-ranked neighbours, the leftmost of equals, until none are a piece."""
    after = [*range(1, len(parts)), -1]
    before = list(range(-1, len(parts) - 1))
    queue: list[tuple[float, int, str]] = []

    def offer(left: int) -> None:
        if left >= 0 and after[left] >= 0 and (merged := parts[left] + parts[after[left]]) in ranks:
            heapq.heappush(queue, (ranks[merged], left, merged))

    for i in range(len(parts)):
        offer(i)
    while queue:
        _, left, merged = heapq.heappop(queue)
        right = after[left]
        if right < 0 or not parts[left] or parts[left] + parts[right] != merged:
            continue
        parts[left], parts[right] = merged, ""
        after[left] = after[right]
        if after[left] >= 0:
            before[after[left]] = left
        offer(before[left])
        offer(left)
    return [part for part in parts if part]


def packed(vocabulary: Vocabulary, pieces: list[str]) -> bytes:
    """Ids of pieces as packed 32-bit integers."""
    return array("i", [i for piece in pieces for i in spelled(vocabulary, piece)]).tobytes()


def slots(keys: np.ndarray) -> np.ndarray:
    """Where to look for a pair of symbols first; a slot taken by another pair means a search."""
    return (keys.astype(np.uint64) * np.uint64(BASE)) >> np.uint64(64 - SLOT_BITS)


class Merges:
    """The merges of a vocabulary as arrays, applied to many short units at once.

    A symbol is the id of a piece, or the code point of a character that the
    vocabulary lacks, counted from the vocabulary's size.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        pieces, size = vocabulary.pieces, vocabulary.size
        self.vocabulary = vocabulary
        self.symbols = np.arange(size, size + 0x110000)
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        by_rank = sorted(pieces, key=vocabulary.ranks.__getitem__)
        self.merged = np.array([pieces[piece] for piece in by_rank])
        ranks = {}
        for rank, piece in enumerate(by_rank):
            for cut in range(1, len(piece)):
                halves = [pieces.get(h, size + ord(h) if len(h) == 1 else None) for h in (piece[:cut], piece[cut:])]
                if None not in halves:
                    ranks[halves[0] << 32 | halves[1]] = rank
        # The last key is above all others, so that every search ends inside the table.
        self.keys = np.array([*sorted(ranks), np.iinfo(np.int64).max])
        self.ranks = np.array([*map(ranks.get, self.keys[:-1].tolist()), NEVER])
        self.places = np.full(1 << SLOT_BITS, len(ranks), np.int32)
        self.places[slots(self.keys[:-1])] = np.arange(len(ranks))

    def rank(self, symbols: np.ndarray, unit: np.ndarray, left: np.ndarray) -> np.ndarray:
        """Rank of merging the symbols at ``left`` with their right neighbours in the same unit."""
        right = np.minimum(left + 1, len(symbols) - 1)
        key = symbols[left] << 32 | symbols[right]
        at = self.places[slots(key)]
        taken = np.flatnonzero((self.keys[at] != key) & (self.ranks[at] < NEVER))
        at[taken] = np.searchsorted(self.keys, key[taken])
        return np.where((self.keys[at] == key) & (unit[left] == unit[right]) & (left < right), self.ranks[at], NEVER)

    def encode(self, units: list[str]) -> list[bytes]:
        """Packed ids of each unit; every round makes the best merge of each unit that has one."""
        symbols = self.symbols[np.frombuffer("".join(units).encode("utf-32-le"), np.uint32)]
        unit = np.repeat(np.arange(len(units)), [len(u) for u in units])
        ranks = self.rank(symbols, unit, np.arange(len(symbols)))
        done = []
        while len(symbols):
            starts = np.flatnonzero(np.diff(unit, prepend=-1))
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), starts)
            merges = best >> 32 < NEVER
            keep = np.repeat(merges, np.diff(starts, append=len(symbols)))
            done.append((unit[~keep], symbols[~keep]))
            left = best[merges] & 0xFFFFFFFF
            symbols[left] = self.merged[ranks[left]]
            keep[left + 1] = False
            left = np.cumsum(keep)[left] - 1
            symbols, unit, ranks = symbols[keep], unit[keep], ranks[keep]
            for changed in (left, left[left > 0] - 1):
                ranks[changed] = self.rank(symbols, unit, changed)
        return self._packed(len(units), done)

    def _packed(self, n_units: int, done: list[tuple[np.ndarray, np.ndarray]]) -> list[bytes]:
        """Put finished symbols back in the order of their units and spell unknown characters as bytes."""
        if not done:
            return []
        unit, symbols = map(np.concatenate, zip(*done))
        order = np.argsort(unit, kind="stable")
        unit, symbols = unit[order], symbols[order]
        ids, size = symbols.astype("<i4").tobytes(), self.vocabulary.size
        bounds = (4 * np.searchsorted(unit, np.arange(n_units + 1))).tolist()
        encoded = [ids[a:b] for a, b in zip(bounds, bounds[1:])]
        for i in np.unique(unit[symbols >= size]).tolist():
            spelling = np.frombuffer(encoded[i], "<i4").tolist()
            known = ([s] if s < size else spelled(self.vocabulary, chr(s - size)) for s in spelling)
            encoded[i] = array("i", [s for part in known for s in part]).tobytes()
        return encoded


class Encoder:
    """Encodes texts unit by unit and remembers units, up to a number of bytes, for later texts.

    Every unit starts with a space, so a unit is known by what follows that space.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.merges = Merges(vocabulary)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.held = 0

    def learn(self, words: list[str]) -> None:
        short = [w for w in words if len(w) < SHORT_UNIT]
        self.known.update(zip(short, self.merges.encode([SPACE + w for w in short])))
        for word in words:
            if len(word) >= SHORT_UNIT:
                self.known[word] = packed(self.vocabulary, merge_long(self.vocabulary.ranks, list(SPACE + word)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        words, ends = [], []
        for text in texts:
            words += cut(text)
            ends.append(len(words))
        ids = list(map(self.known.get, words))
        gaps = [i for i, known in enumerate(ids) if known is None]
        new = {words[i] for i in gaps}
        self.known.update((word, self.older[word]) for word in new if word in self.older)
        self.learn(list(new.difference(self.older)))
        for i in gaps:
            ids[i] = self.known[words[i]]
        # A character takes up to four bytes, as does an id.
        self.held += sum(ENTRY_BYTES + 4 * len(word) + len(self.known[word]) for word in new)
        if self.held > REMEMBERED_BYTES // 2:
            self.older, self.known, self.held = self.known, {}, 0
        return [b"".join(ids[start:end]) for start, end in zip([0, *ends], ends)]


def cut(text: str) -> list[str]:
    """Units of a text, each without its first space; the text gets a space in front."""
    if not text:
        return []
    text = text.replace(SPACE, " ")
    if "  " not in text and text[0] != " " and text[-1] != " ":
        return text.split(" ")
    return [unit[1:] for unit in UNIT.findall(SPACE + text.replace(" ", SPACE))]


def frequent_units(docs: DataFrame, text_col: str, share: float = DICTIONARY_SHARE) -> DataFrame:
    """Words with the space before them that make up at least a share of all text."""
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    counted = docs.select(F.explode(F.split(text_col, " ")).alias("word")).groupBy("word").count()
    frequent = counted.where(F.col("count") * (F.octet_length("word") + 1) >= share * total)
    return frequent.select(F.concat(F.lit(SPACE), "word").alias("unit"))


def encode_units(units: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Pieces of each distinct unit of up to 60 characters, as (unit, pieces).

    Substrings up to the longest piece meet the piece table in a join.  The
    fold starts with a cut around each character and takes out one cut at a
    time: that inside the best-ranked match with cuts at both ends and one
    between.
    """
    spark = units.sparkSession
    table = spark.createDataFrame(list(vocabulary.ranks.items()), "piece string, rank double")
    size = F.length("unit")
    spans = (
        units.where(size <= DICTIONARY_CHARS)
        .select("unit", F.explode(F.sequence(F.lit(0), size - 1)).alias("start"))
        .select("*", F.explode(F.sequence(F.lit(1), F.least(F.lit(vocabulary.longest), size - F.col("start")))).alias("n"))
        .withColumn("piece", F.substring("unit", F.col("start") + 1, F.col("n")))
    )
    # The piece table has the size of the vocabulary, whatever the corpus.
    edges = spans.join(F.broadcast(table), "piece", "left").where("rank IS NOT NULL OR n = 1")

    def bit(position: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), position)

    def fits(cuts: Column, edge: Column) -> Column:
        ends = bit(edge["start"]).bitwiseOR(bit(edge["end"]))
        inside = bit(edge["end"]) - bit(edge["start"] + 1)
        return (cuts.bitwiseAND(ends) == ends) & (F.bit_count(cuts.bitwiseAND(inside)) == 1)

    def merge(cuts: Column, _: Column) -> Column:
        merged = F.transform(
            F.filter("edges", lambda e: fits(cuts, e)),
            lambda e: cuts.bitwiseAND(F.bitwise_not(bit(e["end"]) - bit(e["start"] + 1))),
        )
        return F.coalesce(F.get(merged, F.lit(0)), cuts)

    edge = F.struct("rank", "start", (F.col("start") + F.col("n")).alias("end"))
    lattice = edges.groupBy("unit").agg(F.array_sort(F.collect_list(F.when(F.col("n") > 1, edge))).alias("edges"))
    all_cuts = bit(size + 1) - 1
    steps = F.sequence(F.lit(1), size)
    folded = lattice.withColumn("cuts", F.aggregate(steps, all_cuts, merge))
    places = F.filter(F.sequence(F.lit(0), size), lambda i: F.col("cuts").bitwiseAND(bit(i)) != 0)
    return folded.withColumn("places", places).select(
        "unit",
        F.transform(
            F.slice("places", F.lit(1), F.size("places") - 1),
            lambda start, i: F.substring(F.col("unit"), start + 1, F.get("places", i + 1) - start),
        ).alias("pieces"),
    )


def read_encoder(model: bytes) -> Encoder:
    """An encoder for the content of a model file."""
    return Encoder(read_vocabulary(model))


def text_groups(texts: pa.Array) -> Iterator[list[str]]:
    """Cut a column into groups of about SLICE_BYTES characters; a null counts as empty."""
    group, size = [], 0
    for text in texts:
        group.append(text.as_py() or "")
        size += len(group[-1])
        if size >= SLICE_BYTES:
            yield group
            group, size = [], 0
    yield group


def encode_documents(
    docs: DataFrame, model: bytes, text_col: str = "text", decoded_col: str | None = None
) -> DataFrame:
    """Add ``piece_ids``, the vocabulary ids of each whole text.

    ``decoded_col``, if given, gets the text that the ids decode to.

    ``model`` is the content of the model file.  A null or empty text has no
    pieces; an existing column ``piece_ids`` is replaced.
    """
    vocabulary = read_vocabulary(model)
    known = encode_units(frequent_units(docs, text_col), vocabulary).collect()
    dictionary = {row["unit"][1:]: packed(vocabulary, row["pieces"]) for row in known}
    shared = docs.sparkSession.sparkContext.broadcast((model, dictionary))

    @F.arrow_udf("piece_ids array<int>, decoded string")
    def encode(texts: pa.Array) -> pa.Array:
        content, common = shared.value
        encoder = worker_state(read_encoder, content)
        encoder.known.update(common)
        groups, sizes = [], [0]
        for group in text_groups(texts):
            encoded = encoder.encode(group)
            sizes += [len(ids) // 4 for ids in encoded]
            groups.append(b"".join(encoded))
        numbers = np.frombuffer(b"".join(groups), "<i4")
        del groups
        ids = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(numbers))
        back = decoded_texts(ids, encoder.vocabulary) if decoded_col else pa.nulls(len(ids), pa.string())
        return pa.StructArray.from_arrays([ids, back], names=["piece_ids", "decoded"])

    # Else Spark would encode again for each use of the ids.
    encoded = encode.asNondeterministic()(text_col)
    new = {"piece_ids": "piece_ids"} | ({decoded_col: "decoded"} if decoded_col else {})
    rows = docs.select(F.struct(*(c for c in docs.columns if c not in new)).alias("row"), encoded.alias("encoded"))
    return rows.select("row.*", *(F.col(f"encoded.{field}").alias(name) for name, field in new.items()))


def joinable(ids: pa.ListArray, spelling: pa.Array) -> pa.ListArray:
    """Spellings of each row's ids; a null row has none."""
    sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
    offsets = pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32())
    return pa.ListArray.from_arrays(offsets, spelling.take(ids.flatten()))


def decoded_slices(ids: pa.ListArray, spelling: pa.Array) -> Iterator[pa.Array]:
    """The text of each row's ids, for some rows after another."""
    sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
    ends = np.concatenate(([0], np.cumsum(sizes)))
    row = 0
    while row < len(ids):
        end = max(row + 1, int(np.searchsorted(ends, ends[row] + DECODED_IDS, "right")) - 1)
        joined = pc.binary_join(joinable(ids[row:end], spelling), b"")
        try:
            text = joined.cast(pa.string())
        except pa.ArrowInvalid:  # ids that no text has, such as half a character
            text = pa.array([t.decode(errors="replace") for t in joined.to_pylist()], pa.string())
        yield pc.utf8_slice_codeunits(text, 1)
        row = end


def decoded_texts(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    """The text of each row's ids."""
    spelling = [b""] * vocabulary.size
    for piece, i in vocabulary.pieces.items():
        spelling[i] = piece.replace(SPACE, " ").encode()
    spelling[vocabulary.first_byte : vocabulary.first_byte + 256] = [bytes([b]) for b in range(256)]
    return pa.concat_arrays([pa.array([], pa.string()), *decoded_slices(ids, pa.array(spelling))])


def decode_documents(docs: DataFrame, model: bytes, ids_col: str = "piece_ids") -> DataFrame:
    """Add ``decoded``, the text that piece ids stand for; null ids give an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return decoded_texts(ids, worker_state(read_vocabulary, shared.value))

    return docs.withColumn("decoded", decode(ids_col))


def read_model(name: str) -> bytes:
    """Content of a file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_pieces(spark: SparkSession, folder: str, model: str = "piece_bpe_32k.model") -> DataFrame:
    """Vocabulary ids of every document, and whether they decode to its text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    decoded = encode_documents(docs, read_model(model), decoded_col="decoded")
    same = F.col("decoded") == F.translate(F.coalesce("text", F.lit("")), SPACE, " ")
    return decoded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", same.alias("restored"))
