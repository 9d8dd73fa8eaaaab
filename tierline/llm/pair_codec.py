"""Byte pair encoding and decoding, with shared word beginnings encoded once.

Texts are cut into pieces (words with the space before them, numbers, signs,
white space), and each distinct piece is encoded once.  Sorted, the pieces are
their trie in depth-first order: going from one to the next means going up to
the beginning that both share and down again.

For every place on the way down one *last token* is kept: the token that ends
the encoding of the text so far.  It is the only vocabulary entry ending there
that may follow the last token of the place where it starts, and it stays the
same whatever comes later.  So a shared beginning is encoded once for all
pieces below it, and a piece's tokens are read off backwards.

Encoded texts are binary columns of little-endian 32-bit ids, the usual form of
token files.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.text import ENTRY_BYTES, worker_state
from tierline.llm.token_counts import printable_bytes

#: How byte-level vocabularies cut texts into pieces.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters of text whose pieces are held at once; only a piece of its own may be longer.
CHUNK = 1 << 19
#: Ids that are decoded at once.
DECODED_IDS = 1 << 20
#: Bytes that remembered pieces may take in a worker; then only those in use stay.
REMEMBERED_BYTES = 64 << 20
#: Pairs of tokens whose neighbourhood is remembered.
REMEMBERED_PAIRS = 200_000


def token_bytes(spec: dict) -> dict[int, bytes]:
    """The bytes of every token that merges make, by id."""
    code = printable_bytes()
    added = {t["content"] for t in spec["added_tokens"]}
    return {i: bytes(map(code.__getitem__, name)) for name, i in spec["model"]["vocab"].items() if name not in added}


class PairVocabulary:
    """A byte-level merge vocabulary, read from the text of its tokenizer file."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        names = spec["model"]["vocab"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = token_bytes(spec)
        self.ids = {token: i for i, token in self.tokens.items()}
        self.begins = {token[:i] for token in self.ids for i in range(1, len(token) + 1)}
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        pairs = [(names[a], names[b]) for a, b in merges]
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.parts = {names[a + b]: pair for (a, b), pair in zip(merges, pairs)}
        self.never = len(pairs)
        self.beside: dict[tuple[int, int], bool] = {}
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        self.packed = {i: i.to_bytes(4, "little") for i in [*self.tokens, *self.added.values()]}
        self.texts = token_texts(definition)
        self.codes: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        self.held = 0

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The pieces that end (side 1) or begin (side 0) a token while it forms.

        Smallest first, each with the rank of the merge that it goes into.
        """
        pieces, until = [], self.never
        while True:
            pieces.append((token, until))
            pair = self.parts.get(token)
            if pair is None:
                return pieces[::-1]
            until, token = self.ranks[pair], pair[side]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge joins anything across the border of two neighbouring tokens."""
        lefts, rights = iter(self.edge(left, 1)), iter(self.edge(right, 0))
        (a, a_until), (b, b_until) = next(lefts), next(rights)
        while True:
            rank = self.ranks.get((a, b), self.never)
            # Of equal merges, the leftmost comes first.
            if rank < a_until and rank <= b_until and rank < self.never:
                return False
            if a_until == b_until == self.never:
                return True
            if a_until <= b_until:
                a, a_until = next(lefts)
            else:
                b, b_until = next(rights)

    def may_follow(self, pair: tuple[int, int]) -> bool:
        """Work out whether two tokens may be neighbours, and remember it."""
        if len(self.beside) >= REMEMBERED_PAIRS:
            self.beside.clear()
        self.beside[pair] = apart = self.stay_apart(*pair)
        return apart

    def encode_pieces(self, pieces: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Each distinct piece with its ids, walking down the trie of all pieces."""
        ids, begins, beside = self.ids, self.begins, self.beside
        path = b""
        last: list[int] = [-1]
        # The earliest start from which a vocabulary entry may still run on.
        reach = [0]
        for word, piece in sorted((p.encode(), p) for p in pieces):
            if piece in self.added:
                yield piece, self.packed[self.added[piece]]
                continue
            shared = 0
            for a, b in zip(path, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :], reach[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                start = reach[-1]
                while (text := word[start:end]) not in begins:
                    start += 1
                reach.append(start)
                while True:
                    token = ids.get(text)
                    if token is not None:
                        pair = last[start], token
                        if not start or (beside[pair] if pair in beside else self.may_follow(pair)):
                            break
                    start += 1
                    text = word[start:end]
                last.append(token)
            path = word
            found, end = [], len(word)
            while end:
                found.append(self.packed[last[end]])
                end -= len(self.tokens[last[end]])
            yield piece, b"".join(found[::-1])

    def remember(self, pieces: set[str]) -> None:
        """Encode the pieces that aren't remembered; all of them are afterwards."""
        if self.held > REMEMBERED_BYTES / 2:
            self.earlier, self.codes, self.held = self.codes, {}, 0
        missing = pieces - self.codes.keys()
        known = {piece: self.earlier[piece] for piece in missing & self.earlier.keys()}
        for piece, ids in [*known.items(), *self.encode_pieces(missing - known.keys())]:
            self.codes[piece] = ids
            self.held += len(piece) + len(ids) + ENTRY_BYTES

    def cut(self, text: str) -> Iterator[list[str]]:
        """A text's pieces, in lists that cover about CHUNK characters."""
        for part in self.special.split(text) if self.special else [text]:
            if part in self.added:
                yield [part]
                continue
            # No piece runs on from another character into a space.
            bounds = [0]
            while len(part) - bounds[-1] > CHUNK:
                at = part.find(" ", bounds[-1] + CHUNK)
                while at > 0 and part[at - 1].isspace():
                    at = part.find(" ", at + 1)
                if at < 0:
                    break
                bounds.append(at)
            for start, end in pairwise([*bounds, len(part)]):
                yield PIECES.findall(part[start:end])

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each whole text; pieces of several texts are encoded together."""
        waiting: list[list[str]] = []
        size = 0
        for text in texts:
            if size + len(text) > CHUNK and waiting:
                yield from self._joined(waiting)
                waiting, size = [], 0
            if len(text) > CHUNK:
                yield b"".join(ids for pieces in self.cut(text) for ids in self._joined([pieces]))
            else:
                waiting.append([piece for pieces in self.cut(text) for piece in pieces])
                size += len(text)
        yield from self._joined(waiting)

    def _joined(self, texts: list[list[str]]) -> Iterator[bytes]:
        self.remember(set().union(*texts))
        for pieces in texts:
            yield b"".join(map(self.codes.__getitem__, pieces))


def token_texts(definition: str) -> pa.Array:
    """The bytes of every token, by id."""
    spec = json.loads(definition)
    texts = token_bytes(spec) | {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    return pa.array([texts.get(i, b"") for i in range(max(texts) + 1)], pa.large_binary())


def decode(ids: bytes, tokens: pa.Array) -> str:
    """The text of packed ids; bytes that aren't UTF-8 become U+FFFD."""
    numbers = np.frombuffer(ids, "<u4")
    parts = (tokens.take(pa.array(numbers[at : at + DECODED_IDS])) for at in range(0, len(numbers), DECODED_IDS))
    # Side by side in memory, the tokens are the text.
    return b"".join(part.buffers()[2].to_pybytes() for part in parts).decode(errors="replace")


def encode_texts(
    docs: DataFrame, definition: str, text_col: str = "text", ids_col: str = "ids", decoded_col: str | None = None
) -> DataFrame:
    """Add each whole text's ids as packed 32-bit numbers, without any added begin or end.

    ``definition`` is the text of a byte-level tokenizer file; its size doesn't
    depend on the data.  The strings of its added tokens inside a text get
    those tokens' ids.  Null and empty texts have no ids; repeated rows are
    encoded alike, an empty table stays empty, and an existing column of that
    name is replaced.  ``decoded_col``, if given, gets the text that the ids
    decode to, to see what a model will read.  Memory is bounded but for texts
    without any white space, which are encoded as one piece.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    @F.arrow_udf("ids binary, decoded string")
    def encode(texts: pa.Array) -> pa.Array:
        vocabulary = worker_state(PairVocabulary, shared.value)
        ids = pa.array(vocabulary.encode(text.as_py() or "" for text in texts), pa.binary())
        back = (decode(row.as_py(), vocabulary.texts) if decoded_col else None for row in ids)
        return pa.StructArray.from_arrays([ids, pa.array(back, pa.string())], names=["ids", "decoded"])

    # Else Spark would encode again for each use of the ids.
    encoded = encode.asNondeterministic()(text_col)
    new = {ids_col: "ids"} | ({decoded_col: "decoded"} if decoded_col else {})
    rows = docs.select(F.struct(*(c for c in docs.columns if c not in new)).alias("row"), encoded.alias("encoded"))
    return rows.select("row.*", *(F.col(f"encoded.{field}").alias(name) for name, field in new.items()))


def decode_ids(encoded: DataFrame, definition: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Add the text of each row's packed ids; null counts as no ids, and ids must be in the vocabulary."""
    shared = encoded.sparkSession.sparkContext.broadcast(definition)

    @F.arrow_udf("string")
    def texts(rows: pa.Array) -> pa.Array:
        tokens = worker_state(token_texts, shared.value)
        return pa.array([decode(row.as_py() or b"", tokens) for row in rows], pa.string())

    return encoded.withColumn(text_col, texts(ids_col))


def document_token_ids(spark: SparkSession, folder: str, tokenizer: str = "byte_bpe_50k.json") -> DataFrame:
    """Token counts of every document with digests of its ids and of the text that they decode to."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], tokenizer), encoding="utf-8") as file:
        definition = file.read()
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return encode_texts(docs, definition, decoded_col="decoded").select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
