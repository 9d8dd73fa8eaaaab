"""Token counts from a byte pair vocabulary compiled into a finite-state transducer.

The tokens of a prefix are a prefix of the tokens: what merges inside one token
never depends on text beyond its neighbour.  So a word can be read from left to
right, keeping for each position the last token of the text so far.  Only the
positions from which some vocabulary entry may still run on matter, which makes
the set of situations finite.  Each is a state; each transition reads one byte
and carries by how many tokens the count changes.  States are built when a text
first needs them.

White space always ends a token and returns the transducer to its first state.
A chunk of text therefore maps any entry state to an exit state through its
first and last piece alone, and the maps of neighbouring chunks combine in any
order.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.text import Memo, worker_state

#: Bytes of text whose words are split at once.
CHUNK = 1 << 16
#: States that a task remembers before it starts afresh; results don't depend on it.
REMEMBERED_STATES = 200_000
#: Neighbouring tokens that a task remembers.
REMEMBERED_PAIRS = 100_000
BYTES = [bytes([b]) for b in range(256)]
SPACES = b" \t\n\r\x0b\x0c"


def printable_bytes() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte, with the byte.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class State:
    """Positions that a vocabulary entry may run on from, and the transitions built so far.

    Each position has the text since then, the last token before it and its
    token count relative to the count now.
    """

    __slots__ = ("open", "steps")

    def __init__(self, positions: tuple[tuple[bytes, bytes | None, int], ...]) -> None:
        self.open = positions
        self.steps: dict[bytes, tuple[State, int]] = {}


class ChunkMap(NamedTuple):
    """A chunk's effect: the word it continues, tokens of the words inside, the word it leaves open.

    ``count`` is None if the chunk has no white space; ``head`` is then all of it.
    """

    head: bytes
    count: int | None
    tail: bytes


class PairTransducer:
    """Counts the tokens of lower-case byte pair vocabularies with word ends.

    ``definition`` is the text of a tokenizer file with NFC and lower-case
    normalisation, a splitting pattern and an end-of-word suffix.  A token is
    held as its bytes; one that ends a word has the byte 0xFF, which UTF-8 never
    uses, behind it.
    """

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        model = spec["model"]
        suffix = model["end_of_word_suffix"]
        code = printable_bytes()

        def held(token: str) -> bytes:
            ends = token.endswith(suffix)
            return bytes(code[c] for c in token.removesuffix(suffix)) + b"\xff" * ends

        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {(held(a), held(b)): i for i, (a, b) in enumerate(pairs)}
        self.tokens = {a + b for a, b in self.ranks}
        self.tokens |= {bytes([b]) + end for b in range(256) for end in (b"", b"\xff")}
        self.begins = {t[:i] for t in self.tokens for i in range(len(t))}
        splitter = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(splitter["pattern"]["Regex"])
        special = [re.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = re.compile("|".join(special) or r"(?!)")
        self.start = State(((b"", None, 0),))
        self.states: dict[tuple, State] = {}
        self.joined: dict[tuple[bytes | None, bytes], bool] = {}
        self.words = Memo(self.count_word)
        self.counts = Memo(self.count_piece)

    def merge(self, symbols: list[bytes]) -> list[bytes]:
        """Apply the merges, best rank first, to the symbols of one or two tokens."""
        while len(symbols) > 1:
            best = min(zip(symbols, symbols[1:]), key=lambda p: self.ranks.get(p, len(self.ranks)))
            if best not in self.ranks:
                break
            merged, i = [], 0
            while i < len(symbols):
                found = i + 1 < len(symbols) and (symbols[i], symbols[i + 1]) == best
                merged.append(symbols[i] + symbols[i + 1] if found else symbols[i])
                i += 1 + found
            symbols = merged
        return symbols

    def follows(self, before: bytes | None, token: bytes) -> bool:
        """Whether a text that ends in token ``before`` goes on with ``token``."""
        key = before, token
        if key not in self.joined:
            if len(self.joined) >= REMEMBERED_PAIRS:
                self.joined.clear()
            parts = [t for t in key if t is not None]
            text = b"".join(parts)
            symbols = [text[i : i + 1] for i in range(len(text))]
            if symbols[-1] == b"\xff":
                symbols[-2:] = [text[-2:]]
            self.joined[key] = self.merge(symbols) == parts
        return self.joined[key]

    def step(self, state: State, symbol: bytes) -> tuple[State, int]:
        """The next state after one byte, or a word's last byte with its mark, and the change of the count."""
        grown = [(text + symbol, last, count) for text, last, count in state.open]
        token, now = next(
            (text, count + 1) for text, last, count in grown if text in self.tokens and self.follows(last, text)
        )
        still = (*((text, last, count - now) for text, last, count in grown if text in self.begins), (b"", token, 0))
        if len(self.states) >= REMEMBERED_STATES:
            self.states.clear()
            self.start.steps.clear()
        state.steps[symbol] = self.states.setdefault(still, State(still)), now
        return state.steps[symbol]

    def count_piece(self, piece: bytes) -> int:
        """Tokens of one piece between split points."""
        state, total = self.start, 0
        for symbol in [*map(BYTES.__getitem__, piece[:-1]), piece[-1:] + b"\xff"]:
            state, change = state.steps.get(symbol) or self.step(state, symbol)
            total += change
        return total

    def count_word(self, word: bytes) -> int:
        """Tokens of a run without white space: its special strings and the pieces between them."""
        text = word.decode()
        total = len(self.special.findall(text))
        for part in self.special.split(text):
            plain = unicodedata.normalize("NFC", part)
            # Character by character if a sigma at a word's end would be treated apart.
            plain = "".join(map(str.lower, plain)) if "Σ" in plain else plain.lower()
            pieces = [plain] if plain.isalpha() else self.pieces.findall(plain)
            total += sum(self.counts[piece.encode()] for piece in pieces)
        return total

    def chunk_map(self, chunk: bytes) -> ChunkMap:
        """What a chunk does to the count, whatever came before it."""
        words = chunk.split()
        if words and len(words[0]) == len(chunk):
            return ChunkMap(chunk, None, b"")
        head = words.pop(0) if words and chunk[0] not in SPACES else b""
        tail = words.pop() if words and chunk[-1] not in SPACES else b""
        return ChunkMap(head, sum(map(self.words.__getitem__, words)), tail)

    def combine(self, left: ChunkMap, right: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks; the grouping of several doesn't matter."""
        if left.count is None:
            return right._replace(head=left.head + right.head)
        if right.count is None:
            return left._replace(tail=left.tail + right.head)
        between = left.tail + right.head
        return ChunkMap(left.head, left.count + right.count + self.words[between], right.tail)

    def count(self, text: bytes) -> int:
        """Tokens of a whole text: its chunks' maps, combined pairwise like the levels of a prefix scan."""
        maps = [self.chunk_map(text[at : at + CHUNK]) for at in range(0, len(text), CHUNK)]
        while len(maps) > 1:
            pairs = [self.combine(a, b) for a, b in zip(maps[::2], maps[1::2])]
            maps = pairs + maps[len(pairs) * 2 :]
        return sum(self.words[m.head] + (m.count or 0) + self.words[m.tail] for m in maps)


def count_tokens(docs: DataFrame, definition: str, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens``, the tokens of each whole text, without any added ones.

    ``definition`` is the text of the tokenizer file; its size doesn't depend on
    the data.  Null and empty texts have no tokens; an existing column
    ``n_tokens`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        transducer = worker_state(PairTransducer, shared.value)
        return pa.array([transducer.count(t.as_buffer().to_pybytes()) if t.is_valid else 0 for t in texts], pa.int64())

    return docs.withColumn("n_tokens", tokens(text_col))


def document_tokens(
    spark: SparkSession, folder: str, tokenizer: str = "word_bpe_49k.json", limit: int = 2048
) -> DataFrame:
    """Tokens of every document and whether they exceed a context window."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], tokenizer), encoding="utf-8") as file:
        definition = file.read()
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return count_tokens(docs, definition).select(
        "doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
